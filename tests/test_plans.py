"""Physical plans: built-in expressions only, filters and columns pushed to the scan."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from corpusflow.operators.text import encode_and_pad, pad_sequence
from corpusflow.plans import jobs
from corpusflow.sources.tables import read_table

PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")
JVM_ONLY = [jobs.clean_raw_records_job, jobs.fit_vocabulary_job, jobs.naive_bayes_scores_job,
 jobs.classify_request_batch_job, jobs.top_terms_per_class_job,
            jobs.near_duplicate_texts_job, jobs.latest_run_confusion_job, jobs.run_class_metrics_job,
            jobs.ingest_file_report_job, jobs.merge_run_updates_job, jobs.stratified_split_job]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JVM_ONLY, ids=[j.__name__ for j in JVM_ONLY])
def test_no_python_in_plan(spark, small_dir, job):
    plan = plan_text(job(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_run_filter_and_columns_reach_the_scan(spark, small_dir):
    from corpusflow.operators.predictions import detail_rows
    from corpusflow.sources.tables import read_table
    rows = detail_rows(read_table(spark, small_dir, "predictions"), read_table(spark, small_dir, "raw_records"))
    plan = plan_text(rows.select("id", "label_name"))
    assert "PushedFilters: [IsNotNull(pipeline_run_id), EqualTo(pipeline_run_id," in plan
    assert "confidence_lung" not in plan.split("ReadSchema")[1].split("\n")[0]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(st.integers(1, 50), max_size=12), min_size=1, max_size=6), st.integers(1, 8))
def test_padding_has_fixed_length_and_front_zeros(spark, seqs, length):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(seqs)], "id long, ids array<int>")
    for r in df.select("ids", pad_sequence("ids", length).alias("p")).collect():
        assert len(r.p) == length
        kept = r.ids[-length:] if r.ids else []
        assert r.p == [0] * (length - len(kept)) + kept
