"""Run-partitioned writes, reruns, splits, sketches and model quality."""

import datetime as dt
import math
import os
import tempfile
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpusflow.operators import corpus, predictions, requests
from corpusflow.operators.logistic import fit_logistic_regression, logistic_request_scores
from corpusflow.operators.naive_bayes import fit_naive_bayes
from corpusflow.operators.text import fit_vocabulary
from corpusflow.plans import store
from corpusflow.sources.tables import PREDICTION_COLUMNS, SCHEMAS, load_stop_words, read_table

CLOCK = dt.datetime(2025, 1, 15, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def sf(small_dir):
    return os.path.join(os.path.dirname(small_dir), "sf0.01")


@pytest.fixture(scope="module")
def big(small_dir):
    return os.path.join(os.path.dirname(small_dir), "sf0.1")


def test_replace_run_leaves_other_runs(spark, sf):
    pred = read_table(spark, sf, "predictions")
    base = tempfile.mkdtemp(prefix="store-") + "/predictions"
    pred.write.partitionBy("pipeline_run_id").parquet(base)
    runs = [r[0] for r in pred.select("pipeline_run_id").distinct().orderBy("pipeline_run_id").limit(2).collect()]
    target, other = runs
    before_other = store.read_run(spark, base, other, PREDICTION_COLUMNS).count()
    replacement = pred.filter(F.col("pipeline_run_id") == target).limit(3)
    store.replace_run(replacement, base, target)
    assert store.read_run(spark, base, target, PREDICTION_COLUMNS).count() == 3
    assert store.read_run(spark, base, other, PREDICTION_COLUMNS).count() == before_other
    store.replace_run(pred.limit(0), base, target)
    assert store.read_run(spark, base, target, PREDICTION_COLUMNS).count() == 0
    assert store.read_run(spark, base, other, PREDICTION_COLUMNS).count() == before_other


def test_run_ids_stay_text_and_prediction_ids_do_not_repeat(spark, sf):
    rows = read_table(spark, sf, "predictions").limit(4).drop("id", "pipeline_run_id")
    base = tempfile.mkdtemp(prefix="store-") + "/predictions"
    for run_id in ("007", "2024-11-01", "007"):
        first = store.next_id(store.read_runs(spark, base, SCHEMAS["predictions"]), run_id)
        numbered = rows.withColumn("id", F.monotonically_increasing_id() + first).withColumn("pipeline_run_id", F.lit(run_id))
        store.replace_run(numbered.select(*PREDICTION_COLUMNS), base, run_id)
    found = store.read_runs(spark, base, SCHEMAS["predictions"]).collect()
    assert sorted({r.pipeline_run_id for r in found}) == ["007", "2024-11-01"]
    assert len(found) == len({r.id for r in found}) == 8
    assert store.read_run(spark, base, "007", PREDICTION_COLUMNS).first().pipeline_run_id == "007"


def test_logistic_regression_is_near_the_optimum(spark):
    # made-up three-class texts
    texts = [("thyroid nodule goitre", 0), ("thyroid nodule", 0), ("colon polyp", 1), ("polyp rectal colon", 1),
             ("lung mass", 2), ("lung effusion mass", 2), ("nodule mass", 2), ("colon nodule", 1)]
    raw = spark.createDataFrame([(i, t, l) for i, (t, l) in enumerate(texts)], "id long, original_text string, label_raw int")
    vocab = fit_vocabulary(raw, [])
    cv, model = fit_logistic_regression(raw, [], vocab, reg=0.001)
    words = cv.vocabulary
    X = np.array([[t.split().count(w) for w in words] for t, _ in texts], dtype=float)
    y = np.array([l for _, l in texts])
    W = model.coefficientMatrix.toArray()
    b = model.interceptVector.toArray()
    z = X @ W.T + b
    p = np.exp(z - z.max(1, keepdims=True))
    p /= p.sum(1, keepdims=True)
    onehot = np.eye(3)[y]
    grad_w = (p - onehot).T @ X / len(y) + 0.001 * W
    grad_b = (p - onehot).mean(0)
    assert np.abs(grad_w).max() < 1e-4 and np.abs(grad_b).max() < 1e-4
    req = spark.createDataFrame([(1, "thyroid goitre"), (2, None)], "request_id long, input_text string")
    out = {r.request_id: r for r in logistic_request_scores(cv, model, req, []).collect()}
    assert out[1].predicted_label == 0
    assert math.isclose(out[2].p_thyroid + out[2].p_colon + out[2].p_lung, 1.0, rel_tol=1e-9)


def test_a_classifier_reads_its_training_texts_once(spark):
    read = spark.sparkContext.accumulator(0)
    seen = F.udf(lambda t: read.add(1) or t)
    rows = spark.createDataFrame([(1, "tumour cell", 0), (2, "cell", 1), (3, None, 2)], "id long, t string, label_raw int")
    vocab = spark.createDataFrame([("cell", 2), ("tumour", 3)], "token string, token_id int")
    model = fit_naive_bayes(rows.select("id", "label_raw", seen("t").alias("original_text")), [], vocab)
    assert model.word_loglik.count() == 2 and len(model.priors.first().prior) == 3
    assert {r.word: round(r.ll[1], 4) for r in model.word_loglik.collect()} == {"cell": -0.4055, "tumour": -1.0986}
    assert read.value == 3


def test_heavy_hitters_within_bounds(spark):
    # made-up request texts with a skewed frequency profile
    keys = ["demo text"] * 3000 + ["other"] * 120 + ["near"] * 95 + [f"u{i}" for i in range(6785)]
    req = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "request_id long, input_text string").repartition(7)
    got = {r.text_key: r.requests for r in requests.approx_frequent_request_texts(req).collect()}
    n = len(keys)
    true = Counter(keys)
    assert "demo text" in got and "other" in got
    assert all(abs(got[k] - true[k]) <= 0.001 * n for k in got)
    assert all(true[k] >= 0.009 * n for k in got)


def test_sketches_within_error(spark, big):
    raw, sw = read_table(spark, big, "raw_records"), load_stop_words(spark, big)
    est = {r.label_raw: r.distinct_words for r in corpus.approx_distinct_words_per_class(raw, sw).collect()}
    toks = raw.select("label_raw", F.explode(F.array_distinct(
        F.regexp_extract_all(F.lower("original_text"), F.lit("[a-z]+"), 0))).alias("w"))
    stop = set(sw)
    exact = Counter()
    allw = set()
    for r in toks.distinct().collect():
        if r.w not in stop:
            exact[r.label_raw] += 1
            allw.add(r.w)
    exact[None] = len(allw)
    for k, v in exact.items():
        assert abs(est[k] - v) <= 0.05 * v
    pred = read_table(spark, big, "predictions")
    approx = {r.pipeline_run_id: r.distinct_records for r in predictions.approx_distinct_records_per_run(pred).collect()}
    exact_runs = {r[0]: r[1] for r in pred.groupBy("pipeline_run_id").agg(F.countDistinct("processed_record_id")).collect()}
    for k, v in exact_runs.items():
        assert approx[k] == v if v <= 1000 else abs(approx[k] - v) <= 0.02 * v


def test_percentiles_are_actual_counts_within_rank_error(spark, sf):
    raw, sw = read_table(spark, sf, "raw_records"), load_stop_words(spark, sf)
    counts = {}
    for r in corpus.token_counts(raw, sw).collect():
        counts.setdefault(r.label_raw, []).append(r.n)
    for r in corpus.approx_token_percentiles(raw, sw).collect():
        xs = sorted(counts[r.label_raw])
        n = len(xs)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_training_command_line(spark, sf):
    from corpusflow.plans import train_cli
    out = tempfile.mkdtemp(prefix="cli-")
    args = train_cli.parse_args(["--tables", sf, "--out", out, "--model", "naive_bayes"])
    got = {r.split: r.rows for r in train_cli.run(spark, args).collect()}
    assert set(got) == {"train", "validation", "test"} and sum(got.values()) == read_table(spark, sf, "raw_records").count()
    assert spark.read.parquet(f"{out}/history").count() == 3
