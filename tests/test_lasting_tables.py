"""Tables that are replaced in one step, reports from a stored summary, and jobs that run twice."""

import os
import tempfile

import pytest

from corpusflow.operators import classify, naive_bayes, text
from corpusflow.plans import jobs
from corpusflow.sources.tables import load_stop_words, read_table
from corpusflow.streaming import jobs as stream_jobs


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_a_stream_called_again_repeats_nothing(spark, small_dir):
    out = tempfile.mkdtemp(prefix="again-")
    first = rows(stream_jobs.classify_request_stream_job(spark, small_dir, out))
    assert rows(stream_jobs.classify_request_stream_job(spark, small_dir, out)) == first
    assert len(os.listdir(f"{out}/answers")) == 1


def test_workers_answer_like_the_batch_model_and_read_it_once(spark, small_dir):
    raw, sw = read_table(spark, small_dir, "raw_records"), load_stop_words(spark, small_dir)
    requests = read_table(spark, small_dir, "classify_requests")
    model = naive_bayes.fit_naive_bayes(raw, sw, text.fit_vocabulary(raw, sw))
    held = classify.hold_model(model)
    near = lambda df: sorted((r.request_id, r.predicted_label, round(r.confidence_pct, 6), r.lung_pct) for r in df.collect())
    one = classify.classify_with_held(held, requests, sw)
    assert near(one) == near(classify.classify_requests(model, requests, sw))
    # No model table is part of an answer's plan.
    assert len(one.inputFiles()) == len(requests.inputFiles())
