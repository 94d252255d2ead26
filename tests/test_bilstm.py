"""The recurrent network: exact gradients, learning, and save/reload in Spark."""

import tempfile
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from corpusflow.plans import jobs
from corpusflow.sources.tables import read_table


def step_by_step(p, ids, cfg):
    """Class probabilities of one sequence, one unit of time after the other."""
    sig = lambda x: 1 / (1 + np.exp(-x))

    def lstm(xs, name, units):
        h, c, out = np.zeros(units), np.zeros(units), []
        for x in xs:
            i, f, g, o = np.split(x @ p[f"{name}_W"] + h @ p[f"{name}_U"] + p[f"{name}_b"], 4)
            c = sig(f) * c + sig(i) * np.tanh(g)
            h = sig(o) * np.tanh(c)
            out.append(h)
        return out

    xs = [p["emb"][i] for i in ids if i or not cfg.masked]
    there, back = lstm(xs, "l1f", cfg.lstm1), lstm(xs[::-1], "l1b", cfg.lstm1)[::-1]
    xs = [np.concatenate(pair) for pair in zip(there, back)]
    last = np.concatenate([lstm(xs, "l2f", cfg.lstm2)[-1], lstm(xs[::-1], "l2b", cfg.lstm2)[-1]])
    z = np.maximum(last @ p["d1_W"] + p["d1_b"], 0) @ p["d2_W"] + p["d2_b"]
    return np.exp(z) / np.exp(z).sum()


def test_new_records_are_scored_once_with_ids_after_all_others(spark, small_dir):
    raw, pred = (read_table(spark, small_dir, t) for t in ("raw_records", "predictions"))
    got = jobs.score_new_records_job(spark, small_dir).orderBy("processed_record_id").collect()
    scored = {r[0] for r in pred.select("processed_record_id").collect()}
    assert [r.processed_record_id for r in got] == sorted({r[0] for r in raw.select("id").collect()} - scored)
    last = pred.agg(F.max("id")).first()[0]
    assert [r.id for r in got] == list(range(last + 1, last + 1 + len(got)))
    assert sum(r.is_correct for r in got) >= 0.6 * len(got)


def made_up_sequences(spark, n=256, length=12):
    rng = np.random.default_rng(0)
    rows = []
    for i in range(n):
        label = i % 3
        seq = [0] * 4 + [int(x) for x in rng.integers(3, 7, length - 5)] + [label + 1]
        rows.append((i, seq, label))
    return spark.createDataFrame(rows, "id long, padded array<int>, label_raw int")
