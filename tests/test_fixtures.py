"""Small hand-made inputs with exact expected values (all rows made up)."""

import datetime as dt
import math
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from corpusflow.operators import predictions as P
from corpusflow.operators import runs as R
from corpusflow.operators import text as tx
from corpusflow.operators import training_history as H
from corpusflow.operators.naive_bayes import argmax_first, evaluate_probabilities
from corpusflow.sources.tables import SCHEMAS

UTC = dt.timezone.utc


def test_vocabulary_encoding_and_padding(spark):
    raw = spark.createDataFrame([(1, "lung mass lung"), (2, "colon mass polyp"), (3, "")],
                                "id long, original_text string")
    vocab = tx.fit_vocabulary(raw, [])
    ids = {r.token: r.token_id for r in vocab.collect()}
    assert ids["lung"] == 2 and ids["mass"] == 3 and ids["colon"] == 4 and ids["<OOV>"] == 1
    enc = {r.id: r for r in tx.encode_and_pad(raw, [], vocab, num_words=5, max_len=4).collect()}
    assert enc[1].token_ids == [2, 3, 2] and enc[1].padded == [0, 2, 3, 2]
    assert enc[2].token_ids == [4, 3, 1] and enc[2].padded == [0, 4, 3, 1]
    assert enc[3].token_ids == [] and enc[3].padded == [0, 0, 0, 0]
    short = {r.id: r.padded for r in tx.encode_and_pad(raw, [], vocab, num_words=5, max_len=2).collect()}
    assert short == {1: [3, 2], 2: [3, 1], 3: [0, 0]}


def test_scores_accuracy_cross_entropy_and_ties(spark):
    df = spark.createDataFrame([(1, 0, [0.7, 0.2, 0.1]), (2, 1, [0.4, 0.4, 0.2]),
                                (3, 2, [0.1, 0.1, 0.8]), (4, 1, [0.25, 0.5, 0.25])],
                               "id long, label_raw int, p array<double>")
    scored = df.withColumn("predicted_label", argmax_first([F.col("p")[i] for i in range(3)]))
    assert [r.predicted_label for r in scored.orderBy("id").collect()] == [0, 0, 2, 1]
    m = evaluate_probabilities(scored).first()
    assert m.rows == 4 and m.accuracy == 0.75
    assert math.isclose(m.cross_entropy, 0.5473, abs_tol=5e-5)
    chosen = scored.filter(F.col("predicted_label") == 0)
    assert chosen.agg(F.avg((F.col("predicted_label") == F.col("label_raw")).cast("double"))).first()[0] == 0.5


def _runs(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["pipeline_runs"])


def test_upsert_keeps_start_and_accepts_null_counts(spark):
    t0 = dt.datetime(2024, 3, 1, 6, tzinfo=UTC)
    runs = _runs(spark, [("scheduled__2024-03-01T06:00:00+00:00", "job[local]", "running", 10, 10, 10,
                          None, t0, None)])
    upd = spark.createDataFrame([
        ("scheduled__2024-03-01T06:00:00+00:00", "job[cloud]", "success", None, 9, 9, Decimal("0.9000"),
         t0 + dt.timedelta(hours=5), t0 + dt.timedelta(hours=1), t0 + dt.timedelta(hours=1)),
        ("manual__2024-03-02T01:02:03.000004+00:00", "job[local]", "running", None, None, None, None,
         t0 + dt.timedelta(days=1), None, t0 + dt.timedelta(days=1)),
        ("manual__2024-03-02T01:02:03.000004+00:00", "job[cloud]", "failed", 3, None, None, None,
         t0 + dt.timedelta(days=2), t0 + dt.timedelta(days=1, hours=1), t0 + dt.timedelta(days=1, hours=1)),
    ], SCHEMAS["run_updates"])
    out = {r.run_id: r for r in R.merge_run_updates(runs, upd).collect()}
    old = out["scheduled__2024-03-01T06:00:00+00:00"]
    assert old.records_ingested is None and old.records_processed == 9 and old.status == "success"
    assert old.dag_id == "job[local]" and old.started_at == t0.replace(tzinfo=None) or old.started_at == t0
    new = out["manual__2024-03-02T01:02:03.000004+00:00"]
    assert new.status == "failed" and new.dag_id == "job[local]" and new.records_ingested == 3


def test_latest_success_defaults_and_null_finish(spark):
    empty = _runs(spark, [("r1", "j", "failed", None, None, None, None, dt.datetime(2024, 1, 1, tzinfo=UTC), None)])
    row = R.latest_success_accuracy(empty).first()
    assert row.run_id is None and row.accuracy_pct == 0.0
    t = dt.datetime(2024, 1, 2, tzinfo=UTC)
    runs = _runs(spark, [("a", "j", "success", 1, 1, 1, Decimal("0.5000"), t, t),
                         ("b", "j", "success", 1, 1, 1, None, t, None),
                         ("c", "j", "success", 1, 1, 1, Decimal("0.7000"), t, t)])
    row = R.latest_success_accuracy(runs).first()
    assert row.run_id == "b" and row.accuracy_pct is None


def test_training_history_best_epoch_and_stop(spark):
    t = dt.datetime(2024, 1, 1, tzinfo=UTC)
    rows = [("run", e, 1.0, 0.5, vl, va, t) for e, va, vl in
            [(1, 0.60, 0.9), (2, 0.80, 0.8), (3, 0.80, 0.85), (4, 0.70, 0.86), (5, 0.75, 0.87)]]
    df = spark.createDataFrame(rows + rows[:1], SCHEMAS["training_epochs"])
    s = H.training_run_summary(df).first()
    assert (s.best_epoch, s.epochs, s.last_epoch, s.epochs_since_best, s.early_stopped) == (2, 5, 5, 3, True)
    lr = {r.epoch: (r.learning_rate, r.reduced) for r in H.learning_rate_schedule(df).collect()}
    assert lr[1] == (0.001, False) and lr[4] == (0.001, False) and lr[5] == (0.0005, True)


def test_confusion_cells_sum_to_joined_rows(spark, tables_dir):
    from corpusflow.sources.tables import read_table
    pred, raw = read_table(spark, tables_dir, "predictions"), read_table(spark, tables_dir, "raw_records")
    total = P.latest_run_confusion(pred, raw).agg(F.sum("count")).first()[0]
    joined = P.latest_run_predictions(pred).join(
        raw.select(F.col("id").alias("processed_record_id")), "processed_record_id").count()
    assert total == joined


def test_drop_null_records_counts_and_keeps_blank(spark):
    from corpusflow.operators.ingest import drop_null_records
    df = spark.createDataFrame([("a", "1"), (None, "1"), ("NA", "2"), ("  ", "0"), ("b", None)],
                               "medical_abstract string, condition_label string")
    kept, dropped = drop_null_records(df)
    assert sorted(r.medical_abstract for r in kept.collect()) == ["  ", "a"]
    assert dropped.first().rows_dropped == 3


def test_referential_check_splits_orphans(spark):
    child = spark.createDataFrame([(1, 10), (2, 11), (3, 10)], "id long, parent long")
    parent = spark.createDataFrame([(10,)], "pid long")
    orphans, survivors = P.referential_check(child, parent, "parent", "pid")
    assert [r.id for r in orphans.collect()] == [2]
    assert sorted(r.id for r in survivors.collect()) == [1, 3]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(-1000, 1000), min_size=1, max_size=60, unique=True), st.integers(1, 6))
def test_dense_ids_follow_order_for_any_partitioning(spark, keys, parts):
    from corpusflow.operators.ids import assign_dense_ids
    df = spark.createDataFrame([(k,) for k in keys], "k long").repartition(parts)
    got = {r.k: r.id for r in assign_dense_ids(df, ["k"], num_partitions=parts).collect()}
    assert got == {k: i + 1 for i, k in enumerate(sorted(keys))}
