"""Training-history reports: best epoch, early stopping and the plateau rule.

A training history has a handful of epochs per run, so each run's epochs are
folded in one task with a JVM-side ``aggregate`` over the sorted array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

INITIAL_RATE = 0.001
MIN_RATE = 1e-6
PLATEAU_FACTOR = 0.5
PLATEAU_PATIENCE = 2
PLATEAU_MIN_DELTA = 1e-4
EARLY_STOP_PATIENCE = 3


def training_run_summary(epochs: DataFrame, patience: int = EARLY_STOP_PATIENCE) -> DataFrame:
    e = epochs.dropDuplicates()
    acc = F.when(~F.isnan("val_accuracy"), F.col("val_accuracy"))
    w = Window.partitionBy("train_run_id").orderBy("epoch")
    prev_max = F.max(acc).over(w.rowsBetween(Window.unboundedPreceding, -1))
    e = e.withColumn("improves", acc.isNotNull() & (prev_max.isNull() | (acc > prev_max)))
    best = F.max(F.when(F.col("improves"), F.struct("epoch", "val_accuracy", "val_loss")))
    agg = e.groupBy("train_run_id").agg(
        F.countDistinct("epoch").cast("int").alias("epochs"),
        F.max("epoch").cast("int").alias("last_epoch"),
        best.alias("b"))
    since = F.col("last_epoch") - F.col("b.epoch")
    return agg.select(
        "train_run_id", "epochs", "last_epoch", F.col("b.epoch").cast("int").alias("best_epoch"),
        F.col("b.val_accuracy").alias("best_val_accuracy"), F.col("b.val_loss").alias("best_val_loss"),
        since.cast("int").alias("epochs_since_best"),
        F.when(F.col("b").isNotNull(), since >= patience).alias("early_stopped"))


def learning_rate_schedule(epochs: DataFrame) -> DataFrame:
    """Learning rate used in every epoch under reduce-on-plateau."""
    e = epochs.dropDuplicates().select("train_run_id", "epoch", "val_loss")
    hist = e.groupBy("train_run_id").agg(
        F.array_sort(F.collect_list(F.struct("epoch", "val_loss"))).alias("h"))
    init = F.struct(F.lit(INITIAL_RATE).alias("rate"), F.lit(float("inf")).alias("best"),
                    F.lit(0).alias("wait"),
                    F.array().cast("array<struct<epoch:int,rate:double>>").alias("out"))

    def step(s, x):
        out = F.concat(s["out"], F.array(F.struct(x["epoch"].alias("epoch"), s["rate"].alias("rate"))))
        better = x["val_loss"] < (s["best"] - F.lit(PLATEAU_MIN_DELTA))
        wait = F.when(better, F.lit(0)).otherwise(s["wait"] + 1)
        reduce = ~better & (wait >= PLATEAU_PATIENCE)
        rate = F.when(reduce & (s["rate"] > F.lit(MIN_RATE)),
                      F.greatest(s["rate"] * F.lit(PLATEAU_FACTOR), F.lit(MIN_RATE))).otherwise(s["rate"])
        return F.struct(rate.alias("rate"),
                        F.when(better, x["val_loss"]).otherwise(s["best"]).alias("best"),
                        F.when(reduce, F.lit(0)).otherwise(wait).alias("wait"),
                        out.alias("out"))

    folded = hist.select("train_run_id", F.aggregate("h", init, step)["out"].alias("o"))
    prev = F.when(F.col("i") > 0, F.col("o")[F.col("i") - 1]["rate"])
    rows = folded.select("train_run_id", "o", F.posexplode("o").alias("i", "r"))
    return rows.select("train_run_id", F.col("r.epoch").cast("int").alias("epoch"),
                       F.col("r.rate").alias("learning_rate"),
                       F.coalesce(F.col("r.rate") < prev, F.lit(False)).alias("reduced"))


TRAINING_RUN_SUMMARY_SQL = r"""
WITH e AS (SELECT DISTINCT * FROM training_epochs),
f AS (SELECT *, CASE WHEN isnan(val_accuracy) THEN NULL ELSE val_accuracy END AS acc FROM e),
g AS (SELECT *, max(acc) OVER (PARTITION BY train_run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm FROM f),
h AS (SELECT *, acc IS NOT NULL AND (pm IS NULL OR acc > pm) AS improves FROM g),
a AS (SELECT train_run_id, CAST(count(DISTINCT epoch) AS INTEGER) AS epochs, CAST(max(epoch) AS INTEGER) AS last_epoch,
             max(epoch) FILTER (WHERE improves) AS best_epoch FROM h GROUP BY 1)
SELECT a.train_run_id, a.epochs, a.last_epoch, CAST(a.best_epoch AS INTEGER) AS best_epoch,
       h.val_accuracy AS best_val_accuracy, h.val_loss AS best_val_loss,
       CAST(a.last_epoch - a.best_epoch AS INTEGER) AS epochs_since_best,
       CASE WHEN a.best_epoch IS NOT NULL THEN a.last_epoch - a.best_epoch >= 3 END AS early_stopped
FROM a LEFT JOIN h ON h.train_run_id = a.train_run_id AND h.epoch = a.best_epoch
"""
