"""Temperature calibration of stored confidences, one temperature per run.

With b = 1 / temperature, a class of confidence c gets the probability c^b divided by the
sum over the classes.  The loss against the records' labels is convex in b, so its slope
tells on which side of a point the best b lies.  Each pass over the predictions takes the
slopes at several points for all runs at once and narrows every run's range to a part.
Equal rows of a run are counted first, so a pass reads each of them once.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusflow.config import PROB_FLOOR
from corpusflow.operators.predictions import CONFIDENCE_COLUMNS
from corpusflow.session import new_output_dir

COOLEST, HOTTEST = 0.5, 10.0
# Each pass cuts a run's range into so many parts; after all passes 1/temperature is known to 2e-9.
PARTS, PASSES = 8, 10
# Runs up to this number are sent to all tasks; more of them are joined by a shuffle.
SMALL_RUNS = 100_000


def _written(table: DataFrame) -> DataFrame:
    path = new_output_dir(table.sparkSession, "run_temperatures")
    table.write.mode("overwrite").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def _of_runs(table: DataFrame) -> DataFrame:
    """A table with one row per run, written to the shared folder and ready to be joined to the predictions."""
    kept = _written(table)
    return F.broadcast(kept) if kept.count() <= SMALL_RUNS else kept


def calibration_rows(pred: DataFrame, raw: DataFrame) -> DataFrame:
    """Predictions of stored records with all confidences, and the record's ``label_raw``."""
    labels = raw.select(F.col("id").alias("processed_record_id"), "label_raw")
    return pred.dropna(subset=CONFIDENCE_COLUMNS).join(labels, "processed_record_id")


def _logs() -> list[Column]:
    return [F.log(F.greatest(F.col(c).cast("double"), F.lit(PROB_FLOOR))) for c in CONFIDENCE_COLUMNS]


def _powers(power: Column) -> list[Column]:
    return [F.exp(power * F.col(f"log{i}")) for i in range(len(CONFIDENCE_COLUMNS))]


def _loss(power: Column) -> Column:
    """Mean loss of a group of counted rows."""
    return F.sum(F.col("n") * (F.log(reduce(add, _powers(power))) - power * F.col("log_true"))) / F.sum("n")


def _slope(power: Column) -> Column:
    powers = _powers(power)
    mean = reduce(add, [p * F.col(f"log{i}") for i, p in enumerate(powers)]) / reduce(add, powers)
    return F.sum(F.col("n") * (mean - F.col("log_true")))


def fit_temperatures(rows: DataFrame) -> DataFrame:
    """``pipeline_run_id, rows, temperature, loss_before, loss_after`` for each run of ``calibration_rows``.

    A temperature above 1 means that the run was overconfident; it is 1 if all temperatures fit alike.
    """
    counted = (rows.groupBy("pipeline_run_id", "label_raw", *CONFIDENCE_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
               .select("pipeline_run_id", "label_raw", "n", *[v.alias(f"log{i}") for i, v in enumerate(_logs())])
               .withColumn("log_true", F.element_at(F.array("log0", "log1", "log2"), F.col("label_raw") + 1))
               .persist(StorageLevel.MEMORY_AND_DISK))
    ranges = counted.groupBy("pipeline_run_id").agg(
        F.lit(1 / HOTTEST).alias("low"), F.lit((1 / COOLEST - 1 / HOTTEST) / PARTS).alias("step"),
        (F.max(F.greatest("log0", "log1", "log2") - F.least("log0", "log1", "log2")) == 0).alias("flat"))
    for _ in range(PASSES):
        slopes = counted.join(_of_runs(ranges), "pipeline_run_id").groupBy(
            "pipeline_run_id", "low", "step", "flat").agg(
            F.array(*[_slope(F.col("low") + k * F.col("step")) for k in range(1, PARTS)]).alias("slopes"))
        falling = F.size(F.filter("slopes", lambda s: s < 0))
        ranges = slopes.select("pipeline_run_id", (F.col("low") + falling * F.col("step")).alias("low"),
                               (F.col("step") / PARTS).alias("step"), "flat")
    power = F.when(F.col("flat"), 1.0).otherwise(F.col("low") + F.col("step") * PARTS / 2)
    best = _of_runs(ranges.select("pipeline_run_id", power.alias("power")))
    found = _written(counted.join(best, "pipeline_run_id").groupBy("pipeline_run_id", "power").agg(
        F.sum("n").alias("rows"), _loss(F.lit(1.0)).alias("loss_before"), _loss(F.col("power")).alias("after")).select(
        "pipeline_run_id", "rows", (1 / F.col("power")).alias("temperature"), "loss_before",
        F.least("after", "loss_before").alias("loss_after")))
    counted.unpersist()
    return found


def corrected_confidences(rows: DataFrame, temperatures: DataFrame) -> DataFrame:
    """``rows`` with the confidences at their run's temperature, unrounded, so that no new ties arise."""
    power = 1 / F.col("temperature")
    powers = [F.exp(power * v) for v in _logs()]
    total = reduce(add, powers)
    found = rows.join(_of_runs(temperatures.select("pipeline_run_id", "temperature")), "pipeline_run_id")
    return found.withColumns({c: p / total for c, p in zip(CONFIDENCE_COLUMNS, powers)}).select(*rows.columns)
