"""Continuous upsert of run-log updates.

The state is one row per run id: its latest update (by ``logged_at``) and
its earliest start.  Each micro-batch reduces its own updates the same way
and merges them with the previous state by taking the greater and the
lesser struct, so late, repeated or reordered deliveries give the same state
whatever the batch boundaries.  Each batch writes a new state version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.operators.runs import apply_reduced_updates, reduce_updates
from corpusflow.streaming.sinks import batch_path, committed_batches


def _latest_state(spark: SparkSession, base: str, before: int | None = None) -> DataFrame | None:
    ids = [b for b in committed_batches(spark, base) if before is None or b < before]
    return spark.read.parquet(batch_path(base, ids[-1])) if ids else None


def merge_batch(batch: DataFrame, batch_id: int, state_dir: str) -> None:
    spark = batch.sparkSession
    reduced = reduce_updates(batch)
    prev = _latest_state(spark, state_dir, before=batch_id)
    if prev is not None:
        j = prev.alias("a").join(reduced.alias("b"), "run_id", "full_outer")
        reduced = j.select(
            "run_id",
            F.when(F.col("a.last").isNull(), F.col("b.last")).when(F.col("b.last").isNull(), F.col("a.last"))
            .otherwise(F.greatest("a.last", "b.last")).alias("last"),
            F.when(F.col("a.first").isNull(), F.col("b.first")).when(F.col("b.first").isNull(), F.col("a.first"))
            .otherwise(F.least("a.first", "b.first")).alias("first"))
    reduced.write.mode("overwrite").parquet(batch_path(state_dir, batch_id))


def run_updates_stream(stream: DataFrame, state_dir: str, checkpoint: str, available_now: bool = True):
    writer = (stream.writeStream.foreachBatch(lambda df, bid: merge_batch(df, bid, state_dir))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_runs(runs: DataFrame, state_dir: str) -> DataFrame:
    """The run table with every update applied so far."""
    state = _latest_state(runs.sparkSession, state_dir)
    if state is None:
        return runs
    return apply_reduced_updates(runs, state)
