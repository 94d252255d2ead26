"""Continuous ingestion of landed CSV records.

All rows of a file arrive in the same micro-batch, so each batch judges its
files exactly like the batch loader.  Accepted records are appended per
batch (idempotent on replay), rejected files go to a quarantine table with
their reason, and a record landed again in a later batch is not written a
second time.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpusflow.operators import ingest
from corpusflow.streaming.sinks import read_batches, write_batch

log = logging.getLogger(__name__)

RECORD_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("original_text", T.StringType()),
    T.StructField("label_raw", T.IntegerType()),
    T.StructField("label_name", T.StringType()),
])


def ingest_batch(batch: DataFrame, batch_id: int, out: str) -> None:
    spark = batch.sparkSession
    judged = ingest.judged_rows(batch).persist()
    report = ingest.ingest_file_report(batch, judged).persist()
    write_batch(report.filter(F.col("status") != "accepted").withColumn("batch", F.lit(batch_id)),
                f"{out}/quarantine", batch_id)
    recs = ingest.accepted_records(batch, report, judged)
    # Earlier batches are only probed for the files seen in this batch.
    files = report.select("source_file")
    earlier = read_batches(spark, f"{out}/raw_records", RECORD_SCHEMA, before=batch_id)
    earlier_same = earlier.join(F.broadcast(files), "source_file", "left_semi")
    fresh = recs.join(earlier_same.select("source_file", "line_no"), ["source_file", "line_no"], "left_anti")
    first_id = earlier.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).first().m + 1
    numbered = ingest.assign_dense_ids(fresh, ["source_file", "line_no", "__t", "__l", "__e", "__r"], "__n")
    rows = numbered.select((F.col("__n") - 1 + F.lit(first_id)).cast("long").alias("id"),
                           "source_file", "line_no", "original_text", "label_raw", "label_name")
    write_batch(rows, f"{out}/raw_records", batch_id)
    log.info("batch %s: files judged %s", batch_id, report.count())
    report.unpersist()
    judged.unpersist()


def run_ingest_stream(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Start the ingestion stream; returns the StreamingQuery."""
    writer = (stream.writeStream.foreachBatch(lambda df, bid: ingest_batch(df, bid, out))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingested_records(spark, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/raw_records", RECORD_SCHEMA)
