"""Streaming over classification requests: answers and hourly volumes."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpusflow.functions.text import is_blank
from corpusflow.operators.classify import classify_with_held, hold_model
from corpusflow.operators.naive_bayes import NaiveBayesModel
from corpusflow.streaming.sinks import read_batches, write_batch

log = logging.getLogger(__name__)

ANSWER_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("predicted_label", T.IntegerType()),
    T.StructField("predicted_name", T.StringType()),
    T.StructField("confidence_pct", T.DoubleType()),
    T.StructField("thyroid_pct", T.DoubleType()),
    T.StructField("colon_pct", T.DoubleType()),
    T.StructField("lung_pct", T.DoubleType()),
])

WINDOW_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("requests", T.LongType()),
    T.StructField("blank_requests", T.LongType()),
])


def answer_batch(batch: DataFrame, batch_id: int, held: Broadcast, stop_words: Sequence[str], out: str) -> None:
    """Classify one micro-batch by the model that the workers hold."""
    refused = batch.filter(is_blank("input_text")).count()
    write_batch(classify_with_held(held, batch, stop_words), f"{out}/answers", batch_id)
    log.info("batch %s: %s requests refused", batch_id, refused)


def run_classify_stream(stream: DataFrame, model: NaiveBayesModel, stop_words: Sequence[str], out: str,
                        checkpoint: str, available_now: bool = True):
    """Answer requests as they arrive; the model tables are read once, when the stream starts."""
    held = hold_model(model)
    writer = (stream.writeStream
              .foreachBatch(lambda df, bid: answer_batch(df, bid, held, stop_words, out))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def answers(spark, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/answers", ANSWER_SCHEMA)


def hourly_volume(stream: DataFrame, lateness: str = "3 days") -> DataFrame:
    """Requests per hour of submission; state is kept ``lateness`` past the
    newest submission so late rows still count in their window."""
    return (stream.withWatermark("submitted_at", lateness)
            .groupBy(F.window("submitted_at", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_if(is_blank("input_text")).alias("blank_requests"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "requests", "blank_requests"))


def run_volume_stream(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True,
                      lateness: str = "3 days"):
    """Append mode: a window is written once, when the watermark (newest
    submission minus ``lateness``) has passed its end.  Each micro-batch
    writes its final windows to its own folder (idempotent on replay)."""
    writer = (hourly_volume(stream, lateness).writeStream.outputMode("append")
              .foreachBatch(lambda df, bid: write_batch(df, f"{out}/windows", bid))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def final_windows(spark, out: str) -> DataFrame:
    """Windows the stream has closed and written."""
    return read_batches(spark, f"{out}/windows", WINDOW_SCHEMA)


def window_counts(spark, out: str, source: DataFrame) -> DataFrame:
    """All windows once the input has ended: the closed ones as written, plus
    the ones still open in the stream's state.  Windows close in time order,
    so the open ones are those starting at or after the end of the last
    closed window, counted from the rows that fall into them."""
    closed = final_windows(spark, out)
    last_end = closed.agg(F.max("window_end").alias("last_end"))
    recent = (source.crossJoin(F.broadcast(last_end))
              .filter(F.col("last_end").isNull() | (F.col("submitted_at") >= F.col("last_end")))
              .drop("last_end"))
    return closed.unionByName(hourly_volume_batch(recent))


def hourly_volume_batch(requests: DataFrame) -> DataFrame:
    """The same hourly counts over a static frame."""
    return (requests.groupBy(F.window("submitted_at", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_if(is_blank("input_text")).alias("blank_requests"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "requests", "blank_requests"))
