"""Withdrawing a delivered file with everything derived from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.sources.versions import replace_tables


def withdrawal_report(predictions: DataFrame, raw: DataFrame, source_file: str) -> DataFrame:
    """Per run, the predictions that go with the file's records, those that stay and their accuracy."""
    gone = raw.where(F.col("source_file") == source_file).select(F.col("id").alias("processed_record_id"),
                                                                 F.lit(True).alias("gone"))
    marked = predictions.join(gone, "processed_record_id", "left").withColumn("gone", F.coalesce("gone", F.lit(False)))
    return marked.groupBy("pipeline_run_id").agg(
        F.count_if("gone").alias("removed"), F.count_if(~F.col("gone")).alias("kept"),
        F.bround(F.avg(F.when(~F.col("gone"), F.col("is_correct").cast("int"))), 4).cast("decimal(6,4)").alias("accuracy"))


def withdraw_source_file(spark: SparkSession, raw: DataFrame, processed: DataFrame, predictions: DataFrame,
                         source_file: str, out: str) -> DataFrame:
    """Write the three tables at ``out`` without the file's records; returns the report.

    The tables change in one step: a reader sees all of the file or nothing of it.  A file
    without records changes no table.
    """
    gone = raw.where(F.col("source_file") == source_file).select("id")
    if not gone.isEmpty():
        stays = F.coalesce(F.col("source_file") != source_file, F.lit(True))
        replace_tables(spark, out, {
            "raw_records": raw.where(stays),
            "processed_records": processed.join(gone.withColumnRenamed("id", "raw_record_id"), "raw_record_id", "left_anti")
            .select(*processed.columns),
            "predictions": predictions.join(gone.withColumnRenamed("id", "processed_record_id"), "processed_record_id",
                                            "left_anti").select(*predictions.columns)})
    return withdrawal_report(predictions, raw, source_file)


WITHDRAWAL_REPORT_SQL = r"""
SELECT pipeline_run_id, count(*) FILTER (WHERE g.id IS NOT NULL) AS removed, count(*) FILTER (WHERE g.id IS NULL) AS kept,
       CAST(round_even(avg(CASE WHEN g.id IS NULL THEN CAST(is_correct AS INT) END), 4) AS DECIMAL(6,4)) AS accuracy
FROM predictions LEFT JOIN (SELECT id FROM raw_records WHERE source_file = 'archive/bulk_import_2024-01-02.csv') g
  ON g.id = processed_record_id
GROUP BY pipeline_run_id
"""
