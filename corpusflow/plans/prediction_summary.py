"""A stored summary of the prediction store, renewed run by run.

The summary counts stored predictions by run, day, true and predicted class, so reports on
accuracy and confusion read a few rows per run instead of every prediction.  A run is
counted again when its files in the store have changed; the counts of removed runs go.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.config import CLASS_NAMES
from corpusflow.functions.text import decode_label
from corpusflow.plans.store import read_runs
from corpusflow.sources.tables import SCHEMAS
from corpusflow.sources.versions import current_versions, read_version, replace_tables

SUMMARY_KEYS = ["pipeline_run_id", "predicted_on", "label_raw", "predicted_label"]
SUMMARY_SCHEMA = ("pipeline_run_id string, predicted_on date, label_raw int, predicted_label int, rows long, "
                  "graded_rows long, correct_rows long, last_predicted_at timestamp")


def summarise_predictions(predictions: DataFrame, raw: DataFrame) -> DataFrame:
    """Counts per run, UTC day, the record's class and the predicted one; records may be gone."""
    labels = raw.select(F.col("id").alias("processed_record_id"), "label_raw")
    return (predictions.join(labels, "processed_record_id", "left")
            .groupBy("pipeline_run_id", F.to_date("predicted_at").alias("predicted_on"), "label_raw", "predicted_label")
            .agg(F.count(F.lit(1)).alias("rows"), F.count("is_correct").alias("graded_rows"),
                 F.count_if("is_correct").alias("correct_rows"), F.max("predicted_at").alias("last_predicted_at")))


def _run_files(predictions: DataFrame) -> DataFrame:
    """One fingerprint per run from the names of its files, which every write makes anew."""
    files = predictions.select("pipeline_run_id", F.col("_metadata.file_name").alias("file")).distinct()
    return files.groupBy("pipeline_run_id").agg(
        F.count(F.lit(1)).alias("files"), F.sum(F.xxhash64("file").cast("decimal(38,0)")).alias("content"))


def refresh_summary(spark: SparkSession, store: str, raw: DataFrame, out: str) -> DataFrame:
    """Bring the summary at ``out`` up to date with the run-partitioned predictions at ``store``."""
    predictions = read_runs(spark, store, SCHEMAS["predictions"])
    found = (_run_files(predictions) if predictions.inputFiles()
             else spark.createDataFrame([], "pipeline_run_id string, files long, content decimal(38,0)"))
    if not current_versions(spark, out):
        replace_tables(spark, out, {"prediction_summary": summarise_predictions(predictions, raw), "run_files": found})
        return summary_of(spark, out)
    known = read_version(spark, out, "run_files")
    same = found.join(known, found.columns, "left_semi").select("pipeline_run_id")
    changed = found.join(same, "pipeline_run_id", "left_anti").select("pipeline_run_id")
    if changed.isEmpty() and found.count() == known.count():
        return summary_of(spark, out)
    # The run is the store's folder, so only the folders of changed runs are read.
    new = summarise_predictions(predictions.join(F.broadcast(changed), "pipeline_run_id", "left_semi"), raw)
    kept = summary_of(spark, out).join(same, "pipeline_run_id", "left_semi")
    replace_tables(spark, out, {"prediction_summary": kept.unionByName(new), "run_files": found})
    return summary_of(spark, out)


def summary_of(spark: SparkSession, out: str) -> DataFrame:
    return read_version(spark, out, "prediction_summary", spark.createDataFrame([], SUMMARY_SCHEMA).schema)


def run_accuracy_of(summary: DataFrame) -> DataFrame:
    """The report ``run_accuracy`` from the summary alone."""
    share = F.try_divide(F.sum("correct_rows").cast("double"), F.sum("graded_rows"))
    return summary.groupBy("pipeline_run_id").agg(
        F.sum("rows").alias("rows_predicted"), F.sum("graded_rows").alias("graded_rows"),
        F.bround(share, 4).cast("decimal(6,4)").alias("accuracy"))


def latest_run_confusion_of(summary: DataFrame) -> DataFrame:
    """The report ``latest_run_confusion`` from the summary and the class names."""
    latest = summary.agg(F.max(F.struct("last_predicted_at", "pipeline_run_id")).alias("last")).select(
        F.col("last.pipeline_run_id").alias("pipeline_run_id"))
    return (summary.where(F.col("label_raw").isNotNull()).join(F.broadcast(latest), "pipeline_run_id")
            .groupBy(decode_label("label_raw", CLASS_NAMES).alias("actual"),
                     decode_label("predicted_label", CLASS_NAMES).alias("predicted"))
            .agg(F.sum("rows").alias("count")))


PREDICTION_SUMMARY_SQL = r"""
SELECT pipeline_run_id, CAST(timezone('UTC', predicted_at) AS DATE) AS predicted_on, label_raw, predicted_label,
       count(*) AS rows, count(is_correct) AS graded_rows, count(*) FILTER (WHERE is_correct) AS correct_rows,
       max(predicted_at) AS last_predicted_at
FROM predictions LEFT JOIN raw_records r ON r.id = processed_record_id
GROUP BY 1, 2, 3, 4
"""
