"""Explicit schemas of the stored tables and a reader that enforces them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpusflow.config import MAX_STOP_WORDS
from corpusflow.session import ensure_utc

_TS = T.TimestampType()

SCHEMAS: dict[str, T.StructType] = {
    "abstract_rows": T.StructType([
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("header", T.StringType()),
        T.StructField("medical_abstract", T.StringType()),
        T.StructField("condition_label", T.StringType()),
        T.StructField("extra_field", T.StringType()),
        T.StructField("received_at", _TS),
    ]),
    "raw_records": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("original_text", T.StringType()),
        T.StructField("label_raw", T.IntegerType()),
        T.StructField("label_name", T.StringType()),
        T.StructField("ingested_at", _TS),
    ]),
    "processed_records": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("raw_record_id", T.LongType()),
        T.StructField("clean_text", T.StringType()),
        T.StructField("token_count", T.IntegerType()),
        T.StructField("processed_at", _TS),
    ]),
    "predictions": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("processed_record_id", T.LongType()),
        T.StructField("pipeline_run_id", T.StringType()),
        T.StructField("predicted_label", T.IntegerType()),
        T.StructField("predicted_name", T.StringType()),
        T.StructField("confidence_thyroid", T.DecimalType(6, 4)),
        T.StructField("confidence_colon", T.DecimalType(6, 4)),
        T.StructField("confidence_lung", T.DecimalType(6, 4)),
        T.StructField("is_correct", T.BooleanType()),
        T.StructField("predicted_at", _TS),
    ]),
    "pipeline_runs": T.StructType([
        T.StructField("run_id", T.StringType()),
        T.StructField("dag_id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("records_ingested", T.LongType()),
        T.StructField("records_processed", T.LongType()),
        T.StructField("records_predicted", T.LongType()),
        T.StructField("accuracy", T.DecimalType(6, 4)),
        T.StructField("started_at", _TS),
        T.StructField("finished_at", _TS),
    ]),
    "training_epochs": T.StructType([
        T.StructField("train_run_id", T.StringType()),
        T.StructField("epoch", T.IntegerType()),
        T.StructField("loss", T.DoubleType()),
        T.StructField("accuracy", T.DoubleType()),
        T.StructField("val_loss", T.DoubleType()),
        T.StructField("val_accuracy", T.DoubleType()),
        T.StructField("logged_at", _TS),
    ]),
    "classify_requests": T.StructType([
        T.StructField("request_id", T.LongType()),
        T.StructField("submitted_at", _TS),
        T.StructField("received_at", _TS),
        T.StructField("input_text", T.StringType()),
    ]),
    "stop_words": T.StructType([
        T.StructField("word", T.StringType()),
        T.StructField("lang", T.StringType()),
    ]),
    "saved_vocabulary": T.StructType([
        T.StructField("word", T.StringType()),
        T.StructField("token_id", T.IntegerType()),
    ]),
    "saved_weights": T.StructType([
        T.StructField("row_id", T.LongType()),
        T.StructField("tensor", T.StringType()),
        T.StructField("row_no", T.IntegerType()),
        T.StructField("weights", T.ArrayType(T.DoubleType())),
    ]),
}
SCHEMAS["run_updates"] = T.StructType(
    SCHEMAS["pipeline_runs"].fields + [T.StructField("logged_at", _TS)]
)

RUN_COLUMNS = [f.name for f in SCHEMAS["pipeline_runs"].fields]
PREDICTION_COLUMNS = [f.name for f in SCHEMAS["predictions"].fields]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema (no inference)."""
    ensure_utc(spark)
    schema = SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def stop_word_list(stop_words: DataFrame, lang: str | None = None) -> list[str]:
    """The stop-word table as a sorted Python list, for inlining in expressions.

    The list is small by nature; its size is checked so a wrong table can not
    blow up every expression it is inlined into.
    """
    if lang is not None:
        stop_words = stop_words.filter(F.col("lang") == lang)
    rows = (stop_words.select("word").distinct()
            .limit(MAX_STOP_WORDS + 1).collect())
    if len(rows) > MAX_STOP_WORDS:
        raise ValueError(f"stop-word list exceeds {MAX_STOP_WORDS} entries")
    return sorted(r.word for r in rows if r.word is not None)


def load_stop_words(spark: SparkSession, tables_dir: str) -> list[str]:
    return stop_word_list(read_table(spark, tables_dir, "stop_words"))
