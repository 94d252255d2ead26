"""Runnable streaming jobs over the stored tables.

Each job streams one table (``availableNow``: all files there are), waits for the
stream to drain and returns the final result as a DataFrame.  Checkpoint and outputs
stay at ``out``, by default the job's own lasting folder, so the next call goes on
with the files that have arrived since and repeats nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corpusflow.plans import training
from corpusflow.plans.jobs import KEPT_LANDED_ROWS_SQL
from corpusflow.session import ensure_utc, job_dir
from corpusflow.sources.model_store import load_model, save_model
from corpusflow.sources.tables import SCHEMAS, load_stop_words, read_table, table_path
from corpusflow.streaming import ingest_stream, request_streams, run_updates_stream


def table_stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stream over one stored table, which is a Parquet file or a folder of parts.

    All files that are there when a micro-batch starts belong to it, so a landed file
    whose records lie in several parts is judged as a whole, and no part makes the rows
    of another one late.
    """
    ensure_utc(spark)
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(tables_dir, name))
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path)
    reader = spark.readStream.schema(SCHEMAS[name])
    if found.isDirectory():
        return reader.parquet(table_path(tables_dir, name))
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def stream_ingest_abstract_files_job(spark, tables_dir, out=None):
    out = out or job_dir(spark, tables_dir, "stream_ingest_abstract_files")
    q = ingest_stream.run_ingest_stream(table_stream(spark, tables_dir, "abstract_rows"), out, f"{out}/_checkpoint")
    q.awaitTermination()
    return ingest_stream.ingested_records(spark, out).select(
        "source_file", "line_no", "original_text", "label_raw", "label_name")


def stream_merge_run_updates_job(spark, tables_dir, out=None):
    out = out or job_dir(spark, tables_dir, "stream_merge_run_updates")
    q = run_updates_stream.run_updates_stream(table_stream(spark, tables_dir, "run_updates"),
                                              f"{out}/state", f"{out}/_checkpoint")
    q.awaitTermination()
    return run_updates_stream.current_runs(read_table(spark, tables_dir, "pipeline_runs"), f"{out}/state")


def classify_request_stream_job(spark, tables_dir, out=None):
    """Answer requests with the model that answers them in batches: trained on all records."""
    raw, sw = read_table(spark, tables_dir, "raw_records"), load_stop_words(spark, tables_dir)
    out = out or job_dir(spark, tables_dir, "classify_request_stream")
    save_model(*training.train_on(raw, sw), f"{out}/model")
    saved = load_model(spark, f"{out}/model")
    q = request_streams.run_classify_stream(table_stream(spark, tables_dir, "classify_requests"), saved.model, sw,
                                            out, f"{out}/_checkpoint")
    q.awaitTermination()
    return request_streams.answers(spark, out)


def stream_request_volume_windows_job(spark, tables_dir, out=None):
    out = out or job_dir(spark, tables_dir, "stream_request_volume_windows")
    q = request_streams.run_volume_stream(table_stream(spark, tables_dir, "classify_requests"), out,
                                          f"{out}/_checkpoint")
    q.awaitTermination()
    return request_streams.window_counts(spark, out, read_table(spark, tables_dir, "classify_requests"))


# --- DuckDB statements of the final results ---

STREAM_INGEST_ABSTRACT_FILES_SQL = KEPT_LANDED_ROWS_SQL + r"""
SELECT source_file, line_no, original_text, label_raw, label_name FROM kept
"""

STREAM_REQUEST_VOLUME_WINDOWS_SQL = r"""
SELECT date_trunc('hour', timezone('UTC', submitted_at)) AT TIME ZONE 'UTC' AS window_start,
       (date_trunc('hour', timezone('UTC', submitted_at)) + INTERVAL 1 HOUR) AT TIME ZONE 'UTC' AS window_end,
       count(*) AS requests,
       count(*) FILTER (WHERE input_text IS NULL OR length(regexp_replace(input_text,
         '^[\s\x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) = 0) AS blank_requests
FROM classify_requests GROUP BY 1, 2
"""
