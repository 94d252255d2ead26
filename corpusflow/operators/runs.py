"""The run log: upserts, point-in-time views and run reports.

The run table has one row per run and grows by one row a day, so its
reports are small; the upsert is written so that it also holds for a large
update log: updates are reduced per run with ``max(struct(logged_at, ...))``
(map-side), then full-outer joined once with the run table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusflow.functions.text import as_percent
from corpusflow.sources.tables import RUN_COLUMNS

_REPLACED = ["status", "records_ingested", "records_processed", "records_predicted",
             "accuracy", "finished_at"]


def _ts(t: dt.datetime | Column) -> Column:
    return t if isinstance(t, Column) else F.lit(t).cast("timestamp")


def reduce_updates(updates: DataFrame) -> DataFrame:
    """Per run id: the fields of its latest update and the start of its earliest.

    Identical deliveries collapse; arrival order is irrelevant, only
    ``logged_at`` counts.
    """
    u = updates.dropDuplicates()
    return u.groupBy("run_id").agg(
        F.max(F.struct("logged_at", *_REPLACED)).alias("last"),
        F.min(F.struct("logged_at", "dag_id", "started_at")).alias("first"))


def apply_reduced_updates(runs: DataFrame, reduced: DataFrame) -> DataFrame:
    """Upsert: existing runs keep dag_id and started_at; the latest update's
    status, counts, accuracy and finish time replace theirs (nulls included)."""
    j = runs.alias("r").join(reduced.alias("u"), "run_id", "full_outer")
    has_update = F.col("u.last").isNotNull()
    is_new = F.col("r.dag_id").isNull() & F.col("r.started_at").isNull() & F.col("r.status").isNull()
    cols = [F.col("run_id")]
    cols.append(F.when(is_new, F.col("u.first.dag_id")).otherwise(F.col("r.dag_id")).alias("dag_id"))
    for c in _REPLACED[:5]:
        cols.append(F.when(has_update, F.col(f"u.last.{c}")).otherwise(F.col(f"r.{c}")).alias(c))
    cols.append(F.when(is_new, F.col("u.first.started_at")).otherwise(F.col("r.started_at")).alias("started_at"))
    cols.append(F.when(has_update, F.col("u.last.finished_at")).otherwise(F.col("r.finished_at"))
                .alias("finished_at"))
    return j.select(*cols).select(*RUN_COLUMNS)


def merge_run_updates(runs: DataFrame, updates: DataFrame) -> DataFrame:
    return apply_reduced_updates(runs, reduce_updates(updates))


def run_log_as_of(runs: DataFrame, updates: DataFrame, as_of: dt.datetime | Column) -> DataFrame:
    """The run table as it stood at ``as_of``: only updates logged by then."""
    return merge_run_updates(runs, updates.filter(F.col("logged_at") <= _ts(as_of)))


def latest_success(runs: DataFrame) -> DataFrame:
    """One row: the successful run finished last (null finish counts as newest)."""
    cand = runs.filter(F.col("status") == "success")
    key = F.struct(F.col("finished_at").isNull().alias("open"), "finished_at", "run_id", "accuracy")
    return cand.agg(F.max(key).alias("m"))


def latest_success_accuracy(runs: DataFrame) -> DataFrame:
    m = latest_success(runs)
    return m.select(
        F.col("m.run_id").alias("run_id"),
        F.when(F.col("m").isNull(), F.lit(0.0))
        .otherwise((F.col("m.accuracy") * 100).cast("double")).alias("accuracy_pct"))


def overview_kpis(raw: DataFrame, processed: DataFrame, runs: DataFrame) -> DataFrame:
    totals = raw.agg(F.count(F.lit(1)).alias("total_records"))
    proc = processed.agg(F.count(F.lit(1)).alias("processed_records"))
    nruns = runs.agg(F.count(F.lit(1)).alias("total_runs"))
    acc = latest_success_accuracy(runs).select(F.col("accuracy_pct").alias("latest_accuracy_pct"))
    return totals.crossJoin(proc).crossJoin(nruns).crossJoin(acc)


def recent_runs(runs: DataFrame, n: int = 10) -> DataFrame:
    top = runs.orderBy(F.col("started_at").desc(), F.col("run_id").desc()).limit(n)
    # At most n rows: the numbering window runs over the top-n result only.
    w = Window.orderBy(F.col("started_at").desc(), F.col("run_id").desc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "run_id", "status",
        "records_ingested", "records_processed", "records_predicted",
        as_percent("accuracy").alias("accuracy_pct"), "started_at", "finished_at")


def accuracy_trend(runs: DataFrame) -> DataFrame:
    ok = runs.filter((F.col("status") == "success") & F.col("accuracy").isNotNull())
    w = Window.orderBy(F.col("finished_at").asc_nulls_last(), F.col("run_id"))
    # One row per run: the run table is small, so one ordered window is cheap.
    return ok.select(
        F.row_number().over(w).cast("int").alias("seq"), "run_id",
        F.to_date("finished_at").alias("run_date"), as_percent("accuracy").alias("accuracy_pct"),
        "records_predicted")


def stuck_runs(runs: DataFrame, now: dt.datetime | Column, max_hours: float = 24) -> DataFrame:
    t = _ts(now)
    age_s = F.unix_micros(t) - F.unix_micros(F.col("started_at"))
    return (runs.filter((F.col("status") == "running") &
                        (age_s > F.lit(int(max_hours * 3600 * 1_000_000))))
            .select("run_id", "dag_id", "started_at", (age_s / 3.6e9).alias("hours_running")))


def missing_schedule_days(runs: DataFrame) -> DataFrame:
    sched = runs.filter(F.col("run_id").startswith("scheduled__")).select(
        F.try_to_date(F.substring("run_id", 12, 10), "yyyy-MM-dd").alias("d")).filter(F.col("d").isNotNull())
    span = sched.agg(F.min("d").alias("lo"), F.max("d").alias("hi")).filter(F.col("lo").isNotNull())
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("missing_date"))
    return days.join(sched.distinct(), days.missing_date == sched.d, "left_anti")


def run_durations(runs: DataFrame) -> DataFrame:
    secs = (F.unix_micros("finished_at") - F.unix_micros("started_at")) / 1e6
    return runs.groupBy("dag_id", "status").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count("finished_at").alias("finished_runs"),
        F.avg(secs).alias("mean_seconds"),
        F.max(secs).alias("max_seconds"))


# --- DuckDB statements of the same results ---

MERGE_UPDATES_SQL_TEMPLATE = r"""
WITH u AS (SELECT DISTINCT * FROM run_updates WHERE {where}),
red AS (SELECT run_id,
               arg_max(status, logged_at) AS status, arg_max(records_ingested, logged_at) AS records_ingested,
               arg_max(records_processed, logged_at) AS records_processed,
               arg_max(records_predicted, logged_at) AS records_predicted,
               arg_max(accuracy, logged_at) AS accuracy, arg_max(finished_at, logged_at) AS finished_at,
               arg_min(dag_id, logged_at) AS first_dag_id, arg_min(started_at, logged_at) AS first_started_at
        FROM u GROUP BY run_id)
SELECT coalesce(r.run_id, red.run_id) AS run_id,
       CASE WHEN r.run_id IS NULL THEN red.first_dag_id ELSE r.dag_id END AS dag_id,
       CASE WHEN red.run_id IS NULL THEN r.status ELSE red.status END AS status,
       CASE WHEN red.run_id IS NULL THEN r.records_ingested ELSE red.records_ingested END AS records_ingested,
       CASE WHEN red.run_id IS NULL THEN r.records_processed ELSE red.records_processed END AS records_processed,
       CASE WHEN red.run_id IS NULL THEN r.records_predicted ELSE red.records_predicted END AS records_predicted,
       CASE WHEN red.run_id IS NULL THEN r.accuracy ELSE red.accuracy END AS accuracy,
       CASE WHEN r.run_id IS NULL THEN red.first_started_at ELSE r.started_at END AS started_at,
       CASE WHEN red.run_id IS NULL THEN r.finished_at ELSE red.finished_at END AS finished_at
FROM pipeline_runs r FULL OUTER JOIN red ON r.run_id = red.run_id
"""

MERGE_RUN_UPDATES_SQL = MERGE_UPDATES_SQL_TEMPLATE.format(where="true")

LATEST_SUCCESS_ACCURACY_SQL = r"""
WITH c AS (SELECT * FROM pipeline_runs WHERE status = 'success'),
m AS (SELECT arg_max(run_id, (finished_at IS NULL, finished_at, run_id)) AS run_id, count(*) AS n FROM c)
SELECT m.run_id, CASE WHEN m.n = 0 THEN 0.0 ELSE CAST(c.accuracy * 100 AS DOUBLE) END AS accuracy_pct
FROM m LEFT JOIN c ON c.run_id = m.run_id
"""

OVERVIEW_KPIS_SQL = r"""
WITH a AS (""" + LATEST_SUCCESS_ACCURACY_SQL + r""")
SELECT (SELECT count(*) FROM raw_records) AS total_records, (SELECT count(*) FROM raw_records) AS processed_records,
       (SELECT count(*) FROM pipeline_runs) AS total_runs, (SELECT accuracy_pct FROM a) AS latest_accuracy_pct
"""

RECENT_RUNS_SQL = r"""
SELECT CAST(row_number() OVER (ORDER BY started_at DESC, run_id DESC) AS INTEGER) AS rank, run_id, status,
       records_ingested, records_processed, records_predicted,
       CAST(round(accuracy * 100, 2) AS DECIMAL(9,2)) AS accuracy_pct, started_at, finished_at
FROM pipeline_runs ORDER BY started_at DESC, run_id DESC LIMIT 10
"""

ACCURACY_TREND_SQL = r"""
SELECT CAST(row_number() OVER (ORDER BY finished_at ASC NULLS LAST, run_id) AS INTEGER) AS seq, run_id,
       CAST(timezone('UTC', finished_at) AS DATE) AS run_date,
       CAST(round(accuracy * 100, 2) AS DECIMAL(9,2)) AS accuracy_pct, records_predicted
FROM pipeline_runs WHERE status = 'success' AND accuracy IS NOT NULL
"""

MISSING_SCHEDULE_DAYS_SQL = r"""
WITH s AS (SELECT DISTINCT CAST(try_strptime(substr(run_id, 12, 10), '%Y-%m-%d') AS DATE) AS d
           FROM pipeline_runs WHERE starts_with(run_id, 'scheduled__')),
s2 AS (SELECT d FROM s WHERE d IS NOT NULL),
span AS (SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS missing_date FROM s2 HAVING count(*) > 0)
SELECT missing_date FROM span WHERE missing_date NOT IN (SELECT d FROM s2)
"""

RUN_DURATIONS_SQL = r"""
SELECT dag_id, status, count(*) AS runs, count(finished_at) AS finished_runs,
       avg(epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS mean_seconds,
       max(epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS max_seconds
FROM pipeline_runs GROUP BY 1, 2
"""
