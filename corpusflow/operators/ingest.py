"""Landing-file validation and the raw-table loader.

A landed file is judged as a whole: its header must name the required
columns, rows missing text or label are dropped, and one unexpected label
rejects the entire file before any of it is written.  Every per-file verdict
is a single grouped aggregation (partial aggregation first), so a file that
holds a third of all rows is still spread over many tasks.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusflow.config import CLASS_NAMES, LABEL_COLUMN, REQUIRED_COLUMNS, TEXT_COLUMN
from corpusflow.functions.text import decode_label, null_if_marker, parse_label, strip_text
from corpusflow.operators.ids import assign_dense_ids
from corpusflow.session import broadcast_if_small
from corpusflow.sources.csv_files import PLACE, csv_scan
from corpusflow.sources.tables import SCHEMAS

log = logging.getLogger(__name__)

# Files whose verdicts are broadcast to the rows; more files use a shuffle join.
MAX_BROADCAST_FILES = 200_000


class ValidationError(ValueError):
    """A corpus failed a load check (missing columns or unexpected labels)."""


def require_columns(columns: list[str], required=REQUIRED_COLUMNS) -> None:
    """Raise naming the missing and the available columns (case-sensitive)."""
    missing = [c for c in required if c not in columns]
    if missing:
        raise ValidationError(
            f"missing required columns: {missing}; available columns: {list(columns)}")


def header_fields(header: Column | str) -> Column:
    """Header split on commas, enclosing double quotes removed from each field."""
    h = F.col(header) if isinstance(header, str) else header
    return F.transform(F.split(h, ",", -1),
                       lambda f: F.regexp_replace(f, r'(?s)^"(.*)"$', "$1"))


def missing_required(fields: Column) -> Column:
    req = F.array(*[F.lit(c) for c in REQUIRED_COLUMNS])
    return F.filter(req, lambda r: ~F.array_contains(fields, r))


def file_header_check(abstract_rows: DataFrame) -> DataFrame:
    """One row per landed file: header fields, missing required ones, verdict."""
    per_file = abstract_rows.groupBy("source_file").agg(F.min("header").alias("header"))
    fields = header_fields("header")
    return (per_file
            .select("source_file", fields.alias("available"))
            .withColumn("missing", missing_required(F.col("available")))
            .withColumn("header_ok", F.size("missing") == 0))


def judged_rows(abstract_rows: DataFrame) -> DataFrame:
    """Distinct landed rows with their null, label and header verdicts.

    Identical rows count once.  Every column is per row, so this is narrow
    apart from the de-duplication shuffle.
    """
    rows = abstract_rows.dropDuplicates()
    text = null_if_marker(TEXT_COLUMN)
    label = null_if_marker(LABEL_COLUMN)
    return (rows
            .withColumn("header_ok", F.size(missing_required(header_fields("header"))) == 0)
            .withColumn("null_row", text.isNull() | label.isNull())
            .withColumn("label_int", parse_label(LABEL_COLUMN))
            .withColumn("bad_label", ~F.col("null_row") & (
                F.col("label_int").isNull() | ~F.col("label_int").isin(*CLASS_NAMES))))


def file_label_violations(abstract_rows: DataFrame) -> DataFrame:
    """Invalid label values (as stored) per file whose header passes."""
    rows = judged_rows(abstract_rows)
    return (rows.filter(F.col("header_ok") & F.col("bad_label"))
            .groupBy("source_file", F.col(LABEL_COLUMN).alias("label"))
            .agg(F.count(F.lit(1)).alias("rows")))


def ingest_file_report(abstract_rows: DataFrame, judged: DataFrame | None = None) -> DataFrame:
    """Per landed file: accepted or why not, and its row counts."""
    rows = judged if judged is not None else judged_rows(abstract_rows)
    kept = ~F.col("null_row")
    agg = rows.groupBy("source_file").agg(
        F.bool_and("header_ok").alias("header_ok"),
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col("null_row")).alias("nulls"),
        F.count_if(F.col("bad_label")).alias("bad"),
        *[F.count_if(kept & (F.col("label_int") == k)).alias(f"n{k}") for k in CLASS_NAMES],
    )
    status = (F.when(~F.col("header_ok"), "missing_columns")
              .when(F.col("bad") > 0, "bad_labels").otherwise("accepted"))
    accepted = status == "accepted"
    zero = F.lit(0).cast("long")
    return agg.select(
        "source_file",
        status.alias("status"),
        "rows_read",
        F.when(F.col("header_ok"), F.col("nulls")).otherwise(zero).alias("rows_dropped"),
        F.when(accepted, F.col("rows_read") - F.col("nulls")).otherwise(zero).alias("rows_inserted"),
        *[F.when(accepted, F.col(f"n{k}")).otherwise(zero).alias(f"{name}_rows")
          for k, name in zip(CLASS_NAMES, ("thyroid", "colon", "lung"))],
    )


def accepted_records(abstract_rows: DataFrame, report: DataFrame | None = None,
                     judged: DataFrame | None = None) -> DataFrame:
    """Kept rows of accepted files, text stripped and labels named (no ids yet)."""
    rows = judged if judged is not None else judged_rows(abstract_rows)
    report = report if report is not None else ingest_file_report(abstract_rows, rows)
    accepted = broadcast_if_small(
        report.filter(F.col("status") == "accepted").select("source_file"),
        MAX_BROADCAST_FILES)
    return (rows.filter(~F.col("null_row"))
            .join(accepted, "source_file", "left_semi")
            .select(
                "source_file", "line_no",
                strip_text(TEXT_COLUMN).alias("original_text"),
                F.col("label_int").alias("label_raw"),
                decode_label("label_int", CLASS_NAMES).alias("label_name"),
                # tie-breaks for the id order when a line was landed twice with
                # different content
                F.col(TEXT_COLUMN).alias("__t"), F.col(LABEL_COLUMN).alias("__l"),
                F.col("extra_field").alias("__e"), F.col("received_at").alias("__r")))


def ingest_abstract_files(abstract_rows: DataFrame, load_time: dt.datetime | Column,
                          report: DataFrame | None = None, judged: DataFrame | None = None) -> DataFrame:
    """The raw table: ids 1..n by (source_file, line_no), load time ``load_time``."""
    at = load_time if isinstance(load_time, Column) else F.lit(load_time).cast("timestamp")
    recs = accepted_records(abstract_rows, report, judged)
    numbered = assign_dense_ids(
        recs, ["source_file", "line_no", "__t", "__l", "__e", "__r"], id_col="id")
    return numbered.select("id", "source_file", "original_text", "label_raw",
                           "label_name", at.alias("ingested_at"))


def file_drop_day(source_file: Column | str) -> Column:
    """Date written as .../YYYY/MM/DD/<file> in the path; null if absent or invalid."""
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    pattern = r"(?:^|/)([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]*$"
    y, m, d = (F.regexp_extract(c, pattern, i) for i in (1, 2, 3))
    return F.when(c.rlike(pattern), F.try_to_date(F.concat_ws("-", y, m, d), "yyyy-MM-dd"))


def late_file_arrivals(abstract_rows: DataFrame) -> DataFrame:
    """Landed files that arrived after the drop day in their path."""
    per_file = abstract_rows.groupBy("source_file").agg(
        F.min("received_at").alias("received_at"), F.count(F.lit(1)).alias("rows"))
    out = per_file.select(
        "source_file",
        file_drop_day("source_file").alias("drop_day"),
        F.to_date("received_at").alias("arrival_day"),
        "rows")
    return (out.filter(F.col("arrival_day") > F.col("drop_day"))
            .select("source_file", "drop_day", "arrival_day",
                    F.datediff("arrival_day", "drop_day").cast("int").alias("days_late"),
                    "rows"))


# --- DuckDB statements of the same results, used as independent checks ---

_JUDGED_ROWS_SQL = r"""
distinct_rows AS (SELECT DISTINCT * FROM abstract_rows),
judged AS (
  SELECT *,
    len(list_filter(['medical_abstract', 'condition_label'],
        lambda r: NOT list_contains(list_transform(string_split(header, ','),
                  lambda f: regexp_replace(f, '^"(.*)"$', '\1', 's')), r))) = 0 AS header_ok,
    (medical_abstract IS NULL OR medical_abstract IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')
     OR condition_label IS NULL OR condition_label IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')) AS null_row,
    CASE WHEN regexp_full_match(trim(condition_label, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN trunc(CAST(trim(condition_label, ' ') AS DOUBLE)) END AS label_num
  FROM distinct_rows),
flagged AS (
  SELECT *, (NOT null_row AND (label_num IS NULL OR label_num NOT IN (0, 1, 2))) AS bad_label
  FROM judged)
"""

FILE_HEADER_CHECK_SQL = r"""
WITH per_file AS (
  SELECT source_file,
         list_transform(string_split(min(header), ','),
                        lambda f: regexp_replace(f, '^"(.*)"$', '\1', 's')) AS available
  FROM abstract_rows GROUP BY source_file)
SELECT source_file, available,
       list_filter(['medical_abstract', 'condition_label'], lambda r: NOT list_contains(available, r)) AS missing,
       len(list_filter(['medical_abstract', 'condition_label'], lambda r: NOT list_contains(available, r))) = 0 AS header_ok
FROM per_file
"""

FILE_LABEL_VIOLATIONS_SQL = "WITH " + _JUDGED_ROWS_SQL + r"""
SELECT source_file, condition_label AS label, count(*) AS rows
FROM flagged WHERE header_ok AND bad_label
GROUP BY source_file, condition_label
"""

INGEST_FILE_REPORT_SQL = "WITH " + _JUDGED_ROWS_SQL + r""",
agg AS (
  SELECT source_file, bool_and(header_ok) AS header_ok, count(*) AS rows_read,
         count(*) FILTER (WHERE null_row) AS nulls, count(*) FILTER (WHERE bad_label) AS bad,
         count(*) FILTER (WHERE NOT null_row AND label_num = 0) AS n0,
         count(*) FILTER (WHERE NOT null_row AND label_num = 1) AS n1,
         count(*) FILTER (WHERE NOT null_row AND label_num = 2) AS n2
  FROM flagged GROUP BY source_file),
st AS (
  SELECT *, CASE WHEN NOT header_ok THEN 'missing_columns' WHEN bad > 0 THEN 'bad_labels'
                 ELSE 'accepted' END AS status FROM agg)
SELECT source_file, status, rows_read,
       CASE WHEN header_ok THEN nulls ELSE 0 END AS rows_dropped,
       CASE WHEN status = 'accepted' THEN rows_read - nulls ELSE 0 END AS rows_inserted,
       CASE WHEN status = 'accepted' THEN n0 ELSE 0 END AS thyroid_rows,
       CASE WHEN status = 'accepted' THEN n1 ELSE 0 END AS colon_rows,
       CASE WHEN status = 'accepted' THEN n2 ELSE 0 END AS lung_rows
FROM st
"""

LATE_FILE_ARRIVALS_SQL = r"""
WITH per_file AS (
  SELECT source_file, min(received_at) AS received_at, count(*) AS rows
  FROM abstract_rows GROUP BY source_file),
dated AS (
  SELECT source_file, rows,
         try_strptime(regexp_extract(source_file, '(?:^|/)([0-9]{4}/[0-9]{2}/[0-9]{2})/[^/]*$', 1), '%Y/%m/%d')::DATE AS drop_day,
         CAST(timezone('UTC', received_at) AS DATE) AS arrival_day
  FROM per_file)
SELECT source_file, drop_day, arrival_day, CAST(date_diff('day', drop_day, arrival_day) AS INTEGER) AS days_late, rows
FROM dated WHERE arrival_day > drop_day
"""


def load_labelled_csv(spark, path: str) -> DataFrame:
    """Read and validate a labelled CSV corpus (``medical_abstract``, ``condition_label``).

    Missing file: ``FileNotFoundError``.  Missing required column (case
    matters): ``ValidationError`` naming missing and available columns.  Rows
    with null text or label (CSV null markers included) are dropped and
    counted; any other label that is not 0, 1 or 2 after truncation fails the
    whole load with "Unexpected label values".  Text is edge-stripped.
    """
    return _checked_csv(csv_scan(spark, path)).select(TEXT_COLUMN, LABEL_COLUMN)


def _checked_csv(df: DataFrame) -> DataFrame:
    """The valid records of ``load_labelled_csv`` with their place in the files."""
    require_columns([c for c in df.columns if c not in PLACE])
    rows = df.select(null_if_marker(TEXT_COLUMN).alias(TEXT_COLUMN), F.col(LABEL_COLUMN).alias("__label"),
                     parse_label(LABEL_COLUMN).alias(LABEL_COLUMN), *PLACE)
    present = F.col(TEXT_COLUMN).isNotNull() & null_if_marker("__label").isNotNull()
    known = F.coalesce(F.col(LABEL_COLUMN).isin(*CLASS_NAMES), F.lit(False))
    counts = rows.agg(F.count(F.lit(1)).alias("read"), F.count_if(present).alias("kept"),
                      F.count_if(present & ~known).alias("bad"),
                      *[F.count_if(present & (F.col(LABEL_COLUMN) == k)).alias(f"class_{k}") for k in CLASS_NAMES]).first()
    if counts.bad:
        found = [r[0] for r in rows.where(present & ~known).select("__label").distinct().limit(20).collect()]
        raise ValidationError(f"Unexpected label values: {found}")
    log.info("rows read %s, dropped %s, kept %s; per class %s", counts["read"], counts["read"] - counts.kept, counts.kept,
             {name: counts[f"class_{k}"] for k, name in CLASS_NAMES.items()})
    return rows.where(present).select(strip_text(TEXT_COLUMN).alias(TEXT_COLUMN), LABEL_COLUMN, *PLACE)


def load_csv_corpus(spark, path: str, raw_table: str, load_time: dt.datetime | None = None) -> DataFrame:
    """Replace the raw table at ``raw_table`` by the records of one labelled CSV corpus.

    ``path`` is a file or a folder of parts in order.  Nothing is written unless all records
    pass (see ``load_labelled_csv``).  Ids are 1..n in file order, so a rerun gives the same table.
    """
    at = load_time or dt.datetime.now(dt.timezone.utc)
    # Checking, numbering and writing each read the records; the files are parsed once.
    scanned = csv_scan(spark, path).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        numbered = assign_dense_ids(_checked_csv(scanned), PLACE, id_col="id")
    finally:
        scanned.unpersist()
    numbered.select("id", F.lit(path.rstrip("/").rsplit("/", 1)[-1]).alias("source_file"),
                    F.col(TEXT_COLUMN).alias("original_text"), F.col(LABEL_COLUMN).alias("label_raw"),
                    decode_label(LABEL_COLUMN, CLASS_NAMES).alias("label_name"),
                    F.lit(at).cast("timestamp").alias("ingested_at")).write.mode("overwrite").parquet(raw_table)
    return spark.read.schema(SCHEMAS["raw_records"]).parquet(raw_table)


def drop_null_records(df: DataFrame, text: str = TEXT_COLUMN, label: str = LABEL_COLUMN
                      ) -> tuple[DataFrame, DataFrame]:
    """Rows with text and label present (CSV null markers count as missing),
    and a one-row frame counting the rows dropped.  Blank-only text is kept."""
    present = null_if_marker(text).isNotNull() & null_if_marker(label).isNotNull()
    kept = df.filter(present)
    dropped = df.agg(F.count_if(~present).alias("rows_dropped"))
    return kept, dropped
