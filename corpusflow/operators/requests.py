"""Reports over ad-hoc classification requests: latency and frequent texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpusflow.functions.text import strip_text
from corpusflow.operators.ids import rank_within_groups


def request_key(text: str = "input_text"):
    """Texts compared case-insensitively after stripping edge white space."""
    return F.lower(strip_text(text))


def request_latency_daily(requests: DataFrame) -> DataFrame:
    """Per arrival day: counts, late arrivals, exact lower median and max delay.

    The median is taken from a global range-partitioned numbering, so a busy
    day is spread over many tasks rather than sorted in one.
    """
    d = requests.select(
        "request_id", F.to_date("received_at").alias("day"),
        ((F.unix_micros("received_at") - F.unix_micros("submitted_at")) / 1e6).alias("delay"))
    stats = d.groupBy("day").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("delay") > 60).alias("late_requests"),
        F.max("delay").alias("max_delay_s"))
    ranked = rank_within_groups(d, "day", ["delay", "request_id"], rank_col="pos")
    median = (ranked.join(F.broadcast(stats.select("day", "requests")), "day")
              .filter(F.col("pos") == F.ceil(F.col("requests") / 2))
              .select("day", F.col("delay").alias("median_delay_s")))
    return stats.join(median, "day").select("day", "requests", "late_requests",
                                             "median_delay_s", "max_delay_s")


def frequent_request_texts(requests: DataFrame, k: int = 10) -> DataFrame:
    keyed = requests.select(request_key().alias("text_key")).filter(
        F.col("text_key").isNotNull() & (F.col("text_key") != ""))
    counts = keyed.groupBy("text_key").agg(F.count(F.lit(1)).alias("requests"))
    total = keyed.agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.col("requests").desc(), F.col("text_key")).limit(k)
    # k rows: numbering them in one task is free.
    w = Window.orderBy(F.col("requests").desc(), F.col("text_key"))
    return (top.crossJoin(F.broadcast(total))
            .select(F.row_number().over(w).cast("int").alias("rank"), "text_key", "requests",
                    (F.col("requests") / F.col("n")).alias("share")))


def approx_frequent_request_texts(requests: DataFrame, min_share: float = 0.01,
                                  error: float = 0.001) -> DataFrame:
    """Keys with at least ``min_share`` of all requests, in one pass with bounded memory.

    The frequent-items sketch overstates a count by at most 3.5 / (4 / 3 * tracked
    keys) of all rows.  ``5 / error`` tracked keys keep that well below ``error``, so
    keys under ``min_share - error`` never reach the threshold and no key above
    ``min_share`` misses it.
    """
    keyed = requests.select(request_key().alias("text_key")).filter(
        F.col("text_key").isNotNull() & (F.col("text_key") != ""))
    most = int(1 / (min_share - error)) + 1
    found = keyed.agg(F.count(F.lit(1)).alias("n"),
                      F.expr(f"approx_top_k(text_key, {most}, {int(5 / error)})").alias("top"))
    return (found.select("n", F.inline("top"))
            .filter(F.col("count") >= min_share * F.col("n"))
            .select(F.col("item").alias("text_key"), F.col("count").alias("requests")))


# --- DuckDB statements of the same results ---

_KEY_SQL = ("lower(regexp_replace(input_text, '^[\\s\\x1c-\\x1f\\x85\\xa0\\x{1680}\\x{2000}-\\x{200a}"
            "\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+|[\\s\\x1c-\\x1f\\x85\\xa0\\x{1680}"
            "\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+$', '', 'g'))")

REQUEST_LATENCY_DAILY_SQL = r"""
WITH d AS (SELECT request_id, CAST(timezone('UTC', received_at) AS DATE) AS day,
                  (epoch_us(received_at) - epoch_us(submitted_at)) / 1e6 AS delay FROM classify_requests),
o AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY delay, request_id) AS pos,
             count(*) OVER (PARTITION BY day) AS n FROM d)
SELECT day, count(*) AS requests, count(*) FILTER (WHERE delay > 60) AS late_requests,
       min(delay) FILTER (WHERE pos = CAST(ceil(n / 2.0) AS BIGINT)) AS median_delay_s, max(delay) AS max_delay_s
FROM o GROUP BY day
"""

FREQUENT_REQUEST_TEXTS_SQL = r"""
WITH k AS (SELECT """ + _KEY_SQL + r""" AS text_key FROM classify_requests),
c AS (SELECT text_key, count(*) AS requests FROM k WHERE text_key IS NOT NULL AND text_key <> '' GROUP BY 1),
t AS (SELECT sum(requests) AS n FROM c)
SELECT CAST(row_number() OVER (ORDER BY requests DESC, text_key) AS INTEGER) AS rank, text_key, requests,
       requests / n AS share
FROM c, t ORDER BY requests DESC, text_key LIMIT 10
"""
