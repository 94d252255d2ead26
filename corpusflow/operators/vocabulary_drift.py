"""How much of what each run scores lies outside the words a saved model was trained with."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusflow.functions.text import word_tokens
from corpusflow.operators.text import TOKENS_CTE_SQL

CLASS_SHARES = {0: "thyroid_oov_share", 1: "colon_oov_share", 2: "lung_oov_share"}


def unknown_words(raw: DataFrame, stop_words: Sequence[str], vocabulary: DataFrame) -> DataFrame:
    """``id, label_raw, words, oov`` per record.

    A record's words lie in one partition, so they are counted before anything moves.
    """
    known = vocabulary.select("word", F.lit(True).alias("known")).distinct()
    words = raw.select("id", "label_raw", F.explode_outer(word_tokens("original_text", stop_words)).alias("word"))
    return words.join(known, "word", "left").groupBy("id", "label_raw").agg(
        F.count("word").alias("words"),
        F.count_if(F.col("word").isNotNull() & F.col("known").isNull()).alias("oov"))


def class_vocabulary_drift(pred: DataFrame, raw: DataFrame, stop_words: Sequence[str],
                           vocabulary: DataFrame) -> DataFrame:
    """Per run: its records, their words, and the share of unknown words, overall and per class.

    A record counts once per run however often the run scored it, and deleted records
    don't count.  Shares are null where there are no words.
    """
    scored = pred.select("pipeline_run_id", F.col("processed_record_id").alias("id")).distinct()
    rows = scored.join(unknown_words(raw, stop_words, vocabulary).withColumn("found", F.lit(True)), "id", "left")

    def share(oov, words):
        return F.sum(oov) / F.nullif(F.sum(words), F.lit(0))

    def of_class(label: int, column: str):
        return F.when(F.col("label_raw") == label, F.col(column))

    return rows.groupBy("pipeline_run_id").agg(
        F.count("found").alias("records"),
        F.coalesce(F.sum("words"), F.lit(0)).alias("words"),
        F.coalesce(F.sum("oov"), F.lit(0)).alias("oov_words"),
        share("oov", "words").alias("oov_share"),
        *[share(of_class(k, "oov"), of_class(k, "words")).alias(name) for k, name in CLASS_SHARES.items()])


# --- DuckDB statement of the same result ---

CLASS_VOCABULARY_DRIFT_SQL = "WITH " + TOKENS_CTE_SQL + r""",
sv AS (SELECT list(word) AS known FROM saved_vocabulary),
rec AS (SELECT id, label_raw, len(tokens) AS words, len(list_filter(tokens, lambda x: NOT list_contains(sv.known, x))) AS oov
        FROM tok, sv),
scored AS (SELECT DISTINCT pipeline_run_id, processed_record_id FROM predictions)
SELECT pipeline_run_id, count(rec.id) AS records, CAST(coalesce(sum(words), 0) AS BIGINT) AS words,
       CAST(coalesce(sum(oov), 0) AS BIGINT) AS oov_words, sum(oov) / nullif(sum(words), 0) AS oov_share,
       sum(oov) FILTER (WHERE label_raw = 0) / nullif(sum(words) FILTER (WHERE label_raw = 0), 0) AS thyroid_oov_share,
       sum(oov) FILTER (WHERE label_raw = 1) / nullif(sum(words) FILTER (WHERE label_raw = 1), 0) AS colon_oov_share,
       sum(oov) FILTER (WHERE label_raw = 2) / nullif(sum(words) FILTER (WHERE label_raw = 2), 0) AS lung_oov_share
FROM scored LEFT JOIN rec ON rec.id = scored.processed_record_id
GROUP BY pipeline_run_id
"""
