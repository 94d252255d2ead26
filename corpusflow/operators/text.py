"""Cleaning, vocabulary, encoding and padding of record texts.

Cleaning is one built-in expression per row (lower, regexp_extract_all,
filter), so it is narrow and codegen'd.  The vocabulary is a grouped
aggregation over exploded words; encoding looks words up in the capped
vocabulary, whose size is bounded by the cap and is therefore broadcast.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusflow.config import MAX_LEN, NUM_CLASSES, NUM_WORDS, OOV_ID, OOV_TOKEN, PAD_ID
from corpusflow.functions.text import clean_text, token_count, word_tokens
from corpusflow.operators.ids import assign_dense_ids
from corpusflow.session import ship_package


def _ts(t: dt.datetime | Column) -> Column:
    return t if isinstance(t, Column) else F.lit(t).cast("timestamp")


def with_tokens(raw: DataFrame, stop_words: Sequence[str], text: str = "original_text",
                out: str = "tokens") -> DataFrame:
    return raw.withColumn(out, word_tokens(text, stop_words))


def processed_records(raw: DataFrame, stop_words: Sequence[str],
                      processed_at: dt.datetime | Column) -> DataFrame:
    """One processed row per raw row: clean text, token count, processing time."""
    tokens = word_tokens("original_text", stop_words)
    return raw.select(
        F.col("id"),
        F.col("id").alias("raw_record_id"),
        F.array_join(tokens, " ").alias("clean_text"),
        token_count(tokens).alias("token_count"),
        _ts(processed_at).alias("processed_at"))


def preprocess_metrics(processed: DataFrame) -> DataFrame:
    """Rows processed and average token count (half-even to 2 places)."""
    return processed.agg(
        F.count(F.lit(1)).alias("rows_processed"),
        F.bround(F.avg("token_count"), 2).alias("avg_token_count"))


def scoring_input(raw: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Scoring input: clean text and true label per record, numbered by id."""
    base = raw.select(F.col("id").alias("processed_record_id"),
                      clean_text("original_text", stop_words).alias("clean_text"),
                      F.col("label_raw").alias("true_label"))
    return assign_dense_ids(base, ["processed_record_id"], id_col="seq").select(
        "processed_record_id", "clean_text", "true_label", "seq")


def exploded_words(raw: DataFrame, stop_words: Sequence[str], keep: Sequence[str] = ("id",)
                   ) -> DataFrame:
    """One row per word occurrence: ``keep`` columns, ``pos`` and ``word``."""
    return raw.select(*keep, F.posexplode(word_tokens("original_text", stop_words))
                      .alias("pos", "word"))


def fit_vocabulary(raw: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Every distinct word with its total count and id, plus the OOV row.

    Ids start at 2 by descending count; ties go to the word that appears
    first (smallest record id, then position).  The ranking is a range
    partitioned numbering, never a single-task window.
    """
    # Record and position in one number, which Spark can aggregate without sorting all words.
    # Records without an id come first.
    start = F.coalesce(F.col("id").cast("decimal(20,0)"), F.lit(str(-2**63 - 1)).cast("decimal(20,0)")) * F.lit(2**31)
    words = exploded_words(raw.withColumn("start", start), stop_words, ["start"])
    stats = words.groupBy("word").agg(
        F.count(F.lit(1)).alias("term_count"),
        F.min(F.col("start") + F.col("pos")).alias("first"))
    ranked = assign_dense_ids(stats, [F.col("term_count").desc(), F.col("first")], id_col="rank")
    vocab = ranked.select(F.col("word").alias("token"),
                          (F.col("rank") + 1).cast("int").alias("token_id"),
                          F.col("term_count").cast("long"))
    oov = raw.sparkSession.createDataFrame(
        [(OOV_TOKEN, OOV_ID, 0)], "token string, token_id int, term_count bigint")
    return vocab.unionByName(oov)


def capped_vocabulary(vocab: DataFrame, num_words: int = NUM_WORDS) -> DataFrame:
    """Words that encode to their own id: 2 <= token_id < num_words.

    At most ``num_words - 2`` rows whatever the corpus size, which is what
    makes broadcasting it safe.
    """
    return (vocab.filter((F.col("token_id") >= 2) & (F.col("token_id") < num_words))
            .select(F.col("token").alias("word"), "token_id"))


def encode_tokens(raw: DataFrame, stop_words: Sequence[str], vocab: DataFrame,
                  num_words: int = NUM_WORDS, key: str = "id") -> DataFrame:
    """``(key, token_ids)``: words to ids in order, unknown and capped words to 1.

    An empty clean text gives ``[]``.  The capped vocabulary, fewer than ``num_words``
    words, is sent to every worker once, and texts are encoded where they lie.
    """
    spark = raw.sparkSession
    ship_package(spark)
    known = spark.sparkContext.broadcast(
        {r["word"]: r["token_id"] for r in capped_vocabulary(vocab, num_words).collect()})

    @F.pandas_udf("array<int>")
    def encoded(texts: pd.Series) -> pd.Series:
        ids = known.value
        return texts.map(lambda words: [ids.get(w, OOV_ID) for w in words])

    return raw.select(key, encoded(word_tokens("original_text", stop_words)).alias("token_ids"))


def pad_sequence(ids: Column | str, max_len: int = MAX_LEN) -> Column:
    """Left-pad with 0 to ``max_len``; longer sequences keep their last ids."""
    c = F.col(ids) if isinstance(ids, str) else ids
    padded = F.concat(F.array_repeat(F.lit(PAD_ID), max_len), c)
    return F.slice(padded, -max_len, max_len).cast("array<int>")


def encode_and_pad(raw: DataFrame, stop_words: Sequence[str], vocab: DataFrame,
                   num_words: int = NUM_WORDS, max_len: int = MAX_LEN) -> DataFrame:
    enc = encode_tokens(raw, stop_words, vocab, num_words)
    return enc.select("id", "token_ids", pad_sequence("token_ids", max_len).alias("padded"))


def one_hot(label: Column | str, k: int = NUM_CLASSES) -> Column:
    """Label index to a ``k``-wide float indicator."""
    c = F.col(label) if isinstance(label, str) else label
    return F.transform(F.sequence(F.lit(0), F.lit(k - 1)),
                       lambda i: (i == c).cast("float"))


def one_hot_labels(raw: DataFrame) -> DataFrame:
    return raw.select("id", one_hot("label_raw").alias("target"))


# --- DuckDB statements of the same results ---

# Clean-text tokens of every raw record (U+0130 is lowercased as Java does).
TOKENS_CTE_SQL = r"""
sw AS (SELECT list(word) AS w FROM stop_words),
tok AS (
  SELECT r.*, coalesce(list_filter(
           regexp_extract_all(lower(replace(r.original_text, 'İ', 'i' || chr(775))), '[a-z]+'),
           lambda x: NOT list_contains(sw.w, x)), []) AS tokens
  FROM raw_records r, sw)
"""

PREPROCESS_METRICS_SQL = "WITH " + TOKENS_CTE_SQL + r"""
SELECT count(*) AS rows_processed, round_even(avg(len(tokens)), 2) AS avg_token_count FROM tok
"""

SCORING_INPUT_SQL = "WITH " + TOKENS_CTE_SQL + r"""
SELECT id AS processed_record_id, array_to_string(tokens, ' ') AS clean_text,
       label_raw AS true_label, row_number() OVER (ORDER BY id) AS seq
FROM tok
"""

VOCABULARY_CTE_SQL = TOKENS_CTE_SQL + r""",
occ AS (SELECT id, unnest(tokens) AS word, generate_subscripts(tokens, 1) AS pos FROM tok),
stats AS (SELECT word, count(*) AS term_count, min(id * 1000000 + pos) AS first_key FROM occ GROUP BY word),
vocab AS (
  SELECT word AS token, CAST(1 + row_number() OVER (ORDER BY term_count DESC, first_key) AS INTEGER) AS token_id,
         term_count FROM stats)
"""

FIT_VOCABULARY_SQL = "WITH " + VOCABULARY_CTE_SQL + r"""
SELECT token, token_id, term_count FROM vocab
UNION ALL SELECT '<OOV>', 1, 0
"""

ENCODE_AND_PAD_SQL = "WITH " + VOCABULARY_CTE_SQL + r""",
enc AS (
  SELECT o.id, list(CASE WHEN v.token_id < 20000 THEN v.token_id ELSE 1 END ORDER BY o.pos) AS ids
  FROM occ o JOIN vocab v ON v.token = o.word GROUP BY o.id),
full_ids AS (SELECT t.id, CAST(coalesce(e.ids, []) AS INTEGER[]) AS ids FROM tok t LEFT JOIN enc e ON e.id = t.id)
SELECT id, ids AS token_ids,
       CAST(CASE WHEN len(ids) >= 500 THEN ids[len(ids) - 499:]
            ELSE list_concat(list_transform(range(500 - len(ids)), lambda i: 0), ids) END AS INTEGER[]) AS padded
FROM full_ids
"""

ONE_HOT_LABELS_SQL = r"""
SELECT id, [CASE WHEN label_raw = 0 THEN 1.0 ELSE 0.0 END,
            CASE WHEN label_raw = 1 THEN 1.0 ELSE 0.0 END,
            CASE WHEN label_raw = 2 THEN 1.0 ELSE 0.0 END]::FLOAT[] AS target
FROM raw_records
"""
