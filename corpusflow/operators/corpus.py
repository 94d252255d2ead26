"""Reports over the stored corpus: class mix, sources, lengths and terms.

All of them are grouped aggregations with partial (map-side) aggregation.
Per-class rankings use a window with a rank filter, which Spark turns into a
per-partition group limit before the shuffle, so a class with a huge
vocabulary still ships only ``k`` rows per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpusflow.config import MAX_LEN, NUM_WORDS
from corpusflow.functions.text import word_tokens
from corpusflow.operators.text import TOKENS_CTE_SQL, VOCABULARY_CTE_SQL, capped_vocabulary


def label_distribution(raw: DataFrame) -> DataFrame:
    counts = raw.groupBy("label_name").agg(F.count(F.lit(1)).alias("records"))
    total = F.sum("records").over(Window.partitionBy())
    return counts.withColumn("share", F.col("records") / total)


def monthly_ingest_volume(raw: DataFrame) -> DataFrame:
    month = F.trunc(F.to_date("ingested_at"), "month")
    counts = raw.groupBy(month.alias("month"), "label_name").agg(
        F.count(F.lit(1)).alias("records"))
    return counts.withColumn(
        "share", F.col("records") / F.sum("records").over(Window.partitionBy("month")))


def source_file_summary(raw: DataFrame) -> DataFrame:
    return raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("label_raw") == 0).alias("thyroid_records"),
        F.count_if(F.col("label_raw") == 1).alias("colon_records"),
        F.count_if(F.col("label_raw") == 2).alias("lung_records"),
        F.count_if(F.col("original_text") == "").alias("empty_texts"),
        F.max(F.length("original_text")).cast("int").alias("max_text_chars"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"))


def class_examples(raw: DataFrame) -> DataFrame:
    """The first stored record (smallest id) of each class."""
    first = F.min(F.struct("id", "label_name", "original_text"))
    return (raw.groupBy("label_raw").agg(first.alias("f"))
            .select("label_raw", "f.label_name", "f.id", "f.original_text"))


def conflicting_label_texts(raw: DataFrame) -> DataFrame:
    """Texts stored under at least two different labels."""
    return (raw.groupBy("original_text").agg(
                F.count(F.lit(1)).alias("records"),
                F.array_sort(F.collect_set("label_raw")).alias("labels"),
                F.min("id").alias("first_id"))
            .filter(F.size("labels") >= 2))


def token_counts(raw: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    return raw.select("id", "label_raw",
                      F.size(word_tokens("original_text", stop_words)).cast("int").alias("n"))


def token_length_by_class(raw: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Exact count statistics per class, lower median included.

    The median comes from a histogram of token counts per class: its size is
    bounded by the number of distinct counts, not by the number of records.
    """
    counts = token_counts(raw, stop_words)
    hist = counts.groupBy("label_raw", "n").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("label_raw")
    cum = F.sum("c").over(w.orderBy("n").rowsBetween(Window.unboundedPreceding, 0))
    hist = hist.withColumn("cum", cum).withColumn("total", F.sum("c").over(w))
    median = (hist.filter(F.col("cum") >= F.ceil(F.col("total") / 2))
              .groupBy("label_raw").agg(F.min("n").alias("median_tokens")))
    stats = hist.groupBy("label_raw").agg(
        F.sum("c").alias("records"),
        (F.sum(F.col("n") * F.col("c")) / F.sum("c")).alias("mean_tokens"),
        F.min("n").alias("min_tokens"),
        F.max("n").alias("max_tokens"),
        F.coalesce(F.sum(F.when(F.col("n") == 0, F.col("c"))), F.lit(0)).alias("empty_records"))
    return stats.join(median, "label_raw").select(
        "label_raw", F.col("records").cast("long"), F.col("mean_tokens").cast("double"),
        F.col("min_tokens").cast("int"), F.col("median_tokens").cast("int"),
        F.col("max_tokens").cast("int"), F.col("empty_records").cast("long"))


def approx_token_percentiles(raw: DataFrame, stop_words: Sequence[str],
                             accuracy: int = 10_000) -> DataFrame:
    """p50/p90/p99 of token counts per class from a bounded-memory sketch
    (relative rank error 1/accuracy)."""
    counts = token_counts(raw, stop_words)
    pct = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    return (counts.groupBy("label_raw")
            .agg(F.count(F.lit(1)).alias("records"), pct.alias("p"))
            .select("label_raw", "records", F.col("p")[0].cast("int").alias("p50"),
                    F.col("p")[1].cast("int").alias("p90"), F.col("p")[2].cast("int").alias("p99")))


def _top_k(df: DataFrame, group: str, order, k: int, rank_col: str = "rank") -> DataFrame:
    w = Window.partitionBy(group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .filter(F.col(rank_col) <= k)
            .withColumn(rank_col, F.col(rank_col).cast("int")))


def class_word_stats(raw: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Per (class, word): total occurrences and records containing it.

    Two counts that both combine map-side: occurrences over all words, and
    presence over each record's distinct words.  Neither shuffles one row
    per (word, record) pair.
    """
    toks = raw.select("label_raw", word_tokens("original_text", stop_words).alias("t"))
    occ = (toks.select("label_raw", F.explode("t").alias("word"))
           .groupBy("label_raw", "word").agg(F.count(F.lit(1)).alias("term_count")))
    docs = (toks.select("label_raw", F.explode(F.array_distinct("t")).alias("word"))
            .groupBy("label_raw", "word").agg(F.count(F.lit(1)).alias("doc_count")))
    return occ.join(docs, ["label_raw", "word"])


def top_terms_per_class(raw: DataFrame, stop_words: Sequence[str], k: int = 25) -> DataFrame:
    stats = class_word_stats(raw, stop_words)
    docs = raw.groupBy("label_raw").agg(F.count(F.lit(1)).alias("records"))
    top = _top_k(stats, "label_raw", [F.col("term_count").desc(), F.col("word")], k)
    return (top.join(F.broadcast(docs), "label_raw")
            .select("label_raw", "rank", "word", "term_count", "doc_count",
                    (F.col("doc_count") / F.col("records")).alias("doc_share")))


def bigram_counts_per_class(raw: DataFrame, stop_words: Sequence[str], k: int = 25) -> DataFrame:
    toks = raw.select("label_raw", word_tokens("original_text", stop_words).alias("t"))
    pairs = toks.select("label_raw", F.explode(F.arrays_zip(
        F.slice("t", 1, F.greatest(F.size("t") - 1, F.lit(0))).alias("first_word"),
        F.slice("t", 2, F.greatest(F.size("t") - 1, F.lit(0))).alias("second_word"))).alias("b"))
    counts = (pairs.groupBy("label_raw", F.col("b.first_word").alias("first_word"),
                            F.col("b.second_word").alias("second_word"))
              .agg(F.count(F.lit(1)).alias("count")))
    top = _top_k(counts, "label_raw",
                 [F.col("count").desc(), F.col("first_word"), F.col("second_word")], k)
    return top.select("label_raw", "rank", "first_word", "second_word", "count")


def distinctive_terms(raw: DataFrame, stop_words: Sequence[str], k: int = 20,
                      min_docs: int = 5) -> DataFrame:
    """Chi-square of word presence against each class, over-represented words only."""
    stats = class_word_stats(raw, stop_words).select("label_raw", "word", F.col("doc_count").alias("a"))
    classes = raw.groupBy("label_raw").agg(F.count(F.lit(1)).alias("nc"))
    n_total = F.sum("nc").over(Window.partitionBy())
    classes = classes.withColumn("n", n_total)
    per_word = stats.groupBy("word").agg(F.sum("a").alias("df"))
    cells = (stats.join(per_word, "word").join(F.broadcast(classes), "label_raw")
             .select("label_raw", "word",
                     F.col("a").cast("double").alias("A"),
                     (F.col("df") - F.col("a")).cast("double").alias("B"),
                     (F.col("nc") - F.col("a")).cast("double").alias("C"),
                     (F.col("n") - F.col("nc") - (F.col("df") - F.col("a"))).cast("double").alias("D"),
                     F.col("n").cast("double").alias("N"),
                     F.col("df").alias("doc_count")))
    A, B, C, D, N = (F.col(x) for x in "ABCDN")
    denom = (A + B) * (C + D) * (A + C) * (B + D)
    chi2 = F.when(denom == 0, F.lit(0.0)).otherwise(N * (A * D - B * C) * (A * D - B * C) / denom)
    scored = (cells.filter((A * (B + D) > B * (A + C)) & (F.col("doc_count") >= min_docs))
              .withColumn("chi2", chi2))
    top = _top_k(scored, "label_raw", [F.col("chi2").desc(), F.col("word")], k)
    return top.select("label_raw", "rank", "word", F.col("doc_count").cast("long"), "chi2")


def vocabulary_coverage(raw: DataFrame, stop_words: Sequence[str], vocab: DataFrame,
                        num_words: int = NUM_WORDS, max_len: int = MAX_LEN) -> DataFrame:
    """Out-of-vocabulary share of the words of each class, and truncated records."""
    toks = raw.select("id", "label_raw", word_tokens("original_text", stop_words).alias("t"))
    per_rec = toks.groupBy("label_raw").agg(
        F.sum(F.size("t")).alias("tokens"),
        F.count_if(F.size("t") > max_len).alias("truncated_records"))
    occ = toks.select("label_raw", F.explode("t").alias("word"))
    known = occ.join(F.broadcast(capped_vocabulary(vocab, num_words)), "word", "left")
    oov = known.groupBy("label_raw").agg(F.count_if(F.col("token_id").isNull()).alias("oov_tokens"))
    return (per_rec.join(oov, "label_raw", "left")
            .select("label_raw", F.col("tokens").cast("long"),
                    F.coalesce("oov_tokens", F.lit(0)).cast("long").alias("oov_tokens"),
                    F.when(F.col("tokens") > 0, F.coalesce("oov_tokens", F.lit(0)) / F.col("tokens"))
                    .alias("oov_share"),
                    F.col("truncated_records").cast("long")))


def approx_distinct_words_per_class(raw: DataFrame, stop_words: Sequence[str],
                                    rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct word counts per class and (label null) overall."""
    occ = raw.select("label_raw", F.explode(F.array_distinct(
        word_tokens("original_text", stop_words))).alias("word"))
    return (occ.rollup("label_raw")
            .agg(F.approx_count_distinct("word", rsd).alias("distinct_words")))


# --- DuckDB statements of the same results ---

LABEL_DISTRIBUTION_SQL = r"""
SELECT label_name, count(*) AS records, count(*) / sum(count(*)) OVER () AS share
FROM raw_records GROUP BY label_name
"""

MONTHLY_INGEST_VOLUME_SQL = r"""
WITH c AS (
  SELECT CAST(date_trunc('month', timezone('UTC', ingested_at)) AS DATE) AS month, label_name, count(*) AS records
  FROM raw_records GROUP BY 1, 2)
SELECT month, label_name, records, records / sum(records) OVER (PARTITION BY month) AS share FROM c
"""

SOURCE_FILE_SUMMARY_SQL = r"""
SELECT source_file, count(*) AS records,
       count(*) FILTER (WHERE label_raw = 0) AS thyroid_records,
       count(*) FILTER (WHERE label_raw = 1) AS colon_records,
       count(*) FILTER (WHERE label_raw = 2) AS lung_records,
       count(*) FILTER (WHERE original_text = '') AS empty_texts,
       CAST(max(length(original_text)) AS INTEGER) AS max_text_chars,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM raw_records GROUP BY source_file
"""

CLASS_EXAMPLES_SQL = r"""
SELECT label_raw, arg_min(label_name, id) AS label_name, min(id) AS id,
       arg_min(original_text, id) AS original_text
FROM raw_records GROUP BY label_raw
"""

CONFLICTING_LABEL_TEXTS_SQL = r"""
SELECT original_text, count(*) AS records, list_sort(list(DISTINCT label_raw)) AS labels, min(id) AS first_id
FROM raw_records GROUP BY original_text HAVING count(DISTINCT label_raw) >= 2
"""

TOKEN_LENGTH_BY_CLASS_SQL = "WITH " + TOKENS_CTE_SQL + r""",
c AS (SELECT label_raw, len(tokens) AS n FROM tok),
o AS (SELECT label_raw, n, row_number() OVER (PARTITION BY label_raw ORDER BY n) AS rn,
             count(*) OVER (PARTITION BY label_raw) AS cnt FROM c)
SELECT label_raw, count(*) AS records, avg(n) AS mean_tokens, CAST(min(n) AS INTEGER) AS min_tokens,
       CAST(min(n) FILTER (WHERE rn = CAST(ceil(cnt / 2.0) AS BIGINT)) AS INTEGER) AS median_tokens,
       CAST(max(n) AS INTEGER) AS max_tokens, count(*) FILTER (WHERE n = 0) AS empty_records
FROM o GROUP BY label_raw
"""

_CLASS_WORD_STATS_SQL = TOKENS_CTE_SQL + r""",
occ AS (SELECT id, label_raw, unnest(tokens) AS word FROM tok),
per_doc AS (SELECT label_raw, word, id, count(*) AS tf FROM occ GROUP BY ALL),
cws AS (SELECT label_raw, word, sum(tf) AS term_count, count(*) AS doc_count FROM per_doc GROUP BY ALL)
"""

TOP_TERMS_PER_CLASS_SQL = "WITH " + _CLASS_WORD_STATS_SQL + r""",
docs AS (SELECT label_raw, count(*) AS records FROM raw_records GROUP BY 1),
r AS (SELECT *, row_number() OVER (PARTITION BY label_raw ORDER BY term_count DESC, word) AS rank FROM cws)
SELECT r.label_raw, CAST(rank AS INTEGER) AS rank, word, term_count, doc_count, doc_count / records AS doc_share
FROM r JOIN docs USING (label_raw) WHERE rank <= 25
"""

BIGRAM_COUNTS_PER_CLASS_SQL = "WITH " + TOKENS_CTE_SQL + r""",
b AS (SELECT label_raw, tokens[i] AS first_word, tokens[i + 1] AS second_word
      FROM (SELECT label_raw, tokens, unnest(range(1, len(tokens))) AS i FROM tok)),
c AS (SELECT label_raw, first_word, second_word, count(*) AS count FROM b GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY label_raw ORDER BY count DESC, first_word, second_word) AS rank FROM c)
SELECT label_raw, CAST(rank AS INTEGER) AS rank, first_word, second_word, count FROM r WHERE rank <= 25
"""

DISTINCTIVE_TERMS_SQL = "WITH " + _CLASS_WORD_STATS_SQL + r""",
classes AS (SELECT label_raw, count(*) AS nc, sum(count(*)) OVER () AS n FROM raw_records GROUP BY 1),
pw AS (SELECT word, sum(doc_count) AS df FROM cws GROUP BY word),
cells AS (
  SELECT c.label_raw, c.word, CAST(c.doc_count AS DOUBLE) AS A, CAST(pw.df - c.doc_count AS DOUBLE) AS B,
         CAST(k.nc - c.doc_count AS DOUBLE) AS C, CAST(k.n - k.nc - (pw.df - c.doc_count) AS DOUBLE) AS D,
         CAST(k.n AS DOUBLE) AS N, pw.df AS doc_count
  FROM cws c JOIN pw USING (word) JOIN classes k USING (label_raw)),
s AS (
  SELECT *, CASE WHEN (A + B) * (C + D) * (A + C) * (B + D) = 0 THEN 0.0
                 ELSE N * (A * D - B * C) * (A * D - B * C) / ((A + B) * (C + D) * (A + C) * (B + D)) END AS chi2
  FROM cells WHERE A * (B + D) > B * (A + C) AND doc_count >= 5),
r AS (SELECT *, row_number() OVER (PARTITION BY label_raw ORDER BY chi2 DESC, word) AS rank FROM s)
SELECT label_raw, CAST(rank AS INTEGER) AS rank, word, doc_count, chi2 FROM r WHERE rank <= 20
"""

VOCABULARY_COVERAGE_SQL = "WITH " + VOCABULARY_CTE_SQL + r""",
per_rec AS (SELECT label_raw, sum(len(tokens)) AS tokens, count(*) FILTER (WHERE len(tokens) > 500) AS truncated_records
            FROM tok GROUP BY 1),
o AS (SELECT t.label_raw, count(*) FILTER (WHERE v.token_id >= 20000) AS oov_tokens
      FROM occ JOIN tok t USING (id) JOIN vocab v ON v.token = occ.word GROUP BY 1)
SELECT p.label_raw, CAST(p.tokens AS BIGINT) AS tokens, coalesce(o.oov_tokens, 0) AS oov_tokens,
       CASE WHEN p.tokens > 0 THEN coalesce(o.oov_tokens, 0) / p.tokens END AS oov_share, p.truncated_records
FROM per_rec p LEFT JOIN o USING (label_raw)
"""
