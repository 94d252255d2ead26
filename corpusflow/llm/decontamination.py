"""Benchmark decontamination: a prefix-filtered containment join of word shingles.

Every benchmark item is cut into windows of 13 words (a shorter item is one window).
A window occurs in a document only if all of its shingles do, so it is enough to join
on one of them: shingles are ordered by how often the corpus holds them and the rarest
one of each window is its prefix.  A match fixes where the window would have to start;
starts outside the document are dropped (length and positional bounds), and the
remaining candidates are compared word by word.

Cases: null texts and texts without words hold nothing and are not contaminated; null,
empty and repeated benchmark items are allowed (equal windows are matched once and
credited to each item); a null item id counts as an item but has no place in the list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.llm.common import ascii_lower, let, read, stored

WINDOW = 13
SHINGLE = 5
# A document is contaminated if at least one word in this many lies in a benchmark window.
CONTAMINATED_ONE_IN = 20
_NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def word_list(text: Column) -> Column:
    """Lower-cased runs of letters, digits and non-ASCII characters."""
    spaced = F.btrim(F.regexp_replace(ascii_lower(F.coalesce(text, F.lit(""))), _NOT_WORD, " "))
    return F.when(spaced == "", F.array().cast("array<string>")).otherwise(F.split(spaced, " "))


def _starts(words: Column, size: Column) -> Column:
    """Where runs of ``size`` words start (from 0)."""
    starts = F.when(F.size(words) >= size, F.sequence(F.lit(0), F.size(words) - size))
    return F.coalesce(starts, F.array().cast("array<int>"))


def _shingles(words: Column, size: Column, most: int = SHINGLE) -> Column:
    """The runs of ``size`` words (at most ``most``) as hashes over word hashes, which are made once.

    A run that is the whole text may be shorter: places after its end are null and leave the hash as it is.
    """
    return let(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: F.transform(
        _starts(hashes, size), lambda i: F.struct(
            i.alias("at"), F.xxhash64(*[F.get(hashes, i + k) for k in range(most)]).alias("shingle"))))


def item_windows(items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct windows ``(window_id, words)`` and ``(window_id, item_id)`` for each item."""
    words = items.select("item_id", word_list(F.col("text")).alias("words")).where(F.size("words") > 0)
    size = F.least(F.size("words"), F.lit(WINDOW))
    each = words.select("item_id", F.explode(F.transform(
        _starts(F.col("words"), size), lambda i: F.slice("words", i + 1, size))).alias("words"))
    each = each.withColumn("window_id", F.sha2(F.array_join("words", " "), 256))
    return (each.groupBy("window_id").agg(F.first("words").alias("words")),
            each.select("window_id", "item_id").distinct())


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per document: words, words inside benchmark windows, and the items found.

    ``docs(doc_id, text)``, ``items(item_id, text)``; returns ``doc_id, n_words, n_hit,
    n_items, items_sha256, contaminated`` with one row per document.
    """
    windows, owners = item_windows(items)
    windows = stored(windows, "benchmark_windows")
    texts = docs.select("doc_id", word_list(F.col("text")).alias("words"))
    size = F.least(F.size("words"), F.lit(SHINGLE))
    shingled = windows.select("window_id", F.size("words").alias("length"), size.alias("size"),
                              F.explode(_shingles(F.col("words"), size)).alias("s")).select(
        "window_id", "length", "size", "s.at", "s.shingle")
    # Windows shorter than a shingle are joined whole, so their lengths are looked for too.
    sizes = sorted(r["size"] for r in shingled.select("size").distinct().collect()) or [SHINGLE]
    found = F.flatten(F.array(*[_shingles(F.col("words"), F.lit(k), k) for k in sizes]))
    in_docs = stored(
        texts.select("doc_id", F.size("words").alias("n_words"), F.explode(found).alias("s"))
        .select("doc_id", "n_words", F.col("s.at").alias("doc_at"), "s.shingle")
        .join(shingled.select("shingle").distinct(), "shingle"), "shingles_in_documents")

    frequency = in_docs.groupBy("shingle").agg(F.count("*").alias("n"))
    # A window with a shingle that no document holds can't occur: its rarest count is 0.
    order = F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "at")
    prefix = (shingled.join(frequency, "shingle", "left").groupBy("window_id", "length")
              .agg(F.min(order).alias("rarest")).where(F.col("rarest.n") > 0)
              .select("window_id", "length", "rarest.shingle", "rarest.at"))
    start = F.col("doc_at") - F.col("at")
    candidates = (in_docs.join(prefix, "shingle")
                  .where((start >= 0) & (start + F.col("length") <= F.col("n_words")))
                  .select("doc_id", "window_id", start.alias("start"))
                  .join(windows, "window_id")
                  .groupBy("doc_id").agg(F.collect_list(F.struct("start", "window_id", F.col("words").alias("part"))).alias("maybe")))

    checked = F.filter("maybe", lambda c: F.slice("words", c["start"] + 1, F.size(c["part"])) == c["part"])
    verified = (texts.join(candidates, "doc_id", "left")
                .select("doc_id", F.size("words").cast("long").alias("n_words"), checked.alias("hits")))
    spans = F.array_sort(F.transform("hits", lambda h: F.struct(
        h["start"].alias("start"), (h["start"] + F.size(h["part"])).alias("end"))))
    covered = F.aggregate(spans, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), lambda s, x: F.struct(
        F.greatest(s["end"], x["end"]).alias("end"),
        (s["n"] + F.greatest(F.lit(0), x["end"] - F.greatest(s["end"], x["start"]))).alias("n")), lambda s: s["n"])
    counted = stored(verified.select("doc_id", "n_words", F.coalesce(covered, F.lit(0)).cast("long").alias("n_hit"),
                              F.array_distinct(F.transform("hits", lambda h: h["window_id"])).alias("ids")), "benchmark_hits")
    named = (counted.where(F.col("n_hit") > 0).select("doc_id", F.explode("ids").alias("window_id"))
             .join(owners, "window_id").groupBy("doc_id")
             .agg(F.collect_set(F.coalesce(F.col("item_id").cast("string"), F.lit(""))).alias("items")))
    items_found = F.coalesce(F.col("items"), F.array().cast("array<string>"))
    return counted.join(named, "doc_id", "left").select(
        "doc_id", "n_words", "n_hit", F.size(items_found).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(items_found), ","), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (CONTAMINATED_ONE_IN * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"))


def check_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contamination of every document by the stored benchmark."""
    return contamination(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that hold no notable part of the stored benchmark."""
    found = contamination(docs, read(spark, tables_dir, "benchmark")).where("contaminated").select("doc_id")
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)
