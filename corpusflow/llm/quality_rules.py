"""Rule-based quality filter: a threshold table compiled into one projection.

All measures are Spark SQL expressions over the text of the same row, so a corpus
is judged in a single pass without a shuffle and without user functions.

Cases: null, empty and blank texts have no words, fail the length rule and are not
kept.  Texts are never cut, whatever their length.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.llm.common import SPACE_CLASS, let, read, space_words

SYMBOL_CLASS = r"#*$%&|<>"
REPEAT_WINDOW = 8

# Frequent function words of the corpus languages, in lower case: running prose holds
# them, word lists, tables and shouted text do not.
STOP_WORDS = (
    "the of and to in is that for it with as was on are by this be at from or an not have "
    "der die das und den von zu mit sich des auf für ist nicht ein eine "
    "le la les de et un une du en que qui dans pour par sur est au pas "
    "el los las y por con para del al se lo es una").split()


class Rule(NamedTuple):
    """A text passes if ``at_least <= measure <= at_most`` (``None``: no bound)."""

    measure: str
    at_least: float | None
    at_most: float | None


RULES = (
    Rule("n_words", 20, None),
    Rule("mean_word_chars", 2.0, 16.0),
    Rule("symbols_per_word", None, 0.2),
    Rule("stop_word_share", 0.02, None),
    Rule("repeated_word_share", None, 0.3),
    Rule("duplicate_line_share", None, 0.6),
)


def repeated_words(words: Column, window: int = REPEAT_WINDOW) -> Column:
    """Words that lie in a run of ``window`` words found twice or more in the text.

    Runs are compared by 64-bit hashes.  Only texts with an equal pair of runs sort
    them to find where the repeated ones lie.
    """
    def runs(hashes: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(hashes) - (window - 1))
        return F.transform(starts, lambda i: F.xxhash64(F.slice(hashes, i, window)))

    def covered(sorted_runs: Column) -> Column:
        same = lambda r, k: F.coalesce(r["run"] == F.get(sorted_runs, k)["run"], F.lit(False))
        twins = F.filter(sorted_runs, lambda r, k: same(r, k - 1) | same(r, k + 1))
        at = F.array_sort(F.transform(twins, lambda r: r["at"]))
        zero = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
        return F.aggregate(at, zero, lambda s, a: F.struct(
            (a + window).alias("end"), (s["n"] + F.least(F.lit(window), a + window - s["end"])).alias("n")),
            lambda s: s["n"])

    def count(found: Column) -> Column:
        return F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(
            let(F.array_sort(F.transform(found, lambda r, k: F.struct(r.alias("run"), k.alias("at")))), covered))

    return F.when(F.size(words) < window, 0).otherwise(
        let(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: let(runs(hashes), count)))


def duplicate_lines(text: Column) -> Column:
    """Lines holding a word that equal an earlier line of the text."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE_CLASS}]"))
    return let(lines, lambda found: F.struct(F.size(found).alias("lines"),
                                             (F.size(found) - F.size(F.array_distinct(found))).alias("repeats")))


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs(doc_id, text)`` as ``doc_id`` and one column per measure."""
    body = F.coalesce(F.col(text), F.lit(""))
    share = lambda a, b: F.coalesce(F.try_divide(F.col(a).cast("double"), F.col(b)), F.lit(0.0))
    return (docs.select("doc_id", body.alias("body"), space_words(body).alias("words"))
            .select("doc_id",
                    F.size("words").cast("long").alias("n_words"),
                    F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
                    F.length(F.regexp_replace("body", f"[^{SYMBOL_CLASS}]+", "")).cast("long").alias("n_symbols"),
                    duplicate_lines(F.col("body")).alias("line"),
                    repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
                    F.size(F.filter("words", lambda w: w.isin(STOP_WORDS))).alias("stop_words"))
            .select("doc_id", "n_words", "word_chars", "n_symbols",
                    F.col("line.repeats").cast("long").alias("n_dup_lines"), "n_repeat_words",
                    share("word_chars", "n_words").alias("mean_word_chars"),
                    share("n_symbols", "n_words").alias("symbols_per_word"),
                    share("stop_words", "n_words").alias("stop_word_share"),
                    share("n_repeat_words", "n_words").alias("repeated_word_share"),
                    share("line.repeats", "line.lines").alias("duplicate_line_share")))


def passes(rules: tuple[Rule, ...] = RULES) -> Column:
    """The threshold table as one boolean expression over the measures."""
    verdict = F.lit(True)
    for rule in rules:
        if rule.at_least is not None:
            verdict = verdict & (F.col(rule.measure) >= rule.at_least)
        if rule.at_most is not None:
            verdict = verdict & (F.col(rule.measure) <= rule.at_most)
    return verdict


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict for every document."""
    rows = measured(read(spark, tables_dir, "documents"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (rows.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & passes())
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept", "symbols_per_word", "stop_word_share", "duplicate_line_share"))
