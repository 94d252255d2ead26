"""Cross-validation of the naive Bayes classifier, with repeated texts kept in one fold.

Every word's counts are kept per fold, so the model that has not seen a fold is the sum
over the others: all folds and settings are trained from one count of the corpus, and
each distinct text is scored once under all settings.  The word tables hold at most
``FOLDS * (max_words - 2)`` rows whatever the corpus size, so they are broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusflow.config import NUM_CLASSES, NUM_WORDS, PROB_FLOOR
from corpusflow.functions.text import clean_text
from corpusflow.operators.naive_bayes import argmax_first, class_probabilities
from corpusflow.operators.text import TOKENS_CTE_SQL

FOLDS = 5
# Parts in which the words of a fold are ranked before the best of all parts are.
RANKING_PARTS = 64
_CLASSES = range(NUM_CLASSES)
_COUNTS = [f"n{c}" for c in _CLASSES]


@dataclass(frozen=True)
class Setting:
    """``smoothing`` is added to each word count; word ids stay below ``max_words``."""

    smoothing: float = 1.0
    max_words: int = NUM_WORDS


SETTINGS = [Setting(a, w) for w in (100, NUM_WORDS) for a in (0.1, 1.0, 10.0)]


def distinct_texts(raw: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """One row per clean text: its smallest record id, fold, and records in all and per class."""
    return (raw.select("id", "label_raw", clean_text("original_text", stop_words).alias("clean_text"))
            .groupBy("clean_text").agg(
                F.min("id").alias("first_id"), F.count(F.lit(1)).alias("n"),
                *[F.count_if(F.col("label_raw") == c).alias(f"n{c}") for c in _CLASSES])
            .withColumn("fold", F.pmod("first_id", F.lit(FOLDS)).cast("int")))


def _words(texts: DataFrame, *keep: str) -> DataFrame:
    split = F.filter(F.split("clean_text", " "), lambda w: w != "")
    return texts.select(*keep, F.posexplode(split).alias("pos", "word"))


def _over_other_folds(per_fold: DataFrame, keys: list[str], sums: list[str], *least: str) -> DataFrame:
    """For each fold, ``sums`` added up and the least ``least`` over all other folds."""
    others = F.filter(F.sequence(F.lit(0), F.lit(FOLDS - 1)), lambda f: f != F.col("own"))
    return (per_fold.withColumnRenamed("fold", "own").withColumn("fold", F.explode(others))
            .groupBy("fold", *keys).agg(*[F.sum(c).alias(c) for c in sums], *[F.min(c).alias(c) for c in least]))


def _word_scores(texts: DataFrame, settings: Sequence[Setting]) -> DataFrame:
    """``fold, word, ll``: log-likelihoods of a word per setting and class, 0 where a setting drops it."""
    seen = _words(texts, "fold", "first_id", "n", *_COUNTS)
    per_fold = seen.groupBy("fold", "word").agg(
        *[F.sum(c).alias(c) for c in ("n", *_COUNTS)], F.min(F.struct("first_id", "pos")).alias("first"))
    counted = _over_other_folds(per_fold, ["word"], ["n", *_COUNTS], "first")
    most = max(s.max_words for s in settings) - 2
    # The top words of a fold are among the top ones of each part, so no task ranks all words of a fold.
    ranked = counted.withColumn("part", F.pmod(F.xxhash64("word"), F.lit(RANKING_PARTS)))
    for keys in (["fold", "part"], ["fold"]):
        by_count = Window.partitionBy(*keys).orderBy(F.col("n").desc(), "first")
        ranked = ranked.withColumn("rank", F.row_number().over(by_count)).where(F.col("rank") <= most)
    ranked = ranked.select("fold", "word", (F.col("rank") + 1).alias("token_id"), *_COUNTS)

    sizes = sorted({s.max_words for s in settings})
    kept = {w: F.col("token_id") < w for w in sizes}
    totals = ranked.groupBy("fold").agg(
        *[F.count_if(kept[w]).alias(f"v_{w}") for w in sizes],
        *[F.sum(F.when(kept[w], F.col(c)).otherwise(0)).alias(f"{c}_{w}") for w in sizes for c in _COUNTS])
    terms = [F.when(kept[s.max_words], F.log((F.col(c) + s.smoothing) / (
        F.col(f"{c}_{s.max_words}") + s.smoothing * F.col(f"v_{s.max_words}")))).otherwise(0.0)
        for s in settings for c in _COUNTS]
    return ranked.join(F.broadcast(totals), "fold").select("fold", "word", F.array(*terms).alias("ll"))


def cross_validated(texts: DataFrame, settings: Sequence[Setting]) -> DataFrame:
    """Each text once per ``setting`` (its place in ``settings``), with the class probabilities ``p``
    by the model of the other folds."""
    per_fold = texts.groupBy("fold").agg(*[F.sum(c).alias(c) for c in ("n", *_COUNTS)])
    priors = _over_other_folds(per_fold, [], ["n", *_COUNTS]).select("fold", F.array(
        *[F.log((F.col(c) + 1) / (F.col("n") + NUM_CLASSES)) for c in _COUNTS]).alias("prior"))
    width = len(settings) * NUM_CLASSES
    sums = (_words(texts, "first_id", "fold").join(F.broadcast(_word_scores(texts, settings)), ["fold", "word"])
            .groupBy("first_id").agg(F.array(*[F.sum(F.col("ll")[i]) for i in range(width)]).alias("ll")))
    # With a single fold in use there is no other to learn from: all classes are equally likely.
    prior = lambda c: F.coalesce(F.col("prior")[c], F.lit(0.0))
    score = lambda s, c: prior(c) + F.coalesce(F.col("ll")[s * NUM_CLASSES + c], F.lit(0.0))
    scores = F.array(*[F.array(*[score(s, c) for c in _CLASSES]) for s in range(len(settings))])
    return (texts.join(sums, "first_id", "left").join(F.broadcast(priors), "fold", "left")
            .select(*texts.columns, F.posexplode(scores).alias("setting", "score"))
            .withColumn("p", F.array(*class_probabilities([F.col("score")[c] for c in _CLASSES]))).drop("score"))


def _likeliest(p: Column) -> Column:
    return argmax_first([p[c] for c in _CLASSES])


def text_figures() -> list[Column]:
    """Aggregates over texts with probabilities ``p``: records, accuracy and cross-entropy."""
    hits = F.element_at(F.array(*_COUNTS), _likeliest(F.col("p")) + 1)
    loss = sum((-F.log(F.greatest(F.col("p")[c], F.lit(PROB_FLOOR))) * F.col(f"n{c}") for c in _CLASSES), F.lit(0.0))
    return [F.sum("n").alias("records"), (F.sum(hits) / F.sum("n")).alias("accuracy"),
            (F.sum(loss) / F.sum("n")).alias("cross_entropy")]


def setting_metrics(texts: DataFrame, settings: Sequence[Setting] = SETTINGS) -> DataFrame:
    """Records, accuracy and cross-entropy of each setting; ``chosen`` marks the best one.

    The smallest cross-entropy wins, then the smaller vocabulary, then the smaller smoothing.
    """
    found = cross_validated(texts, settings).groupBy("setting").agg(*text_figures()).collect()
    best = min(found, key=lambda r: (r.cross_entropy, settings[r.setting].max_words, settings[r.setting].smoothing),
               default=None)
    return texts.sparkSession.createDataFrame(
        [(settings[r.setting].smoothing, settings[r.setting].max_words, r.records, r.accuracy, r.cross_entropy, r is best)
         for r in found],
        "smoothing double, max_words int, records bigint, accuracy double, cross_entropy double, chosen boolean")


def suspect_labels(raw: DataFrame, texts: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Records whose label differs from what a model that never saw their text suggests."""
    suggested = (cross_validated(texts, [Setting()]).where(F.col("clean_text") != "")
                 .select(F.sha2("clean_text", 256).alias("key"), F.col("p").alias("q"), _likeliest(F.col("p")).alias("suggested_label")))
    records = raw.select("id", "label_raw", F.sha2(clean_text("original_text", stop_words), 256).alias("key"))
    return (records.join(suggested, "key").where(F.col("label_raw") != F.col("suggested_label"))
            .select("id", "label_raw", "suggested_label", F.element_at("q", F.col("label_raw") + 1).alias("p_label"),
                    F.element_at("q", F.col("suggested_label") + 1).alias("p_suggested")))


# --- DuckDB statements of the same results, which train one model per fold and setting ---

_FOLD_SCORES_CTE_SQL = "WITH " + TOKENS_CTE_SQL + r""",
placed AS (SELECT id, label_raw, tokens, min(id) OVER (PARTITION BY array_to_string(tokens, ' ')) % 5 AS f FROM tok),
folds AS (SELECT unnest(range(5)) AS g),
occ AS (SELECT id, f, label_raw, unnest(tokens) AS word, generate_subscripts(tokens, 1) AS pos FROM placed),
stats AS (SELECT g, word, count(*) AS n, count(*) FILTER (WHERE label_raw = 0) AS n0, count(*) FILTER (WHERE label_raw = 1) AS n1,
                 count(*) FILTER (WHERE label_raw = 2) AS n2, min(id * 1000000 + pos) AS first_key
          FROM occ JOIN folds ON f <> g GROUP BY g, word),
ranked AS (SELECT *, 1 + row_number() OVER (PARTITION BY g ORDER BY n DESC, first_key) AS token_id FROM stats),
settings AS (SELECT * FROM (VALUES (0.1::DOUBLE), (1), (10)) s(a), (VALUES (100), (20000)) v(w)),
words AS (SELECT * FROM ranked JOIN settings ON token_id < w),
totals AS (SELECT g, a, w, count(*) AS v, sum(n0) AS t0, sum(n1) AS t1, sum(n2) AS t2 FROM words GROUP BY g, a, w),
ll AS (SELECT g, a, w, word, ln((n0 + a) / (t0 + a * v)) AS l0, ln((n1 + a) / (t1 + a * v)) AS l1,
              ln((n2 + a) / (t2 + a * v)) AS l2 FROM words JOIN totals USING (g, a, w)),
sums AS (SELECT id, a, w, sum(l0) AS s0, sum(l1) AS s1, sum(l2) AS s2
         FROM occ JOIN ll ON f = g AND occ.word = ll.word GROUP BY id, a, w),
prior AS (SELECT g, ln((count(*) FILTER (WHERE label_raw = 0) + 1) / (count(*) + 3)) AS b0,
                 ln((count(*) FILTER (WHERE label_raw = 1) + 1) / (count(*) + 3)) AS b1,
                 ln((count(*) FILTER (WHERE label_raw = 2) + 1) / (count(*) + 3)) AS b2
          FROM placed JOIN folds ON f <> g GROUP BY g),
scores AS (SELECT p.id, label_raw, len(tokens) AS words, s.a, s.w, b0 + coalesce(s0, 0) AS a0, b1 + coalesce(s1, 0) AS a1,
                  b2 + coalesce(s2, 0) AS a2
           FROM placed p CROSS JOIN settings s JOIN prior ON f = g LEFT JOIN sums ON sums.id = p.id AND sums.a = s.a AND sums.w = s.w),
ex AS (SELECT *, exp(a0 - greatest(a0, a1, a2)) AS e0, exp(a1 - greatest(a0, a1, a2)) AS e1,
              exp(a2 - greatest(a0, a1, a2)) AS e2 FROM scores),
pred AS (SELECT id, label_raw, words, a, w, [e0 / (e0 + e1 + e2), e1 / (e0 + e1 + e2), e2 / (e0 + e1 + e2)] AS p,
                CAST(CASE WHEN e0 >= e1 AND e0 >= e2 THEN 0 WHEN e1 >= e2 THEN 1 ELSE 2 END AS INTEGER) AS suggested FROM ex)
"""

TUNE_TEXT_CLASSIFIER_SQL = _FOLD_SCORES_CTE_SQL + r""",
m AS (SELECT a, w, count(*) AS records, avg(CASE WHEN suggested = label_raw THEN 1.0 ELSE 0.0 END) AS accuracy,
             avg(-ln(greatest(p[label_raw + 1], 1e-7))) AS cross_entropy FROM pred GROUP BY a, w)
SELECT a AS smoothing, w AS max_words, records, accuracy, cross_entropy,
       row_number() OVER (ORDER BY cross_entropy, w, a) = 1 AS chosen
FROM m
"""

SUSPECT_LABELS_SQL = _FOLD_SCORES_CTE_SQL + r"""
SELECT id, label_raw, suggested AS suggested_label, p[label_raw + 1] AS p_label, p[suggested + 1] AS p_suggested
FROM pred WHERE a = 1 AND w = 20000 AND words > 0 AND suggested <> label_raw
"""
