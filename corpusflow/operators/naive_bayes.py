"""Multinomial naive Bayes over clean-text words, as DataFrame algebra.

Training is two grouped counts (records per class, word occurrences per
class); the model is one row per vocabulary word.  Scoring explodes each
text's words, joins them to the model and sums log-likelihoods per text.
The model has at most ``num_words - 2`` rows whatever the corpus size, so it
is broadcast and the big side is never shuffled for the join.

For N records, N_c of class c, K classes, V vocabulary words, n_c(w)
occurrences of w in class c and T_c = sum_w n_c(w):

    score_c = ln((N_c + 1) / (N + K)) + sum over word occurrences of
              ln((n_c(w) + 1) / (T_c + V))

and probabilities are the softmax of the scores.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusflow.config import NUM_CLASSES, NUM_WORDS, PROB_FLOOR
from corpusflow.functions.text import word_tokens
from corpusflow.operators.text import VOCABULARY_CTE_SQL, capped_vocabulary


@dataclass
class NaiveBayesModel:
    """``word_loglik``: (word, ll array<double> of K); ``priors``: one row (prior array)."""

    word_loglik: DataFrame
    priors: DataFrame
    num_classes: int = NUM_CLASSES


def fit_naive_bayes(train: DataFrame, stop_words: Sequence[str], vocab: DataFrame,
                    num_words: int = NUM_WORDS, k: int = NUM_CLASSES,
                    text: str = "original_text", label: str = "label_raw",
                    smoothing: float = 1.0) -> NaiveBayesModel:
    """The model of ``train``; ``smoothing`` is added to every word count."""
    words = capped_vocabulary(vocab, num_words).select("word")
    occ = train.select(F.col(label).alias("c"), F.explode(word_tokens(text, stop_words)).alias("word"))
    counts = (occ.join(F.broadcast(words), "word", "left_semi")
              .groupBy("word").agg(*[F.count_if(F.col("c") == i).alias(f"n{i}") for i in range(k)]))
    # Kept, as its totals, scoring and saving would each count the words of the corpus again.
    per_word = words.join(F.broadcast(counts), "word", "left").na.fill(0, [f"n{i}" for i in range(k)]).checkpoint()
    class_rows = train.agg(F.count(F.lit(1)).alias("N"),
                           *[F.count_if(F.col(label) == i).alias(f"rows{i}") for i in range(k)])
    totals = per_word.agg(F.count(F.lit(1)).alias("V"),
                          *[F.sum(f"n{i}").alias(f"total{i}") for i in range(k)])
    consts = class_rows.crossJoin(totals)
    ll = F.array(*[F.log((F.col(f"n{i}") + smoothing) / (F.col(f"total{i}") + smoothing * F.col("V")))
                   for i in range(k)])
    word_loglik = per_word.crossJoin(F.broadcast(consts)).select("word", ll.alias("ll"))
    priors = consts.select(F.array(*[F.log((F.col(f"rows{i}") + 1) / (F.col("N") + k))
                                     for i in range(k)]).alias("prior"))
    return NaiveBayesModel(word_loglik, priors, k)


def class_probabilities(scores: Sequence[Column]) -> list[Column]:
    """Softmax of per-class log scores, stable via the largest score."""
    m = F.greatest(*scores)
    exps = [F.exp(s - m) for s in scores]
    total = exps[0]
    for e in exps[1:]:
        total = total + e
    return [e / total for e in exps]


def argmax_first(values: Sequence[Column]) -> Column:
    """Index of the largest value, the lowest index on ties."""
    best = F.lit(len(values) - 1)
    for i in range(len(values) - 2, -1, -1):
        cond = F.lit(True)
        for j in range(i + 1, len(values)):
            cond = cond & (values[i] >= values[j])
        for j in range(0, i):
            cond = cond & (values[i] > values[j])
        best = F.when(cond, F.lit(i)).otherwise(best)
    return best.cast("int")


def score_naive_bayes(model: NaiveBayesModel, df: DataFrame, stop_words: Sequence[str],
                      key: str, text: str, keep: Sequence[str] = ()) -> DataFrame:
    """``(key, *keep, p array<double>)`` for every row of ``df``; null text gets the prior.

    ``keep`` names columns that each key has one value of, such as its label.
    """
    k = model.num_classes
    occ = df.select(key, *keep, F.explode_outer(word_tokens(text, stop_words)).alias("word"))
    hit = occ.join(F.broadcast(model.word_loglik), "word", "left")
    sums = hit.groupBy(key, *keep).agg(*[F.coalesce(F.sum(F.col("ll")[i]), F.lit(0.0)).alias(f"s{i}")
                                         for i in range(k)])
    scored = sums.crossJoin(F.broadcast(model.priors))
    scores = [F.col("prior")[i] + F.col(f"s{i}") for i in range(k)]
    probs = class_probabilities(scores)
    return scored.select(key, *keep, F.array(*probs).alias("p"))


def with_prediction(scored: DataFrame, k: int = NUM_CLASSES) -> DataFrame:
    ps = [F.col("p")[i] for i in range(k)]
    return scored.withColumn("predicted_label", argmax_first(ps))


def naive_bayes_scores(model: NaiveBayesModel, requests: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    scored = with_prediction(score_naive_bayes(model, requests, stop_words, "request_id", "input_text"))
    return scored.select("request_id", F.col("p")[0].alias("p_thyroid"), F.col("p")[1].alias("p_colon"),
                         F.col("p")[2].alias("p_lung"), "predicted_label")


def evaluate_probabilities(scored: DataFrame, label: str = "label_raw") -> DataFrame:
    """Rows, accuracy and mean cross-entropy (probabilities clipped at 1e-7)."""
    p_true = F.element_at("p", F.col(label) + 1)
    return scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col("predicted_label") == F.col(label)).cast("double")).alias("accuracy"),
        F.avg(-F.log(F.greatest(p_true, F.lit(PROB_FLOOR)))).alias("cross_entropy"))



# --- DuckDB statement of the closed form, trained on all raw_records ---

NAIVE_BAYES_REQUEST_PROBS_CTE_SQL = VOCABULARY_CTE_SQL + r""",
vw AS (SELECT token AS word FROM vocab WHERE token_id < 20000),
occ_c AS (SELECT t.label_raw, o.word FROM occ o JOIN tok t USING (id) WHERE o.word IN (SELECT word FROM vw)),
nc AS (SELECT word, count(*) FILTER (WHERE label_raw = 0) AS n0, count(*) FILTER (WHERE label_raw = 1) AS n1,
              count(*) FILTER (WHERE label_raw = 2) AS n2 FROM occ_c GROUP BY word),
pw AS (SELECT vw.word, coalesce(n0, 0) AS n0, coalesce(n1, 0) AS n1, coalesce(n2, 0) AS n2
       FROM vw LEFT JOIN nc USING (word)),
k AS (SELECT (SELECT count(*) FROM raw_records) AS N,
             (SELECT count(*) FROM raw_records WHERE label_raw = 0) AS rows0,
             (SELECT count(*) FROM raw_records WHERE label_raw = 1) AS rows1,
             (SELECT count(*) FROM raw_records WHERE label_raw = 2) AS rows2,
             (SELECT count(*) FROM pw) AS V, (SELECT sum(n0) FROM pw) AS total0,
             (SELECT sum(n1) FROM pw) AS total1, (SELECT sum(n2) FROM pw) AS total2),
ll AS (SELECT word, ln((n0 + 1) / (total0 + V)) AS l0, ln((n1 + 1) / (total1 + V)) AS l1, ln((n2 + 1) / (total2 + V)) AS l2
       FROM pw, k),
rq AS (SELECT request_id, input_text, coalesce(list_filter(
          regexp_extract_all(lower(replace(input_text, 'İ', 'i' || chr(775))), '[a-z]+'),
          lambda x: NOT list_contains(sw.w, x)), []) AS rtokens FROM classify_requests, sw),
ro AS (SELECT request_id, unnest(rtokens) AS word FROM rq),
s AS (SELECT ro.request_id, sum(l0) AS s0, sum(l1) AS s1, sum(l2) AS s2 FROM ro JOIN ll USING (word) GROUP BY 1),
sc AS (SELECT rq.request_id, rq.input_text, ln((rows0 + 1) / (N + 3)) + coalesce(s0, 0) AS a0,
              ln((rows1 + 1) / (N + 3)) + coalesce(s1, 0) AS a1, ln((rows2 + 1) / (N + 3)) + coalesce(s2, 0) AS a2
       FROM rq LEFT JOIN s USING (request_id), k),
ex AS (SELECT request_id, input_text, exp(a0 - greatest(a0, a1, a2)) AS e0, exp(a1 - greatest(a0, a1, a2)) AS e1,
              exp(a2 - greatest(a0, a1, a2)) AS e2 FROM sc),
probs AS (SELECT request_id, input_text, e0 / (e0 + e1 + e2) AS p0, e1 / (e0 + e1 + e2) AS p1,
                 e2 / (e0 + e1 + e2) AS p2 FROM ex),
pred AS (SELECT *, CAST(CASE WHEN p0 >= p1 AND p0 >= p2 THEN 0 WHEN p1 >= p2 THEN 1 ELSE 2 END AS INTEGER)
                   AS predicted_label FROM probs)
"""

NAIVE_BAYES_SCORES_SQL = "WITH " + NAIVE_BAYES_REQUEST_PROBS_CTE_SQL + r"""
SELECT request_id, p0 AS p_thyroid, p1 AS p_colon, p2 AS p_lung, predicted_label FROM pred
"""
