"""Classification of ad-hoc request texts with a trained model."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusflow.config import CLASS_NAMES, CLASS_SUFFIXES
from corpusflow.functions.text import decode_label, is_blank, word_tokens
from corpusflow.operators.naive_bayes import (NAIVE_BAYES_REQUEST_PROBS_CTE_SQL, NaiveBayesModel,
                                              score_naive_bayes, with_prediction)
from corpusflow.session import ship_package


def accepted_requests(requests: DataFrame) -> DataFrame:
    """Requests with some text: null and blank-only input is refused."""
    return requests.filter(~is_blank("input_text"))


def classify_requests(model: NaiveBayesModel, requests: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Label, name, top confidence (percent, unrounded) and rounded class percentages."""
    ok = accepted_requests(requests)
    return _answers(score_naive_bayes(model, ok, stop_words, "request_id", "input_text"))


def _answers(scored: DataFrame) -> DataFrame:
    scored = with_prediction(scored)
    pct = [F.bround(F.col("p")[i] * 100, 2).alias(f"{s}_pct") for i, s in enumerate(CLASS_SUFFIXES)]
    return scored.select(
        "request_id", "predicted_label", decode_label("predicted_label", CLASS_NAMES).alias("predicted_name"),
        (F.array_max("p") * 100).alias("confidence_pct"), *pct)


@dataclass(frozen=True)
class HeldModel:
    """A trained model as one value that each Python worker keeps: row 0 is for unknown words."""

    rows: dict[str, int]
    loglik: np.ndarray
    prior: np.ndarray

    def probabilities(self, words: Sequence[str]) -> np.ndarray:
        scores = self.prior + self.loglik[[self.rows.get(w, 0) for w in words]].sum(0)
        found = np.exp(scores - scores.max())
        return found / found.sum()


def hold_model(model: NaiveBayesModel) -> Broadcast:
    """Read the model tables once and send them to the workers, which keep them between jobs.

    The vocabulary's cap bounds their size.
    """
    ship_package(model.priors.sparkSession)
    words = model.word_loglik.collect()
    loglik = np.array([[0.0] * model.num_classes, *[r.ll for r in words]])
    held = HeldModel({r.word: i for i, r in enumerate(words, 1)}, loglik, np.array(model.priors.first().prior))
    return model.priors.sparkSession.sparkContext.broadcast(held)


def classify_with_held(held: Broadcast, requests: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """The answers of ``classify_requests``, by a model that the workers already hold."""
    @F.pandas_udf("array<double>")
    def scored(words: pd.Series) -> pd.Series:
        return words.map(held.value.probabilities)

    return _answers(accepted_requests(requests).select(
        "request_id", scored(word_tokens("input_text", stop_words)).alias("p")))


def rank_class_scores(model: NaiveBayesModel, requests: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Each accepted request's class percentages in long form, least likely first."""
    ok = accepted_requests(requests)
    scored = score_naive_bayes(model, ok, stop_words, "request_id", "input_text")
    items = F.array_sort(F.array(*[F.struct(F.col("p")[i].alias("p"), F.lit(i).alias("c"))
                                   for i in range(len(CLASS_NAMES))]))
    long = scored.select("request_id", F.posexplode(items).alias("pos", "s"))
    return long.select("request_id", (F.col("pos") + 1).cast("int").alias("position"),
                       decode_label("s.c", CLASS_NAMES).alias("class_name"),
                       F.bround(F.col("s.p") * 100, 2).alias("pct"))


# --- DuckDB statements of the same results (model trained on all raw_records) ---

_ACCEPTED_SQL = ("input_text IS NOT NULL AND length(regexp_replace(input_text, "
                 "'^[\\s\\x1c-\\x1f\\x85\\xa0\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}"
                 "\\x{205f}\\x{3000}]+|[\\s\\x1c-\\x1f\\x85\\xa0\\x{1680}\\x{2000}-\\x{200a}\\x{2028}"
                 "\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+$', '', 'g')) > 0")

CLASSIFY_REQUEST_BATCH_SQL = "WITH " + NAIVE_BAYES_REQUEST_PROBS_CTE_SQL + r"""
SELECT request_id, predicted_label,
       CASE predicted_label WHEN 0 THEN 'Thyroid Cancer' WHEN 1 THEN 'Colon Cancer' ELSE 'Lung Cancer' END AS predicted_name,
       greatest(p0, p1, p2) * 100 AS confidence_pct, round_even(p0 * 100, 2) AS thyroid_pct,
       round_even(p1 * 100, 2) AS colon_pct, round_even(p2 * 100, 2) AS lung_pct
FROM pred WHERE """ + _ACCEPTED_SQL

RANK_CLASS_SCORES_SQL = "WITH " + NAIVE_BAYES_REQUEST_PROBS_CTE_SQL + r""",
lf AS (SELECT request_id, unnest([{'p': p0, 'c': 0}, {'p': p1, 'c': 1}, {'p': p2, 'c': 2}]) AS s
       FROM pred WHERE """ + _ACCEPTED_SQL + r""")
SELECT request_id, CAST(row_number() OVER (PARTITION BY request_id ORDER BY s.p, s.c) AS INTEGER) AS position,
       CASE s.c WHEN 0 THEN 'Thyroid Cancer' WHEN 1 THEN 'Colon Cancer' ELSE 'Lung Cancer' END AS class_name,
       round_even(s.p * 100, 2) AS pct
FROM lf
"""
