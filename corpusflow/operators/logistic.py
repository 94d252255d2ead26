"""Optional multinomial logistic regression on word counts (MLlib).

Features are sparse counts over the capped vocabulary
(``CountVectorizerModel.from_vocabulary``); the vocabulary list reaching
the driver is bounded by the cap.  MLlib minimises the mean cross-entropy
plus ``regParam / 2 * ||w||^2`` with an unpenalised intercept, which is the
objective asked for when standardisation is off.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusflow.config import NUM_WORDS
from corpusflow.functions.text import word_tokens
from corpusflow.operators.naive_bayes import argmax_first
from corpusflow.operators.text import capped_vocabulary


def vocabulary_list(vocab: DataFrame, num_words: int = NUM_WORDS) -> list[str]:
    rows = capped_vocabulary(vocab, num_words).orderBy("token_id").limit(num_words).collect()
    return [r.word for r in rows]


def fit_logistic_regression(train: DataFrame, stop_words: Sequence[str], vocab: DataFrame,
                            reg: float = 0.001, num_words: int = NUM_WORDS, max_iter: int = 500,
                            tol: float = 1e-10):
    words = vocabulary_list(vocab, num_words)
    cv = CountVectorizerModel.from_vocabulary(words, inputCol="tokens", outputCol="features")
    data = cv.transform(train.select(word_tokens("original_text", stop_words).alias("tokens"),
                                     F.col("label_raw").cast("double").alias("label")))
    lr = LogisticRegression(family="multinomial", regParam=reg, elasticNetParam=0.0,
                            standardization=False, fitIntercept=True, maxIter=max_iter, tol=tol)
    return cv, lr.fit(data)


def logistic_request_scores(cv, model, requests: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    feats = cv.transform(requests.select("request_id", word_tokens("input_text", stop_words).alias("tokens")))
    scored = model.transform(feats).select("request_id", vector_to_array("probability").alias("p"))
    ps = [F.col("p")[i] for i in range(3)]
    return scored.select("request_id", ps[0].alias("p_thyroid"), ps[1].alias("p_colon"),
                         ps[2].alias("p_lung"), argmax_first(ps).alias("predicted_label"))
