"""Release of the better classifier: a new model replaces the saved network only if it proves better.

Both score the same records, whose texts the new model has not seen.  The released model is
stored with everything that scoring needs, and becomes current in one step.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.functions.text import clean_text
from corpusflow.operators import bilstm
from corpusflow.operators.cross_validation import distinct_texts, text_figures
from corpusflow.operators.naive_bayes import NaiveBayesModel, fit_naive_bayes, score_naive_bayes
from corpusflow.operators.text import encode_and_pad, fit_vocabulary
from corpusflow.sources.versions import read_version, replace_tables

log = logging.getLogger(__name__)

# Texts of this fold compare the models; the new model learns from the others.
TEST_FOLD = 0
FIGURES = "model string, records bigint, accuracy double, cross_entropy double, released boolean"


def score_network(weights: DataFrame, vocabulary: DataFrame, records: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """``(id, p)`` of a stored recurrent network, which reads texts through its own vocabulary."""
    network, cfg = bilstm.network_from_rows(weights)
    words = vocabulary.withColumnRenamed("word", "token")
    if words.isEmpty():
        raise ValueError("the saved network has no vocabulary")
    return bilstm.score_bilstm(encode_and_pad(records, stop_words, words, cfg.vocab_size), network, cfg)


def release_better_model(raw: DataFrame, stop_words: Sequence[str], weights: DataFrame, vocabulary: DataFrame,
                         store: str) -> DataFrame:
    """Compare the ``saved`` network with a ``new`` classifier and release the better one into ``store``.

    The greater accuracy wins, then the smaller cross-entropy, then the saved network, which
    also stays if there is nothing to compare on.
    """
    spark = raw.sparkSession
    texts = distinct_texts(raw, stop_words).persist(StorageLevel.MEMORY_AND_DISK)
    test = texts.where(F.col("fold") == TEST_FOLD)
    seen = texts.where(F.col("fold") != TEST_FOLD).select(F.sha2("clean_text", 256).alias("key"))
    train = (raw.withColumn("key", F.sha2(clean_text("original_text", stop_words), 256)).join(seen, "key", "left_semi")
             .select("id", "original_text", "label_raw").persist(StorageLevel.MEMORY_AND_DISK))
    words = fit_vocabulary(train, stop_words).persist(StorageLevel.MEMORY_AND_DISK)
    model = fit_naive_bayes(train, stop_words, words)

    # Cleaning leaves clean texts as they are, so each distinct text is scored once.
    records = test.select(F.col("first_id").alias("id"), F.col("clean_text").alias("original_text"))
    scores = {"saved": score_network(weights, vocabulary, records, stop_words),
              "new": score_naive_bayes(model, records, stop_words, "id", "original_text")}
    found = {name: test.join(p.withColumnRenamed("id", "first_id"), "first_id").agg(*text_figures()).first()
             for name, p in scores.items()}
    saved, new = found["saved"], found["new"]
    better = bool(new.records) and (-new.accuracy, new.cross_entropy) < (-saved.accuracy, saved.cross_entropy)
    released = "new" if better else "saved"
    parts = ({"vocabulary": words, "word_loglik": model.word_loglik, "priors": model.priors} if better
             else {"saved_weights": weights, "saved_vocabulary": vocabulary})
    replace_tables(spark, store, {**parts, "released": spark.createDataFrame([(released,)], "model string")})
    log.info("released: %s", released)
    for kept in (words, train, texts):
        kept.unpersist()
    return spark.createDataFrame([(name, r.records or 0, r.accuracy, r.cross_entropy, name == released)
                                  for name, r in found.items()], FIGURES)


def score_with_released(spark: SparkSession, store: str, records: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """``(id, p)`` for ``records(id, original_text)`` by whichever model is released."""
    part = lambda name: read_version(spark, store, name)
    if part("released").first().model == "saved":
        return score_network(part("saved_weights"), part("saved_vocabulary"), records, stop_words)
    return score_naive_bayes(NaiveBayesModel(part("word_loglik"), part("priors")), records, stop_words, "id", "original_text")
