"""Saving and loading trained text classifiers as Parquet tables.

A model is a folder: ``vocabulary`` (token, token_id, term_count),
``word_loglik`` (word, ll) and ``priors`` (prior).  Loading checks that every
part is present and raises ``FileNotFoundError`` otherwise.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from corpusflow.operators.naive_bayes import NaiveBayesModel

PARTS = ("vocabulary", "word_loglik", "priors")


@dataclass
class SavedModel:
    vocabulary: DataFrame
    model: NaiveBayesModel


def _exists(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def save_model(vocabulary: DataFrame, model: NaiveBayesModel, uri: str) -> str:
    base = uri.rstrip("/")
    vocabulary.write.mode("overwrite").parquet(f"{base}/vocabulary")
    model.word_loglik.write.mode("overwrite").parquet(f"{base}/word_loglik")
    model.priors.write.mode("overwrite").parquet(f"{base}/priors")
    return base


def load_model(spark: SparkSession, uri: str) -> SavedModel:
    base = uri.rstrip("/")
    missing = [p for p in PARTS if not _exists(spark, f"{base}/{p}/_SUCCESS")]
    if missing:
        raise FileNotFoundError(f"model at {base} lacks {missing}")
    vocab = spark.read.parquet(f"{base}/vocabulary")
    ll = spark.read.parquet(f"{base}/word_loglik")
    priors = spark.read.parquet(f"{base}/priors")
    k = len(priors.first()["prior"])
    return SavedModel(vocab, NaiveBayesModel(ll, priors, k))
