"""Toxicity classifier: character n-grams scaled by naive Bayes log-count ratios.

Each n-gram's weight is its log-count ratio between toxic and other texts (the
naive Bayes part) times a coefficient fitted by logistic regression on the ratios
of the n-grams that a text contains.  Only texts are inputs of a score.

Cases: a null text counts as empty and gets the score of a text without known
n-grams; repeated label rows of one document count once (toxic if any row says
so); rows with a null label are not learned from; without both classes among the
labels every text gets the share of toxic labels (0.0 without labels).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.llm.common import read
from corpusflow.session import ship_package

SIZES = (4, 5, 6)
BITS = 20
_BASE, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)

# The classifier is fitted on at most this many labelled documents, those with the
# smallest hashed ids: some ten thousand texts are enough for a model of this size.
MAX_TRAINING_ROWS = 40_000
# N-grams that the model keeps: those whose ratio differs most surely from zero.
MAX_FEATURES = 4_096
THRESHOLD = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """``weights``: one number per hashed n-gram, 0 for those that do not count."""

    weights: np.ndarray
    intercept: float


def ngram_buckets(text: str | None) -> np.ndarray:
    """Hashed character n-grams of a text (case ignored), one per position and size."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = codes.astype(np.uint64)
    rolled, found = codes, []
    for k in range(1, max(SIZES)):
        if len(codes) <= k:
            break
        rolled = rolled[:-1] * _BASE + codes[k:]
        if k + 1 in SIZES:
            found.append(((rolled ^ (rolled >> np.uint64(29))) * _MIX) >> np.uint64(64 - BITS))
    return np.concatenate(found).astype(np.int64) if found else np.zeros(0, np.int64)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, 1 << BITS), np.int32)
    for batch in batches:
        for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
            counts[toxic, np.unique(ngram_buckets(text))] += 1
    seen = np.flatnonzero(counts.sum(axis=0))
    for i in range(0, len(seen), 100_000):
        part = seen[i:i + 100_000]
        yield pa.RecordBatch.from_arrays(
            [pa.array(part.astype(np.int32)), pa.array(counts[0, part].astype(np.int64)),
             pa.array(counts[1, part].astype(np.int64))], ["bucket", "clean", "toxic"])


def _feature_lister(place: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = []
            for text in batch["text"].to_pylist():
                hits = place[ngram_buckets(text)]
                lists.append(np.unique(hits[hits >= 0]))
            yield pa.RecordBatch.from_arrays(
                [batch["toxic"], pa.array(lists, pa.list_(pa.int32()))], ["toxic", "features"])
    return run


def train(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS,
          max_features: int = MAX_FEATURES) -> ToxicityModel:
    """Fit the classifier on ``docs(doc_id, text)`` with ``labels(doc_id, toxic)``.

    The labelled rows are bounded by ``max_rows`` before they meet the texts, so
    they are sent to the tasks that read the texts and no text is shuffled.
    """
    ship_package(docs.sparkSession)
    known = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.max(F.when(F.col("toxic") > 0, 1).otherwise(0)).alias("toxic"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    rows = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "toxic")
    totals = {r["toxic"]: r["n"] for r in known.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    n0, n1 = totals.get(0, 0), totals.get(1, 0)
    weights = np.zeros(1 << BITS, np.float32)
    if not n0 or not n1:
        share = n1 / max(1, n0 + n1)
        return ToxicityModel(weights, float(np.log(max(share, 1e-9) / max(1 - share, 1e-9))))

    counts = (rows.mapInArrow(_count_ngrams, "bucket int, clean long, toxic long")
              .groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
    ratio = F.log((F.col("toxic") + 1) / (n1 + 2.0)) - F.log((F.col("clean") + 1) / (n0 + 2.0))
    error = F.sqrt(1 / (F.col("toxic") + 1.0) + 1 / (F.col("clean") + 1.0))
    kept = (counts.where(F.col("clean") + F.col("toxic") >= 3)
            .select("bucket", ratio.alias("ratio"), F.abs(ratio / error).alias("surety"))
            .orderBy(F.desc("surety"), "bucket").limit(max_features).collect())
    if not kept:
        return ToxicityModel(weights, float(np.log(n1 / n0)))
    buckets, ratios = np.array([r.bucket for r in kept]), np.array([r.ratio for r in kept])
    place = np.full(1 << BITS, -1, np.int32)
    place[buckets] = np.arange(len(kept))

    listed = rows.mapInArrow(_feature_lister(place), "toxic int, features array<int>")
    listed = listed.select(F.col("toxic").cast("double").alias("label"),
                           F.col("features").cast("array<string>").alias("names"))
    vectors = CountVectorizerModel.from_vocabulary([str(i) for i in range(len(kept))], "names", "found")
    scaled = ElementwiseProduct(scalingVec=Vectors.dense(ratios), inputCol="found", outputCol="features")
    fit = LogisticRegression(maxIter=30, regParam=0.001, standardization=False).fit(
        scaled.transform(vectors.transform(listed)).select("label", "features"))
    weights[buckets] = fit.coefficients.toArray() * ratios
    return ToxicityModel(weights, float(fit.intercept))


def toxicity_of(text: str | None, model: ToxicityModel) -> float:
    """Probability that a text is toxic."""
    buckets = ngram_buckets(text)
    hits = buckets[model.weights[buckets] != 0]
    z = model.intercept + float(model.weights[np.unique(hits)].sum(dtype=np.float64))
    return float(1 / (1 + np.exp(-np.clip(z, -700, 700))))


def toxicity(spark: SparkSession, text: Column, model: ToxicityModel) -> Column:
    """The score of a text column under a fitted model, which each worker receives once."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: toxicity_of(t, shared.value)).astype("float64")

    return scored(F.coalesce(text, F.lit("")))


def is_held_out(doc_id: Column) -> Column:
    """A quarter of all documents, by a checksum of the id, is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out quarter."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read(spark, tables_dir, "labels").where(~is_held_out(F.col("doc_id")))
    score = toxicity(spark, F.col("text"), train(docs, labels))
    return (docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the classifier, trained on the stored labels, does not reject."""
    labels = read(spark, tables_dir, "labels").where(~is_held_out(F.col("doc_id")))
    return docs.where(toxicity(spark, F.col("text"), train(docs, labels)) < THRESHOLD)
