"""Language of a text by a string kernel.

Two texts are as alike as the share of character n-grams (one to three characters, each
counted once) that they have in common: the blended-spectrum presence kernel, scaled to 1
for equal texts.  A few labelled texts serve as landmarks: the Nystroem method turns the
kernel values of a text with them into features, and ridge regression, one language
against the rest, is fitted on these.  A batch of texts is scored by two matrix products.

Case is ignored, and everything but letters counts as one character.  Texts are scored
whole, whatever their length.

Cases: null texts and texts without a letter are ``und`` with score 0; so is every text if
there is nothing to learn from; of languages with equal scores the first by name is taken;
rows with equal ids are judged each by its text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpusflow.llm.common import read, stored
from corpusflow.session import ship_package

# The classifier is fitted on about this many labelled texts of at most so many characters,
# the same share of each language's, chosen by a hash of the id; landmarks are some of them.
MAX_TRAINING_ROWS = 8_000
MAX_TRAINING_CHARS = 20_000
LANDMARKS = 128
RIDGE = 1e-3
UNKNOWN = "und"

# Characters are one of 128: no letter, a rare letter, or one of the landmarks' 126 most frequent.
_BITS = 7
_GAP, _RARE = 0, 1
_CODES = (1 << _BITS) + (1 << 2 * _BITS) + (1 << 3 * _BITS)
_ROWS = 256


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def _points(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)


class NgramSets:
    """The n-grams of texts over an alphabet, each as a number below ``_CODES``."""

    def __init__(self, alphabet: str):
        self.classes = np.where(_letters(), _RARE, _GAP).astype(np.int32)
        for i, letter in enumerate(alphabet):
            self.classes[ord(letter)] = _RARE + 1 + i
        self._last = np.zeros(_CODES, np.int32)

    def __call__(self, text: str | None) -> np.ndarray:
        """Distinct n-grams of a text; none if it has no letter."""
        one = self.classes[_points(text)]
        if not one.any():
            return one[:0]
        two = (one[:-1] << _BITS) | one[1:]
        three = (two[:-1] << _BITS) | one[2:]
        codes = np.concatenate([one, two + (1 << _BITS), three + (1 << _BITS) + (1 << 2 * _BITS)])
        # An n-gram's last place in the text stands for all its places.
        places = np.arange(len(codes), dtype=np.int32)
        self._last[codes] = places
        return codes[self._last[codes] == places]


@dataclass(frozen=True)
class KernelModel:
    """Landmarks as n-gram sets and, once fitted, one column of weights per language."""

    alphabet: str
    ngrams: np.ndarray
    presence: np.ndarray
    whitening: np.ndarray
    languages: tuple[str, ...] = ()
    weights: np.ndarray | None = None


def choose_landmarks(texts: list[str]) -> KernelModel:
    counts = Counter(c for t in texts for c in t.lower() if c.isalpha())
    alphabet = "".join(c for c, _ in sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:(1 << _BITS) - 2])
    sets = [s for s in map(NgramSets(alphabet), texts) if len(s)]
    ngrams = np.unique(np.concatenate(sets))
    presence = np.zeros((len(ngrams), len(sets)), np.float32)
    for i, found in enumerate(sets):
        presence[np.searchsorted(ngrams, found), i] = 1
    presence /= np.sqrt(presence.sum(0))
    values, vectors = np.linalg.eigh((presence.T @ presence).astype(np.float64))
    # Directions that the landmarks hardly differ in are left out.
    kept = values > 1e-6 * values.max()
    return KernelModel(alphabet, ngrams, presence, vectors[:, kept] / np.sqrt(values[kept]))


class Kernel:
    """Kernel values of texts with the landmarks of a model, a batch at a time."""

    def __init__(self, model: KernelModel):
        self._model, self._sets = model, NgramSets(model.alphabet)
        self._column = np.full(_CODES, -1, np.int32)
        self._column[model.ngrams] = np.arange(len(model.ngrams))

    def __call__(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """``(values, known)``: a row per text, and whether it has a letter."""
        held = np.zeros((len(texts), len(self._model.ngrams)), np.float32)
        sizes = np.zeros(len(texts))
        for i, text in enumerate(texts):
            found = self._sets(text)
            columns = self._column[found]
            held[i, columns[columns >= 0]], sizes[i] = 1, len(found)
        values = held @ self._model.presence
        return values / np.sqrt(np.maximum(sizes, 1))[:, None], sizes > 0


def _with_constant(features: np.ndarray) -> np.ndarray:
    return np.column_stack([features, np.ones(len(features))])


def _normal_equations(model: KernelModel, languages: list[str]):
    """Sums over a task's texts from which the regression is solved."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kernel, wide = Kernel(model), model.whitening.shape[1] + 1
        left, right = np.zeros((wide, wide)), np.zeros((wide, len(languages)))
        for batch in batches:
            for part in (batch.slice(i, _ROWS) for i in range(0, batch.num_rows, _ROWS)):
                values, known = kernel(part["text"].to_pylist())
                x = _with_constant(values @ model.whitening)[known]
                y = np.array([[lang == name for name in languages] for lang in part["lang"].to_pylist()], float)[known]
                left += x.T @ x
                right += x.T @ y
        sums = np.column_stack([left, right])
        yield pa.RecordBatch.from_arrays([pa.array([sums.ravel()], pa.list_(pa.float64()))], ["sums"])
    return run


def train(docs: DataFrame, max_rows: int = MAX_TRAINING_ROWS, landmarks: int = LANDMARKS) -> KernelModel | None:
    """Fit the classifier on ``docs(doc_id, text, lang)``; ``None`` if no text has a language."""
    spark = docs.sparkSession
    ship_package(spark)
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
                          & (F.length("text") <= MAX_TRAINING_CHARS))
    # The driver holds one count per language.
    counts = {r.lang: r.n for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return None
    languages = sorted(counts)
    each = -(-max_rows // len(languages))
    shares = spark.createDataFrame([(lang, each / n) for lang, n in counts.items()], "lang string, share double")
    draw = F.xxhash64("doc_id", "text")
    place = (F.shiftrightunsigned(draw, 11) / float(1 << 53)).alias("place")
    rows = stored(labelled.join(F.broadcast(shares), "lang").select("lang", "text", place, "share")
                  .where(F.col("place") < F.col("share")).drop("share"), "language_sample")
    first = F.row_number().over(Window.partitionBy("lang").orderBy("place", "text"))
    marks = rows.withColumn("k", first).where(F.col("k") <= -(-landmarks // len(languages))).orderBy("lang", "k")
    texts = [r.text for r in marks.collect()]
    if not texts:
        return None
    model = choose_landmarks(texts)
    parts = rows.select("text", "lang").repartition(8).mapInArrow(_normal_equations(model, languages),
                                                                  "sums array<double>").collect()
    wide = model.whitening.shape[1] + 1
    sums = np.sum([p.sums for p in parts], axis=0).reshape(wide, -1)
    left, right = sums[:, :wide], sums[:, wide:]
    penalty = RIDGE * left[-1, -1] * np.eye(wide)
    penalty[-1, -1] = 0
    weights = np.linalg.solve(left + penalty, right)
    return KernelModel(model.alphabet, model.ngrams, model.presence, model.whitening, tuple(languages), weights)


def languages_of(docs: DataFrame, model: KernelModel | None) -> DataFrame:
    """``docs`` with columns ``doc_id, text, ...`` as ``doc_id, ..., lang_pred, score``."""
    spark = docs.sparkSession
    ship_package(spark)
    kept = [c for c in docs.columns if c != "text"]
    if model is None:
        return docs.select(*kept, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        kernel = Kernel(model)
        # The features and the regression in one matrix.
        weights, constant = model.whitening @ model.weights[:-1], model.weights[-1]
        names = np.array([*model.languages, UNKNOWN])
        for batch in batches:
            found, scores = [], []
            for i in range(0, batch.num_rows, _ROWS):
                values, known = kernel(batch["text"].slice(i, _ROWS).to_pylist())
                scored = values @ weights + constant
                best = scored.argmax(1)
                found.append(np.where(known, best, len(names) - 1))
                scores.append(np.where(known, np.clip(scored[np.arange(len(best)), best], 0, 1), 0))
            if found:
                yield pa.RecordBatch.from_arrays(
                    [*[batch[c] for c in kept], pa.array(names[np.concatenate(found)], pa.string()),
                     pa.array(np.concatenate(scores), pa.float64())], [*kept, "lang_pred", "score"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "text")
    return docs.mapInArrow(run, f"{fields}, lang_pred string, score double")


def is_held_out(doc_id: Column) -> Column:
    """A quarter of all documents, by a checksum of the id, is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def identify_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled ones outside the held-out quarter."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = is_held_out(F.col("doc_id"))
    model = train(docs.where(~held_out))
    return languages_of(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
