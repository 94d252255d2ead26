"""Subword lattice language model: the probability of a text over all its segmentations.

The pieces are those of an existing subword vocabulary; their unigram probabilities are
counted over the training part of the corpus.  The probability of a text sums over every
way to write it as pieces, by a forward recursion in log space.  As no piece crosses white
space, a text's probability is the product over its words and one end symbol, so each
distinct word of the corpus is scored once and joined back to the texts that hold it.
The most frequent words, a bounded number, are sent to all tasks instead of being joined.

Cases: null and blank texts hold the end symbol only; characters outside the vocabulary
are spelled in bytes; rows with equal ids are scored one by one; without training texts
all words are unknown and every piece is equally likely.
"""

from __future__ import annotations

import functools
import math
import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.llm.common import read, stored, tokenizer_dir
from corpusflow.llm.hashing import words_of
from corpusflow.session import ship_package

MARK = "▁"  # how the vocabulary writes the start of a word
SMOOTHING = 0.1
FREQUENT_WORDS = 131_072
_BASE = np.uint64(0x9E3779B97F4A7C15)


@functools.lru_cache(maxsize=1)
def _vocabulary(path: str):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=path)


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)


class Lattice:
    """Log probabilities of words, each marked as a word start, over all segmentations."""

    def __init__(self, pieces: list[str], logs: np.ndarray, byte_log: float):
        step = lambda h, c: (h * int(_BASE) + ord(c)) & (1 << 64) - 1
        keys = np.array([functools.reduce(step, p, 0) for p in pieces] or [0], np.uint64)
        order = np.argsort(keys)
        self._keys, self._logs = keys[order], (logs if len(pieces) else np.array([-np.inf]))[order]
        self._longest = max(map(len, pieces), default=1)
        self._byte_log = byte_log
        self._powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(self._longest, _BASE)]))

    def _lookup(self, hashes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self._keys, hashes), len(self._keys) - 1)
        return np.where(self._keys[at] == hashes, self._logs[at], -np.inf)

    def _same_length(self, codes: np.ndarray) -> np.ndarray:
        count, length = codes.shape
        hashes = np.zeros((count, length + 1), np.uint64)
        for i in range(length):
            hashes[:, i + 1] = hashes[:, i] * _BASE + codes[:, i]
        size = 1 + (codes > 0x7F).astype(int) + (codes > 0x7FF) + (codes > 0xFFFF)
        total = np.full((count, length + 1), -np.inf)
        total[:, 0] = 0
        for end in range(1, length + 1):
            start = np.arange(max(0, end - self._longest), end)
            arcs = self._lookup(hashes[:, end, None] - hashes[:, start] * self._powers[end - start])
            arcs[:, -1] = np.where(np.isinf(arcs[:, -1]), size[:, end - 1] * self._byte_log, arcs[:, -1])
            arcs += total[:, start]
            top = arcs.max(axis=1)
            total[:, end] = top + np.log(np.exp(arcs - top[:, None]).sum(axis=1))
        return total[:, length]

    def score(self, words: list[str]) -> np.ndarray:
        """Natural log probability of each word."""
        found = np.zeros(len(words))
        by_length: dict[int, list[int]] = {}
        for i, word in enumerate(words):
            by_length.setdefault(len(word) + 1, []).append(i)
        for length, rows in by_length.items():
            step = max(1, 200_000 // length)
            for k in range(0, len(rows), step):
                part = rows[k:k + step]
                codes = _codes("".join(MARK + words[i] for i in part)).reshape(len(part), length)
                found[part] = self._same_length(codes)
        return found


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows(all_: Counter, train: Counter) -> pa.RecordBatch:
        words = list(all_)
        return pa.RecordBatch.from_arrays(
            [pa.array([w.decode("utf-8", "replace") for w in words], pa.string()),
             pa.array([train[w] for w in words], pa.int64()), pa.array([all_[w] for w in words], pa.int64())],
            ["word", "trained", "seen"])

    every, train = Counter(), Counter()
    for batch in batches:
        for text, held_out in zip(batch["text"].to_pylist(), batch["held_out"].to_pylist()):
            words = words_of(text, lower=True)
            every.update(words)
            if not held_out:
                train.update(words)
            if len(every) > 200_000:
                yield rows(every, train)
                every, train = Counter(), Counter()
    if every:
        yield rows(every, train)


def _lattice(words: DataFrame, end_count: int, vocabulary: str) -> tuple[Lattice, float]:
    """The lattice with piece probabilities from the words' counts, and the end's log probability."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, counts = _vocabulary(vocabulary), None
        for batch in batches:
            counts = np.zeros(model.vocab_size(), np.int64) if counts is None else counts
            ids = model.encode(batch["word"].to_pylist(), num_threads=1)
            weights = np.repeat(batch["trained"].to_numpy(), [len(i) for i in ids])
            np.add.at(counts, np.array([i for word in ids for i in word], np.int64), weights)
        if counts is not None:
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(counts[seen])], ["piece", "n"])

    model = _vocabulary(vocabulary)
    # One number per piece of the fixed vocabulary comes back.
    counted = np.zeros(model.vocab_size())
    for row in (words.where(F.col("trained") > 0).select("word", "trained").mapInArrow(run, "piece int, n long")
                .groupBy("piece").agg(F.sum("n").alias("n")).collect()):
        counted[row.piece] = row.n
    names = [model.id_to_piece(i) for i in range(len(counted))]
    usable = [i for i, p in enumerate(names) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))
              and MARK not in p[1:]]
    in_bytes = sum(counted[i] for i in range(len(counted)) if model.is_byte(i))
    total = counted[usable].sum() + in_bytes + end_count + SMOOTHING * (len(usable) + 257)
    logs = np.log((counted[usable] + SMOOTHING) / total)
    byte_log = math.log((in_bytes / 256 + SMOOTHING) / total)
    return Lattice([names[i] for i in usable], logs, byte_log), math.log((end_count + SMOOTHING) / total)


def is_held_out(doc_id: Column) -> Column:
    """A tenth of all documents, by a checksum of the id, is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 10 == 0, F.lit(False))


def score_texts(docs: DataFrame, held_out: Column, vocabulary: str) -> DataFrame:
    """Word and lattice log10 probabilities of every text of ``docs(doc_id, text)``.

    Learns from the rows where ``held_out`` is false.  Returns ``doc_id, held_out, n_tokens,
    n_known, train_tokens, base_score, score``; ``base_score`` is that of a smoothed word
    unigram model.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select("doc_id", "text", held_out.alias("held_out"))
    words = stored(docs.select("text", "held_out").mapInArrow(_word_counts, "word string, trained long, seen long")
                   .groupBy("word").agg(F.sum("trained").alias("trained"), F.sum("seen").alias("seen")), "word_counts")
    ends = docs.where(~F.col("held_out")).count()
    sums = words.agg(F.coalesce(F.sum("trained"), F.lit(0)).alias("n"),
                     F.count(F.when(F.col("trained") > 0, 1)).alias("v")).first()
    tokens, distinct = sums.n + ends, sums.v + (ends > 0)
    base = lambda c: (c + 0.1) / (tokens + 0.1 * (distinct + 1))
    lattice, end_log = _lattice(words, ends, vocabulary)
    shared = spark.sparkContext.broadcast(lattice)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logs = shared.value.score(batch["word"].to_pylist()) / math.log(10)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(logs)], [*batch.schema.names, "lattice"])

    table = stored(words.mapInArrow(scored, "word string, trained long, seen long, lattice double").select(
        "word", "seen", (F.col("trained") > 0).cast("int").alias("known"),
        F.log10(base(F.col("trained"))).alias("base"), "lattice"), "word_scores")
    top = table.orderBy(F.desc("seen"), "word").limit(FREQUENT_WORDS).collect()
    frequent = spark.sparkContext.broadcast((
        {r.word.encode(): i for i, r in enumerate(top)},
        np.array([(r.known, r.base, r.lattice) for r in top] or [(0, 0.0, 0.0)])))
    end = (int(ends > 0), math.log10(base(ends)), end_log / math.log(10))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row with the sums over frequent words for each text, and one for each other word."""
        places, values = frequent.value
        for whole in batches:
            for begin in range(0, whole.num_rows, 1000):
                batch = whole.slice(begin, 1000)
                rows, rare, times, sums = [], [], [], []
                for row, text in enumerate(batch["text"].to_pylist()):
                    words = words_of(text, lower=True)
                    at = [places.get(w, -1) for w in words]
                    others = Counter(w for w, i in zip(words, at) if i < 0)
                    found = np.array(at, np.int64)
                    rows += [row] * (1 + len(others))
                    rare += [None, *(w.decode("utf-8", "replace") for w in others)]
                    times += [len(words) + 1, *others.values()]
                    sums += [values[found[found >= 0]].sum(axis=0) + end, *[(0, 0.0, 0.0)] * len(others)]
                known, base_sum, lattice_sum = np.array(sums, float).reshape(-1, 3).T
                at, first = pa.array(rows, pa.int32()), np.array([w is None for w in rare], bool)
                only_first = lambda name: pa.compute.if_else(pa.array(first), batch[name].take(at), None)
                yield pa.RecordBatch.from_arrays(
                    [batch["row"].take(at), only_first("doc_id"), only_first("held_out"), pa.array(rare, pa.string()), pa.array(times, pa.int64()), pa.array(known.astype(np.int64)),
                     pa.array(base_sum), pa.array(lattice_sum)], ["row", "doc_id", "held_out", "word", "n", "known", "base", "lattice"])

    # The row number tells texts with equal ids apart.
    kind = docs.schema["doc_id"].dataType.simpleString()
    numbered = docs.withColumn("row", F.monotonically_increasing_id())
    parts = stored(numbered.mapInArrow(
        summed, f"row long, doc_id {kind}, held_out boolean, word string, n long, known long, base double, lattice double"), "text_parts")
    rare = (parts.where(F.col("word").isNotNull()).select("row", "word", "n").join(table, "word")
            .groupBy("row").agg(F.sum(F.col("n") * F.col("known")).alias("more_known"),
                                F.sum(F.col("n") * F.col("base")).alias("more_base"),
                                F.sum(F.col("n") * F.col("lattice")).alias("more_lattice")))
    plus = lambda a, b: F.col(a) + F.coalesce(F.col(b), F.lit(0))
    return (parts.where(F.col("word").isNull()).join(rare, "row", "left")
            .select("doc_id", "held_out", F.col("n").alias("n_tokens"), plus("known", "more_known").alias("n_known"),
                    F.lit(tokens).cast("long").alias("train_tokens"), plus("base", "more_base").alias("base_score"),
                    plus("lattice", "more_lattice").alias("score")))


def score_documents(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Language-model scores of every document."""
    vocabulary = os.path.join(tokenizer_dir(tokenizers), "piece_bpe_32k.model")
    return score_texts(read(spark, tables_dir, "documents"), is_held_out(F.col("doc_id")), vocabulary)
