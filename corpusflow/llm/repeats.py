"""Repeated passages: recompression names equal substrings alike, exact hashes verify them.

Each document's words are compressed in rounds.  First runs of one word become one symbol,
then neighbouring symbols are joined to pairs: a hash puts every symbol on the left or the
right side, and a left symbol followed by a right one becomes a new symbol.  Names are
hashes of what they stand for, so all tasks give equal substrings equal names without
talking to each other.

For every symbol the words that decided it are tracked (its context).  A window of words
takes as its anchor the highest symbol whose context lies inside it, the leftmost of equals:
equal windows therefore have equal anchors, wherever they stand.  Spark counts the anchors;
only windows whose anchor occurs twice or more are hashed in full and compared.

Cases: null and blank texts have no words; texts shorter than a window are kept whole;
repeated rows of one id count as one document and get the same result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpusflow.llm.common import read
from corpusflow.llm.hashing import mixed, word_hashes, words_of
from corpusflow.session import ship_package

WINDOW = 20
ROUNDS = 10
_NO_ID = -2**63


def _spread(lo: np.ndarray, hi: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions of the ranges ``lo..hi`` (inclusive) and the range each is from."""
    sizes = np.maximum(hi - lo + 1, 0)
    of = np.repeat(np.arange(len(lo)), sizes)
    first = np.cumsum(sizes) - sizes
    return np.arange(len(of)) - first[of] + lo[of], of


def anchors(words: np.ndarray, bounds: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Anchor symbol of the window starting at each word, and a number for its place.

    ``words``: word hashes of several documents in a row; document k holds those from
    ``bounds[k]`` to ``bounds[k + 1]``.  Entries where no whole window starts are meaningless.
    """
    total = len(words)
    best, place = words.copy(), np.arange(total)
    doc = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    # Runs: whether a word stands alone is decided by its neighbours too.
    begins = np.flatnonzero(np.concatenate([[True], (words[1:] != words[:-1]) | (doc[1:] != doc[:-1])]))
    ends = np.append(begins[1:], total)
    names, doc = mixed(words[begins] + (ends - begins).astype(np.uint64)), doc[begins]
    left, right, numbers = begins - 1, ends + 1, total
    for turn in range(ROUNDS):
        if len(names) < 2:
            break
        joins_right = mixed(names + np.uint64(turn)) >> np.uint64(63) == 1  # else it joins a right neighbour
        same = doc[1:] == doc[:-1]
        at = np.flatnonzero(~joins_right[:-1] & joins_right[1:] & same)
        pairs = mixed(mixed(names[at]) + names[at + 1])
        lo, hi = left[at], right[at + 1]
        fits = hi - lo <= window
        lo, hi, fitting = lo[fits], hi[fits], pairs[fits]
        if len(lo):
            # The leftmost fitting pair of a window: it starts after the pair before, and holds this one.
            after = np.concatenate([[-1], lo[:-1]]) + 1
            starts, of = _spread(np.maximum(np.maximum(after, hi - window), 0), lo)
            best[starts], place[starts] = fitting[of], numbers + of
            numbers += len(lo)
        # A symbol left alone was decided by the neighbour that it did not join.
        merged = np.zeros(len(names), bool)
        merged[at], merged[at + 1] = True, True
        known_left, known_right = left.copy(), right.copy()
        alone = ~merged & joins_right
        alone[0] = False
        k = np.flatnonzero(alone)
        known_left[k] = np.where(same[k - 1], left[k - 1], bounds[doc[k]] - 1)
        alone = ~merged & ~joins_right
        alone[-1] = False
        k = np.flatnonzero(alone)
        known_right[k] = np.where(same[k], right[k + 1], bounds[doc[k] + 1] + 1)
        if not merged[0] and joins_right[0]:
            known_left[0] = -1
        if not merged[-1] and not joins_right[-1]:
            known_right[-1] = total + 1
        known_right[at] = right[at + 1]
        names = names.copy()
        names[at] = pairs
        stay = np.ones(len(names), bool)
        stay[at + 1] = False
        names, doc, left, right = names[stay], doc[stay], known_left[stay], known_right[stay]
    return best, place


def window_hashes(words: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """A 64-bit hash of every run of ``window`` words, built from runs of doubling length."""
    if len(words) < window:
        return words[:0]
    count, done, found, power, run = len(words) - window + 1, 0, None, 1, words
    while power <= window:
        if window & power:
            part = run[done:done + count]
            found = part if found is None else mixed(found) + part
            done += power
        run = mixed(mixed(run[:-power]) + run[power:]) if len(run) > power else run[:0]
        power *= 2
    return mixed(found)


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for begin in range(0, whole.num_rows, 500):
            batch = whole.slice(begin, 500)
            hashed = [word_hashes(words_of(t, lower=False)) for t in batch["text"].to_pylist()]
            sizes = np.array([len(h) for h in hashed])
            bounds = np.concatenate([[0], np.cumsum(sizes)])
            if not bounds[-1]:
                continue
            best, place = anchors(np.concatenate(hashed), bounds)
            doc = np.repeat(np.arange(len(sizes)), sizes)
            start = np.arange(bounds[-1]) - bounds[doc]
            valid = np.flatnonzero(start <= sizes[doc] - WINDOW)
            if not len(valid):
                continue
            best, place, doc, start = best[valid], place[valid], doc[valid], start[valid]
            other = (best[1:] != best[:-1]) | (doc[1:] != doc[:-1])
            first = np.flatnonzero(np.concatenate([[True], other]))
            moves = np.cumsum(np.concatenate([[0], place[1:] != place[:-1]]))
            last = np.append(first[1:], len(best)) - 1
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(doc[first])), pa.array((moves[last] - moves[first] + 1).astype(np.int32)),
                 pa.array((last - first + 1).astype(np.int32)), pa.array(best[first].view(np.int64)),
                 pa.array(start[first].astype(np.int32))], ["id", "uses", "windows", "anchor", "start"])


def _window_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for begin in range(0, whole.num_rows, 100):
            batch = whole.slice(begin, 100)
            ids, keys, starts = [], [], []
            for row, (text, spans) in enumerate(zip(batch["text"].to_pylist(), batch["spans"].to_pylist())):
                hashes = window_hashes(word_hashes(words_of(text, lower=False)))
                lo = np.array([s["start"] for s in spans])
                at = np.unique(_spread(lo, lo + np.array([s["windows"] for s in spans]) - 1)[0])
                at = at[at < len(hashes)]
                ids.append(np.full(len(at), row)), keys.append(hashes[at]), starts.append(at)
            if ids:
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].take(pa.array(np.concatenate(ids))), pa.array(np.concatenate(keys).view(np.int64)),
                     pa.array(np.concatenate(starts).astype(np.int32))], ["id", "window", "start"])


def _cut_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for begin in range(0, whole.num_rows, 500):
            batch = whole.slice(begin, 500)
            totals, removed, kept = [], [], []
            for text, starts in zip(batch["text"].to_pylist(), batch["starts"]):
                words = words_of(text, lower=False)
                if starts.is_valid:
                    change = np.zeros(len(words) + 1, np.int64)
                    at = starts.values.to_numpy()
                    np.add.at(change, np.minimum(at, len(words)), 1)
                    np.add.at(change, np.minimum(at + WINDOW, len(words)), -1)
                    stays = np.flatnonzero(np.cumsum(change[:-1]) == 0)
                    left = [words[i] for i in stays]
                else:
                    left = words
                totals.append(len(words))
                removed.append(len(words) - len(left))
                kept.append(b" ".join(left))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(totals, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array([k.decode("utf-8", "surrogatepass") for k in kept], pa.string())],
                ["id", "n_words", "n_removed", "kept_text"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_text`` for every document of ``docs(doc_id, text)``.

    A word goes if a window over it also starts earlier: in a document with a smaller id,
    or further up in the same one.
    """
    ship_package(docs.sparkSession)
    # Both joins below read the same columns by id, so Spark shuffles the texts once and reads
    # them twice.  That needs an id that is never null.
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("id"), "text")
    # Columns that stay alike from row to row stand first: shuffled rows then compress better.
    found = docs.mapInArrow(
        _anchor_rows, "id long, uses int, windows int, anchor long, start int")
    uses = F.sum("uses").over(Window.partitionBy("anchor"))
    shared = (found.withColumn("all_uses", uses).where(F.col("all_uses") > 1)
              .groupBy("id").agg(F.collect_list(F.struct("start", "windows")).alias("spans")))
    windows = docs.join(shared, "id").select("id", "text", "spans").mapInArrow(
        _window_rows, "id long, window long, start int")
    order = F.rank().over(Window.partitionBy("window").orderBy("id", "start"))
    later = (windows.withColumn("turn", order).where(F.col("turn") > 1)
             .groupBy("id").agg(F.collect_list("start").alias("starts")))
    return docs.join(later, "id", "left").select("id", "text", "starts").mapInArrow(
        _cut_rows, "id long, n_words long, n_removed long, kept_text string").select(
        F.nullif("id", F.lit(_NO_ID)).alias("doc_id"), "n_words", "n_removed", "kept_text")


def cut_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the passages that came up before, as counts and a checksum."""
    return without_repeats(read(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
