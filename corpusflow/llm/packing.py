"""Best-fit packing of tokenized documents into training sequences of a fixed length.

Packing is hierarchical.  Each partition packs its documents by best-fit decreasing and
emits the bins that are nearly full.  The underfull bins go on as items to the next
round with fewer partitions, where they are packed again, until one partition holds the
rest.  From round to round less is asked of a full bin, so the number of rounds is fixed
and no task ever holds more than ``BINS_PER_TASK`` bins on average.

Cases: a null text counts as empty and packs as its end token; only documents longer than
a sequence are cut; rows with equal or null ids are packed as separate documents.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.llm.common import read, stored, tokenizer_dir
from corpusflow.llm.token_ids import text_encoder
from corpusflow.session import ship_package

CAPACITY = 2048
END_ID = 0
BINS_PER_TASK = 50_000
# Free tokens that a bin may have to be emitted, round by round; the last takes all.
SLACK = (8, 32, 128, 512, CAPACITY)

_PIECE = "doc_id {id}, piece int, start long, length int, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenized ``docs(doc_id, text)``: one row per document, or per full sequence of a long one."""
    ship_package(docs.sparkSession)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(tokenizer_file, keeps_spaces=False)
        for batch in batches:
            rows: list[tuple] = []
            for row, text in enumerate(batch["text"].to_pylist()):
                ids = np.append(encode(text), encode.dtype.type(END_ID)).astype("<u4")
                rows += [(row, piece, start, min(capacity, len(ids) - start),
                          zlib.crc32(ids[start:start + capacity].tobytes()))
                         for piece, start in enumerate(range(0, len(ids), capacity))]
            of, piece, start, length, crc = zip(*rows) if rows else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(of, pa.int32())), pa.array(piece, pa.int32()),
                 pa.array(start, pa.int64()), pa.array(length, pa.int32()), pa.array(crc, pa.int64())],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(run, _PIECE.format(id=id_type))


def best_fit(lengths: list[int], capacity: int = CAPACITY) -> list[list[int]]:
    """Bins, as lists of item numbers, by best-fit decreasing.

    ``free`` has bit r set if some bin has exactly r tokens left, so the tightest bin
    for an item is the lowest set bit from its length on.
    """
    bins: list[list[int]] = []
    left: list[list[int]] = [[] for _ in range(capacity + 1)]
    free = 0
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        size = lengths[item]
        fitting = free >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            at = left[room].pop()
            if not left[room]:
                free &= ~(1 << room)
            bins[at].append(item)
        else:
            room, at = capacity, len(bins)
            bins.append([item])
        room -= size
        if room:
            left[room].append(at)
            free |= 1 << room
    return bins


def _packer(capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = list(batches)
        if not found:
            return
        table = pa.Table.from_batches(found).combine_chunks().sort_by("order")
        lengths = table["length"].to_pylist()
        bins = best_fit(lengths, capacity)
        members = table["members"].combine_chunks()
        counts = np.diff(members.offsets.to_numpy())
        moved = members.take(pa.array([i for b in bins for i in b], pa.int64()))
        totals = [sum(lengths[i] for i in b) for b in bins]
        starts = np.concatenate([[0], np.cumsum([int(counts[b].sum()) for b in bins])]).astype(np.int32)
        joined = pa.ListArray.from_arrays(pa.array(starts), moved.flatten())
        order = table["order"].combine_chunks().take(pa.array([b[0] for b in bins], pa.int64()))
        packed = pa.Table.from_arrays([order, pa.array(totals, pa.int32()), joined], ["order", "length", "members"])
        yield from packed.to_batches(max_chunksize=10_000)
    return run


def pack(pieces: DataFrame, capacity: int = CAPACITY, bins_per_task: int = BINS_PER_TASK) -> DataFrame:
    """Pieces with ``sequence_id`` and ``offset``: where each stands in its sequence."""
    spark = pieces.sparkSession
    ship_package(spark)
    member = F.struct("doc_id", "piece", "start", "length", "ids_crc32")
    bins = pieces.select(F.xxhash64("doc_id", "piece").alias("order"), "length", F.array(member).alias("members"))
    full, rest = [bins.where(F.col("length") >= capacity)], bins.where(F.col("length") < capacity)
    for slack in SLACK:
        tasks = max(1, -(-rest.count() // bins_per_task))
        slack = capacity if tasks == 1 else slack
        packed = stored(rest.repartition(tasks, "order").mapInArrow(_packer(capacity), rest.schema), "packed_bins")
        full.append(packed.where(F.col("length") >= capacity - slack))
        rest = packed.where(F.col("length") < capacity - slack)
        if slack == capacity:
            break
    every = full[0]
    for part in full[1:]:
        every = every.unionByName(part)
    # Members lie in a row: each starts where the ones before it end.
    ends = F.aggregate("members", F.array(F.lit(0)), lambda done, m: F.concat(
        F.array(F.get(done, F.lit(0)) + m["length"]), done))
    placed = F.arrays_zip(F.col("members").alias("m"), F.slice(F.reverse(ends), 1, F.size("members")).alias("offset"))
    numbered = every.select(F.monotonically_increasing_id().alias("sequence_id"), placed.alias("placed"))
    return (numbered.select("sequence_id", F.explode("placed").alias("p"))
            .select("p.m.doc_id", "p.m.piece", "p.m.start", F.col("p.m.length").cast("long").alias("length"),
                    "p.m.ids_crc32", "sequence_id", F.col("p.offset").cast("long").alias("offset")))


def _pack_texts(docs: DataFrame, folder: str | None) -> DataFrame:
    file = os.path.join(tokenizer_dir(folder), "word_bpe_49k.json")
    return pack(stored(token_pieces(docs, file), "token_pieces"))


def pack_documents(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's place in the training sequences."""
    return _pack_texts(read(spark, tables_dir, "documents"), tokenizers)


def pack_remaining(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents that the earlier stages of a pipeline kept."""
    return _pack_texts(docs, None)
