"""Binary token files: documents as ids in ascending id order, one wavelet matrix per shard.

A shard is one compressed file from which single tokens, counts and occurrences of a token
can be read without decoding the rest (see ``wavelet``).  Tasks write their shards straight
to the output folder under names of their own; the manifest, written by Spark when a task
has succeeded, says which files count, so a repeated task leaves no double.

Cases: a null text counts as empty and holds its end id only; rows with equal ids are
written as separate documents; null ids come first; an empty table gives no shard.
"""

from __future__ import annotations

import contextlib
import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpusflow.llm.common import read, stored, tokenizer_dir
from corpusflow.llm.token_ids import text_encoder
from corpusflow.llm.wavelet import WaveletMatrix, wavelet_bytes
from corpusflow.session import new_output_dir, ship_package

END_ID = 2
# A shard is closed once it holds so many ids; a longer document has a shard of its own.
SHARD_TOKENS = 4_000_000


def _folder(uri: str):
    from pyarrow import fs

    # Hadoop's name for S3 storage is one that Arrow does not know.
    uri = uri.replace("s3a://", "s3://", 1)
    return fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else os.path.abspath(uri))


@contextlib.contextmanager
def open_shard(filesystem, path: str) -> Iterator[WaveletMatrix]:
    """A shard on an Arrow file system; lookups read only the blocks that they need."""
    with filesystem.open_input_file(path) as source:
        yield WaveletMatrix(lambda start, size: source.read_at(size, start))


def write_shards(docs: DataFrame, tokenizer_file: str, folder: str,
                 shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Write the shards of ``docs(doc_id, text)``; returns the manifest, one row per shard.

    Columns: ``first_id``, ``task`` and ``shard`` (the order of shards), ``file``,
    ``n_tokens`` and the lists ``doc_ids`` and ``lengths`` of its documents.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode = text_encoder(tokenizer_file, keeps_spaces=True)
        filesystem, root = _folder(folder)
        task, shard = TaskContext.get().partitionId(), 0
        ids, parts, total = [], [], 0

        def close() -> pa.RecordBatch:
            name = f"shard-{task:06d}-{shard:04d}-{uuid.uuid4().hex}.wmx"
            flat = np.concatenate(parts)
            with filesystem.open_output_stream(f"{root}/{name}") as out:
                out.write(wavelet_bytes(flat, 8 * encode.dtype.itemsize))
            return pa.RecordBatch.from_pylist(
                [{"task": task, "shard": shard, "file": name, "n_tokens": total, "doc_ids": ids,
                  "lengths": [len(p) for p in parts]}],
                pa.schema([("task", pa.int32()), ("shard", pa.int32()), ("file", pa.string()),
                           ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                           ("lengths", pa.list_(pa.int64()))]))

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids.append(doc_id)
                parts.append(np.append(encode(text), encode.dtype.type(END_ID)))
                total += len(parts[-1])
                if total >= shard_tokens:
                    yield close()
                    ids, parts, total, shard = [], [], 0, shard + 1
        if parts:
            yield close()

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(run, "task int, shard int, file string, n_tokens long, "
                                          "doc_ids array<long>, lengths array<long>"), "token_manifest")


def read_shards(manifest: DataFrame, folder: str) -> DataFrame:
    """Every document as the files hold it: ``doc_id, start, n_tokens, ids_crc32``."""
    ship_package(manifest.sparkSession)
    before = Window.orderBy("task", "shard").rowsBetween(Window.unboundedPreceding, -1)
    places = manifest.select("file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = _folder(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with open_shard(filesystem, f"{root}/{row['file']}") as shard:
                    ids = shard.decode().astype("<u4")
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                crc = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(starts, ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["start"]),
                     pa.array(row["lengths"], pa.int64()), pa.array(crc, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    # Their rows are short: without a shuffle of their own, which no key lets Spark merge with the
    # join's, all shards would be read in one task.
    tasks = max(1, -(-manifest.count() // 2))
    spread = manifest.join(places, "file").select("file", "start", "doc_ids", "lengths").repartition(tasks)
    return spread.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def encode_documents(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents to token files and list them as read back from there."""
    file = os.path.join(tokenizer_dir(tokenizers), "byte_bpe_50k.json")
    folder = new_output_dir(spark, "token_files")
    return read_shards(write_shards(read(spark, tables_dir, "documents"), file, folder), folder)
