"""Headed CSV reading and writing that round-trips text exactly.

Spark's defaults split multi-line records, trim edge spaces on write and
read an empty quoted field as null; the options below keep embedded
newlines, quotes, commas, tabs, edge spaces and the empty string intact.

A record may span lines, so a file can't simply be cut at line breaks.  Large files are read
by many tasks all the same: each counts the quotes in its block, and the number of quotes
before a block tells whether it starts inside a quoted field, hence where its first whole
record starts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpusflow.session import ship_package

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
    "nullValue": "\u0000",
    "lineSep": "\n",
}

READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    # Only a field written as a null is null; a quoted "" stays the empty text.
    "nullValue": "\u0000",
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).options(**WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read headed CSV; all columns as strings unless ``schema`` is given.  Each file is one task."""
    reader = spark.read.options(**{k: v for k, v in READ_OPTIONS.items() if v is not None})
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


# The place of a record: its file, the block of the file it starts in, and its number there.
PLACE = ["__file", "__block", "__record"]
_RECORD_SCHEMA = "__file string, __block long, __record long, starts boolean, ends boolean, text string"


def _join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines of file blocks as records; what a block holds of a record that crosses its edge is a part."""
    block, number, lines, starts, quoted = None, 0, [], True, False
    found: list[tuple] = []

    def part(ends: bool) -> None:
        found.append((*block, number, starts, ends, "\n".join(lines)))

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.bool_(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)],
                                          [*PLACE, "starts", "ends", "text"])

    for batch in batches:
        for file, start, inside, line in zip(*(batch[c].to_pylist() for c in ("file", "start", "inside", "value"))):
            if (file, start) != block:
                if lines:
                    part(ends=False)
                block, number, lines, starts, quoted = (file, start), 0, [], not inside, inside
            lines.append(line)
            quoted ^= line.count('"') % 2 == 1
            if not quoted:
                part(ends=True)
                number, lines, starts = number + 1, [], True
        if found:
            yield batch_of(found)
            found = []
    if lines:
        part(ends=False)
        yield batch_of(found)


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Each record of a CSV file, or of a folder of them, as ``text`` with its place.

    Fields that hold commas, quotes or line breaks must be quoted, with inner quotes doubled.
    """
    ship_package(spark)
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), "value")
    quotes = F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"'), F.lit("")))
    blocks = lines.groupBy("file", "start").agg(F.sum(quotes).alias("quotes"))
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    inside = F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2 == 1
    # One row per block of a file.
    states = F.broadcast(blocks.select("file", "start", inside.alias("inside")))
    records = lines.join(states, ["file", "start"]).mapInArrow(_join_lines, _RECORD_SCHEMA)
    whole = records.where(F.col("starts") & F.col("ends"))
    owner = F.sum(F.col("starts").cast("int")).over(Window.partitionBy("__file").orderBy("__block", "__record"))
    parts = records.where(~F.col("starts") | ~F.col("ends")).withColumn("owner", owner)
    joined = parts.groupBy("__file", "owner").agg(F.array_sort(F.collect_list(F.struct(
        "__block", "__record", "text"))).alias("parts")).select(
        "__file", F.col("parts")[0]["__block"].alias("__block"), F.col("parts")[0]["__record"].alias("__record"),
        F.array_join(F.transform("parts", lambda p: p["text"]), "\n").alias("text"))
    return whole.select(*PLACE, "text").unionByName(joined).withColumn("text", F.regexp_replace("text", "\r$", ""))


def csv_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read landed CSV with an all-text schema taken from its header, and each record's ``PLACE``.

    Every file of a folder has a header.  Raises ``FileNotFoundError`` for a missing path,
    like a file reader.
    """
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        raise FileNotFoundError(path)
    schema = T.StructType([T.StructField(c, T.StringType()) for c in read_csv(spark, path).columns])
    if not len(schema):
        return spark.createDataFrame([], T.StructType([*schema, *_place_fields()]))
    header = (F.col("__block") == 0) & (F.col("__record") == 0)
    options = {k: v for k, v in READ_OPTIONS.items() if k != "header"}
    fields = F.from_csv("text", ", ".join(f"`{c.replace('`', '``')}` string" for c in schema.names), options)
    return csv_records(spark, path).where(~header & (F.col("text") != "")).select(*PLACE, fields.alias("r")).select(
        *[F.col("r").getField(c).alias(c) for c in schema.names], *PLACE)


def _place_fields() -> list[T.StructField]:
    return [T.StructField(name, kind) for name, kind in zip(PLACE, (T.StringType(), T.LongType(), T.LongType()))]
