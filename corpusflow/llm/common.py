"""Shared pieces: table access, word patterns and stored intermediate tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.session import new_output_dir

# White space that separates words: the ASCII space and tab to carriage return.
SPACE_CLASS = r"\x20\x09-\x0D"
SPACE_CHARS = " \t\n\x0b\x0c\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored table, ``<tables_dir>/<name>.parquet`` (a file or a folder of parts)."""
    return spark.read.parquet(f"{str(tables_dir).rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    This cuts the lineage at a table that every executor can read, so the loss
    of an executor repeats no finished work.
    """
    spark = df.sparkSession
    path = new_output_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other letter as it is."""
    return F.translate(text, _UPPER, _UPPER.lower())


def space_words(text: Column) -> Column:
    """The words of a text: runs without ASCII white space (null and blank texts: none)."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACE_CHARS))
    empty = F.array().cast("array<string>")
    return F.when(F.length(trimmed) == 0, empty).otherwise(F.split(trimmed, f"[{SPACE_CLASS}]+"))


def tokenizer_dir(path: str | None = None) -> str:
    """The folder with tokenizer files: the argument, or the variable ``TOKENIZER_DIR``."""
    found = path or os.environ.get("TOKENIZER_DIR")
    if not found:
        raise ValueError("give the tokenizer folder or set TOKENIZER_DIR")
    return found
