"""Prepares a text corpus for training: filter, deduplicate, decontaminate, mask, pack.

Each stage takes ``(spark, docs, tables_dir)``, works on all rows that the one before kept
and returns a table; all but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corpusflow.llm.common import read, stored
from corpusflow.llm.decontamination import drop_contaminated
from corpusflow.llm.near_copies import drop_near_copies
from corpusflow.llm.packing import pack_remaining
from corpusflow.llm.secrets import mask_secrets
from corpusflow.llm.toxicity import drop_toxic

STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack_remaining),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each result is written before it is used."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
