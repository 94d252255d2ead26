"""Helpers for exactly-once micro-batch output.

Each micro-batch writes its own folder ``<base>/batch=<id>`` with overwrite,
so a batch replayed after a restart replaces its earlier attempt instead of
adding to it; the checkpoint records which batches are committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def batch_path(base: str, batch_id: int) -> str:
    return f"{base.rstrip('/')}/batch={batch_id}"


def write_batch(df: DataFrame, base: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(batch_path(base, batch_id))


def _fs(spark: SparkSession, base: str):
    p = spark._jvm.org.apache.hadoop.fs.Path(base)
    return p, p.getFileSystem(spark._jsc.hadoopConfiguration())


def committed_batches(spark: SparkSession, base: str) -> list[int]:
    path, fs = _fs(spark, base)
    if not fs.exists(path):
        return []
    out = []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if name.startswith("batch=") and fs.exists(st.getPath().suffix("/_SUCCESS")):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def read_batches(spark: SparkSession, base: str, schema, before: int | None = None) -> DataFrame:
    """All committed batch outputs (optionally only those before ``before``)."""
    ids = [b for b in committed_batches(spark, base) if before is None or b < before]
    if not ids:
        return spark.createDataFrame([], schema)
    paths = [batch_path(base, b) for b in ids]
    return spark.read.schema(schema).option("basePath", base).parquet(*paths).select(
        *[F.col(f.name) for f in schema.fields])
