"""Run-partitioned tables: replace one run's rows and leave every other run alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def partition_dir(spark: SparkSession, base: str, column: str, value: str) -> str:
    """The folder Spark uses for ``column=value`` (same escaping as its writer)."""
    utils = spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    return f"{base.rstrip('/')}/{column}={utils.escapePathName(value)}"


def replace_run(df: DataFrame, base: str, run_id: str, column: str = "pipeline_run_id") -> None:
    """Overwrite the ``run_id`` partition of the table at ``base`` with ``df``.

    Dynamic partition overwrite touches only the partitions present in the
    data; a run with no rows is written as an empty partition so that its old
    rows disappear as well.
    """
    spark = df.sparkSession
    rows = df.filter(F.col(column) == F.lit(run_id))
    if rows.limit(1).count() == 0:
        (rows.drop(column).write.mode("overwrite")
         .parquet(partition_dir(spark, base, column, run_id)))
        return
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(column).parquet(base))


def read_run(spark: SparkSession, base: str, run_id: str, columns: list[str],
             column: str = "pipeline_run_id") -> DataFrame:
    """One run's rows from a run-partitioned table.

    Only that run's folder is read, and the run id is given back as the text it is:
    Spark would read ids like ``007`` from folder names as numbers.
    """
    rows = spark.read.parquet(partition_dir(spark, base, column, run_id))
    return rows.withColumn(column, F.lit(run_id)).select(*columns)


def read_runs(spark: SparkSession, base: str, schema: T.StructType) -> DataFrame:
    """All runs of a run-partitioned table; an empty frame if nothing was written yet."""
    path = spark._jvm.org.apache.hadoop.fs.Path(base)
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(base)


def next_id(stored: DataFrame, run_id: str, column: str = "pipeline_run_id") -> int:
    """The first free id of a run-partitioned table when ``run_id`` is written anew."""
    others = stored.where(F.col(column) != F.lit(run_id))
    return others.agg(F.coalesce(F.max("id"), F.lit(0)).alias("last")).first()["last"] + 1
