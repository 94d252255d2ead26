"""Dense numbering and seeded orders that scale past one task.

A global ``row_number()`` without ``PARTITION BY`` pulls every row into one
task.  Instead the rows are range-partitioned and sorted on the order key,
each row takes its position inside its partition, and a tiny table of
per-partition counts turns those positions into global ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusflow.config import SEED

_PART = "__part"
_LOCAL = "__local"


def seeded_order_key(key: Column | str, seed: int = SEED) -> Column:
    """A pseudo-random but reproducible sort key: md5 of ``'<seed>:<key>'``.

    It depends only on the seed and the key, never on partitioning or on the
    order the rows arrive in.
    """
    k = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))


def assign_dense_ids(df: DataFrame, order: Sequence[Column | str], id_col: str = "id",
                     num_partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` = 1..n following ``order`` (which must be total).

    Rows are range-partitioned on ``order`` and the partitioned frame is
    checkpointed, so the counting pass and the numbering pass see the same
    partitions even if an executor is lost in between.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    placed = (df.repartitionByRange(n, *order_cols)
              .sortWithinPartitions(*order_cols)
              .withColumn(_PART, F.spark_partition_id())
              .withColumn(_LOCAL, F.monotonically_increasing_id()))
    placed = placed.withColumn(
        _LOCAL, F.col(_LOCAL) - F.shiftleft(F.col(_PART).cast("long"), 33))
    placed = placed.checkpoint(eager=True)
    offsets = (placed.groupBy(_PART).agg(F.count(F.lit(1)).alias("__n"))
               .withColumn("__offset", F.coalesce(
                   F.sum("__n").over(Window.orderBy(_PART).rowsBetween(
                       Window.unboundedPreceding, -1)), F.lit(0)))
               .select(_PART, "__offset"))
    # One row per partition: the offsets table is bounded by the partition count.
    numbered = placed.join(F.broadcast(offsets), _PART)
    return (numbered.withColumn(id_col, (F.col("__offset") + F.col(_LOCAL) + 1).cast("long"))
            .drop(_PART, _LOCAL, "__offset"))


def rank_within_groups(df: DataFrame, group: str, order: Sequence[Column | str],
                       rank_col: str = "rank") -> DataFrame:
    """1-based rank inside each ``group`` value by ``order``, without putting a
    whole group into one task: number globally by (group, order), then
    subtract each group's first number.

    Meant for grouping keys with few values (classes, calendar days): the
    one-row-per-group table of first numbers is broadcast.
    """
    numbered = assign_dense_ids(df, [F.col(group), *order], id_col="__gid")
    starts = numbered.groupBy(group).agg(F.min("__gid").alias("__start"))
    return (numbered.join(F.broadcast(starts), group)
            .withColumn(rank_col, (F.col("__gid") - F.col("__start") + 1).cast("long"))
            .drop("__gid", "__start"))
