"""Session-level helpers: time zone, shared work folder and size-checked broadcast."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# Session settings the jobs are designed for on a large cluster: adaptive
# execution with partition coalescing and skew-join splitting, and reuse of
# shuffle output between the branches of one plan.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.exchange.reuse": "true",
    "spark.sql.session.timeZone": "UTC",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime-changeable settings of ``RECOMMENDED_CONF`` on a session."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)


def ensure_utc(spark: SparkSession) -> None:
    """All dates and hours in the reports are UTC; pin the session zone."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Outputs of jobs and streaming checkpoints live under it so that they
    survive the loss of an executor.  When the setting is missing on a local
    session (as in tests), a fresh folder is created and registered.
    """
    sc = spark.sparkContext
    found = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not found:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        found = tempfile.mkdtemp(prefix="corpusflow-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(found)
    return found.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    base = shared_dir(spark)
    path = f"{base}/corpusflow/{name}/{uuid.uuid4().hex}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def job_dir(spark: SparkSession, tables_dir: str, name: str) -> str:
    """The lasting place of a job's tables, exports and stream checkpoints.

    It is the same whenever the job runs over the same tables, so a rerun replaces or
    continues what is there instead of leaving another copy.
    """
    tables = hashlib.md5(str(tables_dir).rstrip("/").encode(), usedforsecurity=False).hexdigest()[:12]
    return f"{shared_dir(spark)}/corpusflow/jobs/{name}/{tables}"


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over all cores before CPU-heavy per-row work.

    A small table can arrive as a single Parquet row group, hence one task;
    when the input has fewer partitions than the session's parallelism it is
    repartitioned round-robin.  Large inputs already have more splits than
    cores and pass through unchanged (no extra shuffle).
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only when it has at most ``max_rows`` rows.

    The frame is persisted and counted first, so the size check is a fact and
    not an estimate.  Larger frames are returned unchanged and Spark picks a
    shuffle join (with AQE skew handling) instead.
    """
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    if kept.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(kept)
    return kept


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (for pandas and Arrow functions).

    The package is zipped once per application into the driver's own temporary
    folder; ``addPyFile`` then sends it to the executors, so no shared folder
    and no file system besides the driver's is touched.
    """
    import zipfile

    import corpusflow

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(corpusflow.__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="corpusflow-code-"), "corpusflow.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)
