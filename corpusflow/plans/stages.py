"""Runs in stages that go on where they stopped.

Every finished stage of a run is recorded with the rows it wrote.  When a run that
stopped is started again, its finished stages are left alone and the first unfinished one
starts over; as every stage replaces what it writes, nothing of the stopped attempt
stays.  A run whose stages are all finished does nothing when it is started again.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Mapping
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.plans.store import partition_dir, read_run, read_runs, replace_run
from corpusflow.sources.tables import PREDICTION_COLUMNS, SCHEMAS
from corpusflow.sources.versions import current_versions, read_version, replace_tables

log = logging.getLogger(__name__)

STAGE_SCHEMA = "position int, stage string, finished_in_call int, records long"


def _stage_dir(spark: SparkSession, store: str, run_id: str) -> str:
    return partition_dir(spark, f"{store.rstrip('/')}/stages", "run", run_id)


def finished_stages(spark: SparkSession, store: str, run_id: str) -> DataFrame:
    """``position, stage, finished_in_call, records`` of the stages that a run has finished."""
    base = _stage_dir(spark, store, run_id)
    if "finished" not in current_versions(spark, base):
        return spark.createDataFrame([], STAGE_SCHEMA)
    return read_version(spark, base, "finished")


def run_stages(spark: SparkSession, store: str, run_id: str, stages: Mapping[str, Callable[[], int]]) -> None:
    """Run the unfinished ``stages`` of a run in order; each returns the number of rows it wrote."""
    base = _stage_dir(spark, store, run_id)
    done = [tuple(r) for r in finished_stages(spark, store, run_id).orderBy("position").collect()]
    calls = read_version(spark, base, "calls").first().calls if "calls" in current_versions(spark, base) else 0
    if len(done) == len(stages):
        log.info("run %s has finished all stages before", run_id)
        return
    replace_tables(spark, base, {"calls": spark.createDataFrame([(calls + 1,)], "calls int")})
    for position, (name, stage) in enumerate(stages.items(), 1):
        if position <= len(done):
            log.info("run %s: stage %s was finished before", run_id, name)
            continue
        done.append((position, name, calls + 1, stage()))
        replace_tables(spark, base, {"finished": spark.createDataFrame(done, STAGE_SCHEMA).coalesce(1)})


def run_logged(spark: SparkSession, store: str, run_id: str, dag_id: str, stages: Mapping[str, Callable[[], int]],
               clock: Callable[[], dt.datetime]) -> None:
    """``run_stages`` with the run's entry in the run log of ``store``.

    The stages are called ``load``, ``clean``, ``snapshot`` and ``score``.  The entry reads
    ``running`` while they run, and ``failed`` or ``success`` with their counts afterwards;
    the entries of other runs stay.  A finished run keeps its entry as it is.
    """
    if finished_stages(spark, store, run_id).count() == len(stages):
        run_stages(spark, store, run_id, stages)
        return
    started = clock()

    def record(status: str, finished: dt.datetime | None) -> None:
        rows = {r.stage: r.records for r in finished_stages(spark, store, run_id).collect()}
        accuracy = None
        if "score" in rows:
            share = read_run(spark, f"{store}/predictions", run_id, PREDICTION_COLUMNS).agg(
                F.bround(F.avg(F.col("is_correct").cast("int")), 4)).first()[0]
            accuracy = None if share is None else Decimal(f"{share:.4f}")
        entry = (run_id, dag_id, status, rows.get("load"), rows.get("clean"), rows.get("score"), accuracy, started,
                 finished, finished or started)
        replace_run(spark.createDataFrame([entry], SCHEMAS["run_updates"]), f"{store}/run_updates", run_id, "run_id")
        log.info("run %s: %s, rows %s, accuracy %s", run_id, status, rows, accuracy)

    record("running", None)
    status = "failed"
    try:
        run_stages(spark, store, run_id, stages)
        status = "success"
    finally:
        record(status, clock())


def run_updates(spark: SparkSession, store: str) -> DataFrame:
    """The run log of a store."""
    return read_runs(spark, f"{store}/run_updates", SCHEMAS["run_updates"])
