"""The daily classification run as one Spark job.

Load landed files, clean, snapshot, score with the saved model and record
the run.  Every table the run writes is keyed by the run id, so starting a stage
again replaces its rows instead of adding to them, and a run that stopped halfway
goes on with its first unfinished stage.  A failing stage is recorded as ``failed``.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.operators import ingest
from corpusflow.operators.runs import merge_run_updates
from corpusflow.operators.text import processed_records
from corpusflow.plans.stages import run_logged, run_updates
from corpusflow.plans.store import next_id, read_run, read_runs, replace_run
from corpusflow.plans.training import score_records
from corpusflow.sources.csv_files import write_csv
from corpusflow.sources.model_store import load_model
from corpusflow.sources.tables import RUN_COLUMNS, SCHEMAS

log = logging.getLogger(__name__)


def snapshot_name(run_id: str) -> str:
    """File-name form of a run id: ':' and '+' become '-'."""
    return run_id.replace(":", "-").replace("+", "-")


def export_snapshot(processed: DataFrame, base: str, run_id: str) -> str:
    """Headed CSV of the processed rows, ``base/run_id/processed_<run id with ':' and '+' as '-'>.csv``.

    Like all Spark output it is a folder of parts.  Exporting a run again replaces its
    snapshot; those of other runs stay.
    """
    target = f"{base.rstrip('/')}/{run_id}/processed_{snapshot_name(run_id)}.csv"
    write_csv(processed, target)
    return target


def run_stages_of(spark: SparkSession, store: str, run_id: str, load: Callable[[], DataFrame],
                  stop_words: Sequence[str], model_uri: str, clock: Callable[[], dt.datetime]
                  ) -> dict[str, Callable[[], int]]:
    """The stages of a run over the raw records that ``load`` gives, each replacing its rows in ``store``."""
    def stored(name: str) -> DataFrame:
        return read_run(spark, f"{store}/{name}", run_id, [f.name for f in SCHEMAS[name].fields], "run_id")

    def keep(rows: DataFrame, name: str) -> int:
        replace_run(rows.withColumn("run_id", F.lit(run_id)), f"{store}/{name}", run_id, "run_id")
        return stored(name).count()

    def score() -> int:
        saved = load_model(spark, model_uri)
        first_id = next_id(read_runs(spark, f"{store}/predictions", SCHEMAS["predictions"]), run_id)
        rows = score_records(saved, stored("raw_records"), stop_words, run_id, clock(), first_id)
        replace_run(rows, f"{store}/predictions", run_id)
        return read_run(spark, f"{store}/predictions", run_id, ["id"]).count()

    def snapshot() -> int:
        export_snapshot(stored("processed_records"), f"{store}/snapshots", run_id)
        return stored("processed_records").count()

    return {"load": lambda: keep(load(), "raw_records"),
            "clean": lambda: keep(processed_records(stored("raw_records"), stop_words, clock()), "processed_records"),
            "snapshot": snapshot, "score": score}


def daily_classification_run(abstract_rows: DataFrame, stop_words: Sequence[str], runs: DataFrame,
                             model_uri: str, store: str, run_id: str, job_name: str, mode: str,
                             clock: Callable[[], dt.datetime]) -> DataFrame:
    """Run every unfinished stage for ``run_id`` and return its row of the new run table."""
    spark = abstract_rows.sparkSession

    def load() -> DataFrame:
        judged = ingest.judged_rows(abstract_rows).persist(StorageLevel.MEMORY_AND_DISK)
        report = ingest.ingest_file_report(abstract_rows, judged).persist(StorageLevel.MEMORY_AND_DISK)
        report.filter(F.col("status") != "accepted").withColumn("run_id", F.lit(run_id)) \
            .write.mode("overwrite").parquet(f"{store}/quarantine/{snapshot_name(run_id)}")
        return ingest.ingest_abstract_files(abstract_rows, clock(), report, judged)

    stages = run_stages_of(spark, store, run_id, load, stop_words, model_uri, clock)
    export = stages["snapshot"]

    def optional_snapshot() -> int | None:
        try:
            return export()
        except Exception:  # an optional export never stops the run
            log.exception("snapshot export failed for %s", run_id)
            return None

    run_logged(spark, store, run_id, f"{job_name}[{mode}]", stages | {"snapshot": optional_snapshot}, clock)
    return merge_run_updates(runs, run_updates(spark, store)).filter(F.col("run_id") == run_id).select(*RUN_COLUMNS)
