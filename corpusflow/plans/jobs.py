"""Runnable jobs: each reads the stored tables under one folder and returns a
DataFrame.  They bind operators to table names, fixed run parameters and
their output place, and are what a scheduler or a notebook calls.  Jobs that write
take the place as ``out``; by default it is a folder of the job's own below
``spark.checkpoint.dir``, the same for every run over the same tables.

Every job reads whole tables; nothing is sampled or capped except where a
top-k is the report itself.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.operators import classify, corpus, ingest, naive_bayes, predictions, requests, runs
from corpusflow.operators import bilstm, calibration, cross_validation, explanations, near_duplicates, sampling, text, training_history, vocabulary_drift
from corpusflow.operators.bilstm_net import NetConfig
from corpusflow.operators.logistic import fit_logistic_regression, logistic_request_scores
from corpusflow.plans import daily_run, release, store, training, withdrawal
from corpusflow.session import job_dir, spread
from corpusflow.sources.csv_files import read_csv, write_csv
from corpusflow.sources.model_store import load_model
from corpusflow.sources.tables import PREDICTION_COLUMNS, SCHEMAS, load_stop_words, read_table
from corpusflow.sources.versions import read_version, replace_table, replace_tables, version_path

log = logging.getLogger(__name__)
UTC = dt.timezone.utc

# Clock of the jobs: load, processing and scoring time.  A fixed value makes
# reruns produce identical tables.
JOB_CLOCK = dt.datetime(2025, 1, 15, 0, 0, 0, tzinfo=UTC)
# Point in time for the reconstructed run table.
RUN_LOG_AS_OF = dt.datetime(2024, 12, 20, 0, 0, 0, tzinfo=UTC)
# Run written by the scoring and daily jobs.
JOB_RUN_ID = "scheduled__2025-01-15T06:00:00+00:00"
JOB_NAME = "clinical_text_daily"
# Run that holds the records scored after all others.
NEW_RECORDS_RUN_ID = "manual__2025-01-15T00:00:00+00:00"
# Delivered file that the withdrawal job takes back.
WITHDRAWN_FILE = "archive/bulk_import_2024-01-02.csv"


# Tables whose rows carry text that is cleaned, tokenised or scored per row.
TEXT_TABLES = ("raw_records", "classify_requests")


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    df = read_table(spark, tables_dir, name)
    return spread(df) if name in TEXT_TABLES else df


def _sw(spark: SparkSession, tables_dir: str) -> list[str]:
    return load_stop_words(spark, tables_dir)


# --- landing files ---

def file_header_check_job(spark, tables_dir):
    return ingest.file_header_check(_t(spark, tables_dir, "abstract_rows"))


def file_label_violations_job(spark, tables_dir):
    return ingest.file_label_violations(_t(spark, tables_dir, "abstract_rows"))


def ingest_file_report_job(spark, tables_dir):
    return ingest.ingest_file_report(_t(spark, tables_dir, "abstract_rows"))


def late_file_arrivals_job(spark, tables_dir):
    return ingest.late_file_arrivals(_t(spark, tables_dir, "abstract_rows"))


def ingest_abstract_files_job(spark, tables_dir, out=None):
    """Replace the raw table by the records of accepted files, and the quarantine by the rejected files."""
    rows = _t(spark, tables_dir, "abstract_rows")
    out = out or job_dir(spark, tables_dir, "ingest_abstract_files")
    judged = ingest.judged_rows(rows).persist(StorageLevel.MEMORY_AND_DISK)
    report = ingest.ingest_file_report(rows, judged).persist(StorageLevel.MEMORY_AND_DISK)
    dropped = report.agg(F.sum("rows_dropped")).first()[0]
    log.info("rows dropped for null text or label: %s", dropped)
    raw = ingest.ingest_abstract_files(rows, JOB_CLOCK, report, judged)
    replace_tables(spark, out, {"quarantine": report.filter(F.col("status") != "accepted"), "raw_records": raw})
    report.unpersist()
    judged.unpersist()
    return read_version(spark, out, "raw_records", SCHEMAS["raw_records"])


# --- text ---

def clean_raw_records_job(spark, tables_dir, out=None):
    raw, sw = _t(spark, tables_dir, "raw_records"), _sw(spark, tables_dir)
    out = out or job_dir(spark, tables_dir, "clean_raw_records")
    processed = replace_table(text.processed_records(raw, sw, JOB_CLOCK), out, "processed_records")
    m = text.preprocess_metrics(processed).first()
    log.info("rows processed %s, average token count %s", m.rows_processed, m.avg_token_count)
    return processed


def preprocess_metrics_job(spark, tables_dir):
    raw, sw = _t(spark, tables_dir, "raw_records"), _sw(spark, tables_dir)
    return text.preprocess_metrics(text.processed_records(raw, sw, JOB_CLOCK))


def scoring_input_job(spark, tables_dir):
    return text.scoring_input(_t(spark, tables_dir, "raw_records"), _sw(spark, tables_dir))


def fit_vocabulary_job(spark, tables_dir):
    raw, sw = _t(spark, tables_dir, "raw_records"), _sw(spark, tables_dir)
    vocab = text.fit_vocabulary(raw, sw)
    log.info("distinct words: %s", vocab.count() - 1)
    return vocab


def encode_and_pad_job(spark, tables_dir):
    raw, sw = _t(spark, tables_dir, "raw_records"), _sw(spark, tables_dir)
    vocab = text.fit_vocabulary(raw, sw).persist(StorageLevel.MEMORY_AND_DISK)
    return text.encode_and_pad(raw, sw, vocab)


def one_hot_labels_job(spark, tables_dir):
    return text.one_hot_labels(_t(spark, tables_dir, "raw_records"))


# --- corpus reports ---

def label_distribution_job(spark, tables_dir):
    return corpus.label_distribution(_t(spark, tables_dir, "raw_records"))


def monthly_ingest_volume_job(spark, tables_dir):
    return corpus.monthly_ingest_volume(_t(spark, tables_dir, "raw_records"))


def source_file_summary_job(spark, tables_dir):
    return corpus.source_file_summary(_t(spark, tables_dir, "raw_records"))


def class_examples_job(spark, tables_dir):
    return corpus.class_examples(_t(spark, tables_dir, "raw_records"))


def conflicting_label_texts_job(spark, tables_dir):
    return corpus.conflicting_label_texts(_t(spark, tables_dir, "raw_records"))


def token_length_by_class_job(spark, tables_dir):
    return corpus.token_length_by_class(_t(spark, tables_dir, "raw_records"), _sw(spark, tables_dir))


def approx_token_percentiles_job(spark, tables_dir):
    return corpus.approx_token_percentiles(_t(spark, tables_dir, "raw_records"), _sw(spark, tables_dir))


def top_terms_per_class_job(spark, tables_dir):
    return corpus.top_terms_per_class(_t(spark, tables_dir, "raw_records"), _sw(spark, tables_dir))


def bigram_counts_per_class_job(spark, tables_dir):
    return corpus.bigram_counts_per_class(_t(spark, tables_dir, "raw_records"), _sw(spark, tables_dir))


def distinctive_terms_job(spark, tables_dir):
    return corpus.distinctive_terms(_t(spark, tables_dir, "raw_records"), _sw(spark, tables_dir))


def vocabulary_coverage_job(spark, tables_dir):
    raw, sw = _t(spark, tables_dir, "raw_records"), _sw(spark, tables_dir)
    vocab = text.fit_vocabulary(raw, sw).persist(StorageLevel.MEMORY_AND_DISK)
    return corpus.vocabulary_coverage(raw, sw, vocab)


def approx_distinct_words_per_class_job(spark, tables_dir):
    return corpus.approx_distinct_words_per_class(_t(spark, tables_dir, "raw_records"),
                                                  _sw(spark, tables_dir))


def near_duplicate_texts_job(spark, tables_dir):
    return near_duplicates.near_duplicate_texts(_t(spark, tables_dir, "raw_records"), _sw(spark, tables_dir))


def shuffle_corpus_job(spark, tables_dir):
    raw = _t(spark, tables_dir, "raw_records")
    return sampling.shuffle_corpus(raw).select("position", *[f.name for f in SCHEMAS["raw_records"].fields])


def stratified_split_job(spark, tables_dir):
    raw = _t(spark, tables_dir, "raw_records").select("id", "label_raw")
    return sampling.stratified_split(raw).select("id", "label_raw", "split")


def generate_labelled_corpus_job(spark, tables_dir):
    return sampling.generate_labelled_corpus(spark, _t(spark, tables_dir, "stop_words"))


def export_corpus_job(spark, tables_dir, out=None):
    """Write the corpus as headed CSV plus a backup copy; read the corpus back.

    Both copies change in one step, so the backup always equals the corpus.
    """
    raw = _t(spark, tables_dir, "raw_records")
    out = out or job_dir(spark, tables_dir, "export_corpus")
    corpus_rows = raw.select(F.col("original_text").alias("medical_abstract"),
                             F.col("label_raw").alias("condition_label"))
    replace_tables(spark, out, {"corpus": corpus_rows, "backup/corpus": corpus_rows}, write_csv)
    return read_csv(spark, version_path(spark, out, "corpus"), corpus_rows.schema)


def export_processed_snapshot_job(spark, tables_dir, out=None):
    raw, sw = _t(spark, tables_dir, "raw_records"), _sw(spark, tables_dir)
    processed = text.processed_records(raw, sw, JOB_CLOCK)
    base = out or job_dir(spark, tables_dir, "export_processed_snapshot")
    return read_csv(spark, daily_run.export_snapshot(processed, base, JOB_RUN_ID), SCHEMAS["processed_records"])


# --- prediction store ---

def orphan_predictions_job(spark, tables_dir):
    return predictions.orphan_predictions(_t(spark, tables_dir, "predictions"), _t(spark, tables_dir, "raw_records"))


def unscored_records_job(spark, tables_dir):
    return predictions.unscored_records(_t(spark, tables_dir, "raw_records"), _t(spark, tables_dir, "predictions"))


def dedupe_run_predictions_job(spark, tables_dir):
    return predictions.dedupe_run_predictions(_t(spark, tables_dir, "predictions"))


def latest_run_predictions_job(spark, tables_dir):
    return predictions.latest_run_predictions(_t(spark, tables_dir, "predictions"))


def latest_run_confusion_job(spark, tables_dir):
    return predictions.latest_run_confusion(_t(spark, tables_dir, "predictions"), _t(spark, tables_dir, "raw_records"))


def latest_run_confusion_grid_job(spark, tables_dir):
    return predictions.latest_run_confusion_grid(_t(spark, tables_dir, "predictions"),
                                                 _t(spark, tables_dir, "raw_records"))


def run_accuracy_job(spark, tables_dir):
    return predictions.run_accuracy(_t(spark, tables_dir, "predictions"))


def run_ids_descending_job(spark, tables_dir):
    return predictions.run_ids_descending(_t(spark, tables_dir, "predictions"))


def prediction_details_job(spark, tables_dir):
    return predictions.prediction_details(_t(spark, tables_dir, "predictions"), _t(spark, tables_dir, "raw_records"))


def filtered_run_accuracy_job(spark, tables_dir):
    return predictions.filtered_run_accuracy(_t(spark, tables_dir, "predictions"),
                                             _t(spark, tables_dir, "raw_records"))


def confidence_calibration_job(spark, tables_dir):
    return predictions.confidence_calibration(_t(spark, tables_dir, "predictions"))


def prediction_store_validation_job(spark, tables_dir):
    return predictions.prediction_store_validation(_t(spark, tables_dir, "predictions"),
                                                   _t(spark, tables_dir, "pipeline_runs"))


def accuracy_by_length_bucket_job(spark, tables_dir):
    return predictions.accuracy_by_length_bucket(_t(spark, tables_dir, "predictions"),
                                                 _t(spark, tables_dir, "raw_records"), _sw(spark, tables_dir))


def daily_run_accuracy_trend_job(spark, tables_dir):
    return predictions.daily_run_accuracy_trend(_t(spark, tables_dir, "predictions"),
                                                _t(spark, tables_dir, "raw_records"))


def daily_prediction_volume_job(spark, tables_dir):
    return predictions.daily_prediction_volume(_t(spark, tables_dir, "predictions"))


def run_class_metrics_job(spark, tables_dir):
    return predictions.run_class_metrics(_t(spark, tables_dir, "predictions"), _t(spark, tables_dir, "raw_records"))


def class_drift_by_run_job(spark, tables_dir):
    return predictions.class_drift_by_run(_t(spark, tables_dir, "predictions"), _t(spark, tables_dir, "raw_records"))


def record_prediction_changes_job(spark, tables_dir):
    return predictions.record_prediction_changes(_t(spark, tables_dir, "predictions"))


def latest_prediction_per_record_job(spark, tables_dir):
    return predictions.latest_prediction_per_record(_t(spark, tables_dir, "predictions"))


def low_confidence_review_job(spark, tables_dir):
    return predictions.low_confidence_review(_t(spark, tables_dir, "predictions"))


def confident_errors_job(spark, tables_dir):
    return predictions.confident_errors(_t(spark, tables_dir, "predictions"), _t(spark, tables_dir, "raw_records"))


def evaluate_run_confidences_job(spark, tables_dir):
    return predictions.evaluate_run_confidences(_t(spark, tables_dir, "predictions"),
                                                _t(spark, tables_dir, "raw_records"))


def approx_distinct_records_per_run_job(spark, tables_dir):
    return predictions.approx_distinct_records_per_run(_t(spark, tables_dir, "predictions"))


def run_log_reconciliation_job(spark, tables_dir):
    return predictions.run_log_reconciliation(_t(spark, tables_dir, "pipeline_runs"),
                                              _t(spark, tables_dir, "predictions"))


# --- run log ---

def merge_run_updates_job(spark, tables_dir, out=None):
    """Upsert the update log into a new version of the run table."""
    merged = runs.merge_run_updates(_t(spark, tables_dir, "pipeline_runs"), _t(spark, tables_dir, "run_updates"))
    return replace_table(merged, out or job_dir(spark, tables_dir, "merge_run_updates"), "pipeline_runs")


def run_log_as_of_job(spark, tables_dir):
    return runs.run_log_as_of(_t(spark, tables_dir, "pipeline_runs"), _t(spark, tables_dir, "run_updates"),
                              RUN_LOG_AS_OF)


def latest_success_accuracy_job(spark, tables_dir):
    return runs.latest_success_accuracy(_t(spark, tables_dir, "pipeline_runs"))


def overview_kpis_job(spark, tables_dir):
    raw = _t(spark, tables_dir, "raw_records")
    processed = text.processed_records(raw, [], JOB_CLOCK).select("id")
    return runs.overview_kpis(raw, processed, _t(spark, tables_dir, "pipeline_runs"))


def recent_runs_job(spark, tables_dir):
    return runs.recent_runs(_t(spark, tables_dir, "pipeline_runs"))


def accuracy_trend_job(spark, tables_dir):
    return runs.accuracy_trend(_t(spark, tables_dir, "pipeline_runs"))


def stuck_runs_job(spark, tables_dir):
    return runs.stuck_runs(_t(spark, tables_dir, "pipeline_runs"), JOB_CLOCK)


def missing_schedule_days_job(spark, tables_dir):
    return runs.missing_schedule_days(_t(spark, tables_dir, "pipeline_runs"))


def run_durations_job(spark, tables_dir):
    return runs.run_durations(_t(spark, tables_dir, "pipeline_runs"))


def training_run_summary_job(spark, tables_dir):
    return training_history.training_run_summary(_t(spark, tables_dir, "training_epochs"))


def learning_rate_schedule_job(spark, tables_dir):
    return training_history.learning_rate_schedule(_t(spark, tables_dir, "training_epochs"))


# --- requests ---

def request_latency_daily_job(spark, tables_dir):
    return requests.request_latency_daily(_t(spark, tables_dir, "classify_requests"))


def frequent_request_texts_job(spark, tables_dir):
    return requests.frequent_request_texts(_t(spark, tables_dir, "classify_requests"))


def approx_frequent_request_texts_job(spark, tables_dir):
    return requests.approx_frequent_request_texts(_t(spark, tables_dir, "classify_requests"))


# --- models ---

def _full_corpus_model(spark, tables_dir):
    raw, sw = _t(spark, tables_dir, "raw_records"), _sw(spark, tables_dir)
    vocab = text.fit_vocabulary(raw, sw).persist(StorageLevel.MEMORY_AND_DISK)
    return sw, naive_bayes.fit_naive_bayes(raw, sw, vocab), vocab


def naive_bayes_scores_job(spark, tables_dir):
    sw, model, _ = _full_corpus_model(spark, tables_dir)
    return naive_bayes.naive_bayes_scores(model, _t(spark, tables_dir, "classify_requests"), sw)


def classify_request_batch_job(spark, tables_dir):
    sw, model, _ = _full_corpus_model(spark, tables_dir)
    return classify.classify_requests(model, _t(spark, tables_dir, "classify_requests"), sw)


def rank_class_scores_job(spark, tables_dir):
    sw, model, _ = _full_corpus_model(spark, tables_dir)
    return classify.rank_class_scores(model, _t(spark, tables_dir, "classify_requests"), sw)


def explain_request_classes_job(spark, tables_dir):
    """What each word of a request adds for its class against the runner-up."""
    sw, model, _ = _full_corpus_model(spark, tables_dir)
    return explanations.explain_request_classes(model, _t(spark, tables_dir, "classify_requests"), sw)


def train_logistic_regression_job(spark, tables_dir):
    raw, sw = _t(spark, tables_dir, "raw_records"), _sw(spark, tables_dir)
    vocab = text.fit_vocabulary(raw, sw).persist(StorageLevel.MEMORY_AND_DISK)
    cv, model = fit_logistic_regression(raw, sw, vocab)
    return logistic_request_scores(cv, model, _t(spark, tables_dir, "classify_requests"), sw)


def train_text_classifier_job(spark, tables_dir, out=None):
    raw, sw = _t(spark, tables_dir, "raw_records"), _sw(spark, tables_dir)
    _, per_split = training.train_text_classifier(raw, sw, out or job_dir(spark, tables_dir, "train_text_classifier"))
    return per_split


def held_out_evaluation_job(spark, tables_dir):
    return training.held_out_evaluation(_t(spark, tables_dir, "raw_records"), _sw(spark, tables_dir))


def tune_text_classifier_job(spark, tables_dir, out=None):
    """Choose smoothing and vocabulary size by cross-validation; the chosen model is trained and saved."""
    return training.tune_text_classifier(_t(spark, tables_dir, "raw_records"), _sw(spark, tables_dir),
                                         out or job_dir(spark, tables_dir, "tune_text_classifier"))


def suspect_labels_job(spark, tables_dir):
    """Records to relabel: a classifier that never saw their text contradicts their label."""
    raw, sw = _t(spark, tables_dir, "raw_records"), _sw(spark, tables_dir)
    texts = cross_validation.distinct_texts(raw, sw).persist(StorageLevel.MEMORY_AND_DISK)
    return cross_validation.suspect_labels(raw, texts, sw)


def score_run_predictions_job(spark, tables_dir, out=None):
    """Train and save the model, reload it, score every record for one run and
    replace that run in a prediction store."""
    raw, sw = _t(spark, tables_dir, "raw_records"), _sw(spark, tables_dir)
    out = out or job_dir(spark, tables_dir, "score_run_predictions")
    model_uri, pred_store = f"{out}/model", f"{out}/predictions"
    training.train_text_classifier(raw, sw, model_uri)
    saved = load_model(spark, model_uri)
    first_id = store.next_id(store.read_runs(spark, pred_store, SCHEMAS["predictions"]), JOB_RUN_ID)
    preds = training.score_records(saved, raw, sw, JOB_RUN_ID, JOB_CLOCK, first_id)
    store.replace_run(preds, pred_store, JOB_RUN_ID)
    result = store.read_run(spark, pred_store, JOB_RUN_ID, PREDICTION_COLUMNS)
    m = result.agg(F.count(F.lit(1)).alias("n"),
                   F.bround(F.avg(F.col("is_correct").cast("int")), 4).alias("acc")).first()
    log.info("rows predicted %s, accuracy %s", m.n, m.acc)
    return result


def daily_classification_run_job(spark, tables_dir, out=None):
    raw, sw = _t(spark, tables_dir, "raw_records"), _sw(spark, tables_dir)
    out = out or job_dir(spark, tables_dir, "daily_classification_run")
    model_uri = f"{out}/model"
    training.train_text_classifier(raw, sw, model_uri)
    return daily_run.daily_classification_run(
        _t(spark, tables_dir, "abstract_rows"), sw, _t(spark, tables_dir, "pipeline_runs"), model_uri,
        f"{out}/tables", JOB_RUN_ID, JOB_NAME, "local", lambda: JOB_CLOCK)


def _sequence_splits(spark, tables_dir):
    raw, sw = _t(spark, tables_dir, "raw_records"), _sw(spark, tables_dir)
    split = training.split_corpus(raw)
    vocab = text.fit_vocabulary(split.filter(F.col("split") == "train"), sw).persist(StorageLevel.MEMORY_AND_DISK)
    seqs = text.encode_and_pad(split, sw, vocab).join(split.select("id", "label_raw", "split"), "id")
    return seqs.persist(StorageLevel.MEMORY_AND_DISK)


def train_bilstm_classifier_job(spark, tables_dir, out=None):
    """Train the full-size recurrent classifier on the training split with validation-driven
    early stopping and learning-rate halving; returns the per-epoch history."""
    seqs = _sequence_splits(spark, tables_dir)
    out = out or job_dir(spark, tables_dir, "train_bilstm_classifier")
    _, history = bilstm.train_bilstm(seqs.filter(F.col("split") == "train"),
                                     seqs.filter(F.col("split") == "validation"), NetConfig(), out)
    return history


def _saved_network_scores(spark, tables_dir, raw):
    """``(id, p)`` of the stored recurrent network."""
    return release.score_network(_t(spark, tables_dir, "saved_weights"), _t(spark, tables_dir, "saved_vocabulary"),
                                 raw, _sw(spark, tables_dir))


def release_better_model_job(spark, tables_dir, out=None):
    """Compare the stored network with a newly trained classifier and release the better one."""
    return release.release_better_model(
        _t(spark, tables_dir, "raw_records"), _sw(spark, tables_dir), _t(spark, tables_dir, "saved_weights"),
        _t(spark, tables_dir, "saved_vocabulary"), out or job_dir(spark, tables_dir, "release_better_model"))


def bilstm_batch_scoring_job(spark, tables_dir):
    """Class probabilities of the stored recurrent network for every record."""
    return bilstm.bilstm_scores(_saved_network_scores(spark, tables_dir, _t(spark, tables_dir, "raw_records")))


def score_new_records_job(spark, tables_dir, out=None, released=None):
    """Score the records that no other run has scored, and keep them as one run of the store.

    ``released`` names the place of a released model; without it the stored network scores.
    """
    raw, pred = _t(spark, tables_dir, "raw_records"), _t(spark, tables_dir, "predictions")
    others = pred.where(~F.col("pipeline_run_id").eqNullSafe(NEW_RECORDS_RUN_ID))
    new = spread(raw.join(others.select(F.col("processed_record_id").alias("id")), "id", "left_anti"))
    scores = (release.score_with_released(spark, released, new, _sw(spark, tables_dir)) if released
              else _saved_network_scores(spark, tables_dir, new))
    scored = scores.join(raw.select("id", "label_raw"), "id")
    rows = training.prediction_rows(scored, NEW_RECORDS_RUN_ID, JOB_CLOCK, store.next_id(pred, NEW_RECORDS_RUN_ID))
    out = out or job_dir(spark, tables_dir, "score_new_records")
    store.replace_run(rows, out, NEW_RECORDS_RUN_ID)
    result = store.read_run(spark, out, NEW_RECORDS_RUN_ID, PREDICTION_COLUMNS)
    m = result.agg(F.count(F.lit(1)).alias("n"), F.avg(F.col("is_correct").cast("int")).alias("acc")).first()
    log.info("rows predicted %s, accuracy %s", m.n, None if m.acc is None else f"{m.acc:.4f}")
    return result


def calibrate_run_confidences_job(spark, tables_dir, out=None):
    """Fit one temperature per run; the corrected confidences become a table, the prediction store stays."""
    rows = calibration.calibration_rows(_t(spark, tables_dir, "predictions"), _t(spark, tables_dir, "raw_records"))
    out = out or job_dir(spark, tables_dir, "calibrate_run_confidences")
    found = replace_table(calibration.fit_temperatures(rows), out, "temperatures")
    replace_table(calibration.corrected_confidences(rows, found), out, "corrected_predictions")
    return found


def withdraw_source_file_job(spark, tables_dir, out=None):
    """Withdraw a delivered file from the raw, processed and prediction tables."""
    raw = _t(spark, tables_dir, "raw_records")
    return withdrawal.withdraw_source_file(
        spark, raw, text.processed_records(raw, _sw(spark, tables_dir), JOB_CLOCK), _t(spark, tables_dir, "predictions"),
        WITHDRAWN_FILE, out or job_dir(spark, tables_dir, "withdraw_source_file"))


def class_vocabulary_drift_job(spark, tables_dir):
    return vocabulary_drift.class_vocabulary_drift(
        _t(spark, tables_dir, "predictions"), _t(spark, tables_dir, "raw_records"), _sw(spark, tables_dir),
        _t(spark, tables_dir, "saved_vocabulary"))


# --- DuckDB statements for the jobs with fixed parameters ---

_CLOCK_SQL = "TIMESTAMPTZ '2025-01-15 00:00:00+00'"

STUCK_RUNS_SQL = r"""
SELECT run_id, dag_id, started_at, (epoch_us(""" + _CLOCK_SQL + r""") - epoch_us(started_at)) / 3.6e9 AS hours_running
FROM pipeline_runs
WHERE status = 'running' AND epoch_us(""" + _CLOCK_SQL + r""") - epoch_us(started_at) > CAST(86400000000 AS BIGINT)
"""

RUN_LOG_AS_OF_SQL = runs.MERGE_UPDATES_SQL_TEMPLATE.format(
    where="logged_at <= TIMESTAMPTZ '2024-12-20 00:00:00+00'")

CLEAN_RAW_RECORDS_SQL = "WITH " + text.TOKENS_CTE_SQL + r"""
SELECT id, id AS raw_record_id, array_to_string(tokens, ' ') AS clean_text, CAST(len(tokens) AS INTEGER) AS token_count,
       """ + _CLOCK_SQL + r""" AS processed_at
FROM tok
"""

EXPORT_CORPUS_SQL = "SELECT original_text AS medical_abstract, label_raw AS condition_label FROM raw_records"

_WS_CLASS_SQL = r"[\s\x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

KEPT_LANDED_ROWS_SQL = "WITH " + ingest._JUDGED_ROWS_SQL + r""",
acc AS (SELECT source_file FROM flagged GROUP BY source_file HAVING bool_and(header_ok) AND count(*) FILTER (WHERE bad_label) = 0),
kept AS (
  SELECT f.*, regexp_replace(medical_abstract, '^""" + _WS_CLASS_SQL + "+|" + _WS_CLASS_SQL + r"""+$', '', 'g') AS original_text,
         CAST(label_num AS INTEGER) AS label_raw,
         CASE CAST(label_num AS INTEGER) WHEN 0 THEN 'Thyroid Cancer' WHEN 1 THEN 'Colon Cancer' ELSE 'Lung Cancer' END AS label_name
  FROM flagged f JOIN acc USING (source_file) WHERE NOT f.null_row)
"""

INGEST_ABSTRACT_FILES_SQL = KEPT_LANDED_ROWS_SQL + r"""
SELECT row_number() OVER (ORDER BY source_file, line_no, medical_abstract, condition_label, extra_field, received_at) AS id,
       source_file, original_text, label_raw, label_name, """ + _CLOCK_SQL + r""" AS ingested_at
FROM kept
"""

ACCURACY_BY_LENGTH_BUCKET_SQL = "WITH " + text.TOKENS_CTE_SQL + r""",
latest AS (SELECT arg_max(pipeline_run_id, (predicted_at, pipeline_run_id)) AS run FROM predictions),
j AS (SELECT p.predicted_label, t.label_raw, len(t.tokens) AS n
      FROM predictions p JOIN latest l ON p.pipeline_run_id = l.run JOIN tok t ON t.id = p.processed_record_id)
SELECT CASE WHEN n = 0 THEN '0' WHEN n <= 20 THEN '1-20' WHEN n <= 50 THEN '21-50' WHEN n <= 100 THEN '51-100'
            WHEN n <= 200 THEN '101-200' WHEN n <= 500 THEN '201-500' ELSE '501+' END AS bucket,
       count(*) AS rows, avg(CASE WHEN predicted_label = label_raw THEN 1.0 ELSE 0.0 END) AS accuracy
FROM j GROUP BY 1
"""
