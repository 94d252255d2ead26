"""Reports over the prediction store.

Per-run and per-record selections are aggregations over structs
(``max(struct(time, id, ...))``) rather than windows, so they combine
map-side and a run that holds a tenth of all rows is not pulled into one
task.  The "latest run" is a one-row aggregate that is broadcast into a
semi join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusflow.config import CLASS_NAMES, CLASS_SUFFIXES, PROB_FLOOR
from corpusflow.functions.text import as_percent, decode_label, word_tokens
from corpusflow.operators.ids import assign_dense_ids
from corpusflow.session import broadcast_if_small
from corpusflow.sources.tables import PREDICTION_COLUMNS

CONFIDENCE_COLUMNS = [f"confidence_{s}" for s in CLASS_SUFFIXES]
DEFAULT_DETAIL_RUN = "manual__2024-11-18T09:14:07.512344+00:00"
# Runs (and days) are few compared with predictions; their tables are broadcast
# up to this many rows.
MAX_BROADCAST_RUNS = 1_000_000


def predicted_confidence(label: Column | str = "predicted_label") -> Column:
    """The stored confidence of class ``label`` (null outside 0-2)."""
    c = F.col(label) if isinstance(label, str) else label
    expr = F.lit(None).cast("decimal(6,4)")
    for k in sorted(CLASS_NAMES, reverse=True):
        expr = F.when(c == k, F.col(CONFIDENCE_COLUMNS[k])).otherwise(expr)
    return expr


def _with_record(pred: DataFrame, raw: DataFrame, cols: Sequence[str] = ("label_raw",)) -> DataFrame:
    rec = raw.select(F.col("id").alias("processed_record_id"), *cols)
    return pred.join(rec, "processed_record_id")


def referential_check(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str
                      ) -> tuple[DataFrame, DataFrame]:
    """Foreign-key check: (orphans, survivors) of ``child`` against ``parent``.

    Orphans are child rows whose key matches no parent row (what a foreign
    key rejects or a cascade deletes); survivors are the rest.
    """
    keys = parent.select(F.col(parent_key).alias(child_key))
    return (child.join(keys, child_key, "left_anti").select(*child.columns),
            child.join(keys, child_key, "left_semi").select(*child.columns))


def orphan_predictions(pred: DataFrame, raw: DataFrame) -> DataFrame:
    keys = raw.select(F.col("id").alias("processed_record_id"))
    return (pred.join(keys, "processed_record_id", "left_anti")
            .select("id", "processed_record_id", "pipeline_run_id"))


def unscored_records(raw: DataFrame, pred: DataFrame) -> DataFrame:
    scored = pred.select(F.col("processed_record_id").alias("id"))
    return raw.join(scored, "id", "left_anti").select("id", "source_file", "ingested_at")


def dedupe_run_predictions(pred: DataFrame) -> DataFrame:
    """One row per (run, record): the earliest written, ties by smallest id."""
    rest = [c for c in PREDICTION_COLUMNS if c not in ("pipeline_run_id", "processed_record_id",
                                                       "predicted_at", "id")]
    first = F.min(F.struct("predicted_at", "id", *rest)).alias("f")
    return (pred.groupBy("pipeline_run_id", "processed_record_id").agg(first)
            .select("f.id", "processed_record_id", "pipeline_run_id",
                    *[f"f.{c}" for c in rest], "f.predicted_at")
            .select(*PREDICTION_COLUMNS))


def latest_run_id(pred: DataFrame) -> DataFrame:
    """One row: the run of the greatest predicted_at, ties by greatest run id."""
    return (pred.agg(F.max(F.struct("predicted_at", "pipeline_run_id")).alias("m"))
            .select(F.col("m.pipeline_run_id").alias("pipeline_run_id"))
            .filter(F.col("pipeline_run_id").isNotNull()))


def latest_run_predictions(pred: DataFrame) -> DataFrame:
    return (pred.join(F.broadcast(latest_run_id(pred)), "pipeline_run_id", "left_semi")
            .select(*PREDICTION_COLUMNS))


def latest_run_confusion(pred: DataFrame, raw: DataFrame) -> DataFrame:
    rows = _with_record(latest_run_predictions(pred), raw, ["label_name"])
    return (rows.groupBy(F.col("label_name").alias("actual"), F.col("predicted_name").alias("predicted"))
            .agg(F.count(F.lit(1)).alias("count")))


def latest_run_confusion_grid(pred: DataFrame, raw: DataFrame) -> DataFrame:
    cm = latest_run_confusion(pred, raw)
    names = [CLASS_NAMES[k] for k in sorted(CLASS_NAMES)]
    grid = cm.groupBy("actual").pivot("predicted", names).agg(F.sum("count"))
    cols = [F.coalesce(F.col(f"`{n}`"), F.lit(0)).cast("long").alias(n.lower().replace(" ", "_"))
            for n in names]
    return grid.select("actual", *cols)


def run_accuracy(pred: DataFrame) -> DataFrame:
    return pred.groupBy("pipeline_run_id").agg(
        F.count(F.lit(1)).alias("rows_predicted"),
        F.count("is_correct").alias("graded_rows"),
        F.bround(F.avg(F.col("is_correct").cast("int")), 4).cast("decimal(6,4)").alias("accuracy"),
    ).select("pipeline_run_id", "rows_predicted", "graded_rows", "accuracy")


def run_ids_descending(pred: DataFrame) -> DataFrame:
    runs = pred.select(F.col("pipeline_run_id").alias("run_id")).distinct()
    return assign_dense_ids(runs, [F.col("run_id").desc()], id_col="position").select(
        F.col("position").cast("int"), "run_id")


def detail_rows(pred: DataFrame, raw: DataFrame, run_id: str = DEFAULT_DETAIL_RUN,
                names: Sequence[str] | None = None) -> DataFrame:
    """One run's predictions with predicted name in ``names``, joined to records."""
    names = [CLASS_NAMES[k] for k in sorted(CLASS_NAMES)] if names is None else list(names)
    chosen = pred.filter((F.col("pipeline_run_id") == F.lit(run_id)) &
                         (F.col("predicted_name").isin(*names) if names else F.lit(False)))
    return _with_record(chosen, raw, ["original_text", "label_name"])


def prediction_details(pred: DataFrame, raw: DataFrame, run_id: str = DEFAULT_DETAIL_RUN,
                       names: Sequence[str] | None = None) -> DataFrame:
    rows = detail_rows(pred, raw, run_id, names).select(
        "id", "original_text", F.col("label_name").alias("true_label"), "predicted_name",
        "is_correct", *[as_percent(c).alias(f"{s}_pct") for c, s in zip(CONFIDENCE_COLUMNS, CLASS_SUFFIXES)])
    numbered = assign_dense_ids(rows, ["id"], id_col="seq")
    return numbered.select("seq", "id", "original_text", "true_label", "predicted_name",
                           "is_correct", "thyroid_pct", "colon_pct", "lung_pct")


def filtered_run_accuracy(pred: DataFrame, raw: DataFrame, run_id: str = DEFAULT_DETAIL_RUN,
                          names: Sequence[str] | None = None) -> DataFrame:
    rows = detail_rows(pred, raw, run_id, names)
    agg = rows.agg(F.count_if(F.col("is_correct")).alias("correct"),
                   F.count(F.lit(1)).alias("total"))
    pct = F.round(F.try_divide(F.col("correct") * 100.0, F.col("total")).cast("double"), 2)
    return agg.select("correct", "total", F.when(F.col("total") > 0, pct).alias("accuracy_pct"))


def confidence_calibration(pred: DataFrame) -> DataFrame:
    conf = predicted_confidence().cast("double")
    rows = (pred.filter(F.col("is_correct").isNotNull())
            .withColumn("conf", conf).filter(F.col("conf").isNotNull())
            .withColumn("bin", F.least(F.floor(F.col("conf") * 10), F.lit(9)).cast("int")))
    return (rows.groupBy("pipeline_run_id", "bin").agg(
                F.count(F.lit(1)).alias("rows"),
                F.avg("conf").alias("mean_confidence"),
                F.avg(F.col("is_correct").cast("double")).alias("accuracy"))
            .withColumn("gap", F.col("mean_confidence") - F.col("accuracy")))


def prediction_store_validation(pred: DataFrame, runs: DataFrame) -> DataFrame:
    c0, c1, c2 = (F.col(c) for c in CONFIDENCE_COLUMNS)
    top = predicted_confidence()
    bad_name = ~F.coalesce(F.col("predicted_name") == decode_label("predicted_label", CLASS_NAMES),
                           F.lit(False))
    bad_sum = (c0.isNotNull() & c1.isNotNull() & c2.isNotNull() &
               (F.abs(c0 + c1 + c2 - F.lit(1)) > F.lit(0.0015)))
    greater = F.lit(False)
    for c in (c0, c1, c2):
        greater = greater | F.coalesce(c > top, F.lit(False))
    not_top = top.isNull() | greater
    known = broadcast_if_small(runs.select(F.col("run_id").alias("pipeline_run_id")).distinct(),
                               MAX_BROADCAST_RUNS).withColumn("__known", F.lit(True))
    flagged = (pred.join(known, "pipeline_run_id", "left")
               .select("id", bad_name.alias("bad_name"), bad_sum.alias("bad_sum"),
                       not_top.alias("not_top"), F.col("__known").isNull().alias("unknown_run")))
    return flagged.filter(F.col("bad_name") | F.col("bad_sum") | F.col("not_top") | F.col("unknown_run"))


LENGTH_BUCKETS = [(0, 0, "0"), (1, 20, "1-20"), (21, 50, "21-50"), (51, 100, "51-100"),
                  (101, 200, "101-200"), (201, 500, "201-500")]


def length_bucket(n: Column) -> Column:
    expr = F.lit("501+")
    for lo, hi, name in reversed(LENGTH_BUCKETS):
        expr = F.when(n <= hi, F.lit(name)).otherwise(expr)
    return expr


def accuracy_by_length_bucket(pred: DataFrame, raw: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    rec = raw.select(F.col("id").alias("processed_record_id"), "label_raw",
                     F.size(word_tokens("original_text", stop_words)).alias("n"))
    rows = latest_run_predictions(pred).join(rec, "processed_record_id")
    return (rows.groupBy(length_bucket(F.col("n")).alias("bucket"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.avg((F.col("predicted_label") == F.col("label_raw")).cast("double")).alias("accuracy")))


def daily_run_accuracy_trend(pred: DataFrame, raw: DataFrame) -> DataFrame:
    rows = _with_record(pred, raw)
    daily = rows.groupBy(F.to_date("predicted_at").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("predicted_label") == F.col("label_raw")).alias("correct"))
    # One row per day: the trailing window runs over a table of days.
    w = Window.orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return daily.select("day", "rows", (F.col("correct") / F.col("rows")).alias("accuracy"),
                        (F.sum("correct").over(w) / F.sum("rows").over(w)).alias("trailing_7d"))


def daily_prediction_volume(pred: DataFrame) -> DataFrame:
    return pred.groupBy(F.to_date("predicted_at").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("pipeline_run_id").alias("runs"),
        F.countDistinct("processed_record_id").alias("records"))


def run_class_metrics(pred: DataFrame, raw: DataFrame) -> DataFrame:
    rows = _with_record(pred, raw)
    aggs = []
    for k in sorted(CLASS_NAMES):
        p, a = F.col("predicted_label") == k, F.col("label_raw") == k
        aggs += [F.count_if(p & a).alias(f"tp{k}"), F.count_if(p).alias(f"pr{k}"),
                 F.count_if(a).alias(f"su{k}")]
    per_run = rows.groupBy("pipeline_run_id").agg(*aggs)
    long = per_run.select("pipeline_run_id", F.explode(F.array(*[
        F.struct(F.lit(k).alias("class"), F.lit(CLASS_NAMES[k]).alias("class_name"),
                 F.col(f"tp{k}").alias("tp"), F.col(f"pr{k}").alias("predicted"),
                 F.col(f"su{k}").alias("support")) for k in sorted(CLASS_NAMES)])).alias("m"))
    m = long.select("pipeline_run_id", "m.*")
    precision = F.when(F.col("predicted") > 0, F.col("tp") / F.col("predicted"))
    recall = F.when(F.col("support") > 0, F.col("tp") / F.col("support"))
    m = m.withColumn("precision", precision).withColumn("recall", recall)
    f1 = (F.when(F.col("precision").isNull() | F.col("recall").isNull(), F.lit(None))
          .when((F.col("precision") + F.col("recall")) == 0, F.lit(0.0))
          .otherwise(2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))))
    return m.withColumn("f1", f1.cast("double")).select(
        "pipeline_run_id", F.col("class").cast("int"), "class_name", "tp", "predicted", "support",
        "precision", "recall", "f1")


def class_drift_by_run(pred: DataFrame, raw: DataFrame) -> DataFrame:
    q = raw.agg(*[F.avg((F.col("label_raw") == k).cast("double")).alias(f"q{k}")
                  for k in sorted(CLASS_NAMES)])
    p = pred.groupBy("pipeline_run_id").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.avg((F.col("predicted_label") == k).cast("double")).alias(f"p{k}")
          for k in sorted(CLASS_NAMES)])
    j = p.crossJoin(F.broadcast(q))
    psi = F.lit(0.0)
    for k in sorted(CLASS_NAMES):
        a = F.greatest(F.col(f"p{k}"), F.lit(0.0001))
        b = F.greatest(F.coalesce(F.col(f"q{k}"), F.lit(0.0)), F.lit(0.0001))
        psi = psi + (a - b) * F.log(a / b)
    return j.select("pipeline_run_id", "rows", F.col("p0").alias("thyroid_share"),
                    F.col("p1").alias("colon_share"), F.col("p2").alias("lung_share"),
                    psi.alias("psi"))


def record_prediction_changes(pred: DataFrame) -> DataFrame:
    kept = dedupe_run_predictions(pred)
    run_start = pred.groupBy("pipeline_run_id").agg(F.min("predicted_at").alias("start"))
    run_order = broadcast_if_small(
        assign_dense_ids(run_start, ["start", "pipeline_run_id"], id_col="run_seq"),
        MAX_BROADCAST_RUNS)
    seq = kept.join(run_order.select("pipeline_run_id", "run_seq"), "pipeline_run_id")
    # A record is scored once per run, so each record's window is small.
    w = Window.partitionBy("processed_record_id").orderBy("run_seq")
    seq = (seq.withColumn("previous_run_id", F.lag("pipeline_run_id").over(w))
           .withColumn("previous_label", F.lag("predicted_label").over(w)))
    return (seq.filter(F.col("previous_run_id").isNotNull() &
                       (F.col("previous_label") != F.col("predicted_label")))
            .select("processed_record_id", "pipeline_run_id", "previous_run_id",
                    "previous_label", "predicted_label"))


def latest_prediction_per_record(pred: DataFrame) -> DataFrame:
    rest = [c for c in PREDICTION_COLUMNS if c not in ("processed_record_id", "predicted_at", "id")]
    last = F.max(F.struct("predicted_at", "id", *rest)).alias("f")
    return (pred.groupBy("processed_record_id").agg(last)
            .select("f.id", "processed_record_id", *[f"f.{c}" for c in rest], "f.predicted_at")
            .select(*PREDICTION_COLUMNS))


def low_confidence_review(pred: DataFrame, threshold: float = 0.5, margin: float = 0.05) -> DataFrame:
    rows = latest_run_predictions(pred)
    confs = F.sort_array(F.filter(F.array(*CONFIDENCE_COLUMNS), lambda x: x.isNotNull()), asc=False)
    rows = rows.withColumn("__c", confs)
    top = F.col("__c")[0]
    second = F.when(F.size("__c") >= 2, F.col("__c")[1])
    rows = rows.select("id", "processed_record_id", "predicted_name",
                       top.cast("decimal(6,4)").alias("top_confidence"),
                       (top - second).cast("decimal(6,4)").alias("margin"))
    return rows.filter((F.col("top_confidence") < F.lit(threshold)) |
                       (F.col("margin") < F.lit(margin)))


def confident_errors(pred: DataFrame, raw: DataFrame, k: int = 20) -> DataFrame:
    rows = (_with_record(pred, raw, ["label_raw", "label_name"])
            .filter(F.col("predicted_label") != F.col("label_raw"))
            .withColumn("confidence", predicted_confidence())
            .filter(F.col("confidence").isNotNull()))
    w = Window.partitionBy("pipeline_run_id").orderBy(F.col("confidence").desc(), F.col("id"))
    top = rows.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return top.select("pipeline_run_id", F.col("rank").cast("int"), "id", "processed_record_id",
                      F.col("label_name").alias("true_label"), "predicted_name", "confidence")


def evaluate_run_confidences(pred: DataFrame, raw: DataFrame) -> DataFrame:
    rows = (_with_record(pred, raw)
            .filter(F.col(CONFIDENCE_COLUMNS[0]).isNotNull() & F.col(CONFIDENCE_COLUMNS[1]).isNotNull()
                    & F.col(CONFIDENCE_COLUMNS[2]).isNotNull()))
    true_conf = predicted_confidence("label_raw").cast("double")
    return rows.groupBy("pipeline_run_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col("predicted_label") == F.col("label_raw")).cast("double")).alias("accuracy"),
        F.avg(-F.log(F.greatest(true_conf, F.lit(PROB_FLOOR)))).alias("cross_entropy"))


def approx_distinct_records_per_run(pred: DataFrame, log_entries: int = 16) -> DataFrame:
    """Distinct records per run from one theta sketch of ``2**log_entries`` hashes a run.

    Runs with fewer distinct records than that are counted exactly; beyond it the
    standard error is ``2**(-log_entries / 2)``, 0.4 % by default.
    """
    return pred.groupBy("pipeline_run_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.theta_sketch_estimate(F.theta_sketch_agg("processed_record_id", log_entries))
        .cast("long").alias("distinct_records"))


def run_log_reconciliation(runs: DataFrame, pred: DataFrame) -> DataFrame:
    stored = pred.groupBy("pipeline_run_id").agg(
        F.count(F.lit(1)).alias("stored_rows"),
        F.bround(F.avg(F.col("is_correct").cast("int")), 4).cast("decimal(6,4)").alias("stored_accuracy"))
    j = runs.join(stored, runs.run_id == stored.pipeline_run_id)
    return j.select(
        "run_id", "status", F.col("records_predicted").alias("logged_predicted"), "stored_rows",
        F.col("accuracy").alias("logged_accuracy"), "stored_accuracy",
        F.coalesce(F.col("records_predicted") == F.col("stored_rows"), F.lit(False)).alias("count_matches"),
        F.coalesce(F.col("accuracy") == F.col("stored_accuracy"), F.lit(False)).alias("accuracy_matches"))


# --- DuckDB statements of the same results ---

_LATEST_RUN_SQL = r"""
latest AS (SELECT arg_max(pipeline_run_id, (predicted_at, pipeline_run_id)) AS run FROM predictions),
lp AS (SELECT p.* FROM predictions p JOIN latest l ON p.pipeline_run_id = l.run)
"""

ORPHAN_PREDICTIONS_SQL = r"""
SELECT id, processed_record_id, pipeline_run_id FROM predictions p
WHERE NOT EXISTS (SELECT 1 FROM raw_records r WHERE r.id = p.processed_record_id)
"""

UNSCORED_RECORDS_SQL = r"""
SELECT id, source_file, ingested_at FROM raw_records r
WHERE NOT EXISTS (SELECT 1 FROM predictions p WHERE p.processed_record_id = r.id)
"""

DEDUPE_RUN_PREDICTIONS_SQL = r"""
SELECT id, processed_record_id, pipeline_run_id, predicted_label, predicted_name, confidence_thyroid,
       confidence_colon, confidence_lung, is_correct, predicted_at
FROM (SELECT *, row_number() OVER (PARTITION BY pipeline_run_id, processed_record_id
                                   ORDER BY predicted_at, id) AS rn FROM predictions)
WHERE rn = 1
"""

LATEST_RUN_PREDICTIONS_SQL = "WITH " + _LATEST_RUN_SQL + "SELECT * FROM lp"

LATEST_RUN_CONFUSION_SQL = "WITH " + _LATEST_RUN_SQL + r"""
SELECT r.label_name AS actual, lp.predicted_name AS predicted, count(*) AS count
FROM lp JOIN raw_records r ON r.id = lp.processed_record_id GROUP BY 1, 2
"""

LATEST_RUN_CONFUSION_GRID_SQL = "WITH " + _LATEST_RUN_SQL + r"""
SELECT r.label_name AS actual,
       count(*) FILTER (WHERE lp.predicted_name = 'Thyroid Cancer') AS thyroid_cancer,
       count(*) FILTER (WHERE lp.predicted_name = 'Colon Cancer') AS colon_cancer,
       count(*) FILTER (WHERE lp.predicted_name = 'Lung Cancer') AS lung_cancer
FROM lp JOIN raw_records r ON r.id = lp.processed_record_id GROUP BY 1
"""

RUN_ACCURACY_SQL = r"""
SELECT pipeline_run_id, count(*) AS rows_predicted, count(is_correct) AS graded_rows,
       CAST(round_even(avg(CAST(is_correct AS INTEGER)), 4) AS DECIMAL(6,4)) AS accuracy
FROM predictions GROUP BY 1
"""

RUN_IDS_DESCENDING_SQL = r"""
SELECT CAST(row_number() OVER (ORDER BY run_id DESC) AS INTEGER) AS position, run_id
FROM (SELECT DISTINCT pipeline_run_id AS run_id FROM predictions)
"""

_DETAIL_ROWS_SQL = r"""
d AS (SELECT p.*, r.original_text, r.label_name FROM predictions p JOIN raw_records r ON r.id = p.processed_record_id
      WHERE p.pipeline_run_id = 'manual__2024-11-18T09:14:07.512344+00:00'
        AND p.predicted_name IN ('Thyroid Cancer', 'Colon Cancer', 'Lung Cancer'))
"""

PREDICTION_DETAILS_SQL = "WITH " + _DETAIL_ROWS_SQL + r"""
SELECT row_number() OVER (ORDER BY id) AS seq, id, original_text, label_name AS true_label, predicted_name, is_correct,
       CAST(round(confidence_thyroid * 100, 2) AS DECIMAL(9,2)) AS thyroid_pct,
       CAST(round(confidence_colon * 100, 2) AS DECIMAL(9,2)) AS colon_pct,
       CAST(round(confidence_lung * 100, 2) AS DECIMAL(9,2)) AS lung_pct
FROM d
"""

FILTERED_RUN_ACCURACY_SQL = "WITH " + _DETAIL_ROWS_SQL + r"""
SELECT count(*) FILTER (WHERE is_correct) AS correct, count(*) AS total,
       CASE WHEN count(*) > 0 THEN round(CAST(count(*) FILTER (WHERE is_correct) AS DOUBLE) * 100 / count(*), 2) END AS accuracy_pct
FROM d
"""

_PREDICTED_CONFIDENCE_SQL = ("CASE predicted_label WHEN 0 THEN confidence_thyroid WHEN 1 THEN confidence_colon "
                             "WHEN 2 THEN confidence_lung END")

CONFIDENCE_CALIBRATION_SQL = r"""
WITH r AS (SELECT pipeline_run_id, is_correct, CAST(""" + _PREDICTED_CONFIDENCE_SQL + r""" AS DOUBLE) AS conf
           FROM predictions WHERE is_correct IS NOT NULL),
b AS (SELECT *, CAST(least(floor(conf * 10), 9) AS INTEGER) AS bin FROM r WHERE conf IS NOT NULL)
SELECT pipeline_run_id, bin, count(*) AS rows, avg(conf) AS mean_confidence,
       avg(CAST(is_correct AS DOUBLE)) AS accuracy, avg(conf) - avg(CAST(is_correct AS DOUBLE)) AS gap
FROM b GROUP BY 1, 2
"""

PREDICTION_STORE_VALIDATION_SQL = r"""
WITH f AS (
  SELECT id,
    NOT coalesce(predicted_name = CASE predicted_label WHEN 0 THEN 'Thyroid Cancer' WHEN 1 THEN 'Colon Cancer'
                                   WHEN 2 THEN 'Lung Cancer' END, false) AS bad_name,
    (confidence_thyroid IS NOT NULL AND confidence_colon IS NOT NULL AND confidence_lung IS NOT NULL
     AND abs(confidence_thyroid + confidence_colon + confidence_lung - 1) > 0.0015) AS bad_sum,
    (""" + _PREDICTED_CONFIDENCE_SQL + r""") IS NULL
     OR coalesce(confidence_thyroid > (""" + _PREDICTED_CONFIDENCE_SQL + r"""), false)
     OR coalesce(confidence_colon > (""" + _PREDICTED_CONFIDENCE_SQL + r"""), false)
     OR coalesce(confidence_lung > (""" + _PREDICTED_CONFIDENCE_SQL + r"""), false) AS not_top,
    pipeline_run_id NOT IN (SELECT run_id FROM pipeline_runs) AS unknown_run
  FROM predictions)
SELECT * FROM f WHERE bad_name OR bad_sum OR not_top OR unknown_run
"""

DAILY_PREDICTION_VOLUME_SQL = r"""
SELECT CAST(timezone('UTC', predicted_at) AS DATE) AS day, count(*) AS rows,
       count(DISTINCT pipeline_run_id) AS runs, count(DISTINCT processed_record_id) AS records
FROM predictions GROUP BY 1
"""

DAILY_RUN_ACCURACY_TREND_SQL = r"""
WITH j AS (SELECT CAST(timezone('UTC', p.predicted_at) AS DATE) AS day, p.predicted_label = r.label_raw AS ok
           FROM predictions p JOIN raw_records r ON r.id = p.processed_record_id),
d AS (SELECT day, count(*) AS rows, count(*) FILTER (WHERE ok) AS correct FROM j GROUP BY day)
SELECT day, rows, correct / rows AS accuracy,
       sum(correct) OVER w / sum(rows) OVER w AS trailing_7d
FROM d WINDOW w AS (ORDER BY day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""

RUN_CLASS_METRICS_SQL = r"""
WITH j AS (SELECT p.pipeline_run_id, p.predicted_label, r.label_raw
           FROM predictions p JOIN raw_records r ON r.id = p.processed_record_id),
c AS (SELECT * FROM (VALUES (0, 'Thyroid Cancer'), (1, 'Colon Cancer'), (2, 'Lung Cancer')) t(class, class_name)),
m AS (SELECT j.pipeline_run_id, c.class, c.class_name,
             count(*) FILTER (WHERE predicted_label = c.class AND label_raw = c.class) AS tp,
             count(*) FILTER (WHERE predicted_label = c.class) AS predicted,
             count(*) FILTER (WHERE label_raw = c.class) AS support
      FROM j CROSS JOIN c GROUP BY 1, 2, 3),
pr AS (SELECT *, CASE WHEN predicted > 0 THEN tp / predicted END AS precision,
              CASE WHEN support > 0 THEN tp / support END AS recall FROM m)
SELECT pipeline_run_id, CAST(class AS INTEGER) AS class, class_name, tp, predicted, support, precision, recall,
       CASE WHEN precision IS NULL OR recall IS NULL THEN NULL WHEN precision + recall = 0 THEN 0.0
            ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM pr
"""

CLASS_DRIFT_BY_RUN_SQL = r"""
WITH q AS (SELECT avg(CASE WHEN label_raw = 0 THEN 1.0 ELSE 0.0 END) AS q0,
                  avg(CASE WHEN label_raw = 1 THEN 1.0 ELSE 0.0 END) AS q1,
                  avg(CASE WHEN label_raw = 2 THEN 1.0 ELSE 0.0 END) AS q2 FROM raw_records),
p AS (SELECT pipeline_run_id, count(*) AS rows,
             avg(CASE WHEN predicted_label = 0 THEN 1.0 ELSE 0.0 END) AS p0,
             avg(CASE WHEN predicted_label = 1 THEN 1.0 ELSE 0.0 END) AS p1,
             avg(CASE WHEN predicted_label = 2 THEN 1.0 ELSE 0.0 END) AS p2 FROM predictions GROUP BY 1)
SELECT pipeline_run_id, rows, p0 AS thyroid_share, p1 AS colon_share, p2 AS lung_share,
       (greatest(p0, 0.0001) - greatest(q0, 0.0001)) * ln(greatest(p0, 0.0001) / greatest(q0, 0.0001))
     + (greatest(p1, 0.0001) - greatest(q1, 0.0001)) * ln(greatest(p1, 0.0001) / greatest(q1, 0.0001))
     + (greatest(p2, 0.0001) - greatest(q2, 0.0001)) * ln(greatest(p2, 0.0001) / greatest(q2, 0.0001)) AS psi
FROM p, q
"""

RECORD_PREDICTION_CHANGES_SQL = r"""
WITH kept AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY pipeline_run_id, processed_record_id
                                              ORDER BY predicted_at, id) AS rn FROM predictions) WHERE rn = 1),
ro AS (SELECT pipeline_run_id, row_number() OVER (ORDER BY min(predicted_at), pipeline_run_id) AS run_seq
       FROM predictions GROUP BY 1),
s AS (SELECT k.processed_record_id, k.pipeline_run_id, k.predicted_label,
             lag(k.pipeline_run_id) OVER w AS previous_run_id, lag(k.predicted_label) OVER w AS previous_label
      FROM kept k JOIN ro USING (pipeline_run_id)
      WINDOW w AS (PARTITION BY k.processed_record_id ORDER BY ro.run_seq))
SELECT processed_record_id, pipeline_run_id, previous_run_id, previous_label, predicted_label
FROM s WHERE previous_run_id IS NOT NULL AND previous_label <> predicted_label
"""

LATEST_PREDICTION_PER_RECORD_SQL = r"""
SELECT id, processed_record_id, pipeline_run_id, predicted_label, predicted_name, confidence_thyroid,
       confidence_colon, confidence_lung, is_correct, predicted_at
FROM (SELECT *, row_number() OVER (PARTITION BY processed_record_id ORDER BY predicted_at DESC, id DESC) AS rn
      FROM predictions) WHERE rn = 1
"""

LOW_CONFIDENCE_REVIEW_SQL = "WITH " + _LATEST_RUN_SQL + r""",
c AS (SELECT id, processed_record_id, predicted_name,
             list_reverse_sort(list_filter([confidence_thyroid, confidence_colon, confidence_lung],
                                           lambda x: x IS NOT NULL)) AS cs FROM lp),
t AS (SELECT id, processed_record_id, predicted_name, cs[1] AS top_confidence,
             CAST(CASE WHEN len(cs) >= 2 THEN cs[1] - cs[2] END AS DECIMAL(6,4)) AS margin FROM c)
SELECT * FROM t WHERE top_confidence < 0.5 OR margin < 0.05
"""

CONFIDENT_ERRORS_SQL = r"""
WITH j AS (SELECT p.*, r.label_name, """ + _PREDICTED_CONFIDENCE_SQL + r""" AS confidence
           FROM predictions p JOIN raw_records r ON r.id = p.processed_record_id
           WHERE p.predicted_label <> r.label_raw),
k AS (SELECT *, row_number() OVER (PARTITION BY pipeline_run_id ORDER BY confidence DESC, id) AS rank
      FROM j WHERE confidence IS NOT NULL)
SELECT pipeline_run_id, CAST(rank AS INTEGER) AS rank, id, processed_record_id, label_name AS true_label,
       predicted_name, confidence FROM k WHERE rank <= 20
"""

EVALUATE_RUN_CONFIDENCES_SQL = r"""
WITH j AS (SELECT p.*, r.label_raw FROM predictions p JOIN raw_records r ON r.id = p.processed_record_id
           WHERE confidence_thyroid IS NOT NULL AND confidence_colon IS NOT NULL AND confidence_lung IS NOT NULL)
SELECT pipeline_run_id, count(*) AS rows,
       avg(CASE WHEN predicted_label = label_raw THEN 1.0 ELSE 0.0 END) AS accuracy,
       avg(-ln(greatest(CAST(CASE label_raw WHEN 0 THEN confidence_thyroid WHEN 1 THEN confidence_colon
                                 WHEN 2 THEN confidence_lung END AS DOUBLE), 1e-7))) AS cross_entropy
FROM j GROUP BY 1
"""

RUN_LOG_RECONCILIATION_SQL = r"""
WITH s AS (SELECT pipeline_run_id, count(*) AS stored_rows,
                  CAST(round_even(avg(CAST(is_correct AS INTEGER)), 4) AS DECIMAL(6,4)) AS stored_accuracy
           FROM predictions GROUP BY 1)
SELECT r.run_id, r.status, r.records_predicted AS logged_predicted, s.stored_rows,
       r.accuracy AS logged_accuracy, s.stored_accuracy,
       coalesce(r.records_predicted = s.stored_rows, false) AS count_matches,
       coalesce(r.accuracy = s.stored_accuracy, false) AS accuracy_matches
FROM pipeline_runs r JOIN s ON s.pipeline_run_id = r.run_id
"""
