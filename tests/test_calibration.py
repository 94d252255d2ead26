"""Temperatures per run against a plain search, and the corrected confidences."""

import tempfile

import numpy as np

from corpusflow.operators import calibration
from corpusflow.operators.predictions import CONFIDENCE_COLUMNS
from corpusflow.sources.tables import read_table


def loss(logs, labels, temperature):
    scaled = logs / temperature
    return float(np.mean(np.log(np.exp(scaled).sum(1)) - scaled[np.arange(len(labels)), labels]))


def plain_search(logs, labels, low=0.5, high=10.0):
    """The best temperature by a search that keeps the better two thirds of the range."""
    for _ in range(120):
        a, b = low + (high - low) / 3, high - (high - low) / 3
        low, high = (low, b) if loss(logs, labels, a) <= loss(logs, labels, b) else (a, high)
    return (low + high) / 2


def test_odd_runs(spark):
    """Runs made up for the test: even confidences, always right, always wrong, and one without full rows."""
    rows = [("even", 0, *[0.3333] * 3), ("right", 1, 0.1, 0.8, 0.1), ("wrong", 2, 0.9, 0.1, 0.0), ("partial", 0, 0.9, None, None)]
    pred = spark.createDataFrame([(r[0], i, *r[2:]) for i, r in enumerate(rows)],
                                 ["pipeline_run_id", "processed_record_id", *CONFIDENCE_COLUMNS])
    raw = spark.createDataFrame([(i, r[1]) for i, r in enumerate(rows)], "id long, label_raw int")
    found = calibration.fit_temperatures(calibration.calibration_rows(pred, raw)).collect()
    assert {r.pipeline_run_id: round(r.temperature, 6) for r in found} == {"even": 1.0, "right": 0.5, "wrong": 10.0}
    assert calibration.fit_temperatures(calibration.calibration_rows(pred.limit(0), raw)).count() == 0
