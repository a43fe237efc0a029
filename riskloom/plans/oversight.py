"""Monitoring jobs for deployed models: recalibration, model comparison and feature drift detection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from riskloom.functions.metrics import is_valid_probability, is_valid
from riskloom.operators.comparison import compare_with_baseline
from riskloom.operators.drift import feature_drift, week_start
from riskloom.operators.isotonic import fit_isotonic, with_calibrated_prob
from riskloom.operators.requests import accepted_requests
from riskloom.sources.output import OutputWriter, Tables
from riskloom.spec import FORM_CHOICES

_MODEL_KEY = ["model_id"]


def recalibrate(
    predictions: DataFrame, out_dir: str, mapping: DataFrame | None = None
) -> Tables:
    """Apply each model's isotonic mapping to its valid logged probabilities and write them to ``calibrated``.

    If no ``mapping`` from a previous run is given, one is fitted to the logged outcomes and written first.
    """
    writer = OutputWriter(out_dir)
    if mapping is None:
        mapping = writer.table(
            "mapping", fit_isotonic(predictions.where(is_valid()), _MODEL_KEY)
        )
    scores = predictions.where(is_valid_probability()).select(
        "prediction_id", *_MODEL_KEY, "y_prob"
    )
    writer.table("calibrated", with_calibrated_prob(scores, mapping, _MODEL_KEY))
    return writer.tables


def compare_models(
    predictions: DataFrame, out_dir: str, baseline_id: int | None = None
) -> Tables:
    """Write a ``report`` testing each model's ROC AUC against a baseline, by default the most used model."""
    comparison = compare_with_baseline(predictions.where(is_valid()), baseline_id)
    return {"report": OutputWriter(out_dir).table("report", comparison)}


def report_drift(requests: DataFrame, records: DataFrame, out_dir: str) -> Tables:
    """Write a ``report`` of per-feature drift between each week's accepted requests and the cohort.

    Unanswered questions count as missing here, although they default to "no" in model inputs.
    """
    flags = {
        name: (col(name) == true_value).cast("int")
        for name, (_, true_value) in FORM_CHOICES.items()
    }
    incoming = accepted_requests(requests).withColumns(
        flags | {"week_start": week_start("submitted_at")}
    )
    return {
        "report": OutputWriter(out_dir).table(
            "report", feature_drift(incoming, records, "week_start")
        )
    }
