"""Threshold-based classification metrics, calibration, and the full classification report.

Unless noted otherwise, these operators expect valid rows only (see ``functions.metrics.is_valid``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, lit, when

from riskloom.functions.clinical import RISK_BANDS, risk_band, classify_risk
from riskloom.functions.metrics import (
    calibration_bin,
    confusion_counts,
    is_valid,
    rate_columns,
    squared_error,
)
from riskloom.operators.bootstrap import with_intervals
from riskloom.operators.ranking import (
    RankedScores,
    area_aggregates,
    confusion_counts_at,
    has_both_classes,
    youden_point,
)
from riskloom.spec import SEED, THRESHOLD

REPORT_FIELDS = (
    *(
        "auc_roc",
        "auc_roc_lo",
        "auc_roc_hi",
        "pr_auc",
        "pr_auc_lo",
        "pr_auc_hi",
        "f1",
        "brier_score",
    ),
    *(
        "sensitivity",
        "specificity",
        "ppv",
        "npv",
        "threshold",
        "n_positive",
        "n_negative",
    ),
)


def confusion_metrics(
    scored: DataFrame, by: Sequence[str] = (), threshold: float = THRESHOLD
) -> DataFrame:
    """Compute confusion counts, rates and Brier score per group in a single streaming-compatible aggregation.

    Invalid rows are allowed. They are counted in ``n_invalid`` and excluded from all other metrics.
    """
    counts = scored.groupBy(*by).agg(
        count_if(is_valid()).alias("n_valid"),
        count_if(~is_valid()).alias("n_invalid"),
        *confusion_counts(when(is_valid(), col("y_prob") >= threshold)),
        avg(when(is_valid(), squared_error())).alias("brier_score"),
    )
    return counts.select("*", *rate_columns())


def calibration_curve(
    scored: DataFrame, by: Sequence[str] = (), n_bins: int = 10
) -> DataFrame:
    """Compute the mean probability and observed positive rate of each non-empty bin. Bins are right-closed."""
    return scored.groupBy(*by, calibration_bin("y_prob", n_bins).alias("bin_no")).agg(
        count("*").alias("n_samples"),
        avg("y_prob").alias("mean_prob"),
        avg("y_true").alias("positive_rate"),
    )


def calibration_error(
    scored: DataFrame, by: Sequence[str] = (), n_bins: int = 10
) -> DataFrame:
    """Compute each group's expected calibration error (ECE) over left-closed bins, and its overall means."""
    bins = scored.groupBy(
        *by, calibration_bin("y_prob", n_bins, closed="left").alias("bin_no")
    ).agg(
        count("*").alias("size"),
        F.sum("y_prob").alias("expected"),
        F.sum("y_true").alias("observed"),
        F.sum(squared_error()).alias("error"),
    )
    n_samples = F.sum("size")
    return bins.groupBy(*by).agg(
        n_samples.alias("n_samples"),
        count("*").cast("int").alias("n_bins"),
        (F.sum("expected") / n_samples).alias("mean_prob"),
        (F.sum("observed") / n_samples).alias("positive_rate"),
        (F.sum("error") / n_samples).alias("brier_score"),
        (F.sum(F.abs(col("observed") - col("expected"))) / n_samples).alias(
            "calibration_error"
        ),
    )


def point_metrics(
    ranked: RankedScores, threshold: float = THRESHOLD, tune: bool = False
) -> DataFrame:
    """Compute all report metrics except the confidence intervals, in one pass over ranked probabilities.

    With ``tune``, each group that has both classes is evaluated at its own Youden-optimal threshold.
    """
    squared_error_sql = (
        "pos * (1 - threshold) * (1 - threshold) + neg * threshold * threshold"
    )
    summary = ranked.summarise(
        *area_aggregates(),
        *confusion_counts_at(threshold),
        youden_point().alias("best"),
        expr(f"sum({squared_error_sql}) / sum(pos + neg)").alias("brier_score"),
    )
    operating_point = {
        "threshold": lit(float(threshold)),
        "tp": col("tp"),
        "fp": col("fp"),
    }
    if tune:
        operating_point = {
            name: when(has_both_classes(), col("best")[name]).otherwise(default)
            for name, default in operating_point.items()
        }
    predicted_negatives = {
        "fn": col("n_positive") - operating_point["tp"],
        "tn": col("n_negative") - operating_point["fp"],
    }
    return (
        summary.withColumns(operating_point | predicted_negatives)
        .drop("best")
        .select("*", *rate_columns())
    )


def classification_report(
    ranked: RankedScores,
    threshold: float = THRESHOLD,
    tune: bool = False,
    n_replicates: int = 1000,
    alpha: float = 0.05,
    seed: int = SEED,
) -> DataFrame:
    """Compute ``REPORT_FIELDS`` per group: point metrics and bootstrap confidence intervals for ROC and PR AUC."""
    report = with_intervals(
        point_metrics(ranked, threshold, tune), ranked, n_replicates, alpha, seed=seed
    )
    return report.select(*ranked.by, *REPORT_FIELDS)


def add_triage_columns(scored: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Add ``risk_pct``, ``verdict`` (the referral decision) and ``risk_band`` columns derived from ``y_prob``."""
    probability = col("y_prob")
    return scored.withColumns(
        {
            "risk_pct": 100 * probability,
            "verdict": classify_risk(probability, threshold),
            "risk_band": risk_band(probability),
        }
    )


def score_distribution(
    scored: DataFrame, by: Sequence[str], threshold: float = THRESHOLD
) -> DataFrame:
    """Compute each group's score counts by risk band, mean probability and referral rate."""
    probability = col("y_prob")
    return scored.groupBy(*by).agg(
        count("*").alias("n_scores"),
        avg(probability).alias("mean_prob"),
        *(
            count_if(risk_band(probability) == band).alias(f"n_{band}")
            for band in RISK_BANDS
        ),
        avg((probability >= threshold).cast("int")).alias("referral_rate"),
    )


def referral_rates(
    scored: DataFrame, by: Sequence[str], threshold: float = THRESHOLD
) -> DataFrame:
    """Count the rows and distinct patients in each group that would be referred to a specialist."""
    patient_counts = scored.groupBy(*by, "patient_id").agg(
        count("*").alias("rows"), count_if(col("y_prob") >= threshold).alias("high")
    )
    return patient_counts.groupBy(*by).agg(
        F.sum("rows").alias("n_rows"),
        F.sum("high").alias("n_high"),
        (F.sum("high") / F.sum("rows")).alias("referral_rate"),
        count("*").alias("n_patients"),
        count_if(col("high") > 0).alias("n_patients_referred"),
    )
