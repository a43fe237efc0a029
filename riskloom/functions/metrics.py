"""Row-level and aggregate expressions for computing evaluation metrics.

Scored rows store the true label in ``y_true`` and the predicted probability in ``y_prob``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    exp,
    expr,
    greatest,
    isnan,
    lit,
    log1p,
    when,
)

from riskloom.spec import FOCAL_ALPHA, FOCAL_GAMMA

# The numerator and denominator of each rate, in terms of confusion matrix counts.
RATES = {
    "sensitivity": ("tp", "tp + fn"),
    "specificity": ("tn", "tn + fp"),
    "ppv": ("tp", "tp + fp"),
    "npv": ("tn", "tn + fn"),
    "f1": ("2 * tp", "2 * tp + fp + fn"),
}


def is_valid_probability() -> Column:
    """Check that ``y_prob`` is in [0, 1]. NaN fails the check because Spark orders it above every number."""
    return expr("y_prob IS NOT NULL AND y_prob >= 0 AND y_prob <= 1")


def is_valid() -> Column:
    """Check that a row has a valid probability and a label of 0 or 1. Never returns null."""
    return is_valid_probability() & expr("y_true IS NOT NULL AND y_true IN (0, 1)")


def confusion_counts(predicted: Column) -> list[Column]:
    """Return the ``tp``, ``fp``, ``fn`` and ``tn`` aggregates, ignoring rows where ``predicted`` is null."""
    actual = col("y_true") == 1
    cells = {
        "tp": predicted & actual,
        "fp": predicted & ~actual,
        "fn": ~predicted & actual,
        "tn": ~predicted & ~actual,
    }
    return [count_if(condition).alias(name) for name, condition in cells.items()]


def rate_columns(*names: str) -> list[Column]:
    """Compute the named ``RATES`` (all by default) from confusion matrix counts. Undefined rates are 0."""
    return [
        expr("{} / greatest({}, 1)".format(*RATES[name])).alias(name)
        for name in names or RATES
    ]


def squared_error() -> Column:
    return expr("(y_prob - y_true) * (y_prob - y_true)")


def calibration_bin(
    prob_col: str = "y_prob", n_bins: int = 10, closed: str = "right"
) -> Column:
    """Return the index of a probability's equal-width bin by comparing it directly with the bin edges."""
    operator = {"right": ">", "left": ">="}[closed]
    indicators = (
        f"int(`{prob_col}` {operator} {edge * (1 / n_bins)!r}D)"
        for edge in range(1, n_bins)
    )
    return expr(" + ".join(["0", *indicators]))


def calibration_gap(bin_col: str, residual_col: str, n_bins: int = 10) -> Column:
    """Return an aggregate that sums the absolute value of each bin's total residual (label minus probability)."""
    return expr(
        " + ".join(
            f"abs(sum(if(`{bin_col}` = {i}, `{residual_col}`, 0)))"
            for i in range(n_bins)
        )
    )


def sigmoid(logit: Column) -> Column:
    return 1 / (1 + exp(-logit))


def log_loss(logit: Column, target: Column | int) -> Column:
    """Compute binary cross-entropy from a logit. Numerically stable for extreme logits."""
    return greatest(logit, lit(0.0)) - logit * target + log1p(exp(-F.abs(logit)))


def focal_loss(
    logit: Column,
    target: Column | int,
    alpha: float = FOCAL_ALPHA,
    gamma: float = FOCAL_GAMMA,
) -> Column:
    """Compute the focal loss (Lin et al., 2017) from a logit. Returns null if the logit is null or NaN."""
    logit = logit.cast("double")
    class_weight = 1 - alpha + target * (2 * alpha - 1)
    error_prob = sigmoid(logit * (1 - 2 * target))
    return when(
        ~isnan(logit), class_weight * F.pow(error_prob, gamma) * log_loss(logit, target)
    )
