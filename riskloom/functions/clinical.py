"""Column expressions for missing values, labels, bucketing, form answers and risk classification."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit, when

from riskloom.spec import THRESHOLD

# Bucket edges and labels for the fairness audit's age groups and the risk gauge's bands.
AGE_EDGES = (0, 45, 60, 100)
AGE_GROUPS = ("<45", "45-60", ">60")
RISK_EDGES = (0.4, 0.6)
RISK_BANDS = ("low", "medium", "high")


def present(col_name: str) -> Column:
    """Convert NaN to null in a numeric column, so that missing values have a single representation."""
    return expr(f"if(isnan(`{col_name}`), NULL, `{col_name}`)")


def fill_missing(col_name: str, fill_value: Column | float) -> Column:
    """Replace null and NaN in a numeric column with ``fill_value``."""
    return coalesce(present(col_name), lit(fill_value))


def count_missing(col_names: Sequence[str]) -> Column:
    """Count the null or NaN values in each row across the given columns."""
    return expr(
        " + ".join(
            ["0", *(f"int(isnull(`{name}`) OR isnan(`{name}`))" for name in col_names)]
        )
    )


def label_from_grade(grade: Column, cutoff: int = 2) -> Column:
    """Return 1 for grades at or above ``cutoff`` (moderate eye disease by default), otherwise 0."""
    return (grade >= cutoff).cast("int")


def bucketize(value: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Return the label of the right-closed bucket containing ``value``, or null if it is out of range."""
    bucket = when(value <= edges[0], None)
    for edge, label in zip(edges[1:], labels, strict=True):
        bucket = bucket.when(value <= edge, label)
    return bucket


def age_group(age_col: str = "age") -> Column:
    """Return the age group for the fairness audit. Age 45 falls in "<45"; out-of-range ages give null."""
    return bucketize(col(age_col), AGE_EDGES, AGE_GROUPS)


def encode_answer(col_name: str, positive_value: str) -> Column:
    """Encode an exact match with ``positive_value`` as 1 and anything else, including null, as 0."""
    return col(col_name).eqNullSafe(positive_value).cast("int")


def classify_risk(probability: Column, threshold: float = THRESHOLD) -> Column:
    """Return "HIGH" (referral needed) at or above the threshold and "LOW" below it."""
    return when(probability >= threshold, "HIGH").when(probability < threshold, "LOW")


def risk_band(probability: Column) -> Column:
    """Return the risk gauge band for a probability. Bands are left-closed."""
    (lower, upper), (low, medium, high) = RISK_EDGES, RISK_BANDS
    return (
        when(probability < lower, low)
        .when(probability < upper, medium)
        .when(probability >= upper, high)
    )
