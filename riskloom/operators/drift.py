"""Feature drift between incoming data and a model's training cohort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    date_sub,
    expr,
    lit,
    nullifzero,
    sqrt,
    try_divide,
    weekday,
    when,
)

from riskloom.functions.clinical import present
from riskloom.operators.medians import count_values
from riskloom.operators.ordering import (
    with_window_columns,
    group_sum,
    plan_slices,
    running_sum,
)
from riskloom.operators.skew import lookup_join
from riskloom.runtime import materialize
from riskloom.spec import CLINICAL_FEATURE_SPEC, FeatureSpec

_FEATURE_KEY = ["feature_name"]


def week_start(timestamp_col: str) -> Column:
    """Return the date of the Monday on or before a timestamp."""
    day = col(timestamp_col).cast("date")
    return date_sub(day, weekday(day))


def feature_drift(
    incoming_df: DataFrame,
    cohort_df: DataFrame,
    period_col: str,
    spec: FeatureSpec = CLINICAL_FEATURE_SPEC,
) -> DataFrame:
    """Compare ``incoming_df`` with all of ``cohort_df``, returning one row per ``period_col`` and ``feature_name``.

    ``n_values`` and ``n_cohort`` count the values that are neither null nor NaN; both missing rates are also reported.
    ``ks_distance`` is the exact Kolmogorov-Smirnov distance. ``mean_shift`` is the difference in means, in cohort
    standard deviations, or in raw units if the cohort has zero variance. Both are null if either side has no values.
    """
    by = [period_col, *_FEATURE_KEY]
    counts_df = _value_counts(incoming_df, [period_col], spec)
    cohort_counts_df = _value_counts(cohort_df, [], spec)
    cohort_stats_df = _summarize_counts(cohort_counts_df, _FEATURE_KEY).toDF(
        *_FEATURE_KEY, "n_cohort", "cohort_missing_rate", "cohort_mean"
    )
    cohort_stats_df = broadcast(materialize(cohort_stats_df))
    value = col("value")
    sum_of_squares = F.sum(col("count") * (value - col("cohort_mean")) ** 2)
    stddev = when(
        F.min(value) < F.max(value), sqrt(sum_of_squares / F.max("n_cohort"))
    ).alias("deviation")
    stddev_df = (
        cohort_counts_df.join(cohort_stats_df, _FEATURE_KEY)
        .groupBy(*_FEATURE_KEY)
        .agg(stddev)
    )

    report_df = _summarize_counts(counts_df, by).join(
        _compute_ks_distances(counts_df, cohort_counts_df, by), by, "left"
    )
    report_df = report_df.join(cohort_stats_df, _FEATURE_KEY, "left").join(
        broadcast(stddev_df), _FEATURE_KEY, "left"
    )
    mean_shift = (col("mean") - col("cohort_mean")) / coalesce(
        nullifzero("deviation"), lit(1.0)
    )
    return report_df.fillna(0, ["n_cohort"]).select(
        *by,
        "n_values",
        "n_cohort",
        "missing_rate",
        "cohort_missing_rate",
        "ks_distance",
        mean_shift.alias("mean_shift"),
    )


def _value_counts(df: DataFrame, keys: list[str], spec: FeatureSpec) -> DataFrame:
    features_df = df.select(
        *keys, *(present(name).cast("double").alias(name) for name in spec.features)
    )
    return count_values(
        features_df.unpivot(keys, list(spec.features), *_FEATURE_KEY, "value"),
        [*keys, *_FEATURE_KEY],
        "value",
    )


def _summarize_counts(counts_df: DataFrame, by: list[str]) -> DataFrame:
    non_null_count = F.sum(when(col("value").isNotNull(), col("count")).otherwise(0))
    return counts_df.groupBy(*by).agg(
        non_null_count.alias("n_values"),
        ((F.sum("count") - non_null_count) / F.sum("count")).alias("missing_rate"),
        try_divide(F.sum(col("count") * col("value")), non_null_count).alias("mean"),
    )


def _compute_ks_distances(
    counts_df: DataFrame, cohort_counts_df: DataFrame, by: list[str]
) -> DataFrame:
    """Compute the maximum absolute difference between the two empirical CDFs.

    The maximum occurs at or just below one of the period's values. The cohort is therefore ranked once, with those
    values added as zero-count rows, instead of being replicated for every period.
    """
    period_counts_df, cohort_counts_df = (
        df.where(col("value").isNotNull()) for df in (counts_df, cohort_counts_df)
    )
    window_cols = {"reached": running_sum("count"), "size": group_sum("count")}
    cdf_bounds = array(
        *(
            try_divide(expr(numerator), "size")
            for numerator in ("reached - count", "reached")
        )
    )

    combined_df = cohort_counts_df.union(
        period_counts_df.select(*_FEATURE_KEY, "value", lit(0))
    )
    points_df = combined_df.groupBy(*_FEATURE_KEY, "value").agg(
        F.sum("count").alias("count"), F.min("count").alias("least")
    )
    ranked_df = with_window_columns(
        points_df,
        _FEATURE_KEY,
        "value",
        window_cols,
        slices=plan_slices(combined_df, _FEATURE_KEY, "value"),
    )
    cohort_cdf_df = ranked_df.where("least = 0").select(
        *_FEATURE_KEY, "value", cdf_bounds.alias("expected")
    )
    period_cdf_df = with_window_columns(
        period_counts_df, by, "value", window_cols
    ).select(*by, "value", cdf_bounds.alias("found"))
    cdf_diff = expr(
        "greatest(abs(found[0] - expected[0]), abs(found[1] - expected[1]))"
    )
    return (
        lookup_join(
            period_cdf_df,
            cohort_cdf_df,
            [*_FEATURE_KEY, "value"],
            like=period_counts_df,
        )
        .groupBy(*by)
        .agg(F.max(cdf_diff).alias("ks_distance"))
    )
