"""Cohort profiling: size, prevalence, grade distribution, and missing and out-of-range values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_distinct,
    count_if,
    grouping,
    lit,
    posexplode,
    try_divide,
    when,
)

from riskloom.functions.clinical import count_missing, present
from riskloom.functions.columns import literal_at
from riskloom.spec import CLINICAL_FEATURE_SPEC, FORM_LIMITS, LABEL, FeatureSpec

INPUT_RANGES = FORM_LIMITS | dict.fromkeys(CLINICAL_FEATURE_SPEC.flags, (0, 1))


def cohort_summary(
    records_df: DataFrame,
    group_cols: Sequence[Column | str] = (),
    spec: FeatureSpec = CLINICAL_FEATURE_SPEC,
) -> DataFrame:
    """Compute per-group prevalence and counts of records, patients, positives, missing values and complete records."""
    missing_count = col("_missing")
    return (
        records_df.withColumn("_missing", count_missing(spec.features))
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("n_records"),
            count_distinct("patient_id").alias("n_patients"),
            count_if(col(LABEL) == 1).alias("n_positive"),
            avg(LABEL).alias("prevalence"),
            coalesce(F.sum(missing_count), lit(0)).alias("missing_cells"),
            count_if(missing_count == 0).alias("n_complete"),
        )
    )


def cohort_report(
    records_df: DataFrame, spec: FeatureSpec = CLINICAL_FEATURE_SPEC
) -> DataFrame:
    """Report row count, prevalence and missing values per ``dr_grade`` (as a string), plus an "all" total row."""
    rollup_df = (
        records_df.withColumn("_missing", count_missing(spec.features))
        .rollup("dr_grade")
        .agg(
            when(grouping("dr_grade") == 1, "all")
            .otherwise(col("dr_grade").cast("string"))
            .alias("grade"),
            F.count("*").alias("n_records"),
            avg(LABEL).alias("prevalence"),
            F.sum("_missing").alias("missing_cells"),
        )
    )
    return rollup_df.drop("dr_grade")


def grade_distribution(grade_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Compute ``<name>_count`` and ``<name>_share`` per grade for each named single-column DataFrame of grades."""
    non_null_dfs = {name: df.toDF("grade").dropna() for name, df in grade_dfs.items()}
    combined_df = reduce(
        DataFrame.union,
        (df.withColumn("source", lit(name)) for name, df in non_null_dfs.items()),
    )
    counts = {name: count_if(col("source") == name) for name in non_null_dfs}
    return combined_df.groupBy("grade").agg(
        *(count.alias(f"{name}_count") for name, count in counts.items()),
        *(
            try_divide(count, lit(non_null_dfs[name].count())).alias(f"{name}_share")
            for name, count in counts.items()
        ),
    )


def audit_ranges(
    records_df: DataFrame, limits: Mapping[str, tuple[float, float]] = INPUT_RANGES
) -> DataFrame:
    """Count each feature's values that are missing, below, above and within its limits, in a single scan."""
    spec = FeatureSpec(tuple(limits))
    value = col("feature_value")
    lower_bound, upper_bound = (
        literal_at(map(float, bounds), "feature_no") for bounds in zip(*limits.values())
    )
    # Add an uncounted all-null row so that every feature appears in the output, even for empty input.
    placeholder_df = records_df.sparkSession.range(1, numPartitions=1).select()
    padded_df = records_df.select(*limits, lit(1).alias("_counted")).unionByName(
        placeholder_df, allowMissingColumns=True
    )
    audit_df = (
        unpivot_features(padded_df, ["_counted"], spec)
        .groupBy("feature_no")
        .agg(
            (F.count("_counted") - F.count(value)).alias("n_missing"),
            count_if(value < lower_bound).alias("n_below"),
            count_if(value > upper_bound).alias("n_above"),
            count_if(value.between(lower_bound, upper_bound)).alias("n_ok"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )
    )
    return audit_df.select(
        literal_at(limits, "feature_no").alias("feature"), *audit_df.columns[1:]
    )


def raw_features(spec: FeatureSpec = CLINICAL_FEATURE_SPEC) -> Column:
    """Return a row's features as an array of doubles, without imputation or scaling."""
    return array(*(present(name).cast("double") for name in spec.features))


def unpivot_features(
    records_df: DataFrame,
    id_cols: Sequence[str],
    spec: FeatureSpec = CLINICAL_FEATURE_SPEC,
) -> DataFrame:
    """Unpivot to one row per record and feature, with ``feature``, ``feature_no`` and the raw ``feature_value``."""
    long_df = records_df.select(
        *id_cols, posexplode(raw_features(spec)).alias("feature_no", "feature_value")
    )
    return long_df.withColumn("feature", literal_at(spec.features, "feature_no"))
