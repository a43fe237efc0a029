"""Imputation, scaling and assembly of raw clinical columns into the model's feature vector."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, map_from_arrays, when

from riskloom.arrow import create_small_dataframe
from riskloom.functions.clinical import (
    encode_answer,
    count_missing,
    fill_missing,
    present,
)
from riskloom.operators.medians import count_values, group_medians
from riskloom.spec import CLINICAL_FEATURE_SPEC, FORM_CHOICES, SPLITS, FeatureSpec

_STATISTICS_SCHEMA = "feature string, n_present bigint, n_missing bigint, median_value double, mean_value double, scale_value double"


@dataclass(frozen=True)
class Scaler:
    """The median, mean and scale of each measure in ``spec``, fitted on training rows."""

    spec: FeatureSpec
    medians: Sequence[float]
    means: Sequence[float]
    scales: Sequence[float]

    @classmethod
    def from_statistics(
        cls, statistics_df: DataFrame, spec: FeatureSpec = CLINICAL_FEATURE_SPEC
    ) -> Scaler:
        """Build a scaler from the output of ``fit_statistics``."""
        rows_by_feature = {row["feature"]: row for row in statistics_df.collect()}
        stat_cols = ("median_value", "mean_value", "scale_value")
        return cls(
            spec,
            *(
                [rows_by_feature[name][stat_col] for name in spec.measures]
                for stat_col in stat_cols
            ),
        )

    def feature_vector(self) -> Column:
        """Return a float array of the imputed, standardised measures followed by the flags (0 where missing)."""
        statistics = zip(
            self.spec.measures, self.medians, self.means, self.scales, strict=True
        )
        measures = [
            (fill_missing(name, median) - mean) / scale
            for name, median, mean, scale in statistics
        ]
        flags = [fill_missing(name, 0) for name in self.spec.flags]
        return array(*measures, *flags).cast("array<float>")


def unpivot_measures(
    records_df: DataFrame,
    keys: Sequence[str] = (),
    spec: FeatureSpec = CLINICAL_FEATURE_SPEC,
) -> DataFrame:
    """Unpivot to one row per record and measure, with its ``feature`` name and ``value`` (null if missing)."""
    values_df = records_df.unpivot(list(keys), list(spec.measures), "feature", "value")
    return values_df.withColumn("value", present("value").cast("double"))


def fit_medians(
    records_df: DataFrame,
    spec: FeatureSpec = CLINICAL_FEATURE_SPEC,
    rank_error: float = 0.0,
) -> dict[str, float]:
    """Compute each measure's median: exact by default, or from a single-pass sketch if ``rank_error`` is nonzero."""
    return _counts_and_medians(records_df, spec, rank_error)[1]


def impute(
    records_df: DataFrame,
    medians: Mapping[str, Column | float],
    spec: FeatureSpec = CLINICAL_FEATURE_SPEC,
) -> DataFrame:
    """Fill missing measures with their medians and missing flags with 0, counting them in ``n_filled``."""
    measures = {
        name: fill_missing(name, medians[name]).cast("double") for name in spec.measures
    }
    flags = {name: fill_missing(name, 0) for name in spec.flags}
    return records_df.withColumns(
        {**measures, **flags, "n_filled": count_missing(spec.features)}
    )


def fit_statistics(
    records_df: DataFrame,
    spec: FeatureSpec = CLINICAL_FEATURE_SPEC,
    rank_error: float = 0.0,
) -> DataFrame:
    """Return one row per measure with its median, and its mean and population standard deviation after imputation.

    A constant measure has scale 1. Raises ``ValueError`` if a measure has no values.
    """
    counts_df, medians = _counts_and_medians(records_df, spec, rank_error)
    # Imputed values equal the median, so they contribute nothing to either offset sum.
    count = col("count")
    offset = col("value") - _map_lookup("feature", medians)
    sums_df = counts_df.groupBy("feature").agg(
        F.sum(count),
        F.sum(when(offset.isNotNull(), count)),
        F.sum(count * offset),
        F.sum(count * offset * offset),
    )
    rows_by_feature = {
        name: {
            "feature": name,
            "n_present": n_present,
            "n_missing": n_rows - n_present,
            "median_value": medians[name],
            "mean_value": medians[name] + offset_sum / n_rows,
            "scale_value": math.sqrt(
                max(sum_of_squares / n_rows - (offset_sum / n_rows) ** 2, 0)
            )
            or 1.0,
        }
        for name, n_rows, n_present, offset_sum, sum_of_squares in sums_df.collect()
    }
    return create_small_dataframe(
        records_df.sparkSession,
        (rows_by_feature[name] for name in spec.measures),
        _STATISTICS_SCHEMA,
    )


def fit_split_medians(
    records_df: DataFrame, spec: FeatureSpec = CLINICAL_FEATURE_SPEC
) -> dict[str, dict[str, float | None]]:
    """Compute each measure's exact median per ``split_name``, or ``None`` where a split has no values."""
    by = ["split_name", "feature"]
    counts_df = count_values(
        unpivot_measures(records_df, ["split_name"], spec), by, "value"
    )
    medians = {split: dict.fromkeys(spec.measures) for split in SPLITS}
    for split, name, median in group_medians(counts_df, by, "value").collect():
        medians[split][name] = median
    return medians


def impute_within_splits(
    records_df: DataFrame, spec: FeatureSpec = CLINICAL_FEATURE_SPEC
) -> DataFrame:
    """Apply ``impute`` with per-split medians to prevent leakage between splits."""
    medians = fit_split_medians(records_df, spec)
    median_cols = {
        name: _map_lookup(
            "split_name", {split: medians[split][name] for split in SPLITS}
        )
        for name in spec.measures
    }
    return impute(records_df, median_cols, spec)


def compare_split_imputations(
    records_df: DataFrame,
    keys: Sequence[str],
    spec: FeatureSpec = CLINICAL_FEATURE_SPEC,
) -> DataFrame:
    """Return one row per missing measure value, with its split's median as ``filled_value`` and the ``train_median``."""
    medians = {
        split: _map_lookup("feature", feature_medians)
        for split, feature_medians in fit_split_medians(records_df, spec).items()
    }
    split_median = coalesce(
        *(when(col("split_name") == split, median) for split, median in medians.items())
    )
    missing_df = unpivot_measures(records_df, [*keys, "split_name"], spec).where(
        col("value").isNull()
    )
    return missing_df.drop("value").withColumns(
        {"filled_value": split_median, "train_median": medians["train"]}
    )


def encode_answers(requests_df: DataFrame) -> DataFrame:
    """Encode form answers as binary flags."""
    return requests_df.withColumns(
        {
            name: encode_answer(name, positive_answer)
            for name, (_, positive_answer) in FORM_CHOICES.items()
        }
    )


def _counts_and_medians(
    records_df: DataFrame, spec: FeatureSpec, rank_error: float
) -> tuple[DataFrame, dict[str, float]]:
    """Return the ``unpivot_measures`` values with a ``count`` weight column, and each measure's median."""
    values_df = unpivot_measures(records_df, spec=spec)
    if rank_error:
        counts_df = values_df.withColumn("count", lit(1))
        approx_quantiles = records_df.approxQuantile(spec.measures, [0.5], rank_error)
        medians = {
            name: quantiles[0]
            for name, quantiles in zip(spec.measures, approx_quantiles)
            if quantiles
        }
    else:
        counts_df = count_values(values_df, ["feature"], "value")
        medians = dict(group_medians(counts_df, ["feature"], "value").collect())
    if empty_measures := [name for name in spec.measures if name not in medians]:
        raise ValueError(
            f"There is no value to take a median from in: {', '.join(empty_measures)}."
        )
    return counts_df, medians


def _map_lookup(key_col: str, mapping: Mapping[str, float | None]) -> Column:
    """Look up each row's ``key_col`` value in ``mapping`` using a literal map column."""
    values = lit(list(mapping.values())).cast("array<double>")
    return map_from_arrays(lit(list(mapping)), values)[col(key_col)]
