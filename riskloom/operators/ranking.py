"""Exact ranking metrics: ROC and precision-recall curves, the areas under them and optimal thresholds.

All metrics derive from ``RankedScores``, which has one row per group and distinct score. Pre-aggregating by
score handles ties and reduces the data before the shuffle. Counts are multiplied as doubles
or decimals to avoid overflow.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from riskloom.functions.columns import alias_columns
from riskloom.operators.ordering import (
    SlicePlan,
    with_window_columns,
    lead_value,
    group_sum,
    running_sum,
)
from riskloom.operators.skew import lookup_join
from riskloom.runtime import materialize

_F1_EPSILON = 1e-8


@dataclass(frozen=True)
class RankedScores:
    """Class counts with one row per group and distinct score (``threshold``).

    ``pos`` and ``neg`` count the rows of each class at that score, ``next_pos`` and ``next_neg`` those at the next
    lower score, and ``tp`` and ``fp`` those at or above it. ``n_positive`` and ``n_negative`` are the group totals.
    """

    rows: DataFrame
    by: tuple[str, ...]

    def materialized(self) -> RankedScores:
        """Return a materialized copy, to avoid recomputation when deriving several results."""
        return replace(self, rows=materialize(self.rows))

    def summarise(self, *aggregates: Column) -> DataFrame:
        """Aggregate to one row per group with its class counts and the given aggregates."""
        counts = (F.sum("pos").alias("n_positive"), F.sum("neg").alias("n_negative"))
        return self.rows.groupBy(*self.by).agg(*counts, *aggregates)


def rank_scores(
    scored_df: DataFrame,
    group_cols: Sequence[str] = (),
    score: str = "y_prob",
    slices: SlicePlan | None = None,
) -> RankedScores:
    """Rank rows by ``score``, which must not be null or NaN. ``y_true`` must be 0 or 1."""
    counts = scored_df.groupBy(
        *group_cols, col(score).cast("double").alias("threshold")
    ).agg(*class_counts())
    return rank_counts(counts, group_cols, slices)


def class_counts() -> list[Column]:
    """Return the aggregates ``pos`` and ``neg``, which count positive and negative labels."""
    return [
        F.expr("count_if(y_true = 1) AS pos"),
        F.expr("count_if(y_true = 0) AS neg"),
    ]


def rank_counts(
    counts: DataFrame, group_cols: Sequence[str], slices: SlicePlan | None = None
) -> RankedScores:
    """Rank a DataFrame that already holds ``class_counts`` per group and ``threshold``.

    Without ``slices``, the counts are materialized before skew detection so that their source is scanned only once.
    """
    if slices is None:
        counts = materialize(counts)
    window_fns = {
        "tp": running_sum("pos"),
        "fp": running_sum("neg"),
        "n_positive": group_sum("pos"),
        "n_negative": group_sum("neg"),
        "next_pos": lead_value("pos"),
        "next_neg": lead_value("neg"),
    }
    return RankedScores(
        with_window_columns(
            counts, group_cols, "threshold", window_fns, descending=True, slices=slices
        ),
        tuple(group_cols),
    )


def has_both_classes() -> Column:
    return F.expr("n_positive > 0 AND n_negative > 0")


def area_aggregates() -> list[Column]:
    """Return the aggregates ``auc_roc`` (ties count half) and ``pr_auc`` (average precision); null if a class is absent."""
    auc_exprs = {
        "auc_roc": "sum(neg * (tp - pos / 2)) / (double(sum(pos)) * sum(neg))",
        "pr_auc": "sum(pos * (tp / (tp + fp))) / sum(pos)",
    }
    return [
        F.expr(f"if(sum(pos) > 0 AND sum(neg) > 0, {expr}, NULL)").alias(name)
        for name, expr in auc_exprs.items()
    ]


def confusion_counts_at(threshold: float) -> list[Column]:
    """Return the aggregates ``tp``, ``fp``, ``fn`` and ``tn``, predicting positive at or above ``threshold``."""
    predicted_positive = col("threshold") >= threshold
    cells = {
        "tp": ("pos", predicted_positive),
        "fp": ("neg", predicted_positive),
        "fn": ("pos", ~predicted_positive),
        "tn": ("neg", ~predicted_positive),
    }
    return [
        F.sum(when(condition, col(count_col)).otherwise(0)).alias(name)
        for name, (count_col, condition) in cells.items()
    ]


def youden_point() -> Column:
    """Return the aggregate ``(gain, threshold, tp, fp)`` that maximizes sensitivity plus specificity.

    ``gain`` is Youden's J times the number of positive-negative pairs. It is an integer, so ties are exact; they
    resolve to the highest threshold. Predicting all negatives, at an infinite threshold, is also a candidate.
    """
    gain = "CAST(tp AS decimal(17)) * n_negative - CAST(fp AS decimal(17)) * n_positive"
    all_negative_point = (
        "struct(0 AS gain, double('inf') AS threshold, 0 AS tp, 0 AS fp)"
    )
    return F.expr(
        f"greatest(max(struct({gain} AS gain, threshold, tp, fp)), {all_negative_point})"
    )


def ranking_areas(ranked: RankedScores) -> DataFrame:
    """Compute the class counts, ``auc_roc`` and ``pr_auc`` for each group."""
    return ranked.summarise(*area_aggregates())


def roc_curve(ranked: RankedScores, drop_intermediate: bool = True) -> DataFrame:
    """Compute the ROC points of each group that has both classes, including the origin at an infinite threshold.

    ``drop_intermediate`` removes collinear points whose incoming and outgoing steps are equal.
    """
    points_df = ranked.rows.where(has_both_classes())
    if drop_intermediate:
        is_intermediate = col("pos").eqNullSafe(col("next_pos")) & col(
            "neg"
        ).eqNullSafe(col("next_neg"))
        points_df = points_df.where(_is_highest_score() | ~is_intermediate)
    rates = {"tpr": col("tp") / col("n_positive"), "fpr": col("fp") / col("n_negative")}
    return _with_origin(points_df, ranked.by, math.inf).select(
        *ranked.by, "tp", "fp", "threshold", *alias_columns(rates)
    )


def pr_curve(ranked: RankedScores) -> DataFrame:
    """Compute the precision-recall points of each group with a positive, including recall 0 at a null threshold."""
    points_df = _with_origin(ranked.rows.where(col("n_positive") > 0), ranked.by, None)
    rates = {
        "ppv": coalesce(_precision(), lit(1.0)),
        "recall": col("tp") / col("n_positive"),
    }
    return points_df.select(*ranked.by, "tp", "fp", "threshold", *alias_columns(rates))


def youden_threshold(ranked: RankedScores) -> DataFrame:
    """Find the threshold that maximizes Youden's J for each group; null if a class is absent."""
    best_point = when(has_both_classes(), col("best"))
    positives = col("n_positive")
    negatives = col("n_negative")
    return ranked.summarise(youden_point().alias("best")).select(
        *ranked.by,
        best_point["threshold"].alias("threshold"),
        try_divide(
            best_point["gain"].cast("double"), positives.cast("double") * negatives
        ).alias("youden_j"),
        try_divide(best_point["tp"], positives).alias("sensitivity"),
        try_divide(negatives - best_point["fp"], negatives).alias("specificity"),
    )


def f1_threshold(ranked: RankedScores) -> DataFrame:
    """Find the lowest threshold that maximizes F1 for each group; null if there are no positives."""
    ppv = _precision()
    recall = try_divide("tp", "n_positive")
    f1 = 2 * ppv * recall / (ppv + recall + _F1_EPSILON)
    point = struct(
        *alias_columns(
            {"f1": f1, "lowness": -col("threshold"), "ppv": ppv, "recall": recall}
        ),
        "threshold",
    )
    best_df = ranked.summarise(F.max(when(col("n_positive") > 0, point)).alias("best"))
    return best_df.select(
        *ranked.by, "best.threshold", "best.f1", "best.ppv", "best.recall"
    )


def optimal_threshold(ranked: RankedScores, method: str = "youden") -> DataFrame:
    """Find the optimal threshold for each group using ``method``, either "youden" or "f1"."""
    methods = {"youden": youden_threshold, "f1": f1_threshold}
    if method not in methods:
        raise ValueError(
            f"The threshold method must be one of {tuple(methods)}, not {method!r}."
        )
    return methods[method](ranked)


def rank_groups(
    metrics_df: DataFrame, metric_col: str, name: str, decimals: int = 9
) -> DataFrame:
    """Add the rank column ``name``: 1 plus the number of rows with a higher ``metric_col``, rounded to ``decimals``."""
    rounded_df = materialize(
        metrics_df.withColumn("_level", F.round(metric_col, decimals))
    )
    counts_df = rounded_df.groupBy(
        col("_level").isNotNull().alias("_measured"), "_level"
    ).count()
    cumulative_df = with_window_columns(
        counts_df,
        ["_measured"],
        "_level",
        {"_reached": running_sum("count")},
        descending=True,
    )
    ranks_df = cumulative_df.select(
        "_level", (col("_reached") - col("count") + 1).alias(name)
    )
    return lookup_join(rounded_df, ranks_df, ["_level"], "left").drop("_level")


def _precision() -> Column:
    return try_divide("tp", col("tp") + col("fp"))


def _is_highest_score() -> Column:
    return (col("tp") == col("pos")) & (col("fp") == col("neg"))


def _with_origin(
    points_df: DataFrame, group_cols: Sequence[str], threshold: float | None
) -> DataFrame:
    """Add each group's origin point (no predicted positives), emitted from the row with its highest score."""
    point = struct("tp", "fp", "threshold")
    origin = struct(
        *alias_columns({"tp": lit(0), "fp": lit(0), "threshold": lit(threshold)})
    )
    point_array = when(_is_highest_score(), array(origin, point)).otherwise(
        array(point)
    )
    return points_df.select(
        *group_cols, "n_positive", "n_negative", inline(point_array)
    )
