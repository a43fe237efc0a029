"""Approximate ROC AUC and PR AUC from binned probabilities, with guaranteed error bounds.

Probabilities are counted in about 2,000 equal-width log-odds bins, which takes one scan and a minimal
shuffle. The bin counts also bound the approximation error, so the rare group whose scores are
concentrated in too few bins is detected and falls back to exact ranking.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    expr,
    floor,
    lit,
    log,
    struct,
    when,
)

from riskloom.operators.ordering import SlicePlan
from riskloom.operators.ranking import (
    area_aggregates,
    class_counts,
    has_both_classes,
    rank_counts,
    rank_scores,
    ranking_areas,
)
from riskloom.operators.skew import is_broadcastable
from riskloom.runtime import materialize

OVERALL_PERIOD = "all"

_BINS_PER_LOGIT = 64
_MIN_ODDS = math.exp(-16)


def approx_ranking_areas(
    scored: DataFrame,
    by: Sequence[str],
    period: str,
    auc_error: float = 0.005,
    ap_error: float = 0.01,
) -> DataFrame:
    """Approximate ``ranking_areas`` per group and ``period``, plus an "all" rollup, within the given tolerances."""
    keys = [*by, period]
    estimates = materialize(_estimate_areas(_count_bins(scored, keys, period), keys))
    exceeds_tolerance = has_both_classes() & (
        (col("auc_doubt") > auc_error) | (col("ap_doubt") > ap_error)
    )
    approx_areas = estimates.where(~exceeds_tolerance).drop("auc_doubt", "ap_doubt")
    fallback_groups = estimates.where(exceeds_tolerance).select(
        struct(*keys).alias("_group")
    )
    if fallback_groups.isEmpty():
        return approx_areas

    if is_broadcastable(fallback_groups):
        fallback_groups = broadcast(fallback_groups)
    fallback_rows = _add_overall_period(scored, period).join(
        fallback_groups, struct(*keys) == col("_group"), "left_semi"
    )
    exact_areas = ranking_areas(
        rank_scores(materialize(fallback_rows.select(*keys, "y_true", "y_prob")), keys)
    )
    return approx_areas.unionByName(exact_areas)


def _add_overall_period(df: DataFrame, period: str) -> DataFrame:
    return df.withColumn(period, explode(array(period, lit(OVERALL_PERIOD))))


def _count_bins(scored: DataFrame, keys: Sequence[str], period: str) -> DataFrame:
    """Count each class per bin, and flag bins with more than one distinct score as ``mixed``."""
    probability = col("y_prob")
    odds = (probability + _MIN_ODDS) / (1 - probability + _MIN_ODDS)
    period_bins = scored.groupBy(
        *keys, floor(_BINS_PER_LOGIT * log(odds)).alias("threshold")
    ).agg(
        *class_counts(),
        F.min(probability).alias("low"),
        F.max(probability).alias("high"),
    )
    return (
        _add_overall_period(period_bins, period)
        .groupBy(*keys, "threshold")
        .agg(
            F.sum("pos").alias("pos"),
            F.sum("neg").alias("neg"),
            (F.min("low") < F.max("high")).alias("mixed"),
        )
    )


def _estimate_areas(bins: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate each group's AUCs, with error bounds (``*_doubt``) for the unknown row order within bins."""
    # These bound the mean precision of a bin's positives for any ordering of its rows.
    precision_lower = "if(mixed, ((tp - pos + 1) / (tp - pos + 1 + fp) + tp / (tp + fp)) / 2, tp / (tp + fp))"
    precision_upper = "if(mixed, try_divide(tp, tp + fp - neg), tp / (tp + fp))"
    auc_roc, _ = area_aggregates()
    estimates = rank_counts(bins, keys, SlicePlan()).summarise(
        auc_roc,
        expr(
            f"try_divide(sum(pos * ({precision_upper} + {precision_lower}) / 2), sum(pos)) AS pr_auc"
        ),
        expr(
            f"try_divide(sum(pos * ({precision_upper} - {precision_lower}) / 2), sum(pos)) AS ap_doubt"
        ),
        expr(
            "try_divide(sum(if(mixed, pos * (neg / 2), 0)), double(sum(pos)) * sum(neg)) AS auc_doubt"
        ),
    )
    return estimates.withColumn("pr_auc", when(has_both_classes(), col("pr_auc")))
