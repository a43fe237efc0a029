"""DeLong test for comparing two models' ROC AUCs on the same records (DeLong, DeLong and Clarke-Pearson, 1988).

The test is defined over all positive-negative record pairs. However, a record's *placement value*, the fraction of
the opposite class that it is correctly ranked against, can be derived from the cumulative counts at its score. This
needs only one ranking per model and avoids a cross join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    expr,
    get,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    var_samp,
    when,
)

from riskloom.functions.normal import normal_below
from riskloom.operators.ordering import plan_slices
from riskloom.operators.ranking import rank_scores
from riskloom.operators.skew import lookup_join
from riskloom.runtime import materialize

_WIN_COLUMN_BY_SCORE = {"y_prob": "wins", "baseline_prob": "baseline_wins"}


def get_latest_scores(scores_df: DataFrame) -> DataFrame:
    """Return the latest ``y_true`` and ``y_prob`` per model and non-null record, breaking ties by highest prediction ID."""
    latest = F.max(struct("scored_at", "prediction_id", "y_true", "y_prob")).alias(
        "latest"
    )
    per_record_df = (
        scores_df.where(col("record_no").isNotNull())
        .groupBy("model_id", "record_no")
        .agg(latest)
    )
    return per_record_df.select(
        "model_id", "record_no", "latest.y_true", "latest.y_prob"
    )


def compare_with_baseline(
    scores_df: DataFrame, baseline_id: int | None = None
) -> DataFrame:
    """Run ``paired_auc_tests`` for every other model against a baseline, by default the one with the most scored records.

    ``scores_df`` must contain only valid rows. A record is included only if both models' latest rows have the same label.
    """
    latest_df = materialize(get_latest_scores(scores_df))
    if baseline_id is None:
        top_model = (
            latest_df.groupBy("model_id")
            .count()
            .orderBy(desc("count"), "model_id")
            .first()
        )
        baseline_id = top_model["model_id"] if top_model else 0
    is_baseline = col("model_id") == baseline_id
    baseline_df = latest_df.where(is_baseline).selectExpr(
        "record_no", "y_true", "y_prob AS baseline_prob"
    )
    tests_df = paired_auc_tests(
        lookup_join(
            latest_df.where(~is_baseline), baseline_df, ["record_no", "y_true"]
        ),
        "model_id",
    )
    return tests_df.select(
        "model_id",
        lit(baseline_id).cast("bigint").alias("baseline_id"),
        *tests_df.columns[1:],
    )


def paired_auc_tests(paired_df: DataFrame, by: str) -> DataFrame:
    """Compute both AUCs and the DeLong test per group from ``y_true``, ``y_prob`` and ``baseline_prob``.

    ``auc_roc`` and ``baseline_auc`` count ties as 0.5 and require both classes. ``std_error``, the standard error of
    their difference, requires two records per class. ``z_score`` and the two-sided ``p_value`` are null unless
    ``std_error`` is positive.
    """
    placements_df = paired_df = materialize(paired_df)
    for score_col, wins_col in _WIN_COLUMN_BY_SCORE.items():
        ranked_df = rank_scores(
            paired_df, [by], score_col, plan_slices(paired_df, [by], score_col)
        ).rows
        # Double each record's pairwise win count so that it stays an integer with ties and differences are exact.
        doubled_wins = array(expr("2 * tp - pos"), expr("2 * (n_negative - fp) + neg"))
        wins_df = ranked_df.select(
            by, col("threshold").alias(score_col), doubled_wins.alias(wins_col)
        )
        placements_df = lookup_join(
            placements_df, wins_df, [by, score_col], like=paired_df
        ).withColumn(wins_col, get(wins_col, "y_true"))

    doubled_pair_count = 2.0 * col("n_positive") * col("n_negative")
    variance = expr("positive_spread * n_positive + negative_spread * n_negative")
    totals_df = placements_df.groupBy(by).agg(
        *(
            count_if(col("y_true") == y).alias(f"n_{name}")
            for y, name in ((1, "positive"), (0, "negative"))
        ),
        *(
            _win_difference_variance(y).alias(f"{name}_spread")
            for y, name in ((1, "positive"), (0, "negative"))
        ),
        *(
            F.sum((col(wins_col) * col("y_true")).cast("decimal(20)")).alias(wins_col)
            for wins_col in _WIN_COLUMN_BY_SCORE.values()
        ),
    )
    std_error = when(
        least("n_positive", "n_negative") > 1, sqrt(variance) / doubled_pair_count
    )
    auc_diff = try_divide(
        (col("wins") - col("baseline_wins")).cast("double"), doubled_pair_count
    )
    results_df = totals_df.select(
        by,
        "n_positive",
        "n_negative",
        try_divide(col("wins").cast("double"), doubled_pair_count).alias("auc_roc"),
        try_divide(col("baseline_wins").cast("double"), doubled_pair_count).alias(
            "baseline_auc"
        ),
        std_error.alias("std_error"),
        try_divide(auc_diff, std_error).alias("z_score"),
    )
    return results_df.withColumn("p_value", 2 * normal_below(-F.abs("z_score")))


def _win_difference_variance(y_true: int) -> Column:
    """Return the sample variance of the win differences within a class, or exactly zero if they are all equal."""
    difference = when(col("y_true") == y_true, col("wins") - col("baseline_wins"))
    return when(F.min(difference) < F.max(difference), var_samp(difference)).otherwise(
        0.0
    )
