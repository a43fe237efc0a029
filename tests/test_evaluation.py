"""Tests for metrics, thresholds, calibration, subgroups and intervals against hand-computed and brute-force results."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit
from pytest import approx

from riskloom.functions.metrics import focal_loss, is_valid
from riskloom.operators import binned, classification, ranking
from riskloom.queries import evaluation, evaluation_sql
from tests import brute_force
from tests.support import (
    NAN,
    assert_same_rows,
    collect_dicts,
    make_df,
    collect_by_key,
    record,
    run_sql,
    settings,
    table,
)

SCORES_SCHEMA = "model_id bigint, y_true int, y_prob double"
LABELS = (1, 1, 0, 1, 1, 0, 1, 0, 0, 1, 0, 0)
SCORES = (1.0, 0.9, 0.8, 0.8, 0.65, 0.5, 0.5, 0.45, 0.3, 0.2, 0.1, 0.0)


def make_scores_df(spark, *models):
    rows = (
        (model_id, int(label), float(score))
        for model_id, pair in enumerate(models)
        for label, score in zip(*pair)
    )
    return make_df(spark, SCORES_SCHEMA, *rows)


def make_ranked_df(spark, *models):
    return ranking.rank_scores(make_scores_df(spark, *models), ["model_id"])


def make_noisy_predictions(size, decimals, seed=0):
    rng = np.random.default_rng(seed)
    labels = (rng.random(size) < 0.35).astype(int)
    return labels, (1 / (1 + np.exp(0.6 - 1.2 * labels - rng.normal(size=size)))).round(
        decimals
    )


def test_metrics_match_hand_computed_values(spark):
    scores_df = make_scores_df(spark, (LABELS, SCORES))
    ranked = ranking.rank_scores(scores_df)
    (metrics,) = collect_dicts(classification.point_metrics(ranked))
    expected = {
        "tp": 5,
        "fp": 2,
        "fn": 1,
        "tn": 4,
        "sensitivity": 5 / 6,
        "specificity": 4 / 6,
        "ppv": 5 / 7,
    }
    expected |= {
        "npv": 4 / 5,
        "f1": 10 / 13,
        "auc_roc": 0.805556,
        "pr_auc": 0.810714,
        "brier_score": 0.187917,
    }
    assert {name: metrics[name] for name in expected} == approx(expected, abs=1e-6)
    assert ranking.optimal_threshold(ranked, "youden").first()[:2] == (0.65, 0.5)
    assert ranking.optimal_threshold(ranked, "f1").first()[:2] == approx(
        (0.5, 0.769231), abs=1e-6
    )
    with pytest.raises(ValueError, match="accuracy"):
        ranking.optimal_threshold(ranked, "accuracy")
    bins_df = classification.calibration_curve(scores_df).select("bin_no", "n_samples")
    assert dict(bins_df.collect()) == {0: 2, 1: 1, 2: 1, 4: 3, 6: 1, 7: 2, 8: 1, 9: 1}
    assert classification.calibration_error(scores_df).first()[
        "calibration_error"
    ] == approx(0.175)
    assert ranking.roc_curve(ranked, drop_intermediate=False).count() == 11


def test_single_class_constant_and_inverted_predictions(spark):
    ranked = make_ranked_df(
        spark,
        ([1, 1], [0.2, 0.7]),
        ([0, 0], [0.2, 0.7]),
        ([1, 0, 0, 0], 4 * [0.3]),
        ([0, 1], [0.9, 0.1]),
    )
    report = collect_by_key(
        classification.classification_report(ranked, tune=True, n_replicates=50),
        "model_id",
    )
    metrics = [
        (
            report[model_id]["auc_roc"],
            report[model_id]["pr_auc"],
            report[model_id]["threshold"],
        )
        for model_id in range(4)
    ]
    assert metrics == [
        (None, None, 0.5),
        (None, None, 0.5),
        (0.5, 0.25, math.inf),
        (0.0, 0.5, math.inf),
    ]
    assert report[0]["auc_roc_lo"] is None and report[0]["sensitivity"] == 0.5
    assert (report[3]["sensitivity"], report[3]["specificity"], report[3]["ppv"]) == (
        0,
        1,
        0,
    )
    assert {row["model_id"] for row in collect_dicts(ranking.roc_curve(ranked))} == {
        2,
        3,
    }
    assert {row["model_id"] for row in collect_dicts(ranking.pr_curve(ranked))} == {
        0,
        2,
        3,
    }


def test_invalid_rows_are_counted_but_excluded_from_metrics(spark):
    invalid_rows = [(1, NAN), (1, None), (None, 0.9), (-1, 0.9), (0, 55.0), (0, -0.1)]
    rows = [(1, 1, 1.0), *((1, *row) for row in invalid_rows), (2, 1, NAN)]
    actual = collect_by_key(
        classification.confusion_metrics(
            make_df(spark, SCORES_SCHEMA, *rows), ["model_id"]
        ),
        "model_id",
    )
    assert [
        actual[1][name] for name in ("n_invalid", "tp", "fp", "fn", "tn", "brier_score")
    ] == [6, 1, 0, 0, 0, 0]
    assert (actual[2]["brier_score"], actual[2]["f1"]) == (None, 0)


def test_large_count_products_do_not_overflow_bigint(spark):
    count = 4 * 10**12
    schema = "threshold double, pos bigint, neg bigint, tp bigint, fp bigint, n_positive bigint, n_negative bigint"
    rows = (0.9, 3 * count, count, 3 * count, count, 4 * count, 4 * count), (
        0.1,
        count,
        3 * count,
        *4 * [4 * count],
    )
    ranked = ranking.RankedScores(make_df(spark, schema, *rows), ())
    (report,) = collect_dicts(
        classification.classification_report(ranked, tune=True, n_replicates=20)
    )
    assert (report["auc_roc"], report["threshold"]) == (0.75, 0.9)
    assert (report["auc_roc_lo"], report["auc_roc_hi"]) == approx(
        (0.75, 0.75), abs=1e-5
    )


def test_focal_loss_on_known_values_and_extreme_logits(spark):
    cases = {
        (2.0, 1): 0.000450891,
        (-1.5, 0): 0.005027135,
        (0.3, 1): 0.025098319,
        (1000.0, 0): 750,
        (1000.0, 1): 0,
    }
    df = make_df(spark, "logit double, target int", *cases, (NAN, 1))
    losses = [
        loss for (loss,) in df.select(focal_loss(col("logit"), col("target"))).collect()
    ]
    assert losses == approx([*cases.values(), None], abs=1e-9)


@pytest.mark.parametrize(
    "query",
    [
        evaluation.bootstrap_intervals,
        evaluation.poisson_bootstrap_intervals,
        evaluation.classification_report,
    ],
)
def test_confidence_intervals_contain_exact_aucs(spark, tiny, query):
    actual = collect_by_key(query(spark, tiny), "model_id")
    exact = run_sql(
        tiny,
        evaluation_sql.build_areas_sql(evaluation_sql.VALID_PREDICTIONS, "model_id"),
    ).to_pylist()
    assert len(actual) == len(exact)
    for row in exact:
        for metric in ("auc_roc", "pr_auc"):
            low, high = (
                actual[row["model_id"]][f"{metric}_{bound}"] for bound in ("lo", "hi")
            )
            assert (
                low is high is None
                if row[metric] is None
                else 0 <= low <= row[metric] <= high <= 1
            )


def test_binned_aucs_stay_within_tolerance_for_clustered_scores(spark):
    labels, scores = make_noisy_predictions(2000, 9)
    models = [
        (labels, scores),
        (labels, 0.3 + scores * 1e-7),
        (labels, scores * 1e-12),
        (labels, scores.round(1)),
    ]
    scores_df = make_scores_df(spark, *models).withColumn("month", lit("2025-01"))
    actual = collect_by_key(
        binned.approx_ranking_areas(scores_df, ["model_id"], "month"),
        "model_id",
        "month",
    )
    assert len(actual) == 2 * len(models)
    for (model_id, _), row in actual.items():
        assert row["auc_roc"] == approx(brute_force.auc(*models[model_id]), abs=0.005)
        assert row["pr_auc"] == approx(
            brute_force.average_precision(*models[model_id]), abs=0.01
        )


def test_monthly_binned_aucs_approximate_exact_aucs(spark, odd):
    monthly_sql = f"SELECT *, unnest([strftime(scored_at, '%Y-%m'), 'all']) AS month_name FROM ({evaluation_sql.VALID_PREDICTIONS})"
    exact = run_sql(
        odd, evaluation_sql.build_areas_sql(monthly_sql, "model_id, month_name")
    ).drop("n_samples")
    actual = evaluation.approx_ranking_areas(spark, odd).toArrow()
    assert_same_rows(
        actual.drop("pr_auc").to_pylist(), exact.drop("pr_auc").to_pylist(), 0.005
    )
    assert_same_rows(actual.to_pylist(), exact.to_pylist(), 0.01)


def test_prediction_audit_matches_individual_metric_queries(spark, tiny):
    report = collect_by_key(evaluation.prediction_audit(spark, tiny), "model_id")
    sql_by_metric = {
        "auc_roc": evaluation_sql.ROC_AREAS,
        "brier_score": evaluation_sql.BRIER_SCORES,
        "threshold": evaluation_sql.build_youden_sql(
            evaluation_sql.VALID_PREDICTIONS, "model_id"
        ),
    }
    two_class_models = {
        model_id: row
        for model_id, row in report.items()
        if row["n_positive"] and row["n_negative"]
    }
    assert two_class_models
    for metric, sql in sql_by_metric.items():
        expected = {
            row["model_id"]: row[metric] for row in run_sql(tiny, sql).to_pylist()
        }
        assert all(
            row[metric] == approx(expected[model_id])
            for model_id, row in two_class_models.items()
        )
    for model_id, row in report.items():
        if model_id in two_class_models:
            assert 0 <= row["auc_roc_lo"] <= row["auc_roc"] <= row["auc_roc_hi"] <= 1
        else:
            assert (
                row["threshold"],
                row["auc_roc"],
                row["auc_roc_lo"],
                row["pr_auc"],
            ) == (0.5, None, None, None)
