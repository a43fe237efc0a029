"""Tests for isotonic recalibration, paired AUC comparison and feature drift against their mathematical definitions."""

import random
from collections import defaultdict
from datetime import timedelta
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pytest import approx

from riskloom.operators import isotonic
from riskloom.operators.comparison import paired_auc_tests
from riskloom.operators.drift import feature_drift
from riskloom.plans.oversight import recalibrate
from riskloom.queries import evaluation
from riskloom.runtime import ROWS_PER_TASK_SETTING
from riskloom.spec import CLINICAL_FEATURE_SPEC, FeatureSpec
from tests import brute_force
from tests.awkward import write_tables
from tests.support import (
    NAN,
    collect_dicts,
    executed_plan,
    make_df,
    collect_by_key,
    settings,
    stored,
    table,
)
from tests.test_scale import LARGE_TABLE_CONF, max_partition_fraction


def greatest_convex_minorant(scores, labels):
    """Return the distinct scores and their isotonic fit.

    The fitted values are the slopes of the greatest convex minorant of the cumulative positive count.
    """
    distinct_scores, inverse = np.unique(scores, return_inverse=True)
    cum_rows, cum_positives = (
        np.append(0, np.bincount(inverse, weights).cumsum())
        for weights in (None, labels)
    )
    fitted, i = np.zeros(len(distinct_scores)), 0
    while i < len(distinct_scores):
        slopes = (cum_positives[i + 1 :] - cum_positives[i]) / (
            cum_rows[i + 1 :] - cum_rows[i]
        )
        fitted[i:], i = slopes.min(), i + 1 + slopes.argmin()
    return distinct_scores, fitted


def assert_recalibrated(spark, data_dir):
    actual = collect_by_key(
        evaluation.risk_recalibrate(spark, data_dir), "prediction_id"
    )
    rows_by_model = defaultdict(list)
    for row in stored(data_dir, "predictions"):
        if row["y_prob"] is not None and 0 <= row["y_prob"] <= 1:
            rows_by_model[row["model_id"]].append(row)
    assert len(actual) == sum(map(len, rows_by_model.values()))
    for rows in rows_by_model.values():
        valid = [
            (row["y_prob"], row["y_true"]) for row in rows if row["y_true"] in (0, 1)
        ]
        expected = [None] * len(rows)
        if valid:
            expected = np.interp(
                [row["y_prob"] for row in rows], *greatest_convex_minorant(*zip(*valid))
            ).tolist()
        assert [
            actual[row["prediction_id"]]["calibrated_prob"] for row in rows
        ] == approx(expected, abs=1e-12)


def test_recalibration_matches_reference_isotonic_fit_per_model(spark, odd):
    assert_recalibrated(spark, odd)


def test_sliced_isotonic_fit_matches_reference_including_edge_cases(
    spark, odd, sliced, tmp_path
):
    write_tables(tmp_path)
    assert_recalibrated(spark, str(tmp_path))
    assert_recalibrated(spark, odd)


@given(
    st.lists(st.tuples(st.integers(0, 3), st.integers(0, 3)).filter(any), max_size=12)
)
def test_pool_adjacent_violators_matches_min_max_formula(counts):
    def positive_rate(first, last):
        return Fraction(
            sum(pos for pos, _ in counts[first : last + 1]),
            sum(map(sum, counts[first : last + 1])),
        )

    pools = isotonic.pool_adjacent_violators(
        (k, k, pos, pos + neg) for k, (pos, neg) in enumerate(counts)
    )
    fitted = [
        Fraction(pos, n_rows)
        for low, high, pos, n_rows in pools
        for _ in range(low, high + 1)
    ]
    indices = range(len(counts))
    assert fitted == [
        max(min(positive_rate(i, j) for j in indices[k:]) for i in indices[: k + 1])
        for k in indices
    ]


def test_isotonic_fit_distributes_single_model_across_partitions(spark, monkeypatch):
    pooled_dfs, original_pooled = [], isotonic._pooled
    monkeypatch.setattr(
        isotonic,
        "_pooled",
        lambda *args: pooled_dfs.append(original_pooled(*args)) or pooled_dfs[-1],
    )
    scores_df = spark.range(60_000).selectExpr(
        "id / 6e4 AS y_prob", "int(pmod(hash(id), 60000) < id) AS y_true"
    )
    with settings(spark, LARGE_TABLE_CONF | {ROWS_PER_TASK_SETTING: 2000}):
        assert (
            sum(
                row["n_rows"] for row in collect_dicts(isotonic.fit_isotonic(scores_df))
            )
            == 60_000
        )
        assert (
            max_partition_fraction(pooled_dfs[0]) < 0.35 and pooled_dfs[0].count() < 600
        )


def test_saved_mapping_recalibrates_unlabelled_scores(spark, tmp_path):
    def make_predictions_df(*rows):
        names = "model_id", "y_prob", "y_true"
        return table(
            spark,
            "predictions",
            [dict(zip(names, row), prediction_id=n) for n, row in enumerate(rows)],
        )

    fit_tables = recalibrate(
        make_predictions_df((1, 0.2, 0), (1, 0.4, 1), (1, 0.5, 0), (1, 0.9, 1)),
        str(tmp_path / "fit"),
    )
    unlabelled_df = make_predictions_df(
        (1, 0.0), (1, 0.3), (1, 0.45), (1, 0.8), (1, 1.0), (2, 0.5), (1, NAN)
    )
    actual = collect_by_key(
        recalibrate(unlabelled_df, str(tmp_path / "use"), fit_tables["mapping"])[
            "calibrated"
        ],
        "prediction_id",
    )
    assert [actual[n]["calibrated_prob"] for n in sorted(actual)] == approx(
        [0, 0.25, 0.5, 0.875, 1, None]
    )


def test_paired_auc_tests_match_hand_computed_values(spark):
    rows = [(1, 1, 0.9, 0.5), (1, 1, 0.6, 0.2), (1, 0, 0.6, 0.5), (1, 0, 0.1, 0.3)]
    rows += [(2, y, p, p / 2) for _, y, p, _ in rows] + [
        (3, 1, 0.5, 0.1),
        (3, 0, 0.2, 0.3),
        (4, 1, 0.5, 0.5),
    ]
    result_df = paired_auc_tests(
        make_df(
            spark, "model int, y_true int, y_prob double, baseline_prob double", *rows
        ),
        "model",
    )
    actual = {
        model: list(row.values())[1:]
        for model, row in collect_by_key(result_df, "model").items()
    }
    assert actual[1] == approx([2, 2, 0.875, 0.375, 0.25, 2, 0.04550026389635842])
    assert actual[2] == [2, 2, 0.875, 0.875, 0, None, None]
    assert (actual[3], actual[4]) == (
        [1, 1, 1, 0, None, None, None],
        [1, 0, *5 * [None]],
    )
    assert not any(
        operator in executed_plan(result_df)
        for operator in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


def test_empty_predictions_return_empty_results(spark, tmp_path):
    table(spark, "predictions", []).write.parquet(str(tmp_path / "predictions.parquet"))
    for query in (evaluation.paired_auc_test, evaluation.risk_recalibrate):
        assert collect_dicts(query(spark, str(tmp_path))) == []


def reference_drift(incoming, cohort):
    current, baseline = (
        np.array([x for x in sample if not brute_force.is_missing(x)], float)
        for sample in (incoming, cohort)
    )
    missing_rates = [
        1 - len(observed) / len(sample) if sample else None
        for observed, sample in ((current, incoming), (baseline, cohort))
    ]
    if not len(current) or not len(baseline):
        return [len(current), len(baseline), *missing_rates, None, None]
    points = np.unique([*current, *baseline])[:, None]
    ks_statistic = abs(
        (current <= points).mean(axis=1) - (baseline <= points).mean(axis=1)
    ).max()
    baseline_std = baseline.std() if np.ptp(baseline) else 1
    return [
        len(current),
        len(baseline),
        *missing_rates,
        ks_statistic,
        (current.mean() - baseline.mean()) / baseline_std,
    ]


def test_weekly_drift_of_accepted_requests_matches_reference(spark, odd):
    actual = collect_by_key(
        evaluation.feature_drift_report(spark, odd), "week_start", "feature_name"
    )
    requests_by_week = defaultdict(list)
    for request in {
        row["request_id"]: row for row in stored(odd, "risk_requests")
    }.values():
        if brute_force.request_status(request) == "scored":
            day = request["submitted_at"].date()
            null_fields = {
                name: None for name, value in request.items() if value is None
            }
            requests_by_week[day - timedelta(day.weekday())].append(
                brute_force.request_to_record(request) | null_fields
            )
    cohort = stored(odd, "ehr_records")
    assert actual.keys() == {
        (week, name)
        for week in requests_by_week
        for name in CLINICAL_FEATURE_SPEC.features
    }
    for (week, name), row in actual.items():
        expected = reference_drift(
            [request[name] for request in requests_by_week[week]],
            [record[name] for record in cohort],
        )
        assert list(row.values())[2:] == approx(expected, abs=1e-9)


@pytest.mark.parametrize("cohort_size", [0, 300])
def test_drift_handles_ties_missing_values_and_constant_or_all_null_features(
    spark, sliced, cohort_size
):
    rng = random.Random(0)
    spec = FeatureSpec(("tied", "constant", "absent"))
    schema = "period int, tied double, constant double, absent double"

    def random_value():
        return rng.choice([None, NAN, 0.0, -0.0, *3 * [rng.randrange(-9, 9) / 2]])

    incoming = [
        (n % 3, random_value(), random_value(), random_value()) for n in range(200)
    ] + [(9, None, NAN, 1.0)]
    cohort = [(0, random_value(), 0.1, None) for _ in range(cohort_size)]
    actual = collect_dicts(
        feature_drift(
            make_df(spark, schema, *incoming),
            make_df(spark, schema, *cohort),
            "period",
            spec,
        )
    )
    assert len(actual) == 12
    for period, name, *metrics in (row.values() for row in actual):
        col_index = 1 + spec.features.index(name)
        expected = reference_drift(
            [row[col_index] for row in incoming if row[0] == period],
            [row[col_index] for row in cohort],
        )
        assert metrics == approx(expected, abs=1e-9)
