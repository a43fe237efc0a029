"""Tests for dataset splitting, imputation, scaling and sampling."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from riskloom.operators import features, sampling
from riskloom.queries import cohort, preparation
from riskloom.runtime import ROWS_PER_TASK_SETTING
from riskloom.sources.tables import read_table
from riskloom.spec import CLINICAL_FEATURE_SPEC, LABEL, FeatureSpec
from tests.brute_force import find_image_name
from tests.support import NAN, collect_dicts, make_df, collect_by_key, settings

MEASURES = list(CLINICAL_FEATURE_SPEC.measures)
FLAGS = list(CLINICAL_FEATURE_SPEC.flags)


def make_patients(spark, count):
    return spark.range(count).selectExpr(
        "id AS record_no", "id AS patient_id", f"int(id % 10 < 3) AS {LABEL}"
    )


@pytest.fixture(scope="module")
def records(spark, odd):
    """Return the cohort as a pandas DataFrame, with each record joined to its patient's split."""
    assignment = preparation.patient_split(spark, odd).toPandas()
    return (
        pd.read_parquet(f"{odd}/ehr_records.parquet")
        .merge(assignment)
        .set_index("record_no")
        .sort_index()
    )


@pytest.mark.parametrize(
    ("count", "sizes"),
    [
        (2000, (1400, 300, 300)),
        (3662, (2562, 550, 550)),
        (1, (0, 0, 1)),
        (0, (0, 0, 0)),
    ],
)
def test_split_sizes_are_exact_and_test_set_is_stratified(spark, count, sizes):
    rows = collect_dicts(sampling.group_split(make_patients(spark, count)))
    split_counts = Counter(row["split_name"] for row in rows)
    assert (split_counts["train"], split_counts["val"], split_counts["test"]) == sizes
    positives = Counter(row["split_name"] for row in rows if row["first_label"])
    assert abs(positives["test"] * count - sizes[2] * positives.total()) <= count / 2


def test_split_is_random_and_reproducible(spark):
    rows = sorted(sampling.group_split(make_patients(spark, 4000)).collect())
    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        assert rows == sorted(
            sampling.group_split(make_patients(spark, 4000).repartition(7)).collect()
        )
    assert rows != sorted(
        sampling.group_split(make_patients(spark, 4000), seed=1).collect()
    )
    for split in ("val", "test"):
        assert np.mean(
            [row["patient_id"] for row in rows if row["split_name"] == split]
        ) == approx(2000, abs=200)


def test_multi_pass_bucket_refinement_matches_single_pass_split(spark):
    single_pass = sampling.group_split(make_patients(spark, 30_000))
    with settings(spark, {ROWS_PER_TASK_SETTING: 2}):
        assert (
            sampling.group_split(make_patients(spark, 30_000))
            .exceptAll(single_pass)
            .isEmpty()
        )


def test_custom_split_fractions_with_stratified_validation_set(spark):
    patients = make_patients(spark, 1000)
    assignment = sampling.group_split(patients, test=0.1, val=0.2, stratify_val=True)
    counts = Counter(
        (row["split_name"], row["first_label"]) for row in collect_dicts(assignment)
    )
    assert [counts[split, label] for split in ("test", "val") for label in (0, 1)] == [
        70,
        30,
        140,
        60,
    ]
    assert (
        sampling.select_split(patients.union(patients), assignment, "val").count()
        == 400
    )


def test_split_summary_matches_assignment(spark, odd, records):
    actual = collect_by_key(preparation.split_summary(spark, odd), "split_name")
    for split, rows in records.groupby("split_name"):
        n_missing = rows[MEASURES + FLAGS].isna().sum().sum()
        expected = [
            split,
            rows["patient_id"].nunique(),
            len(rows),
            rows[LABEL].sum(),
            rows[LABEL].mean(),
            n_missing,
        ]
        assert list(actual[split].values()) == approx(expected)


def test_held_out_records_match_test_split(spark, odd, records):
    actual = collect_by_key(preparation.held_out_records(spark, odd), "record_no")
    assert set(actual) == set(records.index[records["split_name"] == "test"])


def test_split_local_imputation_uses_per_split_medians(spark, odd, records):
    medians = records.groupby("split_name")[MEASURES].median()
    actual = collect_by_key(
        preparation.split_local_impute(spark, odd), "record_no", "feature"
    )
    split_df = sampling.with_split(
        read_table(spark, odd, "ehr_records"), preparation.patient_split(spark, odd)
    )
    imputed = collect_by_key(features.impute_within_splits(split_df), "record_no")
    assert len(actual) == records[MEASURES].isna().sum().sum()
    for (record_no, name), row in actual.items():
        assert (
            math.isnan(records.at[record_no, name])
            and row["split_name"] == records.at[record_no, "split_name"]
        )
        assert (
            row["filled_value"]
            == approx(medians.at[row["split_name"], name])
            == imputed[record_no][name]
        )
        assert row["train_median"] == approx(medians.at["train", name])


def test_prepared_samples_use_training_statistics_only(spark, odd, records):
    is_train = records["split_name"] == "train"
    imputed = records[MEASURES].fillna(records.loc[is_train, MEASURES].median())
    scaled = (imputed - imputed[is_train].mean()) / imputed[is_train].std(ddof=0)
    positives = records.loc[is_train, LABEL].sum()
    weights = np.where(records[LABEL] == 1, (is_train.sum() - positives) / positives, 1)

    actual = (
        preparation.training_data_prepare(spark, odd)
        .toPandas()
        .set_index("record_no")
        .sort_index()
    )
    assert actual["split_name"].equals(records["split_name"])
    assert np.stack(actual["features"]) == approx(
        np.hstack([scaled, records[FLAGS].fillna(0)]), abs=1e-5
    )
    assert actual["sample_weight"].to_numpy() == approx(
        np.where(is_train, weights, NAN), nan_ok=True
    )
    assert list(actual["image_file"]) == [
        find_image_name(odd, patient) for patient in records["patient_id"]
    ]


def test_donors_do_not_leak_across_splits(spark, odd):
    actual = collect_by_key(preparation.donor_grouped_split(spark, odd), "patient_id")
    merged = collect_by_key(cohort.graded_cohort_merge(spark, odd), "patient_id")
    assert set(actual) == set(merged)
    assert all(
        row["donor_record_no"] == merged[key]["donor_record_no"]
        for key, row in actual.items()
    )
    donor_splits = {
        (row["donor_record_no"], row["split_name"]) for row in actual.values()
    }
    assert len(donor_splits) == len(dict(donor_splits))
    assert sum(split == "test" for _, split in donor_splits) == math.ceil(
        15 * len(donor_splits) / 100
    )


def test_scaler_matches_hand_computed_values(spark):
    spec = FeatureSpec(("x", "constant"), ("flag",))
    values = [(1, 0.1, 1), (2, 0.1, NAN), (4, None, None), (10, 0.1, 0), (NAN, 0.1, 9)]
    df = make_df(spark, "x double, constant double, flag double", *values)
    scaler = features.Scaler.from_statistics(features.fit_statistics(df, spec), spec)
    assert (scaler.medians, scaler.means, scaler.scales) == (
        [3, 0.1],
        [4, 0.1],
        [approx(math.sqrt(10)), 1],
    )
    vectors = np.array(
        [vector for (vector,) in df.select(scaler.feature_vector()).collect()]
    )
    assert vectors.T == approx(
        np.array(
            [np.array([-3, -2, 0, 6, -1]) / math.sqrt(10), 5 * [0], [1, 0, 0, 0, 9]]
        )
    )


@pytest.mark.parametrize("rank_error", [0, 0.01])
def test_all_missing_measure_raises_error_with_column_name(spark, rank_error):
    df = make_df(spark, "x double, hollow double", (1, None), (2, NAN))
    with pytest.raises(ValueError, match="hollow"):
        features.fit_statistics(df, FeatureSpec(("x", "hollow")), rank_error)


def test_approximate_medians_are_within_rank_error(spark, odd, records):
    actual = collect_by_key(preparation.approx_scaler_fit(spark, odd), "feature")
    assert set(actual) == set(MEASURES)
    for name, row in actual.items():
        values = records[name]
        median = row["median_value"]
        assert (
            max((values < median).sum(), (values > median).sum())
            <= 0.501 * values.count() + 1
        )
        imputed = values.fillna(median)
        expected = [
            name,
            values.count(),
            values.isna().sum(),
            median,
            imputed.mean(),
            imputed.std(ddof=0),
        ]
        assert list(row.values()) == approx(expected)


def test_resampling_balances_classes_and_is_uniform_within_each_class(spark):
    draws = sampling.balanced_resample(make_patients(spark, 100), epochs=300).toPandas()
    assert len(draws.drop_duplicates(["epoch_no", "draw_no"])) == len(draws) == 30_000
    assert draws["batch_no"].fillna(-1).tolist() == [
        draw_no // 32 if draw_no < 96 else -1 for draw_no in draws["draw_no"]
    ]
    assert (draws[LABEL] == (draws["record_no"] % 10 < 3)).all()
    counts = draws["record_no"].value_counts()
    for record_no in range(100):
        expected = 15_000 / (30 if record_no % 10 < 3 else 70)
        assert counts[record_no] == approx(expected, abs=5 * math.sqrt(expected))


def test_resampling_is_reproducible_and_handles_single_class_and_empty_input(
    spark, tiny
):
    repartitioned_draws = sampling.balanced_resample(
        read_table(spark, tiny, "ehr_records").repartition(5)
    )
    assert sorted(preparation.balanced_resample(spark, tiny).collect()) == sorted(
        repartitioned_draws.collect()
    )
    assert {
        row["record_no"]
        for row in collect_dicts(sampling.balanced_resample(make_patients(spark, 3)))
    } == {0, 1, 2}
    assert sampling.balanced_resample(make_patients(spark, 0)).count() == 0


def test_drop_last_discards_incomplete_batch(spark):
    assert (
        sampling.assign_batches(make_patients(spark, 70), drop_last=True).count() == 64
    )
