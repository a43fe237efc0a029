"""Tests that range-sliced windows, row numbering and medians match the results of a single sort."""

import random
import statistics
from itertools import accumulate as running

import pytest
from pyspark.sql.functions import col

from riskloom.operators import ordering
from riskloom.operators.medians import count_values, with_prior_median, group_medians
from tests.support import collect_dicts, make_df, collect_by_key

SCHEMA = "name string, key bigint, value double"


@pytest.fixture(params=["whole", "sliced"])
def either_plan(request):
    if request.param == "sliced":
        request.getfixturevalue("sliced")


def make_skewed_rows(value_fn):
    """Build skewed rows with one hot group, a sizeable null-named group and many small groups."""
    rng = random.Random(1)
    names = 240 * ["hot"] + 60 * [None] + [f"cold {i // 2}" for i in range(41)]
    keys = rng.sample(range(-5000, 5000), len(names))
    return [(name, key, value_fn(rng, key)) for name, key in zip(names, keys)]


@pytest.mark.parametrize("descending", [False, True])
def test_window_columns_match_sequential_computation(spark, either_plan, descending):
    rows = make_skewed_rows(lambda rng, _: float(rng.randint(-9, 9)))
    columns = {
        "sum": ordering.running_sum("value"),
        "total": ordering.group_sum("value"),
        "max": ordering.running_max("value"),
        "before": ordering.prior_max("value"),
        "next": ordering.lead_value("value"),
    }
    actual = collect_by_key(
        ordering.with_window_columns(
            make_df(spark, SCHEMA, *rows), ["name"], "key", columns, descending
        ),
        "key",
    )

    for name in {row[0] for row in rows}:
        keys, values = zip(
            *sorted(
                ((key, value) for group, key, value in rows if group == name),
                reverse=descending,
            )
        )
        running_maxima = list(running(values, max))
        expected = zip(
            running(values),
            len(keys) * [sum(values)],
            running_maxima,
            [None, *running_maxima],
            [*values[1:], None],
        )
        assert [
            tuple(actual[key][column] for column in columns) for key in keys
        ] == list(expected)


def test_only_large_groups_are_split_into_balanced_slices(spark, sliced):
    skewed_df = spark.range(9000).selectExpr(
        "if(id % 3 = 0, -1, id % 500) AS name", "0.5 + id * 1e-12 AS key"
    )
    slices = ordering.plan_slices(skewed_df, ["name"], "key")
    assert len(slices.large_groups) == 1
    boundaries = [0.5, *slices.cuts, 0.5 + 9000e-12]
    assert (
        max(high - low for low, high in zip(boundaries, boundaries[1:])) < 9000e-12 / 10
    )


def test_row_numbers_are_contiguous_and_ordered_by_stratum(spark):
    keys = random.Random(2).sample(range(10**6), 300) + [
        2**62 + offset for offset in range(50)
    ]
    df = make_df(spark, "key bigint", *((key,) for key in keys)).repartition(5)
    numbering = ordering.number_rows(df, ["key"], "place", col("key") % 2 * 3 - 1)
    n_even = sum(key % 2 == 0 for key in keys)
    assert numbering.strata == {-1: range(n_even), 2: range(n_even, len(keys))}
    sorted_keys = sorted(keys, key=lambda key: (key % 2, key))
    assert {row["place"]: row["key"] for row in collect_dicts(numbering.rows)} == dict(
        enumerate(sorted_keys)
    )


@pytest.mark.parametrize("size", [0, 1])
def test_number_rows_handles_empty_and_single_row_input(spark, size):
    numbering = ordering.number_rows(spark.range(size), ["id"], "place")
    assert (
        numbering.size,
        [row["place"] for row in collect_dicts(numbering.rows)],
    ) == (size, list(range(size)))


def test_group_medians_are_exact(spark, either_plan):
    rows = make_skewed_rows(
        lambda rng, _: rng.choice([None, 3.0, rng.uniform(0, 9), rng.uniform(0, 9)])
    )
    non_null = [(name, value) for name, _, value in rows if value is not None]
    expected = {
        name: statistics.median(value for group, value in non_null if group == name)
        for name, _ in non_null
    }
    counts = count_values(make_df(spark, SCHEMA, *rows), ["name"], "value")
    assert dict(group_medians(counts, ["name"], "value").collect()) == expected


@pytest.mark.parametrize(
    "values",
    [
        lambda rng, key: rng.choice([None, rng.random(), rng.random(), rng.random()]),
        lambda rng, key: float(rng.randint(0, 3)),
        lambda rng, key: float(key),
    ],
    ids=["gaps", "ties", "rising"],
)
def test_prior_medians_are_exact(spark, either_plan, values):
    rows = make_skewed_rows(values)
    actual = collect_by_key(
        with_prior_median(
            make_df(spark, SCHEMA, *rows), ["name"], "key", "value", "median"
        ),
        "key",
    )
    assert len(actual) == len(rows)
    for name, key, value in rows:
        prior_values = [
            v for group, k, v in rows if group == name and k < key and v is not None
        ]
        median = statistics.median(prior_values) if prior_values else None
        assert actual[key] == {
            "name": name,
            "key": key,
            "value": value,
            "median": median,
        }
