"""Probability calibration using exact isotonic regression.

The pool adjacent violators algorithm (PAVA) gives the same fit regardless of merge order. A large group is therefore
range-partitioned by score into slices, each slice is pooled independently, and the few remaining pools are merged
with those of adjacent slices in a tree reduction. A run of ``n`` rows yields at most about ``n ** (2 / 3)`` pools.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    get,
    greatest,
    lit,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from riskloom.arrow import map_batches
from riskloom.operators.ordering import (
    with_window_columns,
    lead_value,
    plan_slices,
    running_max,
    running_sum,
    with_slices,
)
from riskloom.operators.skew import lookup_join

_SLICES_PER_MERGE = 16
_POOLS_PER_BATCH = 10_000

IsotonicBlock = tuple[float, float, int, int]


def fit_isotonic(scores_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Fit, per group, the non-decreasing function of ``y_prob`` that minimises squared error against ``y_true``.

    ``scores_df`` must contain only valid rows. The resulting mapping has one row per score interval, from ``low`` to
    ``high``, with a constant ``fitted`` value equal to ``n_positive / n_rows``.
    """
    slices = plan_slices(scores_df, by, "y_prob")
    counts_df = scores_df.groupBy(*by, "y_prob").agg(
        F.sum("y_true").alias("n_positive"), count("*").alias("n_rows")
    )
    pools_df = with_slices(counts_df, "y_prob", slices).selectExpr(
        *by,
        "bigint(coalesce(_slice, 0)) AS _slice",
        "y_prob AS low",
        "y_prob AS high",
        "n_positive",
        "n_rows",
    )
    pools_df = _pooled(pools_df, [*by, "_slice"])
    last_slice = len(slices.cuts)
    while last_slice:
        pools_df = _pooled(
            pools_df.withColumn("_slice", expr(f"_slice div {_SLICES_PER_MERGE}")),
            [*by, "_slice"],
        )
        last_slice //= _SLICES_PER_MERGE
    return pools_df.drop("_slice").withColumn(
        "fitted", col("n_positive") / col("n_rows")
    )


def with_calibrated_prob(
    scores: DataFrame, mapping: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``calibrated_prob`` by applying a stored ``mapping`` to ``y_prob``.

    Values are linearly interpolated between fitted scores, clipped to the nearest endpoint outside their range, and
    null for groups missing from the mapping. Distinct scores are matched to intervals in one sorted pass to avoid a
    range join.
    """
    interval = struct("low", "high", "fitted")
    intervals_df = with_window_columns(
        mapping, by, "low", {"next": lead_value(interval), "place": running_sum(lit(1))}
    )
    lower_bound = when(col("place") > 1, col("low")).otherwise(float("-inf"))
    bounds_df = intervals_df.select(
        *by,
        lower_bound.alias("y_prob"),
        struct(interval.alias("own"), "next").alias("_run"),
    )
    combined_df = scores.select(*by, "y_prob").unionByName(
        bounds_df, allowMissingColumns=True
    )
    points_df = combined_df.groupBy(*by, "y_prob").agg(
        collect_list("_run").alias("_runs")
    )
    forward_fill = {"_run": running_max(get("_runs", 0))}
    matched_df = with_window_columns(
        points_df, by, "y_prob", forward_fill, slices=plan_slices(scores, by, "y_prob")
    )

    current_interval = col("_run.own")
    next_interval = col("_run.next")
    weight = greatest(col("y_prob") - current_interval.high, lit(0.0)) / (
        next_interval.low - current_interval.high
    )
    calibrated_prob = current_interval.fitted + coalesce(
        weight * (next_interval.fitted - current_interval.fitted), lit(0.0)
    )
    calibrated_df = matched_df.select(
        *by, "y_prob", calibrated_prob.alias("calibrated_prob")
    )
    return lookup_join(scores, calibrated_df, [*by, "y_prob"], "left").select(
        *scores.columns, "calibrated_prob"
    )


def pool_adjacent_violators(pools: Iterable[IsotonicBlock]) -> list[IsotonicBlock]:
    """Merge adjacent ``(low, high, n_positive, n_rows)`` pools until the positive rate is strictly increasing."""
    stack = []
    for low, high, n_positive, n_rows in pools:
        while stack and stack[-1][2] * n_rows >= n_positive * stack[-1][3]:
            low, _, prev_n_positive, prev_n_rows = stack.pop()
            n_positive = n_positive + prev_n_positive
            n_rows = n_rows + prev_n_rows
        stack.append((low, high, n_positive, n_rows))
    return stack


def _pooled(pools: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run PAVA within each key. Tasks stream the sorted rows and keep only the merged pools in memory."""
    arrow_schema = to_arrow_schema(pools.schema)
    n_keys = len(keys)

    def pool_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        groups = groupby(rows, lambda row: row[:n_keys])
        pooled_rows = (
            key + merged
            for key, group_rows in groups
            for merged in pool_adjacent_violators(row[n_keys:] for row in group_rows)
        )
        while chunk := list(islice(pooled_rows, _POOLS_PER_BATCH)):
            yield pa.record_batch(list(zip(*chunk)), arrow_schema)

    return map_batches(
        pools.repartition(*keys).sortWithinPartitions(*keys, "low"),
        pool_partition,
        pools.schema,
    )
