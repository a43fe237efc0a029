"""Skew-resistant running totals and row numbers.

A window sorts each group in a single task. Here a large group is range-partitioned into *slices* on its sort key.
The window runs within each slice, and the contribution of the other slices comes from a second window
over one summary row per slice. Slice boundaries are literals in the plan, so task retries are deterministic.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    desc,
    from_json,
    get,
    greatest,
    lead,
    lit,
    min_by,
    row_number,
    struct,
    when,
    xxhash64,
)

from riskloom.operators.skew import group_hash, large_groups, max_skew_splits
from riskloom.runtime import get_rows_per_task

_SAMPLES_PER_SLICE = 50


@dataclass(frozen=True)
class SlicePlan:
    """Hashes of the groups that are too large for one task, and the sort key boundaries that split them."""

    by: tuple[str, ...] = ()
    large_groups: tuple[int, ...] = ()
    cuts: tuple[float, ...] = ()


def plan_slices(df: DataFrame, group_cols: Sequence[str], sort_col: str) -> SlicePlan:
    """Find the skewed groups in ``df`` and split them at sampled quantiles of the numeric ``sort_col``.

    The plan can be reused for any table derived from ``df`` with fewer rows per group, so build it
    from the cheapest table to scan. It affects only partitioning, never results.
    """
    rows_per_task = get_rows_per_task(df.sparkSession)
    skewed_groups = large_groups(df, group_cols, rows_per_task)
    if not skewed_groups:
        return SlicePlan()
    keys_df = df.where(group_hash(group_cols).isin(*skewed_groups)).select(sort_col)
    num_rows = sum(skewed_groups.values())
    return SlicePlan(
        tuple(group_cols),
        tuple(skewed_groups),
        _sample_slice_boundaries(
            keys_df, num_rows, math.ceil(2 * num_rows / rows_per_task)
        ),
    )


def with_slices(df: DataFrame, sort_col: str, slices: SlicePlan) -> DataFrame:
    """Add ``_slice``, an index that increases with ``sort_col`` in skewed groups and is null elsewhere."""
    if not slices.cuts:
        return df.withColumn("_slice", lit(None).cast("int"))
    is_skewed = group_hash(slices.by).isin(*slices.large_groups)
    return _assign_slice(df, sort_col, slices.cuts).withColumn(
        "_slice", when(is_skewed, F.col("_slice"))
    )


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function that can be evaluated per slice and then merged.

    ``inside`` evaluates the function over the rows of one window. ``summary`` aggregates a slice to one value,
    given a column that orders its rows. ``inherited`` combines those summaries over a window of slices, and
    ``merge`` combines a row's within-slice value with the cross-slice value, which may be null.
    """

    inside: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    inherited: Callable[[Column, WindowSpec], Column]
    merge: Callable[[Column, Column], Column]


_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


def _make_window_aggregate(
    agg_fn: Callable,
    merge_fn: Callable,
    col: Column | str,
    row_frame: tuple,
    slices: tuple,
) -> SlicedWindowFunction:
    return SlicedWindowFunction(
        inside=lambda window: agg_fn(col).over(window.rowsBetween(*row_frame)),
        summary=lambda sort_key: agg_fn(col),
        inherited=lambda summary, window: agg_fn(summary).over(
            window.rowsBetween(*slices)
        ),
        merge=merge_fn,
    )


def _null_safe_add(inside: Column, inherited: Column) -> Column:
    return coalesce(inside + inherited, inside, inherited)


def running_sum(col: Column | str) -> SlicedWindowFunction:
    """Compute the cumulative sum up to and including the current row."""
    return _make_window_aggregate(
        F.sum, _null_safe_add, col, _CUMULATIVE_FRAME, _PRECEDING_FRAME
    )


def group_sum(col: Column | str) -> SlicedWindowFunction:
    """Compute the sum over the current row's entire group."""
    return _make_window_aggregate(
        F.sum,
        lambda inside, inherited: coalesce(inherited, inside),
        col,
        _UNBOUNDED_FRAME,
        _UNBOUNDED_FRAME,
    )


def running_max(col: Column | str) -> SlicedWindowFunction:
    """Compute the cumulative maximum up to and including the current row."""
    return _make_window_aggregate(
        F.max, greatest, col, _CUMULATIVE_FRAME, _PRECEDING_FRAME
    )


def prior_max(col: Column | str) -> SlicedWindowFunction:
    """Compute the maximum over the preceding rows, or null if there are none."""
    return _make_window_aggregate(
        F.max, greatest, col, _PRECEDING_FRAME, _PRECEDING_FRAME
    )


def lead_value(col: Column | str) -> SlicedWindowFunction:
    """Get ``col`` from the next row, or null in a group's last row. ``col`` must not contain nulls."""
    return SlicedWindowFunction(
        inside=lambda window: lead(col).over(window),
        summary=lambda sort_key: min_by(col, sort_key),
        inherited=lambda summary, window: lead(summary).over(window),
        merge=coalesce,
    )


def with_window_columns(
    df: DataFrame,
    group_cols: Sequence[str],
    sort_col: str,
    window_fns: Mapping[str, SlicedWindowFunction],
    descending: bool = False,
    slices: SlicePlan | None = None,
) -> DataFrame:
    """Add a column per entry in ``window_fns``. ``sort_col`` must be numeric and unique within each group."""
    slices = slices or plan_slices(df, group_cols, sort_col)
    sort_order, sort_key = (
        (desc, -F.col(sort_col)) if descending else (asc, F.col(sort_col))
    )
    if not slices.cuts:
        window = Window.partitionBy(*group_cols).orderBy(sort_order(sort_col))
        return df.withColumns(
            {name: fn.inside(window) for name, fn in window_fns.items()}
        )

    is_skewed = group_hash(slices.by).isin(*slices.large_groups)
    slice_key = struct(*group_cols, "_slice")
    sliced_df = with_slices(df, sort_col, slices)
    cross_slice_window = Window.partitionBy(*group_cols).orderBy(sort_order("_slice"))
    cross_slice_df = (
        sliced_df.where(is_skewed)
        .groupBy(*group_cols, "_slice")
        .agg(*(fn.summary(sort_key).alias(name) for name, fn in window_fns.items()))
        .select(
            slice_key.alias("_heir"),
            *(
                fn.inherited(F.col(name), cross_slice_window).alias(f"_{name}")
                for name, fn in window_fns.items()
            ),
        )
    )
    # The hash is the only equi-join key, so the join and the window share one shuffle. The range predicate
    # guards against hash collisions and treats null fields as equal.
    join_condition = (F.col("_part") == xxhash64("_heir")) & slice_key.between(
        F.col("_heir"), F.col("_heir")
    )
    slice_window = Window.partitionBy("_part", *group_cols, "_slice").orderBy(
        sort_order(sort_col)
    )
    merged_cols = (
        fn.merge(fn.inside(slice_window), F.col(f"_{name}")).alias(name)
        for name, fn in window_fns.items()
    )
    joined_df = sliced_df.withColumn("_part", xxhash64(slice_key)).join(
        cross_slice_df, join_condition, "left"
    )
    return joined_df.select(*df.columns, *merged_cols)


@dataclass(frozen=True)
class NumberedRows:
    """A DataFrame with row numbers, and the range of row numbers assigned to each stratum."""

    rows: DataFrame
    strata: Mapping[int, range]

    @property
    def size(self) -> int:
        return sum(map(len, self.strata.values()))


def number_rows(
    df: DataFrame,
    order_by: Sequence[str],
    output_col: str,
    stratum: Column | None = None,
) -> NumberedRows:
    """Add consecutive zero-based row numbers, ordered by stratum first, as the bigint column ``output_col``.

    The first ``order_by`` column must be numeric, non-null and rarely tied; the others are tie-breakers.
    ``stratum`` is a low-cardinality integer, such as a label. Only slice sizes are collected to the driver.
    """
    spark, num_rows = df.sparkSession, df.count()
    target_slices = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(num_rows / get_rows_per_task(spark)),
    )
    boundaries = _sample_slice_boundaries(
        df.select(order_by[0]), num_rows, target_slices
    ) or (0.0,)
    slices_per_stratum = len(boundaries) + 1
    partition_expr = F.col("_slice") + (
        0 if stratum is None else stratum.cast("int") * slices_per_stratum
    )
    sliced_df = _assign_slice(df, order_by[0], boundaries).withColumn(
        "_part", partition_expr
    )

    offsets, strata, next_offset = {}, {}, 0
    for partition_id, count in sorted(sliced_df.groupBy("_part").count().collect()):
        offsets[partition_id] = next_offset
        stratum_start = strata.get(
            partition_id // slices_per_stratum, range(next_offset, next_offset)
        ).start
        next_offset += count
        strata[partition_id // slices_per_stratum] = range(stratum_start, next_offset)

    # Pass the offsets as one JSON literal, which takes a single JVM call regardless of the number of slices.
    partition_ids = range(min(offsets, default=0), max(offsets, default=0) + 1)
    offset_array = from_json(
        lit(json.dumps([offsets.get(partition_id) for partition_id in partition_ids])),
        "array<bigint>",
    )
    local_index = row_number().over(Window.partitionBy("_part").orderBy(*order_by)) - 1
    global_index = get(offset_array, F.col("_part") - partition_ids.start) + local_index
    return NumberedRows(
        sliced_df.select(*df.columns, global_index.alias(output_col)), strata
    )


def _sample_slice_boundaries(
    keys_df: DataFrame, num_rows: int, num_slices: int
) -> tuple[float, ...]:
    """Return sampled boundaries that split the single-column ``keys_df`` into slices of roughly equal size."""
    num_slices = min(num_slices, max_skew_splits(keys_df.sparkSession))
    fraction = min(1.0, _SAMPLES_PER_SLICE * num_slices / max(num_rows, 1))
    sample = (
        keys_df.sample(fraction, seed=0)
        .toArrow()
        .column(0)
        .to_numpy()
        .astype(np.float64)
    )
    sample = np.sort(sample[np.isfinite(sample)]) + 0.0
    step = max(1, len(sample) // num_slices)
    return tuple(np.unique(sample[step::step]).tolist())


def _assign_slice(
    df: DataFrame, sort_col: str, boundaries: Sequence[float]
) -> DataFrame:
    # Adding zero normalizes -0.0 to 0.0: Bucketizer distinguishes the two, but SQL does not.
    keyed_df = df.withColumn("_key", F.col(sort_col).cast("double") + 0.0)
    bucketizer = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf], inputCol="_key", outputCol="_bucket"
    )
    return bucketizer.transform(keyed_df).select(
        *df.columns, F.col("_bucket").cast("int").alias("_slice")
    )
