"""Exact medians for groups of any size. Spark's built-in ``median`` holds a group's distinct values in one task."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pandas.api.indexers import BaseIndexer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lead,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from riskloom.arrow import map_groups
from riskloom.operators.ordering import with_window_columns, group_sum, running_sum
from riskloom.operators.skew import max_skew_splits
from riskloom.runtime import materialize, get_parallelism, get_rows_per_task

_MAX_SALTS = 64
_NOT_TRIMMED_PREDICATE = "reached > cancelled AND reached - count < size - cancelled"


def count_values(df: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Return the ``count`` of each distinct value per group, materialized for reuse in later passes."""
    return materialize(df.groupBy(*by, value_col).count())


def group_medians(counts_df: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Compute each group's non-null ``median`` from ``count_values``, averaging the middle two values for even counts."""
    non_null_df = counts_df.where(col(value_col).isNotNull())
    ranked_df = with_window_columns(
        non_null_df,
        by,
        value_col,
        {"_reached": running_sum("count"), "_size": group_sum("count")},
    )
    middle_df = ranked_df.where(
        "2 * (_reached - count) <= _size AND _size <= 2 * _reached"
    )
    return middle_df.groupBy(*by).agg(
        (F.min(value_col) / 2 + F.max(value_col) / 2).alias("median")
    )


def with_prior_median(
    df: DataFrame, by: Sequence[str], order_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the median of non-null ``value_col`` over the group's rows with a lower ``order_col``.

    Each task computes a running median over a block of rows, which avoids a self-join. A group too large
    for one block is split into several, each seeded with the few earlier values that can still become
    the median (see ``_get_median_candidates``).
    """
    spark = df.sparkSession
    total_rows, max_group_rows = (
        df.groupBy(*by).count().agg(F.sum("count"), F.max("count")).fillna(0).first()
    )
    block_rows = max(get_rows_per_task(spark), 4 * math.isqrt(max_group_rows))
    if max_group_rows <= block_rows:
        blocks_df = df.withColumn("_block", lit(0))
    else:
        blocks_df = _build_seeded_blocks(df, by, order_col, value_col, block_rows)
    block_keys = [*by, "_block"]
    input_cols = df.columns

    def compute_running_medians(table: pa.Table) -> pa.Table:
        table = table.sort_by(
            [(column, "ascending") for column in (*block_keys, order_col)],
            null_placement="at_start",
        )
        row_indices = pa.array(np.arange(len(table)))
        block_table = (
            table.select(block_keys)
            .append_column("_place", row_indices)
            .group_by(block_keys)
            .aggregate([("_place", "min")])
        )
        block_starts = np.sort(block_table["_place_min"])
        window = _PriorRowsIndexer(
            np.repeat(block_starts, np.diff(block_starts, append=len(table)))
        )
        medians = table[value_col].to_pandas().rolling(window, min_periods=1).median()
        return (
            table.select(input_cols)
            .append_column(output_col, pa.array(medians))
            .filter(table[order_col].is_valid())
        )

    # Most blocks are tiny, so hash them into buckets to process many per UDF call.
    bucket = pmod(
        xxhash64(*block_keys),
        lit(max(max_skew_splits(spark), total_rows // block_rows)),
    )
    return map_groups(
        blocks_df,
        [bucket],
        compute_running_medians,
        StructType([*df.schema]).add(output_col, "double"),
    )


def _build_seeded_blocks(
    df: DataFrame, by: Sequence[str], order_col: str, value_col: str, block_rows: int
) -> DataFrame:
    """Assign each row a ``_block`` and append each block's seed values as rows with a null ``order_col``."""
    numbered_df = with_window_columns(
        df, by, order_col, {"_place": running_sum(lit(1)), "_size": group_sum(lit(1))}
    )
    block_cols = {
        "_block": expr(f"(_place - 1) div {block_rows}"),
        "_last": expr(f"(_size - 1) div {block_rows}"),
    }
    numbered_df = materialize(numbered_df.withColumns(block_cols))
    values_df = numbered_df.select(
        struct(*by).alias("group"), "_block", "_last", col(value_col).alias("value")
    )
    candidates_df = _get_median_candidates(
        values_df.where("_block < _last AND value IS NOT NULL"), block_rows
    )
    seeds_df = candidates_df.select("group.*", "_block", col("value").alias(value_col))
    return numbered_df.select(*df.columns, "_block").unionByName(
        seeds_df, allowMissingColumns=True
    )


class _PriorRowsIndexer(BaseIndexer):
    """Window indexer that spans from each row's start offset in ``index_array`` through the preceding row."""

    def get_window_bounds(
        self, num_values=0, min_periods=None, center=None, closed=None, step=None
    ):
        return self.index_array, np.arange(num_values)


def _get_median_candidates(values_df: DataFrame, block_rows: int) -> DataFrame:
    """For each block, return roughly the middle ``block_rows + 2`` values of all preceding blocks.

    A block shifts the median by fewer positions than its row count, so equal numbers of low and high values
    can be trimmed without changing the result. Sorted values are split into bands of about ``block_rows``.
    Counts per block and band identify the bands containing the middle values, and only those are fetched.
    """
    counts_df = _count_values_by_band(values_df, block_rows)

    # Most blocks need the same few bands, so salt the join to avoid skew.
    n_salts = min(_MAX_SALTS, get_parallelism(values_df.sparkSession))
    median_bands_df = _find_median_bands(counts_df, block_rows).withColumn(
        "salt", explode(lit(list(range(n_salts))))
    )
    target_window = Window.partitionBy("group", "target")
    band_values_df = (
        median_bands_df.join(
            counts_df.withColumn("salt", pmod(F.hash("value"), lit(n_salts))),
            ["group", "band", "salt"],
        )
        .where("_block < target")
        .groupBy("group", "target", "size", "cancelled", "value")
        .agg(F.sum("count").alias("count"), F.min("below").alias("below"))
        .withColumn(
            "reached",
            F.min("below").over(target_window)
            + F.sum("count").over(target_window.orderBy("value")),
        )
    )
    repeat_count_sql = (
        "int(least(reached, size - cancelled) - greatest(reached - count, cancelled))"
    )
    return band_values_df.where(_NOT_TRIMMED_PREDICATE).selectExpr(
        "group",
        "target AS _block",
        f"explode(array_repeat(value, {repeat_count_sql})) AS value",
    )


def _count_values_by_band(values_df: DataFrame, band_rows: int) -> DataFrame:
    """Return the ``count`` of each value per block, with the value's ``band`` in the group's sort order."""
    counts_df = count_values(values_df, ["group", "_block", "_last"], "value")
    totals_df = counts_df.groupBy("group", "value").agg(F.sum("count").alias("total"))
    ranked_df = with_window_columns(
        totals_df, ["group"], "value", {"reached": running_sum("total")}
    )
    bands_df = ranked_df.selectExpr(
        "group", "value", f"(reached - total) div {band_rows} AS band"
    )
    return materialize(counts_df.join(bands_df, ["group", "value"]))


def _find_median_bands(counts_df: DataFrame, block_rows: int) -> DataFrame:
    """For each ``target`` block, find the bands that contain the middle of the ``size`` preceding values.

    ``cancelled`` is the number of values trimmed from each end, and ``below`` is the number in lower bands.
    """
    band_window = Window.partitionBy("group", "band").orderBy("_block")
    last_target = coalesce(lead("_block").over(band_window), "_last")
    target_window = Window.partitionBy("group", "target")
    return (
        counts_df.groupBy("group", "band", "_block", "_last")
        .agg(F.sum("count").alias("count"))
        .withColumns({"count": F.sum("count").over(band_window), "until": last_target})
        .selectExpr(
            "group", "band", "count", "explode(sequence(_block + 1, until)) AS target"
        )
        .withColumn("reached", F.sum("count").over(target_window.orderBy("band")))
        .withColumn("size", F.sum("count").over(target_window))
        .withColumn("cancelled", expr(f"greatest(size - {block_rows} - 2, 0) div 2"))
        .where(_NOT_TRIMMED_PREDICATE)
        .selectExpr(
            "group", "band", "target", "size", "cancelled", "reached - count AS below"
        )
    )
