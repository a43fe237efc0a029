"""Skew handling: hot key detection, salted joins and key-based pre-filtering."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    desc,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)

from riskloom.runtime import materialize, get_parallelism, get_rows_per_task

_SAMPLES_AT_SKEW_THRESHOLD = 1000
_SPLITS_PER_TASK = 4
_BROADCAST_KEYS = 500_000
_MAX_BLOOM_WORDS = 1 << 22
_KEYS_PER_BLOOM_WORD = 4


def max_skew_splits(spark: SparkSession) -> int:
    """Return the maximum useful number of splits, in total across all of a table's skewed groups."""
    return _SPLITS_PER_TASK * get_parallelism(spark)


def group_hash(group_cols: Sequence[str]) -> Column:
    """Hash the grouping columns to a bigint. A collision only causes a small group to be split unnecessarily."""
    return xxhash64(lit(0), *group_cols)


def large_groups(
    rows: DataFrame, group_cols: Sequence[str], threshold: int
) -> dict[int, int]:
    """Map the ``group_hash`` of each skewed group to its estimated row count.

    A group is skewed if it exceeds both ``threshold`` and half the average rows per task. At most two groups per task
    can be that large, which bounds the result. The key columns are scanned once and only a sample is shuffled.
    """
    fraction = min(1.0, _SAMPLES_AT_SKEW_THRESHOLD / threshold)
    max_groups = 2 * get_parallelism(rows.sparkSession)
    sample = rows.select(group_hash(group_cols).alias("group")).sample(fraction, seed=0)
    top_groups = (
        sample.rollup("group").count().orderBy(desc("count")).take(max_groups + 1)
    )
    sizes = {group: round(count / fraction) for group, count in top_groups}
    total = sizes.pop(None, 0)
    return {
        group: size
        for group, size in sizes.items()
        if size > max(threshold, total / max_groups)
    }


def salts_per_key(rows: DataFrame, on: Sequence[str]) -> Column | None:
    """Return a column with the number of salt buckets for each join key, or None if there are no hot keys."""
    hot_keys = large_groups(
        rows, on, math.ceil(get_rows_per_task(rows.sparkSession) / 10)
    )
    if not hot_keys:
        return None
    rows_per_salt = sum(hot_keys.values()) / max_skew_splits(rows.sparkSession)
    salt_counts = lit([math.ceil(size / rows_per_salt) for size in hot_keys.values()])
    key_salt_count = map_from_arrays(lit(list(hot_keys)), salt_counts)[group_hash(on)]
    return when(group_hash(on).isin(*hot_keys), key_salt_count).otherwise(1)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    may_broadcast: bool = True,
    like: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join ``rows`` to a ``lookup`` table that has one row per join key.

    Hot keys are salted across tasks, and only their lookup rows are replicated. Salting is cheap, so the
    hot key threshold is well below what one task can handle. The salt hashes every column of ``rows``,
    which should therefore be narrow but include a column that distinguishes rows with the same key.

    Spark broadcasts a table it estimates to be small. Set ``may_broadcast=False`` for the output of a Python stage,
    whose size it cannot estimate. If ``rows`` is expensive to compute, pass a DataFrame with a similar key
    distribution as ``like`` to detect hot keys from that instead.
    """

    def join(left: DataFrame, right: DataFrame, *extra_keys: str) -> DataFrame:
        return left.join(
            right if may_broadcast else right.hint("merge"), [*on, *extra_keys], how
        ).drop(*extra_keys)

    n_salts = salts_per_key(rows if like is None else like, on)
    if n_salts is None:
        return join(rows, lookup)
    # Derive the salt from the row's values so that a retried task sends each row to the same partition.
    salted = rows.withColumn("_salt", pmod(F.hash(*rows.columns), n_salts))
    cast_lookup = lookup.withColumns(
        {name: col(name).cast(rows.schema[name].dataType) for name in on}
    )
    replicated = cast_lookup.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
    return join(salted, replicated, "_salt")


def is_broadcastable(keys: DataFrame) -> bool:
    """Return whether a table of short keys has few enough rows to broadcast."""
    return keys.count() <= _BROADCAST_KEYS


def filter_by_keys(
    rows: DataFrame, key: Column, keys: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Drop rows whose ``key`` is not in the single-column ``keys``, without shuffling ``rows``.

    ``how="left_anti"`` returns the dropped rows instead. Small key sets are broadcast; larger ones use a Bloom filter
    of bounded size, which allows false positives. Use this only to optimize a step that is correct without it.
    """

    def apply_filter(matches: DataFrame) -> DataFrame:
        # Unlike a join, a subquery runs before any Python UDF that computes a column of ``rows``.
        condition = {"left_semi": matches.exists(), "left_anti": ~matches.exists()}[how]
        return rows.withColumn("_sought", key).where(condition).drop("_sought")

    outer_key = col("_sought").outer()
    keys = keys.toDF("_wanted").withColumn(
        "_wanted", col("_wanted").cast(rows.select(key).dtypes[0][1])
    )
    n_keys = keys.count()
    if n_keys <= _BROADCAST_KEYS:
        return apply_filter(broadcast(keys).where(outer_key == col("_wanted")))

    n_words = min(n_keys // _KEYS_PER_BLOOM_WORD + 1, _MAX_BLOOM_WORDS)
    word, mask = _bloom_word_and_mask(col("_wanted"), n_words)
    bloom = keys.groupBy(word.alias("_word")).agg(bit_or(mask).alias("_bits"))
    word, mask = _bloom_word_and_mask(outer_key, n_words)
    return apply_filter(
        broadcast(bloom).where(
            (word == col("_word")) & (mask.bitwiseAND(col("_bits")) == mask)
        )
    )


def deduplicate_wide_rows(rows: DataFrame, key: str) -> DataFrame:
    """Deduplicate by ``key``, shuffling only candidate duplicates in full. Suits wide rows with few duplicates."""
    duplicate_keys = materialize(
        rows.groupBy(key).count().where("count > 1").select(key)
    )
    unique, candidates = (
        filter_by_keys(rows, col(key), duplicate_keys, how)
        for how in ("left_anti", "left_semi")
    )
    return unique.union(candidates.dropDuplicates([key]))


def _bloom_word_and_mask(key: Column, n_words: int) -> tuple[Column, Column]:
    """Return the index of a key's 64-bit word in a blocked Bloom filter, and its three-bit mask in that word."""
    key_hash = xxhash64(key)
    bit1, bit2, bit3 = (
        call_function(
            "shiftleft",
            lit(1).cast("long"),
            shiftrightunsigned(key_hash, shift).cast("int"),
        )
        for shift in (58, 52, 46)
    )
    return pmod(key_hash, lit(n_words)), bit1.bitwiseOR(bit2).bitwiseOR(bit3)
