"""Dataset splits, class weights, resampling and batching, with exact counts and deterministic sampling."""

from __future__ import annotations

import math
import operator
from collections import Counter, defaultdict
from collections.abc import Mapping
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, least, lit, shiftright, when

from riskloom.functions.draws import KeyedRandom
from riskloom.operators.ordering import number_rows
from riskloom.operators.skew import lookup_join
from riskloom.runtime import materialize, estimate_num_partitions, get_rows_per_task
from riskloom.spec import BATCH_SIZE, LABEL, MAX_EPOCHS, SEED

_BITS_PER_PASS = 10


def get_first_labels(
    records_df: DataFrame, key: str = "patient_id", order_by: str = "record_no"
) -> DataFrame:
    """Return one row per ``key`` with its first ``order_by`` value, that row's label, and whether its labels conflict."""
    first_by_label = {
        label: F.min(when(col(LABEL) == label, col(order_by))) for label in (0, 1)
    }
    earliest = least(*first_by_label.values())
    return records_df.groupBy(key).agg(
        earliest.alias(f"first_{order_by}"),
        first_by_label[1].eqNullSafe(earliest).cast("int").alias("first_label"),
        F.count("*").alias("n_records"),
        (first_by_label[0].isNotNull() & first_by_label[1].isNotNull()).alias(
            "labels_conflict"
        ),
    )


def group_split(
    records_df: DataFrame,
    key: str = "patient_id",
    order_by: str = "record_no",
    test: float = 0.15,
    val: float = 0.15,
    seed: int = SEED,
    stratify_val: bool = False,
) -> DataFrame:
    """Return one row per ``key`` with its ``first_label`` and its ``split_name``: train, val or test.

    The test set is a ``test`` fraction of the keys, rounded up and stratified by label. The validation set is then
    sampled from the remaining keys, and is stratified only if ``stratify_val`` is set.
    """
    test_fraction = Fraction(str(test))
    val_fraction = Fraction(str(val))
    if min(test_fraction, val_fraction) < 0 or test_fraction + val_fraction >= 1:
        raise ValueError(
            "The test and validation shares must leave something to train on."
        )
    groups_df = materialize(
        get_first_labels(records_df, key, order_by).select(key, "first_label")
    )
    rng = KeyedRandom(seed, key)
    label = col("first_label")
    in_test = _in_stratified_sample(groups_df, rng.bits("test"), label, test_fraction)
    remaining_df = groups_df.where(~in_test)
    val_strata = label * int(stratify_val)
    in_val = _in_stratified_sample(
        remaining_df, rng.bits("val"), val_strata, val_fraction / (1 - test_fraction)
    )
    split_name = when(in_test, "test").when(in_val, "val").otherwise("train")
    return groups_df.select(key, label, split_name.alias("split_name"))


def allocate_proportionally(total: int, sizes: Mapping[int, int]) -> dict[int, int]:
    """Allocate ``total`` in proportion to ``sizes`` using the largest remainder method."""
    quotas = {
        stratum_id: divmod(total * size, sum(sizes.values()))
        for stratum_id, size in sizes.items()
    }
    unallocated = total - sum(quotient for quotient, _ in quotas.values())
    rounded_up = sorted(
        quotas, key=lambda stratum_id: (-quotas[stratum_id][1], stratum_id)
    )[:unallocated]
    return {
        stratum_id: quotient + (stratum_id in rounded_up)
        for stratum_id, (quotient, _) in quotas.items()
    }


def _in_stratified_sample(
    df: DataFrame, random_bits: Column, stratum: Column, fraction: Fraction
) -> Column:
    """Return a predicate selecting ``fraction`` of all rows, taking the lowest ``random_bits`` in each stratum.

    Uses radix selection instead of a sort. A histogram of the leading bits locates the bucket holding each
    stratum's cutoff value; buckets are narrowed until they are small, and only then are their values collected.
    """
    df = df.select(stratum.alias("stratum"), random_bits.alias("draw"))
    shift = 64 - _BITS_PER_PASS
    histograms = _bucket_counts(df, shift)
    sizes = {
        stratum_id: histogram.total() for stratum_id, histogram in histograms.items()
    }
    quotas = allocate_proportionally(math.ceil(fraction * sum(sizes.values())), sizes)
    # Per stratum, the bucket that holds the cutoff value and the cutoff's rank within that bucket.
    cutoffs = {
        stratum_id: _locate_bucket(histograms[stratum_id], quota)
        for stratum_id, quota in quotas.items()
        if quota
    }
    while cutoffs and shift:
        buckets = {stratum_id: bucket for stratum_id, (bucket, _) in cutoffs.items()}
        df = df.where(
            " OR ".join(
                f"stratum = {stratum_id} AND draw >> {shift} = {bucket}"
                for stratum_id, bucket in buckets.items()
            )
        )
        can_collect = all(
            histograms[stratum_id][bucket] <= get_rows_per_task(df.sparkSession)
            for stratum_id, bucket in buckets.items()
        )
        shift = 0 if can_collect else max(shift - _BITS_PER_PASS, 0)
        histograms = _bucket_counts(df, shift)
        cutoffs = {
            stratum_id: _locate_bucket(histograms[stratum_id], rank)
            for stratum_id, (_, rank) in cutoffs.items()
        }
    predicates = (
        (stratum == stratum_id) & (random_bits <= cutoff)
        for stratum_id, (cutoff, _) in cutoffs.items()
    )
    return reduce(operator.or_, predicates, lit(False))


def _bucket_counts(df: DataFrame, shift: int) -> dict[int, Counter]:
    histograms = defaultdict(Counter)
    for stratum, bucket, count in (
        df.groupBy("stratum", shiftright("draw", shift)).count().collect()
    ):
        histograms[stratum][bucket] = count
    return histograms


def _locate_bucket(histogram: Counter, rank: int) -> tuple[int, int]:
    """Return the bucket that holds the row with the given one-based ``rank``, and the row's rank within it."""
    for bucket in sorted(histogram):
        if rank <= histogram[bucket]:
            break
        rank -= histogram[bucket]
    return bucket, rank


def with_split(
    records_df: DataFrame, splits_df: DataFrame, key: str = "patient_id"
) -> DataFrame:
    """Add ``split_name`` to each record by joining on ``key``."""
    return lookup_join(records_df, splits_df.select(key, "split_name"), [key])


def select_split(
    records_df: DataFrame,
    splits_df: DataFrame,
    split_name: str,
    key: str = "patient_id",
) -> DataFrame:
    """Return the records whose ``key`` is assigned to ``split_name``."""
    return lookup_join(
        records_df, splits_df.where(col("split_name") == split_name).select(key), [key]
    ).select(*records_df.columns)


def class_weight(train_df: DataFrame, label_col: str = LABEL) -> Column:
    """Return a row weight that balances the two classes in ``train_df``. Negatives have weight 1."""
    ((negatives, positives),) = train_df.agg(
        *(count_if(col(label_col) == value) for value in (0, 1))
    ).collect()
    return when(col(label_col) == 1, negatives / max(positives, 1)).otherwise(1.0)


def balanced_resample(
    train_df: DataFrame,
    key: str = "record_no",
    epochs: int = MAX_EPOCHS,
    batch_size: int = BATCH_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Resample ``train_df`` with replacement to its original size for each epoch, with both classes equally likely.

    Each draw picks a class and then a row number within that class, which serves as the join key.
    ``batch_no`` is null for an incomplete final batch, which training drops.
    """
    spark = train_df.sparkSession
    numbered = number_rows(train_df.select(key, LABEL), [key], "_row", col(LABEL))
    num_rows = numbered.size
    class_ranges = list(numbered.strata.values()) or [range(1)]
    draws_df = spark.range(
        epochs * num_rows,
        numPartitions=estimate_num_partitions(spark, epochs * num_rows),
    ).selectExpr(
        f"int(id div {max(num_rows, 1)}) AS epoch_no",
        f"id % {max(num_rows, 1)} AS draw_no",
    )
    rng = KeyedRandom(seed, "epoch_no", "draw_no")
    first_class_row, last_class_row = (
        row_range.start + rng.index("row", len(row_range))
        for row_range in (class_ranges[0], class_ranges[-1])
    )
    sampled_df = draws_df.withColumn(
        "_row",
        when(rng.happens("class", 0.5), first_class_row).otherwise(last_class_row),
    )
    batch_no = when(
        col("draw_no") < num_rows - num_rows % batch_size,
        expr(f"draw_no div {batch_size}"),
    )
    joined_df = lookup_join(sampled_df, numbered.rows, ["_row"])
    return joined_df.select(
        "epoch_no", "draw_no", batch_no.alias("batch_no"), key, LABEL
    )


def assign_batches(
    df: DataFrame,
    order_by: str = "record_no",
    batch_size: int = BATCH_SIZE,
    drop_last: bool = False,
) -> DataFrame:
    """Add ``batch_no``, the position in the batch (``slot_no``), the batch's size (``batch_rows``) and ``is_full``."""
    numbered = number_rows(df, [order_by], "_row")
    remainder = numbered.size % batch_size
    is_full = col("_row") < numbered.size - remainder
    batched_df = numbered.rows.select(
        *df.columns,
        expr(f"_row div {batch_size}").alias("batch_no"),
        (col("_row") % batch_size).cast("int").alias("slot_no"),
        when(is_full, batch_size).otherwise(remainder).alias("batch_rows"),
        is_full.alias("is_full"),
    )
    return batched_df.where("is_full") if drop_last else batched_df
