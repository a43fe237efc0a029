"""Detection of patients with near-duplicate images, such as copied, re-encoded or resized files.

Two hashes within Hamming distance ``radius`` match exactly on at least one of ``radius + 1`` blocks, however the bits
are assigned to blocks. Comparing only hashes that share a block therefore misses no edges. Identical hashes are
deduplicated first. Oversized buckets are split again with a different bit permutation, and any that remain oversized
are compared in tiles across many tasks. Each tile emits only spanning edges rather than all matching pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    lpad,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from riskloom.arrow import map_batches
from riskloom.kernels import pixels as px
from riskloom.kernels.links import find_hamming_pairs, build_spanning_edges
from riskloom.operators.encoding import select_image_source_columns
from riskloom.operators.groups import EDGE_SCHEMA, find_connected_components
from riskloom.operators.pictures import (
    map_images,
    filter_patient_files,
    select_patient_images,
)
from riskloom.operators.sampling import get_first_labels, group_split
from riskloom.operators.skew import lookup_join
from riskloom.runtime import materialize, get_parallelism, get_rows_per_task
from riskloom.spec import LABEL, SEED

HAMMING_RADIUS = 4

_HASH_WORDS = 4
_TILE_ROWS = 1024
_MAX_BUCKETING_ROUNDS = 3


def hash_images(files_df: DataFrame) -> DataFrame:
    """Replace each file's bytes with ``bits``, its difference hash as four 64-bit words."""

    def compute_hash(pixels: np.ndarray, _: dict) -> dict:
        return {"bits": np.packbits(px.difference_hash(pixels)).view(">i8").tolist()}

    return map_images(files_df, compute_hash, "bits array<bigint>")


def hash_to_bit_string(bits_col: str = "bits") -> Column:
    """Format a hash as a 256-character binary string."""
    return array_join(transform(bits_col, lambda word: lpad(F.bin(word), 64, "0")), "")


def with_near_duplicate_groups(
    hashed_df: DataFrame, key_col: str, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Add ``group_id``, the minimum ``key_col`` among rows transitively connected by ``bits`` within ``radius``.

    A row with null bits forms its own group. ``hashed_df`` is read several times, so it should be materialized.
    """
    distinct_df = materialize(
        hashed_df.where(col("bits").isNotNull())
        .groupBy("bits")
        .agg(F.min(key_col).alias("node"))
    )
    components_df = find_connected_components(
        find_near_duplicate_edges(distinct_df, radius)
    )
    groups_df = distinct_df.join(components_df, "node", "left").select(
        "bits", coalesce("lowest", "node").alias("group_id")
    )
    return lookup_join(hashed_df, groups_df, ["bits"], "left").withColumn(
        "group_id", coalesce("group_id", key_col)
    )


def find_near_duplicate_edges(hashes_df: DataFrame, radius: int) -> DataFrame:
    """Return edges that connect each ``node``, directly or transitively, to all nodes with ``bits`` within ``radius``."""
    tile_rows = min(_TILE_ROWS, get_rows_per_task(hashes_df.sparkSession))
    oversized_df = hashes_df.select("node", "bits", lit(0).alias("bucket"))
    small_bucket_dfs = []
    for round_index in range(_MAX_BUCKETING_ROUNDS):
        bucketed_df = oversized_df.select(
            "node",
            "bits",
            explode(_lsh_buckets(round_index, radius + 1)).alias("bucket"),
        )
        sizes_df = (
            bucketed_df.groupBy("bucket")
            .agg(count("*").alias("size"))
            .where("size > 1")
        )
        candidates_df = materialize(lookup_join(bucketed_df, sizes_df, ["bucket"]))
        oversized_df = candidates_df.where(col("size") > tile_rows)
        if round_index == _MAX_BUCKETING_ROUNDS - 1 or oversized_df.isEmpty():
            break
        small_bucket_dfs.append(candidates_df.where(col("size") <= tile_rows))
    return _compare_tiles(
        reduce(DataFrame.union, small_bucket_dfs, candidates_df), tile_rows, radius
    )


def split_by_image_group(
    records_df: DataFrame,
    files_df: DataFrame,
    radius: int = HAMMING_RADIUS,
    seed: int = SEED,
) -> DataFrame:
    """Return each patient's ``picture_hash``, ``group_id``, ``group_size`` and ``split_name``.

    ``group_split`` assigns each near-duplicate group to a single split, using the label of its lowest patient ID.
    This prevents training images from leaking into the test set.
    """
    hashes_df = hash_images(
        select_image_source_columns(filter_patient_files(files_df, records_df))
    )
    images_df = select_patient_images(hashes_df.select("file_name", "bits"))
    patients_df = get_first_labels(records_df).select(
        "patient_id", col("first_label").alias(LABEL)
    )
    hashed_df = materialize(
        patients_df.join(
            images_df.select("patient_id", "bits").hint("merge"), "patient_id", "left"
        )
    )
    members_df = materialize(
        with_near_duplicate_groups(hashed_df, "patient_id", radius)
    )
    sizes_df = members_df.groupBy("group_id").agg(count("*").alias("group_size"))
    groups_df = group_split(
        members_df, key="group_id", order_by="patient_id", seed=seed
    ).join(sizes_df, "group_id")
    assigned_df = lookup_join(members_df, groups_df, ["group_id"])
    return assigned_df.select(
        "patient_id",
        hash_to_bit_string().alias("picture_hash"),
        "group_id",
        "group_size",
        "split_name",
    )


def _lsh_buckets(round_index: int, n_blocks: int) -> Column:
    """Return one sub-bucket of the hash's current bucket per block. Bits are permuted because adjacent bits often match."""
    block_by_bit = (
        np.random.default_rng(round_index).permutation(64 * _HASH_WORDS) % n_blocks
    )
    masks = (
        np.packbits(block_by_bit == block).view(np.int64).tolist()
        for block in range(n_blocks)
    )
    masked_words = (
        [col("bits")[word].bitwiseAND(mask) for word, mask in enumerate(block_masks)]
        for block_masks in masks
    )
    return array(
        *(
            xxhash64("bucket", lit(block), *words)
            for block, words in enumerate(masked_words)
        )
    )


def _compare_tiles(candidates_df: DataFrame, tile_rows: int, radius: int) -> DataFrame:
    """Split each bucket into strips of about ``tile_rows`` rows and compare all strip pairs, including self-pairs."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tile_edges = []
            for (left_nodes, left_bits), (right_nodes, right_bits) in zip(
                *map(_unpack_strips, batch.columns)
            ):
                left_idx, right_idx = find_hamming_pairs(left_bits, right_bits, radius)
                tile_edges.append(
                    list(
                        build_spanning_edges(
                            left_nodes[left_idx], right_nodes[right_idx]
                        ).values()
                    )
                )
            yield pa.record_batch(build_spanning_edges(*np.hstack(tile_edges)))

    n_strips = ceil(col("size") / tile_rows)
    own_strip = col("own")
    other_strip = col("other")
    paired_df = candidates_df.withColumn("own", pmod(xxhash64("node"), n_strips))
    paired_df = paired_df.withColumn("other", explode(sequence(lit(0), n_strips - 1)))
    tile_keys = ["bucket", "low", "high"]
    tiles_df = paired_df.withColumns(
        {"low": least(own_strip, other_strip), "high": greatest(own_strip, other_strip)}
    )
    side_aggs = (
        collect_list(when(in_side, struct("node", "bits")))
        for in_side in (own_strip <= other_strip, own_strip >= other_strip)
    )
    grouped_df = (
        tiles_df.repartition(get_parallelism(candidates_df.sparkSession), *tile_keys)
        .groupBy(*tile_keys)
        .agg(*side_aggs)
    )
    return map_batches(
        grouped_df.drop(*tile_keys).toDF("left", "right"), find_edges, EDGE_SCHEMA
    )


def _unpack_strips(lists: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    nodes, bits = lists.flatten().flatten()
    offsets = np.cumsum(lists.value_lengths().to_numpy())[:-1]
    return zip(
        np.split(nodes.to_numpy(), offsets),
        np.split(bits.flatten().to_numpy().reshape(-1, _HASH_WORDS), offsets),
    )
