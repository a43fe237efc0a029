"""Exact nearest-neighbour search using a block matrix join over int8-quantized vectors with error bounds.

Queries and candidates are hash-partitioned into blocks, and each pair of blocks is processed by one task, which
multiplies the int8 codes tile by tile. Each vector's quantization error is known, so by the triangle inequality
each dot product gives a lower and an upper bound on the distance. A pair is pruned if its lower bound exceeds the
query's k-th smallest upper bound. Only the remaining pairs are reranked in double precision and pushed onto the
query's top-k heap.
"""

from __future__ import annotations

import heapq
import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from riskloom.arrow import to_arrow_schema_from_ddl, map_cogroups
from riskloom.llm.hashing import concat_ranges
from riskloom.runtime import get_parallelism

_PAIRS_SCHEMA = "query_id long, vec_id long, score double"
_QUERY_TILE, _CANDIDATE_TILE = 256, 2048
# Maximum number of int8 products that can be summed exactly in float32, which is used because BLAS supports it.
_MAX_EXACT_TERMS = (1 << 24) // 127**2
# Allows for floating-point error in the bounds themselves, relative to the vector's norm.
_ROUNDING_TOLERANCE = 1e-6


class _QuantizedVectors(NamedTuple):
    """Vectors and their int8 codes. ``errors`` bounds the distance between ``scales * codes`` and ``vectors``."""

    ids: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    squared_lengths: np.ndarray
    errors: np.ndarray


def find_nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int = 10, block_values: int = 1 << 22
) -> DataFrame:
    """Return each query's ``k`` nearest candidates by Euclidean distance, or all of them if there are fewer.

    Both inputs must have ``vec_id`` and ``embedding`` columns. Candidates with the same id as the query or with a
    different dimension are excluded. Rows with a null id are ignored, as are vectors that are null, empty or all
    zeros, or that contain a null or non-finite value. Rows are deduplicated by id, keeping the lexicographically
    smallest vector.

    Returns ``query_id``, ``rank`` (1-based, ties broken by the smaller id), ``vec_id`` and ``score``, the distance
    between the original vectors. Compute cost scales with the product of the input sizes, while memory per task
    depends only on ``block_values``, the number of values per block.
    """
    if k < 1:
        raise ValueError("At least one neighbour must be asked for.")
    queries = _filter_valid_vectors(queries)
    candidates = _filter_valid_vectors(candidates)
    # A heap entry uses about as much memory as 32 vector values.
    num_row_blocks = math.ceil(_count_values(queries, 32 * k) / block_values)
    cores_per_row = math.ceil(get_parallelism(queries.sparkSession) / num_row_blocks)
    num_values = _count_values(candidates, 2)
    num_col_blocks = max(
        math.ceil(num_values / block_values),
        min(cores_per_row, math.ceil(64 * num_values / block_values)),
    )
    arrow_schema = to_arrow_schema_from_ddl(_PAIRS_SCHEMA)
    pairs_df = map_cogroups(
        _replicate_across_blocks(
            queries, ("row", num_row_blocks), ("column", num_col_blocks)
        ),
        _replicate_across_blocks(
            candidates, ("column", num_col_blocks), ("row", num_row_blocks)
        ),
        ["row", "column", "dimension"],
        lambda left, right: pa.Table.from_pylist(
            _search_block(left, right, k), arrow_schema
        ),
        _PAIRS_SCHEMA,
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return pairs_df.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall(
        "embedding", lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    return vectors.where(is_valid).select(
        col("vec_id").cast("long").alias("vec_id"), "embedding"
    )


def _count_values(vectors: DataFrame, row_overhead: int) -> int:
    return vectors.agg(F.sum(size("embedding") + row_overhead)).first()[0] or 1


def _replicate_across_blocks(
    vectors: DataFrame, hash_axis: tuple[str, int], replica_axis: tuple[str, int]
) -> DataFrame:
    """Hash each vector to one block on ``hash_axis`` and replicate it to every block on ``replica_axis``."""
    deduplicated_df = vectors.groupBy("vec_id").agg(
        F.min("embedding").alias("embedding")
    )
    return deduplicated_df.select(
        pmod(xxhash64("vec_id"), lit(hash_axis[1])).cast("int").alias(hash_axis[0]),
        explode(sequence(lit(0), lit(replica_axis[1] - 1))).alias(replica_axis[0]),
        size("embedding").alias("dimension"),
        "vec_id",
        "embedding",
    )


def _search_block(queries: pa.Table, candidates: pa.Table, k: int) -> list[dict]:
    candidate_tiles = _quantize_tiles(candidates, _CANDIDATE_TILE)
    pairs = []
    for query_tile in _quantize_tiles(queries, _QUERY_TILE):
        # Entries are (-distance, -id), so the root of each heap is the farthest neighbour kept so far.
        heaps = [[] for _ in query_tile.ids]
        for candidate_tile in candidate_tiles:
            thresholds = np.array(
                [-heap[0][0] if len(heap) == k else np.inf for heap in heaps]
            )
            for row, distance, vec_id in _rerank_top_k(
                query_tile,
                candidate_tile,
                *_prune_candidates(query_tile, candidate_tile, thresholds, k),
                k,
            ):
                push = heapq.heappush if len(heaps[row]) < k else heapq.heappushpop
                push(heaps[row], (-distance, -vec_id))
        pairs += [
            {"query_id": query_id, "vec_id": -neg_id, "score": abs(neg_distance)}
            for query_id, heap in zip(query_tile.ids.tolist(), heaps)
            for neg_distance, neg_id in heap
        ]
    return pairs


def _quantize_tiles(block: pa.Table, tile_size: int) -> list[_QuantizedVectors]:
    return [
        _quantize(block.slice(start, tile_size))
        for start in range(0, block.num_rows, tile_size)
    ]


def _quantize(tile: pa.Table) -> _QuantizedVectors:
    vectors = (
        tile["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(tile.num_rows, -1)
    )
    scales = np.maximum(
        np.abs(vectors).max(axis=1).astype(np.float64) / 127, np.finfo(np.float64).tiny
    )
    codes = np.rint(vectors / scales[:, None])
    dequantized = codes * scales[:, None]
    squared_lengths = np.square(dequantized).sum(axis=1)
    errors = np.linalg.norm(
        vectors - dequantized, axis=1
    ) + _ROUNDING_TOLERANCE * np.sqrt(squared_lengths)
    return _QuantizedVectors(
        tile["vec_id"].to_numpy(),
        vectors,
        codes.astype(np.int8),
        scales,
        squared_lengths,
        errors,
    )


def _int8_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the exact pairwise dot products between the rows of two int8 matrices."""
    product = np.zeros((len(left), len(right)))
    for start in range(0, left.shape[1], _MAX_EXACT_TERMS):
        chunk = slice(start, start + _MAX_EXACT_TERMS)
        product += (
            left[:, chunk].astype(np.float32) @ right[:, chunk].astype(np.float32).T
        )
    return product


def _prune_candidates(
    queries: _QuantizedVectors,
    candidates: _QuantizedVectors,
    thresholds: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of the pairs in a tile that could still be in a query's top ``k``."""
    products = (
        _int8_product(queries.codes, candidates.codes)
        * queries.scales[:, None]
        * candidates.scales
    )
    estimates = np.sqrt(
        np.maximum(
            queries.squared_lengths[:, None]
            + candidates.squared_lengths
            - 2 * products,
            0,
        )
    )
    errors = queries.errors[:, None] + candidates.errors
    is_self_match = queries.ids[:, None] == candidates.ids
    if len(candidates.ids) >= k:
        upper_bounds = np.where(is_self_match, np.inf, estimates + errors)
        thresholds = np.fmin(
            thresholds, np.partition(upper_bounds, k - 1, axis=1)[:, k - 1]
        )
    return np.nonzero(~(estimates - errors > thresholds[:, None]) & ~is_self_match)


def _rerank_top_k(
    queries: _QuantizedVectors,
    candidates: _QuantizedVectors,
    rows: np.ndarray,
    columns: np.ndarray,
    k: int,
) -> zip:
    """Return ``(query row, exact distance, candidate id)`` for each query's ``k`` nearest unpruned candidates."""
    distances = np.empty(len(rows))
    batch_size = max(1, (1 << 18) // queries.vectors.shape[1])
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        diffs = (
            queries.vectors[rows[batch]].astype(np.float64)
            - candidates.vectors[columns[batch]]
        )
        distances[batch] = np.sqrt(np.square(diffs).sum(axis=1))
    _, starts, counts = np.unique(rows, return_index=True, return_counts=True)
    top_k = np.lexsort((candidates.ids[columns], distances, rows))[
        concat_ranges(starts, np.minimum(counts, k))
    ]
    return zip(
        rows[top_k].tolist(),
        distances[top_k].tolist(),
        candidates.ids[columns[top_k]].tolist(),
    )
