import math

import numpy as np
import pytest

from riskloom.llm import neighbours
from riskloom.llm.neighbours import find_nearest_neighbours
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, collect_dicts, executed_plan, make_df

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_search(queries, candidates, k):
    rows = []
    for query_id, vector in queries:
        distances = [
            (math.dist(vector, candidate), vec_id)
            for vec_id, candidate in candidates
            if vec_id != query_id
        ]
        rows += [
            {"query_id": query_id, "rank": rank, "vec_id": vec_id, "score": distance}
            for rank, (distance, vec_id) in enumerate(sorted(distances)[:k], 1)
        ]
    return rows


@pytest.mark.parametrize("block_values", [1 << 22, 9000])
def test_search_is_exact_despite_int8_quantization_collisions(spark, block_values):
    rng = np.random.default_rng(0)
    mixed_scale_vectors = rng.normal(size=(2500, 8)) * 10.0 ** rng.integers(
        -20, 20, (2500, 1)
    )
    clustered_vectors = 100 + 1e-3 * rng.normal(size=(600, 8))
    vectors = list(
        enumerate(
            np.vstack([mixed_scale_vectors, clustered_vectors, np.ones((1500, 8))])
            .astype(np.float32)
            .tolist()
        )
    )
    queries = vectors[::100]
    result_df = find_nearest_neighbours(
        make_df(spark, VECTORS_SCHEMA, *queries),
        make_df(spark, VECTORS_SCHEMA, *vectors),
        10,
        block_values,
    )
    rows_by_query = {}
    for row in sorted(collect_dicts(result_df), key=lambda row: row["rank"]):
        rows_by_query.setdefault(row["query_id"], []).append(row)
    for query_id, vector in queries:
        diffs = np.array([candidate for _, candidate in vectors]) - vector
        expected = sorted(
            (d, i)
            for i, d in enumerate(np.sqrt(np.square(diffs).sum(axis=1)).tolist())
            if i != query_id
        )
        assert [
            (row["score"], row["vec_id"]) for row in rows_by_query[query_id]
        ] == expected[:10]
    assert "Cartesian" not in executed_plan(
        result_df
    ) and "Broadcast" not in executed_plan(result_df)


def test_ignores_invalid_rows_and_breaks_ties_by_smaller_id(spark):
    valid_rows = [(5, [1.0, 0.0]), (4, [0.0, 1.0]), (3, [0.0, -1.0]), (9, [1.0, 0.0])]
    invalid_rows = [
        (10, None),
        (11, []),
        (12, [0.0, -0.0]),
        (13, [1.0, None]),
        (14, [math.nan, 1.0]),
        (15, [-math.inf, 1.0]),
    ]
    invalid_rows += [
        (None, [1.0, 0.0]),
        (16, [1.0, 0.0, 0.0]),
        (4, [0.0, 1.0]),
        (4, [7.0, 7.0]),
    ]
    vectors_df = with_conflicting_columns(
        make_df(spark, VECTORS_SCHEMA, *valid_rows, *invalid_rows)
    )
    assert_same_rows(
        collect_dicts(find_nearest_neighbours(vectors_df, vectors_df)),
        brute_force_search(valid_rows, valid_rows, 10),
    )


def test_empty_queries_or_candidates_return_no_rows(spark):
    vectors_df = make_df(spark, VECTORS_SCHEMA, (1, [1.0]))
    empty_df = make_df(spark, VECTORS_SCHEMA)
    assert (
        collect_dicts(find_nearest_neighbours(vectors_df, empty_df))
        == collect_dicts(find_nearest_neighbours(empty_df, vectors_df))
        == []
    )


def test_distance_bounds_prune_most_pairs(spark):
    table = make_df(
        spark,
        VECTORS_SCHEMA,
        *enumerate(np.random.default_rng(1).normal(size=(2000, 64)).tolist())
    ).toArrow()
    queries = neighbours._quantize(table[:20])
    candidates = neighbours._quantize(table)
    remaining, _ = neighbours._prune_candidates(
        queries, candidates, np.full(20, np.inf), 10
    )
    assert candidates.codes.dtype == np.int8 and 20 * 10 <= len(remaining) < 20 * 40


def test_int8_products_are_exact_in_high_dimensions():
    codes = np.full((2, 5001), 127, np.int8)
    assert neighbours._int8_product(codes, codes)[0, 1] == 5001 * 127**2
