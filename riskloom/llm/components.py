"""Distributed connected components for graphs that do not fit in a single task."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least

from riskloom.arrow import map_batches
from riskloom.operators.skew import lookup_join
from riskloom.sources.scratch import ScratchDir

_EDGES_SCHEMA = "node long, root long"


def find_connected_components(
    edges: DataFrame, scratch: ScratchDir, edges_per_task: int = 500_000
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots themselves are omitted.

    ``edges`` is a two-column edge list. Iterations alternate the small-star and large-star steps of
    Kiveris et al. (2014) until the graph is a star forest. The small-star step contracts every component that
    is local to a task, so few iterations are needed. Each iteration is checkpointed to ``scratch``. A graph
    with at most ``edges_per_task`` edges needs only one contraction.
    """
    endpoints = edges.toDF("a", "b").where(col("a") != col("b"))
    edges = endpoints.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    num_tasks = max(1, math.ceil(edges.count() / edges_per_task))

    def contract(df: DataFrame) -> DataFrame:
        return map_batches(
            df, lambda batches: _contract_edges(batches, edges_per_task), _EDGES_SCHEMA
        )

    if num_tasks == 1:
        return contract(edges.coalesce(1))
    while True:
        # Also contract before the shuffle to limit skew: each task then emits one edge for a high-degree node.
        edges = scratch.store(contract(contract(edges).repartition(num_tasks, "node")))
        if _is_star_forest(edges):
            return edges
        parents = edges.groupBy(col("node").alias("parent")).agg(
            F.min("root").alias("grandparent")
        )
        ancestors = lookup_join(
            edges.toDF("node", "parent"), parents, ["parent"], "left"
        )
        edges = ancestors.select(
            "node", coalesce("grandparent", "parent").alias("root")
        ).coalesce(num_tasks)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one root and no root is itself a child."""
    roles = edges.selectExpr("stack(2, node, 1, root, 0) AS (id, is_child)")
    node_stats = roles.groupBy("id").agg(
        F.max("is_child").alias("is_child"), count("*").alias("edges")
    )
    return node_stats.where("is_child = 1 AND edges > 1").count() == 0


def _contract_edges(
    batches: Iterator[pa.RecordBatch], target_edges: int
) -> Iterator[pa.RecordBatch]:
    """Replace edges with stars of the same connectivity, buffering about ``2 * target_edges`` edges at a time."""
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += batch.num_rows
        if num_rows >= 2 * target_edges:
            yield _build_star_edges(pa.Table.from_batches(buffer))
            buffer, num_rows = [], 0
    if num_rows:
        yield _build_star_edges(pa.Table.from_batches(buffer))


def _build_star_edges(edges: pa.Table) -> pa.RecordBatch:
    ids, endpoints = np.unique(
        np.stack([column.to_numpy() for column in edges.columns]), return_inverse=True
    )
    roots = np.arange(len(ids))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    children = np.flatnonzero(roots != np.arange(len(ids)))
    return pa.record_batch({"node": ids[children], "root": ids[roots[children]]})
