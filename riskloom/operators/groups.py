"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from riskloom.arrow import map_batches
from riskloom.kernels.links import build_spanning_edges
from riskloom.operators.skew import lookup_join
from riskloom.runtime import materialize

EDGE_SCHEMA = "node bigint, lowest bigint"


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to the ``lowest`` ID in its component, omitting the lowest node itself.

    Each input edge must point from a ``node`` to a lower ID. The number of iterations is logarithmic in the length
    of the longest path, and no task has to collect a whole component.
    """

    def compress_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                build_spanning_edges(
                    batch["node"].to_numpy(), batch["lowest"].to_numpy()
                )
            )

    while True:
        edges_df = materialize(
            map_batches(edges_df.distinct(), compress_paths, EDGE_SCHEMA)
        )
        bidirectional_df = edges_df.selectExpr(
            "stack(2, node, lowest, lowest, node) AS (centre, neighbour)"
        )
        degrees_df = bidirectional_df.groupBy("centre").agg(
            F.min("neighbour").alias("least"), count("*").alias("degree")
        )
        if degrees_df.where("least < centre AND degree > 1").isEmpty():
            return edges_df
        large_star_df = materialize(
            _link_to_min_neighbour(
                bidirectional_df.where("neighbour > centre"), degrees_df
            )
        )
        small_star_input_df = large_star_df.toDF("centre", "neighbour")
        min_neighbours_df = small_star_input_df.groupBy("centre").agg(
            F.min("neighbour").alias("least")
        )
        edges_df = _link_to_min_neighbour(small_star_input_df, min_neighbours_df).union(
            min_neighbours_df
        )


def _link_to_min_neighbour(
    edges_df: DataFrame, min_neighbours_df: DataFrame
) -> DataFrame:
    """Relink each centre's neighbours to the minimum ID among the centre and its neighbours."""
    relinked_df = lookup_join(edges_df, min_neighbours_df, ["centre"]).selectExpr(
        "neighbour AS node", "least(centre, least) AS lowest"
    )
    return relinked_df.where("node > lowest")
