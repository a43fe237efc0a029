"""Conversation data model and helpers shared by the chat operators.

A conversation is the set of ``turn``, ``role`` and ``text`` rows with the same ``conv_id``. Rows are ordered by
turn, nulls first, with ties broken by role and then text; duplicate rows are retained. Rows with a null id are
dropped, a null role or text is treated as an empty string, malformed UTF-8 is decoded as the replacement
character, and all other columns are ignored regardless of their names.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
)

from riskloom.arrow import to_arrow_schema_from_ddl, map_batches
from riskloom.llm.corpus import iter_rows, batch_by_size, text_or_empty

CHUNK_KEYS = ["conv_id", "stretch"]
TURNS_PER_CHUNK = 256

_DIGESTS_SCHEMA = "conv_id long, sha256 string"


def assign_turn_chunks(turns: DataFrame, turns_per_chunk: int) -> DataFrame:
    """Add the chunk id ``stretch``, bucketing turn numbers by ``turns_per_chunk``. Null turns form the first chunk."""
    if turns_per_chunk < 2:
        raise ValueError("A stretch needs room for at least two turns.")
    rows = turns.where(col("conv_id").isNotNull()).select(
        *(col(name).cast("long").alias(name) for name in ("conv_id", "turn")),
        *(
            make_valid_utf8(text_or_empty(name)).alias(name)
            for name in ("role", "text")
        ),
    )
    return rows.withColumn(
        "stretch", coalesce(expr(f"turn div {turns_per_chunk}"), lit(-(1 << 63)))
    )


def collect_sorted_chunks(df: DataFrame) -> DataFrame:
    """Collect each chunk into a sorted ``turns`` array. Grouping by chunk spreads long conversations across tasks."""
    return df.groupBy(*CHUNK_KEYS).agg(
        sort_array(collect_list(struct("turn", "role", "text"))).alias("turns")
    )


def hash_transcripts(turns: DataFrame) -> DataFrame:
    """Compute the ``sha256`` of each conversation's ``role:text`` lines, joined by newlines in ``turn`` order.

    Lines are hashed incrementally, so a full conversation is never held in memory.
    """
    line = concat("role", lit(":"), "text").cast("binary").alias("line")
    lines = (
        turns.select("conv_id", "turn", line)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn")
    )
    arrow_schema = to_arrow_schema_from_ddl(_DIGESTS_SCHEMA)

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for conv_id, rows in groupby(iter_rows(batches), itemgetter("conv_id")):
            digest = hashlib.sha256(next(rows)["line"])
            for row in rows:
                digest.update(b"\n" + row["line"])
            yield {"conv_id": conv_id, "sha256": digest.hexdigest()}

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pylist(records, arrow_schema)
            for records in batch_by_size(iter_digests(batches), lambda _: 1, 4096)
        )

    return map_batches(lines.drop("turn"), hash_partition, _DIGESTS_SCHEMA)
