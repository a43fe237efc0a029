"""Build hash-partitioned word n-gram count tables and join them to the exploded n-grams of documents.

Documents are partitioned into blocks, and n-grams are pre-aggregated within each block. This avoids skew: even an
n-gram that makes up a third of the corpus contributes only one row per block to the aggregation and the join. A
block's n-grams for one hash partition are shuffled as a single row of arrays, called a *cell*, and exploded after
the shuffle. The aggregation and the join then need no further shuffle.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    get,
    lit,
    posexplode,
    shiftright,
    shiftrightunsigned,
    when,
)

from riskloom.arrow import to_arrow_schema_from_ddl, map_groups
from riskloom.llm.counting import BLOCK_BYTES, partition_into_blocks, read_block
from riskloom.llm.hashing import RaggedHashes, hash_ngrams, hash_words, is_run_start
from riskloom.runtime import session_settings
from riskloom.sources.scratch import ScratchDir

_CELLS_SCHEMA = (
    "block long, partition long, grams array<long>, counts array<int>, first_slot int"
)
_NGRAMS_PER_PARTITION = 500_000
# Larger cells are split so that an offset and a count of up to 48 bits can be packed into one long.
_NGRAMS_PER_CELL = 1 << 15
# Join and regroup without reshuffling. Nearly every key is distinct, so a first-level hash map only adds overhead.
_COPARTITION_CONF = {
    "spark.sql.requireAllClusterKeysForCoPartition": False,
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": 1 << 16,
    "spark.sql.codegen.aggregate.map.twolevel.enabled": False,
}
# The packed longs rarely repeat but use few bits, so Parquet delta encoding suits them better than dictionaries.
_DELTA_ENCODING_OPTIONS = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
}


def count_ngrams(
    corpus: DataFrame, order: int = 3, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return the length ``n``, 64-bit hash ``gram`` and ``count`` of every n-gram of up to ``order`` words.

    Words are separated by ASCII whitespace, and A-Z is lowercased. The empty n-gram holds the total word count, and
    no n-grams are pruned. Null text is treated as empty. Rows are deduplicated by id, keeping the maximum text. The
    result can be saved like any other table, and tables from several corpora can be combined with ``union``.
    """
    if order < 1:
        raise ValueError("The order must be at least 1.")
    blocks, num_partitions, _ = partition_into_blocks(corpus, block_bytes)

    def build_count_table(n: int) -> DataFrame:
        counts = _aggregate_counts(_explode_ngrams(blocks, n, num_partitions))
        return counts.select(
            when(col("gram") == 0, 0).otherwise(n).alias("n"), "gram", "count"
        )

    return reduce(DataFrame.union, map(build_count_table, range(1, order + 1)))


def hash_phrase(phrase: str) -> int:
    """Return the ``gram`` hash that identifies a phrase in a count table."""
    words = hash_words([phrase.encode()])
    return (
        int(hash_ngrams(words, len(words.values)).view(np.int64)[-1, -1])
        if len(words.values)
        else 0
    )


def count_in_other_blocks(
    blocks: DataFrame, num_blocks: int, order: int, scratch: ScratchDir
) -> DataFrame:
    """Count how often each block's n-grams occur in all other blocks, as input to ``get_counts_per_word``."""

    def join_counts(n: int) -> DataFrame:
        ngrams = _explode_ngrams(blocks, n, num_blocks)
        # N-grams found in only one block can be dropped, because a missing row means a count of zero.
        count_table = _aggregate_counts(ngrams).where("blocks > 1")
        return _join_count_table(ngrams, count_table, n).withColumn(
            "count", col("count") - col("own")
        )

    return reduce(
        DataFrame.union,
        (_store_by_cell(join_counts(n), scratch) for n in range(order, 0, -1)),
    )


def lookup_table_counts(
    blocks: DataFrame,
    num_blocks: int,
    order: int,
    counts: DataFrame,
    scratch: ScratchDir,
) -> DataFrame:
    """Look up each block's n-grams in a table built by ``count_ngrams``, as input to ``get_counts_per_word``."""

    def join_counts(n: int) -> DataFrame:
        ngram_counts = counts.where(col("n").between(0 if n == 1 else n, n))
        num_partitions = max(
            num_blocks, math.ceil(ngram_counts.count() / _NGRAMS_PER_PARTITION)
        )
        partition = shiftright(
            shiftrightunsigned("gram", 32) * num_partitions, 32
        ).alias("partition")
        ngram_counts = ngram_counts.select(partition, "gram", "count").repartition(
            num_partitions, "partition"
        )
        count_table = (
            ngram_counts.groupBy("partition", "gram")
            .agg(F.sum("count").alias("count"))
            .where("count > 0")
        )
        return _join_count_table(
            _explode_ngrams(blocks, n, num_partitions), count_table, n
        )

    return reduce(
        DataFrame.union,
        (_store_by_cell(join_counts(n), scratch) for n in range(order, 0, -1)),
    )


def get_counts_per_word(
    words: RaggedHashes, order: int, joined_counts: pa.Table, include_block_counts: bool
) -> np.ndarray:
    """Return a matrix whose row ``n`` holds the count of the n-gram ending at each word of a block.

    The count is 0 if the n-gram would start before the beginning of its document. Counts come from
    ``joined_counts``, plus the other documents in the same block if ``include_block_counts`` is true.
    """
    counts = np.zeros((order + 1, len(words.values)), np.int64)
    doc_indices = words.owners
    positions = words.places
    for n, grams in enumerate(hash_ngrams(words, order), 1):
        valid_indices = np.flatnonzero(positions >= n - 1)
        _, slots, block_counts = np.unique(
            grams[valid_indices], return_inverse=True, return_counts=True
        )
        cells = joined_counts.filter(joined_counts["n"].to_numpy() == n)
        entries = cells["entries"].combine_chunks()
        totals, offsets = np.divmod(entries.flatten().to_numpy(), _NGRAMS_PER_CELL)
        slot_counts = np.zeros(len(block_counts) + 1, np.int64)
        slot_counts[
            np.repeat(
                cells["first_slot"].to_numpy(), entries.value_lengths().to_numpy()
            )
            + offsets
        ] = totals
        counts[n, valid_indices] = slot_counts[slots + 1]
        if include_block_counts:
            is_repeated = block_counts[slots] > 1
            # Sorting by slot and position makes each document's occurrences of an n-gram contiguous.
            occurrences = np.sort(slots[is_repeated] << 32 | valid_indices[is_repeated])
            slots = occurrences >> 32
            indices = occurrences & 0xFFFFFFFF
            in_doc_counts = np.diff(
                np.flatnonzero(
                    is_run_start(slots) | is_run_start(doc_indices[indices])
                ),
                append=len(indices),
            )
            counts[n, indices] += block_counts[slots] - np.repeat(
                in_doc_counts, in_doc_counts
            )
        if n == 1:
            counts[0] = slot_counts[0] + include_block_counts * (
                len(doc_indices) - words.lengths[doc_indices]
            )
    return counts


def _explode_ngrams(blocks: DataFrame, n: int, num_partitions: int) -> DataFrame:
    """Return one row per ``block`` and ``gram``, with the in-block count in ``own``, partitioned by ``partition``.

    ``first_slot + offset`` is the 1-based index of an n-gram within its block, in ascending hash order. Slot 0 is
    reserved for the empty n-gram, which has hash 0 and is emitted with the unigrams.
    """
    arrow_schema = to_arrow_schema_from_ddl(_CELLS_SCHEMA)

    def build_cells(block: pa.Table) -> pa.Table:
        _, words = read_block(block)
        grams, counts = np.unique(
            hash_ngrams(words, n)[-1][words.places >= n - 1], return_counts=True
        )
        include_empty = n == 1 and len(grams) > 0
        if include_empty:
            grams, counts = np.insert(grams, 0, 0), np.insert(
                counts, 0, len(words.values)
            )
        partition = ((grams >> 32) * np.uint64(num_partitions) >> 32).view(np.int64)
        is_cell_start = is_run_start(partition)
        is_cell_start[::_NGRAMS_PER_CELL] = True
        starts = np.flatnonzero(is_cell_start)
        bounds = np.append(starts, len(grams)).astype(np.int32)
        arrays = [
            pa.ListArray.from_arrays(bounds, flat)
            for flat in (grams.view(np.int64), counts.astype(np.int32))
        ]
        block_ids = np.full(len(starts), block["block"][0].as_py())
        return pa.table(
            [block_ids, partition[starts], *arrays, bounds[:-1] + (not include_empty)],
            schema=arrow_schema,
        )

    cells = map_groups(blocks, ["block"], build_cells, _CELLS_SCHEMA).repartition(
        num_partitions, "partition"
    )
    ngrams = cells.select(
        "block",
        "partition",
        "first_slot",
        "counts",
        posexplode("grams").alias("offset", "gram"),
    )
    return ngrams.withColumn("own", get("counts", "offset")).drop("counts")


def _aggregate_counts(ngrams: DataFrame) -> DataFrame:
    """Build the count table, reading every column that the join reads so that both reuse the same shuffle."""
    block_count = call_function("count", "block", "first_slot")
    return ngrams.groupBy("partition", "gram").agg(
        F.sum("own").alias("count"), block_count.alias("blocks")
    )


def _join_count_table(ngrams: DataFrame, count_table: DataFrame, n: int) -> DataFrame:
    """Join the counts with a shuffle hash join to avoid a sort.

    A partition of the count table is no larger than a block, so it fits in memory.
    """
    return ngrams.join(
        count_table.hint("shuffle_hash"), ["partition", "gram"]
    ).withColumn("n", lit(n))


def _store_by_cell(joined_df: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Pack the joined counts into one row per cell and write them to scratch storage.

    Writing frees the shuffle data for one n-gram length before the shuffle for the next one starts.
    """
    entries = collect_list(col("count") * _NGRAMS_PER_CELL + col("offset")).alias(
        "entries"
    )
    with session_settings(
        joined_df.sparkSession, _COPARTITION_CONF | _DELTA_ENCODING_OPTIONS
    ):
        return scratch.store(
            joined_df.groupBy("partition", "block", "n", "first_slot")
            .agg(entries)
            .drop("partition")
        )
