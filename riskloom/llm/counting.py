"""Join every n-gram in a corpus to its corpus-wide count.

Documents are hash-partitioned into blocks of a few megabytes. Each block is exploded into hashed n-grams, which
are counted locally and partitioned by hash. Summing the partial counts per hash partition gives the count table,
which is joined back to the blocks' n-grams partition by partition.

Three optimizations keep this efficient. First, the n-grams that a block sends to a partition are shuffled as a
single row, called a *cell*, sorted and delta-encoded at about four bytes each. Second, an n-gram appears at most
once per cell, so frequent n-grams do not cause skew. Third, no group merges more than ``fan_in`` cells: with more
blocks than that, the counts are summed by a multi-level tree aggregation. Each level partitions the hashes more
finely, so cells stay large and groups stay small.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    octet_length,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from riskloom.arrow import to_arrow_schema_from_ddl, map_cogroups, map_groups
from riskloom.llm.corpus import select_id_and_text
from riskloom.llm.hashing import RaggedHashes, hash_words, is_run_start, to_utf8_bytes
from riskloom.runtime import get_parallelism

BLOCK_BYTES = 4 << 20

_CELLS_SCHEMA = "block long, partition long, keys binary, counts binary"
_CELL_COUNTS_SCHEMA = "block long, partition long, counts binary"
# Extra key bits beyond those needed to address every byte of the corpus. Keys are capped at 64 bits.
_SPARE_BITS = 22


@dataclass(frozen=True)
class BlockConfig:
    """Partitioning settings for n-gram counting. They affect the execution plan but never the result."""

    block_bytes: int = BLOCK_BYTES
    fan_in: int = 1024

    def __post_init__(self) -> None:
        if self.block_bytes < 1 or self.fan_in < 2:
            raise ValueError(
                "Blocks need at least one byte, and merges at least two inputs."
            )

    def split_bits(self, num_blocks: int) -> int:
        """Return the extra partition bits needed for each merge over ``num_blocks`` to get about one block of data."""
        return (min(num_blocks, self.fan_in) - 1).bit_length()


@dataclass(frozen=True)
class CountedBlock:
    """A block's documents and the corpus-wide ``counts`` of their n-grams, shaped like ``ngrams.values``."""

    doc_ids: np.ndarray
    ngrams: RaggedHashes
    counts: np.ndarray


def join_counts(
    docs: DataFrame,
    extract_ngrams: Callable[[RaggedHashes], RaggedHashes],
    summarize: Callable[[CountedBlock], dict],
    schema: str,
    blocking: BlockConfig = BlockConfig(),
) -> DataFrame:
    """Join each block of ``docs`` to its corpus-wide n-gram counts and return the columns built by ``summarize``.

    ``extract_ngrams`` converts word hashes to n-gram hashes. N-grams are counted by their leading hash bits, so each
    count is an upper bound: it is the same for every occurrence, and collisions inflate it for fewer than one n-gram
    in a million. Rows are deduplicated by id, keeping the lexicographically greatest text.
    """
    blocks, num_blocks, total_bytes = partition_into_blocks(docs, blocking.block_bytes)
    key_bits = min(64, max(total_bytes, 1 << 24).bit_length() + _SPARE_BITS)
    low_bits = key_bits - blocking.split_bits(num_blocks)
    arrow_schema = to_arrow_schema_from_ddl(schema)

    def compute_keys(ngrams: RaggedHashes) -> np.ndarray:
        # Key 0 is a sentinel emitted by every block, so even a block without n-grams gets a row of counts back.
        return np.maximum(ngrams.values >> np.uint64(64 - key_bits), np.uint64(1))

    def count_ngrams(block: pa.Table) -> pa.Table:
        keys, counts = np.unique(
            compute_keys(extract_ngrams(read_block(block)[1])), return_counts=True
        )
        return _split_by_partition(
            block["block"][0].as_py(),
            np.insert(keys, 0, 0),
            np.insert(counts, 0, 0),
            low_bits,
        )

    def summarize_block(block: pa.Table, block_counts: pa.Table) -> pa.Table:
        doc_ids, words = read_block(block)
        ngrams = extract_ngrams(words)
        inverse = np.unique(compute_keys(ngrams), return_inverse=True)[1].reshape(
            ngrams.values.shape
        )
        counts = np.concatenate(
            _decompress_arrays(block_counts.sort_by("partition")["counts"])
        ).view(np.int64)
        return pa.table(
            summarize(CountedBlock(doc_ids, ngrams, counts[1:][inverse])), arrow_schema
        )

    cells = map_groups(blocks, ["block"], count_ngrams, _CELLS_SCHEMA)
    cell_counts = _aggregate_cell_counts(
        cells, num_blocks, low_bits, blocking, _estimate_num_tasks(docs, num_blocks)
    )
    return map_cogroups(blocks, cell_counts, ["block"], summarize_block, schema)


def partition_into_blocks(
    docs: DataFrame, block_bytes: int
) -> tuple[DataFrame, int, int]:
    """Return the documents partitioned by block, the block count and the size in bytes. The shuffle is reused within a query."""
    if block_bytes < 1:
        raise ValueError("Blocks need at least one byte.")
    texts = select_id_and_text(docs)
    total_bytes = texts.agg(F.sum(octet_length("text") + 16)).first()[0] or 0
    num_blocks = max(
        math.ceil(total_bytes / block_bytes),
        min(total_bytes >> 16, get_parallelism(docs.sparkSession)),
        1,
    )
    blocks = texts.withColumn("block", pmod(xxhash64("doc_id"), lit(num_blocks)))
    return (
        blocks.repartition(_estimate_num_tasks(docs, num_blocks), "block"),
        num_blocks,
        total_bytes,
    )


def _estimate_num_tasks(df: DataFrame, num_groups: int) -> int:
    """Return a task count high enough that each task sorts only a few block-sized groups."""
    return max(get_parallelism(df.sparkSession), num_groups // 16)


def read_block(block: pa.Table) -> tuple[np.ndarray, RaggedHashes]:
    """Return a block's distinct ids and the word hashes of the lexicographically greatest text for each id."""
    block = block.sort_by([("doc_id", "ascending"), ("text", "descending")])
    block = block.filter(is_run_start(block["doc_id"].to_numpy()))
    return block["doc_id"].to_numpy(), hash_words(to_utf8_bytes(block["text"]))


def _aggregate_cell_counts(
    cells: DataFrame,
    num_blocks: int,
    low_bits: int,
    blocking: BlockConfig,
    num_tasks: int,
) -> DataFrame:
    """Return the corpus-wide counts for each cell's keys, in key order. A key's partition is ``key >> low_bits``."""
    num_merges = math.ceil(num_blocks / blocking.fan_in)
    extra_bits = blocking.split_bits(num_merges)
    group_keys = ["merge", "partition"]
    cells = cells.withColumn("merge", expr(f"block div {blocking.fan_in}")).repartition(
        num_tasks, *group_keys
    )

    def sum_counts(group: pa.Table) -> pa.Table:
        keys, inverse, _ = _merge_keys(group)
        counts = np.zeros(len(keys), np.uint64)
        np.add.at(counts, inverse, np.concatenate(_decompress_arrays(group["counts"])))
        return _split_by_partition(
            group["merge"][0].as_py(), keys, counts, low_bits - extra_bits
        )

    def lookup_counts(group: pa.Table, totals: pa.Table) -> pa.Table:
        _, inverse, end_offsets = _merge_keys(group)
        counts = np.concatenate(
            _decompress_arrays(totals.sort_by("partition")["counts"])
        )[inverse]
        return group.select(["block", "partition"]).append_column(
            "counts", _compress_arrays(np.split(counts, end_offsets[:-1]))
        )

    count_table = map_groups(cells, group_keys, sum_counts, _CELLS_SCHEMA)
    if num_merges > 1:
        count_table = _aggregate_cell_counts(
            count_table, num_merges, low_bits - extra_bits, blocking, num_tasks
        )
    totals = count_table.select(
        col("block").alias("merge"),
        shiftright("partition", extra_bits).alias("partition"),
        struct("partition", "counts").alias("cell"),
    )
    return map_cogroups(
        cells,
        totals,
        group_keys,
        lambda group, matched: lookup_counts(
            group, pa.Table.from_struct_array(matched["cell"])
        ),
        _CELL_COUNTS_SCHEMA,
    )


def _split_by_partition(
    block_id: int, keys: np.ndarray, counts: np.ndarray, low_bits: int
) -> pa.Table:
    """Encode sorted keys and their counts as one cell per non-empty partition."""
    partitions = (keys >> np.uint64(low_bits)).view(np.int64)
    starts = np.flatnonzero(is_run_start(partitions))
    deltas = np.diff(keys, prepend=np.uint64(0))
    deltas[starts] = keys[starts]
    return pa.table(
        {
            "block": np.full(len(starts), block_id),
            "partition": partitions[starts],
            "keys": _compress_arrays(np.split(deltas, starts[1:])),
            "counts": _compress_arrays(np.split(counts, starts[1:])),
        }
    )


def _merge_keys(cells: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct keys of ``cells``, each input key's index among them, and each cell's end offset."""
    cell_keys = [np.cumsum(deltas) for deltas in _decompress_arrays(cells["keys"])]
    keys = np.concatenate(cell_keys)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    is_first = is_run_start(keys)
    inverse = np.empty(len(keys), np.int64)
    inverse[order] = np.cumsum(is_first) - 1
    return keys[is_first], inverse, np.cumsum([len(run) for run in cell_keys])


def _compress_arrays(arrays: list[np.ndarray]) -> pa.Array:
    """Compress integer arrays one byte plane at a time, so all-zero high bytes take almost no space."""
    compressor = zstandard.ZstdCompressor(level=1)
    compressed = []
    for values in arrays:
        frame = compressor.compressobj(8 * len(values))
        planes = np.ascontiguousarray(
            values.astype("<u8").view(np.uint8).reshape(-1, 8).T
        )
        parts = [
            frame.compress(plane) + frame.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
            for plane in planes
        ]
        compressed.append(b"".join([*parts, frame.flush()]))
    return pa.array(compressed, pa.binary())


def _decompress_arrays(column: pa.ChunkedArray) -> list[np.ndarray]:
    decompress = zstandard.ZstdDecompressor().decompress
    planes = (
        np.frombuffer(decompress(compressed), np.uint8).reshape(8, -1)
        for compressed in column.to_pylist()
    )
    return [np.ascontiguousarray(plane.T).view("<u8").ravel() for plane in planes]
