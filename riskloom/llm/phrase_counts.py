"""Compute exact counts of all frequent phrases in a corpus by merging count transducers per prefix range.

A *path* is a language followed by the words starting at some position in a text. Each task sorts the paths in each
shard of its texts, splits them at shared range boundaries and emits one transducer per range, which stores each
phrase once regardless of how often it occurs. The boundaries are quantiles of sampled paths and can fall within a
language or after a very common word, which keeps the ranges balanced. They affect only partitioning, never counts.

A shard is split into at most ``fan_out`` ranges. If a corpus needs more, it is merged in several levels, each of
which merges the transducers of a subset of shards and subdivides their range.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    ceil,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    floor,
    length,
    lit,
    octet_length,
    pmod,
    rand,
    sequence,
    sort_array,
    substr,
    xxhash64,
)

from riskloom.arrow import map_batches, map_cogroups, map_groups
from riskloom.llm.corpus import split_batches, batch_by_size
from riskloom.llm.count_automata import (
    END_LABEL,
    WeightedPaths,
    Transducer,
    build_vocabulary,
    binary_array,
    compose,
    union,
)
from riskloom.llm.hashing import lengths_to_offsets, to_utf8_bytes
from riskloom.operators.skew import lookup_join
from riskloom.runtime import (
    materialize,
    get_parallelism,
    get_rows_per_task,
    repartition_if_small,
)
from riskloom.sources.scratch import ScratchDir

_WORD, _SPACE, _BREAK = range(3)
_SPACES, _BREAKS = b" \t", b".,;:!?\n\v\f\r"
_BYTE_CLASSES = bytes(
    _SPACE if byte in _SPACES else _BREAK if byte in _BREAKS else _WORD
    for byte in range(256)
)

_CELLS_SCHEMA = "range_no long, probe array<binary>, transducer binary"
_CELLS_ARROW_SCHEMA = pa.schema(
    {"range_no": pa.int64(), "probe": pa.list_(pa.binary()), "transducer": pa.binary()}
)
_SAMPLES_PER_RANGE = 64
_MERGES_PER_TASK = 8

RangeBoundaries = Sequence[list[bytes]]


@dataclass(frozen=True)
class ShardConfig:
    """Bytes of text per sorted shard and per range. These settings affect the execution plan, never the result."""

    shard_bytes: int = 8 << 20
    range_bytes: int = 16 << 20
    fan_out: int = 1024

    def __post_init__(self) -> None:
        if min(self.shard_bytes, self.range_bytes) < 1 or self.fan_out < 2:
            raise ValueError(
                "Shards and ranges need at least one byte, and a shard must be cut at least in two."
            )

    def cuts(self, total_bytes: int, num_tasks: int) -> list[int]:
        """Return the fan-out of each level for ``total_bytes`` of text."""
        target_ranges = max(
            math.ceil(total_bytes / self.range_bytes), min(num_tasks, self.fan_out)
        )
        num_levels = max(1, math.ceil(math.log(target_ranges, self.fan_out)))
        return [
            min(self.fan_out, math.ceil(target_ranges ** (1 / num_levels)))
        ] * num_levels


def count_frequent_phrases(
    texts: DataFrame,
    max_words: int,
    min_count: int,
    sharding: ShardConfig,
    scratch: ScratchDir,
) -> DataFrame:
    """Return the ``path`` and ``count`` of phrases of up to ``max_words`` words with at least ``min_count`` occurrences.

    ``texts`` must have non-null ``lang`` and ``text`` columns. A path consisting of only a language holds the total
    word count for that language.
    """
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 1
    first_fan_out, *remaining_fan_outs = sharding.cuts(
        total_bytes, get_parallelism(texts.sparkSession)
    )
    boundaries = _sample_range_boundaries(texts, max_words, first_fan_out, total_bytes)

    def count_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in batch_by_size(
            split_batches(batches), lambda batch: batch.nbytes, sharding.shard_bytes
        ):
            yield from _partition_by_range(
                _extract_paths(pa.Table.from_batches(shard), max_words).sorted(),
                boundaries,
                0,
            ).to_batches()

    def merge_counts(cells: pa.Table) -> pa.Table:
        phrases = union(_deserialize_transducers(cells), min_count).phrases()
        return pa.table({"path": phrases.spelled(), "count": phrases.weights})

    cells, num_ranges = (
        map_batches(repartition_if_small(texts), count_shards, _CELLS_SCHEMA),
        first_fan_out,
    )
    for fan_out in remaining_fan_outs:
        cells = _subdivide_ranges(
            scratch.store(cells),
            fan_out,
            math.ceil(total_bytes / num_ranges / sharding.shard_bytes),
        )
        num_ranges *= fan_out
    counts = map_groups(
        cells.repartition(num_ranges, "range_no"),
        ["range_no"],
        merge_counts,
        "path array<binary>, count long",
    )
    return (
        counts.groupBy("path")
        .agg(F.sum("count").alias("count"))
        .where(col("count") >= min_count)
    )


def lookup_phrase_counts(
    queries: DataFrame, counts: DataFrame, max_words: int
) -> DataFrame:
    """Add the ``count`` of each row's ``path`` by composing the paths with transducers built from ``counts``.

    The counts are hash-partitioned into transducers of bounded size. To handle skew, heavily queried transducers
    are replicated and their lookups are salted across the replicas.
    """
    spark, depth = queries.sparkSession, max_words + 1
    rows_per_task = get_rows_per_task(spark)
    bucket = pmod(
        xxhash64("path"),
        lit(max(get_parallelism(spark), math.ceil(counts.count() / rows_per_task))),
    )

    def build_transducer(rows: pa.Table) -> pa.Table:
        paths = WeightedPaths.of(
            rows["path"].combine_chunks(), depth + 1, rows["count"].to_numpy()
        )
        return pa.table(
            {
                "home": rows["home"][:1],
                "transducer": [Transducer.build(paths.sorted()).to_bytes()],
            }
        )

    def lookup_counts(rows: pa.Table, cells: pa.Table) -> pa.Table:
        path_counts = np.zeros(rows.num_rows, np.int64)
        for transducer in _deserialize_transducers(cells):
            path_counts = compose(
                WeightedPaths.of(
                    rows["whole"].combine_chunks(), depth + 1, path_counts
                ),
                transducer,
            )
        return rows.drop_columns(["home", "copy", "whole"]).append_column(
            "count", pa.array(path_counts)
        )

    # Terminate each path with an empty word so that a phrase's count is not added to the counts of its prefixes.
    terminated_path = concat("path", array(lit(b"")))
    bucketed_counts = counts.select(
        bucket.alias("home"), terminated_path.alias("path"), "count"
    )
    transducers = map_groups(
        bucketed_counts, ["home"], build_transducer, "home long, transducer binary"
    )
    bucketed_queries = queries.withColumn("home", bucket)
    replica_counts = bucketed_queries.groupBy("home").agg(
        ceil(count("*") / rows_per_task).alias("copies")
    )
    salt = pmod(xxhash64(*queries.columns), "copies")
    salted_queries = lookup_join(bucketed_queries, replica_counts, ["home"]).select(
        *queries.columns, "home", salt.alias("copy"), terminated_path.alias("whole")
    )
    replicas = transducers.join(replica_counts.hint("merge"), "home")
    replicas = replicas.select(
        "home", explode(sequence(lit(0), col("copies") - 1)).alias("copy"), "transducer"
    )
    schema = queries.withColumn("count", lit(0).cast("long")).schema
    return map_cogroups(
        salted_queries, replicas, ["home", "copy"], lookup_counts, schema
    )


def _extract_paths(shard: pa.Table, max_words: int) -> WeightedPaths:
    """Return one path per word: its language, then up to ``max_words`` words from that word to the next break."""
    texts = to_utf8_bytes(shard["text"])
    data = b"\n".join([b"", *texts, b""]).lower()
    byte_classes = np.frombuffer(data.translate(_BYTE_CLASSES), np.uint8)
    in_word = byte_classes == _WORD
    edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    tokens = binary_array(
        lengths_to_offsets(ends - starts), data.translate(None, _SPACES + _BREAKS)
    )
    vocabulary, labels = build_vocabulary(
        pa.concat_arrays([tokens, *shard["lang"].cast(pa.binary()).chunks])
    )

    is_segment_start = np.zeros(len(starts) + 1, bool)
    is_segment_start[
        np.searchsorted(starts, np.flatnonzero(byte_classes == _BREAK))
    ] = True
    words_per_text = np.diff(
        np.searchsorted(starts, lengths_to_offsets([len(text) + 1 for text in texts]))
    )
    label_rows = [
        np.repeat(labels[len(starts) :], words_per_text),
        labels[: len(starts)],
    ]
    for _ in range(1, max_words):
        label_rows.append(
            np.where(is_segment_start[1:], END_LABEL, np.roll(label_rows[-1], -1))
        )
    return WeightedPaths(
        vocabulary, np.stack(label_rows), np.ones(len(starts), np.int8)
    )


def _sample_range_boundaries(
    texts: DataFrame, max_words: int, num_ranges: int, total_bytes: int
) -> RangeBoundaries:
    """Return quantiles of a bounded sample of paths, taken at random offsets so that texts are weighted by length."""
    sample_size = _SAMPLES_PER_RANGE * num_ranges
    num_draws = floor(
        octet_length("text") * min(1.0, sample_size / total_bytes) + rand(0)
    ).cast("int")
    sampled_df = texts.withColumn("draws", num_draws).select(
        "lang", "text", explode(array_repeat(lit(0), "draws"))
    )
    excerpt = substr(
        "text", (rand(1) * length("text")).cast("int"), lit(32 * max_words)
    )
    excerpts = (
        sampled_df.select("lang", excerpt.alias("text"))
        .orderBy(rand(2))
        .limit(2 * sample_size)
        .toArrow()
    )
    sampled_paths = _extract_paths(excerpts, max_words).sorted()
    quantile_indices = (
        np.arange(1, num_ranges) * len(sampled_paths.weights) // num_ranges
    )
    return (
        sampled_paths.part(
            quantile_indices[quantile_indices < len(sampled_paths.weights)]
        )
        .spelled()
        .to_pylist()
    )


def _partition_by_range(
    paths: WeightedPaths, boundaries: RangeBoundaries, first_range: int
) -> pa.Table:
    """Split sorted paths at ``boundaries``, returning a transducer and a sampled ``probe`` path per non-empty range."""
    num_paths = len(paths.weights)
    vocabulary = paths.words

    def get_path(index: int) -> list[bytes]:
        return [
            vocabulary[label].as_py()
            for label in paths.labels[:, index].tolist()
            if label != END_LABEL
        ]

    offsets = [
        0,
        *(
            bisect_left(range(num_paths), boundary, key=get_path)
            for boundary in boundaries
        ),
        num_paths,
    ]
    rng = np.random.default_rng(offsets)
    cells = [
        {
            "range_no": first_range + i,
            "probe": get_path(rng.integers(start, end)),
            "transducer": Transducer.build(paths.part(slice(start, end))).to_bytes(),
        }
        for i, (start, end) in enumerate(pairwise(offsets))
        if start < end
    ]
    return pa.Table.from_pylist(cells, _CELLS_ARROW_SCHEMA)


def _subdivide_ranges(cells: DataFrame, fan_out: int, num_merges: int) -> DataFrame:
    """Merge each range's transducers into ``num_merges`` larger ones and split those at quantiles of its probes."""
    range_sizes = cells.groupBy("range_no").count()
    sampled_df = cells.drop("transducer").join(range_sizes, "range_no")
    sampled_df = sampled_df.where(rand(0) * col("count") < _SAMPLES_PER_RANGE * fan_out)
    probes = sampled_df.groupBy("range_no").agg(
        sort_array(collect_list("probe")).alias("probes")
    )
    quantiles = expr(
        f"transform(sequence(1L, {fan_out - 1}), n -> probes[int(n * size(probes) div {fan_out})])"
    )
    # Materialize so that every merge of a range sees the same boundaries, even if a lost task is retried.
    boundaries = materialize(probes.select("range_no", quantiles.alias("fences")))

    def merge_and_split(group_cells: pa.Table, group_boundaries: pa.Table) -> pa.Table:
        if not group_cells.num_rows:
            return _CELLS_ARROW_SCHEMA.empty_table()
        return _partition_by_range(
            union(_deserialize_transducers(group_cells)).paths(),
            group_boundaries["fences"][0].as_py(),
            group_cells["range_no"][0].as_py() * fan_out,
        )

    keys = ["range_no", "merge"]
    num_tasks = max(1, boundaries.count() * num_merges // _MERGES_PER_TASK)
    salted_cells = cells.withColumn(
        "merge", pmod(xxhash64("transducer"), lit(num_merges))
    )
    replicated_boundaries = boundaries.withColumn(
        "merge", explode(sequence(lit(0).cast("long"), lit(num_merges - 1)))
    )
    return map_cogroups(
        salted_cells.repartition(num_tasks, *keys),
        replicated_boundaries.repartition(num_tasks, *keys),
        keys,
        merge_and_split,
        _CELLS_SCHEMA,
    )


def _deserialize_transducers(cells: pa.Table) -> list[Transducer]:
    return [
        Transducer.from_bytes(serialized.as_buffer())
        for serialized in cells["transducer"]
    ]
