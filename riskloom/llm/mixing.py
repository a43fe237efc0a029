"""Mix the sources of a corpus according to target weights, producing shuffled, equally sized shards.

Each source's documents form a stream in seeded random order, which is repeated as needed and truncated exactly
at the source's target. The stream is split into blocks with a fixed word count, and each document belongs to the
block in which it starts. A multivariate-hypergeometric splitting tree assigns the blocks to shards. These steps
shuffle only ids and sizes; document text is not shuffled until the shards are written.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    least,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_count,
    regexp_extract_all,
    rint,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from riskloom.arrow import map_batches, create_small_dataframe
from riskloom.llm.corpus import (
    WORD_PATTERN,
    drop_null_ids,
    deduplicate_by_id,
    text_or_empty,
)
from riskloom.llm.splitting_tree import get_shard_blocks
from riskloom.runtime import materialize, get_parallelism

Weights = Mapping[str | None, float] | Callable[[Sequence[str | None]], Sequence[float]]

MAX_SOURCES = 100_000

_TARGETS_SCHEMA = (
    "source string, source_no int, source_size long, weight double, target double"
)
_SLICES_PER_TASK = 4


@dataclass(frozen=True)
class MixResult:
    """Output DataFrames of ``mix_sources``.

    ``sources``: one row per source, with ``source``, ``source_no``, ``source_size``, ``weight`` and ``target``.
    Sizes and targets are in words.
    ``documents``: one row per document, with ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and
    ``taken``, the number of words sampled from it, including repeats.
    ``draws``: the read plan, to be ordered by ``shard``, ``block`` and ``offset``. Each row has a ``doc_id``, its
    zero-based ``epoch`` and the number of ``words`` to read. This is the whole document unless ``is_cut`` is true,
    which can happen for the draw that reaches a source's target.
    """

    sources: DataFrame
    documents: DataFrame
    draws: DataFrame


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_repeats: int = 3,
    block_words: int = 2048,
    shard_words: int = 1 << 22,
    seed: int = 0,
) -> MixResult:
    """Sample ``budget_share`` times the corpus word count, allocated across sources by weight.

    Words are separated by ASCII whitespace. ``weights`` is either a mapping from source to weight (missing sources
    get zero) or a function that takes all sources (sorted by code point, null last) and returns their weights.
    Each target is capped at ``max_repeats`` times the source's size, and the excess is redistributed to the other
    sources. Each source contributes exactly its target, rounded to the nearest word.

    A null source is treated as a separate source, and at most ``MAX_SOURCES`` sources are supported. Documents
    with no words are never sampled. Rows are deduplicated by id, keeping the longest text. The result depends only
    on the rows and the arguments, not on row order or partitioning. Malformed UTF-8 in a source name is read as
    the Unicode replacement character.
    """
    if budget_share < 0 or min(max_repeats, block_words, shard_words) < 1:
        raise ValueError(
            "The budget must not be negative, and repeats, blocks and shards must be at least 1."
        )
    spark = docs.sparkSession
    doc_sizes = materialize(_sizes(docs))
    plan = _plan_sources(doc_sizes, weights, budget_share, max_repeats)
    sources = create_small_dataframe(spark, plan, _TARGETS_SCHEMA)
    source_lookup = broadcast(sources.withColumnRenamed("source", "name"))
    doc_targets = doc_sizes.join(
        source_lookup, col("source").eqNullSafe(col("name"))
    ).drop("name")

    target_words = np.array([round(source["target"]) for source in plan], np.int64)
    schedule = _schedule_blocks(
        spark,
        -(-target_words // block_words),
        math.ceil(target_words.sum() / shard_words),
        seed,
    )
    draws = _build_draws(
        _assign_stream_offsets(doc_targets, seed), schedule, block_words
    )
    return MixResult(sources, _add_sampled_word_counts(doc_targets, draws), draws)


def materialize_mix(
    docs: DataFrame, draws: DataFrame, length_column: str | None = None
) -> DataFrame:
    """Join each draw to its row in ``docs``, partitioned by shard and sorted within each shard.

    Each text has exactly the draw's number of ``words``. If given, ``length_column`` is recomputed for truncated
    texts. Columns in ``draws`` replace any columns of the same name in ``docs``.
    """
    draw_columns = [name for name in draws.columns if name != "doc_id"]
    mixed_df = (
        deduplicate_by_id(docs, _dedup_priority())
        .drop(*draw_columns)
        .join(draws, "doc_id")
    )
    words_with_whitespace = regexp_extract_all(
        "text", lit(rf"\G[\x20\x09-\x0D]*+{WORD_PATTERN}"), 0
    )
    truncated_text = array_join(
        F.slice(words_with_whitespace, 1, col("words").cast("int")), ""
    )
    overrides = {"text": truncated_text, length_column: length(truncated_text)}
    mixed_df = mixed_df.withColumns(
        {
            name: when(col("is_cut"), overrides[name]).otherwise(col(name))
            for name in mixed_df.columns
            if name in overrides
        }
    )
    return mixed_df.repartition("shard").sortWithinPartitions(
        "shard", "block", "offset"
    )


def compute_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], budget: Fraction, max_repeats: int
) -> list[float]:
    """Allocate ``budget`` by weight in exact arithmetic, capping each source at ``max_repeats`` times its size."""
    exact_weights = [Fraction(weight) for weight in weights]
    if len(exact_weights) != len(sizes) or any(weight < 0 for weight in exact_weights):
        raise ValueError("Every source needs a weight that is not negative.")
    targets = [0.0] * len(sizes)
    remaining_weight = sum(exact_weights)
    nonzero_indices = [i for i, weight in enumerate(exact_weights) if weight]
    for i in sorted(nonzero_indices, key=lambda i: sizes[i] / exact_weights[i]):
        target = min(
            budget * exact_weights[i] / remaining_weight, max_repeats * sizes[i]
        )
        targets[i] = float(target)
        budget = budget - target
        remaining_weight = remaining_weight - exact_weights[i]
    return targets


def _dedup_priority() -> Column:
    """Return the sort key for rows with the same id: text length, then arbitrary but deterministic tie-breakers."""
    text = text_or_empty()
    source = make_valid_utf8(col("source").cast("string"))
    return struct(
        octet_length(text).alias("bytes"),
        xxhash64(text).alias("hash"),
        source.alias("source"),
    )


def _sizes(docs: DataFrame) -> DataFrame:
    row_struct = _dedup_priority().withField(
        "size", regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")
    )
    sized_df = drop_null_ids(docs).select(
        col("doc_id").cast("long").alias("doc_id"), row_struct.alias("row")
    )
    return (
        sized_df.groupBy("doc_id")
        .agg(F.max("row").alias("row"))
        .select("doc_id", "row.size", "row.source")
    )


def _plan_sources(
    doc_sizes: DataFrame, weights: Weights, budget_share: float, max_repeats: int
) -> list[dict]:
    source_sizes = dict(
        doc_sizes.groupBy("source").agg(F.sum("size")).take(MAX_SOURCES + 1)
    )
    if len(source_sizes) > MAX_SOURCES:
        raise ValueError(
            f"A mix takes at most {MAX_SOURCES} sources; gather the small ones under common names."
        )
    names = sorted(source_sizes, key=lambda name: (name is None, name))
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    budget = Fraction(budget_share) * sum(source_sizes.values())
    targets = compute_capped_targets(
        [source_sizes[name] for name in names], source_weights, budget, max_repeats
    )
    return [
        {
            "source": name,
            "source_no": i,
            "source_size": source_sizes[name],
            "weight": float(weight),
            "target": target,
        }
        for i, (name, weight, target) in enumerate(zip(names, source_weights, targets))
    ]


def _assign_stream_offsets(df: DataFrame, seed: int) -> DataFrame:
    """Add ``start``, the number of words that precede each document in its source's stream.

    The stream is ordered by a hash of the id. The leading hash bits split every source, however large, into slices.
    Running totals are computed separately for each slice and offset by the totals of the preceding slices.
    """
    slice_bits = (_SLICES_PER_TASK * get_parallelism(df.sparkSession)).bit_length()
    sort_key = xxhash64(lit(seed), "doc_id")
    df = df.withColumns(
        {"turn": sort_key, "slice": shiftright(sort_key, 64 - slice_bits)}
    )

    source_window = Window.partitionBy("source_no").orderBy("slice")
    slices = df.groupBy("source_no", "slice").agg(F.sum("size").alias("words"))
    slices = slices.select(
        "source_no",
        "slice",
        (F.sum("words").over(source_window) - col("words")).alias("base"),
    )
    slice_window = Window.partitionBy("source_no", "slice").orderBy("turn", "doc_id")
    start = col("base") + F.sum("size").over(slice_window) - col("size")
    return df.join(slices, ["source_no", "slice"]).withColumn("start", start)


def _schedule_blocks(
    spark: SparkSession, blocks_per_source: np.ndarray, num_shards: int, seed: int
) -> DataFrame:
    """Assign every source block to a ``shard`` and to a position, ``block``, within that shard."""

    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (
            shard_id for batch in batches for shard_id in batch["id"].to_pylist()
        ):
            sources, blocks = get_shard_blocks(
                blocks_per_source, num_shards, shard, seed
            )
            positions = {
                "shard": np.full(len(blocks), shard),
                "block": np.arange(len(blocks)),
            }
            yield pa.record_batch(
                {
                    "source_no": sources.astype(np.int32),
                    "source_block": blocks,
                    **positions,
                }
            )

    shard_ids = spark.range(
        num_shards, numPartitions=max(1, min(num_shards, get_parallelism(spark)))
    )
    return map_batches(
        shard_ids,
        assign_blocks,
        "source_no int, source_block long, shard long, block long",
    )


def _build_draws(
    doc_offsets: DataFrame, schedule: DataFrame, block_words: int
) -> DataFrame:
    remaining_words = rint("target").cast("long") - col("start")
    sampled_df = doc_offsets.withColumn("room", remaining_words).where(
        (col("size") > 0) & (col("room") > 0)
    )
    draws = sampled_df.withColumn(
        "epoch", explode(sequence(lit(0), expr("int((room - 1) div source_size)")))
    )
    epoch_offset = col("epoch") * col("source_size")
    draws = draws.select(
        "doc_id",
        "source_no",
        "epoch",
        (epoch_offset + col("start")).alias("position"),
        least("size", col("room") - epoch_offset).alias("words"),
        (col("size") > col("room") - epoch_offset).alias("is_cut"),
    ).withColumns(
        {
            "source_block": expr(f"position div {block_words}"),
            "offset": col("position") % block_words,
        }
    )
    scheduled_draws = draws.join(schedule.hint("merge"), ["source_no", "source_block"])
    return scheduled_draws.select(
        "shard", "block", "offset", "doc_id", "epoch", "words", "is_cut"
    )


def _add_sampled_word_counts(doc_targets: DataFrame, draws: DataFrame) -> DataFrame:
    sampled_counts = draws.groupBy("doc_id").agg(F.sum("words").alias("taken"))
    return doc_targets.join(sampled_counts, "doc_id", "left").select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        coalesce("taken", lit(0)).alias("taken"),
    )
