"""Detect benchmark contamination in training documents using SimHash over item-sized windows.

Spark weights the benchmark items and splits them into shards of bounded size. Each shard is broadcast and the
documents are searched map-side, so no text is shuffled. A window has as many shingles as an item, or fewer at the
end of the text, and starts at a shingle that occurs in an item of that size. Its fingerprint is looked up in a
multi-index that returns every item within the Hamming radius, and each candidate pair is verified exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, count_distinct, lit, log2, pmod, xxhash64

from riskloom.arrow import to_arrow_schema_from_ddl, map_batches, create_small_dataframe
from riskloom.llm.corpus import (
    decode_texts,
    select_id_and_text,
    filter_by_ids,
    split_batches,
    text_or_empty,
)
from riskloom.llm.hashing import RaggedHashes, hash_shingles, is_run_start
from riskloom.llm.item_windows import (
    ItemIndex,
    ItemBatch,
    WindowMatches,
    Matching,
    hash_normalized_words,
)
from riskloom.operators.skew import lookup_join
from riskloom.runtime import materialize, short_lived_broadcast, repartition_if_small
from riskloom.sources.scratch import ScratchDir

_LEAKS_SCHEMA = (
    "doc_id long, item_id long, start_word long, end_word long, similarity double"
)
_MAX_WEIGHT = 64


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: Matching = Matching(),
    shingles_per_shard: int = 1_000_000,
) -> DataFrame:
    """Return one row for each document and each ``benchmark`` item (``item_id``, ``text``) that it contains.

    The output has ``doc_id``, ``item_id``, and the ``similarity``, ``start_word`` and ``end_word`` (zero-based, end
    exclusive) of the best window, with ties going to the earliest. Matching ignores case, punctuation and
    whitespace. In scripts written without spaces, each character is treated as a word.

    An item shingle that occurs in ``n`` distinct items has weight ``1 / (1 + log2(n))``, which down-weights shared
    question templates. All other shingles in a window have weight 1. Items with a null id or no words never match,
    and duplicate items count once. Each document row is searched independently. Malformed UTF-8 is decoded as the
    replacement character. The corpus is scanned once per ``shingles_per_shard`` benchmark shingles.
    """
    spark = docs.sparkSession
    texts = repartition_if_small(select_id_and_text(docs))
    with ScratchDir(spark, "leaks") as scratch:
        shingles = scratch.store(
            _add_shingle_weights(
                scratch.store(_explode_item_shingles(benchmark, matching))
            )
        )
        num_shards = math.ceil(shingles.count() / shingles_per_shard)
        results = [create_small_dataframe(spark, [], _LEAKS_SCHEMA)]
        for shard_id in range(num_shards):
            shard = shingles.where(
                pmod(xxhash64("item_id"), lit(num_shards)) == shard_id
            ).toArrow()
            if shard.num_rows:
                with short_lived_broadcast(
                    spark,
                    [ItemIndex(items, matching) for items in _iter_item_batches(shard)],
                ) as indexes:
                    results.append(scratch.store(_search_indexes(texts, indexes)))
        return materialize(reduce(DataFrame.union, results))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: Matching = Matching()
) -> DataFrame:
    """Drop every row whose ``doc_id`` is null or matched a benchmark item, preserving all columns."""
    return filter_by_ids(docs, find_leaks(docs, benchmark, matching), "left_anti")


def _explode_item_shingles(benchmark: DataFrame, matching: Matching) -> DataFrame:
    """Explode distinct items into one row per shingle position. The ``wording`` hash distinguishes texts sharing an id."""
    items = benchmark.select(
        col("item_id").cast("long").alias("item_id"), text_or_empty().alias("text")
    )
    items = items.dropna().distinct().withColumn("wording", xxhash64("text"))

    def explode_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = hash_normalized_words(decode_texts(batch["text"]))
            widths = matching.widths(words.lengths)
            for width in np.unique(widths).tolist():
                shingles = hash_shingles(
                    words.where(widths[words.owners] == width), width
                )
                rows = batch.select(["item_id", "wording"]).append_column(
                    "width", pa.array(widths)
                )
                rows = rows.take(shingles.owners).append_column(
                    "place", pa.array(shingles.places)
                )
                yield rows.append_column(
                    "shingle", pa.array(shingles.values.view(np.int64))
                )

    return map_batches(
        items,
        explode_partition,
        "item_id long, wording long, width long, place long, shingle long",
    )


def _add_shingle_weights(shingles: DataFrame) -> DataFrame:
    weight = ceil(_MAX_WEIGHT / (1 + log2(count_distinct("wording"))))
    return lookup_join(
        shingles, shingles.groupBy("shingle").agg(weight.alias("weight")), ["shingle"]
    )


def _iter_item_batches(shard: pa.Table) -> Iterator[ItemBatch]:
    shard = shard.sort_by(
        [(name, "ascending") for name in ("item_id", "wording", "place")]
    )
    for width in shard["width"].unique().to_pylist():
        rows = shard.filter(pc.equal(shard["width"], width))
        starts = np.flatnonzero(rows["place"].to_numpy() == 0)
        shingles = RaggedHashes(
            rows["shingle"].to_numpy().view(np.uint64), np.append(starts, rows.num_rows)
        )
        yield ItemBatch(
            width,
            rows["item_id"].to_numpy()[starts],
            shingles,
            rows["weight"].to_numpy(),
            _MAX_WEIGHT,
        )


def _search_indexes(texts: DataFrame, indexes: Broadcast) -> DataFrame:
    arrow_schema = to_arrow_schema_from_ddl(_LEAKS_SCHEMA)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = hash_normalized_words(decode_texts(batch["text"]))
            for index in indexes.value:
                if partial_matches := [
                    _select_best_matches(matches) for matches in index.match(words)
                ]:
                    best = _select_best_matches(
                        WindowMatches(*map(np.concatenate, zip(*partial_matches)))
                    )
                    id_columns = [
                        batch["doc_id"].take(best.texts),
                        index.items.ids[best.items],
                    ]
                    ends = best.starts + best.lengths + index.items.width - 1
                    yield pa.record_batch(
                        [*id_columns, best.starts, ends, best.similarities],
                        arrow_schema,
                    )

    return map_batches(texts, search_partition, _LEAKS_SCHEMA)


def _select_best_matches(matches: WindowMatches) -> WindowMatches:
    """Keep the most similar window for each (text, item) pair, breaking ties by earliest start."""
    order = np.lexsort(
        (matches.starts, -matches.similarities, matches.items, matches.texts)
    )
    best_indices = order[
        is_run_start(matches.texts[order]) | is_run_start(matches.items[order])
    ]
    return WindowMatches(*(column[best_indices] for column in matches))
