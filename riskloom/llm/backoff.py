"""Language-model scoring with Stupid Backoff (Brants et al., 2007), using corpus-wide n-gram counts.

Document n-grams are joined to hash-partitioned count tables. This produces one row per word, with the counts of
the n-grams ending at that word and of their contexts. The rows are then scored and aggregated by document.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    log10,
    try_divide,
    when,
)

from riskloom.arrow import to_arrow_schema_from_ddl, map_cogroups
from riskloom.llm.counting import BLOCK_BYTES, partition_into_blocks, read_block
from riskloom.llm.ngram_tables import (
    count_ngrams,
    count_in_other_blocks,
    lookup_table_counts,
    get_counts_per_word,
)
from riskloom.runtime import materialize
from riskloom.sources.scratch import ScratchDir

_BATCH_WORDS = 1 << 15


def compute_backoff_scores(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    order: int = 3,
    penalty: float = 0.4,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score how predictable each document is given the n-gram counts of a corpus.

    Text is tokenized on ASCII whitespace, with A-Z lower-cased. A word's score is ``count(context, word) /
    count(context)`` for the longest context of up to ``order - 1`` words it was seen with, multiplied by
    ``penalty`` for each backoff step. The count of the empty context is the total word count. An unknown word is
    scored as if seen once, with one extra penalty. Rare n-grams are not pruned. N-grams are identified by
    64-bit hashes regardless of corpus size, and ``block_bytes`` affects only the execution plan.

    Counts come from ``corpus``. If it is omitted, each document is scored against all *other* documents in
    ``docs`` (leave-one-out), because including its own counts would mark all of its n-grams as seen.

    Returns ``doc_id``, ``n_words``, ``n_backed_off`` (words that backed off or are unknown),
    ``n_unknown``, ``log10_score`` (summed over words), ``mean_log10_score`` and ``perplexity``. The last two are
    null for documents with no words, including those with null text. Duplicate ids are resolved by keeping the
    lexicographically greatest text, and rows with a null id are dropped.
    """
    _validate_params(order, penalty)
    with ScratchDir(docs.sparkSession, "backoff") as scratch:
        if corpus is not None:
            counts = scratch.store(count_ngrams(corpus, order, block_bytes))
            return compute_scores_from_counts(docs, counts, order, penalty, block_bytes)
        blocks, n_blocks, _ = partition_into_blocks(docs, block_bytes)
        joined = count_in_other_blocks(blocks, n_blocks, order, scratch)
        return materialize(
            _aggregate_scores(
                _explode_word_counts(blocks, joined, order, with_neighbours=True),
                order,
                penalty,
            )
        )


def compute_scores_from_counts(
    docs: DataFrame,
    counts: DataFrame,
    order: int = 3,
    penalty: float = 0.4,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Like ``compute_backoff_scores``, using a stored ``count_ngrams`` table that should cover lengths up to ``order``.

    Counts for the same n-gram are summed, so a model can be extended by unioning it with a new corpus's table.
    """
    _validate_params(order, penalty)
    blocks, n_blocks, _ = partition_into_blocks(docs, block_bytes)
    with ScratchDir(docs.sparkSession, "backoff") as scratch:
        joined = lookup_table_counts(blocks, n_blocks, order, counts, scratch)
        return materialize(
            _aggregate_scores(
                _explode_word_counts(blocks, joined, order, with_neighbours=False),
                order,
                penalty,
            )
        )


def _validate_params(order: int, penalty: float) -> None:
    if order < 1 or not 0 < penalty <= 1:
        raise ValueError(
            "The order must be at least 1, and the penalty above 0 and at most 1."
        )


def _explode_word_counts(
    blocks: DataFrame, joined: DataFrame, order: int, with_neighbours: bool
) -> DataFrame:
    """Return one row per word, with ``count<n>`` for the n-gram ending at it and ``context<n>`` for that n-gram's prefix.

    ``reach`` is the longest n-gram length available at that position. A document with no words gets one row of nulls.
    """
    ngram_sizes = range(1, order + 1)
    column_names = [
        "doc_id",
        "reach",
        *(f"count{n}" for n in ngram_sizes),
        *(f"context{n}" for n in ngram_sizes),
    ]
    schema = ", ".join(f"{name} long" for name in column_names)
    arrow_schema = to_arrow_schema_from_ddl(schema)

    def explode_block(block: pa.Table, matched_counts: pa.Table) -> pa.Table:
        doc_ids, words = read_block(block)
        counts = get_counts_per_word(words, order, matched_counts, with_neighbours)
        context_counts = [counts[0], *np.roll(counts[1:-1], 1, axis=1)]
        max_orders = np.minimum(words.places + 1, order)
        rows = pa.table(
            [doc_ids[words.owners], max_orders, *counts[1:], *context_counts],
            schema=arrow_schema,
        )
        rows = pa.concat_tables(
            [rows, pa.table({"doc_id": doc_ids[words.lengths == 0]})],
            promote_options="default",
        )
        return pa.Table.from_batches(rows.to_batches(_BATCH_WORDS), arrow_schema)

    return map_cogroups(blocks, joined, ["block"], explode_block, schema)


def _aggregate_scores(word_counts: DataFrame, order: int, penalty: float) -> DataFrame:
    matched_order = lit(0)
    frequency = 1 / greatest("context1", lit(1))
    for n in range(1, order + 1):
        count = col(f"count{n}")
        matched_order = when(count > 0, n).otherwise(matched_order)
        frequency = when(count > 0, count / greatest(f"context{n}", count)).otherwise(
            frequency
        )
    backoff_steps = col("reach") - matched_order
    doc_totals = word_counts.groupBy("doc_id").agg(
        F.count("reach").alias("n_words"),
        count_if(backoff_steps > 0).alias("n_backed_off"),
        count_if(col("count1") == 0).alias("n_unknown"),
        coalesce(
            F.sum(log10(frequency) + backoff_steps * math.log10(penalty)), lit(0.0)
        ).alias("log10_score"),
    )
    mean_score = try_divide("log10_score", "n_words")
    return doc_totals.withColumns(
        {"mean_log10_score": mean_score, "perplexity": F.pow(10.0, -mean_score)}
    )
