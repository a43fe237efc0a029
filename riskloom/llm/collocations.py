"""Collocation mining: rank phrases by their minimum Dice score over all two-way splits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    coalesce,
    col,
    concat,
    desc,
    lit,
    make_valid_utf8,
    pmod,
    posexplode,
    row_number,
    size,
    struct,
    when,
    xxhash64,
)

from riskloom.llm.corpus import text_or_empty
from riskloom.llm.phrase_counts import (
    ShardConfig,
    count_frequent_phrases,
    lookup_phrase_counts,
)
from riskloom.runtime import materialize, get_parallelism
from riskloom.sources.scratch import ScratchDir

UNKNOWN_LANGUAGE = "und"

_SCORE_SCALE = 1_000_000


def mine_collocations(
    docs: DataFrame,
    max_words: int = 4,
    min_count: int = 30,
    nested_percent: int = 80,
    top_k: int = 2000,
    sharding: ShardConfig = ShardConfig(),
) -> DataFrame:
    """Return the ``top_k`` phrases per ``lang``, with 1-based ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    Text has A-Z lower-cased and is split into segments on line breaks and ``.,;:!?``, then into words on spaces and
    tabs. ``n`` is the language's total word count. A candidate is a phrase of 2 to ``max_words`` words whose count
    ``a`` within segments, including overlaps, is at least ``min_count``. Each two-way split gives parts with counts
    ``l`` and ``r`` and the score ``2 a / (l + r)``, in integer millionths rounded down. The lowest-scoring split is
    used, with ties going to the first. A candidate is dropped if a longer candidate contains it and has at least
    ``nested_percent`` percent of its count. The rest are ordered by score descending, ``a`` descending, then phrase
    bytes. Words are compared by value rather than by hash, and all arithmetic is exact.

    All rows are counted, including duplicates and rows without an id, and texts are never truncated. Null text is
    treated as empty, a null language becomes "und", and malformed UTF-8 is read as the replacement character. Other
    columns are ignored. Languages with no candidates produce no rows, so empty input produces an empty result.
    """
    if max_words < 2 or min(min_count, top_k) < 1:
        raise ValueError(
            "Phrases need two words or more, a count of at least 1 and a place in the ranking."
        )
    texts = docs.select(
        make_valid_utf8(
            coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE))
        ).alias("lang"),
        make_valid_utf8(text_or_empty()).alias("text"),
    )
    with ScratchDir(docs.sparkSession, "phrases") as scratch:
        counts = scratch.store(
            count_frequent_phrases(texts, max_words, min_count, sharding, scratch)
        )
        return materialize(
            rank_phrases(counts, max_words, nested_percent, top_k, scratch)
        )


def rank_phrases(
    counts: DataFrame,
    max_words: int,
    nested_percent: int,
    top_k: int,
    scratch: ScratchDir,
) -> DataFrame:
    """Build the ``mine_collocations`` result from ``count_frequent_phrases`` output, which includes all subphrases."""
    parts = scratch.store(
        lookup_phrase_counts(
            _split_candidates(counts.where(size("path") > 2)), counts, max_words
        )
    )
    # A phrase nested in a longer candidate is also nested in one that is one word longer and at least as frequent.
    nested = parts.where(
        (size("path") > 2)
        & (100 * _as_decimal("a") >= nested_percent * _as_decimal("count"))
    )
    non_nested = _find_weakest_splits(parts).join(
        nested.select(col("path").alias("whole_path")), "whole_path", "left_anti"
    )

    words = col("whole_path").cast("array<string>")
    phrases = non_nested.withColumns(
        {"lang": words[0], "phrase": array_join(F.slice(words, 2, max_words), " ")}
    )
    lang_totals = counts.where(size("path") == 1).selectExpr(
        "string(path[0]) AS lang", "count AS n"
    )
    ranked = _top_k_per_language(phrases.drop("whole_path"), top_k)
    return ranked.join(lang_totals, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )


def _as_decimal(name: str) -> Column:
    return col(name).cast("decimal(20)")


def _split_candidates(candidates: DataFrame) -> DataFrame:
    """Split each candidate after every position ``k`` and return one row each for the left and right ``path``."""
    splits = candidates.selectExpr(
        "path AS whole_path", "count AS a", "explode(sequence(1, size(path) - 2)) AS k"
    )
    left = F.slice("whole_path", 1, col("k") + 1)
    right = concat(
        F.slice("whole_path", 1, 1),
        F.slice("whole_path", col("k") + 2, size("whole_path")),
    )
    return splits.select("*", posexplode(array(left, right)).alias("side", "path"))


def _find_weakest_splits(parts: DataFrame) -> DataFrame:
    side_counts = (
        F.max(when(col("side") == side, col("count"))).alias(name)
        for side, name in enumerate("lr")
    )
    splits = (
        parts.repartition("whole_path")
        .groupBy("whole_path", "a", "k")
        .agg(*side_counts)
    )
    score = call_function(
        "div", 2 * _SCORE_SCALE * _as_decimal("a"), _as_decimal("l") + _as_decimal("r")
    )
    weakest = splits.groupBy("whole_path", "a").agg(
        F.min(struct(score.alias("score"), "k", "l", "r")).alias("cut")
    )
    return weakest.select("whole_path", "a", "cut.l", "cut.r", "cut.score")


def _top_k_per_language(phrases: DataFrame, top_k: int) -> DataFrame:
    """Rank in two stages to handle language skew: only the top rows of each salt bucket reach the final ranking."""
    sort_keys = desc("score"), desc("a"), "phrase"
    salt = pmod(xxhash64("phrase"), lit(get_parallelism(phrases.sparkSession)))
    for window in (Window.partitionBy("lang", salt), Window.partitionBy("lang")):
        rank = row_number().over(window.orderBy(*sort_keys)).cast("long")
        phrases = phrases.withColumn("rank", rank).where(col("rank") <= top_k)
    return phrases
