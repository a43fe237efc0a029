"""Exact token counts, aggregated into a length histogram that can be queried for any context limit.

The corpus is tokenized once and only ``(length, document count)`` pairs are shuffled. The histogram stays small:
``n`` distinct lengths require about ``n * n / 2`` tokens, so even 100 trillion tokens yield under 15 million rows.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, expr, lit, shiftright, when

from riskloom.arrow import map_batches
from riskloom.llm.corpus import decode_texts, split_batches, text_or_empty
from riskloom.runtime import materialize, repartition_if_small

# Default pre-tokenization regex for byte-pair encoding; tiktoken rank files do not include one.
BYTE_PAIR_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_BAND_BITS = 10
_LONG_PIECE_THRESHOLD = 20_000


@dataclass(frozen=True)
class Vocabulary:
    """The content of a tokenizer file: ``.tiktoken`` ranks, a ``.json`` tokenizer or a SentencePiece ``.model``."""

    kind: str
    content: bytes = field(repr=False)
    pattern: str = BYTE_PAIR_PATTERN

    @classmethod
    def load(cls, path: str, pattern: str = BYTE_PAIR_PATTERN) -> Vocabulary:
        """Read a tokenizer file on the driver; executors do not need a local copy."""
        if Path(path).suffix not in _ENCODER_BUILDERS:
            raise ValueError(
                f"A tokenizer file must end in one of {', '.join(_ENCODER_BUILDERS)}: {path}"
            )
        return cls(Path(path).suffix, Path(path).read_bytes(), pattern)


def compute_token_lengths(
    docs: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and ``n_tokens`` for every row. Special tokens are neither added nor recognised."""
    texts_df = docs.select(*keep, text_or_empty().alias("text"))
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _get_encoder(broadcast_vocabulary.value)
        for batch in split_batches(batches):
            lengths = pa.array(
                [len(encode(text)) for text in decode_texts(batch["text"])], pa.int64()
            )
            yield batch.append_column("n_tokens", lengths).drop_columns("text")

    return map_batches(
        repartition_if_small(texts_df),
        count_tokens,
        texts_df.drop("text").schema.add("n_tokens", "long"),
    )


def compute_length_histogram(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return one row per distinct length ``n_tokens``, with statistics for a context limit of that length.

    All rows are counted, including duplicates and rows without an ID; null text has length 0. Malformed
    UTF-8 is encoded as the replacement character.

    ``n_docs`` is the number of documents of this length. ``docs_longer`` and ``tokens_longer`` are suffix sums over
    greater lengths. ``quantile`` is the fraction of documents that fit, and ``truncated_tokens`` is the total after
    truncating every document to this length. ``total_docs`` and ``total_tokens`` are the same in all rows.
    """
    counts_df = (
        compute_token_lengths(docs, vocabulary, keep=())
        .groupBy("n_tokens")
        .agg(count("*").alias("n_docs"))
    )
    banded_df = materialize(counts_df).withColumn(
        "band", shiftright("n_tokens", _BAND_BITS)
    )
    token_count = col("n_tokens") * col("n_docs")

    # Compute suffix sums per length band, so only the band totals (~1000x fewer rows) need an unpartitioned window.
    band_totals_df = banded_df.groupBy("band").agg(
        F.sum("n_docs").alias("docs"), F.sum(token_count).alias("tokens")
    )
    desc_window = Window.orderBy(desc("band"))
    global_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    band_totals_df = band_totals_df.select(
        "band",
        (F.sum("docs").over(desc_window) - col("docs")).alias("docs_above"),
        (F.sum("tokens").over(desc_window) - col("tokens")).alias("tokens_above"),
        F.sum("docs").over(global_window).alias("total_docs"),
        F.sum("tokens").over(global_window).alias("total_tokens"),
    )
    band_window = Window.partitionBy("band").orderBy(desc("n_tokens"))
    suffix_sums_df = banded_df.join(band_totals_df, "band").select(
        "n_tokens",
        "n_docs",
        (col("docs_above") + F.sum("n_docs").over(band_window) - col("n_docs")).alias(
            "docs_longer"
        ),
        (
            col("tokens_above") + F.sum(token_count).over(band_window) - token_count
        ).alias("tokens_longer"),
        "total_docs",
        "total_tokens",
    )
    return suffix_sums_df.withColumns(
        {
            "quantile": expr("(total_docs - docs_longer) / total_docs"),
            "truncated_tokens": expr(
                "total_tokens - tokens_longer + n_tokens * docs_longer"
            ),
        }
    )


def compute_truncation_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Count the truncated documents, retained tokens and dropped tokens for each context limit."""
    limit = col("context_limit")
    exploded_df = histogram.withColumn(
        "context_limit", explode(lit(sorted(set(limits))).cast("array<long>"))
    )
    # The smallest length above a limit has the largest suffix sums of all lengths above it, so max() selects it.
    exceeds_limit = col("n_tokens") > limit
    totals_df = exploded_df.groupBy("context_limit", "total_tokens").agg(
        F.max(when(exceeds_limit, expr("docs_longer + n_docs")).otherwise(0)).alias(
            "docs_cut"
        ),
        F.max(
            when(exceeds_limit, expr("tokens_longer + n_docs * n_tokens")).otherwise(0)
        ).alias("tokens_beyond"),
    )
    tokens_lost = col("tokens_beyond") - limit * col("docs_cut")
    tokens_kept = col("total_tokens") - tokens_lost
    return totals_df.select(
        limit,
        "docs_cut",
        tokens_kept.alias("tokens_kept"),
        tokens_lost.alias("tokens_lost"),
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return, for each probability (``share``) in [0, 1], the smallest ``n_tokens`` covering that fraction of documents."""
    exploded_df = histogram.withColumn(
        "share",
        explode(lit(sorted(set(map(float, probabilities)))).cast("array<double>")),
    )
    return (
        exploded_df.where(col("quantile") >= col("share"))
        .groupBy("share")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )


def _build_tiktoken_encoder(vocabulary: Vocabulary) -> Callable[[str], Sequence[int]]:
    import regex
    import tiktoken

    lines = map(bytes.split, vocabulary.content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
    encoding = tiktoken.Encoding(
        "ranks", pat_str=vocabulary.pattern, mergeable_ranks=ranks, special_tokens={}
    )

    def encode(text: str) -> Sequence[int]:
        """Encode text, falling back to Python BPE when a long piece (e.g. whitespace) could overflow tiktoken's regex stack."""
        pieces = (
            [match[0] for match in regex.finditer(vocabulary.pattern, text)]
            if len(text) > _LONG_PIECE_THRESHOLD
            else []
        )
        if all(len(piece) <= _LONG_PIECE_THRESHOLD for piece in pieces):
            return encoding.encode_ordinary(text)
        tokens_by_piece = {
            piece: _byte_pair_encode(piece.encode(), ranks) for piece in set(pieces)
        }
        return [token for piece in pieces for token in tokens_by_piece[piece]]

    return encode


def _byte_pair_encode(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Byte-pair encode ``piece`` using a heap, merging the lowest-ranked adjacent pair first and the leftmost on ties."""
    if piece in ranks:
        return [ranks[piece]]
    end_by_start = {pos: pos + 1 for pos in range(len(piece))}
    start_by_end = list(range(-1, len(piece)))
    heap = []

    def enqueue_merge(start: int) -> None:
        end = end_by_start.get(end_by_start.get(start))
        if end and piece[start:end] in ranks:
            heapq.heappush(heap, (ranks[piece[start:end]], start, end))

    for pos in range(len(piece)):
        enqueue_merge(pos)
    while heap:
        _, start, end = heapq.heappop(heap)
        if end_by_start.get(end_by_start.get(start)) == end:
            del end_by_start[end_by_start[start]]
            end_by_start[start], start_by_end[end] = end, start
            enqueue_merge(start)
            enqueue_merge(start_by_end[start])
    return [ranks[piece[start:end]] for start, end in end_by_start.items()]


def _build_huggingface_encoder(
    vocabulary: Vocabulary,
) -> Callable[[str], Sequence[int]]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(vocabulary.content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: tokenizer.encode(text, add_special_tokens=False)


def _build_sentencepiece_encoder(
    vocabulary: Vocabulary,
) -> Callable[[str], Sequence[int]]:
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=vocabulary.content).encode


# Each builder imports its library lazily, so only the one in use has to be installed.
_ENCODER_BUILDERS = {
    ".tiktoken": _build_tiktoken_encoder,
    ".json": _build_huggingface_encoder,
    ".model": _build_sentencepiece_encoder,
}


@lru_cache(maxsize=1)
def _get_encoder(vocabulary: Vocabulary) -> Callable[[str], Sequence[int]]:
    """Return the encoder, cached so that it is built once per worker process rather than once per task."""
    return _ENCODER_BUILDERS[vocabulary.kind](vocabulary)
