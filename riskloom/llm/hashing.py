"""64-bit hashes of the words and word n-grams of a batch of texts."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Translation tables for bytes.translate. Any byte mapped to a space is a word delimiter.
WHITESPACE_TRANSLATION = bytes(
    32 if 9 <= byte <= 13 else byte for byte in range(256)
).lower()
PUNCTUATION_TRANSLATION = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class RaggedHashes(NamedTuple):
    """A ragged array of hashes per text: those of text ``i`` are ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each hash belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.lengths)

    @property
    def places(self) -> np.ndarray:
        """The position of each hash within its text."""
        return concat_ranges(np.zeros_like(self.lengths), self.lengths)

    def where(self, mask: np.ndarray) -> RaggedHashes:
        return RaggedHashes(self.values[mask], lengths_to_offsets(mask)[self.bounds])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading zero."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def find(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search a sorted, non-empty ``table``, returning an index for each value and whether it was found."""
    indices = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return indices, table[indices] == values


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every input bit affects every output bit."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def to_utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def hash_words(
    texts: Sequence[bytes], translation_table: bytes = WHITESPACE_TRANSLATION
) -> RaggedHashes:
    """Return one hash per word. Words are read in 8-byte chunks, and every byte contributes to the hash."""
    data = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
    in_word = np.frombuffer(data, np.uint8) != 32
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts, ends = boundaries[::2], boundaries[1::2]
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)

    def hash_chunk(offset: np.ndarray, end: np.ndarray) -> np.ndarray:
        remaining = end - offset
        return mix64(
            (uint64_view[offset] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.astype(np.uint64) * _HASH_MULTIPLIER
        )

    values = hash_chunk(starts, ends)
    long_words = np.flatnonzero(ends - starts > 8)
    extra_chunks = (ends[long_words] - starts[long_words] - 1) // 8
    word_idx = np.repeat(long_words, extra_chunks)
    np.add.at(
        values,
        word_idx,
        hash_chunk(
            starts[word_idx]
            + 8 * concat_ranges(np.ones_like(extra_chunks), extra_chunks),
            ends[word_idx],
        ),
    )
    return RaggedHashes(
        values,
        np.searchsorted(starts, lengths_to_offsets([len(text) + 1 for text in texts])),
    )


def hash_ngrams(words: RaggedHashes, order: int) -> np.ndarray:
    """Return a matrix whose row ``n - 1`` hashes the n-gram ending at each word, padded at the start of a text."""
    ngrams = np.empty((order, len(words.values)), np.uint64)
    ngrams[0] = mix64(words.values)
    text_starts = words.bounds[:-1][words.lengths > 0]
    for row in range(1, order):
        context = np.roll(ngrams[row - 1], 1)
        context[text_starts] = row
        ngrams[row] = mix64(context * _HASH_MULTIPLIER + words.values)
    return ngrams


def hash_shingles(
    words: RaggedHashes, width: int, keep_short: bool = False
) -> RaggedHashes:
    """Hash every ``width``-word shingle, in text order. With ``keep_short``, a shorter text yields one shingle."""
    mask = words.places >= width - 1
    if keep_short:
        mask[words.bounds[1:][words.lengths > 0] - 1] = True
    return RaggedHashes(hash_ngrams(words, width)[-1], words.bounds).where(mask)


def deduplicate_hashes(hashes: RaggedHashes) -> RaggedHashes:
    """Return each text's distinct hashes in ascending order."""
    values = hashes.values.copy()
    for start, end in zip(hashes.bounds.tolist(), hashes.bounds[1:].tolist()):
        values[start:end].sort()
    return RaggedHashes(values, hashes.bounds).where(
        is_run_start(values) | is_run_start(hashes.owners)
    )
