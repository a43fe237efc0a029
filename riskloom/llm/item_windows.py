"""Match item-sized sliding windows over a batch of texts against one shard of benchmark items."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from riskloom.llm.hashing import (
    PUNCTUATION_TRANSLATION,
    RaggedHashes,
    lengths_to_offsets,
    find,
    hash_shingles,
    hash_words,
    concat_ranges,
)
from riskloom.llm.simhash import HammingIndex, compute_fingerprints

# The Latin-1, general and CJK punctuation blocks.
_PUNCTUATION = re.compile("[\u0080-\u00bf\u2000-\u206f\u3000-\u303f]")
# Scripts written without spaces: Thai, Lao, Myanmar, Khmer, kana and Han.
_UNSPACED_SCRIPTS = re.compile(
    "[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\U00020000-\U0003ffff]"
)
_SHINGLE_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class Matching:
    """Criteria for treating a window as a near-duplicate of an item.

    Their 64-bit fingerprints must be within Hamming distance ``radius``, and the weighted Jaccard similarity of
    their ``shingle_words``-word shingles must reach ``threshold``. A verbatim copy is at distance 0. With the
    defaults, about 92% of the windows at similarity 0.6 are within the radius, 99% at 0.7 and 99.9% at 0.8.

    Items with fewer than ``short_words`` words use two-word shingles, because a single changed word would affect
    too many full-width ones. A single-word item is one shingle.
    """

    shingle_words: int = 3
    threshold: float = 0.6
    radius: int = 19
    blocks: int = 5
    short_words: int = 20

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or self.radius < 0
            or not 4 <= self.blocks <= 64
        ):
            raise ValueError(
                "Matching needs words in a shingle, a threshold in (0, 1], a radius and 4 to 64 blocks."
            )

    def widths(self, word_counts: np.ndarray) -> np.ndarray:
        """Return the shingle width for items with the given word counts."""
        return np.minimum(
            np.where(
                word_counts < self.short_words, word_counts.clip(1, 2), word_counts
            ),
            self.shingle_words,
        )


def hash_normalized_words(texts: Sequence[str]) -> RaggedHashes:
    """Hash words after normalizing case, punctuation, whitespace and Unicode compatibility forms.

    In scripts written without spaces, each character counts as a word.
    """
    normalized = (
        _PUNCTUATION.sub(" ", unicodedata.normalize("NFKC", text).casefold())
        for text in texts
    )
    segmented = (
        text if text.isascii() else _UNSPACED_SCRIPTS.sub(r" \g<0> ", text)
        for text in normalized
    )
    return hash_words([text.encode() for text in segmented], PUNCTUATION_TRANSLATION)


class ItemBatch(NamedTuple):
    """Items with the same shingle ``width``: ids, shingles, integer weights and the out-of-vocabulary weight."""

    width: int
    ids: np.ndarray
    shingles: RaggedHashes
    weights: np.ndarray
    unknown_weight: int


class WindowMatches(NamedTuple):
    """Verified matches: text and item indices, window start and length in shingles, and similarity."""

    texts: np.ndarray
    items: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    similarities: np.ndarray


class ItemIndex:
    """Index of items bucketed by size in shingles, with one Hamming index of fingerprints per size.

    A *term* is a shingle's index in the sorted vocabulary of all item shingles.
    """

    def __init__(self, items: ItemBatch, matching: Matching):
        self.items, self.matching = items, matching
        self._sizes = items.shingles.lengths
        self._vocabulary, first_idx, terms = np.unique(
            items.shingles.values, return_index=True, return_inverse=True
        )
        self._weights = items.weights[first_idx]
        self._totals = np.add.reduceat(items.weights, items.shingles.bounds[:-1])
        self._held, self._times = np.unique(
            self._pair(items.shingles.owners, terms), return_counts=True
        )
        size_bound = self._sizes.max() + 1
        self._term_sizes = np.stack(
            np.divmod(
                np.unique(terms * size_bound + self._sizes[items.shingles.owners]),
                size_bound,
            )
        )
        self._lightest = np.full(size_bound, self._totals.max())
        np.minimum.at(self._lightest, self._sizes, self._totals)
        self._shift = np.uint64(64 - min(26, len(self._vocabulary).bit_length() + 6))
        self._maybe_known = np.zeros(1 << (64 - int(self._shift)), bool)
        self._maybe_known[self._vocabulary >> self._shift] = True
        self._by_size: dict[int, tuple[np.ndarray, HammingIndex]] = {}

    def match(self, words: RaggedHashes) -> Iterator[WindowMatches]:
        """Yield all verified window matches in bounded batches, given the output of ``hash_normalized_words``."""
        shingles = hash_shingles(words, self.items.width)
        positions = np.flatnonzero(
            self._maybe_known[(shingles.values >> self._shift).view(np.int64)]
        )
        terms, in_vocabulary = find(self._vocabulary, shingles.values[positions])
        positions = positions[in_vocabulary]
        terms = terms[in_vocabulary]
        term_by_position = np.full(len(shingles.values), -1)
        term_by_position[positions] = terms
        weights = np.full(len(shingles.values), self.items.unknown_weight)
        weights[positions] = self._weights[terms]

        for size, hits in self._hits_by_size(positions, terms):
            text_idx, starts, lengths = self._windows(
                size, hits, weights, shingles.bounds
            )
            for window_idx, item_idx in self._near_items(
                size, shingles.values, weights, starts, lengths
            ):
                similarities = self._similarities(
                    term_by_position, starts[window_idx], lengths[window_idx], item_idx
                )
                columns = (
                    text_idx[window_idx],
                    item_idx,
                    starts[window_idx] - shingles.bounds[text_idx[window_idx]],
                    lengths[window_idx],
                    similarities,
                )
                yield WindowMatches(
                    *(
                        column[similarities >= self.matching.threshold]
                        for column in columns
                    )
                )

    def _near_items(
        self,
        size: int,
        hashes: np.ndarray,
        weights: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (window, item) index pairs within the Hamming radius, for items of the given size."""
        batch_size = max(1, _SHINGLE_BATCH_SIZE // size)
        for batch_start in range(0, len(starts), batch_size):
            (item_idx, index), batch = self._index_of(size), slice(
                batch_start, batch_start + batch_size
            )
            window_idx, neighbor_idx = index.search(
                compute_fingerprints(hashes, weights, starts[batch], lengths[batch])
            )
            for offset in range(0, len(window_idx), batch_size):
                yield batch_start + window_idx[offset : offset + batch_size], item_idx[
                    neighbor_idx[offset : offset + batch_size]
                ]

    def _pair(self, row_idx: np.ndarray, terms: np.ndarray) -> np.ndarray:
        return row_idx * len(self._vocabulary) + terms

    def _hits_by_size(
        self, positions: np.ndarray, terms: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """For each item size, yield the positions of the shingles that occur in an item of that size."""
        unique_terms, inverse = np.unique(terms, return_inverse=True)
        start, end = np.searchsorted(
            self._term_sizes[0], [unique_terms, unique_terms + 1]
        )
        term_idx = np.repeat(np.arange(len(unique_terms)), end - start)
        sizes = self._term_sizes[1, concat_ranges(start, end - start)]
        for size in np.unique(sizes).tolist():
            term_mask = np.zeros(len(unique_terms), bool)
            term_mask[term_idx[sizes == size]] = True
            yield size, positions[term_mask[inverse]]

    def _windows(
        self, size: int, hits: np.ndarray, weights: np.ndarray, bounds: np.ndarray
    ) -> list[np.ndarray]:
        """Return the text index, start and length of windows that could pass verification, to avoid hashing the rest.

        The total weight of a window's hits is an upper bound on its overlap with an item, so pruning loses no match.
        """
        text_idx = np.searchsorted(bounds, hits, "right") - 1
        lengths = np.minimum(size, bounds[text_idx + 1] - hits)
        ends = np.searchsorted(hits, hits + lengths)
        cumulative_weights = lengths_to_offsets(weights[hits])
        max_overlap = cumulative_weights[ends] - cumulative_weights[:-1]
        unmatched_weight = (
            lengths - (ends - np.arange(len(hits)))
        ) * self.items.unknown_weight
        union = np.maximum(max_overlap, self._lightest[size]) + unmatched_weight
        return [
            column[max_overlap / union >= self.matching.threshold]
            for column in (text_idx, hits, lengths)
        ]

    def _index_of(self, size: int) -> tuple[np.ndarray, HammingIndex]:
        if size not in self._by_size:
            item_idx, (values, bounds) = (
                np.flatnonzero(self._sizes == size),
                self.items.shingles,
            )
            batches = np.array_split(
                item_idx,
                min(len(item_idx), 1 + len(item_idx) * size // _SHINGLE_BATCH_SIZE),
            )
            fingerprints = [
                compute_fingerprints(
                    values, self.items.weights, bounds[batch], self._sizes[batch]
                )
                for batch in batches
            ]
            index = HammingIndex(
                np.concatenate(fingerprints), self.matching.radius, self.matching.blocks
            )
            self._by_size[size] = item_idx, index
        return self._by_size[size]

    def _similarities(
        self,
        term_by_position: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        item_idx: np.ndarray,
    ) -> np.ndarray:
        """Compute the exact weighted Jaccard similarity of each (window, item) pair, as multisets of shingles."""
        terms = term_by_position[concat_ranges(starts, lengths)]
        pair_idx = np.repeat(np.arange(len(starts)), lengths)
        keys, window_counts = np.unique(
            self._pair(pair_idx, terms)[terms >= 0], return_counts=True
        )
        pair_idx, terms = np.divmod(keys, len(self._vocabulary))
        key_idx, in_item = find(self._held, self._pair(item_idx[pair_idx], terms))
        overlap_counts = np.minimum(window_counts, self._times[key_idx] * in_item)
        unmatched_counts = lengths - np.bincount(pair_idx, overlap_counts, len(starts))
        overlap_weight = np.bincount(
            pair_idx, overlap_counts * self._weights[terms], len(starts)
        )
        return overlap_weight / (
            self._totals[item_idx] + unmatched_counts * self.items.unknown_weight
        )
