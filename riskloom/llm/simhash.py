"""SimHash fingerprints of windows, and a multi-index that finds all fingerprints within a Hamming radius."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np

from riskloom.llm.hashing import lengths_to_offsets, concat_ranges

_PROBE_BATCH_SIZE = 1 << 20


def compute_fingerprints(
    hashes: np.ndarray, weights: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute the SimHash of each non-empty window, setting each bit by weighted majority of the window's hashes.

    Prefix sums over the covered hashes make each window's lookup constant time, regardless of its length.
    """
    covered_idx = np.unique(concat_ranges(starts, lengths), return_counts=True)[0]
    signs = (
        2
        * np.unpackbits(hashes[covered_idx].view(np.uint8))
        .reshape(-1, 64)
        .astype(np.int32)
        - 1
    )
    prefix_sums = np.zeros((len(covered_idx) + 1, 64), np.int32)
    np.cumsum(
        signs * weights[covered_idx, None].astype(np.int32), axis=0, out=prefix_sums[1:]
    )
    start_idx = np.searchsorted(covered_idx, starts)
    return np.packbits(
        prefix_sums[start_idx + lengths] - prefix_sums[start_idx] > 0
    ).view(np.uint64)


class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012).

    Each fingerprint is split into ``num_blocks`` blocks. Two fingerprints within ``radius`` differ by at most
    ``radius // num_blocks`` bits in some block, so probing each block's table to that distance finds every match.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int, num_blocks: int):
        self._stored = fingerprints
        self._radius = radius
        self._tables = []
        block_bounds = [64 * block // num_blocks for block in range(num_blocks + 1)]
        for low, high in zip(block_bounds, block_bounds[1:]):
            block_keys = _extract_bits(fingerprints, low, high)
            bucket_offsets = lengths_to_offsets(
                np.bincount(block_keys, minlength=1 << (high - low))
            ).astype(np.int32)
            self._tables.append(
                (
                    low,
                    high,
                    np.argsort(block_keys),
                    bucket_offsets,
                    _bit_flip_masks(high - low, radius // num_blocks),
                )
            )

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query indices and stored fingerprint indices of all pairs within the Hamming radius."""
        batch_size = max(
            1,
            _PROBE_BATCH_SIZE
            // max(len(self._stored), *(len(table[-1]) for table in self._tables)),
        )
        encoded_pairs = [
            start * len(self._stored) + matches
            for start in range(0, len(queries), batch_size)
            for matches in self._probe(queries[start : start + batch_size])
        ]
        return np.divmod(np.unique(np.concatenate(encoded_pairs)), len(self._stored))

    def _probe(self, queries: np.ndarray) -> Iterator[np.ndarray]:
        for low, high, order, bucket_offsets, flip_masks in self._tables:
            probes = _extract_bits(queries, low, high)[:, None] ^ flip_masks
            bucket_sizes = np.diff(bucket_offsets)
            query_idx, mask_idx = np.nonzero(bucket_sizes.astype(bool)[probes])
            buckets = probes[query_idx, mask_idx]
            query_idx = np.repeat(query_idx, bucket_sizes[buckets])
            stored_idx = order[
                concat_ranges(bucket_offsets[buckets], bucket_sizes[buckets])
            ]
            within_radius = (
                np.bitwise_count(queries[query_idx] ^ self._stored[stored_idx])
                <= self._radius
            )
            yield query_idx[within_radius] * len(self._stored) + stored_idx[
                within_radius
            ]


def _extract_bits(values: np.ndarray, low: int, high: int) -> np.ndarray:
    return ((values >> np.uint64(low)) & np.uint64((1 << (high - low)) - 1)).view(
        np.int64
    )


@lru_cache
def _bit_flip_masks(bits: int, most: int) -> np.ndarray:
    """Return every mask of width ``bits`` with at most ``most`` bits set."""
    bit_combinations = (
        positions
        for count in range(most + 1)
        for positions in combinations(range(bits), count)
    )
    return np.array(
        [sum(1 << bit for bit in positions) for positions in bit_combinations]
    )
