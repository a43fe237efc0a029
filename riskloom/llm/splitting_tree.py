"""Assign blocks from multiple sources to shards as a uniform shuffle would, without a global shuffle.

The root of a binary tree holds each source's block quota. Each node samples, without replacement, enough blocks
to fill the shards in its left subtree: a multivariate hypergeometric split. Splits are seeded per node, so each
shard computes its own quotas by descending from the root, and the results are consistent across shards.
"""

from __future__ import annotations

import numpy as np

from riskloom.llm.hashing import concat_ranges, mix64

# NumPy's hypergeometric sampler is exact only below this many items.
_SAMPLER_LIMIT = 10**9

_FEISTEL_ROUNDS = 6


def hypergeometric_split(
    quotas: np.ndarray, sample_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample ``sample_size`` blocks without replacement and return the count per source. Exact for any population size.

    While the population exceeds NumPy's limit, split it with a binomial draw (p = 0.5) and sample the resulting
    subset before the remainder.
    """
    sampled_counts = np.zeros_like(quotas)
    while quotas.sum() >= _SAMPLER_LIMIT:
        subset_counts = rng.binomial(quotas, 0.5)
        if subset_counts.sum() >= sample_size:
            quotas = subset_counts
        else:
            quotas = quotas - subset_counts
            sampled_counts = sampled_counts + subset_counts
            sample_size = sample_size - int(subset_counts.sum())
    return sampled_counts + rng.multivariate_hypergeometric(quotas, sample_size)


def compute_shard_quotas(
    quotas: np.ndarray, num_shards: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per source, the number of blocks assigned to earlier shards and the number assigned to ``shard``."""
    total_blocks = int(quotas.sum())
    offsets = np.zeros_like(quotas)
    start = 0
    end = num_shards
    while end - start > 1:
        mid = (start + end) // 2
        left_capacity = (
            total_blocks * mid // num_shards - total_blocks * start // num_shards
        )
        left_quotas = hypergeometric_split(
            quotas, left_capacity, np.random.default_rng([seed, start, end])
        )
        if shard < mid:
            quotas, end = left_quotas, mid
        else:
            quotas = quotas - left_quotas
            offsets = offsets + left_quotas
            start = mid
    return offsets, quotas


def get_shard_blocks(
    quotas: np.ndarray, num_shards: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the source and block indices for ``shard`` in shuffled order. Each block belongs to exactly one shard."""
    offsets, shard_quotas = compute_shard_quotas(quotas, num_shards, shard, seed)
    sources = np.repeat(np.arange(len(quotas)), shard_quotas)
    keys = mix64(
        mix64(np.full(len(sources), seed + 1, np.uint64)) + sources.astype(np.uint64)
    )
    blocks = permute(concat_ranges(offsets, shard_quotas), quotas[sources], keys)
    order = np.random.default_rng([seed, shard, shard + 1]).permutation(len(blocks))
    return sources[order], blocks[order]


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through a keyed permutation of ``range(size)``, using a Feistel cipher with cycle walking."""
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    values = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        shift, key = half_bits[pending], keys[pending]
        mask = (np.uint64(1) << shift) - np.uint64(1)
        left = values[pending] >> shift
        right = values[pending] & mask
        for _ in range(_FEISTEL_ROUNDS):
            key = mix64(key + np.uint64(1))
            left, right = right, left ^ (mix64(right + key) & mask)
        values[pending] = left << shift | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)
