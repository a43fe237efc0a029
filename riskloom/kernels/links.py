"""Task-local kernels for Hamming distance matching and connected components."""

from __future__ import annotations

import numpy as np


def find_hamming_pairs(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index pairs of two matrices of 64-bit words with Hamming distance at most ``max_distance``."""
    distances = np.zeros((len(left), len(right)), np.uint16)
    for left_words, right_words in zip(left.view(np.uint64).T, right.view(np.uint64).T):
        distances += np.bitwise_count(left_words[:, None] ^ right_words)
    return np.nonzero(distances <= max_distance)


def build_spanning_edges(
    src_ids: np.ndarray, dst_ids: np.ndarray
) -> dict[str, np.ndarray]:
    """Reduce edges to a spanning forest linking each non-root ``node`` to the ``lowest`` id in its component."""
    ids, indices = np.unique(np.concatenate([src_ids, dst_ids]), return_inverse=True)
    (src, dst), parent = np.split(indices, 2), np.arange(len(ids))
    while (unmerged := parent[src] != parent[dst]).any():
        src = parent[src[unmerged]]
        dst = parent[dst[unmerged]]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        for _ in range(len(ids).bit_length()):
            parent = parent[parent]
    non_root = parent < np.arange(len(ids))
    return {"node": ids[non_root], "lowest": ids[parent[non_root]]}
