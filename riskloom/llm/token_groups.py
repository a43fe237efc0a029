"""One row of a token-group matrix: similar sets, stored as the union of their tokens plus one bitmap per set."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, fields
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from riskloom.llm.hashing import find, is_run_start

_MAX_BITMAP_BITS = 1 << 24
_NUM_PROBES = 16


class TokenSet(NamedTuple):
    """A set of ``size`` tokens representing ``copies`` documents. ``rarest_first`` lists only its shared tokens."""

    id: int
    copies: int
    size: int
    rarest_first: np.ndarray


def min_overlap(size: np.ndarray | int, threshold: Fraction) -> np.ndarray | int:
    """Return the minimum number of tokens a set must share with another to meet the similarity threshold."""
    return -(-size * threshold.numerator // threshold.denominator)


def meets_similarity_threshold(
    overlap: np.ndarray, size_sums: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Check in exact arithmetic whether set pairs with combined sizes ``size_sums`` meet the Jaccard threshold."""
    return (
        overlap * threshold.denominator >= (size_sums - overlap) * threshold.numerator
    )


def get_prefix_tokens(members: Sequence[TokenSet], threshold: Fraction) -> np.ndarray:
    """Return the members' prefix-filter tokens: enough of their rarest tokens that two similar sets always share one."""
    max_mismatches = (
        len(member.rarest_first) - min_overlap(member.size, threshold)
        for member in members
    )
    return _sorted_union(
        [
            member.rarest_first[: count + 1]
            for member, count in zip(members, max_mismatches)
        ]
    )


def split_by_bitmap_size(members: Sequence[TokenSet]) -> Iterator[Sequence[TokenSet]]:
    """Recursively halve ``members`` until their bitmaps fit the size limit. Similar members typically need no split."""
    if (
        len(members) > 1
        and len(members)
        * len(_sorted_union([member.rarest_first for member in members]))
        > _MAX_BITMAP_BITS
    ):
        yield from split_by_bitmap_size(members[: len(members) // 2])
        yield from split_by_bitmap_size(members[len(members) // 2 :])
    else:
        yield members


@dataclass(frozen=True)
class BitmapGroup:
    """Token sets in ascending size order. Bit ``j`` of a member's bitmap is set if it contains token ``union[j]``."""

    ids: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    union: np.ndarray
    bitmaps: np.ndarray

    @classmethod
    def of(cls, members: Sequence[TokenSet]) -> BitmapGroup:
        ids, copies, sizes, token_arrays = zip(*members)
        union = _sorted_union(token_arrays)
        bitmaps = np.stack(
            [
                _pack_bitmap(np.searchsorted(union, tokens), len(union))
                for tokens in token_arrays
            ]
        )
        return cls(np.array(ids), np.array(copies), np.array(sizes), union, bitmaps)

    @classmethod
    def from_columns(cls, row: Mapping[str, bytes]) -> BitmapGroup:
        ids, copies, sizes, union, bitmaps = (
            np.frombuffer(row[field.name], "<i8") for field in fields(cls)
        )
        return cls(ids, copies, sizes, union, bitmaps.view("<u8").reshape(len(ids), -1))

    def to_columns(self) -> dict[str, bytes]:
        return {
            field.name: getattr(self, field.name).tobytes() for field in fields(self)
        }


class SimilaritySearch:
    """Finds similarity links between queries and the members of one group, without emitting every pair.

    Each query emits one edge per connected component of members that it matches. Individual links are only
    counted, so the output scales with the number of sets rather than pairs. Results are ``(id, connected id,
    link count increment for id)`` tuples. If ``counted`` is false, a query skips members in components that its
    initial probes already matched; the edges are the same, but the link counts are not valid.
    """

    def __init__(self, group: BitmapGroup, threshold: Fraction, counted: bool = True):
        self._group = group
        self._threshold = threshold
        self._counted = counted
        self._labels = group.ids.copy()
        self._links = np.zeros(len(group.ids), np.int64)

    def among_members(self) -> Iterator[tuple[int, int, int]]:
        """Self-join the group, also counting links between the duplicate documents that each member represents."""
        group = self._group
        overlaps = np.bitwise_count(group.bitmaps).sum(axis=1, dtype=np.int64)
        self._links += (group.copies - 1) * meets_similarity_threshold(
            overlaps, 2 * group.sizes, self._threshold
        )
        for query_idx in range(1, len(group.ids)):
            yield from self._open(
                group, query_idx, group.bitmaps[query_idx], before=query_idx
            )

    def from_outside(self, queries: BitmapGroup) -> Iterator[tuple[int, int, int]]:
        """Link another group's members to this group, using overlap with the token union as an upper bound for pruning."""
        group = self._group
        bit_positions, in_union = find(group.union, queries.union)
        shared_mask = _pack_bitmap(np.flatnonzero(in_union), len(queries.union))
        overlap_bounds = np.bitwise_count(queries.bitmaps & shared_mask).sum(
            axis=1, dtype=np.int64
        )
        for query_idx in np.flatnonzero(
            overlap_bounds >= min_overlap(queries.sizes, self._threshold)
        ):
            has_token = np.unpackbits(
                (queries.bitmaps[query_idx] & shared_mask).view(np.uint8),
                count=len(bit_positions),
            ).view(bool)
            yield from self._open(
                queries,
                query_idx,
                _pack_bitmap(bit_positions[has_token], len(group.union)),
                before=len(group.ids),
            )

    def member_links(self) -> Iterator[tuple[int, int, int]]:
        """Return the link counts that members have accumulated from all queries so far."""
        has_links = self._links > 0
        ids = self._group.ids[has_links].tolist()
        return zip(ids, ids, self._links[has_links].tolist())

    def _open(
        self, queries: BitmapGroup, query_idx: int, bitmap: np.ndarray, before: int
    ) -> Iterator[tuple[int, int, int]]:
        group = self._group
        query_size = int(queries.sizes[query_idx])
        size_bounds = [
            min_overlap(query_size, self._threshold),
            query_size // self._threshold + 1,
        ]
        start, end = np.searchsorted(group.sizes[:before], size_bounds)
        candidates = np.arange(start, end)
        matches = candidates[:0]
        if not self._counted and len(candidates) > _NUM_PROBES:
            matches = self._similar_among(
                candidates[:: len(candidates) // _NUM_PROBES], bitmap, query_size
            )
            candidates = candidates[
                (
                    self._labels[start:end] != np.unique(self._labels[matches])[:, None]
                ).all(axis=0)
            ]
        matches = np.concatenate(
            [matches, self._similar_among(candidates, bitmap, query_size)]
        )
        if not len(matches):
            return
        self._links[matches] += queries.copies[query_idx]
        label, *other_labels = _sorted_union([self._labels[matches]]).tolist()
        yield int(queries.ids[query_idx]), label, int(group.copies[matches].sum())
        if queries is group:
            self._labels[query_idx] = label
        if other_labels:
            self._labels[np.isin(self._labels, other_labels)] = label
            yield from ((other_label, label, 0) for other_label in other_labels)

    def _similar_among(
        self, candidates: np.ndarray, bitmap: np.ndarray, query_size: int
    ) -> np.ndarray:
        overlaps = np.bitwise_count(self._group.bitmaps[candidates] & bitmap).sum(
            axis=1, dtype=np.int64
        )
        return candidates[
            meets_similarity_threshold(
                overlaps, query_size + self._group.sizes[candidates], self._threshold
            )
        ]


def _sorted_union(arrays: Sequence[np.ndarray]) -> np.ndarray:
    values = np.sort(np.concatenate(arrays))
    return values[is_run_start(values)]


def _pack_bitmap(bit_positions: np.ndarray, width: int) -> np.ndarray:
    bits = np.zeros(-(-width // 64) * 64, bool)
    bits[bit_positions] = True
    return np.packbits(bits).view("<u8")
