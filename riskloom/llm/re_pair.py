"""Re-Pair compression (Larsson and Moffat, 2000): build a shared grammar by repeatedly replacing the most frequent pair."""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

_BOUNDARY, _GONE = -1, -2


class Grammar(NamedTuple):
    """Rule ``n`` expands symbol ``num_terminals + n`` to two earlier symbols; ``sequences`` is the compressed input."""

    rules: list[tuple[int, int]]
    sequences: list[list[int]]


def re_pair(sequences: Sequence[Sequence[int]], num_terminals: int) -> Grammar:
    """Compress sequences of symbols below ``num_terminals`` until no pair occurs twice, in near-linear time."""
    symbols = [symbol for sequence in sequences for symbol in (*sequence, _BOUNDARY)]
    prev_pos = list(range(-1, len(symbols)))
    next_pos = list(range(1, len(symbols) + 1))
    pair_positions = defaultdict(set)
    for pos, pair in enumerate(pairwise(symbols)):
        pair_positions[pair].add(pos)
    heap, rules = [], []

    def enqueue_if_repeated(pair: tuple[int, int]) -> None:
        if len(pair_positions[pair]) > 1 and _BOUNDARY not in pair:
            heapq.heappush(heap, (-len(pair_positions[pair]), pair))

    def get_pair(pos: int) -> tuple[int, int]:
        return (
            (symbols[pos], symbols[next_pos[pos]])
            if pos >= 0
            else (_BOUNDARY, _BOUNDARY)
        )

    for pair in list(pair_positions):
        enqueue_if_repeated(pair)
    while heap:
        neg_count, pair = heapq.heappop(heap)
        # A queued pair's count can only decrease, so stale entries can be re-enqueued lazily with the current count.
        if len(pair_positions[pair]) != -neg_count:
            enqueue_if_repeated(pair)
            continue
        new_pairs = set()
        for pos in sorted(pair_positions[pair]):
            if pos not in pair_positions[pair]:
                continue
            right_pos = next_pos[pos]
            for affected_pos in (prev_pos[pos], pos, right_pos):
                pair_positions[get_pair(affected_pos)].discard(affected_pos)
            symbols[pos], symbols[right_pos] = num_terminals + len(rules), _GONE
            next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
            for affected_pos in (prev_pos[pos], pos):
                pair_positions[get_pair(affected_pos)].add(affected_pos)
                new_pairs.add(get_pair(affected_pos))
        rules.append(pair)
        for new_pair in new_pairs:
            enqueue_if_repeated(new_pair)
    return Grammar(rules, _collect_remaining_sequences(symbols))


def _collect_remaining_sequences(symbols: list[int]) -> list[list[int]]:
    sequences = [[]]
    for symbol in symbols:
        if symbol == _BOUNDARY:
            sequences.append([])
        elif symbol != _GONE:
            sequences[-1].append(symbol)
    return sequences[:-1]
