"""Count transducers: acyclic automata that consume a phrase word by word and output its frequency.

Each arc stores the count of the phrase that ends at it. States are grouped into layers by depth, so construction,
union and composition each take a few array operations per layer. Equivalent states are merged.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from riskloom.llm.hashing import lengths_to_offsets, find, concat_ranges, is_run_start

# Padding label used after the last word of a path. Sorts before all words.
END_LABEL = -1


class WeightedPaths(NamedTuple):
    """Weighted word sequences. ``labels`` has one row per depth and holds indices into the sorted ``words``."""

    words: pa.Array
    labels: np.ndarray
    weights: np.ndarray

    def part(self, selection: slice | np.ndarray) -> WeightedPaths:
        return WeightedPaths(
            self.words, self.labels[:, selection], self.weights[selection]
        )

    def order(self) -> np.ndarray:
        """Return lexicographic sort indices, using a radix sort that packs as many labels as fit beside each index."""
        order = indices = np.arange(len(self.weights))
        index_bits = len(indices).bit_length()
        label_bits = max(1, len(self.words).bit_length())
        labels_per_pass = (63 - index_bits) // label_bits
        for stop in range(len(self.labels), 0, -labels_per_pass):
            keys = np.zeros(len(indices), np.int64)
            for labels in self.labels[max(0, stop - labels_per_pass) : stop]:
                keys = keys << label_bits | labels + 1
            order = order[
                np.sort(keys[order] << index_bits | indices) & ((1 << index_bits) - 1)
            ]
        return order

    def sorted(self) -> WeightedPaths:
        return self.part(self.order())

    def spelled(self) -> pa.ListArray:
        """Decode each path into a list of words."""
        is_word = self.labels.T != END_LABEL
        offsets = lengths_to_offsets(is_word.sum(axis=1)).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, self.words.take(self.labels.T[is_word])
        )

    @classmethod
    def of(
        cls, phrases: pa.ListArray, depth: int, weights: np.ndarray
    ) -> WeightedPaths:
        """Encode lists of words as paths. This is the inverse of ``spelled``."""
        words, flat_labels = build_vocabulary(phrases.flatten())
        labels = np.full((len(phrases), depth), END_LABEL, np.int32)
        labels[np.arange(depth) < phrases.value_lengths().to_numpy()[:, None]] = (
            flat_labels
        )
        return cls(words, labels.T, weights)


class Layer(NamedTuple):
    """The out-degrees of the states at one depth, and their outgoing arcs sorted by state and label."""

    degrees: np.ndarray
    labels: np.ndarray
    weights: np.ndarray
    targets: np.ndarray

    def arcs_of(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each outgoing arc of ``states``, return its source's index in ``states`` and the arc's index."""
        degrees = self.degrees[states]
        return np.repeat(np.arange(len(states)), degrees), concat_ranges(
            lengths_to_offsets(self.degrees)[states], degrees
        )


class _TrieLevel(NamedTuple):
    """The sorted arcs at one depth of a trie. ``parents`` holds each arc's parent index in the previous level."""

    parents: np.ndarray
    labels: np.ndarray
    weights: np.ndarray


class Transducer(NamedTuple):
    words: pa.Array
    layers: list[Layer]

    @classmethod
    def build(cls, paths: WeightedPaths) -> Transducer:
        """Build a transducer that counts every prefix of the sorted ``paths``, added in order (Daciuk et al., 2000).

        Each path creates new arcs from where it diverges from the previous path, and adds its weight to the arcs
        of their common prefix.
        """
        cumulative_weights = lengths_to_offsets(paths.weights)
        trie = []
        has_diverged = np.zeros(len(paths.weights), bool)
        parents = np.zeros(len(paths.weights), np.int64)
        for labels in paths.labels:
            has_diverged |= is_run_start(labels)
            starts = np.flatnonzero(has_diverged)
            weights = np.diff(cumulative_weights[starts], append=cumulative_weights[-1])
            is_word = labels[starts] != END_LABEL
            trie.append(
                _TrieLevel(
                    parents[starts[is_word]], labels[starts[is_word]], weights[is_word]
                )
            )
            parents = np.cumsum(has_diverged & (labels != END_LABEL)) - 1
        return _minimize_trie(paths.words, trie)

    def phrases(self) -> WeightedPaths:
        """Return every phrase with its count."""
        trie = list(self._unfolded())
        return WeightedPaths(
            self.words,
            _collect_prefix_labels(trie),
            np.concatenate([level.weights for level in trie]),
        )

    def paths(self) -> WeightedPaths:
        """Return sorted paths from which ``build`` recreates this transducer. Each weight excludes longer paths."""
        trie = list(self._unfolded())
        residual_weights = [level.weights.copy() for level in trie]
        for weights, child_level in zip(residual_weights, trie[1:]):
            np.subtract.at(weights, child_level.parents, child_level.weights)
        paths = WeightedPaths(
            self.words, _collect_prefix_labels(trie), np.concatenate(residual_weights)
        )
        return paths.part(paths.weights > 0).sorted()

    def to_bytes(self) -> bytes:
        """Serialize and compress the transducer. The first reference to each target state is encoded as zero."""
        columns = [pc.binary_length(self.words).to_numpy()]
        for layer in self.layers:
            already_seen = ~is_run_start(np.maximum.accumulate(layer.targets))
            columns += [
                layer.degrees,
                layer.labels,
                layer.weights,
                (layer.targets + 1) * already_seen,
            ]
        planes = [_to_byte_planes(column) for column in columns]
        header = np.array(
            [len(planes), *(size for column in planes for size in column.shape)], "<i4"
        )
        word_bytes = memoryview(self.words.buffers()[2] or b"")[: int(columns[0].sum())]
        parts = [
            header.tobytes(),
            *(plane.tobytes() for column in planes for plane in column),
            word_bytes,
        ]
        frame = zstandard.ZstdCompressor(level=1).compressobj(sum(map(len, parts)))
        blocks = [
            frame.compress(part) + frame.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
            for part in parts
        ]
        return b"".join([*blocks, frame.flush()])

    @classmethod
    def from_bytes(cls, compressed: bytes) -> Transducer:
        data = zstandard.decompress(compressed)
        num_columns = int.from_bytes(data[:4], "little")
        offset, columns = 4 + 8 * num_columns, []
        for width, length in (
            np.frombuffer(data, "<i4", 2 * num_columns, 4).reshape(-1, 2).tolist()
        ):
            column = np.zeros((length, 4 if width < 4 else 8), np.uint8)
            column[:, :width] = (
                np.frombuffer(data, np.uint8, width * length, offset)
                .reshape(width, length)
                .T
            )
            columns.append(column.view(f"<i{column.shape[1]}").ravel())
            offset += width * length
        layers = []
        for start in range(1, num_columns, 4):
            degrees, labels, weights, encoded_targets = columns[start : start + 4]
            targets = (
                np.where(
                    encoded_targets,
                    encoded_targets,
                    np.cumsum(encoded_targets == 0, dtype=np.int32),
                )
                - 1
            )
            layers.append(Layer(degrees, labels, weights, targets))
        return cls(binary_array(lengths_to_offsets(columns[0]), data[offset:]), layers)

    def _unfolded(self) -> Iterator[_TrieLevel]:
        states = np.zeros(1, np.int64)
        for layer in self.layers:
            parents, arcs = layer.arcs_of(states)
            states = layer.targets[arcs]
            yield _TrieLevel(
                parents, layer.labels[arcs], layer.weights[arcs].astype(np.int64)
            )


def union(transducers: Sequence[Transducer], min_count: int = 1) -> Transducer:
    """Merge transducers by traversing them in lockstep and summing their counts.

    Phrases with a total below ``min_count`` are pruned, and their extensions are never visited because they cannot
    be more frequent. The first and last phrase of each length are always kept: when the transducers cover one range
    of sorted paths, only these boundary phrases can also occur in other ranges.
    """
    words, label_maps = build_vocabulary(
        pa.concat_arrays([transducer.words for transducer in transducers])
    )
    label_maps = np.split(
        label_maps,
        lengths_to_offsets([len(transducer.words) for transducer in transducers])[1:-1],
    )
    # For each transducer, track its current states and the arc of the union that led to each one.
    frontiers = [(np.zeros(1, np.int64), np.zeros(1, np.int64))] * len(transducers)
    trie = []
    for layers in zip(*(transducer.layers for transducer in transducers)):
        keys, weights, targets = [], [], []
        for layer, label_map, (states, parents) in zip(layers, label_maps, frontiers):
            sources, arcs = layer.arcs_of(states)
            keys.append(parents[sources] * len(words) + label_map[layer.labels[arcs]])
            weights.append(layer.weights[arcs])
            targets.append(layer.targets[arcs])
        keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.zeros(len(keys), np.int64)
        np.add.at(totals, inverse, np.concatenate(weights, dtype=np.int64))
        keep_mask = totals >= min_count
        keep_mask[:1] = keep_mask[-1:] = True
        trie.append(
            _TrieLevel(*np.divmod(keys[keep_mask], len(words)), totals[keep_mask])
        )
        arc_ids = np.split(
            np.where(keep_mask, np.cumsum(keep_mask) - 1, -1)[inverse],
            lengths_to_offsets(list(map(len, targets)))[1:-1],
        )
        frontiers = [
            (states[arcs >= 0], arcs[arcs >= 0])
            for states, arcs in zip(targets, arc_ids)
        ]
    return _minimize_trie(words, trie)


def compose(phrases: WeightedPaths, transducer: Transducer) -> np.ndarray:
    """Look up each phrase's count, or zero if absent, by composing the phrases' acceptor with ``transducer``.

    Each state of the composition pairs a phrase prefix with the state it reaches in ``transducer``, so a prefix
    shared by several phrases is traversed only once.
    """
    order = phrases.order()
    label_map = (
        pc.index_in(phrases.words, transducer.words)
        .fill_null(len(transducer.words))
        .to_numpy()
    )
    counts, states, has_diverged = (
        np.zeros(len(order), dtype) for dtype in (np.int64, np.int64, bool)
    )
    active = np.arange(len(order))
    stride = len(transducer.words) + 1
    for labels, layer in zip(phrases.labels[:, order], transducer.layers):
        has_diverged |= is_run_start(labels)
        active = active[labels[active] != END_LABEL]
        counts[order[active]] = 0
        if not len(layer.labels):
            break
        group_starts = active[has_diverged[active]]
        group_ids = np.cumsum(has_diverged[active]) - 1
        sources = np.repeat(np.arange(len(layer.degrees)), layer.degrees)
        arcs, exists = find(
            sources * stride + layer.labels,
            states[group_starts] * stride + label_map[labels[group_starts]],
        )
        active = active[exists[group_ids]]
        arcs = arcs[group_ids[exists[group_ids]]]
        counts[order[active]], states[active] = layer.weights[arcs], layer.targets[arcs]
    return counts


def build_vocabulary(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct words in byte order, and each input word's index in that vocabulary."""
    encoded = words.dictionary_encode()
    order = pc.sort_indices(encoded.dictionary)
    ranks = np.empty(len(order), np.int32)
    ranks[order.to_numpy().view(np.int64)] = np.arange(len(order))
    return encoded.dictionary.take(order), ranks[encoded.indices.to_numpy()]


def binary_array(offsets: np.ndarray, data: bytes | np.ndarray) -> pa.Array:
    """Build an Arrow binary array from ``data`` and the byte ``offsets`` that delimit its values."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _minimize_trie(words: pa.Array, trie: Sequence[_TrieLevel]) -> Transducer:
    """Minimize a trie bottom-up, using a register of each state's outgoing arcs to merge equivalent states."""
    used_labels, labels = np.unique(
        np.concatenate([level.labels for level in trie]), return_inverse=True
    )
    sizes = [len(level.labels) for level in trie]
    labels = np.split(labels, lengths_to_offsets(sizes)[1:-1])
    layers = []
    targets = np.zeros(sizes[-1], np.int64)
    for depth in reversed(range(len(trie))):
        degrees = np.bincount(
            trie[depth].parents, minlength=sizes[depth - 1] if depth else 1
        )
        arcs = np.column_stack([labels[depth], trie[depth].weights, targets])
        register = binary_array(
            lengths_to_offsets(degrees) * 3 * arcs.itemsize, arcs.ravel()
        ).dictionary_encode()
        targets = register.indices.to_numpy()
        is_new = is_run_start(np.maximum.accumulate(targets))
        layers.append(Layer(degrees[is_new], *arcs[np.repeat(is_new, degrees)].T))
    return Transducer(words.take(used_labels), layers[::-1])


def _collect_prefix_labels(trie: Sequence[_TrieLevel]) -> np.ndarray:
    """Return the labels on the path from the root to each arc of a trie, in level order."""
    prefixes = [np.full((len(trie), 1), END_LABEL, np.int32)]
    for depth, level in enumerate(trie):
        prefixes.append(prefixes[-1][:, level.parents])
        prefixes[-1][depth] = level.labels
    return np.hstack(prefixes[1:])


def _to_byte_planes(values: np.ndarray) -> np.ndarray:
    """Split integers into byte planes, least significant first, omitting high planes that are all zero."""
    width = (int(values.max(initial=0)).bit_length() + 7) // 8
    return values.astype("<i8").view(np.uint8).reshape(-1, 8).T[:width]
