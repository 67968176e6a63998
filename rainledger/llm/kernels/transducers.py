"""Weighted acyclic finite-state transducers over words that map a phrase to the count of each of its prefixes.

Each path consists of a group key, such as a language, followed by the words of a phrase.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

START_STATE = -1

MAX_PACKED_WEIGHT = 2**32 - 1


class Paths(NamedTuple):
    """Word sequences dictionary-encoded as ``rows`` of symbol ids. Id n is ``symbols[n - 1]``, and 0 is padding.

    The symbols are sorted, so sorting the rows by id also sorts them by word.
    """

    symbols: pa.Array
    rows: np.ndarray

    @classmethod
    def spell(cls, words: pa.Array, word_indices: np.ndarray) -> Paths:
        """Build paths from rows of indices into ``words``, padded with -1."""
        encoded = words.dictionary_encode()
        symbol_ids = (
            pc.rank(encoded.dictionary)
            .to_numpy()
            .astype(np.uint32)[encoded.indices.to_numpy()]
        )
        return cls(
            encoded.dictionary.sort(), np.append(symbol_ids, np.uint32(0))[word_indices]
        )

    @classmethod
    def of(cls, sequences: Sequence[Sequence[bytes]], width: int) -> Paths:
        word_lists = pa.array(sequences, pa.large_list(pa.large_binary()))
        offsets = word_lists.offsets.to_numpy()
        word_indices = offsets[:-1, None] + np.arange(width)
        return cls.spell(
            word_lists.values,
            np.where(word_indices < offsets[1:, None], word_indices, -1),
        )

    def sorted(self) -> Paths:
        rows = np.sort(to_sort_keys(self.rows)).view(">u4").reshape(self.rows.shape)
        return self._replace(rows=rows.astype(np.uint32))


def to_sort_keys(rows: np.ndarray) -> np.ndarray:
    """Encode each row as a byte string that preserves lexicographic row order."""
    return np.ascontiguousarray(rows, ">u4").view(f"S{4 * rows.shape[1]}").ravel()


class Transducer(NamedTuple):
    """A weighted trie. State i is ``depth[i]`` arcs from the start state. Its only incoming arc comes from
    ``source[i]``, reads ``word[i]`` and outputs ``weight[i]``, the number of paths that share this prefix.
    """

    depth: np.ndarray
    source: np.ndarray
    word: pa.Array
    weight: np.ndarray


def _build_from_preorder(
    depth: np.ndarray, word: pa.Array, weight: np.ndarray
) -> Transducer:
    """Build a transducer from states in preorder, where each parent is the nearest preceding state one level up."""
    source = np.full(len(depth), START_STATE)
    levels = [
        np.flatnonzero(depth == level)
        for level in range(1, int(depth.max(initial=0)) + 1)
    ]
    for parents, children in pairwise(levels):
        source[children] = parents[np.searchsorted(parents, children) - 1]
    return Transducer(depth, source, word, weight)


def build(
    paths: Paths, start_rows: Sequence[int] = (0,), times: np.ndarray | None = None
) -> tuple[Transducer, np.ndarray]:
    """Build a counting transducer from sorted paths, and return it with the row index that created each state.

    Each path reuses the states of its common prefix with the previous path and adds states for the remaining
    words. The previous path's other states are then complete, since no later path can reach them. Each row in
    ``start_rows`` starts a separate transducer. ``times`` gives the count of each row, which defaults to 1.
    """
    rows = paths.rows
    is_new_prefix = np.ones(rows.shape, bool)
    is_new_prefix[1:] = np.logical_or.accumulate(rows[1:] != rows[:-1], axis=1)
    is_new_prefix[np.asarray(start_rows)] = True
    prefix_counts = np.zeros(rows.shape, np.uint32)
    for level in range(rows.shape[1]):
        run_starts = np.flatnonzero(is_new_prefix[:, level])
        counts = (
            np.diff(run_starts, append=len(rows))
            if times is None
            else np.add.reduceat(times, run_starts)
        )
        prefix_counts[run_starts, level] = counts
    is_new_state = is_new_prefix & (rows > 0)
    row, level = np.nonzero(is_new_state)
    return (
        _build_from_preorder(
            level.astype(np.uint8) + 1,
            paths.symbols.take(rows[is_new_state] - 1),
            prefix_counts[is_new_state],
        ),
        row,
    )


def pack_transducers(
    transducer: Transducer, state_bounds: Sequence[int]
) -> Iterator[bytes]:
    """Split the output of :func:`build` at ``state_bounds`` and serialize each transducer to compressed bytes."""
    offsets = np.frombuffer(
        transducer.word.buffers()[1], np.int64, len(transducer.word) + 1
    )
    word_bytes = memoryview(transducer.word.buffers()[2])
    lengths = np.diff(offsets).astype(np.uint32)
    compressor = zstandard.ZstdCompressor(level=1)
    for start, stop in pairwise(state_bounds):
        columns = (
            column[start:stop]
            for column in (transducer.weight, lengths, transducer.depth)
        )
        buffers = [
            (stop - start).to_bytes(4),
            *columns,
            word_bytes[offsets[start] : offsets[stop]],
        ]
        yield compressor.compress(b"".join(buffers))


def unpack(packed: bytes) -> Transducer:
    data = zstandard.decompress(packed)
    num_states = int.from_bytes(data[:4])
    weight, lengths = np.frombuffer(data, np.uint32, 2 * num_states, 4).reshape(
        2, num_states
    )
    offsets = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)[4 + 9 * num_states :]]
    word = pa.Array.from_buffers(pa.large_binary(), num_states, buffers)
    return _build_from_preorder(
        np.frombuffer(data, np.uint8, num_states, 4 + 8 * num_states), word, weight
    )


def union(
    parts: Sequence[Transducer],
    min_weight: int = 0,
    keep_paths: Sequence[Sequence[bytes]] = (),
) -> Transducer:
    """Merge transducers, summing the weights of states that have the same prefix.

    A state below ``min_weight`` is pruned without visiting its descendants, unless it is on
    one of the ``keep_paths``.
    """
    offsets = np.cumsum([0, *(len(part.depth) for part in parts)])
    source = np.concatenate(
        [
            np.where(p.source == START_STATE, START_STATE, p.source + offset)
            for p, offset in zip(parts, offsets)
        ]
    )
    depth, weight = (
        np.concatenate([getattr(part, name) for part in parts])
        for name in ("depth", "weight")
    )
    word = pa.concat_arrays([part.word for part in parts])
    # Both arrays have an extra trailing entry for the start state (index -1).
    merged_ids = np.full(len(depth) + 1, START_STATE)
    is_retained = np.arange(len(depth) + 1) == len(depth)
    path_states, levels, num_states = (
        dict.fromkeys(map(tuple, keep_paths), START_STATE),
        [],
        0,
    )
    for level in range(int(depth.max())):
        arcs = np.flatnonzero((depth == level + 1) & is_retained[source])
        parents, labels = merged_ids[source[arcs]], word.take(arcs).dictionary_encode()
        arc_keys = parents * len(labels.dictionary) + labels.indices.to_numpy()
        _, first_indices, groups = np.unique(
            arc_keys, return_index=True, return_inverse=True
        )
        parents, words, totals = (
            parents[first_indices],
            word.take(arcs[first_indices]),
            np.zeros(len(first_indices), np.int64),
        )
        np.add.at(totals, groups, weight[arcs].astype(np.int64))

        path_groups = {
            path: group
            for path, state in path_states.items()
            if level < len(path)
            for group in np.flatnonzero(
                (parents == state) & np.asarray(pc.equal(words, path[level]))
            )
        }
        keep_mask = totals >= min_weight
        keep_mask[list(path_groups.values())] = True
        state_ids = num_states + np.cumsum(keep_mask) - 1
        merged_ids[arcs], is_retained[arcs] = state_ids[groups], keep_mask[groups]
        path_states, num_states = {
            path: state_ids[group] for path, group in path_groups.items()
        }, num_states + keep_mask.sum()
        levels.append(
            (
                np.full(keep_mask.sum(), level + 1, np.uint8),
                parents[keep_mask],
                words.filter(keep_mask),
                totals[keep_mask],
            )
        )
    depths, sources, words, weights = zip(*levels)
    return Transducer(
        np.concatenate(depths),
        np.concatenate(sources),
        pa.concat_arrays(words),
        np.concatenate(weights),
    )


def to_sorted_path_counts(
    transducer: Transducer, width: int
) -> tuple[Paths, np.ndarray]:
    """Return the sorted distinct paths and their counts, in the form that :func:`build` takes as input."""
    child_weights = np.zeros(len(transducer.weight) + 1, np.int64)
    np.add.at(child_weights, transducer.source, transducer.weight)
    final_weights = transducer.weight - child_weights[:-1]
    final_states = np.flatnonzero(final_weights)
    word_indices = np.full((len(final_states), width), -1)
    states = final_states.copy()
    for level in reversed(range(width)):
        at_level = transducer.depth[states] == level + 1
        word_indices[at_level, level] = states[at_level]
        states[at_level] = transducer.source[states[at_level]]
    paths = Paths.spell(transducer.word, word_indices)
    order = np.argsort(to_sort_keys(paths.rows))
    return paths._replace(rows=paths.rows[order]), final_weights[final_states[order]]


def compose(paths: Paths, transducer: Transducer) -> np.ndarray:
    """Traverse the transducer for all paths at once, returning the state after each word, or -1 if unmatched."""
    num_symbols = len(paths.symbols) + 1
    labels = pc.index_in(transducer.word, paths.symbols).fill_null(-1).to_numpy() + 1
    arc_keys = transducer.source * num_symbols + labels
    order = np.argsort(arc_keys)
    visited = np.full(paths.rows.shape, -1)
    active_rows = np.arange(len(paths.rows))
    states = np.full(len(paths.rows), START_STATE)
    for level, column in enumerate(paths.rows.T):
        lookup_keys = states * num_symbols + column[active_rows]
        states = order[np.searchsorted(arc_keys, lookup_keys, "right", order) - 1]
        is_match = (arc_keys[states] == lookup_keys) & (column[active_rows] > 0)
        active_rows = active_rows[is_match]
        states = states[is_match]
        visited[active_rows, level] = states
    return visited


def accepted(transducer: Transducer) -> Iterator[tuple[int, tuple[bytes, ...]]]:
    """Yield each state's weight and the word sequence that reaches it."""
    prefixes = {START_STATE: ()}
    for state, (source, word) in enumerate(
        zip(transducer.source.tolist(), transducer.word.to_pylist())
    ):
        prefixes[state] = (*prefixes[source], word)
        yield int(transducer.weight[state]), prefixes[state]
