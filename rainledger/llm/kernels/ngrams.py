"""Count n-grams with transducers that are built per shard, merged by prefix range, and composed."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rainledger.llm.kernels.batches import (
    rows_to_batches,
    slice_batches,
    batches_to_rows,
    split_words,
    get_bytes_and_offsets,
)
from rainledger.llm.kernels.transducers import (
    MAX_PACKED_WEIGHT,
    Paths,
    Transducer,
    accepted,
    build,
    compose,
    to_sorted_path_counts,
    pack_transducers,
    to_sort_keys,
    union,
    unpack,
)

# N-grams never span these delimiters.
BREAKS = ".,;:!?\n\x0b\x0c\r"
SPACES = " \t"

# A task merges its buffered transducers each time it has read this many states.
STATES_AT_ONCE = 2**22

_IS_BREAK = np.array([chr(byte) in BREAKS for byte in range(256)])
_IN_WORD = np.array([chr(byte) not in BREAKS + SPACES for byte in range(256)])
_AFTER_ALL_WORDS = b"\xff"


class PrefixRanges:
    """Range partitioner for sorted paths. Range r spans bound r - 1 (inclusive) to bound r (exclusive)."""

    def __init__(self, bounds: Iterable[Sequence[bytes]], width: int):
        self.bounds = sorted({tuple(map(bytes, bound)) for bound in bounds})
        self.width = width

    def __len__(self) -> int:
        return len(self.bounds) + 1

    @cached_property
    def _words_and_keys(self) -> tuple[np.ndarray, np.ndarray]:
        paths = Paths.of(self.bounds, self.width)
        return np.asarray(paths.symbols), to_sort_keys(2 * paths.rows)

    def locate(self, paths: Paths) -> np.ndarray:
        """Return the range ID of each path. Words are compared by their rank in the bounds' vocabulary."""
        (vocab, bound_keys), words = self._words_and_keys, np.asarray(paths.symbols)
        ranks = np.append(
            0,
            np.searchsorted(vocab, words, "left")
            + np.searchsorted(vocab, words, "right")
            + 1,
        )
        keys = to_sort_keys(ranks.astype(np.uint32)[paths.rows])
        return np.searchsorted(bound_keys, keys, "right")

    def edges(self, range_id: int) -> list[tuple[bytes, ...]]:
        """Return a range's bounds. Only prefixes of these bounds can be shared with paths in other ranges."""
        return self.bounds[max(range_id - 1, 0) : range_id + 1]

    def touched_by(self, prefix: Sequence[bytes]) -> range:
        """Return the IDs of the ranges that can contain a path with this prefix."""
        first, last = (
            bisect_right(self.bounds, (*prefix, *suffix))
            for suffix in ((), (_AFTER_ALL_WORDS,))
        )
        return range(first, last + 1)


def _extract_longest_phrases(shard: pa.RecordBatch, width: int) -> Paths:
    """Return one path per word: its ``lang``, the word and the following words, up to a delimiter or ``width``."""
    data, offsets = get_bytes_and_offsets(pc.ascii_lower(shard["text"]))
    splits = np.sort(np.concatenate([offsets, np.flatnonzero(_IS_BREAK[data])]))
    segments = pa.Array.from_buffers(
        pa.large_binary(),
        len(splits) - 1,
        [None, pa.py_buffer(splits), pa.py_buffer(data)],
    )
    words, bounds = split_words(segments, _IN_WORD)
    text_bounds = bounds[np.searchsorted(splits, offsets)]
    indices = np.arange(len(words), dtype=np.int32)[:, None] + np.arange(
        -1, width - 1, dtype=np.int32
    )
    indices[indices >= np.repeat(bounds[1:], np.diff(bounds))[:, None]] = -1
    indices[:, 0] = len(words) + np.repeat(np.arange(len(shard)), np.diff(text_bounds))
    return Paths.spell(
        pa.concat_arrays([words, shard["lang"].cast(pa.large_binary())]), indices
    )


def _pack_transducers_by_bundle(
    paths: Paths, ranges: PrefixRanges, span: int, times: np.ndarray | None = None
) -> Iterator[tuple[int, bytes]]:
    """Split sorted paths into bundles of ``span`` ranges, and yield (first range ID, packed transducer) for each."""
    if len(paths.rows):
        bundle_ids = ranges.locate(paths) // span * span
        bundle_starts = np.flatnonzero(np.diff(bundle_ids, prepend=-1))
        transducer, source_rows = build(paths, bundle_starts, times)
        state_offsets = [
            *np.searchsorted(source_rows, bundle_starts).tolist(),
            len(source_rows),
        ]
        yield from zip(
            bundle_ids[bundle_starts].tolist(),
            pack_transducers(transducer, state_offsets),
        )


def count_shards(
    batches: Iterator[pa.RecordBatch],
    schema: pa.Schema,
    ranges: PrefixRanges,
    span: int,
) -> Iterator[pa.RecordBatch]:
    """Convert each shard of (lang, text) rows into one packed transducer per bundle of ``span`` ranges."""
    shards = (
        _extract_longest_phrases(shard, ranges.width).sorted()
        for shard in slice_batches(batches, "text")
    )
    return rows_to_batches(
        (
            row
            for paths in shards
            for row in _pack_transducers_by_bundle(paths, ranges, span)
        ),
        schema,
    )


def narrow_bundles(
    batches: Iterator[pa.RecordBatch],
    schema: pa.Schema,
    ranges: PrefixRanges,
    span: int,
) -> Iterator[pa.RecordBatch]:
    """Merge each bundle's transducers in bounded chunks, then split the results into bundles of ``span`` ranges."""

    def iter_chunks() -> Iterator[list[Transducer]]:
        for _, rows in groupby(batches_to_rows(batches), itemgetter(0)):
            buffer, num_states, total_weight = [], 0, 0
            for transducer in (unpack(packed) for _, packed in rows):
                max_weight = int(transducer.weight.max())
                if (
                    num_states >= STATES_AT_ONCE
                    or total_weight + max_weight > MAX_PACKED_WEIGHT
                ):
                    yield buffer
                    buffer, num_states, total_weight = [], 0, 0
                buffer.append(transducer)
                num_states = num_states + len(transducer.depth)
                total_weight = total_weight + max_weight
            yield buffer

    merged = (
        to_sorted_path_counts(union(chunk), ranges.width) for chunk in iter_chunks()
    )
    return rows_to_batches(
        (
            row
            for paths, counts in merged
            for row in _pack_transducers_by_bundle(paths, ranges, span, counts)
        ),
        schema,
    )


def unite_ranges(
    batches: Iterator[pa.RecordBatch],
    schema: pa.Schema,
    ranges: PrefixRanges,
    min_count: int,
) -> Iterator[pa.RecordBatch]:
    """Merge each range's transducers, and emit its frequent paths plus partial counts for paths that span ranges."""

    def iter_path_counts() -> Iterator[tuple]:
        for range_id, rows in groupby(batches_to_rows(batches), itemgetter(0)):
            buffer, unmerged_states = [], 0
            for _, packed in rows:
                if unmerged_states >= STATES_AT_ONCE:
                    buffer, unmerged_states = [union(buffer)], 0
                buffer.append(unpack(packed))
                unmerged_states += len(buffer[-1].depth)
            yield from accepted(union(buffer, min_count, ranges.edges(range_id)))

    return rows_to_batches(iter_path_counts(), schema)


def route_prefixes(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema, ranges: PrefixRanges
) -> Iterator[pa.RecordBatch]:
    """Replicate each (count, path) row to every range that can contain a path with that prefix."""
    routed = (
        (range_id, count, path)
        for count, path in batches_to_rows(batches)
        for range_id in ranges.touched_by(path)
    )
    return rows_to_batches(routed, schema)


def count_prefixes(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema, width: int
) -> Iterator[pa.RecordBatch]:
    """Map sorted (range, count, path) rows to (highest count of a one-word extension, path, prefix counts)."""

    def iter_prefix_counts() -> Iterator[tuple]:
        for _, rows in groupby(batches_to_rows(batches), itemgetter(0)):
            _, counts, sequences = zip(*rows)
            paths = Paths.of(sequences, width)
            # Every prefix of a path precedes it, so each path adds exactly one state: its final state.
            transducer = build(paths)[0]._replace(weight=np.array(counts, np.int64))
            max_child_counts = np.zeros(len(counts) + 1, np.int64)
            np.maximum.at(max_child_counts, transducer.source, transducer.weight)
            prefix_counts = transducer.weight[compose(paths, transducer)].tolist()
            yield from (
                (best, path, padded[: len(path)])
                for best, path, padded in zip(
                    max_child_counts.tolist(), sequences, prefix_counts
                )
            )

    return rows_to_batches(iter_prefix_counts(), schema)
