"""Helpers for limiting Arrow batch sizes and splitting text arrays into words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_BATCH_BYTES = 2**21
MAX_BATCH_ROWS = 5_000

# Lookup tables of whether each byte value is part of a word. All non-ASCII bytes are.
IS_NON_SPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
IS_ALPHANUMERIC = np.array(
    [byte > 127 or bytes([byte]).isalnum() for byte in range(256)]
)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries so that each slice holds about ``MAX_BATCH_BYTES`` of ``column``."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch[column]).to_numpy(), dtype=np.int64
        )
        slice_starts = np.flatnonzero(
            np.diff(end_offsets // MAX_BATCH_BYTES, prepend=-1)
        ).tolist()
        for start, stop in zip(slice_starts, [*slice_starts[1:], batch.num_rows]):
            yield batch.slice(start, stop - start)


def batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield rows as tuples, converting them in small chunks."""
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, 256).columns)
            )


def rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Buffer tuples into batches, flushing when the row count or the last column's total length reaches its limit."""

    def build_batch(buffer: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([list(values) for values in zip(*buffer)], schema=schema)

    buffer, buffered_length = [], 0
    for row in rows:
        buffer.append(row)
        buffered_length += 0 if row[-1] is None else len(row[-1])
        if buffered_length >= MAX_BATCH_BYTES or len(buffer) >= MAX_BATCH_ROWS:
            yield build_batch(buffer)
            buffer, buffered_length = [], 0
    if buffer:
        yield build_batch(buffer)


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets of the text boundaries."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(
        texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset
    )
    return (
        np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(
    texts: pa.Array, is_word_byte: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return the words of all texts as one flat binary array, and the offsets of each text's words in it."""
    data, offsets = get_bytes_and_offsets(texts)
    in_word = is_word_byte[data]
    after_boundary = np.concatenate([[True], ~in_word])
    after_boundary[offsets] = True
    is_word_start = in_word & after_boundary[:-1]
    word_data = data[in_word]
    word_offsets = np.append(np.flatnonzero(is_word_start[in_word]), len(word_data))
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(word_data)]
    words = pa.Array.from_buffers(pa.large_binary(), len(word_offsets) - 1, buffers)
    return words, np.searchsorted(np.flatnonzero(is_word_start), offsets)
