"""Conflict resolution for overlapping files, in arrival order."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa


def refuse_latecomers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the files that overlap an earlier accepted file, given (file_name, overlap) rows in arrival order."""
    rows = (row for batch in batches for row in batch.to_pylist())
    accepted_overlaps, rejected_files = set(), []
    for file_name, file_rows in groupby(rows, itemgetter("file_name")):
        overlaps = [row["overlap"] for row in file_rows]
        if accepted_overlaps.isdisjoint(overlaps):
            accepted_overlaps.update(overlaps)
        else:
            rejected_files.append(file_name)
    yield pa.record_batch({"file_name": pa.array(rejected_files, pa.string())})
