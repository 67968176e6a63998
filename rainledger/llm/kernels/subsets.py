"""Count the records that pass each subset of filters, toggling one filter at a time in Gray-code order."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from rainledger.llm.kernels.batches import rows_to_batches, batches_to_rows


def count_survivors_by_subset(
    masks: np.ndarray, counts: np.ndarray, filters: int
) -> np.ndarray:
    """Return an array whose row s sums the ``counts`` of the cells that pass every filter in subset s.

    Subsets are visited in Gray-code order. Each cell tracks how many active filters it fails, and is
    subtracted from the running total when that number becomes nonzero and added back when it returns to zero.
    """
    subset_totals = np.empty((2**filters, counts.shape[1]), np.int64)
    failure_counts = np.zeros(len(masks), np.int64)
    running_total = counts.sum(axis=0)
    active_mask = 0
    subset_totals[active_mask] = running_total
    for step in range(1, 2**filters):
        toggled_bit = step & -step
        active_mask ^= toggled_bit
        fails_filter = (masks & toggled_bit) > 0
        if active_mask & toggled_bit:
            running_total -= counts[fails_filter & (failure_counts == 0)].sum(axis=0)
            failure_counts[fails_filter] += 1
        else:
            failure_counts[fails_filter] -= 1
            running_total += counts[fails_filter & (failure_counts == 0)].sum(axis=0)
        subset_totals[active_mask] = running_total
    return subset_totals


def subset_survivors(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema, filters: int
) -> Iterator[pa.RecordBatch]:
    """Map each (part, masks, counts) row to its passing totals, indexed by filter subset and then by metric."""
    rows = (
        (
            part,
            count_survivors_by_subset(
                np.array(masks), np.array(counts, np.int64), filters
            ).tolist(),
        )
        for part, masks, counts in batches_to_rows(batches)
    )
    return rows_to_batches(rows, schema)
