"""Stormwater tank simulation over wet hours, vectorized across the station-years of a batch."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Each wet hour is packed into one integer: clock hour * AMOUNT_RADIX + amount.
AMOUNT_RADIX = 2**17

RUN_SCHEMA = "capacity bigint, content bigint, peak bigint, overflow bigint, hours bigint, days bigint"

_MAX_BATCH_HOURS = 2**20


def _simulate_tank_runs(hours: pa.ListArray, tanks: pa.ListArray) -> pa.ListArray:
    """Simulate all tanks in lockstep, with step k processing the k-th wet hour of each tank's year.

    Tanks are sorted by wet-hour count, descending, so the active ones always form a prefix.
    """
    clock_hours, amounts = np.divmod(hours.flatten().to_numpy(), AMOUNT_RADIX)
    year_index = pc.list_parent_indices(tanks).to_numpy()
    lengths = pc.list_value_length(hours).to_numpy()
    order = np.argsort(-lengths[year_index], kind="stable")
    offsets = (np.cumsum(lengths) - lengths)[year_index[order]]
    lengths = lengths[year_index[order]]
    capacity, content = (
        column.to_numpy().astype(np.int64)[order]
        for column in tanks.flatten().flatten()
    )
    peak, overflow, overflow_hours, overflow_days = np.zeros((4, len(order)), np.int64)
    last_overflow_day = np.full(len(order), np.iinfo(np.int64).min)
    for step, n_active in enumerate(
        np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    ):
        hour_index = offsets[:n_active] + step
        dry_hours = (
            clock_hours[hour_index] - clock_hours[hour_index - 1] - 1 if step else 0
        )
        level = np.maximum(content[:n_active] - dry_hours, 0) + amounts[hour_index] - 1
        content[:n_active] = np.minimum(level, capacity[:n_active])
        peak[:n_active] = np.maximum(peak[:n_active], content[:n_active])
        overflowing = np.flatnonzero(level > capacity[:n_active])
        day = clock_hours[hour_index[overflowing]] // 24
        overflow[overflowing] += level[overflowing] - capacity[overflowing]
        overflow_hours[overflowing] += 1
        overflow_days[overflowing] += day != last_overflow_day[overflowing]
        last_overflow_day[overflowing] = day
    results = np.stack(
        [capacity, content, peak, overflow, overflow_hours, overflow_days]
    )[:, np.argsort(order)]
    runs = pa.StructArray.from_arrays(
        list(results), [field.split()[0] for field in RUN_SCHEMA.split(",")]
    )
    return pa.ListArray.from_arrays(pc.subtract(tanks.offsets, tanks.offsets[0]), runs)


def run_tanks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each year's sorted ``hours`` and its ``tanks`` (capacity, initial content) with simulated ``runs``."""
    for batch in filter(len, batches):
        chunk_ids = (
            np.cumsum(pc.list_value_length(batch["hours"]).to_numpy())
            // _MAX_BATCH_HOURS
        )
        for start, num_rows in zip(
            *np.unique(chunk_ids, return_index=True, return_counts=True)[1:]
        ):
            chunk = batch.slice(start, num_rows)
            yield chunk.drop_columns(["hours", "tanks"]).append_column(
                "runs", _simulate_tank_runs(chunk["hours"], chunk["tanks"])
            )
