"""Longest-processing-time (LPT) scheduling over a min-heap of shard loads."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pyarrow as pa

from rainledger.llm.kernels.batches import rows_to_batches, batches_to_rows

GROUPS_PER_RUN = 2**16


def assign_to_least_loaded(
    heap: list[tuple[int, int]], size: int, num_groups: int
) -> Iterator[tuple[int, int]]:
    """Greedily assign equal-sized groups to the least-loaded shard, and yield (shard, groups assigned).

    Shards are popped from the (load, shard) heap until those popped can take all groups without exceeding
    the next shard's load, then filled to a common level. This keeps the cost from growing with ``num_groups``.
    """
    least_loaded, level_sum = [], 0
    while (
        heap
        and len(least_loaded) < num_groups
        and heap[0][0] // size * len(least_loaded) - level_sum < num_groups
    ):
        least_loaded.append(heapq.heappop(heap))
        level_sum += least_loaded[-1][0] // size
    target_level, remainder = divmod(level_sum + num_groups, len(least_loaded))
    least_loaded.sort(key=lambda entry: (entry[0] % size, entry[1]))
    for rank, (load, shard) in enumerate(least_loaded):
        assigned = target_level - load // size + (rank < remainder)
        heapq.heappush(heap, (load + assigned * size, shard))
        yield shard, assigned


def plan_shards(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema, shards: int
) -> Iterator[pa.RecordBatch]:
    """Assign groups to shards as (shard, first, last) runs. Input rows are (size, group count), largest size first."""
    heap = [(0, shard) for shard in range(shards)]

    def assign_runs(size: int, num_groups: int) -> Iterator[tuple[int, int, int]]:
        offset = 0
        for shard, assigned in assign_to_least_loaded(heap, size, num_groups):
            for first in range(offset, offset + assigned, GROUPS_PER_RUN):
                yield shard, first, min(first + GROUPS_PER_RUN, offset + assigned) - 1
            offset += assigned

    return rows_to_batches(
        (
            (size, list(assign_runs(size, count)))
            for size, count in batches_to_rows(batches)
        ),
        schema,
    )
