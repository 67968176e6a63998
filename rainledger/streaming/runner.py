"""Run a streaming query into a warehouse with exactly-once semantics.

Corrections arrive years late and none may be dropped, so no watermark could ever evict state
from a state store. These jobs keep their state in warehouse tables instead, and a micro-batch reads
back only the days or months that it affects. State, results and the batch ID are written in one
atomic commit, so a batch that is replayed after a restart is detected and skipped.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rainledger.scratch import scratch_scope
from rainledger.sources.warehouse import Append, Change, Merge, Pending, Warehouse

# Takes the warehouse and a micro-batch, and returns the table changes to commit.
BatchHandler = Callable[[Warehouse, DataFrame], list[Change | Pending]]

# Micro-batches append small files, so every Nth batch compacts the partitions it writes to.
BATCHES_PER_COMPACTION = 64


def _with_compaction(change: Change | Pending) -> Change | Pending:
    if callable(change):
        return lambda: list(map(_with_compaction, change()))
    if isinstance(change, Append) and change.table.partition:
        change = Merge(
            change.table,
            change.rows,
            change.rows.select(change.table.columns[0]).limit(0),
        )
    return replace(change, compact=True) if isinstance(change, Merge) else change


@scratch_scope()
def apply_batch(
    warehouse: Warehouse, name: str, update: BatchHandler, batch: DataFrame, number: int
) -> None:
    """Commit one micro-batch of the stream ``name``, skipping it if it has already been committed."""
    progress_key = f"stream/{name}"
    if number <= warehouse.mark(progress_key, -1):
        return
    changes = update(warehouse, batch)
    if (number + 1) % BATCHES_PER_COMPACTION == 0:
        changes = map(_with_compaction, changes)
    warehouse.commit(*changes, marks={progress_key: number})


def start(
    warehouse: Warehouse,
    name: str,
    source: DataFrame,
    update: BatchHandler,
    every: str | None = None,
) -> StreamingQuery:
    """Start or resume a stream with trigger interval ``every``. If unset, process the available data and stop.

    The checkpoint is stored inside the warehouse, so the two are always moved or restored together.
    """
    stream_warehouse = Warehouse(warehouse.spark, warehouse.root)

    def process_batch(batch: DataFrame, number: int) -> None:
        apply_batch(stream_warehouse, name, update, batch, number)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        source.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{warehouse.root}/_streams/{name}")
        .trigger(**trigger)
        .start()
    )
