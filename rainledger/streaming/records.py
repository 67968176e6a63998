"""Incremental ingestion of record files into the warehouse, keeping the latest line per station-day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rainledger.operators.records import (
    validate_lines,
    in_record_file,
    ingest_daily,
    ingest_hourly,
    get_latest_station_days,
)
from rainledger.operators.skew import disable_broadcast
from rainledger.plans.summaries import plan_repair_log_cleanup, plan_station_day_upsert
from rainledger.schemas import DAILY, DAY_KEY, HOURLY, RECORD_QUARANTINE, Table
from rainledger.scratch import materialize
from rainledger.sources.landing import landed_lines, with_line_numbers
from rainledger.sources.pruning import build_day_filter
from rainledger.sources.warehouse import Append, Change, Merge, Pending, Warehouse

LATEST_LINES = Table(
    "winning_lines",
    "station string, read_date date, period string, line_id bigint",
    DAY_KEY,
    partition="period",
)


def update_facts(
    warehouse: Warehouse, lines: DataFrame, refresh: bool = False
) -> list[Change | Pending]:
    """Upsert whole station-days from well-formed lines, unless an equal or greater ``line_id`` is already stored.

    With ``refresh``, the same commit repairs those days and recomputes the summaries for their months.
    """
    key_columns = list(DAY_KEY)
    lines = lines.filter(in_record_file())
    records = materialize(get_latest_station_days(lines))
    day_filter = build_day_filter(records)
    if warehouse.has(LATEST_LINES):
        stored_line_ids = warehouse.read(LATEST_LINES, day_filter).selectExpr(
            *key_columns, "line_id AS standing_id"
        )
        candidates = records.join(
            disable_broadcast(stored_line_ids), key_columns, "left"
        )
        records = materialize(
            candidates.filter("standing_id IS NULL OR line_id > standing_id")
        )
    return [
        Merge(LATEST_LINES, records, records.select(*key_columns), day_filter),
        *_build_ingest_changes(warehouse, lines, records, refresh),
    ]


def update_warehouse(warehouse: Warehouse, lines: DataFrame) -> list[Change | Pending]:
    """Update the fact tables, their repair flags, the error tables, coverage and all totals."""
    return update_facts(warehouse, lines, refresh=True)


def update_facts_from_text(
    warehouse: Warehouse, text: DataFrame, refresh: bool = False
) -> list[Change | Pending]:
    """Like :func:`update_facts`, but for a text file stream, where later batches always overwrite earlier ones."""
    lines = materialize(landed_lines(text))
    return _build_ingest_changes(
        warehouse, lines, materialize(get_latest_station_days(lines)), refresh
    )


def _build_ingest_changes(
    warehouse: Warehouse, lines: DataFrame, records: DataFrame, refresh: bool
) -> list[Change | Pending]:
    invalid_lines = (
        validate_lines(lines)
        .filter("fault IS NOT NULL")
        .withColumnRenamed("fault", "reason")
    )
    quarantined_lines = with_line_numbers(invalid_lines, lines)
    hourly = ingest_hourly(records)
    daily = ingest_daily(records)
    if refresh:
        return [
            Append(RECORD_QUARANTINE, quarantined_lines),
            *plan_station_day_upsert(warehouse, hourly, daily),
        ]
    station_days = records.select(*DAY_KEY)
    day_filter = build_day_filter(records)
    return [
        Append(RECORD_QUARANTINE, quarantined_lines),
        Merge(HOURLY, hourly, station_days, day_filter),
        Merge(DAILY, daily, station_days, day_filter),
        *plan_repair_log_cleanup(warehouse, station_days),
    ]


def get_current_days(warehouse: Warehouse) -> DataFrame:
    """Return each stored station-day with its source ``line_id`` and the count and sum of its hourly rows."""
    key_columns = list(DAY_KEY)
    hourly_totals = (
        warehouse.read(HOURLY)
        .groupBy(*key_columns)
        .agg(expr("int(count(*)) AS hour_rows"), expr("sum(amount) AS hour_amount"))
    )
    return (
        warehouse.read(DAILY)
        .join(disable_broadcast(warehouse.read(LATEST_LINES)), key_columns, "left")
        .join(disable_broadcast(hourly_totals), key_columns, "left")
        .select(
            *key_columns,
            "line_id",
            "units",
            "amount",
            "flag1",
            "flag2",
            "hour_rows",
            "hour_amount",
        )
        .fillna(0, ["hour_rows", "hour_amount"])
    )
