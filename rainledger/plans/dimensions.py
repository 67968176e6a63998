"""Jobs that write the station history and dimension tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from rainledger.operators.audit import key_violations, validate_constraints
from rainledger.operators.dimensions import (
    CALENDAR_START,
    get_calendar_end,
    date_dimension,
    observed_stations,
    build_station_dimension,
)
from rainledger.operators.history import ingest_station_history, rejected_history_lines
from rainledger.schemas import (
    AMBIGUOUS_STATIONS,
    DAILY,
    DATE,
    HISTORY_CHANGES,
    HISTORY_QUARANTINE,
    STATE,
    STATION,
    STATION_HISTORY,
)
from rainledger.scratch import materialize, scratch_scope
from rainledger.sources.warehouse import Append, Change, Merge, Replace, Warehouse


def plan_history_tables(lines: DataFrame) -> list[Change]:
    """Plan the station history table and its quarantine table."""
    return [
        Replace(STATION_HISTORY, ingest_station_history(lines)),
        Replace(HISTORY_QUARANTINE, rejected_history_lines(lines)),
    ]


def load_station_history(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Overwrite the history table from the history file, quarantining lines with an invalid date."""
    warehouse.commit(*plan_history_tables(lines))
    return warehouse.read(STATION_HISTORY)


@scratch_scope()
def merge_station_history(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Merge a newer history file, replacing all stored versions of each ``source_id`` it contains.

    Returns the merged table with each row's ``origin``: 'kept', 'revised' or 'new'.
    """
    incoming = materialize(
        ingest_station_history(lines).filter("source_id IS NOT NULL")
    )
    existing = warehouse.read(STATION_HISTORY)
    origins = materialize(
        incoming.selectExpr("source_id", "true AS is_incoming")
        .union(existing.selectExpr("source_id", "false"))
        .groupBy("source_id")
        .agg(
            expr("bool_or(is_incoming) AS delivered"),
            expr("if(bool_and(is_incoming), 'new', 'revised') AS origin"),
        )
        .filter("delivered")
    )
    warehouse.commit(
        Merge(STATION_HISTORY, incoming, origins.select("source_id")),
        Replace(
            HISTORY_QUARANTINE, rejected_history_lines(lines, needs_source_id=True)
        ),
        Replace(HISTORY_CHANGES, origins),
    )
    return (
        warehouse.read(STATION_HISTORY)
        .join(warehouse.read(HISTORY_CHANGES), "source_id", "left")
        .selectExpr(*STATION_HISTORY.columns, "coalesce(origin, 'kept') AS origin")
    )


def plan_station_tables(warehouse: Warehouse) -> list[Change]:
    """Plan the station dimension and the table listing its duplicate station keys."""
    stations = materialize(
        build_station_dimension(warehouse.read(STATION_HISTORY), warehouse.read(DAILY))
    )
    return [
        Replace(STATION, stations),
        Replace(AMBIGUOUS_STATIONS, key_violations(stations, ["station"])),
    ]


@scratch_scope()
def build_station_master(warehouse: Warehouse) -> DataFrame:
    """Write the latest attributes of every observed station."""
    warehouse.commit(*plan_station_tables(warehouse))
    return warehouse.read(STATION)


def plan_date_table(
    warehouse: Warehouse, start: dt.date = CALENDAR_START, end: dt.date | None = None
) -> Change:
    end = end or get_calendar_end(warehouse.read(DAILY))
    return Replace(DATE, date_dimension(warehouse.spark, start, end))


def build_date_dimension(
    warehouse: Warehouse, start: dt.date = CALENDAR_START, end: dt.date | None = None
) -> DataFrame:
    """Write the date dimension. Without ``end``, it runs through the last year that has daily rows."""
    warehouse.commit(plan_date_table(warehouse, start, end))
    return warehouse.read(DATE)


def plan_dimension_updates(warehouse: Warehouse, daily: DataFrame) -> list[Change]:
    """Plan appends of the missing stations and dates for incoming daily rows, without reading stored facts.

    Dimensions that do not exist are not created, and no files are written for up-to-date ones.
    """
    changes = []
    if warehouse.has(STATION):
        new_stations = observed_stations(daily).join(
            warehouse.read(STATION), "station", "left_anti"
        )
        stations = materialize(
            build_station_dimension(warehouse.read(STATION_HISTORY), new_stations)
        )
        if not stations.isEmpty():
            changes += [
                Append(STATION, stations),
                Append(AMBIGUOUS_STATIONS, key_violations(stations, ["station"])),
            ]
    if warehouse.has(DATE):
        next_ordinal = (
            warehouse.read(DATE).agg(F.max("id") + 1).first()[0]
            or CALENDAR_START.toordinal()
        )
        if next_ordinal <= (end := get_calendar_end(daily)).toordinal():
            changes.append(
                Append(
                    DATE,
                    date_dimension(
                        warehouse.spark, dt.date.fromordinal(next_ordinal), end
                    ),
                )
            )
    return changes


def plan_state_table(states: DataFrame) -> Change:
    validate_constraints(states, STATE)
    return Replace(STATE, states)


def store_states(warehouse: Warehouse, states: DataFrame) -> DataFrame:
    """Write the state dimension, rejecting duplicate codes because they would duplicate facts in joins."""
    warehouse.commit(plan_state_table(states))
    return warehouse.read(STATE)
