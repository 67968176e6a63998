"""The station, date and state dimensions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import dayofmonth, dayofyear, expr, month, year

from rainledger.functions.calendar import day_ordinal, date_to_period
from rainledger.operators.history import get_latest_station_versions
from rainledger.schemas import STATION

# The date dimension always covers this range, and extends to the end of the latest year with facts.
CALENDAR_START = dt.date(1960, 1, 1)
MIN_CALENDAR_END = dt.date(1998, 12, 31)


def observed_stations(daily: DataFrame) -> DataFrame:
    """Return the distinct stations that have readings."""
    return daily.select("station").distinct()


def build_station_dimension(history: DataFrame, daily: DataFrame) -> DataFrame:
    """Return the attributes of the latest version of every observed station.

    Distinct versions that tie on ``begin_date`` each produce a row, so ``station`` is not a unique key.
    """
    attribute_cols = STATION.columns[1:]
    versions = history.select("coop_id", "begin_date", *attribute_cols).distinct()
    return (
        get_latest_station_versions(versions)
        .selectExpr("coop_id AS station", *attribute_cols)
        .join(observed_stations(daily), "station", "left_semi")
    )


def date_dimension(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """Return one row per day from ``start`` to ``end`` inclusive, or no rows if ``end`` is before ``start``."""
    days = spark.range(max((end - start).days + 1, 0))
    return days.selectExpr(
        f"date_add(DATE '{start.isoformat()}', int(id)) AS d"
    ).select(
        day_ordinal("d").alias("id"),
        expr("string(d) AS iso_date"),
        year("d").alias("year"),
        month("d").alias("month"),
        dayofmonth("d").alias("day"),
        dayofyear("d").alias("day_of_year"),
        date_to_period("d").alias("period"),
    )


def get_calendar_end(daily: DataFrame) -> dt.date:
    """Return the end date that the date dimension needs to cover these facts."""
    last_year = daily.agg(year(F.max("read_date"))).first()[0]
    return dt.date(max(last_year or 1, MIN_CALENDAR_END.year), 12, 31)


def join_state_names(facts: DataFrame, states: DataFrame) -> DataFrame:
    """Add ``state_abbr`` and ``state_name``, which are null for unmatched state codes.

    Spark broadcasts the states table after checking its size, so the facts are not shuffled.
    """
    return facts.join(states, "state_code", "left").selectExpr(
        *facts.columns, "state_abbr", "state_name"
    )
