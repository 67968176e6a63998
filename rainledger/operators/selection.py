"""Filter rows by station range and month range."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

# A single value or an inclusive (start, end) pair. An end of None defaults to the start.
Range = str | tuple[str, str | None]


def bounds(value_range: Range) -> tuple[str, str]:
    start, end = (value_range, None) if isinstance(value_range, str) else value_range
    return start, start if end is None else end


def in_ranges(stations: Range, periods: Range) -> Column:
    """Return a predicate for rows within both ranges. Bounds are inclusive and compared as strings."""
    return col("station").between(*bounds(stations)) & col("period").between(
        *bounds(periods)
    )


def select_hourly_range(
    hourly: DataFrame, stations: Range, periods: Range
) -> DataFrame:
    """Return the hourly rows for the requested stations and months, sorted by station and time."""
    return hourly.filter(in_ranges(stations, periods)).orderBy(
        "station", "period", "read_date", "read_hour"
    )
