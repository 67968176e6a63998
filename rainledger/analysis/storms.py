"""Storms and the heaviest bursts of rain, for drainage design."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, year

from rainledger.analysis.series import wet_hours
from rainledger.functions.calendar import clock_to_date_and_hour, clock_to_date
from rainledger.operators.sequences import assign_overlapping_blocks, merge_runs

# This many dry hours in a row end a storm.
STORM_GAP_HOURS = 6
DURATIONS = (1, 2, 3, 6, 12, 24)
RETURN_PERIOD_YEARS = (2, 10, 25, 100)

EULER_GAMMA = 0.5772156649


def group_into_storms(wet: DataFrame, gap_hours: int = STORM_GAP_HOURS) -> DataFrame:
    """Group wet hours (station, clock, amount) into storms, with their depth, length and peak."""
    # One number ranks the hours by amount and then earliest first, and keeps aggregation hashed.
    span, offset = 2**32, 2**31
    hours = wet.selectExpr(
        "station",
        "clock AS first",
        "clock AS last",
        "1 AS wet_hours",
        "amount AS total_amount",
        f"amount * {span} + ({offset} - clock) AS peak",
    )
    measures = {"wet_hours": "sum", "total_amount": "sum", "peak": "max"}
    return merge_runs(hours, ["station"], gap_hours, measures).select(
        "station",
        *clock_to_date_and_hour("first", "start"),
        *clock_to_date_and_hour("last", "end"),
        expr("last - first + 1 AS duration_hours"),
        expr("int(wet_hours) AS wet_hours"),
        "total_amount",
        expr(f"int(peak div {span}) AS peak_amount"),
        expr(f"int({offset} - peak % {span} - first) AS hours_to_peak"),
    )


def storm_events(hourly: DataFrame, gap_hours: int = STORM_GAP_HOURS) -> DataFrame:
    """Split each gauge's record into storms. Flagged and absent hours count as dry."""
    return group_into_storms(wet_hours(hourly), gap_hours)


def _trailing_hours_window(hours: int) -> WindowSpec:
    return (
        Window.partitionBy("station", "block")
        .orderBy("clock")
        .rangeBetween(1 - hours, 0)
    )


def find_heavy_rain_hours(wet: DataFrame, at_least: int = 150) -> DataFrame:
    """The wet hours (station, clock, amount) that end six hours with ``at_least`` this much rain."""
    return (
        assign_overlapping_blocks(wet, back=5)
        .withColumns(
            {
                "six_hour_amount": F.sum("amount").over(_trailing_hours_window(6)),
                "wet_hours": count("*").over(_trailing_hours_window(6)).cast("int"),
            }
        )
        .filter(f"own AND six_hour_amount >= {at_least}")
        .select(
            "station",
            *clock_to_date_and_hour("clock", "read"),
            "six_hour_amount",
            "wet_hours",
        )
    )


def annual_duration_maxima(
    hourly: DataFrame, durations: Sequence[int] = DURATIONS
) -> DataFrame:
    """Each station-year's greatest rain within each duration, and the earliest hour that ends it."""
    sums = assign_overlapping_blocks(
        wet_hours(hourly), back=max(durations) - 1
    ).withColumns(
        {
            f"sum_{hours}": F.sum("amount").over(_trailing_hours_window(hours))
            for hours in durations
        }
    )
    best = ", ".join(
        f"{hours}, max(sum_{hours}), max_by(clock, sum_{hours} * {2**32} - clock)"
        for hours in durations
    )
    return (
        sums.filter("own")
        .groupBy("station", year(clock_to_date("clock")).alias("year"))
        .agg(
            expr(
                f"stack({len(durations)}, {best}) AS (duration_hours, max_amount, last)"
            )
        )
        .select(
            "station",
            "year",
            "duration_hours",
            "max_amount",
            *clock_to_date_and_hour("last", "end"),
        )
    )


def get_complete_year_maxima(hourly: DataFrame) -> DataFrame:
    """The annual maxima of the station-years that reported in all twelve months."""
    full_years = (
        hourly.groupBy("station", year("read_date").alias("year"))
        .agg(expr("bit_count(bit_or(shiftleft(1, month(read_date)))) AS months"))
        .filter("months = 12")
    )
    return annual_duration_maxima(hourly).join(
        full_years, ["station", "year"], "left_semi"
    )


def design_rain_depths(
    hourly: DataFrame, return_years: Sequence[int] = RETURN_PERIOD_YEARS
) -> DataFrame:
    """Depths that recur every so many years, by a Gumbel moment fit to three or more maxima."""

    def frequency_factor(years: int) -> float:
        return (
            -math.sqrt(6) / math.pi * (EULER_GAMMA + math.log(-math.log(1 - 1 / years)))
        )

    factors = ", ".join(
        f"{years}, {frequency_factor(years)}D" for years in return_years
    )
    return (
        get_complete_year_maxima(hourly)
        .groupBy("station", "duration_hours")
        .agg(
            expr("int(count(*)) AS years"),
            expr("avg(max_amount) AS mean"),
            expr("stddev_samp(max_amount) AS spread"),
        )
        .filter("years >= 3")
        .selectExpr(
            "*", f"stack({len(return_years)}, {factors}) AS (return_years, factor)"
        )
        .selectExpr(
            "station",
            "duration_hours",
            "return_years",
            "years",
            "mean + factor * spread AS depth",
            "(mean + factor * spread) / duration_hours AS intensity",
        )
    )
