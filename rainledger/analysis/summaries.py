"""Network-wide statistics computed from small, mergeable summaries.

Amounts are integers below 99,999, so a histogram has bounded size like a sketch, but is exact and
cheaper to build. Only the distinct station count needs a sketch (HyperLogLog).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
)

from rainledger.functions.calendar import day_bitmask
from rainledger.functions.flags import is_wet_hour
from rainledger.schemas import Table

QUANTILES_PER_MILLE = (500, 900, 990, 999)

# 2**14 registers give a standard error of 0.8%, in at most 16 KB.
_SKETCH_BITS = 14

WET_SUMMARIES = Table(
    "wet_station_summaries",
    "state_code string, year string, wet_hours bigint, station_days bigint, station_sketch binary",
    ("state_code", "year"),
)


def compute_intensity_quantiles(
    hourly: DataFrame, per_mille: Sequence[int] = QUANTILES_PER_MILLE
) -> DataFrame:
    """Compute exact quantiles of wet-hour amounts per state and overall (state code 'all')."""
    state_window = Window.partitionBy("state_code")
    return (
        hourly.filter(is_wet_hour())
        .groupBy("state_code", "amount")
        .count()
        .selectExpr(
            "explode(array(state_code, 'all')) AS state_code", "amount", "count"
        )
        .withColumns(
            {
                "up_to": F.sum("count").over(state_window.orderBy("amount")),
                "wet_hours": F.sum("count").over(state_window),
            }
        )
        .withColumn("per_mille", explode(lit(list(per_mille))))
        .filter("up_to * 1000 >= wet_hours * per_mille")
        .groupBy("state_code", "per_mille", "wet_hours")
        .agg(F.min("amount").alias("amount"))
    )


def find_frequent_amounts(hourly: DataFrame, min_percent: int = 2) -> DataFrame:
    """Find the amounts that account for at least ``min_percent`` of wet hours, per state and unit."""
    return (
        hourly.filter(is_wet_hour())
        .groupBy("state_code", "units", "amount")
        .agg(count("*").alias("occurrences"))
        .withColumn(
            "wet_hours",
            F.sum("occurrences").over(Window.partitionBy("state_code", "units")),
        )
        .filter(f"occurrences * 100 >= wet_hours * {min_percent}")
        .select("state_code", "units", "amount", "wet_hours", "occurrences")
    )


def wet_station_summaries(hourly: DataFrame) -> DataFrame:
    """Aggregate per state and year: additive wet-hour and station-day counts, and an HLL sketch of stations."""
    return (
        hourly.filter(is_wet_hour())
        .groupBy("station", "period")
        .agg(count("*").alias("hours"), bit_count(bit_or(day_bitmask())).alias("days"))
        .groupBy(
            expr("left(station, 2) AS state_code"), expr("left(period, 4) AS year")
        )
        .agg(
            F.sum("hours").alias("wet_hours"),
            F.sum("days").alias("station_days"),
            hll_sketch_agg("station", _SKETCH_BITS).alias("station_sketch"),
        )
    )


def count_wet_stations(summaries: DataFrame) -> DataFrame:
    """Cube the summaries by state and year into wet hours, approximate distinct stations and station-days.

    Subtotal rows are labelled 'all'.
    """
    return (
        summaries.cube("state_code", "year")
        .agg(
            F.sum("wet_hours").alias("wet_hours"),
            hll_sketch_estimate(hll_union_agg("station_sketch")).alias("stations"),
            F.sum("station_days").alias("station_days"),
        )
        .filter("wet_hours > 0")
        .fillna("all", ["state_code", "year"])
    )
