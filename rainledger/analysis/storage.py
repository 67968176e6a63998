"""Stormwater tank simulation: how much of each gauge's rainfall a tank would have captured."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import collect_list, explode, expr, year

from rainledger.analysis.series import wet_hours
from rainledger.functions.calendar import clock_to_date
from rainledger.kernels.tanks import AMOUNT_RADIX, RUN_SCHEMA, run_tanks
from rainledger.operators.skew import disable_broadcast
from rainledger.scratch import materialize

CAPACITIES = (25, 50, 100, 200)


def _simulate_years(station_years: DataFrame) -> DataFrame:
    """Simulate each station-year's wet ``hours`` for each of its ``tanks``, with one entry in ``runs`` per tank."""
    passthrough_ddl = station_years.drop("hours", "tanks").schema.toDDL()
    return station_years.mapInArrow(
        run_tanks, f"{passthrough_ddl}, runs array<struct<{RUN_SCHEMA}>>"
    )


def simulate_storm_storage(
    hourly: DataFrame, capacities: Sequence[int] = CAPACITIES
) -> DataFrame:
    """Compute overflow amount, overflow frequency and peak storage per station, wet year and capacity.

    A tank starts empty and is never reset. Each hour, rainfall is added, one hundredth of an inch drains,
    and anything above capacity overflows. The net effect of a year is to shift the starting level and
    clamp it between the final levels of an initially empty and an initially full tank. Years can
    therefore be simulated in parallel, with only the shift and two bounds folded sequentially per station.
    """
    station_years = materialize(
        wet_hours(hourly)
        .groupBy("station", year(clock_to_date("clock")).alias("year"))
        .agg(
            expr(
                f"sort_array(collect_list(bigint(clock) * {AMOUNT_RADIX} + amount)) AS hours"
            ),
            expr("sum(amount) AS rain_amount"),
            expr("min(clock) AS first"),
            expr("max(clock) AS last"),
        )
    )
    empty_and_full_tanks_sql = ", ".join(
        f"struct({capacity} AS capacity, {start} AS start)"
        for capacity in capacities
        for start in (0, capacity)
    )
    bounds_sql = ", ".join(
        f"struct({capacity} AS capacity, runs[{2 * i}].content AS low, runs[{2 * i + 1}].content AS high)"
        for i, capacity in enumerate(capacities)
    )
    transition_sql = (
        "struct(first, last, rain_amount - (last - first + 1) AS shift, low, high)"
    )
    prior_years_window = (
        Window.partitionBy("station", "capacity")
        .orderBy("year")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def drained_level_sql(clock: str) -> str:
        return f"greatest(tank.content - ({clock} - tank.clock - 1), 0)"

    start_level_sql = f"""aggregate(
        earlier,
        named_struct('clock', int(NULL), 'content', 0L),
        (tank, past) -> named_struct('clock', past.last,
            'content', least(greatest({drained_level_sql("past.first")} + past.shift, past.low), past.high)),
        tank -> {drained_level_sql("first")})"""
    start_levels = (
        _simulate_years(
            station_years.withColumn(
                "tanks", expr(f"array({empty_and_full_tanks_sql})")
            )
        )
        .selectExpr("* EXCEPT (runs)", f"inline(array({bounds_sql}))")
        .withColumn(
            "earlier", collect_list(expr(transition_sql)).over(prior_years_window)
        )
        .groupBy("station", "year")
        .agg(
            expr(f"collect_list(struct(capacity, {start_level_sql} AS start)) AS tanks")
        )
    )
    return (
        _simulate_years(
            station_years.join(disable_broadcast(start_levels), ["station", "year"])
        )
        .withColumn("result", explode("runs"))
        .selectExpr(
            "station",
            "year",
            "int(result.capacity) AS capacity",
            "rain_amount",
            "result.overflow AS overflow_amount",
            "int(result.hours) AS overflow_hours",
            "int(result.days) AS overflow_days",
            "int(result.peak) AS peak_storage",
            "1 - result.overflow / rain_amount AS captured_share",
        )
    )
