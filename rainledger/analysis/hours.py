"""Views of the hourly data: dense series, disaggregated accumulations, UTC totals and the diurnal cycle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    sort_array,
    struct,
    when,
)

from rainledger.functions import flags
from rainledger.functions.calendar import (
    READING_HOURS,
    to_clock_hour,
    clock_to_date_and_hour,
    clock_to_date,
    days_in_period,
    period_start_date,
    date_to_season,
)
from rainledger.operators.sequences import with_previous_value
from rainledger.operators.skew import broadcast_if_small, repartition_for_explode
from rainledger.schemas import MONTH_KEY


def dense_hourly_days(hourly: DataFrame) -> DataFrame:
    """Return one row per day of each reported month, with 24 ``amounts``: 0 if dry, null if unknown.

    An hour is unknown if it falls within a span, or if its own row is flagged or has no measurement.
    Here a carried-over accumulation also opens a span, and an unclosed span runs to the end of the month.
    Only the sparse rows are shuffled, at most 744 per month; each then fills the gap up to the next row.
    """
    opens_span = when(
        flags.flag_in("flag1", flags.SPAN_FLAGS),
        ~flags.flag_in("flag1", flags.SPAN_END_FLAGS),
    )
    reading = struct(
        expr("(dayofmonth(read_date) - 1) * 24 + int(read_hour div 100) - 1 AS at"),
        when(flags.has_valid_amount() & ~flags.is_flagged_hour(), col("amount")).alias(
            "amount"
        ),
        opens_span.alias("opens"),
    )
    in_span_sql = "try_element_at(filter(bounds, bound -> bound.at <= r.at), -1).opens"
    gap_sql = "coalesce(get(rows, i + 1).at, days * 24) - r.at - 1"
    fill_sql = f"if({in_span_sql}, array_repeat(NULL, {gap_sql} + 1), array(r.amount) || array_repeat(0, {gap_sql}))"
    dense_month_sql = (
        f"array_repeat(0, rows[0].at) || flatten(transform(rows, (r, i) -> {fill_sql}))"
    )
    return (
        repartition_for_explode(
            hourly.select(*MONTH_KEY, reading.alias("row")), *MONTH_KEY
        )
        .groupBy(*MONTH_KEY)
        .agg(sort_array(collect_list("row")).alias("rows"))
        .withColumns(
            {
                "days": days_in_period(),
                "bounds": expr("filter(rows, r -> r.opens IS NOT NULL)"),
            }
        )
        .select(
            "station",
            "days",
            period_start_date().alias("day_one"),
            expr(dense_month_sql).alias("hours"),
        )
        .selectExpr("*", "explode(sequence(0, days - 1)) AS day")
        .selectExpr(
            "station",
            "day_one + day AS read_date",
            "slice(hours, day * 24 + 1, 24) AS amounts",
        )
        .selectExpr(
            "*",
            f"{' + '.join(f'int(amounts[{h}] IS NOT NULL)' for h in range(24))} AS known_hours",
            f"{' + '.join(f'coalesce(amounts[{h}], 0L)' for h in range(24))} AS known_amount",
        )
    )


def spread_accumulations(hourly: DataFrame) -> DataFrame:
    """Split each valid accumulation into integer shares per hour, adding the remainder to the last hours.

    An end marker with the sentinel amount only carries the accumulation over into the next month.
    """
    is_end_sql = f"flag1 = '{flags.ACCUMULATION_END}'"
    span_markers = (
        hourly.filter(
            flags.flag_in("flag1", flags.SPAN_START_FLAGS + flags.SPAN_END_FLAGS)
        )
        .filter(f"NOT ({is_end_sql} AND amount <=> {flags.UNKNOWN_AMOUNT})")
        .select("station", to_clock_hour().alias("clock"), "amount", "flag1", "flag2")
    )
    return (
        with_previous_value(span_markers, ["station"], "clock", "struct(clock, flag1)")
        .filter(f"{is_end_sql} AND previous.flag1 = '{flags.ACCUMULATION_START}'")
        .filter(
            flags.has_valid_amount()
            & ~flags.flag_in("flag2", (flags.INVALID_ACCUMULATION_FLAG,))
        )
        .selectExpr(
            "*",
            "clock - previous.clock + 1 AS span_hours",
            "explode(sequence(previous.clock, clock)) AS hour",
        )
        .select(
            "station",
            *clock_to_date_and_hour("hour", "read"),
            expr(
                "int(amount div span_hours) + int(clock - hour < amount % span_hours) AS share"
            ),
            "span_hours",
        )
    )


def utc_hourly_rain(hourly: DataFrame, history: DataFrame) -> DataFrame:
    """Aggregate rainfall by state and UTC hour, using each station's latest valid UTC offset."""
    utc_shifts = (
        history.filter("coop_id IS NOT NULL AND utc_offset BETWEEN -12 AND 14")
        .groupBy(col("coop_id").alias("station"))
        .agg(
            expr(
                "int(floor(-min(struct(-unix_date(begin_date), utc_offset)).utc_offset)) AS shift"
            )
        )
    )
    # All of a station's hours shift by the same integer, so it is counted at most once per UTC hour.
    return (
        hourly.filter(flags.is_wet_hour())
        .join(broadcast_if_small(utc_shifts), "station")
        .groupBy("state_code", (to_clock_hour() + col("shift")).alias("utc"))
        .agg(
            expr("count(*) AS wet_stations"),
            expr("sum(amount) AS total_amount"),
            expr("max(amount) AS max_amount"),
        )
        .select(
            "state_code",
            clock_to_date("utc").alias("utc_date"),
            expr("pmod(utc, 24) AS utc_hour"),
            "wet_stations",
            "total_amount",
            "max_amount",
        )
    )


def diurnal_cycle(hourly: DataFrame) -> DataFrame:
    """Compute the distribution of rainfall over the 24 hours of the day for each state and season."""
    return (
        hourly.filter(flags.is_wet_hour())
        .groupBy("state_code", date_to_season().alias("season"), "read_hour")
        .agg(count("*").alias("hours"), F.sum("amount").alias("amount"))
        .groupBy("state_code", "season")
        .agg(
            expr(
                "map_from_entries(collect_list((read_hour, struct(hours, amount)))) AS by_hour"
            ),
            expr("sum(amount) AS season_amount"),
        )
        .selectExpr("*", f"explode(array{READING_HOURS}) AS read_hour")
        .selectExpr(
            "state_code",
            "season",
            "read_hour",
            "coalesce(by_hour[read_hour].hours, 0) AS wet_hours",
            "coalesce(by_hour[read_hour].amount, 0) AS total_amount",
            "coalesce(by_hour[read_hour].amount, 0) / season_amount AS share",
        )
    )
