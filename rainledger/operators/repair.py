"""Find and repair daily rows that are missing an error flag required by their hourly readings.

A day needs an error flag for any of three reasons:

F   one of its hours starts or ends an outage, or is unusable;
O   it has an odd number of accumulation markers, so an accumulation crosses midnight;
E   it has an even number but the first is an end marker, so one carried over from the previous day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    quarter,
    when,
    year,
)

from rainledger.functions import flags
from rainledger.operators.sifting import prefiltered_join
from rainledger.operators.skew import disable_broadcast
from rainledger.schemas import DAILY_ERROR_DAYS, DAY_KEY, HOURLY_ERROR_DAYS, MARKER_DAYS

_DAY_KEY_COLUMNS = list(DAY_KEY)

# SQL condition for each reason code, over the columns produced by evidence_aggregates.
REPAIR_CONDITIONS = {
    "F": "has_error",
    "O": "markers % 2 = 1",
    "E": "markers % 2 = 0 AND begins_with_end",
}
NEEDS_FLAG = " OR ".join(f"({condition})" for condition in REPAIR_CONDITIONS.values())


def evidence_aggregates() -> list[Column]:
    """Return the per-station-day aggregates of hourly rows used by ``REPAIR_CONDITIONS``."""
    is_marker = flags.flag_in("flag1", flags.ACCUMULATION_FLAGS)
    first_marker_hour = F.min(when(is_marker, col("read_hour")))
    first_end_hour = expr(
        f"min(read_hour) FILTER (WHERE flag1 = '{flags.ACCUMULATION_END}')"
    )
    return [
        bool_or(flags.is_error_hour()).alias("has_error"),
        count_if(is_marker).alias("markers"),
        coalesce(first_end_hour == first_marker_hour, lit(False)).alias(
            "begins_with_end"
        ),
    ]


def filter_repair_relevant_hours(hourly: DataFrame) -> DataFrame:
    """Keep only error hours and accumulation markers. No other hourly rows affect this module's results."""
    return hourly.filter(
        flags.is_error_hour() | flags.flag_in("flag1", flags.ACCUMULATION_FLAGS)
    )


def _aggregate_evidence(hourly: DataFrame) -> DataFrame:
    return (
        filter_repair_relevant_hours(hourly)
        .groupBy(*_DAY_KEY_COLUMNS)
        .agg(*evidence_aggregates())
    )


def daily_error_days(daily: DataFrame) -> DataFrame:
    """Return the station-days whose daily row is flagged as an error."""
    return daily.filter(flags.is_error_day()).select(*_DAY_KEY_COLUMNS).distinct()


def hourly_error_days(hourly: DataFrame) -> DataFrame:
    """Return the station-days with an hour that starts or ends an outage, or is unusable."""
    return hourly.filter(flags.is_error_hour()).select(*_DAY_KEY_COLUMNS).distinct()


def accumulation_marker_counts(hourly: DataFrame) -> DataFrame:
    """Count the accumulation start and end markers per station-day, as ``count1``."""
    markers_df = hourly.filter(flags.flag_in("flag1", flags.ACCUMULATION_FLAGS))
    return markers_df.groupBy(*_DAY_KEY_COLUMNS).agg(count("*").alias("count1"))


def error_day_evidence(hourly: DataFrame, daily: DataFrame) -> DataFrame:
    """Return the union of daily error days, hourly error days and marker counts, labeled by ``table_name``."""
    unpivot_sql = f"""stack(2,
        '{HOURLY_ERROR_DAYS.name}', bigint(NULL), has_error,
        '{MARKER_DAYS.name}', markers, markers > 0) AS (table_name, count1, listed)"""
    hourly_evidence = (
        _aggregate_evidence(hourly)
        .selectExpr(*_DAY_KEY_COLUMNS, unpivot_sql)
        .filter("listed")
    )
    daily_evidence = daily_error_days(daily).selectExpr(
        f"'{DAILY_ERROR_DAYS.name}' AS table_name",
        *_DAY_KEY_COLUMNS,
        "bigint(NULL) AS count1",
    )
    return daily_evidence.union(hourly_evidence.select(*daily_evidence.columns))


def flag_mismatches(hourly: DataFrame, daily: DataFrame) -> DataFrame:
    """Return one row per station-day and reason code (``flag``) where the daily error flag is missing."""
    reasons_sql = ", ".join(
        f"if({condition}, '{reason}', NULL)"
        for reason, condition in REPAIR_CONDITIONS.items()
    )
    return (
        _aggregate_evidence(hourly)
        .filter(NEEDS_FLAG)
        .join(
            disable_broadcast(daily.filter(flags.is_error_day())),
            _DAY_KEY_COLUMNS,
            "left_anti",
        )
        .selectExpr(
            *_DAY_KEY_COLUMNS, f"explode(array_compact(array({reasons_sql}))) AS flag"
        )
    )


def unflagged_error_days(hourly: DataFrame, daily: DataFrame) -> DataFrame:
    """Return the mismatches with reason F (outage boundary or unusable hour)."""
    return flag_mismatches(hourly, daily).filter("flag = 'F'")


def unflagged_odd_accumulations(hourly: DataFrame, daily: DataFrame) -> DataFrame:
    """Return the mismatches with reason O (odd number of accumulation markers)."""
    return flag_mismatches(hourly, daily).filter("flag = 'O'")


def unflagged_carried_accumulations(hourly: DataFrame, daily: DataFrame) -> DataFrame:
    """Return the mismatches with reason E (accumulation carried over from the previous day)."""
    return flag_mismatches(hourly, daily).filter("flag = 'E'")


def days_needing_flag(hourly: DataFrame) -> DataFrame:
    """Return the distinct station-days whose hourly rows require a daily error flag."""
    return _aggregate_evidence(hourly).filter(NEEDS_FLAG).select(*_DAY_KEY_COLUMNS)


def mark_repairs(hourly: DataFrame, daily: DataFrame) -> DataFrame:
    """Add a ``repaired`` column to the daily rows, true where a required error flag is missing."""
    error_days_df = days_needing_flag(hourly).withColumn("repaired", lit(True))
    return prefiltered_join(daily, error_days_df, _DAY_KEY_COLUMNS, "left").select(
        *daily.columns,
        (isnotnull("repaired") & ~flags.is_error_day()).alias("repaired"),
    )


def repair_daily_flags(hourly: DataFrame, daily: DataFrame) -> DataFrame:
    """Set the missing error flags on the daily rows, leaving all other values unchanged."""
    updated_flag = expr(f"if(repaired, '{flags.REPAIRED_FLAG}', flag1)")
    return (
        mark_repairs(hourly, daily).withColumn("flag1", updated_flag).drop("repaired")
    )


def repair_rate_by_quarter(hourly: DataFrame, daily: DataFrame) -> DataFrame:
    """Compute the share of error days in each quarter that were missing their flag."""
    station_counts_df = (
        mark_repairs(hourly, daily)
        .groupBy(
            year("read_date").alias("year"),
            quarter("read_date").alias("quarter"),
            "station",
        )
        .agg(
            count("*").alias("days"),
            count_if(flags.is_error_day()).alias("flagged"),
            count_if("repaired").alias("repaired"),
        )
    )
    return station_counts_df.groupBy("year", "quarter").agg(
        expr("sum(days) AS day_rows"),
        expr("sum(flagged) AS flagged_days"),
        expr("sum(repaired) AS repaired_days"),
        expr("count_if(repaired > 0) AS repaired_stations"),
        expr(
            "try_divide(sum(repaired), sum(flagged) + sum(repaired)) AS repaired_share"
        ),
    )
