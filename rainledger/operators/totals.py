"""Rainfall totals for station-months and station-years with complete data.

Completeness depends only on flags. Amounts are summed as stored, including placeholders and negatives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, bool_and, col, count, count_if, expr, when

from rainledger.functions import flags
from rainledger.functions.calendar import day_bitmask, date_to_period, period_to_year
from rainledger.operators.coverage import units_flag
from rainledger.operators.repair import days_needing_flag
from rainledger.schemas import MONTH_KEY, MONTHLY_TOTALS_FROM_DAILY


def _aggregate_month_totals(
    facts: DataFrame, is_incomplete: Column, *extra_aggregates: Column
) -> DataFrame:
    return facts.groupBy(*MONTH_KEY).agg(
        F.sum("amount").alias("amount"),
        units_flag("greatest").alias("units_flag"),
        bool_and(~is_incomplete).alias("complete"),
        *extra_aggregates,
    )


def _filter_complete_months(months: DataFrame) -> DataFrame:
    return months.filter("complete").selectExpr(*MONTHLY_TOTALS_FROM_DAILY.columns)


def preaggregate_hours(hourly: DataFrame) -> DataFrame:
    """Pre-aggregate hourly rows without changing their coverage or monthly totals.

    Unflagged hours collapse to one row per station-month and units value. Flagged hours are kept,
    including duplicates.
    """
    is_flagged = flags.is_flagged_hour()
    detail_cols = (
        when(is_flagged, col(name)).alias(name)
        for name in ("read_date", "read_hour", "flag1", "flag2")
    )
    return (
        hourly.groupBy(*MONTH_KEY, "units", *detail_cols)
        .agg(
            F.sum(when(~is_flagged, col("amount"))).alias("amount"),
            count_if(is_flagged).alias("copies"),
        )
        .withColumn("copy", expr("explode(sequence(1, greatest(copies, 1)))"))
        .drop("copies", "copy")
    )


def complete_months_hourly(hourly: DataFrame) -> DataFrame:
    """Return totals for station-months with no accumulation, outage or unusable hour."""
    return _filter_complete_months(
        _aggregate_month_totals(hourly, flags.is_flagged_hour())
    )


def complete_months_daily(daily: DataFrame) -> DataFrame:
    """Return totals for station-months with no error day. ``daily`` must already be repaired."""
    return _filter_complete_months(_aggregate_month_totals(daily, flags.is_error_day()))


def months_after_repair(hourly: DataFrame, daily: DataFrame) -> DataFrame:
    """Return each station-month of the unrepaired daily table and whether it is ``complete`` after repair.

    Both sides aggregate their days into one bitmask per month before the join, so individual daily
    rows are neither joined nor shuffled.
    """
    days_present = bit_or(day_bitmask()).alias("days_present")
    repair_masks = (
        days_needing_flag(hourly)
        .groupBy("station", date_to_period("read_date").alias("period"))
        .agg(bit_or(day_bitmask()).alias("days_to_flag"))
    )
    return (
        _aggregate_month_totals(daily, flags.is_error_day(), days_present)
        .join(repair_masks, list(MONTH_KEY), "left")
        .selectExpr(
            *MONTHLY_TOTALS_FROM_DAILY.columns,
            "complete AND days_present & coalesce(days_to_flag, 0) = 0 AS complete",
        )
    )


def complete_months_after_repair(hourly: DataFrame, daily: DataFrame) -> DataFrame:
    """Return the totals that :func:`complete_months_daily` would produce after repairing the daily flags."""
    return _filter_complete_months(months_after_repair(hourly, daily))


def usable_month_totals(hourly: DataFrame, daily: DataFrame) -> DataFrame:
    """Return complete monthly totals for analysis, excluding sums that contain a placeholder amount."""
    months = complete_months_after_repair(hourly, daily)
    return months.filter(flags.has_valid_amount()).select(*MONTH_KEY, "amount")


def complete_years(months: DataFrame) -> DataFrame:
    """Aggregate complete months into totals for station-years that have all twelve."""
    return (
        months.groupBy("station", period_to_year().alias("year"))
        .agg(
            F.sum("amount").alias("amount"),
            F.max("units_flag").alias("units_flag"),
            count("*").alias("months"),
        )
        .filter("months = 12")
        .drop("months")
    )
