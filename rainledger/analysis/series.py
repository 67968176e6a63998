"""Quality-filtered views of the fact tables, used as inputs to the analyses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, dayofmonth, expr

from rainledger.functions import flags
from rainledger.functions.calendar import to_clock_hour, days_in_period
from rainledger.schemas import MONTH_KEY


def wet_hours(hourly: DataFrame) -> DataFrame:
    """Return the station, ``clock`` hour and amount of each unflagged hour with measured rain."""
    return hourly.filter(flags.is_wet_hour()).select(
        "station", to_clock_hour().alias("clock"), "amount"
    )


def _aggregate_clean_months(daily: DataFrame, agg_expr: Column) -> DataFrame:
    """Aggregate the clean station-months: those with no error days and only valid amounts."""
    is_clean = bool_and(flags.has_valid_amount() & ~flags.is_error_day())
    return (
        daily.groupBy(*MONTH_KEY)
        .agg(agg_expr, is_clean.alias("clean"))
        .filter("clean")
        .drop("clean")
    )


def get_clean_month_totals(daily: DataFrame) -> DataFrame:
    """Return the total ``amount`` of each clean station-month."""
    return _aggregate_clean_months(daily, F.sum("amount").alias("amount"))


def get_clean_month_daily_amounts(daily: DataFrame) -> DataFrame:
    """Return one row per clean station-month, with an array of daily ``amounts`` (0 for dry days).

    Downstream joins and windows process about 30 times fewer rows than they would at daily grain.
    """
    day_amounts_sql = ", ".join(
        f"max(if(day = {day}, amount, 0))" for day in range(1, 32)
    )
    months = _aggregate_clean_months(
        daily.withColumn("day", dayofmonth("read_date")),
        expr(f"array({day_amounts_sql}) AS amounts"),
    )
    return months.withColumn("amounts", F.slice("amounts", 1, days_in_period()))
