"""Monthly observation coverage per station, derived from span start and end flags.

Within a station-month, a start flag opens a span unless one is already open, and any end flag closes
it. A span is therefore open exactly when the previous boundary flag was a start flag, so two window
functions replace row-by-row iteration. A station-month has at most 744 rows, so the window cannot skew.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import bool_or, col, count_if, expr, lag, last, when

from rainledger.functions import flags
from rainledger.functions.calendar import (
    to_clock_hour,
    clock_to_date_and_hour,
    days_in_period,
)
from rainledger.schemas import COVERAGE, MONTH_KEY

# The units code of a gauge that measures to hundredths of an inch.
FINE_UNITS = "HI"

_SPAN_BOUNDARY_FLAGS = flags.SPAN_START_FLAGS + flags.SPAN_END_FLAGS


def units_flag(rule: Literal["least", "greatest"]) -> Column:
    """Return an aggregate that is 1 if the group's least (or greatest) units value is ``FINE_UNITS``, else 2.

    Coverage uses the least value and totals use the greatest, so they differ for months with mixed
    units. Each value is mapped to an integer comparison result, which keeps the aggregate hash-based.
    """
    agg_func = {"least": "min", "greatest": "max"}[rule]
    comparison_sql = f"CASE WHEN units = '{FINE_UNITS}' THEN 0 WHEN units < '{FINE_UNITS}' THEN -1 ELSE 1 END"
    return expr(f"if({agg_func}({comparison_sql}) = 0, 1, 2)")


def monthly_units_flag(
    facts: DataFrame, rule: Literal["least", "greatest"]
) -> DataFrame:
    """Return the units flag for every station-month in the hourly or daily table."""
    return facts.groupBy(*MONTH_KEY).agg(units_flag(rule).alias("units_flag"))


def _ends_missing_span() -> Column:
    """Return whether the row ends a missing span: any outage, or an accumulation with an invalid total."""
    is_invalid_accumulation = flags.flag_in(
        "flag1", (flags.ACCUMULATION_END,)
    ) & flags.flag_in("flag2", (flags.INVALID_ACCUMULATION_FLAG,))
    return flags.flag_in("flag1", flags.OUTAGE_END_FLAGS) | is_invalid_accumulation


def _add_span_state(boundaries: DataFrame) -> DataFrame:
    """Add ``was_open`` and the open span's ``start_clock`` and ``start_flag``."""
    month_window = Window.partitionBy(*MONTH_KEY).orderBy("clock")
    running_window = month_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_start_flag = flags.flag_in("flag1", flags.SPAN_START_FLAGS)
    starts_span = is_start_flag & ~col("was_open")
    return boundaries.withColumn(
        "was_open", lag(is_start_flag, 1, False).over(month_window)
    ).withColumns(
        {
            "start_clock": last(when(starts_span, col("clock")), ignorenulls=True).over(
                running_window
            ),
            "start_flag": last(when(starts_span, col("flag1")), ignorenulls=True).over(
                running_window
            ),
        }
    )


def _get_span_boundaries(hourly: DataFrame) -> DataFrame:
    boundaries = hourly.filter(flags.flag_in("flag1", _SPAN_BOUNDARY_FLAGS))
    return _add_span_state(
        boundaries.select(*MONTH_KEY, to_clock_hour().alias("clock"), "flag1", "flag2")
    )


def _get_span_ends(hourly: DataFrame) -> DataFrame:
    return _get_span_boundaries(hourly).filter(
        col("was_open") & flags.flag_in("flag1", flags.SPAN_END_FLAGS)
    )


def missing_spans(hourly: DataFrame) -> DataFrame:
    """Return the ``first`` and ``last`` clock hour of every missing span."""
    span_ends = _get_span_ends(hourly).filter(_ends_missing_span())
    return span_ends.selectExpr("station", "start_clock AS first", "clock AS last")


def flag_intervals(hourly: DataFrame) -> DataFrame:
    """Return every closed span with its inclusive length and whether its hours are missing."""
    return _get_span_ends(hourly).select(
        *MONTH_KEY,
        *clock_to_date_and_hour("start_clock", "start"),
        "start_flag",
        *clock_to_date_and_hour("clock", "end"),
        expr("flag1 AS end_flag"),
        expr("clock - start_clock + 1 AS span_hours"),
        _ends_missing_span().alias("is_missing"),
    )


def flag_sequence_anomalies(hourly: DataFrame) -> DataFrame:
    """Return start flags inside an open span and end flags with no matching start."""
    anomaly_sql = f"""
        CASE
            WHEN was_open THEN 'duplicate_start'
            WHEN flag1 = '{flags.ACCUMULATION_END}' THEN 'missing_start'
            ELSE 'orphan_close'
        END AS anomaly
    """
    return (
        _get_span_boundaries(hourly)
        .filter(col("was_open") == flags.flag_in("flag1", flags.SPAN_START_FLAGS))
        .select(
            *MONTH_KEY,
            *clock_to_date_and_hour("clock", "read"),
            "flag1",
            expr(anomaly_sql),
        )
    )


def aggregate_monthly_metrics(hourly: DataFrame) -> DataFrame:
    """Compute missing hours, units flag, ``mixed_units`` and ``flagged`` per station-month in one scan.

    Before the shuffle, a month's non-boundary rows are pre-aggregated into one row per units value.
    That row has a null clock hour, so it sorts first and does not affect the spans.
    """
    is_boundary = flags.flag_in("flag1", _SPAN_BOUNDARY_FLAGS)
    pre_aggregated = hourly.groupBy(
        *MONTH_KEY,
        "units",
        when(is_boundary, to_clock_hour()).alias("clock"),
        when(is_boundary, col("flag1")).alias("flag1"),
        _ends_missing_span().alias("ends_missing"),
    ).agg(
        count_if(~is_boundary & flags.flag_in("flag2", flags.UNUSABLE_FLAGS)).alias(
            "unusable"
        ),
        bool_or(flags.is_flagged_hour()).alias("flagged"),
    )
    missing_hours_sql = (
        "sum(unusable + if(was_open AND ends_missing, clock - start_clock + 1, 0))"
    )
    return (
        _add_span_state(pre_aggregated)
        .groupBy(*MONTH_KEY)
        .agg(
            expr(missing_hours_sql).alias("missing_hours"),
            units_flag("least").alias("units_flag"),
            expr("min(units) < max(units) AS mixed_units"),
            expr("bool_or(flagged) AS flagged"),
        )
    )


def missing_hours(hourly: DataFrame) -> DataFrame:
    """Count the hours in missing spans plus the individual unusable hours, per station-month.

    An unusable hour inside a missing span is counted twice. Unclosed spans are not counted.
    """
    return aggregate_monthly_metrics(hourly).select(*MONTH_KEY, "missing_hours")


def with_coverage(monthly_metrics: DataFrame) -> DataFrame:
    """Add each month's ``hours``, observed fraction and coverage flag (full, partial or missing)."""
    return monthly_metrics.withColumn("hours", days_in_period() * 24).selectExpr(
        "*",
        "1 - missing_hours / hours AS coverage",
        "CASE missing_hours WHEN 0 THEN 'F' WHEN hours THEN 'M' ELSE 'P' END AS cov_flag",
    )


def monthly_coverage(hourly: DataFrame) -> DataFrame:
    """Return the coverage of every station-month that has hourly rows."""
    return with_coverage(aggregate_monthly_metrics(hourly)).selectExpr(
        *COVERAGE.columns
    )
