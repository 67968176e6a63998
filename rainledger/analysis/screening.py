"""Data quality checks that detect unflagged bad readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import bool_or, col, expr, lag, lit

from rainledger.analysis.series import wet_hours
from rainledger.functions import flags
from rainledger.functions.calendar import clock_to_date_and_hour
from rainledger.operators.sequences import assign_overlapping_blocks
from rainledger.operators.skew import repartition_for_explode, with_group_summary
from rainledger.schemas import HOUR_KEY, MONTH_KEY
from rainledger.scratch import materialize

# Hourly amounts above this threshold are treated as faulty readings.
SPIKE_THRESHOLD = 400


def suspect_hourly_readings(
    hourly: DataFrame, spike_threshold: int = SPIKE_THRESHOLD, min_stuck_hours: int = 8
) -> DataFrame:
    """Find unflagged rows whose amount is 'unknown', 'negative', a 'spike', or 'stuck' at one value."""
    reason_sql = f"""
        CASE
            WHEN amount IS NULL OR amount = {flags.UNKNOWN_AMOUNT} THEN 'unknown'
            WHEN amount < 0 THEN 'negative'
            ELSE 'spike'
        END AS reason
    """
    invalid_readings = (
        hourly.filter(~flags.is_flagged_hour())
        .filter(~flags.has_valid_amount() | (col("amount") > spike_threshold))
        .selectExpr(*HOUR_KEY, "amount", reason_sql)
    )
    # A reading is stuck if it, or one of the next `offset` readings with the same amount, ends a run
    # of `min_stuck_hours` consecutive hours.
    offset = min_stuck_hours - 1
    amount_window = Window.partitionBy("station", "block", "amount").orderBy("clock")
    blocks = assign_overlapping_blocks(
        wet_hours(hourly).filter(f"amount <= {spike_threshold}"),
        back=offset,
        ahead=offset,
    )
    stuck_readings = (
        # Readings compress so well that partitions sized by shuffle bytes would each sort millions of rows.
        repartition_for_explode(blocks, "station", "block")
        .withColumn(
            "ends_run",
            col("clock") - lag("clock", offset).over(amount_window) == offset,
        )
        .withColumn(
            "in_run", bool_or("ends_run").over(amount_window.rowsBetween(0, offset))
        )
        .filter("own AND in_run")
        .select(
            "station", *clock_to_date_and_hour("clock", "read"), "amount", lit("stuck")
        )
    )
    return invalid_readings.union(stuck_readings)


def find_duplicate_months(hourly: DataFrame, min_wet_hours: int = 5) -> DataFrame:
    """Find station-months whose rainfall exactly matches another's by day, hour and amount.

    Months are grouped by the full pattern rather than a hash of it, and are never compared pairwise.
    """
    encoded_reading_sql = f"(dayofmonth(read_date) * 100 + read_hour div 100) * {flags.UNKNOWN_AMOUNT} + amount"
    patterns = materialize(
        hourly.filter(flags.has_valid_amount(1))
        .groupBy(*MONTH_KEY)
        .agg(expr(f"sort_array(collect_list(int({encoded_reading_sql}))) AS pattern"))
        .filter(f"size(pattern) >= {min_wet_hours}")
    )
    group_aggs = [
        expr("count(*) AS group_size"),
        expr("min(struct(period, station)) AS first"),
    ]
    return with_group_summary(
        patterns, ["pattern"], group_aggs, MONTH_KEY, "group_size > 1"
    ).selectExpr(
        *MONTH_KEY,
        "size(pattern) AS wet_hours",
        "group_size",
        "first.period AS first_period",
        "first.station AS first_station",
    )
