"""Reports on archive completeness and data gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lag, lit, row_number

from rainledger.functions.calendar import (
    clock_to_date_and_hour,
    period_to_month_number,
    period_to_year,
)
from rainledger.operators.coverage import (
    missing_spans,
    aggregate_monthly_metrics,
    with_coverage,
)
from rainledger.operators.sequences import merge_runs, with_previous_value
from rainledger.operators.totals import months_after_repair
from rainledger.schemas import MONTH_KEY


def station_record_inventory(daily: DataFrame, history: DataFrame) -> DataFrame:
    """Summarise each observed station's period of record, absent months and history versions."""
    station_window = Window.partitionBy("station").orderBy("period")
    gap = coalesce(
        period_to_month_number()
        - lag(period_to_month_number()).over(station_window)
        - 1,
        lit(0),
    )
    record_stats = (
        daily.groupBy(*MONTH_KEY)
        .agg(F.min("read_date").alias("first"), F.max("read_date").alias("last"))
        .withColumn("gap", gap)
        .groupBy("station")
        .agg(
            expr("min(first) AS first_date"),
            expr("max(last) AS last_date"),
            expr("int(count(*)) AS months_present"),
            expr("int(sum(gap)) AS months_absent"),
            expr("max(gap) AS longest_gap_months"),
        )
    )
    history_stats = (
        history.groupBy(col("coop_id").alias("station"), "begin_date")
        .count()
        .groupBy("station")
        .agg(
            expr("sum(count) AS history_rows"),
            expr("max_by(count, begin_date) AS latest_versions"),
            expr("max(begin_date) AS latest_begin"),
        )
    )
    return record_stats.join(history_stats, "station", "left").fillna(
        0, ["history_rows", "latest_versions"]
    )


def state_coverage_rollup(coverage: DataFrame) -> DataFrame:
    """Roll up coverage by state and year, with 'all' subtotals.

    Coverage is weighted by hours rather than averaged over monthly ratios.
    """
    aggregations = {
        "full_months": "count_if(cov_flag = 'F')",
        "partial_months": "count_if(cov_flag = 'P')",
        "missing_months": "count_if(cov_flag = 'M')",
        "hours": "sum(hours)",
        "missing_hours": "sum(missing_hours)",
    }
    # Each station belongs to one state, so pre-aggregating by station avoids a COUNT(DISTINCT).
    by_station = (
        coverage.selectExpr("*", "explode(array(left(period, 4), 'all')) AS year")
        .groupBy("station", "year")
        .agg(*(expr(agg_sql).alias(name) for name, agg_sql in aggregations.items()))
    )
    return (
        by_station.selectExpr(
            "*", "explode(array(left(station, 2), 'all')) AS state_code"
        )
        .groupBy("state_code", "year")
        .agg(
            count("*").alias("stations"),
            *(F.sum(name).alias(name) for name in aggregations),
        )
        .selectExpr("*", "1 - missing_hours / hours AS coverage")
    )


def month_completeness_matrix(hourly: DataFrame, daily: DataFrame) -> DataFrame:
    """Count station-months by year, coverage class, and daily and hourly completeness."""
    return (
        with_coverage(aggregate_monthly_metrics(hourly))
        .join(months_after_repair(hourly, daily), list(MONTH_KEY), "full")
        .groupBy(
            period_to_year().alias("year"),
            expr("coalesce(cov_flag, 'none') AS cov_flag"),
            expr("coalesce(complete, false) AS daily_complete"),
            expr("coalesce(NOT flagged, false) AS hourly_complete"),
        )
        .agg(
            expr("count(*) AS station_months"),
            expr("count_if(mixed_units) AS mixed_units_months"),
        )
    )


def outage_episodes(hourly: DataFrame) -> DataFrame:
    """Merge contiguous missing spans into outage episodes, including across month boundaries."""
    spans = missing_spans(hourly).withColumn("spans", lit(1))
    episodes = merge_runs(spans, ["station"], max_step=1, measures={"spans": "sum"})
    return with_previous_value(episodes, ["station"], "first", "last").select(
        "station",
        *clock_to_date_and_hour("first", "start"),
        *clock_to_date_and_hour("last", "end"),
        expr("int(spans) AS spans"),
        expr("last - first + 1 AS outage_hours"),
        expr("first - previous - 1 AS hours_since_previous"),
    )


def audit_sample_months(coverage: DataFrame, samples_per_stratum: int = 5) -> DataFrame:
    """Sample station-months stratified by state and coverage class, with sampling weights.

    Rows are selected by a hash of station and month, so the sample is deterministic.
    """
    stratum_cols = ["state_code", "cov_flag"]
    months = coverage.selectExpr(
        "left(station, 2) AS state_code", "cov_flag", *MONTH_KEY
    )
    key_hash = expr("sha2(concat(station, '|', period), 256)")
    # Spark keeps only each task's lowest hashes before the shuffle, so large strata do not cause skew.
    sampled = months.withColumn(
        "draw", row_number().over(Window.partitionBy(*stratum_cols).orderBy(key_hash))
    ).filter(f"draw <= {samples_per_stratum}")
    stratum_sizes = months.groupBy(*stratum_cols).agg(count("*").alias("stratum_size"))
    return sampled.join(stratum_sizes, stratum_cols).selectExpr(
        *months.columns,
        "stratum_size",
        f"stratum_size / least(stratum_size, {samples_per_stratum}) AS weight",
    )
