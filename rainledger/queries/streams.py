"""Streaming queries that process all available data from a source table and return the stored results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rainledger.plans.reports import month_report
from rainledger.queries.inputs import create_scratch_warehouse
from rainledger.schemas import (
    COVERAGE,
    HOURLY,
    HOURLY_FEED,
    RECORD_LINES,
    STATE_CODES,
    Table,
)
from rainledger.sources.tables import read_table, stream_parquet, table_path
from rainledger.sources.warehouse import Warehouse
from rainledger.streaming import monitoring, readings, records, runner


def _run_stream_to_completion(
    spark: SparkSession,
    sf_dir: str,
    source: Table,
    update: runner.BatchHandler,
    *stored: Table,
) -> Warehouse:
    warehouse = create_scratch_warehouse(spark, sf_dir, *stored)
    stream = stream_parquet(spark, table_path(sf_dir, source), source)
    runner.start(warehouse, source.name, stream, update).awaitTermination()
    return warehouse


def stream_record_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream record lines into the fact tables and return the latest version of each station-day."""
    return records.get_current_days(
        _run_stream_to_completion(spark, sf_dir, RECORD_LINES, records.update_facts)
    )


def stream_warehouse_summaries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally update repairs, coverage and totals per station-month from new and corrected lines."""
    return month_report(
        _run_stream_to_completion(spark, sf_dir, RECORD_LINES, records.update_warehouse)
    ).select(
        "station",
        "period",
        "day_rows",
        "repaired_days",
        "missing_hours",
        "cov_flag",
        "amount_d",
        "amount_h",
        "year_amount_d",
        "year_amount_h",
    )


def stream_feed_health(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count distinct, invalid and late messages by state and arrival date."""
    warehouse = _run_stream_to_completion(
        spark, sf_dir, HOURLY_FEED, monitoring.update_feed_health
    )
    return monitoring.feed_health(warehouse, read_table(spark, sf_dir, STATE_CODES))


def stream_silent_stations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the intervals in which a station sent no messages for more than two weeks."""
    warehouse = _run_stream_to_completion(
        spark, sf_dir, HOURLY_FEED, monitoring.update_silences
    )
    return warehouse.read(monitoring.SILENCES).drop("period")


def stream_daily_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute daily totals and error flags from messages received before each day's late-data cutoff."""
    warehouse = _run_stream_to_completion(
        spark, sf_dir, HOURLY_FEED, readings.update_daily_totals
    )
    return warehouse.read(readings.DAILY_TOTALS)


def stream_heavy_rain_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the wet hours at which a station's rolling six-hour total is at least 1.5 inches."""
    warehouse = _run_stream_to_completion(
        spark, sf_dir, HOURLY_FEED, readings.update_alerts
    )
    return warehouse.read(readings.ALERTS)


def stream_storm_tracking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each station's storm events after applying all late readings and corrections."""
    warehouse = _run_stream_to_completion(
        spark, sf_dir, HOURLY_FEED, readings.update_storms
    )
    return warehouse.read(readings.STORMS)


def stream_monthly_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute coverage from stored and new readings for every station-month updated by the feed."""
    return _run_stream_to_completion(
        spark, sf_dir, HOURLY_FEED, readings.update_coverage, HOURLY
    ).read(COVERAGE)
