"""Queries on missing hours, coverage and the totals of complete months and years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rainledger.analysis import completeness
from rainledger.operators import coverage, selection
from rainledger.operators.selection import Range
from rainledger.plans import summaries
from rainledger.queries.inputs import create_scratch_warehouse, read_tables
from rainledger.schemas import DAILY, HOURLY
from rainledger.sources.tables import read_table


def select_hourly_range(
    spark: SparkSession,
    sf_dir: str,
    stations: Range = ("070000", "229999"),
    periods: Range = ("2010-11", "2012-02"),
) -> DataFrame:
    """Return the hourly readings for a range of stations and months, in time order."""
    return selection.select_hourly_range(
        read_table(spark, sf_dir, HOURLY), stations, periods
    )


def flag_intervals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pair start and end flags into outage and accumulation intervals."""
    return coverage.flag_intervals(read_table(spark, sf_dir, HOURLY))


def flag_sequence_anomalies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find start and end flags that are out of sequence."""
    return coverage.flag_sequence_anomalies(read_table(spark, sf_dir, HOURLY))


def missing_hours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the missing hours in each station-month."""
    return coverage.missing_hours(read_table(spark, sf_dir, HOURLY))


def monthly_units_flag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag whether each station-month was measured to hundredths throughout (1) or not (2)."""
    return coverage.monthly_units_flag(read_table(spark, sf_dir, HOURLY), "greatest")


def monthly_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the observation coverage of each station-month."""
    return coverage.monthly_coverage(read_table(spark, sf_dir, HOURLY))


def build_monthly_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the coverage of every station-month."""
    return summaries.build_monthly_coverage(
        create_scratch_warehouse(spark, sf_dir, HOURLY)
    )


def coverage_over_range(
    spark: SparkSession,
    sf_dir: str,
    stations: Range = ("100000", "399999"),
    periods: Range = ("2009-07", "2012-06"),
) -> DataFrame:
    """Append the coverage of a range of stations and months to an empty coverage table."""
    return summaries.coverage_over_range(
        create_scratch_warehouse(spark, sf_dir, HOURLY), stations, periods
    )


def complete_months_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the totals of the station-months that have no error day after repair."""
    return summaries.build_monthly_totals_from_days(
        create_scratch_warehouse(spark, sf_dir, HOURLY, DAILY)
    )


def complete_months_hourly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the totals of the station-months that have no flagged hour."""
    return summaries.build_monthly_totals_from_hours(
        create_scratch_warehouse(spark, sf_dir, HOURLY)
    )


def complete_years_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the totals of the station-years with twelve months of complete daily data."""
    return summaries.build_yearly_totals_from_days(
        create_scratch_warehouse(spark, sf_dir, HOURLY, DAILY)
    )


def complete_years_hourly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the totals of the station-years with twelve months of complete hourly data."""
    return summaries.build_yearly_totals_from_hours(
        create_scratch_warehouse(spark, sf_dir, HOURLY)
    )


def state_coverage_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate network coverage by state and year, with subtotals."""
    return completeness.state_coverage_rollup(monthly_coverage(spark, sf_dir))


def month_completeness_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count station-months by year, coverage class, daily completeness and hourly completeness."""
    return completeness.month_completeness_matrix(
        *read_tables(spark, sf_dir, HOURLY, DAILY)
    )


def outage_episodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge adjacent missing intervals across month boundaries into outage episodes."""
    return completeness.outage_episodes(read_table(spark, sf_dir, HOURLY))


def audit_sample_months(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a deterministic sample of station-months, stratified by state and coverage class."""
    return completeness.audit_sample_months(monthly_coverage(spark, sf_dir))
