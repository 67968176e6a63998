"""Queries that find and repair missing daily error flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rainledger.operators import repair
from rainledger.plans import summaries
from rainledger.queries.inputs import create_scratch_warehouse, read_tables
from rainledger.schemas import DAILY, HOURLY
from rainledger.sources.tables import read_table


def daily_error_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return station-days whose daily row has an error flag."""
    return repair.daily_error_days(read_table(spark, sf_dir, DAILY))


def hourly_error_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return station-days with an outage flag or an unusable hourly reading."""
    return repair.hourly_error_days(read_table(spark, sf_dir, HOURLY))


def accumulation_marker_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count accumulation start and end markers per station-day, omitting days with none."""
    return repair.accumulation_marker_counts(read_table(spark, sf_dir, HOURLY))


def error_day_evidence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Union the station-days with daily errors, hourly errors and accumulation markers."""
    return repair.error_day_evidence(*read_tables(spark, sf_dir, HOURLY, DAILY))


def unflagged_error_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return station-days with an outage flag or an unusable hourly reading but no daily error flag."""
    return repair.unflagged_error_days(*read_tables(spark, sf_dir, HOURLY, DAILY))


def unflagged_odd_accumulations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return station-days with an odd number of accumulation markers but no daily error flag."""
    return repair.unflagged_odd_accumulations(
        *read_tables(spark, sf_dir, HOURLY, DAILY)
    )


def unflagged_carried_accumulations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return unflagged station-days with an even accumulation marker count where the first is an end marker."""
    return repair.unflagged_carried_accumulations(
        *read_tables(spark, sf_dir, HOURLY, DAILY)
    )


def flag_mismatches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return station-days missing a daily error flag, with one row per reason."""
    return repair.flag_mismatches(*read_tables(spark, sf_dir, HOURLY, DAILY))


def repair_daily_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Set the missing error flags in the stored daily table and return the updated table."""
    return summaries.repair_daily_table(
        create_scratch_warehouse(spark, sf_dir, HOURLY, DAILY)
    )


def repair_rate_by_quarter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the fraction of error days that needed repair in each quarter."""
    return repair.repair_rate_by_quarter(*read_tables(spark, sf_dir, HOURLY, DAILY))
