"""Data quality checks on incoming data and stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rainledger.analysis import screening
from rainledger.operators import archives, audit
from rainledger.queries.inputs import read_tables
from rainledger.schemas import ARCHIVE_FILES, DAILY, HOURLY, HOURLY_FEED, RECORD_LINES
from rainledger.sources.tables import read_table


def archive_inventory(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the landed archives with the expected state and year combinations."""
    return archives.archive_inventory(read_table(spark, sf_dir, ARCHIVE_FILES))


def file_record_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the days and hours in each record file, using only its count fields."""
    return audit.file_record_counts(read_table(spark, sf_dir, RECORD_LINES))


def yearly_source_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the days and hours in the record files, grouped by the year in the file name."""
    return audit.yearly_source_counts(read_table(spark, sf_dir, RECORD_LINES))


def yearly_table_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the stored hourly and daily rows per year, with a grand total."""
    return audit.yearly_table_counts(*read_tables(spark, sf_dir, HOURLY, DAILY))


def key_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find feed keys that would violate the hourly table's uniqueness or not-null constraints if appended."""
    feed, hourly = read_tables(spark, sf_dir, HOURLY_FEED, HOURLY)
    return audit.key_violations(feed, HOURLY.key, ["units"], hourly)


def daily_total_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find days whose reported total differs from the hourly sum, or that appear in only one fact table."""
    return audit.find_daily_total_mismatches(*read_tables(spark, sf_dir, HOURLY, DAILY))


def suspect_hourly_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find sentinel values, negative amounts, spikes and stuck gauges that no flag excludes from the totals."""
    return screening.suspect_hourly_readings(read_table(spark, sf_dir, HOURLY))


def copied_months(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find station-months whose readings are duplicated under another month or station."""
    return screening.find_duplicate_months(read_table(spark, sf_dir, HOURLY))
