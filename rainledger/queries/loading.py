"""Queries that load raw record lines, archives and feed messages into warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rainledger.functions.text import is_blank
from rainledger.operators import archives, records
from rainledger.plans import archives as archive_jobs
from rainledger.plans import build, corrections, export, reports, summaries, tables
from rainledger.plans import records as record_jobs
from rainledger.queries.inputs import build_inputs, create_scratch_warehouse
from rainledger.schemas import (
    ARCHIVE_FILES,
    ARCHIVE_RECONCILIATION,
    DAILY,
    HOURLY,
    HOURLY_FEED,
    RECORD_LINES,
    SUMMARY_TABLES,
)
from rainledger.sources.tables import read_table


def _read_day_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    return records.ingest_day_records(
        read_table(spark, sf_dir, RECORD_LINES), "quarantine"
    )


def build_warehouse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build all 15 tables from raw lines and return each table's row count and checksum."""
    return build.build_warehouse(
        create_scratch_warehouse(spark, sf_dir), build_inputs(spark, sf_dir)
    ).tables


def build_from_archives_and_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build all 15 tables from both the archives and the record files, and reconcile each year."""
    inputs = build_inputs(spark, sf_dir)._replace(
        archive_files=read_table(spark, sf_dir, ARCHIVE_FILES)
    )
    return build.build_warehouse(create_scratch_warehouse(spark, sf_dir), inputs).years


def parse_day_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each well-formed line into a typed station-day record with nested readings."""
    header_cols = (
        "line_id",
        "station",
        "state_code",
        "units",
        "read_date",
        "day_ordinal",
        "period",
        "year",
    )
    return _read_day_records(spark, sf_dir).select(
        *header_cols, "readings", "total_amount", "total_flag1", "total_flag2"
    )


def derive_time_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Derive the date, day ordinal, period and year of each non-blank line (null if it has no valid date)."""
    lines = read_table(spark, sf_dir, RECORD_LINES).filter(~is_blank("line"))
    return records.derive_time_keys(lines, records.extract_date_text()).drop(
        "file_name", "line"
    )


def ingest_hourly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the hourly rows of each well-formed line, before deduplication and conflict handling."""
    return records.ingest_hourly(_read_day_records(spark, sf_dir))


def ingest_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the daily row of each well-formed line, before deduplication and conflict handling."""
    return records.ingest_daily(_read_day_records(spark, sf_dir))


def load_record_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the record files into empty fact tables and return the union of the hourly and daily rows."""
    warehouse = create_scratch_warehouse(spark, sf_dir)
    record_jobs.load_record_files(warehouse, read_table(spark, sf_dir, RECORD_LINES))
    hourly = warehouse.read(HOURLY).selectExpr(f"'{HOURLY.name}' AS table_name", "*")
    daily = warehouse.read(DAILY).selectExpr(
        f"'{DAILY.name}' AS table_name", f"{records.TOTAL_HOUR} AS read_hour", "*"
    )
    return hourly.unionByName(daily)


def quarantine_record_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the lines that a load would reject, with the rejection reason."""
    lines = read_table(spark, sf_dir, RECORD_LINES)
    return record_jobs.quarantine_record_lines(
        create_scratch_warehouse(spark, sf_dir), lines
    ).drop("line")


def reconcile_load_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the record files, then reconcile yearly row counts against an independent source count."""
    warehouse = create_scratch_warehouse(spark, sf_dir)
    lines = read_table(spark, sf_dir, RECORD_LINES)
    record_jobs.load_record_files(warehouse, lines)
    return record_jobs.reconcile_load(warehouse, lines)


def append_record_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append each record file to the fact tables, all or nothing, and return each file's status."""
    warehouse = create_scratch_warehouse(spark, sf_dir, HOURLY, DAILY)
    return record_jobs.append_record_files(
        warehouse, read_table(spark, sf_dir, RECORD_LINES)
    )


def append_and_refresh_warehouse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repair and summarise the facts, append the record files with a refresh, and report per station-month."""
    warehouse = create_scratch_warehouse(spark, sf_dir, HOURLY, DAILY)
    summaries.rebuild_summaries(warehouse)
    record_jobs.append_record_files(
        warehouse, read_table(spark, sf_dir, RECORD_LINES), refresh=True
    )
    return reports.month_report(warehouse).select(
        "station",
        "period",
        "days_added",
        "error_days",
        "mismatches",
        "missing_hours",
        "cov_flag",
        "complete_d",
        "amount_d",
        "complete_h",
        "amount_h",
        "year_amount_d",
        "year_amount_h",
    )


def reload_station_months(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Overwrite the incoming station-months in the fact tables and return totals for all station-months."""
    warehouse = create_scratch_warehouse(spark, sf_dir, HOURLY, DAILY)
    return record_jobs.reload_station_months(
        warehouse, read_table(spark, sf_dir, RECORD_LINES)
    )


def refresh_reloaded_summaries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build summaries, reload the incoming months, refresh only their summaries, and return table checksums."""
    warehouse = create_scratch_warehouse(spark, sf_dir, HOURLY, DAILY)
    summaries.rebuild_summaries(warehouse)
    record_jobs.reload_station_months(
        warehouse, read_table(spark, sf_dir, RECORD_LINES), refresh=True
    )
    return reports.compute_table_checks(warehouse, SUMMARY_TABLES)


def ingest_archives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the non-blank lines of the valid archives, with year, archive, member and line number."""
    return archives.ingest_archives(read_table(spark, sf_dir, ARCHIVE_FILES)).lines


def unpack_year_archives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the archives into one directory of text files per year and return the lines."""
    archive_files = read_table(spark, sf_dir, ARCHIVE_FILES)
    return archive_jobs.unpack_year_archives(
        create_scratch_warehouse(spark, sf_dir), archive_files
    )


def load_archives_to_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the archives into empty fact tables and return totals by state and year."""
    archive_files = read_table(spark, sf_dir, ARCHIVE_FILES)
    return archive_jobs.load_archives(
        create_scratch_warehouse(spark, sf_dir), archive_files
    )


def reconcile_archive_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the archives, then reconcile yearly row counts against a recount of the source text."""
    warehouse = create_scratch_warehouse(spark, sf_dir)
    archive_jobs.load_archives(warehouse, read_table(spark, sf_dir, ARCHIVE_FILES))
    return warehouse.read(ARCHIVE_RECONCILIATION)


def backfill_late_archives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build summaries, backfill the days found only in the archives, and return a per-file report."""
    warehouse = create_scratch_warehouse(spark, sf_dir, HOURLY, DAILY)
    summaries.rebuild_summaries(warehouse)
    return archive_jobs.backfill_archives(
        warehouse, read_table(spark, sf_dir, ARCHIVE_FILES)
    )


def export_record_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the repaired facts as yearly and monthly record files and return their lines."""
    return export.export_record_files(
        create_scratch_warehouse(spark, sf_dir, HOURLY, DAILY)
    )


def replace_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Overwrite the daily table, sorted and partitioned by month, and read it back."""
    warehouse = create_scratch_warehouse(spark, sf_dir, DAILY)
    return tables.replace_table(warehouse, DAILY, warehouse.read(DAILY))


def upsert_hourly_corrections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the feed into the hourly table and return each row with its outcome."""
    warehouse = create_scratch_warehouse(spark, sf_dir, HOURLY)
    return corrections.upsert_hourly_corrections(
        warehouse, read_table(spark, sf_dir, HOURLY_FEED)
    )


def refresh_repaired_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repair and summarise the facts, propagate the feed to the daily table, and return each day's outcome."""
    warehouse = create_scratch_warehouse(spark, sf_dir, HOURLY, DAILY)
    summaries.rebuild_summaries(warehouse)
    refreshed_days = corrections.refresh_repaired_days(
        warehouse, read_table(spark, sf_dir, HOURLY_FEED)
    )
    return refreshed_days.withColumn("amount", col("amount").cast("bigint"))


def refresh_monthly_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the monthly totals, refresh them from the feed, and return the changes."""
    warehouse = create_scratch_warehouse(spark, sf_dir, HOURLY)
    summaries.build_monthly_totals_from_hours(warehouse)
    return corrections.refresh_monthly_totals(
        warehouse, read_table(spark, sf_dir, HOURLY_FEED)
    )
