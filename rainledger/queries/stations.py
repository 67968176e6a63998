"""Queries on the station history and dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rainledger.analysis import completeness, networks
from rainledger.operators import dimensions, history
from rainledger.plans import dimensions as jobs
from rainledger.queries.inputs import create_scratch_warehouse, read_tables
from rainledger.schemas import DAILY, STATE_CODES, STATION_HISTORY, STATION_LINES
from rainledger.sources.tables import read_table


def load_station_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the fixed-width history lines into 26 typed columns."""
    lines = read_table(spark, sf_dir, STATION_LINES)
    return jobs.load_station_history(create_scratch_warehouse(spark, sf_dir), lines)


def merge_station_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the history lines into the stored history and label each row with its origin."""
    warehouse = create_scratch_warehouse(spark, sf_dir, STATION_HISTORY)
    return jobs.merge_station_history(
        warehouse, read_table(spark, sf_dir, STATION_LINES)
    )


def clean_station_numbers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the numeric fields of the history lines as trimmed strings, doubles and integers."""
    return history.numeric_field_values(read_table(spark, sf_dir, STATION_LINES))


def latest_station_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest history rows for each station, including ties."""
    return history.get_latest_station_versions(
        read_table(spark, sf_dir, STATION_HISTORY)
    )


def observed_stations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distinct stations in the daily table."""
    return dimensions.observed_stations(read_table(spark, sf_dir, DAILY))


def build_station_master(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the station dimension with the latest attributes of every observed station."""
    return jobs.build_station_master(
        create_scratch_warehouse(spark, sf_dir, STATION_HISTORY, DAILY)
    )


def build_date_dimension(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the date dimension from 1960 through the last year in the daily table."""
    return jobs.build_date_dimension(create_scratch_warehouse(spark, sf_dir, DAILY))


def attach_state_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the state dimension and join the state abbreviation and name onto each daily row."""
    daily, state_codes = read_tables(spark, sf_dir, DAILY, STATE_CODES)
    states = jobs.store_states(create_scratch_warehouse(spark, sf_dir), state_codes)
    return dimensions.join_state_names(
        daily.select("station", "read_date", "amount", "state_code"), states
    )


def station_record_inventory(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise each observed station's period of record, missing months and version history."""
    return completeness.station_record_inventory(
        *read_tables(spark, sf_dir, DAILY, STATION_HISTORY)
    )


def station_timeline_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find gaps, overlaps and reversed date ranges in each station's version history."""
    return history.find_timeline_anomalies(read_table(spark, sf_dir, STATION_HISTORY))


def daily_with_station_version(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each daily reading to its station's location as of the reading date."""
    daily, versions = read_tables(spark, sf_dir, DAILY, STATION_HISTORY)
    return history.attach_station_version(
        daily.select("station", "read_date", "amount"), versions
    )


def station_identity_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group history records that refer to the same physical station under different IDs."""
    return networks.station_identity_groups(read_table(spark, sf_dir, STATION_HISTORY))
