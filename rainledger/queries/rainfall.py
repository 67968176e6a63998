"""Rainfall analysis queries at hourly, storm, daily and monthly granularity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rainledger.analysis import climate, days, hours, storage, storms, summaries
from rainledger.plans.tables import replace_table
from rainledger.queries.inputs import (
    read_month_totals,
    create_scratch_warehouse,
    read_tables,
)
from rainledger.schemas import DAILY, HOURLY, STATE_CODES, STATION_HISTORY
from rainledger.sources.tables import read_table


def dense_hourly_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Densify the reported months to every day and hour, distinguishing dry hours from unknown ones."""
    return hours.dense_hourly_days(read_table(spark, sf_dir, HOURLY))


def utc_hourly_rain(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate rainfall by state and UTC hour."""
    return hours.utc_hourly_rain(*read_tables(spark, sf_dir, HOURLY, STATION_HISTORY))


def spread_accumulations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distribute accumulated amounts evenly over the hours they cover."""
    return hours.spread_accumulations(read_table(spark, sf_dir, HOURLY))


def diurnal_cycle(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the hour-of-day rainfall distribution by state and season."""
    return hours.diurnal_cycle(read_table(spark, sf_dir, HOURLY))


def storm_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each gauge's storm events with their depth, duration and peak."""
    return storms.storm_events(read_table(spark, sf_dir, HOURLY))


def annual_duration_maxima(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each station-year's maximum rainfall over 1, 2, 3, 6, 12 and 24 hour windows."""
    return storms.annual_duration_maxima(read_table(spark, sf_dir, HOURLY))


def design_rain_depths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate depth-duration-frequency values from each station's own annual maxima."""
    return storms.design_rain_depths(read_table(spark, sf_dir, HOURLY))


def simulate_storm_storage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Simulate stormwater tank overflow per station-year for four tank capacities."""
    return storage.simulate_storm_storage(read_table(spark, sf_dir, HOURLY))


def dry_and_wet_spells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find runs of consecutive dry or wet days at each station."""
    return days.dry_and_wet_spells(read_table(spark, sf_dir, DAILY))


def rolling_rain_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute trailing 7, 30 and 90 day totals and a wetness index for each day with a known amount."""
    return days.rolling_rain_totals(read_table(spark, sf_dir, DAILY))


def yearly_rain_indices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute yearly indices of rainfall frequency and extremes."""
    return days.yearly_rain_indices(read_table(spark, sf_dir, DAILY))


def wettest_days_by_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten valid daily totals for each state."""
    return climate.wettest_days_by_state(*read_tables(spark, sf_dir, HOURLY, DAILY))


def monthly_normals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each station's rainfall normal for every calendar month."""
    return climate.monthly_normals(read_month_totals(spark, sf_dir))


def state_monthly_rain(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each state's monthly rainfall and its percentage of normal."""
    states = read_table(spark, sf_dir, STATE_CODES)
    return climate.state_monthly_rain(read_month_totals(spark, sf_dir), states)


def station_trends(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each station's seasonally adjusted long-term trend in monthly rainfall."""
    return climate.station_trends(read_month_totals(spark, sf_dir))


def drought_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each station's drought index over trailing 1, 3 and 12 month windows."""
    return climate.drought_index(read_month_totals(spark, sf_dir))


def approx_intensity_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate quantiles of hourly rainfall intensity per state and for the whole network."""
    return summaries.compute_intensity_quantiles(read_table(spark, sf_dir, HOURLY))


def approx_frequent_amounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the most frequently reported hourly amounts in each state."""
    return summaries.find_frequent_amounts(read_table(spark, sf_dir, HOURLY))


def approx_wet_station_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a summary per state and year, then roll these up into wet station counts at every level."""
    wet_summaries = summaries.wet_station_summaries(read_table(spark, sf_dir, HOURLY))
    stored_summaries = replace_table(
        create_scratch_warehouse(spark, sf_dir), summaries.WET_SUMMARIES, wet_summaries
    )
    return summaries.count_wet_stations(stored_summaries)
