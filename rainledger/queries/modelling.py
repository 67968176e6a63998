"""Queries that fit a model and apply it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rainledger.models import (
    amounts,
    anomaly_modes,
    effects,
    frequency,
    gauge_faults,
    homogenization,
    kriging,
    regimes,
    ungauged,
    wet_days,
)
from rainledger.operators.spatial import station_sites
from rainledger.queries.inputs import read_month_totals, read_tables
from rainledger.schemas import DAILY, HOURLY, STATION_HISTORY
from rainledger.scratch import create_scratch_folder
from rainledger.sources.tables import read_table


def predict_wet_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a next-day rain probability model on data before 2011 and score the remaining years."""
    daily = read_table(spark, sf_dir, DAILY)
    model_path = f"{create_scratch_folder(spark, 'models')}/wet_days"
    wet_days.train_wet_day_model(daily, model_path)
    return wet_days.predict_wet_days(daily, model_path)


def predict_gauge_faults(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a monthly gauge fault risk model on data before 2011 and score the remaining years."""
    hourly = read_table(spark, sf_dir, HOURLY)
    model_path = f"{create_scratch_folder(spark, 'models')}/faults"
    gauge_faults.train_fault_model(hourly, model_path)
    return gauge_faults.predict_gauge_faults(hourly, model_path)


def estimate_ungauged_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each gauge's monthly rainfall with its entire cross-validation fold held out."""
    return ungauged.estimate_ungauged_totals(
        *read_tables(spark, sf_dir, DAILY, STATION_HISTORY)
    )


def cluster_rain_regimes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group stations into four clusters by their seasonal rainfall distribution."""
    return regimes.cluster_rain_regimes(read_table(spark, sf_dir, DAILY))


def fit_wet_day_amounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a gamma distribution to wet-day amounts for each station and season."""
    return amounts.fit_wet_day_amounts(read_table(spark, sf_dir, DAILY))


def rain_anomaly_modes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the three leading modes of rainfall anomaly covariation across stations."""
    return anomaly_modes.rain_anomaly_modes(read_table(spark, sf_dir, DAILY))


def station_and_month_effects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each monthly total with the value expected from its station and state-month effects."""
    return effects.station_and_month_effects(read_table(spark, sf_dir, DAILY))


def homogenize_monthly_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Adjust monthly totals for level shifts in each gauge's measurements."""
    history = read_table(spark, sf_dir, STATION_HISTORY)
    return homogenization.homogenize_monthly_series(
        read_month_totals(spark, sf_dir), history
    )


def regional_frequency_curves(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate extreme storm depths with uncertainty bands from the pooled maxima of similar gauges."""
    return frequency.regional_frequency_curves(
        *read_tables(spark, sf_dir, HOURLY, STATION_HISTORY)
    )


def krige_monthly_rain(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Interpolate monthly rainfall onto a half-degree grid by kriging, with a standard error per cell."""
    sites = station_sites(read_table(spark, sf_dir, STATION_HISTORY))
    return kriging.krige_monthly_rain(read_month_totals(spark, sf_dir), sites)
