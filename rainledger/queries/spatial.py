"""Spatial queries for neighbour comparison, interpolation and clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rainledger.analysis import grids, neighbours, networks
from rainledger.operators.spatial import station_sites
from rainledger.queries.inputs import read_month_totals, read_tables
from rainledger.schemas import DAILY, STATION_HISTORY
from rainledger.sources.tables import read_table


def nearest_stations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each station's five nearest neighbours within 100 km."""
    return neighbours.nearest_stations(
        *read_tables(spark, sf_dir, STATION_HISTORY, DAILY)
    )


def neighbour_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find spatial outliers: days when a station is very wet and its neighbours dry, or dry and its neighbours wet."""
    daily = read_table(spark, sf_dir, DAILY)
    return neighbours.neighbour_check(daily, nearest_stations(spark, sf_dir))


def neighbour_correlation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the correlation of daily rainfall for each pair of stations within 50 km."""
    return neighbours.neighbour_correlation(
        *read_tables(spark, sf_dir, DAILY, STATION_HISTORY)
    )


def fill_incomplete_months(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a dense monthly series per station, imputing missing totals from its neighbours."""
    return neighbours.fill_incomplete_months(
        read_table(spark, sf_dir, DAILY),
        read_month_totals(spark, sf_dir),
        nearest_stations(spark, sf_dir),
    )


def gridded_monthly_rain(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Interpolate complete monthly totals onto a half-degree grid."""
    sites = station_sites(read_table(spark, sf_dir, STATION_HISTORY))
    return grids.gridded_monthly_rain(read_month_totals(spark, sf_dir), sites)


def gauge_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster stations by proximity, keeping isolated stations as singleton clusters."""
    return networks.gauge_clusters(*read_tables(spark, sf_dir, STATION_HISTORY, DAILY))


def regional_rain_systems(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group heavy-rain station-days into systems by spatial and temporal proximity."""
    return networks.regional_rain_systems(
        *read_tables(spark, sf_dir, DAILY, STATION_HISTORY)
    )
