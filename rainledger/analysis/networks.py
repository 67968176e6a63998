"""Connected-component analyses of station ids, nearby gauges and heavy-rain days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, explode, expr, year

from rainledger.functions import flags
from rainledger.operators.components import connected_components, label_components
from rainledger.operators.skew import (
    prepare_for_skew_join,
    broadcast_if_small,
    repartition_for_explode,
    disable_broadcast,
    with_group_summary,
)
from rainledger.operators.spatial import (
    Neighbourhoods,
    gauge_sites,
    assign_cubes,
    build_neighbourhoods,
)
from rainledger.scratch import materialize

LINKING_IDS = ("coop_id", "ncdcstn_id", "ghcnd_id")


def station_identity_groups(history: DataFrame) -> DataFrame:
    """Resolve station history entries into physical stations by transitively matching shared ids.

    The ids are graph nodes themselves, so an id shared by n entries needs only n edges.
    """
    nodes_sql = ", ".join(
        f"concat('{id_col}:', {id_col})" for id_col in ("source_id", *LINKING_IDS)
    )
    edges = (
        history.filter("source_id IS NOT NULL")
        .selectExpr(
            "concat('source_id:', source_id) AS a", f"explode(array({nodes_sql})) AS b"
        )
        .filter("b IS NOT NULL")
        .distinct()
    )
    members = connected_components(edges).selectExpr(
        "component",
        "substring_index(node, ':', 1) AS kind",
        "substring(node, instr(node, ':') + 1) AS id",
    )
    group_aggs = [
        expr("min(id) FILTER (WHERE kind = 'source_id') AS group_id"),
        expr("count_if(kind = 'source_id') AS group_size"),
        expr("count_if(kind = 'coop_id') AS gauge_numbers"),
    ]
    return (
        with_group_summary(members, ["component"], group_aggs, ["id"])
        .filter("kind = 'source_id'")
        .selectExpr("id AS source_id", "group_id", "group_size", "gauge_numbers")
    )


def gauge_clusters(
    history: DataFrame, daily: DataFrame, radius_km: float = 25
) -> DataFrame:
    """Cluster gauges by single linkage within the radius, and count each gauge's direct neighbours.

    All gauges in a spatial cube are linked to each other, so the graph's nodes are cubes rather than gauges.
    """
    sites = materialize(gauge_sites(history, daily))
    locations = materialize(
        build_neighbourhoods(sites, radius_km)
        .reach.groupBy("lat", "lon", col("cube").alias("node"))
        .agg(expr("sum(sites) - 1 AS links"), expr("collect_set(other_cube) AS cubes"))
    )
    edges = (
        locations.selectExpr("node AS a", "explode(cubes) AS b")
        .filter("a <> b")
        .distinct()
    )
    gauges = label_components(
        sites.join(locations, ["lat", "lon"]), connected_components(edges)
    )
    cluster_aggs = [
        F.min("station").alias("cluster_id"),
        count("*").alias("cluster_size"),
    ]
    return with_group_summary(gauges, ["component"], cluster_aggs, ["station"]).select(
        "station", "cluster_id", "cluster_size", "links"
    )


def _cube_day_key_sql(cube_sql: str, day_sql: str) -> str:
    return f"concat({cube_sql}, '@', {day_sql})"


def _build_cube_day_edges(
    heavy_days: DataFrame, neighbourhoods: Neighbourhoods
) -> DataFrame:
    """Build edges from each heavy-rain day to the cubes in range with heavy rain on the same or next day.

    Spatial neighbourhoods are computed once. Heavy-rain days are collected into one array per year for
    each location and each ``place`` key, and edges come from intersecting pairs of these arrays.
    """
    source_days = heavy_days.groupBy("lat", "lon", year("read_date").alias("year")).agg(
        collect_set("day").alias("days")
    )
    # Also assign 1 January to the previous year so that it can link to 31 December.
    years_sql = "explode(sequence(year(read_date - 1), year(read_date))) AS year"
    neighbour_days = (
        heavy_days.select(
            "day", "read_date", explode(neighbourhoods.places).alias("place")
        )
        .selectExpr("*", years_sql)
        .groupBy("place", "year")
        .agg(collect_set("day").alias("other_days"))
    )
    lagged_sql = "stack(2, 0, other_days, 1, transform(other_days, day -> day - 1)) AS (lag, lagged)"
    return (
        repartition_for_explode(neighbourhoods.reach, "lat", "lon")
        .join(disable_broadcast(source_days), ["lat", "lon"])
        .join(
            disable_broadcast(prepare_for_skew_join(neighbour_days)), ["place", "year"]
        )
        .selectExpr("cube", "other_cube", "days", lagged_sql)
        .filter("lag = 1 OR cube < other_cube")
        .selectExpr(
            "cube", "other_cube", "lag", "explode(array_intersect(days, lagged)) AS day"
        )
        .distinct()
        .selectExpr(
            f"{_cube_day_key_sql('cube', 'day')} AS a",
            f"{_cube_day_key_sql('other_cube', 'day + lag')} AS b",
        )
    )


def regional_rain_systems(
    daily: DataFrame,
    history: DataFrame,
    heavy_threshold: int = 50,
    radius_km: float = 50,
) -> DataFrame:
    """Group heavy-rain days into systems, linking those within one day and the radius of each other.

    The graph has one node per (cube, day) pair with heavy rain.
    """
    sites = materialize(assign_cubes(gauge_sites(history, daily), radius_km))
    heavy_days = materialize(
        daily.filter(flags.is_wet_day(heavy_threshold))
        .selectExpr("station", "read_date", "unix_date(read_date) AS day", "amount")
        .join(broadcast_if_small(sites), "station")
    )
    edges = _build_cube_day_edges(heavy_days, build_neighbourhoods(sites, radius_km))
    keyed_days = heavy_days.selectExpr(
        "*", f"{_cube_day_key_sql('cube', 'day')} AS node"
    )
    return (
        label_components(keyed_days, connected_components(edges))
        .groupBy("component", "station")
        .agg(
            expr("min(read_date) AS first"),
            expr("max(read_date) AS last"),
            expr("count(*) AS days"),
            expr("sum(amount) AS total"),
            expr("max(amount) AS peak"),
        )
        .groupBy("component")
        .agg(
            expr("min(first) AS first_date"),
            expr("min(struct(first, station)).station AS first_station"),
            expr("max(last) AS last_date"),
            expr("count(*) AS stations"),
            expr("sum(days) AS station_days"),
            expr("sum(total) AS total_amount"),
            expr("max(peak) AS max_amount"),
        )
        .drop("component")
    )
