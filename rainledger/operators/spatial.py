"""Gauge locations and spatial proximity searches.

Sites are bucketed into cubes in Earth-centred Cartesian space, so every search is an equi-join on
the cube ID, and the poles and antimeridian need no special handling. To limit cost in dense areas,
the nearest-neighbour search uses smaller cubes and the radius search matches whole cubes at once.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, row_number

from rainledger.functions.geo import to_cartesian, chord_km, distance_km
from rainledger.operators.dimensions import observed_stations
from rainledger.operators.skew import (
    prepare_for_skew_join,
    repartition_for_explode,
    disable_broadcast,
    explode_salts,
    add_salt,
    salted_join,
    collect_salts,
)
from rainledger.scratch import materialize

_AXES = "xyz"
# Three cube indices are packed into one 64-bit ID, which limits the minimum cube side.
_AXIS_SPAN = 2**21
_MIN_CUBE_SIDE_KM = 0.0061
# Upper bound on rounding error. Distances this close to a threshold are computed exactly.
_ROUNDING_TOLERANCE_KM = 1e-6
# Neighbours are ranked by whole metres, so the search radius is padded to include ties.
_TIE_TOLERANCE_KM = 0.002
_SALTS_PER_CUBE = 64
_MAX_LEAF_LOCATIONS = 4


def station_sites(history: DataFrame) -> DataFrame:
    """Return ``lat`` and ``lon`` from each station's latest version with valid coordinates."""
    return (
        history.filter(
            "coop_id IS NOT NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180"
        )
        .groupBy(col("coop_id").alias("station"))
        .agg(expr("min(struct(-unix_date(begin_date), lat, lon)) AS site"))
        .selectExpr("station", "site.lat", "site.lon")
    )


def gauge_sites(history: DataFrame, daily: DataFrame) -> DataFrame:
    """Return the sites of stations that have readings."""
    return station_sites(history).join(observed_stations(daily), "station", "left_semi")


def _vector_norm_sql(component_template: str) -> str:
    """Build SQL for a vector's Euclidean norm from a template for its component on axis ``{0}``."""
    return f"sqrt({' + '.join(f'pow({component_template.format(axis)}, 2)' for axis in _AXES)})"


_MIN_BOX_DISTANCE_SQL = _vector_norm_sql("greatest(low_{0} - {0}, {0} - high_{0}, 0)")
_MAX_BOX_DISTANCE_SQL = _vector_norm_sql("greatest({0} - low_{0}, high_{0} - {0})")


def _bounding_box_aggregates() -> list[Column]:
    bounds = {"low": "min", "high": "max"}
    return [
        expr(f"{agg_func}({axis}) AS {bound}_{axis}")
        for bound, agg_func in bounds.items()
        for axis in _AXES
    ]


def _cube_id_sql(index_template: str) -> str:
    """Build SQL for a cube ID from a template for its index on axis ``{0}``."""
    x, y, z = (index_template.format(axis) for axis in _AXES)
    return f"({x} * {_AXIS_SPAN} + {y}) * {_AXIS_SPAN} + {z}"


def _explode_box_to_cubes(
    df: DataFrame, low: str, high: str, side: str, output_col: str
) -> DataFrame:
    """Emit one row per cube that a box intersects, given templates for its bounds on axis ``{0}``."""
    exploded = df
    for axis in _AXES:
        first, last = (
            f"floor(({bound.format(axis)}) / {side})" for bound in (low, high)
        )
        exploded = exploded.selectExpr(
            "*", f"explode(sequence({first}, {last})) AS index_{axis}"
        )
    return exploded.selectExpr(
        *df.columns, f"{_cube_id_sql('index_{0}')} AS {output_col}"
    )


def _point_cube_sql(side: str, output_col: str) -> str:
    return f"{_cube_id_sql('floor({0} / ' + side + ')')} AS {output_col}"


def nearest_sites(
    query_points: DataFrame,
    sites: DataFrame,
    k: int,
    radius_km: float,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the ``k`` nearest other ``sites`` within the radius of each query point.

    Both inputs have station, lat and lon, and rows match only if their ``by`` columns are equal.
    Neighbours are ranked by distance in whole metres, then by station ID. The result is exact.

    The cube side halves at each grid level. A cube with more than ``k`` sites bounds the search
    radius of any query point inside it, so each point searches a level suited to the local density.
    """
    by = list(by)
    max_chord = chord_km(radius_km) + _ROUNDING_TOLERANCE_KM
    max_level = max(int(math.log2(2 * max_chord / _MIN_CUBE_SIDE_KM)), 0)
    side = f"({2 * max_chord}D / shiftleft(1, level))"

    def explode_grid_levels(points: DataFrame) -> DataFrame:
        levels = points.selectExpr("*", f"explode(sequence(0, {max_level})) AS level")
        return levels.selectExpr("*", _point_cube_sql(side, "cube"))

    # Among co-located gauges, only the k + 1 lowest station IDs can be nearest neighbours.
    location_rank = row_number().over(
        Window.partitionBy(*by, "lat", "lon").orderBy("station")
    )
    candidates = sites.withColumn("on_spot", location_rank).filter(
        f"on_spot <= {k + 1}"
    )
    candidates = explode_grid_levels(candidates.withColumns(to_cartesian()))
    dense_cubes = prepare_for_skew_join(
        candidates.groupBy(*by, "level", "cube")
        .agg(count("*").alias("sites"), *_bounding_box_aggregates())
        .filter(f"sites > {k}")
    )
    search_bounds = (
        explode_grid_levels(query_points.withColumns(to_cartesian()))
        .join(disable_broadcast(dense_cubes), [*by, "level", "cube"], "left")
        .groupBy("station", *by, "lat", "lon", *_AXES)
        .agg(
            expr(
                f"least(min({_MAX_BOX_DISTANCE_SQL}) + {_TIE_TOLERANCE_KM}D, {max_chord}D) AS reach"
            )
        )
        .selectExpr(
            "*", f"least(int(log2({max_chord}D / reach)), {max_level}) AS level"
        )
    )
    neighbours = candidates.selectExpr(
        *by,
        "level",
        "cube",
        "station AS neighbour",
        "lat AS other_lat",
        "lon AS other_lon",
    )
    rank_window = Window.partitionBy("station", *by).orderBy(
        expr("round(distance_km * 1000)"), "neighbour"
    )
    return (
        _explode_box_to_cubes(search_bounds, "{0} - reach", "{0} + reach", side, "cube")
        .join(disable_broadcast(neighbours), [*by, "level", "cube"])
        .withColumn("distance_km", distance_km("lat", "lon", "other_lat", "other_lon"))
        .filter(f"station <> neighbour AND distance_km <= {radius_km}D")
        .select(
            "station",
            *by,
            row_number().over(rank_window).alias("place"),
            "neighbour",
            "distance_km",
        )
        .filter(f"place <= {k}")
    )


def _cube_side(radius_km: float) -> float:
    side = (chord_km(radius_km) - _ROUNDING_TOLERANCE_KM) / math.sqrt(3)
    if side < _MIN_CUBE_SIDE_KM:
        raise ValueError(f"A radius of {radius_km} km is too small to search by.")
    return side


def assign_cubes(points: DataFrame, radius_km: float) -> DataFrame:
    """Assign each point a ``cube``, sized so that any two points in it are within the radius."""
    return points.withColumns(to_cartesian()).selectExpr(
        "*", _point_cube_sql(f"{_cube_side(radius_km)}D", "cube")
    )


def _filter_boxes_within_radius(boxes: DataFrame, max_chord: float) -> DataFrame:
    """Keep the boxes that intersect each point's search radius, and flag those fully inside it."""
    intersecting = boxes.filter(
        f"{_MIN_BOX_DISTANCE_SQL} <= {max_chord + _ROUNDING_TOLERANCE_KM}D"
    )
    return intersecting.selectExpr(
        "*",
        f"{_MAX_BOX_DISTANCE_SQL} < {max_chord - _ROUNDING_TOLERANCE_KM}D AS wholly_in_reach",
    )


def _find_candidate_cubes(
    points: DataFrame, radius_km: float, *aggregates: Column
) -> DataFrame:
    """Pair each point with every ``other_cube`` that may contain a point within the radius."""
    max_chord = chord_km(radius_km)
    margin = f"{max_chord + _ROUNDING_TOLERANCE_KM}D"
    side = f"{3 * max_chord}D"
    cubes = (
        _salt_points(points)
        .groupBy(col("cube").alias("other_cube"))
        .agg(collect_salts(), *_bounding_box_aggregates(), *aggregates)
    )
    cubes = _explode_box_to_cubes(
        cubes, f"low_{{0}} - {margin}", f"high_{{0}} + {margin}", side, "area"
    )
    return _filter_boxes_within_radius(
        points.selectExpr("*", _point_cube_sql(side, "area")).join(
            disable_broadcast(cubes), "area"
        ),
        max_chord,
    )


def _salt_points(points: DataFrame) -> DataFrame:
    salt_cols = [name for name in ("station", "lat", "lon") if name in points.columns]
    return add_salt(points, *salt_cols, salts=_SALTS_PER_CUBE)


def _find_points_within_radius(
    cubes: DataFrame, points: DataFrame, radius_km: float, select_expr: str
) -> DataFrame:
    """Join cubes to their points and filter by distance. Salting spreads dense cubes across tasks."""
    other_points = _salt_points(points).selectExpr(
        "cube AS other_cube",
        "salt",
        "lat AS other_lat",
        "lon AS other_lon",
        select_expr,
    )
    return (
        repartition_for_explode(explode_salts(cubes), "other_cube", "salt")
        .join(disable_broadcast(other_points), ["other_cube", "salt"])
        .withColumn("distance_km", distance_km("lat", "lon", "other_lat", "other_lon"))
        .filter(f"distance_km <= {radius_km}D")
    )


def site_pairs(sites: DataFrame, radius_km: float) -> DataFrame:
    """Return unique station pairs (station_a < station_b) within the radius, with ``distance_km``."""
    points = assign_cubes(sites, radius_km)
    return (
        _find_points_within_radius(
            _find_candidate_cubes(points, radius_km),
            points,
            radius_km,
            "station AS station_b",
        )
        .filter("station < station_b")
        .selectExpr("station AS station_a", "station_b", "distance_km")
    )


def _subcube_id_sql(side: float, level: int) -> str:
    """Build SQL for the ID of the subcube containing a point, with the side halved ``level`` times."""
    return f"named_struct('level', {level}, 'number', {_cube_id_sql(f'floor({{0}} / {side / 2**level}D)')})"


def _cell_struct_sql(part: str, lat: str = "NULL", lon: str = "NULL") -> str:
    return f"named_struct('part', {part}, 'lat', double({lat}), 'lon', double({lon}))"


class Neighbourhoods(NamedTuple):
    """The cells near each location (``reach``) and an expression for the cells containing a point (``places``).

    Each row of ``reach`` has a location (lat, lon, cube), a cell (``place``) fully within its radius,
    the ``other_cube`` containing that cell, and the number of ``sites`` in the cell.
    """

    reach: DataFrame
    places: Column


def build_neighbourhoods(sites: DataFrame, radius_km: float) -> Neighbourhoods:
    """Find the cells within the radius of each distinct location, including the location itself.

    A cube fully inside the radius is one cell. A cube that crosses the boundary is subdivided while it
    is dense, and only the remaining locations are checked individually. With n gauges, each location
    has about sqrt(n) cells, and the result is exact.
    """
    max_chord = chord_km(radius_km)
    side = _cube_side(radius_km)
    locations = materialize(
        assign_cubes(sites.groupBy("lat", "lon").count(), radius_km)
    )
    aggregates = F.sum("count").alias("sites"), count("*").alias("spots")
    base_cols = ["lat", "lon", "cube", *_AXES, "other_cube"]
    candidates = _find_candidate_cubes(locations, radius_km, *aggregates)
    candidates = candidates.withColumn(
        "part", expr("named_struct('level', 0, 'number', other_cube)")
    )
    levels: list[DataFrame] = []
    while True:
        level = len(levels)
        can_split = side / 2 ** (level + 1) >= _MIN_CUBE_SIDE_KM
        split_expr = f"NOT wholly_in_reach AND spots > {_MAX_LEAF_LOCATIONS} AND {can_split} AS halve"
        levels.append(
            materialize(
                candidates.selectExpr(
                    *base_cols, "part", "sites", "wholly_in_reach", split_expr
                )
            )
        )
        to_split = levels[-1].filter("halve").selectExpr(*base_cols, "part AS parent")
        if to_split.isEmpty():
            break
        parent_child_keys = expr(_subcube_id_sql(side, level)).alias("parent"), expr(
            _subcube_id_sql(side, level + 1)
        ).alias("part")
        subcubes = locations.groupBy(*parent_child_keys).agg(
            *_bounding_box_aggregates(), *aggregates
        )
        candidates = _filter_boxes_within_radius(
            salted_join(to_split, subcubes, ["parent"], ["lat", "lon"]), max_chord
        )

    subcube_ids = [_subcube_id_sql(side, level) for level in range(len(levels))]
    leaves = reduce(DataFrame.union, levels).filter("NOT halve")
    members = locations.selectExpr(
        f"explode(array({', '.join(subcube_ids)})) AS part",
        "lat AS other_lat",
        "lon AS other_lon",
        "count AS sites",
    )
    point_matches = salted_join(
        leaves.filter("NOT wholly_in_reach").drop("sites"),
        members,
        ["part"],
        ["lat", "lon"],
    )
    point_matches = point_matches.filter(
        distance_km("lat", "lon", "other_lat", "other_lon") <= radius_km
    )
    output_cols = ("lat", "lon", "cube", "other_cube", "sites")
    sentinel_id = "named_struct('level', -1, 'number', 0L)"
    cube_matches = leaves.filter("wholly_in_reach").selectExpr(
        *output_cols, f"{_cell_struct_sql('part')} AS place"
    )
    return Neighbourhoods(
        cube_matches.union(
            point_matches.selectExpr(
                *output_cols, _cell_struct_sql(sentinel_id, "other_lat", "other_lon")
            )
        ),
        expr(
            f"array({', '.join(map(_cell_struct_sql, subcube_ids))}, {_cell_struct_sql(sentinel_id, 'lat', 'lon')})"
        ),
    )
