"""Monthly rainfall interpolated onto a half-degree latitude/longitude grid."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rainledger.functions.geo import EARTH_RADIUS_KM, distance_km, inverse_square_weight
from rainledger.operators.skew import repartition_for_explode, disable_broadcast

# Row 0 starts at the south pole and column 0 at longitude -180.
GRID_ROWS, GRID_COLUMNS = 360, 720
CENTRE_LAT = "(grid_row / 2 - 89.75D)"
CENTRE_LON = "(grid_col / 2 - 179.75D)"


def explode_nearby_cells(sites: DataFrame, radius_km: float) -> DataFrame:
    """Explode each site to one row per grid cell centred within the radius, adding ``distance_km``.

    Candidate cells are generated from the site's coordinates, avoiding a join with the grid. Grid columns
    wrap at the antimeridian, and all of them are candidates when a site's radius includes a pole.
    """
    angular_radius = radius_km / EARTH_RADIUS_KM
    lat_delta = f"{math.degrees(angular_radius)}D"
    lon_delta = f"if(abs(lat) + {lat_delta} < 90, degrees(asin({math.sin(angular_radius)}D / cos(radians(lat)))), 180)"
    grid_rows_sql = f"""sequence(
        greatest(int(floor((lat - {lat_delta} + 89.75D) * 2)), 0),
        least(int(ceil((lat + {lat_delta} + 89.75D) * 2)), {GRID_ROWS - 1}))"""
    return (
        sites.selectExpr(
            "*",
            f"int(floor((lon - {lon_delta} + 179.75D) * 2)) AS west",
            f"int(ceil((lon + {lon_delta} + 179.75D) * 2)) AS east",
            f"explode({grid_rows_sql}) AS grid_row",
        )
        .selectExpr(
            "*",
            f"explode(sequence(west, least(east, west + {GRID_COLUMNS - 1}))) AS turn",
        )
        .selectExpr(
            *sites.columns, "grid_row", f"pmod(turn, {GRID_COLUMNS}) AS grid_col"
        )
        .withColumn("distance_km", distance_km("lat", "lon", CENTRE_LAT, CENTRE_LON))
        .filter(f"distance_km <= {radius_km}D")
    )


def gridded_monthly_rain(
    totals: DataFrame, sites: DataFrame, radius_km: float = 50
) -> DataFrame:
    """Compute the inverse-square-distance weighted mean of monthly totals within the radius of each cell."""
    cell_weights = explode_nearby_cells(sites, radius_km).withColumn(
        "weight", inverse_square_weight()
    )
    return (
        repartition_for_explode(totals, "station")
        .join(disable_broadcast(cell_weights), "station")
        .groupBy("grid_row", "grid_col", "period")
        .agg(
            expr("int(count(*)) AS stations"),
            expr("sum(weight * amount) / sum(weight) AS amount"),
        )
    )
