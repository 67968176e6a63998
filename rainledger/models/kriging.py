"""Gridded monthly rainfall with a standard error for each cell, by ordinary kriging.

Differences between gauges grow with the rainfall amount, so the variogram is fitted per unit of rain.
This lets all months and climates share one model, with errors scaled by the local amount.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, lit

from rainledger.analysis.grids import CENTRE_LAT, CENTRE_LON, explode_nearby_cells
from rainledger.functions.geo import to_cartesian
from rainledger.kernels.kriging import krige
from rainledger.operators.skew import repartition_for_explode, disable_broadcast
from rainledger.operators.spatial import assign_cubes, site_pairs
from rainledger.scratch import materialize

_LAG_KM = 10


class Variogram(NamedTuple):
    """Exponential model: nugget + sill * (1 - exp(-distance / range_km)), per hundredth of an inch of rain."""

    nugget: float
    sill: float
    range_km: float


def empirical_variogram(
    totals: DataFrame, sites: DataFrame, radius_km: float
) -> DataFrame:
    """Compute the semivariance of totals per unit of rain for each lag bin, over all pairs of gauges.

    Gauges are pre-aggregated into cubes smaller than a lag bin. Squared differences between two cubes follow
    from their counts, sums and sums of squares, so the cost scales with area rather than gauge density.
    """
    gauges = assign_cubes(sites, _LAG_KM)
    cubes = materialize(
        gauges.groupBy(col("cube").alias("station")).agg(
            expr("degrees(atan2(avg(z), hypot(avg(x), avg(y)))) AS lat"),
            expr("degrees(atan2(avg(y), avg(x))) AS lon"),
            expr("sqrt(2 * (var_samp(x) + var_samp(y) + var_samp(z))) AS inner_km"),
        )
    )
    stats_sql = "struct(double(count(*)) AS n, double(sum(amount)) AS sum, sum(pow(amount, 2)) AS squares)"
    cube_stats = materialize(
        totals.join(gauges, "station")
        .groupBy("cube", "period")
        .agg(expr(stats_sql).alias("m"))
    )
    between_cubes = (
        site_pairs(cubes.drop("inner_km"), radius_km)
        .join(
            disable_broadcast(cube_stats.toDF("station_a", "period", "a")), "station_a"
        )
        .join(
            disable_broadcast(cube_stats.toDF("station_b", "period", "b")),
            ["station_b", "period"],
        )
        .selectExpr(
            "distance_km",
            "a.n * b.n AS pairs",
            "b.n * a.squares + a.n * b.squares - 2 * a.sum * b.sum AS squares",
            "b.n * a.sum + a.n * b.sum AS rain",
        )
    )
    within_cubes = cube_stats.filter("m.n > 1").join(
        cubes, col("cube") == col("station")
    )
    within_cubes = within_cubes.selectExpr(
        "inner_km",
        "m.n * (m.n - 1) / 2",
        "m.n * m.squares - m.sum * m.sum",
        "(m.n - 1) * m.sum",
    )
    return (
        between_cubes.union(within_cubes)
        .groupBy(expr(f"floor(distance_km / {_LAG_KM}) AS lag"))
        .agg(
            expr("sum(pairs * distance_km) / sum(pairs) AS distance_km"),
            expr("sum(squares) / sum(rain + 2 * pairs) AS semivariance"),
            expr("sum(pairs) AS pairs"),
        )
        .drop("lag")
    )


def fit_variogram(lag_bins: DataFrame) -> Variogram | None:
    """Fit a variogram by weighted least squares, favouring short lags with many pairs.

    Fewer than three bins cannot determine a curve and give a pure nugget model. Return None if there are no bins.
    """
    points = np.array(lag_bins.collect(), dtype=float)
    if not len(points):
        return None
    distance, observed, pair_counts = points.T
    lower_bound = max(float(observed.max()), 1.0) * 1e-3
    if len(points) < 3:
        return Variogram(
            max(float(np.average(observed, weights=pair_counts)), lower_bound),
            0.0,
            math.inf,
        )
    weight = np.sqrt(pair_counts) / (distance + _LAG_KM)
    candidates = []
    for range_km in np.geomspace(5, 500, 41):
        design = np.column_stack(
            [np.ones_like(distance), 1 - np.exp(-distance / range_km)]
        )
        coefficients = np.maximum(
            np.linalg.lstsq(design * weight[:, None], observed * weight)[0], lower_bound
        )
        residual_norm = np.linalg.norm((design @ coefficients - observed) * weight)
        candidates.append(
            (residual_norm, Variogram(*coefficients.tolist(), float(range_km)))
        )
    return min(candidates)[1]


def krige_monthly_rain(
    totals: DataFrame,
    sites: DataFrame,
    radius_km: float = 50,
    variogram: Variogram | None = None,
    pooling_km: float = 20,
) -> DataFrame:
    """Estimate ``amount`` and ``standard_error`` per grid cell and month from all gauges within the radius.

    The error is the prediction error for a gauge at the cell's centre. Gauges in a cube ``pooling_km`` across
    are merged into one point, which bounds the size of each kriging system. Each row includes the variogram
    parameters. If no two gauges can be compared, these and the error are null, and the amount is the gauge mean.
    """
    totals = materialize(totals.select("station", "period", "amount"))
    sites = materialize(
        sites.join(totals.select("station").distinct(), "station", "left_semi")
    )
    fitted = variogram or fit_variogram(
        empirical_variogram(totals, sites, 2 * radius_km)
    )
    model_params = tuple(fitted or (1.0, 0.0, math.inf))
    literal_cols = (
        fitted._asdict()
        if fitted
        else dict.fromkeys(["standard_error", *Variogram._fields])
    )

    @arrow_udf("amount double, standard_error double")
    def solve(points: pa.Array) -> pa.Array:
        return krige(points, *model_params)

    centre = to_cartesian(CENTRE_LAT, CENTRE_LON)
    cell_offsets = explode_nearby_cells(
        assign_cubes(sites, pooling_km), radius_km
    ).withColumns({axis: col(axis) - position for axis, position in centre.items()})
    group_keys = ["grid_row", "grid_col", "period"]
    return (
        repartition_for_explode(totals, "station")
        .join(disable_broadcast(cell_offsets), "station")
        .groupBy(*group_keys, "cube")
        .agg(expr("array(avg(x), avg(y), avg(z), avg(amount), count(*)) AS point"))
        .groupBy(*group_keys)
        .agg(
            expr("int(sum(point[4])) AS stations"),
            expr("flatten(sort_array(collect_list(point))) AS points"),
        )
        .withColumn("result", solve("points"))
        .select(*group_keys, "stations", "result.*")
        .withColumns(
            {name: lit(value).cast("double") for name, value in literal_cols.items()}
        )
    )
