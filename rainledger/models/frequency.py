"""Extreme storm depths by regional frequency analysis (Hosking and Wallis, 1997).

A single gauge's record is too short to estimate a 100-year storm, so the annual maxima of similar gauges
are normalised by their own means and pooled. A generalised extreme-value (GEV) curve is fitted to the
pooled L-moments and rescaled by each gauge's mean.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, isnull, lit, row_number, when

from rainledger.analysis.storms import RETURN_PERIOD_YEARS, get_complete_year_maxima
from rainledger.functions.flags import is_wet_hour
from rainledger.functions.special import gamma_function
from rainledger.operators.spatial import station_sites
from rainledger.scratch import materialize

# The standard normal quantile for a 90% confidence interval.
_Z_SCORE_90 = 1.6449
# Approximate ratio of an extreme-value distribution's standard deviation to its second L-moment.
_SD_PER_L2 = 1.85


def _tile_sql(degrees: int) -> str:
    """Build SQL for the name of a site's map tile. Tiles are centred on the equator and on longitude 180."""
    lat = f"int(floor(lat / {degrees} + 0.5D)) * {degrees}"
    lon = f"pmod(int(floor(lon / {degrees} + 0.5D)) * {degrees}, 360)"
    return f"format_string('%d deg at %d,%d', {degrees}, {lat}, {lon})"


# Nested regions, narrowest first. A class groups gauges whose mean maxima are within 25%.
_REGIONS_SQL = f"""array(
    concat({_tile_sql(5)}, ' class ', int(floor(log(1.25D, wettest)))), {_tile_sql(5)}, {_tile_sql(20)}, 'network')"""


def _weighted_l_moments_sql(sorted_sample: str) -> str:
    """Build SQL for an ascending sample's contribution to the pooled L-moments: n, n * l2/l1 and n * l3/l1."""
    n = f"size({sorted_sample})"
    l2_weight = f"2 * i / ({n} - 1) - 1"
    l3_weight = f"6 * i * (i - 1) / (({n} - 1) * ({n} - 2)) - 6 * i / ({n} - 1) + 1"

    def weighted_sum_sql(weight: str) -> str:
        return f"aggregate(transform({sorted_sample}, (x, i) -> x * ({weight})), 0D, (s, x) -> s + x)"

    ratios = (
        f"{n} * {weighted_sum_sql(weight)} / {weighted_sum_sql('1')}"
        for weight in (l2_weight, l3_weight)
    )
    return f"if({n} < 3, array(0D, 0D, 0D), array(double({n}), {', '.join(ratios)}))"


def _fit_growth_curves(samples: DataFrame, return_years: Sequence[int]) -> DataFrame:
    """Estimate the ``growth`` factor and its jackknife variance per region, duration and return period.

    Gauges in a region record the same storms, so the jackknife leaves out whole years rather than gauges.
    """
    pool_keys = ["region", "duration_hours"]
    leave_one_out_sql = "filter(maxima, m -> NOT m.year <=> left_out).amount"
    moment_deltas = (
        samples.selectExpr("*", f"{_weighted_l_moments_sql('maxima.amount')} AS whole")
        .selectExpr("*", "explode(array_append(maxima.year, NULL)) AS left_out")
        .selectExpr("*", f"{leave_one_out_sql} AS rest")
        .selectExpr("*", f"{_weighted_l_moments_sql('rest')} AS part")
        .selectExpr("*", "explode(regions) AS region")
        .groupBy(*pool_keys, "left_out")
        .agg(
            *(
                F.expr(
                    f"sum(part[{i}] - if(left_out IS NULL, 0, whole[{i}])) AS {name}"
                )
                for i, name in enumerate(("n", "l2", "l3"))
            )
        )
    )
    is_full_sample = isnull("left_out")
    pooled_moments = moment_deltas.withColumns(
        {
            name: F.sum(when(is_full_sample, col(name))).over(
                Window.partitionBy(*pool_keys)
            )
            + when(is_full_sample, 0).otherwise(col(name))
            for name in ("n", "l2", "l3")
        }
    )
    # Hosking's approximation of the shape parameter, bounded away from 0 to avoid division by zero.
    z = "(2 / (3 + coalesce(try_divide(round(l3, 9), round(l2, 9)), 0)) - ln(2) / ln(3))"
    gamma_sql = gamma_function("1 + shape")
    growth_sql = f"""1 + spread * (1 - pow(-ln(1 - 1 / return_years), shape) / {gamma_sql})
        / (1 - pow(2, -shape))"""
    return (
        pooled_moments.selectExpr(
            "*",
            "if(n > 0, l2 / n, 0) AS spread",
            f"7.8590D * {z} + 2.9554D * {z} * {z} AS shape",
        )
        .withColumn("shape", F.expr("if(abs(shape) < 1e-6, 1e-6, shape)"))
        .withColumn("return_years", explode(lit(list(return_years))))
        .withColumn("growth", F.expr(growth_sql))
        .groupBy(*pool_keys, "return_years")
        .agg(
            F.expr("bigint(max(n)) AS pooled_years"),
            F.expr("max(spread) FILTER (WHERE left_out IS NULL) AS spread"),
            F.expr("max(growth) FILTER (WHERE left_out IS NULL) AS growth"),
            F.expr(
                "(count(left_out) - 1) * var_pop(growth) FILTER (WHERE left_out IS NOT NULL) AS variance"
            ),
        )
        .filter("pooled_years > 0")
    )


def regional_frequency_curves(
    hourly: DataFrame,
    history: DataFrame,
    return_years: Sequence[int] = RETURN_PERIOD_YEARS,
    min_pooled_years: int = 60,
    spike_above: int | None = None,
) -> DataFrame:
    """Estimate the ``depth`` and its 90% confidence interval per gauge, duration and return period.

    Each gauge uses its narrowest region with enough pooled years. The interval accounts for the error of
    both the pooled curve and the gauge's own mean. Durations are fitted independently, so a running maximum
    keeps depths and their bounds non-decreasing in duration and return period.

    All wet hours are included unless ``spike_above`` is given. ``screened_hours`` then counts the
    gauge's hours that exceeded the threshold and were excluded.
    """
    is_spike = (
        lit(False)
        if spike_above is None
        else is_wet_hour() & (col("amount") > spike_above)
    )
    screened = hourly.withColumn("amount", when(~is_spike, col("amount")))
    spike_counts = (
        hourly.filter(is_spike).groupBy("station").agg(count("*").alias("spikes"))
    )
    samples = materialize(
        get_complete_year_maxima(screened)
        .groupBy("station", "duration_hours")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(max_amount AS amount, year))) AS maxima"
            ),
            F.expr("avg(max_amount) AS mean_maximum"),
        )
        .withColumn(
            "wettest", F.max("mean_maximum").over(Window.partitionBy("station"))
        )
        .join(station_sites(history), "station", "left")
        .selectExpr(
            "*", f"if(lat IS NULL, array('network'), {_REGIONS_SQL}) AS regions"
        )
    )
    curves = materialize(
        _fit_growth_curves(samples, return_years).filter(
            f"pooled_years >= {min_pooled_years} OR region = 'network'"
        )
    )
    region_window = Window.partitionBy(
        "station", "duration_hours", "return_years"
    ).orderBy("width")
    relative_error_sql = f"sqrt(variance / pow(growth, 2) + pow({_SD_PER_L2}D * spread, 2) / size(maxima))"
    depth_exprs = {
        "depth": "mean_maximum * growth",
        "depth_low": f"mean_maximum * growth / exp({_Z_SCORE_90}D * {relative_error_sql})",
        "depth_high": f"mean_maximum * growth * exp({_Z_SCORE_90}D * {relative_error_sql})",
    }
    duration_window = Window.partitionBy("station", "return_years").orderBy(
        "duration_hours"
    )
    return_period_window = Window.partitionBy("station", "duration_hours").orderBy(
        "return_years"
    )
    return (
        samples.selectExpr("*", "posexplode(regions) AS (width, region)")
        .join(curves, ["region", "duration_hours"])
        .withColumn("choice", row_number().over(region_window))
        .filter("choice = 1")
        .join(spike_counts, "station", "left")
        .withColumns(
            {
                name: F.max(F.expr(expr)).over(duration_window)
                for name, expr in depth_exprs.items()
            }
        )
        .withColumns(
            {name: F.max(name).over(return_period_window) for name in depth_exprs}
        )
        .selectExpr(
            "station",
            "duration_hours",
            "return_years",
            "region",
            "size(maxima) AS years",
            "pooled_years",
            "mean_maximum",
            "growth",
            *depth_exprs,
            "coalesce(spikes, 0) AS screened_hours",
        )
    )
