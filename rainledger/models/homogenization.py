"""Pairwise homogenization of monthly totals, removing shifts caused by relocations and exposure changes.

Each gauge is compared with each of its nearest neighbours separately (after Menne and Williams,
2009). A shift is attributed to the gauge only if most of those comparisons show it, so a shift in one
neighbour does not propagate to other gauges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, count_if, expr, lag, lit

from rainledger.analysis.neighbours import join_neighbour_months
from rainledger.functions.calendar import date_to_period
from rainledger.kernels import shifts
from rainledger.operators.spatial import gauge_sites, nearest_sites
from rainledger.schemas import MONTH_KEY
from rainledger.scratch import materialize


def homogenize_monthly_series(
    totals: DataFrame,
    history: DataFrame,
    num_neighbours: int = 7,
    radius_km: float = 100,
) -> DataFrame:
    """Return every monthly total with the ``factor`` that adjusts it to the gauge's latest exposure.

    ``segment`` numbers the intervals between shifts. ``shift`` is set in the first month after a
    shift: 'recorded_move' if the history has a relocation then, otherwise 'undocumented'. Gauges with
    fewer than two neighbours are not adjusted. A task holds one row per month of a station in memory.
    """
    key_cols = list(MONTH_KEY)
    totals = materialize(totals)
    sites = materialize(gauge_sites(history, totals))
    pivot_sql = ", ".join(
        f"max(if(place = {rank}, double(amount), NULL))"
        for rank in range(1, num_neighbours + 1)
    )
    neighbours = nearest_sites(sites, sites, num_neighbours, radius_km)
    neighbour_totals = join_neighbour_months(neighbours, totals).selectExpr(
        *key_cols, "place", "amount"
    )
    # ``place`` is the neighbour rank: 0 for the gauge itself, and null for relocation rows.
    relocations = history.where(
        "coop_id IS NOT NULL AND relocation IS NOT NULL"
    ).select("coop_id", date_to_period("begin_date"), lit(None), lit(None))
    station_window = Window.partitionBy("station").orderBy("period")
    return (
        neighbour_totals.union(totals.selectExpr(*key_cols, "0", "amount"))
        .union(relocations)
        .groupBy(*key_cols)
        .agg(
            expr("max(if(place = 0, amount, NULL)) AS amount"),
            expr(f"array({pivot_sql}) AS others"),
            expr("bool_or(place IS NULL) AS moved"),
        )
        # A relocation in a month without a total is carried forward to the next month that has one.
        .withColumn("moves", count_if("moved").over(station_window))
        .where("amount IS NOT NULL")
        .withColumn(
            "moved", col("moves") > coalesce(lag("moves").over(station_window), "moves")
        )
        .groupBy("station")
        .applyInPandas(shifts.adjust_station, shifts.SCHEMA)
        .selectExpr("*", "amount * factor AS adjusted_amount")
    )
