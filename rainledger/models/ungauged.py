"""Monthly precipitation estimates for ungauged sites, evaluated by cross-validation over stations.

An estimate combines two inverse-distance-weighted means of the nearest gauges, one with steep and one
with gradual decay, plus an elevation correction. The coefficients come from a regression fitted once
per fold. To avoid leakage, the held-out fold's readings are used neither as targets nor as neighbours.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, try_divide

from rainledger.analysis.neighbours import join_neighbour_months
from rainledger.analysis.series import get_clean_month_totals
from rainledger.operators.skew import disable_broadcast
from rainledger.operators.spatial import nearest_sites, station_sites
from rainledger.schemas import MONTH_KEY
from rainledger.scratch import materialize

NUM_FOLDS = 5
FEATURES = ("near", "broad", "lift")

# With little data, regularization keeps the fit close to equal weights and no elevation correction.
_PRIOR_COEFFICIENTS = np.array([0.5, 0.5, 0.0])
_PRIOR_STRENGTH = 100.0

_FOLD_SQL = f"int(right(station, 1)) % {NUM_FOLDS} AS fold"
_EXPLODE_FOLDS_SQL = f"explode(sequence(0, {NUM_FOLDS - 1}))"


def _get_station_elevations(history: DataFrame) -> DataFrame:
    """Return each station's latest plausible ground elevation, in thousands of feet."""
    return (
        history.filter("elev_ground BETWEEN -1500 AND 30000")
        .groupBy(col("coop_id").alias("station"))
        .agg(expr("max(struct(begin_date, elev_ground)).elev_ground / 1000 AS height"))
    )


def _build_neighbour_features(
    totals: DataFrame, sites: DataFrame, neighbours_per_fold: int, radius_km: float
) -> DataFrame:
    """Build the features of every station-month, with one row per ``held_out`` fold."""
    locations = sites.select("station", "lat", "lon", "fold")
    targets = locations.selectExpr("*", f"{_EXPLODE_FOLDS_SQL} AS donor_fold").filter(
        "donor_fold <> fold"
    )
    donors = locations.withColumnRenamed("fold", "donor_fold")
    neighbour_pairs = (
        nearest_sites(
            targets, donors, neighbours_per_fold, radius_km, by=["donor_fold"]
        )
        .join(sites.select("station", "height"), "station")
        .join(
            sites.selectExpr("station AS neighbour", "height AS donor_height"),
            "neighbour",
        )
        .selectExpr(
            "station",
            "neighbour",
            "donor_fold",
            "pow(distance_km + 5, -2) AS sharp",
            "pow(distance_km + 50, -1) AS gentle",
            "coalesce(height - donor_height, 0) AS rise",
        )
    )
    return (
        join_neighbour_months(neighbour_pairs, totals.drop("fold"))
        .selectExpr("*", f"{_EXPLODE_FOLDS_SQL} AS held_out")
        .filter("held_out <> donor_fold")
        .groupBy(*MONTH_KEY, "held_out")
        .agg(
            expr("sum(sharp * amount) / sum(sharp) AS near"),
            expr("sum(gentle * amount) / sum(gentle) AS broad"),
            expr("sum(gentle * amount * rise) / sum(gentle) AS lift"),
        )
        .join(disable_broadcast(totals), list(MONTH_KEY))
    )


def _fit_fold_coefficients(examples: DataFrame) -> list[list[float]]:
    """Fit each fold's coefficients from normal equations aggregated in Spark, down-weighting wet months."""
    products_sql = ", ".join(
        f"sum({row} * {column} / (broad + 50))"
        for row in FEATURES
        for column in (*FEATURES, "amount")
    )
    training = examples.filter("held_out <> fold")
    coefficients = [_PRIOR_COEFFICIENTS.tolist()] * NUM_FOLDS
    for fold, sums in (
        training.groupBy("held_out").agg(expr(f"array({products_sql})")).collect()
    ):
        equations = np.reshape(sums, (len(FEATURES), -1))
        gram = equations[:, :-1] + _PRIOR_STRENGTH * np.eye(len(FEATURES))
        coefficients[fold] = np.linalg.solve(
            gram, equations[:, -1] + _PRIOR_STRENGTH * _PRIOR_COEFFICIENTS
        ).tolist()
    return coefficients


def _network_means(totals: DataFrame) -> DataFrame:
    """Return the out-of-fold mean total per fold and period, falling back to the mean over all periods."""
    fold_window = Window.partitionBy("fold")
    overall_mean = try_divide(
        F.sum("rain").over(fold_window), F.sum("months").over(fold_window)
    )
    return (
        totals.groupBy("period", col("fold").alias("donor_fold"))
        .agg(F.sum("amount").alias("rain"), count("*").alias("months"))
        .selectExpr("*", f"{_EXPLODE_FOLDS_SQL} AS fold")
        .groupBy("fold", "period")
        .agg(
            *(
                expr(f"sum(if(fold = donor_fold, 0, {name})) AS {name}")
                for name in ("rain", "months")
            )
        )
        .select(
            "fold",
            "period",
            coalesce(try_divide("rain", "months"), overall_mean).alias("network"),
        )
    )


def estimate_ungauged_totals(
    daily: DataFrame,
    history: DataFrame,
    neighbours_per_fold: int = 3,
    radius_km: float = 200,
) -> DataFrame:
    """Return an out-of-fold ``estimate`` for every clean month of each station with a known location.

    Months with no neighbour readings fall back to the out-of-fold network mean.
    """
    sites = (
        station_sites(history)
        .join(_get_station_elevations(history), "station", "left")
        .selectExpr("*", _FOLD_SQL)
    )
    totals = materialize(
        get_clean_month_totals(daily).join(sites.select("station", "fold"), "station")
    )
    sites = materialize(
        sites.join(totals.select("station").distinct(), "station", "left_semi")
    )
    examples = materialize(
        _build_neighbour_features(totals, sites, neighbours_per_fold, radius_km)
    )
    prediction_sql = " + ".join(
        f"blend[{index}] * {name}" for index, name in enumerate(FEATURES)
    )
    local_estimates = (
        examples.filter("held_out = fold")
        .withColumn("blend", lit(_fit_fold_coefficients(examples))[col("fold")])
        .selectExpr(*MONTH_KEY, f"greatest({prediction_sql}, 0) AS local")
    )
    return (
        totals.join(disable_broadcast(local_estimates), list(MONTH_KEY), "left")
        .join(_network_means(totals), ["fold", "period"])
        .selectExpr(
            *MONTH_KEY, "fold", "amount", "coalesce(local, network, 0) AS estimate"
        )
    )
