"""Rain regimes: clusters of stations with similar seasonal rainfall profiles."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, avg, col, expr, lit

from rainledger.analysis.series import get_clean_month_totals
from rainledger.functions.calendar import period_to_month
from rainledger.scratch import materialize
from rainledger.session import run_concurrently


def seasonal_profiles(daily: DataFrame) -> DataFrame:
    """Return each station's twelve mean clean monthly totals, normalised to sum to 1."""
    return (
        get_clean_month_totals(daily)
        .groupBy("station", period_to_month().alias("month"))
        .agg(avg("amount").alias("mean"))
        .groupBy("station")
        .agg(expr("sort_array(collect_list(struct(month, mean))).mean AS means"))
        .selectExpr(
            "*", "aggregate(means, 0D, (sum, mean) -> sum + mean) AS year_total"
        )
        .filter("size(means) = 12 AND year_total > 0")
        .selectExpr("station", "transform(means, mean -> mean / year_total) AS profile")
    )


def _fit_best_kmeans(
    points: DataFrame, num_clusters: int, num_restarts: int
) -> KMeansModel:
    """Fit several seeds concurrently to avoid poor local optima; select by most clusters, then lowest cost."""

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=num_clusters, seed=seed, maxIter=200, tol=1e-6, predictionCol="group"
        ).fit(points)

    models = run_concurrently(points.sparkSession, fit, range(num_restarts))
    return min(
        models,
        key=lambda model: (-len(model.clusterCenters()), model.summary.trainingCost),
    )


def cluster_rain_regimes(
    daily: DataFrame, num_regimes: int = 4, num_restarts: int = 3
) -> DataFrame:
    """Return each station's ``profile`` and ``regime``, with regimes numbered in order of lowest station id."""
    profiles = materialize(seasonal_profiles(daily))
    distinct_profiles = [
        row.profile
        for row in profiles.select("profile").distinct().take(num_regimes + 1)
    ]
    if len(distinct_profiles) <= num_regimes:
        profile_array = lit(distinct_profiles).cast("array<array<double>>")
        clustered = profiles.withColumn(
            "group", array_position(profile_array, col("profile"))
        )
    else:
        points = profiles.withColumn("features", array_to_vector("profile"))
        clustered = _fit_best_kmeans(points, num_regimes, num_restarts).transform(
            points
        )
    min_stations = (
        clustered.groupBy("group").agg(F.min("station").alias("least")).collect()
    )
    cluster_order = [
        row.group for row in sorted(min_stations, key=lambda row: row.least)
    ]
    regime = array_position(lit(cluster_order).cast("array<bigint>"), col("group"))
    return clustered.select("station", "profile", regime.cast("int").alias("regime"))
