"""Gamma distribution fitting for wet-day amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rainledger.functions.calendar import date_to_season
from rainledger.functions.flags import is_wet_day
from rainledger.functions.special import log_minus_digamma

# The initial estimate is within 1.5%, and each iteration reduces the error by a factor of at least six.
_STEPS = 20


def fit_wet_day_amounts(daily: DataFrame, min_wet_days: int = 30) -> DataFrame:
    """Fit a gamma distribution to each station and season by maximum likelihood.

    The shape estimate depends only on the ``gap`` between the log of the mean and the mean of the logs,
    so one aggregation is enough. The shape k solves ln k - digamma k = gap, whose left side is
    close to a multiple of 1/k. The fixed-point iteration starts from Minka's (2002) approximation.
    """
    shape_sql = f"""aggregate(
        sequence(1, {_STEPS}),
        (3 - gap + sqrt(pow(gap - 3, 2) + 24 * gap)) / (12 * gap),
        (k, step) -> k * {log_minus_digamma("k")} / gap) AS gamma_shape"""
    return (
        daily.filter(is_wet_day())
        .groupBy("station", date_to_season().alias("season"))
        .agg(
            expr("count(*) AS wet_days"),
            expr("min(amount) < max(amount) AS varies"),
            expr("avg(amount) AS mean"),
            expr("ln(avg(amount)) - avg(ln(amount)) AS gap"),
        )
        .filter(f"wet_days >= {min_wet_days} AND varies")
        .selectExpr("*", shape_sql)
        .selectExpr(
            "station",
            "season",
            "wet_days",
            "gamma_shape",
            "mean / gamma_shape AS gamma_scale",
        )
    )
