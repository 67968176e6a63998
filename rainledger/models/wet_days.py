"""Predict the probability of next-day rain at a gauge.

Rainfall is autocorrelated and seasonal, so the features are the previous two days and the station's
wet-day rate in the previous month, in all earlier months, and in the same month of earlier years.
To avoid leakage, no feature uses data from the target day or later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, expr, lag, size

from rainledger.analysis.days import contiguous_run_window, get_contiguous_month_runs
from rainledger.functions.calendar import period_to_month
from rainledger.models import logistic
from rainledger.models.logistic import smoothed_log_odds_sql

FIRST_TEST_YEAR = 2011
FEATURES = (
    "wet_yesterday",
    "rain_yesterday",
    "wet_before",
    "last_month",
    "usual",
    "seasonal",
)

# Prior wet-day rate for a station with no history.
_PRIOR_WET_RATE = "0.25D"


def build_wet_day_examples(daily: DataFrame) -> DataFrame:
    """Build the features and ``wet`` label for each day of a clean month whose previous day is known."""
    preceding_window = Window.orderBy("period").rowsBetween(
        Window.unboundedPreceding, -1
    )
    station_window = preceding_window.partitionBy("station")
    season_window = preceding_window.partitionBy("station", period_to_month())
    wet_day_count = expr("size(array_remove(amounts, 0))")
    day_count = size("amounts")
    baseline_rate_sql = "(1 / (1 + exp(-usual)))"
    monthly_features = (
        get_contiguous_month_runs(daily)
        .withColumns(
            {
                "previous": coalesce(
                    lag("amounts").over(contiguous_run_window()), array()
                ),
                "wet_ever": F.sum(wet_day_count).over(station_window),
                "days_ever": F.sum(day_count).over(station_window),
                "wet_in_season": F.sum(wet_day_count).over(season_window),
                "days_in_season": F.sum(day_count).over(season_window),
            }
        )
        .selectExpr(
            "*",
            f"{smoothed_log_odds_sql('wet_ever', 'days_ever', _PRIOR_WET_RATE, 60)} AS usual",
        )
        .selectExpr("*", "size(array_remove(previous, 0)) AS wet_last_month")
        .selectExpr(
            "*",
            f"{smoothed_log_odds_sql('wet_in_season', 'days_in_season', baseline_rate_sql, 60)} AS seasonal",
            f"{smoothed_log_odds_sql('wet_last_month', 'size(previous)', baseline_rate_sql, 30)} AS last_month",
            "concat(previous, amounts) AS record",
            "size(previous) AS start",
        )
    )
    return (
        monthly_features.selectExpr("*", "posexplode(amounts) AS (day, amount)")
        .filter("start + day > 0")
        .selectExpr(
            "station",
            "period",
            "date_from_unix_date(day_one + day) AS read_date",
            "amount > 0 AS wet",
            "int(record[start + day - 1] > 0) AS wet_yesterday",
            "floor(log1p(record[start + day - 1])) AS rain_yesterday",
            "int(coalesce(get(record, start + day - 2), 0) > 0) AS wet_before",
            "last_month",
            "usual",
            "seasonal",
        )
    )


def train_wet_day_model(
    daily: DataFrame, path: str, before_year: int = FIRST_TEST_YEAR
) -> None:
    """Train on the days before ``before_year`` and save the model to ``path``."""
    examples = build_wet_day_examples(daily.filter(f"period < '{before_year:04d}'"))
    logistic.train(examples, FEATURES, "wet", path)


def predict_wet_days(
    daily: DataFrame, path: str, from_year: int = FIRST_TEST_YEAR
) -> DataFrame:
    """Return the saved model's ``probability`` and the observed label for each day from ``from_year`` on."""
    probability = logistic.probability(daily.sparkSession, FEATURES, path)
    return (
        build_wet_day_examples(daily)
        .filter(f"period >= '{from_year:04d}'")
        .select("station", "read_date", "wet", probability.alias("probability"))
    )
