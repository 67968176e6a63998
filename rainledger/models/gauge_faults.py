"""Prediction of a gauge's fault risk for the next month, using only its earlier months."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import bool_or, count, count_if, expr

from rainledger.functions import flags
from rainledger.functions.calendar import period_to_month_number
from rainledger.models import logistic
from rainledger.models.logistic import smoothed_log_odds_sql
from rainledger.schemas import MONTH_KEY

FIRST_TEST_YEAR = 2011
FEATURES = ("lifetime", "last_year", "faulty_last_month", "fault_ran_on")

# The share of faulty months assumed for a new gauge.
_PRIOR_FAULT_RATE = "0.15D"


def build_fault_examples(hourly: DataFrame) -> DataFrame:
    """Build one example per station-month, with the features and the ``faulty`` label (any hour flagged)."""
    is_last_hour = expr("read_hour = 2400 AND read_date = last_day(read_date)")
    months = hourly.groupBy(*MONTH_KEY).agg(
        bool_or(flags.is_flagged_hour()).alias("faulty"),
        bool_or(is_last_hour & flags.flag_in("flag1", flags.SPAN_FLAGS)).alias(
            "to_the_end"
        ),
    )
    window = Window.partitionBy("station").orderBy("number")
    lifetime_window = window.rangeBetween(Window.unboundedPreceding, -1)
    last_year_window = window.rangeBetween(-12, -1)
    last_month_window = window.rangeBetween(-1, -1)
    return (
        months.withColumn("number", period_to_month_number())
        .withColumns(
            {
                "faults": count_if("faulty").over(lifetime_window),
                "months": count("*").over(lifetime_window),
                "recent_faults": count_if("faulty").over(last_year_window),
                "recent_months": count("*").over(last_year_window),
                "faulty_last_month": count_if("faulty").over(last_month_window),
                "fault_ran_on": count_if("to_the_end").over(last_month_window),
            }
        )
        .selectExpr(
            *MONTH_KEY,
            "faulty",
            f"{smoothed_log_odds_sql('faults', 'months', _PRIOR_FAULT_RATE, 3)} AS lifetime",
            f"{smoothed_log_odds_sql('recent_faults', 'recent_months', _PRIOR_FAULT_RATE, 3)} AS last_year",
            "faulty_last_month",
            "fault_ran_on",
        )
    )


def train_fault_model(
    hourly: DataFrame, path: str, before_year: int = FIRST_TEST_YEAR
) -> None:
    """Train on the months before ``before_year`` and save the model to ``path``."""
    examples = build_fault_examples(hourly.filter(f"period < '{before_year:04d}'"))
    logistic.train(examples, FEATURES, "faulty", path)


def predict_gauge_faults(
    hourly: DataFrame, path: str, from_year: int = FIRST_TEST_YEAR
) -> DataFrame:
    """Return the saved model's predicted ``risk`` and the actual label for each month from ``from_year`` on."""
    risk = logistic.probability(hourly.sparkSession, FEATURES, path)
    return (
        build_fault_examples(hourly)
        .filter(f"period >= '{from_year:04d}'")
        .select(*MONTH_KEY, "faulty", risk.alias("risk"))
    )
