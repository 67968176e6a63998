"""Decomposition of monthly rainfall into multiplicative station and month effects."""

from __future__ import annotations

from functools import partial

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, expr

from rainledger.analysis.series import get_clean_month_totals
from rainledger.kernels.margins import (
    MAX_ITERATIONS,
    fit_stations,
    state_steps,
    station_equations,
)
from rainledger.scratch import materialize


def station_and_month_effects(daily: DataFrame) -> DataFrame:
    """Fit each wet clean month's total as a station factor times a state-period factor.

    The fit preserves the marginal totals per station and per state and period. Stations are materialized
    once, one row each. In each Newton step, every task pre-aggregates the equations of its stations, and
    only those partial sums are shuffled. One log factor per state and period is carried between iterations.
    """
    stations = materialize(
        get_clean_month_totals(daily)
        .where("amount > 0")
        .groupBy("station")
        .agg(expr("sort_array(collect_list(struct(period, amount))) AS months"))
        .selectExpr(
            "station",
            "left(station, 2) AS state_code",
            "months.period",
            "months.amount",
        )
        .orderBy("station")
    )
    by_state = stations.selectExpr("state_code", "explode(period) AS period").groupBy(
        "state_code"
    )
    log_factors = {
        state: pd.Series(0.0, periods)
        for state, periods in by_state.agg(collect_set("period")).collect()
    }
    for _ in range(MAX_ITERATIONS):
        newton_steps = (
            stations.mapInPandas(
                partial(station_equations, logs=log_factors),
                "state_code string, equations binary",
            )
            .repartition("state_code")
            .mapInPandas(
                partial(state_steps, logs=log_factors),
                "state_code string, step array<double>",
            )
            .collect()
        )
        if not newton_steps:
            output_schema = f"{stations.schema.toDDL()}, expected_amount array<double>"
            fitted = stations.mapInPandas(
                partial(fit_stations, logs=log_factors), output_schema
            )
            months = fitted.selectExpr(
                "station",
                "state_code",
                "inline(arrays_zip(period, amount, expected_amount))",
            )
            return months.selectExpr(
                "station",
                "period",
                "state_code",
                "amount",
                "expected_amount",
                "amount / expected_amount AS ratio",
            )
        log_factors = log_factors | {
            state: log_factors[state] + step for state, step in newton_steps
        }
    raise ArithmeticError("The station and month factors did not converge.")
