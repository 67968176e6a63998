"""Daily time-series statistics over clean months. Days in other months are treated as unknown.

Window functions run over one row per month, twelve per year, so the record length bounds each station's
partition size. Daily values are processed as arrays in the monthly row and only exploded at the end.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    lag,
    lead,
    row_number,
    size,
    struct,
    unix_date,
)

from rainledger.analysis.series import get_clean_month_daily_amounts
from rainledger.functions.calendar import (
    period_start_date,
    period_to_month_number,
    period_to_year,
)
from rainledger.operators.skew import repartition_for_explode

TRAILING_DAYS = (7, 30, 90)
WETNESS_DECAY = 0.9
HEAVY_DAY_THRESHOLD = 100

# After this many days the decay factor underflows to 0 in double precision, so limiting the lookback is lossless.
_DAYS_TO_UNDERFLOW = math.ceil((math.log(math.ulp(0.0)) - 1) / math.log(WETNESS_DECAY))


def contiguous_run_window() -> WindowSpec:
    return Window.partitionBy("station", "stretch").orderBy("day_one")


def get_contiguous_month_runs(daily: DataFrame) -> DataFrame:
    """Return clean months with their starting epoch day (``day_one``) and contiguous run id (``stretch``)."""
    months = repartition_for_explode(get_clean_month_daily_amounts(daily), "station")
    row_num = row_number().over(Window.partitionBy("station").orderBy("period"))
    return months.withColumns(
        {
            "day_one": unix_date(period_start_date()),
            "stretch": period_to_month_number() - row_num,
        }
    )


def dry_and_wet_spells(daily: DataFrame) -> DataFrame:
    """Find maximal runs of dry or wet days. A spell adjacent to an unknown day is ``censored``."""
    boundaries_sql = """concat(
        filter(sequence(0, size(amounts) - 1), i -> i = 0 OR (amounts[i] > 0) <> (amounts[i - 1] > 0)),
        array(size(amounts))) AS turns"""
    segments_sql = """inline(transform(
        sequence(1, size(turns) - 1),
        j -> named_struct(
            'first', day_one + turns[j - 1],
            'last', day_one + turns[j] - 1,
            'amount', aggregate(
                slice(amounts, turns[j - 1] + 1, turns[j] - turns[j - 1]), 0L, (sum, a) -> sum + a))))"""
    run_window = Window.partitionBy("station", "stretch").orderBy("first")
    cumulative_window = run_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        get_contiguous_month_runs(daily)
        .selectExpr("*", boundaries_sql)
        .selectExpr("station", "stretch", segments_sql)
        .withColumns(
            {
                "before": lag("amount").over(run_window),
                "after": lead("amount").over(run_window),
            }
        )
        .withColumn(
            "spell",
            count_if(expr("(before > 0) <> (amount > 0)")).over(cumulative_window),
        )
        .groupBy("station", "stretch", "spell")
        .agg(
            expr("date_from_unix_date(min(first)) AS start_date"),
            expr("date_from_unix_date(max(last)) AS end_date"),
            expr("if(sum(amount) > 0, 'wet', 'dry') AS kind"),
            expr("max(last) - min(first) + 1 AS days"),
            expr("sum(amount) AS total_amount"),
            expr("bool_or(before IS NULL OR after IS NULL) AS censored"),
        )
        .drop("stretch", "spell")
    )


def _running_values_sql(initial_sql: str, step_template: str) -> str:
    """Build SQL for an array of ``initial_sql`` followed by the running value after each day.

    ``step_template`` refers to the previous value as ``{value}`` and the day's rainfall as ``amount``.
    """
    next_value_sql = step_template.format(value="element_at(values, -1)")
    return f"aggregate(amounts, array({initial_sql}), (values, amount) -> array_append(values, {next_value_sql}))"


def rolling_rain_totals(daily: DataFrame) -> DataFrame:
    """Compute trailing totals and an exponentially decaying ``wetness`` index.

    The index is linear, so the carry-over into a month is the sum of each earlier month's own final
    value, decayed by its age. Trailing totals are differences of the contiguous run's cumulative sum,
    and are null if their window includes an unknown day.
    """
    decay_sql = f"{WETNESS_DECAY}D"
    carryover_sql = f"""aggregate(
        earlier, 0D, (sum, month) -> sum + month.wetness * pow({decay_sql}, day_one - month.ended))"""
    months = (
        get_contiguous_month_runs(daily)
        .selectExpr(
            "*",
            "aggregate(amounts, 0L, (sum, amount) -> sum + amount) AS total",
            f"aggregate(amounts, 0D, (index, amount) -> amount + {decay_sql} * index) AS wetness",
            "day_one + size(amounts) AS ended",
        )
        .withColumns(
            {
                "total_before": F.sum("total").over(contiguous_run_window())
                - col("total"),
                "earlier": collect_list(struct("wetness", "ended")).over(
                    contiguous_run_window().rangeBetween(-_DAYS_TO_UNDERFLOW - 31, -1)
                ),
            }
        )
        .withColumns(
            {
                "running": expr(
                    _running_values_sql("total_before", "{value} + amount")
                ),
                "wetness": expr(
                    _running_values_sql(
                        carryover_sql, f"amount + {decay_sql} * {{value}}"
                    )
                ),
            }
        )
    )
    # Concatenate the start-of-day running totals of the preceding months with those of the current month.
    day_start_totals = expr("slice(running, 1, size(amounts))")
    lagged_totals = [
        coalesce(lag(day_start_totals, offset).over(contiguous_run_window()), array())
        for offset in range(math.ceil(max(TRAILING_DAYS) / 28), 0, -1)
    ]
    day_index_sql = "size(history) - days + day"
    return (
        months.withColumns(
            {"history": concat(*lagged_totals, "running"), "days": size("amounts")}
        )
        .selectExpr("*", "posexplode(amounts) AS (day, amount)")
        .selectExpr(
            "station",
            "date_from_unix_date(day_one + day) AS read_date",
            "amount",
            *(
                f"history[{day_index_sql}] - get(history, {day_index_sql} - {n}) AS sum_{n}"
                for n in TRAILING_DAYS
            ),
            "wetness[day + 1] AS wetness",
        )
    )


def yearly_rain_indices(daily: DataFrame) -> DataFrame:
    """Compute indices of rainfall frequency and extremes for each station-year with twelve clean months."""
    five_day_sum_sql = " + ".join(f"days[i + {offset}]" for offset in range(5))
    # Filter null join keys up front so that both sides of the join reuse one scan and shuffle.
    station_years = (
        get_clean_month_daily_amounts(daily.filter("station IS NOT NULL"))
        .groupBy("station", period_to_year().alias("year"))
        .agg(expr("sort_array(collect_list(struct(period, amounts))) AS months"))
        .filter("size(months) = 12")
        .selectExpr("station", "year", "flatten(months.amounts) AS days")
        .selectExpr("*", "array_remove(days, 0) AS wet")
    )
    # Compute the percentile from a histogram, whose size is bounded by the range of amounts.
    station_window = Window.partitionBy("station")
    thresholds = (
        station_years.selectExpr("station", "explode(wet) AS amount")
        .groupBy("station", "amount")
        .count()
        .withColumns(
            {
                "up_to": F.sum("count").over(station_window.orderBy("amount")),
                "wet_days": F.sum("count").over(station_window),
            }
        )
        .filter("up_to * 100 >= wet_days * 95")
        .groupBy("station")
        .agg(F.min("amount").alias("p95_amount"))
    )
    return station_years.join(thresholds, "station", "left").selectExpr(
        "station",
        "year",
        "aggregate(wet, 0L, (sum, a) -> sum + a) AS total_amount",
        "size(wet) AS wet_days",
        f"size(filter(wet, a -> a >= {HEAVY_DAY_THRESHOLD})) AS heavy_days",
        "array_max(days) AS max_1day",
        f"bigint(array_max(transform(sequence(0, size(days) - 5), i -> {five_day_sum_sql}))) AS max_5day",
        "p95_amount",
        "aggregate(wet, 0L, (sum, a) -> sum + if(a > p95_amount, a, 0)) AS very_wet_amount",
    )
