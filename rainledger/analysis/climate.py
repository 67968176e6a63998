"""Climate statistics from valid monthly totals (station, period, amount), and wettest-day rankings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, desc, expr, lit, rank, struct, when

from rainledger.functions import flags
from rainledger.functions.calendar import (
    period_to_month_number,
    period_to_month,
    period_to_year,
)
from rainledger.functions.special import normal_quantile
from rainledger.operators.dimensions import join_state_names
from rainledger.operators.repair import days_needing_flag
from rainledger.schemas import DAY_KEY

DROUGHT_TIMESCALES_MONTHS = (1, 3, 12)


def monthly_normals(totals: DataFrame) -> DataFrame:
    """Compute rainfall normals per station and calendar month. Each group has one input row per year."""
    return totals.groupBy("station", period_to_month().alias("month")).agg(
        expr("int(count(*)) AS years"),
        expr("avg(amount) AS mean_amount"),
        expr("median(amount) AS median_amount"),
        expr("stddev_samp(amount) AS sd_amount"),
        expr("min(amount) AS min_amount"),
        expr("max(amount) AS max_amount"),
    )


def add_monthly_normals(totals: DataFrame) -> DataFrame:
    """Add a ``normal`` column with the mean total for the row's station and calendar month."""
    return totals.withColumn(
        "normal", avg("amount").over(Window.partitionBy("station", period_to_month()))
    )


def state_monthly_rain(totals: DataFrame, states: DataFrame) -> DataFrame:
    """Compare each state's monthly rainfall with the normals of only the gauges that reported."""
    state_months = (
        add_monthly_normals(totals)
        .groupBy(expr("left(station, 2) AS state_code"), "period")
        .agg(
            expr("count(*) AS stations"),
            expr("avg(amount) AS mean_amount"),
            expr("avg(normal) AS normal_amount"),
            expr("try_divide(100 * avg(amount), avg(normal)) AS percent_of_normal"),
            expr("min(struct(-amount, station)).station AS wettest_station"),
        )
    )
    key_cols = state_months.columns[:2]
    metric_cols = state_months.columns[2:]
    return join_state_names(state_months, states).selectExpr(
        *key_cols, "state_name", *metric_cols
    )


def wettest_days_by_state(
    hourly: DataFrame, daily: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each state's highest daily totals, excluding error days after repair. Ties share a rank.

    Spark applies the rank limit within each task before the shuffle, so large states do not cause skew.
    """
    rank_window = Window.partitionBy("state_code").orderBy(desc("amount"))
    return (
        daily.filter(flags.is_wet_day())
        .join(days_needing_flag(hourly), list(DAY_KEY), "left_anti")
        .select(
            "state_code", rank().over(rank_window).alias("place"), *DAY_KEY, "amount"
        )
        .filter(f"place <= {top_n}")
    )


def station_trends(totals: DataFrame) -> DataFrame:
    """Compute the seasonal Kendall test and Sen's slope per station (Hirsch, Slack and Smith, 1982).

    Years are compared within each calendar month. Pairwise slopes stay in one array per station and
    are never exploded into rows. The record length bounds the array size: 1,260 values for 15 years.
    """
    slopes_sql = """sort_array(flatten(flatten(transform(months, series -> transform(
        series,
        (later, i) -> transform(
            slice(series, 1, i),
            earlier -> (later.amount - earlier.amount) / (later.year - earlier.year))))))) AS slopes"""
    tie_count = count("*").over(Window.partitionBy("station", "month", "amount"))
    return (
        totals.repartition("station")
        .select(
            "station",
            period_to_month().alias("month"),
            period_to_year().alias("year"),
            "amount",
        )
        .withColumn("ties", tie_count)
        .groupBy("station", "month")
        .agg(
            expr("sort_array(collect_list(struct(year, amount))) AS series"),
            expr("count(*) AS n"),
            # Tie correction: each of t equal totals contributes 1/t of t(t - 1)(2t + 5).
            expr("sum((ties - 1) * (2 * ties + 5)) AS tied"),
        )
        .filter("n > 1")
        .groupBy("station")
        .agg(
            expr("collect_list(series) AS months"),
            expr("sum(n * (n - 1) * (2 * n + 5) - tied) / 18 AS variance_s"),
        )
        .selectExpr("station", "variance_s", slopes_sql)
        .selectExpr(
            "station",
            "bigint(size(slopes)) AS pairs",
            "aggregate(slopes, 0L, (sum, slope) -> sum + bigint(sign(slope))) AS kendall_s",
            "(slopes[int((size(slopes) - 1) / 2)] + slopes[int(size(slopes) / 2)]) / 2 AS sen_slope",
            "variance_s",
        )
        .selectExpr(
            "*", "try_divide(kendall_s - sign(kendall_s), sqrt(variance_s)) AS z_score"
        )
    )


def drought_index(
    totals: DataFrame, timescales: Sequence[int] = DROUGHT_TIMESCALES_MONTHS
) -> DataFrame:
    """Compute a rank-based standardised precipitation index (SPI) from trailing monthly sums.

    A sum requires a total for every month in its window. It is ranked among the station's sums for the
    same timescale and calendar month, and groups with fewer than three sums are dropped.
    """
    station_window = Window.partitionBy("station").orderBy("number")

    def build_trailing_sum(timescale: int):
        window = station_window.rangeBetween(1 - timescale, 0)
        amount = when(
            count("*").over(window) == timescale, F.sum("amount").over(window)
        )
        return struct(lit(timescale).alias("span_months"), amount.alias("amount"))

    rank_window = Window.partitionBy("station", "span_months", "month").orderBy(
        "amount"
    )
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        totals.withColumn("number", period_to_month_number())
        .withColumn("sums", array(*map(build_trailing_sum, timescales)))
        .selectExpr("station", "period", "number % 12 AS month", "inline(sums)")
        .filter("amount IS NOT NULL")
        .withColumns(
            {
                "peers": count("*").over(unbounded_window).cast("int"),
                # Average rank: tied amounts occupy the positions from their rank to the cumulative count.
                "position": (rank().over(rank_window) + count("*").over(rank_window))
                / 2,
            }
        )
        .filter("peers >= 3")
        .selectExpr(
            "station",
            "period",
            "span_months",
            "amount",
            "peers",
            "position / (peers + 1) AS probability",
        )
        .selectExpr("*", f"{normal_quantile('probability')} AS score")
    )
