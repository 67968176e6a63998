"""Spatial consistency checks, correlation and imputation using neighbouring gauges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    date_add,
    explode,
    expr,
    floor,
    sequence,
    struct,
)

from rainledger.analysis.series import get_clean_month_daily_amounts
from rainledger.functions.calendar import (
    period_start_date,
    period_to_month_number,
    month_number_to_period,
)
from rainledger.functions.geo import inverse_square_weight
from rainledger.numbering import numbered
from rainledger.operators.skew import (
    broadcast_if_small,
    repartition_for_explode,
    disable_broadcast,
)
from rainledger.operators.spatial import gauge_sites, nearest_sites, site_pairs
from rainledger.schemas import MONTH_KEY
from rainledger.scratch import materialize

_GAUGES_PER_BLOCK = 32


def nearest_stations(
    history: DataFrame,
    daily: DataFrame,
    max_neighbours: int = 5,
    radius_km: float = 100,
) -> DataFrame:
    """Find each observed station's nearest neighbours within the radius, with their rank in ``place``."""
    sites = materialize(gauge_sites(history, daily))
    return nearest_sites(sites, sites, max_neighbours, radius_km)


def join_neighbour_months(neighbours: DataFrame, months: DataFrame) -> DataFrame:
    """Join each (station, neighbour) pair to the neighbour's monthly rows."""
    neighbour_months = disable_broadcast(
        months.withColumnRenamed("station", "neighbour")
    )
    return (
        repartition_for_explode(neighbours, "neighbour")
        .join(neighbour_months, "neighbour")
        .repartition(*MONTH_KEY)
    )


def neighbour_check(
    daily: DataFrame,
    neighbours: DataFrame,
    station_threshold: int = 100,
    neighbour_threshold: int = 25,
) -> DataFrame:
    """Find days when a gauge is very wet while all its neighbours are dry, or dry while all are wet.

    Only ``neighbours`` whose month is also clean are compared, and at least two are required.
    """
    months = materialize(get_clean_month_daily_amounts(daily))
    neighbour_amounts = (
        join_neighbour_months(neighbours, months)
        .groupBy(*MONTH_KEY)
        .agg(collect_list("amounts").alias("accounts"))
        .filter("size(accounts) >= 2")
    )
    return (
        months.join(disable_broadcast(neighbour_amounts), list(MONTH_KEY))
        .selectExpr("*", "posexplode(amounts) AS (day, amount)")
        # Prefilter using only the first neighbour, which drops nearly every day before the full check.
        .filter(
            f"amount >= {station_threshold} OR (amount = 0 AND accounts[0][day] >= {neighbour_threshold})"
        )
        .selectExpr("*", "transform(accounts, account -> account[day]) AS seen")
        .filter(
            f"if(amount = 0, array_min(seen) >= {neighbour_threshold}, array_max(seen) = 0)"
        )
        .select(
            "station",
            date_add(period_start_date(), "day").alias("read_date"),
            expr("if(amount = 0, 'isolated_dry', 'isolated_wet') AS problem"),
            "amount",
            expr("size(seen) AS witnesses"),
            expr("array_min(seen) AS witness_min"),
            expr("array_max(seen) AS witness_max"),
        )
    )


def neighbour_correlation(
    daily: DataFrame, history: DataFrame, radius_km: float = 50
) -> DataFrame:
    """Compute the Pearson correlation of daily rainfall for gauge pairs within the radius.

    Only months that are clean for both gauges are used. Nearby gauges are grouped into blocks, so a
    month's amounts are shuffled once per block in range rather than once per pair. The sums use integer
    arithmetic, so a gauge with constant daily amounts has a variance of exactly 0.
    """
    sites = materialize(gauge_sites(history, daily))
    block_positions = broadcast_if_small(materialize(_assign_block_positions(sites)))
    pairs = site_pairs(sites, radius_km)
    for side in "ab":
        pairs = pairs.join(
            block_positions.toDF(f"station_{side}", f"block_{side}", f"seat_{side}"),
            f"station_{side}",
        )
    pairs = materialize(pairs)
    pair_stats = _compute_pair_correlations(
        pairs, get_clean_month_daily_amounts(daily).join(block_positions, "station")
    )
    return pairs.join(pair_stats, ["block_a", "block_b", "seat_a", "seat_b"]).select(
        "station_a", "station_b", "distance_km", "shared_days", "correlation"
    )


def _assign_block_positions(sites: DataFrame) -> DataFrame:
    """Assign each station a ``block`` and an index within it (``seat``).

    Blocks are filled from west to east along one-degree latitude bands.
    """
    indexed_sites = numbered(
        sites.withColumn("band", floor("lat")), ["band", "lon", "station"], "number"
    )
    return indexed_sites.selectExpr(
        "station",
        f"number DIV {_GAUGES_PER_BLOCK} AS block",
        f"tinyint(number % {_GAUGES_PER_BLOCK}) AS seat",
    )


def _compute_pair_correlations(pairs: DataFrame, months: DataFrame) -> DataFrame:
    """Compute ``shared_days`` and ``correlation`` for each pair of block positions with a month in common."""

    def dot_product_sql(left: str, right: str) -> str:
        terms = (
            f"coalesce(bigint(get({left}, {day})) * get({right}, {day}), 0)"
            for day in range(31)
        )
        return " + ".join(terms)

    def scaled_covariance_sql(product: str, left: str, right: str) -> str:
        n, xy, x, y = (
            f"CAST(sum({term}) AS decimal(19))"
            for term in ("size(a.amounts)", product, left, right)
        )
        return f"double({n} * {xy} - {x} * {y})"

    total_sql = "aggregate(amounts, 0L, (sum, amount) -> sum + amount)"
    stats_sql = f"struct(amounts, {total_sql} AS total, {dot_product_sql('amounts', 'amounts')} AS squares)"
    blocks = materialize(
        months.groupBy("block", "period").agg(
            expr(f"map_from_entries(collect_list((seat, {stats_sql}))) AS gauges")
        )
    )
    blocks_a, blocks_b = (
        disable_broadcast(blocks.toDF(f"block_{side}", "period", f"gauges_{side}"))
        for side in "ab"
    )
    block_cols = ["block_a", "block_b"]
    position_cols = ["seat_a", "seat_b"]
    block_pairs = pairs.groupBy(*block_cols).agg(
        collect_list(struct(*position_cols)).alias("pairs")
    )
    covariance_sql = scaled_covariance_sql(
        dot_product_sql("a.amounts", "b.amounts"), "a.total", "b.total"
    )
    variance_product_sql = " * ".join(
        scaled_covariance_sql(f"{side}.squares", f"{side}.total", f"{side}.total")
        for side in "ab"
    )
    return (
        repartition_for_explode(
            block_pairs.selectExpr(
                *block_cols, "pairs.seat_a AS seats_a", "pairs.seat_b AS seats_b"
            ),
            "block_a",
        )
        .join(blocks_a, "block_a")
        .join(blocks_b, ["block_b", "period"])
        .selectExpr("*", "posexplode(seats_a) AS (nth, seat_a)")
        .selectExpr("*", "seats_b[nth] AS seat_b")
        .selectExpr(
            *block_cols,
            *position_cols,
            *(f"try_element_at(gauges_{side}, seat_{side}) AS {side}" for side in "ab"),
        )
        .filter("a IS NOT NULL AND b IS NOT NULL")
        .groupBy(*block_cols, *position_cols)
        .agg(
            expr("int(sum(size(a.amounts))) AS shared_days"),
            expr(
                f"try_divide({covariance_sql}, sqrt({variance_product_sql})) AS correlation"
            ),
        )
    )


def fill_incomplete_months(
    daily: DataFrame, totals: DataFrame, neighbours: DataFrame
) -> DataFrame:
    """Return every month in each station's period of record, labelled 'observed', 'estimated' or 'unknown'.

    Missing totals are imputed from the neighbours' observed totals, weighted by inverse square distance.
    """
    join_keys = list(MONTH_KEY)
    totals = materialize(totals)
    month_spine = (
        daily.groupBy("station")
        .agg(
            expr("string(min(read_date)) AS first"),
            expr("string(max(read_date)) AS last"),
        )
        .withColumn(
            "number",
            explode(
                sequence(
                    period_to_month_number("first"), period_to_month_number("last")
                )
            ),
        )
        .select("station", month_number_to_period("number").alias("period"))
    )
    estimates = (
        join_neighbour_months(
            neighbours.withColumn("weight", inverse_square_weight()), totals
        )
        .groupBy(*join_keys)
        .agg(
            expr("sum(weight * amount) / sum(weight) AS estimate"),
            expr("count(*) AS donors"),
        )
    )
    origin_sql = """
        CASE
            WHEN amount IS NOT NULL THEN 'observed'
            WHEN donors IS NOT NULL THEN 'estimated'
            ELSE 'unknown'
        END AS origin
    """
    return (
        month_spine.join(disable_broadcast(totals), join_keys, "left")
        .join(disable_broadcast(estimates), join_keys, "left")
        .selectExpr(
            *join_keys,
            origin_sql,
            "coalesce(double(amount), estimate) AS amount",
            "int(if(amount IS NULL, coalesce(donors, 0), 0)) AS donors",
        )
    )
