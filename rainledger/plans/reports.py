"""Reports built from a warehouse's stored tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from rainledger import schemas
from rainledger.functions.calendar import date_to_period, period_to_year
from rainledger.functions.flags import is_error_day
from rainledger.schemas import MONTH_KEY, YEAR_KEY, Table
from rainledger.sources.tables import create_literal_df
from rainledger.sources.warehouse import Warehouse

_CHECKSUM_COLUMNS = ("amount", "missing_hours", "count1")


def compute_table_checks(
    warehouse: Warehouse, tables: Sequence[Table] = schemas.WAREHOUSE_TABLES
) -> DataFrame:
    """Return each stored table's row count and the sum of its checksum column, if it has one."""
    dfs, default_rows = [], []
    for table in tables:
        checksum_column = next(
            (name for name in _CHECKSUM_COLUMNS if name in table.columns), None
        )
        default_rows.append((table.name, 0, 0 if checksum_column else None))
        select_exprs = f"'{table.name}'", "1L", f"bigint({checksum_column or 'NULL'})"
        dfs.append(warehouse.read(table).selectExpr(*select_exprs))
    schema = "table_name string, row_count bigint, check_sum bigint"
    return (
        reduce(
            DataFrame.union,
            dfs,
            create_literal_df(warehouse.spark, default_rows, schema),
        )
        .groupBy("table_name")
        .agg(
            F.sum("row_count").alias("row_count"), F.sum("check_sum").alias("check_sum")
        )
    )


def year_report(warehouse: Warehouse) -> DataFrame:
    """Report each year's archive and file line counts alongside its stored rows, repairs and totals."""
    read = warehouse.read
    station_years = (
        read(schemas.DAILY).select("station", period_to_year().alias("year")).distinct()
    )
    monthly_dfs = [
        read(schemas.COVERAGE).select("period", "missing_hours"),
        read(schemas.MONTHLY_TOTALS_FROM_DAILY).selectExpr(
            "period", "amount AS amount_d"
        ),
        read(schemas.MONTHLY_TOTALS_FROM_HOURLY).selectExpr(
            "period", "amount AS amount_h"
        ),
    ]
    dfs = [
        read(schemas.SOURCE_COUNTS),
        read(schemas.RECONCILIATION).selectExpr(
            "year", "loaded_days AS day_rows", "loaded_hours AS hour_rows"
        ),
        read(schemas.ORIGINAL_FLAGS).selectExpr(
            "year(read_date) AS year", "1 AS repaired_days"
        ),
        station_years.join(read(schemas.STATION), "station", "left_semi").selectExpr(
            "year", "1 AS known_stations"
        ),
        *(df.withColumn("year", period_to_year()) for df in monthly_dfs),
    ]
    sum_columns = [
        name for name, dtype in schemas.YEAR_REPORT.types.items() if dtype == "bigint"
    ]
    return (
        _combine_by_key(dfs, ["year"], sum_columns, {})
        .withColumn(
            "balanced",
            expr("day_rows = archive_days + file_days AND hour_rows = source_hours"),
        )
        .select(*schemas.YEAR_REPORT.columns)
    )


def month_report(warehouse: Warehouse) -> DataFrame:
    """Report each station-month's daily row, error and repair counts, coverage, and monthly and yearly totals.

    Counts default to 0. Coverage and amounts are null where their table has no row;
    ``complete_d`` and ``complete_h`` distinguish a missing row from a row with a null amount.
    """
    read = warehouse.read
    day_tables = {
        "repaired_days": schemas.ORIGINAL_FLAGS,
        "mismatches": schemas.MISMATCH_DAYS,
    }
    dfs = [
        read(schemas.HOURLY).select(*MONTH_KEY).distinct(),
        read(schemas.DAILY).select(
            *MONTH_KEY,
            expr("1 AS day_rows"),
            is_error_day().cast("int").alias("error_days"),
        ),
        read(schemas.APPENDED_MONTHS),
        read(schemas.COVERAGE),
        read(schemas.MONTHLY_TOTALS_FROM_DAILY).selectExpr(
            *MONTH_KEY, "true AS complete_d", "amount AS amount_d"
        ),
        read(schemas.MONTHLY_TOTALS_FROM_HOURLY).selectExpr(
            *MONTH_KEY, "true AS complete_h", "amount AS amount_h"
        ),
        *(
            read(table).withColumns(
                {"period": date_to_period("read_date"), name: lit(1)}
            )
            for name, table in day_tables.items()
        ),
    ]
    agg_exprs = {
        name: f"max({name})" for name in ("missing_hours", "amount_d", "amount_h")
    }
    agg_exprs |= {name: f"count({name}) > 0" for name in ("complete_d", "complete_h")}
    # Aggregate the flag as a number so Spark can use a hash aggregate instead of a sort aggregate.
    agg_exprs |= {"cov_flag": "char(max(ascii(cov_flag)))"}
    months = _combine_by_key(
        dfs, MONTH_KEY, ["day_rows", "days_added", "error_days", *day_tables], agg_exprs
    )
    return (
        months.withColumn("year", period_to_year())
        .join(
            read(schemas.YEARLY_TOTALS_FROM_DAILY).selectExpr(
                *YEAR_KEY, "amount AS year_amount_d"
            ),
            list(YEAR_KEY),
            "left",
        )
        .join(
            read(schemas.YEARLY_TOTALS_FROM_HOURLY).selectExpr(
                *YEAR_KEY, "amount AS year_amount_h"
            ),
            list(YEAR_KEY),
            "left",
        )
        .drop("year")
    )


def _combine_by_key(
    dfs: Sequence[DataFrame],
    key: Sequence[str],
    sum_columns: Sequence[str],
    agg_exprs: Mapping[str, str],
) -> DataFrame:
    """Combine DataFrames on a key with a union and one aggregation, avoiding a shuffle per outer join."""
    measures = {name: f"coalesce(sum({name}), 0)" for name in sum_columns} | dict(
        agg_exprs
    )
    unioned = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    return unioned.groupBy(*key).agg(
        *(expr(measure).alias(name) for name, measure in measures.items())
    )
