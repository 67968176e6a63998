"""Filters derived from a batch for partition pruning and file skipping on stored tables."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from rainledger.schemas import Table


def collect_distinct_values(df: DataFrame, column: str) -> list[str]:
    """Collect a column's distinct non-null days, months or years as strings. Low cardinality makes this safe."""
    return [
        row[0]
        for row in df.select(column)
        .dropna()
        .distinct()
        .selectExpr(f"string({column})")
        .collect()
    ]


def build_in_filter(column: str, values: Iterable[str]) -> Column:
    in_list = ", ".join(map(repr, sorted(set(values))))
    return expr(f"{column} IN ({in_list})") if in_list else lit(False)


class DateFilters(NamedTuple):
    """Builds filters from a batch's days or months for tables partitioned by day, month or year."""

    values: list[str]

    @classmethod
    def of(cls, df: DataFrame, column: str = "period") -> DateFilters:
        return cls(collect_distinct_values(df, column))

    def days(self, column: str = "read_date") -> Column:
        return build_in_filter(column, self.values)

    def months(self) -> Column:
        return build_in_filter("period", (value[:7] for value in self.values))

    def years(self) -> Column:
        return col("year").isin(sorted({int(value[:4]) for value in self.values}))


def build_period_filter(df: DataFrame) -> Column:
    """Build a partition filter for the months in ``df``."""
    return DateFilters.of(df).months()


def build_day_filter(df: DataFrame) -> Column:
    """Build a partition filter for the months in ``df``, plus a ``read_date`` range for file skipping."""
    date_filters = DateFilters.of(df, "read_date")
    min_date, max_date = (
        lit(agg_fn(date_filters.values, default=None)).cast("date")
        for agg_fn in (min, max)
    )
    return date_filters.months() & col("read_date").between(min_date, max_date)


def build_key_range_filter(df: DataFrame, table: Table) -> Column:
    """Build a filter that retains at least every stored row whose key appears in ``df``.

    It combines the partitions derived from the batch's keys with the min/max range of the leading
    key column, which is the sort order of the files within a partition.
    """
    if not table.key:
        return lit(True)
    leading_column = table.key[0]
    partition_expr = table.partition_of_key
    min_key, max_key, partitions = df.selectExpr(
        f"string(min({leading_column}))",
        f"string(max({leading_column}))",
        f"collect_set(string({partition_expr or 'NULL'}))",
    ).first()
    in_range = col(leading_column).between(
        *(lit(bound).cast(table.types[leading_column]) for bound in (min_key, max_key))
    )
    return (
        in_range & build_in_filter(table.partition, partitions)
        if partition_expr
        else in_range
    )
