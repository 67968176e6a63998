"""Serialize hourly and daily rows to fixed-width day records, in the layout that the loader reads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from rainledger.functions.flags import UNKNOWN_AMOUNT
from rainledger.operators.records import TOTAL_HOUR
from rainledger.schemas import DAY_KEY

# The archive uses yearly files before this date and monthly files from then on.
MONTHLY_FILES_START_DATE = "2011-12-01"

_GROUP_SQL = f"""concat(
    format_string('%04d% 06d', read_hour, coalesce(amount, {UNKNOWN_AMOUNT})),
    coalesce(nullif(flag1, ''), ' '), coalesce(nullif(flag2, ''), ' '))"""

_LINE_SQL = """format_string('HPD%s00HPCP%s%04d%02d%04d%03d%s', station, units,
    year(read_date), month(read_date), day(read_date), size(groups), array_join(groups, ''))"""

_FILE_NAME_SQL = f"""if(read_date < DATE '{MONTHLY_FILES_START_DATE}',
    format_string('%04d.txt', year(read_date)),
    format_string('3240%s%04d.dat', lower(monthname(read_date)), year(read_date)))"""

# Every field in a group is padded to its width, so checking the total length detects any overflow.
_REJECT_REASON_SQL = """
    CASE
        WHEN units IS NULL THEN 'no_daily_row'
        WHEN length(station) <> 6 THEN 'station'
        WHEN length(units) <> 2 THEN 'units'
        WHEN year(read_date) NOT BETWEEN 0 AND 9999 THEN 'date'
        WHEN exists(groups, text -> length(text) <> 12) THEN 'amount_or_flag'
    END
"""


def format_day_records(
    hourly: DataFrame, daily: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Return each station-day's ``file_name`` and ``line``, with a reject ``reason`` if it does not fit the layout.

    A null amount is written as unknown, and a null or empty flag as a space. The total comes from the
    daily row. Groups are repartitioned into ``num_partitions`` before ``collect_list``, because that
    aggregation sorts a task's entire input, and a scan task can receive millions of hourly rows.
    """
    value_cols = "read_hour", "amount", "flag1", "flag2"
    totals = daily.withColumn("read_hour", lit(TOTAL_HOUR)).select(
        *DAY_KEY, *value_cols, "units"
    )
    facts = totals.union(hourly.selectExpr(*DAY_KEY, *value_cols, "NULL"))
    formatted_groups = facts.selectExpr(*DAY_KEY, "units", f"{_GROUP_SQL} AS text")
    repartitioned = (
        formatted_groups.repartition(num_partitions, *DAY_KEY)
        if num_partitions
        else formatted_groups.repartition(*DAY_KEY)
    )
    return (
        repartitioned.groupBy(*DAY_KEY)
        .agg(
            expr("sort_array(collect_list(text)) AS groups"),
            F.max("units").alias("units"),
        )
        .selectExpr(
            *DAY_KEY,
            f"{_FILE_NAME_SQL} AS file_name",
            f"{_LINE_SQL} AS line",
            f"{_REJECT_REASON_SQL} AS reason",
        )
    )
