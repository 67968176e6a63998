"""Data quality checks for a load: count reconciliation, key constraints and fact table consistency."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, year

from rainledger.functions.flags import UNKNOWN_AMOUNT
from rainledger.functions.text import is_blank
from rainledger.operators.records import in_record_file
from rainledger.operators.sifting import prefilter_by_keys
from rainledger.operators.skew import disable_broadcast
from rainledger.schemas import DAY_KEY, Table

# The years that the archive spans.
FIRST_YEAR, LAST_YEAR = 1999, 2013

# Yearly files are named like 2004.txt, and monthly ones like 3240feb2012.dat.
_DATED_FILE_PATTERN = r"(?s)^([0-9]{4}\.txt|3240.*[0-9]{4}\.dat)\z"

_DECLARED_GROUP_COUNT_SQL = (
    "try_cast(regexp_extract(substring(line, 28, 3), '(?!000)[0-9]{3}', 0) AS int)"
)

FACT_TOTALS = {
    "day_rows": "count_if(NOT is_hour)",
    "hour_rows": "count_if(is_hour)",
    "day_amount": "coalesce(sum(amount) FILTER (WHERE NOT is_hour), 0)",
    "hour_amount": "coalesce(sum(amount) FILTER (WHERE is_hour), 0)",
}


class ConstraintViolationError(ValueError):
    """Raised before any write when rows violate a key, not-null or partition constraint."""


def file_record_counts(lines: DataFrame) -> DataFrame:
    """Count days and hours per file using only the count field, independently of the parser."""
    counts = lines.filter(in_record_file()).select(
        "file_name",
        is_blank("line").alias("blank"),
        expr(f"{_DECLARED_GROUP_COUNT_SQL} AS n"),
    )
    return counts.groupBy("file_name").agg(
        expr("count_if(NOT blank) AS day_count"),
        expr("coalesce(sum(n - 1), 0) AS hour_count"),
        expr("count_if(blank) AS blank_lines"),
        expr("count_if(NOT blank AND n IS NULL) AS unreadable_counts"),
    )


def yearly_source_counts(
    lines: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> DataFrame:
    """Sum record counts by the year in the file name. Every year from ``first_year`` to ``last_year`` has a row."""
    file_counts = (
        file_record_counts(lines)
        .filter(col("file_name").rlike(_DATED_FILE_PATTERN) & expr("day_count > 0"))
        .selectExpr(
            "int(substring(file_name, -8, 4)) AS year", "day_count", "hour_count"
        )
    )
    expected_years = lines.sparkSession.range(
        first_year, last_year + 1, numPartitions=1
    )
    return (
        file_counts.union(expected_years.selectExpr("int(id)", "0L", "0L"))
        .groupBy("year")
        .agg(
            F.sum("day_count").alias("source_days"),
            F.sum("hour_count").alias("source_hours"),
        )
    )


def counts_by_source(
    file_lines: DataFrame, archive_lines: DataFrame | None
) -> DataFrame:
    """Combine :func:`yearly_source_counts` with counts from unpacked archives, breaking days down by source."""
    counts = yearly_source_counts(file_lines).selectExpr(
        "year", "0L", "source_days", "source_hours"
    )
    if archive_lines is not None:
        counts = counts.union(
            archive_lines.selectExpr(
                "year", "1L", "0L", f"coalesce({_DECLARED_GROUP_COUNT_SQL} - 1, 0)"
            )
        )
    count_cols = "archive_days", "file_days", "source_hours"
    totals = (
        counts.toDF("year", *count_cols)
        .groupBy("year")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )
    return totals.withColumn("source_days", expr("archive_days + file_days"))


def _count_rows_per_year(hourly: DataFrame, daily: DataFrame) -> DataFrame:
    year_sql = "substring(period, 1, 4) AS year"
    return (
        hourly.selectExpr(year_sql, "true AS is_hour")
        .union(daily.selectExpr(year_sql, "false"))
        .groupBy("year")
        .agg(
            expr("count_if(is_hour) AS hour_rows"),
            expr("count_if(NOT is_hour) AS day_rows"),
        )
    )


def yearly_table_counts(hourly: DataFrame, daily: DataFrame) -> DataFrame:
    """Count the rows of both fact tables by record year, always including a 'total' row."""
    yearly_counts = _count_rows_per_year(hourly, daily)
    total = yearly_counts.selectExpr(
        "'total'", "coalesce(sum(hour_rows), 0)", "coalesce(sum(day_rows), 0)"
    )
    return yearly_counts.union(total).orderBy("year")


def reconcile_counts(
    source_counts: DataFrame,
    hourly: DataFrame,
    daily: DataFrame,
    control_totals: DataFrame | None = None,
) -> DataFrame:
    """Return loaded minus source row counts per year. ``source_counts`` comes from :func:`yearly_source_counts`.

    If ``control_totals`` (year, day_count, hour_count) is given, the result also has ``expected_days``,
    ``expected_hours`` and ``as_expected``, which are null for years without control totals.
    """
    loaded_counts = _count_rows_per_year(hourly, daily).selectExpr(
        "int(year) AS year", "day_rows AS loaded_days", "hour_rows AS loaded_hours"
    )
    yearly_counts = source_counts.join(loaded_counts, "year", "full")
    count_cols = ["source_days", "source_hours", "loaded_days", "loaded_hours"]
    report_exprs = [
        "year",
        *count_cols,
        "loaded_days - source_days AS day_diff",
        "loaded_hours - source_hours AS hour_diff",
        "loaded_days = source_days AND loaded_hours = source_hours AS balanced",
    ]
    if control_totals is not None:
        yearly_counts = yearly_counts.join(control_totals, "year", "full")
        report_exprs += [
            "day_count AS expected_days",
            "hour_count AS expected_hours",
            "loaded_days = day_count AND loaded_hours = hour_count AS as_expected",
        ]
    return yearly_counts.fillna(0, count_cols).selectExpr(*report_exprs)


def reconcile_archives(
    archives: DataFrame,
    staged: DataFrame,
    hourly: DataFrame,
    daily: DataFrame,
    years: range,
) -> DataFrame:
    """Reconcile archives and their staged lines, by file name year, against loaded rows, by record year.

    Hours are counted using only the count fields. Every year in ``years`` has a row.
    """
    archive_counts = staged.groupBy("archive_id").agg(
        expr("count(*) AS source_days"),
        expr(f"sum({_DECLARED_GROUP_COUNT_SQL} - 1) AS source_hours"),
        expr("count(fault) AS malformed_lines"),
    )
    expected_years = archives.sparkSession.range(
        years.start, years.stop, numPartitions=1
    )
    source_counts = (
        archives.join(archive_counts, "archive_id", "left")
        .unionByName(
            expected_years.selectExpr("int(id) AS year"), allowMissingColumns=True
        )
        .groupBy("year")
        .agg(
            expr("count(archive_id) AS archives"),
            expr("count(archive_id) - count(source_days) AS archives_without_lines"),
            *(F.sum(name).alias(name) for name in archive_counts.columns[1:]),
        )
    )
    diagnostics = source_counts.drop("source_days", "source_hours")
    return (
        reconcile_counts(source_counts, hourly, daily)
        .join(diagnostics, "year", "left")
        .fillna(0)
    )


def audit_years(
    hourly: DataFrame,
    daily: DataFrame,
    stations: DataFrame,
    states: DataFrame,
    control_totals: DataFrame,
) -> DataFrame:
    """Compare yearly row counts with control totals, and count days with a missing or ambiguous dimension match.

    ``control_totals`` has year, day_count and hour_count. A year without control totals is 'unchecked'.
    """
    known_states = states.selectExpr("state_code", "true AS has_state")
    daily_stats = (
        daily.groupBy(year("read_date").alias("year"), "station", "state_code")
        .agg(count("*").alias("days"))
        .join(
            stations.groupBy("station").agg(count("*").alias("versions")),
            "station",
            "left",
        )
        .join(known_states, "state_code", "left")
        .groupBy("year")
        .agg(
            expr("sum(days) AS day_rows"),
            expr("sum(days) FILTER (WHERE versions IS NULL) AS no_station_days"),
            expr("sum(days) FILTER (WHERE versions > 1) AS ambiguous_station_days"),
            expr("sum(days) FILTER (WHERE has_state IS NULL) AS no_state_days"),
        )
    )
    hourly_counts = hourly.groupBy(year("read_date").alias("year")).agg(
        count("*").alias("hour_rows")
    )
    status_sql = """CASE WHEN control_days IS NULL THEN 'unchecked'
        WHEN day_diff = 0 AND hour_diff = 0 THEN 'balanced' ELSE 'unbalanced' END AS status"""
    return (
        control_totals.selectExpr(
            "year", "day_count AS control_days", "hour_count AS control_hours"
        )
        .join(daily_stats, "year", "full")
        .join(hourly_counts, "year", "left")
        .fillna(0, [*daily_stats.columns, "hour_rows"])
        .selectExpr(
            "*",
            "day_rows - control_days AS day_diff",
            "hour_rows - control_hours AS hour_diff",
            status_sql,
        )
    )


def key_violations(
    df: DataFrame,
    keys: Sequence[str],
    required_cols: Sequence[str] = (),
    stored: DataFrame | None = None,
) -> DataFrame:
    """Return the keys in ``df`` that are duplicated, have a null required column, or already exist in ``stored``.

    Key columns are always required. Null keys are grouped together but never match ``stored``.
    """
    has_null_sql = " OR ".join(
        f"`{name}` IS NULL" for name in dict.fromkeys([*keys, *required_cols])
    )
    key_counts = df.groupBy(*keys).agg(
        expr("count(*) AS row_count"), expr(f"count_if({has_null_sql}) AS null_rows")
    )
    if stored is None:
        key_counts = key_counts.withColumn("already_stored", lit(False))
    else:
        # Prefilter the stored table so that checking a small batch does not shuffle all of it.
        existing_keys = prefilter_by_keys(stored.select(*keys), df, keys).distinct()
        key_counts = key_counts.join(
            disable_broadcast(existing_keys.withColumn("already_stored", lit(True))),
            list(keys),
            "left",
        )
        key_counts = key_counts.fillna(False, "already_stored")
    return key_counts.filter("row_count > 1 OR null_rows > 0 OR already_stored")


def validate_constraints(
    df: DataFrame, table: Table, stored: DataFrame | None = None
) -> None:
    """Raise, with sample violations, if ``df`` would break the table's key or not-null constraints."""
    if examples := key_violations(df, table.key, table.required, stored).take(3):
        raise ConstraintViolationError(
            f"{table.name}: {[row.asDict() for row in examples]}"
        )


def validate_partition_values(df: DataFrame, table: Table) -> None:
    """Raise, with sample violations, if a row's partition value differs from the one derived from its key."""
    if table.partition_of_key and table.partition in set(table.columns) - set(
        table.key
    ):
        mismatched = df.filter(f"{table.partition} <> {table.partition_of_key}")
        if examples := mismatched.select(*table.key, table.partition).take(3):
            raise ConstraintViolationError(
                f"{table.name}: wrong {table.partition} in {[row.asDict() for row in examples]}"
            )


def find_daily_total_mismatches(hourly: DataFrame, daily: DataFrame) -> DataFrame:
    """Return days that are in only one fact table, or whose daily total is unknown or differs from the hourly sum."""
    hourly_totals = hourly.groupBy(*DAY_KEY).agg(
        expr(f"sum(if(amount <> {UNKNOWN_AMOUNT}, amount, 0)) AS hourly_amount")
    )
    problem_sql = f"""
        CASE
            WHEN stated IS NULL THEN 'no_daily_row'
            WHEN hourly_amount IS NULL THEN 'no_hourly_rows'
            WHEN daily_amount IS NULL OR daily_amount = {UNKNOWN_AMOUNT} THEN 'unknown_total'
            WHEN daily_amount <> hourly_amount THEN 'differs'
        END AS problem
    """
    return (
        daily.selectExpr(*DAY_KEY, "amount AS daily_amount", "true AS stated")
        .join(hourly_totals, list(DAY_KEY), "full")
        .selectExpr(*DAY_KEY, "daily_amount", "hourly_amount", problem_sql)
        .filter("problem IS NOT NULL")
    )


def fact_totals(hourly: DataFrame, daily: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return row counts and unfiltered amount totals of both fact tables per key, with 0 where a table has no rows."""
    return (
        hourly.selectExpr(*keys, "amount", "true AS is_hour")
        .union(daily.selectExpr(*keys, "amount", "false"))
        .groupBy(*keys)
        .agg(*(expr(agg_sql).alias(name) for name, agg_sql in FACT_TOTALS.items()))
    )
