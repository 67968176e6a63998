"""Parse fixed-width day records into hourly and daily rows.

Each line holds one station-day. Character positions are 1-based::

    4-9 station    16-17 units    18-21 year    22-23 month    26-27 day    28-30 group count
    from 31: groups of 12 characters, each hour (4), amount (6), flag1, flag2

The last group is the daily total. A trailing carriage return is ignored, and flags trimmed from
the end of the line are read as spaces.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, substring, when, year

from rainledger.functions.calendar import READING_HOURS, day_ordinal, date_to_period
from rainledger.functions.text import parse_compact_date, is_blank
from rainledger.operators.skew import (
    broadcast_if_small,
    disable_broadcast,
    explode_salts,
    add_salt,
    collect_salts,
)
from rainledger.schemas import DAILY, DAY_KEY, HOURLY
from rainledger.scratch import materialize

# Sentinel hour that identifies the daily total among a day's readings.
TOTAL_HOUR = 2500

# The payload of a station-day record. ``groups`` extends to the end of the daily total's amount.
# Records are shuffled and staged in this form, which is a fifth of the size of the parsed readings.
CONTENT_COLUMNS = ("units", "groups", "total_flags")

# Columns that define line order. Table, file and archive sources each provide a subset.
_POSITION_COLUMNS = ("file_key", "line_id", "archive_id", "member", "line_no")

_HOUR_PATTERN = "(?:0[1-9]|1[0-9]|2[0-4])00"
# Six characters: optional leading spaces, an optional sign, then digits.
_AMOUNT_PATTERN = "|".join(
    ["[0-9]{6}", *(f"{' ' * pad}[ +-][0-9]{{{5 - pad}}}" for pad in range(5))]
)

_VALID_HOURS_PATTERN = rf"(?s)^(?:{_HOUR_PATTERN}.{{8}})*.{{10}}\z"
_DUPLICATE_HOUR_PATTERN = r"(?s)^(?:.{12})*?(.{4}).{8}(?:.{12})*?\1.{18}"
_VALID_AMOUNTS_PATTERN = rf"(?s)^(?:.{{4}}(?:{_AMOUNT_PATTERN})(?:..|\z))+\z"

# Fast path: nearly all lines use the standard format (ordered hours, zero-padded amounts, hour 2500
# for the total and no trailing data). One regex match lets these skip the individual checks.
_STANDARD_LINE_PATTERN = (
    "(?s)^.{3}[0-9]{6}.{18}[0-9]{3}"
    + "".join(f"(?:{hour:04d} [0-9]{{5}}..)?+" for hour in READING_HOURS)
    + r"2500 [0-9]{5}.{0,3}\z"
)
_IS_STANDARD = (
    f"(n = (length(line) - 28) div 12 AND line RLIKE r'{_STANDARD_LINE_PATTERN}')"
)

_PARSE_ERROR_SQL = rf"""
    CASE
        WHEN {_IS_STANDARD} AND read_date IS NOT NULL THEN NULL
        WHEN station NOT RLIKE '[0-9]{{6}}' THEN 'station'
        WHEN read_date IS NULL THEN 'date'
        WHEN substring(line, 28, 3) NOT RLIKE '00[1-9]|01[0-9]|02[0-5]' THEN 'count'
        WHEN length(line) - int(endswith(line, '\r')) < 28 + 12 * n THEN 'length'
        WHEN groups NOT RLIKE r'{_VALID_HOURS_PATTERN}' OR groups RLIKE r'{_DUPLICATE_HOUR_PATTERN}' THEN 'hour'
        WHEN groups NOT RLIKE r'{_VALID_AMOUNTS_PATTERN}' THEN 'amount'
    END
"""

# Normalize the groups to the standard format so that records can be compared by string equality.
_NORMALIZED_GROUPS_SQL = """
    overlay(
        array_join(transform(
            regexp_extract_all(groups, '(?s).{10,12}', 0),
            g -> overlay(g, right(format_string('% 06d', try_cast(substring(g, 5, 6) AS int)), 6), 5)), ''),
        '2500', 12 * n - 11)
"""

_TOTAL_FLAGS_SQL = (
    r"rpad(regexp_replace(substring(line, 29 + 12 * n, 3), r'\r\z', ''), 2, ' ')"
)
_TOTAL_FIELD_EXPRS = {
    "amount": "try_cast(right(groups, 6) AS int)",
    "flag1": "left(total_flags, 1)",
    "flag2": "right(total_flags, 1)",
}
_READING_TEXTS_SQL = "regexp_extract_all(groups, '(?s).{12}', 0)"
_READING_FIELD_EXPRS = (
    "try_cast(substring(text, 1, 4) AS int) AS read_hour",
    "try_cast(substring(text, 5, 6) AS int) AS amount",
    "substring(text, 11, 1) AS flag1",
    "substring(text, 12, 1) AS flag2",
)


class RejectedLinesError(ValueError):
    """Raised when a strict load encounters lines that would otherwise be quarantined."""


def in_record_file() -> Column:
    """Return a predicate matching lines from monthly or yearly record files, by file extension."""
    return F.expr("endswith(file_name, '.dat') OR endswith(file_name, '.txt')")


def line_order_sql(lines: DataFrame) -> str:
    """Return the SQL sort key for ``lines``. Archive lines sort before lines from plain files."""
    return f"struct({', '.join(name for name in _POSITION_COLUMNS if name in lines.columns)})"


def extract_date_text() -> Column:
    return substring("line", 18, 10)


def derive_time_keys(df: DataFrame, date_column: Column | str) -> DataFrame:
    """Add ``read_date``, ``day_ordinal``, ``period`` and ``year`` from ``YYYYMMDDDD`` text.

    Only the last two of the four day digits are read. Invalid dates produce nulls.
    """
    return df.withColumn(
        "read_date", parse_compact_date(date_column, skipped=2)
    ).withColumns(
        {
            "day_ordinal": day_ordinal("read_date"),
            "period": date_to_period("read_date"),
            "year": year("read_date"),
        }
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Drop blank lines and add the header fields, group count ``n``, content columns and ``fault``.

    ``fault`` is null for a well-formed line. Otherwise it names the first failed check ('station',
    'date', 'count', 'length', 'hour' or 'amount'), and the other parsed fields are undefined.
    """
    return _parse_and_validate(lines.filter(~is_blank("line")))


def _parse_and_validate(lines: DataFrame) -> DataFrame:
    return (
        derive_time_keys(lines, extract_date_text())
        .selectExpr(
            "*",
            "substring(line, 4, 6) AS station",
            "substring(line, 4, 2) AS state_code",
            "substring(line, 16, 2) AS units",
            "try_cast(substring(line, 28, 3) AS int) AS n",
        )
        .selectExpr(
            "*",
            "substring(line, 31, 12 * n - 2) AS groups",
            f"{_TOTAL_FLAGS_SQL} AS total_flags",
        )
        .selectExpr("*", f"{_PARSE_ERROR_SQL} AS fault")
    )


def ingest_day_records(
    lines: DataFrame, on_error: Literal["fail", "quarantine"] = "fail"
) -> DataFrame:
    """Parse each well-formed line into a typed record with nested ``readings`` and a daily total.

    A malformed line fails the job by default. With 'quarantine' it is dropped instead, and can be
    reported with :func:`rejected_lines`.
    """
    error_sql_by_mode = {
        "fail": "raise_error(concat('Malformed record line (', fault, '): ', line))",
        "quarantine": "false",
    }
    if on_error not in error_sql_by_mode:
        raise ValueError(f"on_error must be 'fail' or 'quarantine', not {on_error!r}")
    return (
        validate_lines(lines)
        .filter(f"if(fault IS NULL, true, {error_sql_by_mode[on_error]})")
        .selectExpr(
            "* EXCEPT (line, fault)",
            f"transform({_READING_TEXTS_SQL}, text -> struct({', '.join(_READING_FIELD_EXPRS)})) AS readings",
            *(f"{expr} AS total_{name}" for name, expr in _TOTAL_FIELD_EXPRS.items()),
        )
    )


def _unpack_content(days: DataFrame) -> DataFrame:
    """Flatten the ``content`` struct and restore the derived ``state_code`` and ``period`` columns."""
    unpacked_df = days.selectExpr(
        "* EXCEPT (content)", "content.*", "left(station, 2) AS state_code"
    )
    return unpacked_df.withColumn("period", date_to_period("read_date"))


def stage_lines(lines: DataFrame) -> DataFrame:
    """Validate lines in a single scan and materialize them with their ``fault``, day key and content.

    Blank lines are kept with the fault 'blank', so downstream steps never reread the source.
    """
    fault = when(is_blank("line"), "blank").otherwise(col("fault"))
    validated_df = (
        _parse_and_validate(lines)
        .withColumn("fault", fault)
        .selectExpr(
            *lines.columns,
            "fault",
            *DAY_KEY,
            "n",
            "units",
            "total_flags",
            f"if(fault IS NULL AND NOT {_IS_STANDARD}, {_NORMALIZED_GROUPS_SQL}, NULL) AS respelt",
        )
    )
    groups = F.expr("coalesce(respelt, substring(line, 31, 12 * n - 2))")
    return materialize(validated_df).withColumn("groups", groups).drop("n", "respelt")


def parse_staged_records(staged: DataFrame) -> DataFrame:
    """Return one record per well-formed line from :func:`stage_lines`, assuming unique station-days."""
    return _unpack_content(
        staged.filter("fault IS NULL").select(
            *DAY_KEY, struct(*CONTENT_COLUMNS).alias("content")
        )
    )


def deduplicate_station_days(staged: DataFrame) -> DataFrame:
    """Deduplicate the well-formed lines from :func:`stage_lines` to one record per station-day.

    ``lines`` is the number of source lines, and ``agree`` is true when their minimum and maximum
    content are equal. Both aggregates combine before the shuffle, so a line duplicated millions of
    times does not cause skew.
    """
    return _unpack_content(
        add_salt(staged.filter("fault IS NULL"), line_order_sql(staged))
        .withColumn("content", struct(*CONTENT_COLUMNS))
        .groupBy(*DAY_KEY)
        .agg(
            F.expr("min(content) AS content"),
            F.expr("min(content) = max(content) AS agree"),
            F.expr("count(*) AS lines"),
            F.expr(f"min({line_order_sql(staged)}) AS first_line"),
            collect_salts(),
        )
    )


def get_latest_station_days(lines: DataFrame) -> DataFrame:
    """Return one record per station-day, taken from its last well-formed line."""
    return _unpack_content(
        validate_lines(lines)
        .filter("fault IS NULL")
        .groupBy(*DAY_KEY)
        .agg(
            F.expr(
                f"max(struct({line_order_sql(lines)} AS position, {', '.join(CONTENT_COLUMNS)})) AS content"
            )
        )
    ).selectExpr("* EXCEPT (position)", "position.line_id")


def has_flagged_reading() -> Column:
    """Return a predicate for records with non-numeric flags in their readings. Only these can need repair."""
    return col("groups").rlike("[^0-9 +-]")


def violates_constraints() -> Column:
    """Return a predicate for deduplicated records with a null required value or duplicate hourly keys."""
    has_nulls_sql = " OR ".join(
        f"{name} IS NULL" for name in (*DAILY.key, *DAILY.required)
    )
    distinct_hours_sql = (
        "array_distinct(regexp_extract_all(groups, '(?s)([0-9]{4}).{8}'))"
    )
    return F.expr(
        f"{has_nulls_sql} OR size({distinct_hours_sql}) <> length(groups) div 12"
    )


def rejected_lines(staged: DataFrame, days: DataFrame) -> DataFrame:
    """Return the staged lines that a load rejects, unmodified and with a ``reason``.

    ``days`` is the output of :func:`deduplicate_station_days` for the same lines. The reason is the
    line's ``fault``, 'conflict' if the lines for its station-day differ, or 'repeat' if it
    duplicates an earlier line.
    """
    source_columns = staged.drop("fault", *DAY_KEY, *CONTENT_COLUMNS).columns
    positions_df = broadcast_if_small(materialize(losing_positions(staged, days)))
    malformed_df = staged.filter("fault <> 'blank'").selectExpr(
        *source_columns, "fault AS reason"
    )
    return malformed_df.union(
        staged.join(
            positions_df, F.expr(f"{line_order_sql(staged)} = position")
        ).select(*source_columns, "reason")
    )


def losing_positions(staged: DataFrame, days: DataFrame) -> DataFrame:
    """Return the positions of duplicate and conflicting lines. Only keys are shuffled, salted against skew."""
    position_sql = line_order_sql(staged)
    duplicate_days_df = days.filter("lines > 1").select(
        *DAY_KEY, "agree", "first_line", "salts"
    )
    return (
        add_salt(staged.filter("fault IS NULL"), position_sql)
        .join(disable_broadcast(explode_salts(duplicate_days_df)), [*DAY_KEY, "salt"])
        .filter(f"NOT agree OR {position_sql} > first_line")
        .selectExpr(
            f"{position_sql} AS position", "if(agree, 'repeat', 'conflict') AS reason"
        )
    )


def ingest_hourly(records: DataFrame) -> DataFrame:
    """Explode each record into one row per hourly reading."""
    exploded_df = records.selectExpr("*", f"explode({_READING_TEXTS_SQL}) AS text")
    return exploded_df.selectExpr("*", *_READING_FIELD_EXPRS).selectExpr(
        *HOURLY.columns
    )


def ingest_daily(records: DataFrame) -> DataFrame:
    """Return one daily row per record, using the total reported by the source without recomputing it."""
    total_columns = {name: F.expr(expr) for name, expr in _TOTAL_FIELD_EXPRS.items()}
    return records.withColumns(total_columns).selectExpr(*DAILY.columns)
