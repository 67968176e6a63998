"""Process feed messages that insert new hourly readings or correct existing ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from rainledger.functions.calendar import READING_HOURS, date_to_period
from rainledger.functions.flags import UNKNOWN_AMOUNT
from rainledger.operators.sifting import prefilter_by_keys, prefiltered_join
from rainledger.operators.skew import disable_broadcast
from rainledger.schemas import DAY_KEY, HOUR_KEY, HOURLY, HOURLY_FEED

# Non-key columns that a message sets on the matching hourly row.
VALUE_COLUMNS = ("units", "amount", "flag1", "flag2")


def is_valid_message() -> Column:
    """Return a non-null predicate: the message has a station, units, date and valid hour."""
    not_null_sql = " AND ".join(f"{name} IS NOT NULL" for name in (*HOUR_KEY, "units"))
    return expr(f"{not_null_sql} AND read_hour IN {READING_HOURS}")


def invalid_messages(feed: DataFrame) -> DataFrame:
    """Return the distinct invalid messages with a rejection ``reason``."""
    invalid_df = feed.filter(~is_valid_message()).selectExpr(*HOURLY_FEED.columns)
    return invalid_df.distinct().withColumn("reason", lit("invalid"))


def get_latest_readings(messages: DataFrame) -> DataFrame:
    """Return the latest message per station and hour as an hourly row plus its ``feed_id``.

    The highest ``feed_id`` is selected with an aggregate, so corrections and redeliveries of the
    same hour are combined before the shuffle.
    """
    return (
        messages.groupBy(*HOUR_KEY)
        .agg(expr(f"max(struct(feed_id, {', '.join(VALUE_COLUMNS)})) AS latest"))
        .selectExpr(*HOUR_KEY, "latest.*", "left(station, 2) AS state_code")
        .withColumn("period", date_to_period("read_date"))
        .selectExpr(*HOURLY.columns, "feed_id")
    )


def get_latest_valid_readings(feed: DataFrame) -> DataFrame:
    """Drop invalid messages and apply :func:`get_latest_readings`."""
    return get_latest_readings(feed.filter(is_valid_message()))


def upsert_readings(hourly: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the hourly rows with ``readings`` upserted by hourly key."""
    unmatched_df = prefiltered_join(hourly, readings, HOUR_KEY, "left_anti")
    return unmatched_df.selectExpr(*HOURLY.columns).union(
        readings.selectExpr(*HOURLY.columns)
    )


def get_changed_readings(hourly: DataFrame, readings: DataFrame) -> DataFrame:
    """Return new or changed readings, with ``outcome`` set to 'inserted' or 'updated'."""
    join_keys = list(HOUR_KEY)
    values_sql = f"struct({', '.join(VALUE_COLUMNS)})"
    # Prefilter the stored table so that comparing a small batch does not shuffle all of it.
    stored_df = prefilter_by_keys(hourly, readings, join_keys).selectExpr(
        *join_keys, f"{values_sql} AS stored"
    )
    return (
        readings.join(disable_broadcast(stored_df), join_keys, "left")
        .filter(f"NOT (stored <=> {values_sql})")
        .selectExpr(
            *HOURLY.columns, "if(stored IS NULL, 'inserted', 'updated') AS outcome"
        )
    )


def recompute_daily_totals(daily: DataFrame, hourly: DataFrame) -> DataFrame:
    """Recompute the daily total for each station-day in ``hourly``, inserting missing daily rows.

    Flags are ignored, and unknown or null amounts count as 0.
    """
    totals_df = hourly.groupBy(*DAY_KEY, "state_code", "period").agg(
        expr(f"int(sum(if(amount <> {UNKNOWN_AMOUNT}, amount, 0))) AS total"),
        F.max("units").alias("hour_units"),
    )
    return daily.join(totals_df, [*DAY_KEY, "state_code", "period"], "full").selectExpr(
        "station",
        "state_code",
        "coalesce(units, hour_units) AS units",
        "read_date",
        "coalesce(total, amount) AS amount",
        *(f"if(units IS NULL, ' ', {flag}) AS {flag}" for flag in ("flag1", "flag2")),
        "period",
    )
