"""Feed monitoring: invalid and late message counts, and station silences (gaps in reporting)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lag,
    lit,
    make_dt_interval,
)

from rainledger.functions.calendar import to_clock_hour, date_to_period
from rainledger.operators.dimensions import join_state_names
from rainledger.operators.feed import invalid_messages, is_valid_message
from rainledger.schemas import FEED_QUARANTINE, Table
from rainledger.scratch import materialize
from rainledger.sources.pruning import build_period_filter
from rainledger.sources.warehouse import Append, Change, Merge, Replace, Warehouse

LATE_THRESHOLD_HOURS = 24
SILENCE_THRESHOLD_HOURS = 336

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_COUNT_COLUMNS = ("messages", "invalid_messages", "late_messages")

# In these two tables, period is the month of arrival.
SEEN_MESSAGES = Table(
    "feed_seen",
    "period string, feed_id bigint",
    ("period", "feed_id"),
    partition="period",
)
FEED_HEALTH = Table(
    "feed_health",
    "arrival_date date, state_code string, messages bigint, invalid_messages bigint,"
    " late_messages bigint, period string",
    ("arrival_date", "state_code"),
    partition="period",
)
STATION_ACTIVITY = Table(
    "stations_heard",
    "station string, first timestamp_ntz, last timestamp_ntz",
    ("station",),
)
# Here period is the month in which the silence ended, or 'open', which sorts after all months.
SILENCES = Table(
    "silences",
    "station string, silent_from timestamp_ntz, silent_until timestamp_ntz, silent_hours bigint,"
    " period string",
    ("station", "silent_from"),
    partition="period",
)


def update_feed_health(warehouse: Warehouse, messages: DataFrame) -> list[Change]:
    """Deduplicate the batch and add its new messages to the counts per arrival date and state.

    A redelivered message keeps its ``received_at``, so deduplication only scans that month's partition.
    """
    key_columns = list(FEED_HEALTH.key)
    new_messages = materialize(
        messages.distinct()
        .selectExpr("*", "date(received_at) AS arrival_date")
        .withColumn("period", date_to_period("arrival_date"))
    )
    period_filter = build_period_filter(new_messages)
    if warehouse.has(SEEN_MESSAGES):
        new_messages = materialize(
            new_messages.join(
                warehouse.read(SEEN_MESSAGES, period_filter), "feed_id", "left_anti"
            )
        )
    deadline = expr(_EPOCH) + make_dt_interval(
        hours=to_clock_hour() + 1 + LATE_THRESHOLD_HOURS
    )
    batch_counts = new_messages.groupBy(
        "arrival_date",
        expr("coalesce(left(station, 2), 'none') AS state_code"),
        "period",
    ).agg(
        count("*").alias("messages"),
        count_if(~is_valid_message()).alias("invalid_messages"),
        count_if(is_valid_message() & (col("received_at") > deadline)).alias(
            "late_messages"
        ),
    )
    updated_counts = (
        warehouse.read(FEED_HEALTH, period_filter)
        .join(batch_counts, key_columns, "left_semi")
        .unionByName(batch_counts)
        .groupBy(*key_columns, "period")
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
    )
    return [
        Append(SEEN_MESSAGES, new_messages),
        Append(FEED_QUARANTINE, invalid_messages(new_messages)),
        Merge(
            FEED_HEALTH,
            updated_counts,
            batch_counts.select(*key_columns),
            period_filter,
        ),
    ]


def feed_health(warehouse: Warehouse, states: DataFrame) -> DataFrame:
    """Return the stored feed health counts joined with state names."""
    enriched_counts = join_state_names(warehouse.read(FEED_HEALTH), states)
    return enriched_counts.select(*FEED_HEALTH.key, "state_name", *_COUNT_COLUMNS)


def _whole_hours_expr(interval: str) -> str:
    return f"bigint(CAST({interval} AS INTERVAL HOUR))"


def _get_active_intervals(activity: DataFrame, silences: DataFrame) -> DataFrame:
    """Split each station's ``first`` to ``last`` time range into the intervals between the given silences."""
    interval_ends = silences.selectExpr(
        "station", "silent_from AS last", "silent_until"
    ).unionByName(activity, allowMissingColumns=True)
    station_window = Window.partitionBy("station")
    interval_start = coalesce(
        lag("silent_until").over(station_window.orderBy("last")),
        F.max("first").over(station_window),
    )
    return interval_ends.select("station", interval_start.alias("first"), "last")


def update_silences(warehouse: Warehouse, messages: DataFrame) -> list[Change]:
    """Recompute all open silences, and any closed silences that the batch's messages could fall into.

    Besides the silences, the only state is each station's first and last arrival time. Messages
    with a null station are tracked there too, because they advance the feed's event time.
    """
    threshold = f"INTERVAL {SILENCE_THRESHOLD_HOURS} HOURS"
    # A time bucket is too short to contain a silence, so only its first and last arrival times are needed.
    bucket_expr = f"floor({_whole_hours_expr(f'received_at - {_EPOCH}')} / {SILENCE_THRESHOLD_HOURS // 2})"
    batch_activity = materialize(
        messages.groupBy("station", expr(bucket_expr).alias("slot"))
        .agg(F.min("received_at").alias("first"), F.max("received_at").alias("last"))
        .drop("slot")
    )
    stored_activity = warehouse.read(STATION_ACTIVITY)
    range_aggs = (F.min("first").alias("first"), F.max("last").alias("last"))
    updated_activity = materialize(
        stored_activity.union(batch_activity).groupBy("station").agg(*range_aggs)
    )
    max_event_time = lit(
        updated_activity.selectExpr("string(max(last))").first()[0]
    ).cast("timestamp_ntz")
    period_filter = (
        col("period")
        >= batch_activity.selectExpr(
            "coalesce(left(string(min(first)), 7), 'open')"
        ).first()[0]
    )
    stored_silences = warehouse.read(SILENCES, period_filter)
    affected_silences = stored_silences.filter("period <> 'open'").join(
        batch_activity, "station", "left_semi"
    )

    preceding_window = (
        Window.partitionBy("station")
        .orderBy("first", "last")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gaps = (
        _get_active_intervals(
            stored_activity.join(batch_activity, "station", "left_semi"),
            affected_silences,
        )
        .union(batch_activity)
        .select(
            "station",
            F.max("last").over(preceding_window).alias("silent_from"),
            expr("first AS silent_until"),
        )
    )
    silences = (
        gaps.union(updated_activity.selectExpr("station", "last", "NULL"))
        .withColumn(
            "length", coalesce("silent_until", max_event_time) - col("silent_from")
        )
        .filter(f"station IS NOT NULL AND length > {threshold}")
        .withColumn("silent_hours", expr(_whole_hours_expr("length")))
        .withColumn("period", coalesce(date_to_period("silent_until"), lit("open")))
    )
    stale_keys = affected_silences.unionByName(
        stored_silences.filter("period = 'open'")
    ).select(*SILENCES.key)
    return [
        Replace(STATION_ACTIVITY, updated_activity),
        Merge(SILENCES, silences, stale_keys, period_filter),
    ]
