"""Incremental tables derived from the feed's latest readings: daily totals, alerts, storms and coverage.

Each job appends a micro-batch's readings to its own log, identifies the stored results they can
affect, and recomputes only those from the log with the batch operators. Results are therefore
independent of message order, redelivery and batch boundaries. Hourly and daily results are
partitioned by day, so a batch rewrites at most the days it corrects, however much of the month is stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, sequence, when

from rainledger.analysis.series import wet_hours
from rainledger.analysis.storms import (
    STORM_GAP_HOURS,
    find_heavy_rain_hours,
    group_into_storms,
)
from rainledger.functions import flags
from rainledger.functions.calendar import to_clock_hour, clock_to_date, date_to_period
from rainledger.operators import repair
from rainledger.operators.coverage import monthly_coverage
from rainledger.operators.feed import (
    upsert_readings,
    is_valid_message,
    get_latest_readings,
    get_latest_valid_readings,
)
from rainledger.operators.sifting import prefiltered_join
from rainledger.schemas import (
    COVERAGE,
    DAY_KEY,
    FEED_QUARANTINE,
    HOUR_KEY,
    HOURLY,
    MONTH_KEY,
    Table,
)
from rainledger.scratch import materialize
from rainledger.sources.pruning import DateFilters, build_period_filter
from rainledger.sources.warehouse import Append, Change, Merge, Pending, Warehouse

# Daily totals accept messages for this many days after the reading date has ended.
ALLOWED_LATENESS_DAYS = 3

_STORM_KEY = ("station", "start_date", "start_hour")

DAILY_TOTALS = Table(
    "feed_daily_totals",
    "station string, read_date date, hour_rows int, amount bigint, flag1 string",
    DAY_KEY,
    partition="read_date",
)
# Here period is the month of arrival, which does not change on redelivery.
REJECTED_MESSAGES = Table(
    "feed_unused_messages",
    f"{FEED_QUARANTINE.schema}, period string",
    ("period", "feed_id"),
    partition="period",
)
ALERTS = Table(
    "heavy_rain_alerts",
    "station string, read_date date, read_hour int, six_hour_amount bigint, wet_hours int",
    HOUR_KEY,
    partition="read_date",
)
# Partitioned by end date, so a batch never has to scan earlier partitions.
STORMS = Table(
    "storms",
    "station string, start_date date, start_hour int, end_date date, end_hour int, wet_hours int,"
    " total_amount bigint",
    _STORM_KEY,
    partition="end_date",
)


class ReadingLog:
    """A job's append-only log of readings: the stored rows plus the current batch's rows (``fresh``)."""

    def __init__(self, warehouse: Warehouse, result_table: Table, messages: DataFrame):
        schema = f"{HOURLY.schema}, feed_id bigint"
        sort_columns = ("read_date", "station", "read_hour", "feed_id")
        self._warehouse = warehouse
        self._table = Table(
            f"{result_table.name}_log", schema, sort_columns, partition="period"
        )
        self.fresh = materialize(get_latest_valid_readings(messages))
        self.append = Append(self._table, self.fresh)

    def current(self, keys: DataFrame, scan_filter: Column) -> DataFrame:
        """Return the latest reading for each hour that matches a row of ``keys`` on all its columns."""
        if not self._warehouse.has(self._table):
            return self.fresh
        stored_readings = prefiltered_join(
            self._warehouse.read(self._table, scan_filter),
            keys,
            keys.columns,
            "left_semi",
        )
        return get_latest_readings(stored_readings.unionByName(self.fresh))

    def on_days(self, station_days: DataFrame, date_filters: DateFilters) -> DataFrame:
        """Call :meth:`current` for station-days. The log is sorted by date, so the scan skips other days."""
        return self.current(station_days, date_filters.months() & date_filters.days())


def _expand_station_days(
    readings: DataFrame, days_before: int, days_after: int
) -> DataFrame:
    dates_expr = f"explode(sequence(read_date - {days_before}, read_date + {days_after})) AS read_date"
    return readings.select(*DAY_KEY).distinct().selectExpr("station", dates_expr)


def update_daily_totals(
    warehouse: Warehouse, messages: DataFrame
) -> list[Change | Pending]:
    """Recompute totals and flags for station-days with on-time messages. Quarantine late and invalid messages.

    Lateness depends only on ``received_at``, never on processing time.
    """
    is_on_time = expr(
        f"datediff(date(received_at), read_date) <= {ALLOWED_LATENESS_DAYS}"
    )
    log = ReadingLog(warehouse, DAILY_TOTALS, messages.filter(is_on_time))
    station_days = log.fresh.select(*DAY_KEY).distinct()
    date_filters = DateFilters.of(log.fresh, "read_date")
    totals = (
        log.on_days(station_days, date_filters)
        .groupBy(*DAY_KEY)
        .agg(
            count("*").alias("hour_rows"),
            F.sum(when(flags.has_valid_amount(), col("amount")).otherwise(0)).alias(
                "amount"
            ),
            *repair.evidence_aggregates(),
        )
        .withColumn(
            "flag1", expr(f"if({repair.NEEDS_FLAG}, '{flags.REPAIRED_FLAG}', ' ')")
        )
    )

    def quarantine_rejected() -> list[Change]:
        rejected = materialize(
            messages.filter(~(is_valid_message() & is_on_time)).distinct()
        ).withColumns(
            {
                "period": date_to_period("received_at"),
                "reason": when(is_valid_message(), "late").otherwise("invalid"),
            }
        )
        if warehouse.has(REJECTED_MESSAGES):
            rejected = rejected.join(
                warehouse.read(REJECTED_MESSAGES, build_period_filter(rejected)),
                "feed_id",
                "left_anti",
            )
        return [Append(REJECTED_MESSAGES, rejected)]

    return [
        log.append,
        Merge(DAILY_TOTALS, totals, station_days, date_filters.days()),
        quarantine_rejected,
    ]


def update_alerts(warehouse: Warehouse, messages: DataFrame) -> list[Change]:
    """Insert, update or delete alerts for each station-day in the batch and for the following day."""
    log = ReadingLog(warehouse, ALERTS, messages)
    affected_days = _expand_station_days(log.fresh, 0, 1)
    input_days = _expand_station_days(log.fresh, 1, 1)
    date_filters = DateFilters.of(input_days, "read_date")
    alerts = find_heavy_rain_hours(
        wet_hours(log.on_days(input_days, date_filters))
    ).join(affected_days, list(DAY_KEY), "left_semi")
    return [log.append, Merge(ALERTS, alerts, affected_days, date_filters.days())]


def _get_affected_storms(warehouse: Warehouse, station_days: DataFrame) -> DataFrame:
    """Return the stored storms that a wet hour on one of the station-days could fall within or extend."""
    min_date, max_date = map(
        lit,
        station_days.selectExpr(
            "string(min(read_date) - 1)", "string(max(read_date) + 1)"
        ).first(),
    )
    overlap_filter = (col("end_date") >= min_date.cast("date")) & (
        col("start_date") <= max_date.cast("date")
    )
    padded_dates = sequence(
        clock_to_date(f"first - {STORM_GAP_HOURS}"),
        clock_to_date(f"last + {STORM_GAP_HOURS}"),
    )
    return materialize(
        warehouse.read(STORMS, overlap_filter)
        .withColumn("first", to_clock_hour("start_date", "start_hour"))
        .withColumn("last", to_clock_hour("end_date", "end_hour"))
        .withColumn("read_date", explode(padded_dates))
        .join(station_days, list(DAY_KEY), "left_semi")
        .select(*_STORM_KEY, "end_date", "first", "last")
        .distinct()
    )


def _get_readings_for_rebuild(
    log: ReadingLog, station_days: DataFrame, storms: DataFrame
) -> tuple[DataFrame, DateFilters]:
    """Return the latest readings on the station-days or within the storms, and filters for their dates."""
    day_spans = station_days.select(
        *DAY_KEY, to_clock_hour(hour="100"), to_clock_hour(hour="2400")
    )
    storm_spans = storms.selectExpr(
        "station", "explode(sequence(start_date, end_date))", "first", "last"
    )
    spans = day_spans.union(storm_spans).toDF(
        "span_station", "span_date", "first", "last"
    )
    span_keys = spans.selectExpr("span_station AS station", "span_date AS read_date")
    date_filters = DateFilters.of(span_keys, "read_date")
    same_station_day = expr("station = span_station AND read_date = span_date")
    join_condition = same_station_day & to_clock_hour().between(
        col("first"), col("last")
    )
    return (
        log.on_days(span_keys, date_filters).join(spans, join_condition, "left_semi"),
        date_filters,
    )


def update_storms(warehouse: Warehouse, messages: DataFrame) -> list[Change]:
    """Recompute the storms within ``STORM_GAP_HOURS`` of any station-day in the batch.

    All other storms are too far from those days, and from the affected storms, to merge with them.
    """
    log = ReadingLog(warehouse, STORMS, messages)
    affected_storms = warehouse.read(STORMS)
    readings = log.fresh
    date_filters = DateFilters([])
    if warehouse.has(STORMS):
        station_days = log.fresh.select(*DAY_KEY).distinct()
        affected_storms = _get_affected_storms(warehouse, station_days)
        readings, date_filters = _get_readings_for_rebuild(
            log, station_days, affected_storms
        )
    storms = materialize(group_into_storms(wet_hours(readings)))
    return [
        log.append,
        Merge(
            STORMS,
            storms,
            affected_storms.select(*_STORM_KEY),
            date_filters.days("end_date"),
        ),
    ]


def update_coverage(warehouse: Warehouse, messages: DataFrame) -> list[Change]:
    """Recompute coverage for each station-month in the batch from its stored and new readings."""
    log = ReadingLog(warehouse, COVERAGE, messages)
    station_months = materialize(log.fresh.select(*MONTH_KEY).distinct())
    date_filters = DateFilters.of(station_months)
    stored_readings = materialize(
        prefiltered_join(
            warehouse.read(HOURLY, date_filters.months()),
            station_months,
            MONTH_KEY,
            "left_semi",
        )
    )
    coverage = monthly_coverage(
        upsert_readings(
            stored_readings, log.current(station_months, date_filters.months())
        )
    )
    return [log.append, Merge(COVERAGE, coverage, station_months, date_filters.years())]
