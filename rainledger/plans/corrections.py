"""Jobs that apply a batch of feed messages to the warehouse tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from rainledger.operators.feed import (
    upsert_readings,
    get_changed_readings,
    invalid_messages,
    recompute_daily_totals,
    get_latest_valid_readings,
)
from rainledger.operators.sifting import prefiltered_join
from rainledger.operators.skew import disable_broadcast
from rainledger.operators.totals import complete_months_hourly
from rainledger.plans import summaries
from rainledger.schemas import (
    DAILY,
    DAILY_CHANGES,
    DAY_KEY,
    FEED_QUARANTINE,
    HOUR_KEY,
    HOURLY,
    HOURLY_CHANGES,
    MONTH_KEY,
    MONTHLY_TOTALS_FROM_HOURLY,
    TOTAL_CHANGES,
    Table,
)
from rainledger.scratch import materialize, scratch_scope
from rainledger.sources.pruning import DateFilters, build_period_filter
from rainledger.sources.warehouse import Change, Merge, Replace, Warehouse


def _plan_hourly_merge(
    existing: DataFrame, feed: DataFrame, readings: DataFrame, period_filter: Column
) -> list[Change]:
    changes = materialize(get_changed_readings(existing, readings))
    invalid = invalid_messages(feed)
    return [
        Merge(
            HOURLY,
            changes,
            changes.filter("outcome = 'updated'").select(*HOUR_KEY),
            period_filter,
        ),
        Merge(FEED_QUARANTINE, invalid, invalid.select("feed_id")),
        Replace(HOURLY_CHANGES, changes),
    ]


def _add_merge_outcome(
    warehouse: Warehouse, table: Table, changes_table: Table, period_filter: Column
) -> DataFrame:
    """Return the full table with each row's ``outcome``. Only rows matching ``period_filter`` are joined."""
    affected = prefiltered_join(
        warehouse.read(table, period_filter),
        warehouse.read(changes_table),
        table.key,
        "left",
    )
    all_rows = affected.unionByName(
        warehouse.read(table, ~period_filter), allowMissingColumns=True
    )
    return all_rows.selectExpr(
        *table.columns, "coalesce(outcome, 'unchanged') AS outcome"
    )


@scratch_scope()
def upsert_hourly_corrections(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Upsert the latest valid message for each hour into the hourly table and quarantine invalid ones.

    Returns the merged table with each row's ``outcome``: 'inserted', 'updated' or 'unchanged'.
    """
    readings = materialize(get_latest_valid_readings(feed))
    period_filter = build_period_filter(readings)
    warehouse.commit(
        *_plan_hourly_merge(
            warehouse.read(HOURLY, period_filter), feed, readings, period_filter
        )
    )
    return _add_merge_outcome(warehouse, HOURLY, HOURLY_CHANGES, period_filter)


@scratch_scope()
def refresh_repaired_days(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Merge the feed and refresh all data derived from the affected days in the same commit.

    Those days are re-aggregated from their hours and repaired again, so obsolete repairs are reverted.
    Only the affected months are read. Returns the daily table with each row's ``outcome``.
    """
    key_cols = list(MONTH_KEY)
    readings = materialize(get_latest_valid_readings(feed))
    months = materialize(readings.select(*key_cols).distinct())
    period_filter = build_period_filter(months)
    hourly, existing_daily, replaceable_hourly = summaries.read_station_months(
        warehouse, months, period_filter
    )
    hourly = materialize(upsert_readings(hourly, readings))
    affected_hours = prefiltered_join(hourly, readings, DAY_KEY, "left_semi")
    unrepaired_daily = materialize(
        recompute_daily_totals(
            summaries.restore_original_flags(warehouse, existing_daily), affected_hours
        )
    )
    daily_change, *derived_changes = summaries.plan_incremental_refresh(
        warehouse, months, hourly, unrepaired_daily
    )
    old_values = disable_broadcast(
        existing_daily.selectExpr(*DAY_KEY, "struct(amount, flag1) AS old")
    )
    outcomes = (
        daily_change.rows.join(old_values, list(DAY_KEY), "left")
        .filter("NOT old <=> struct(amount, flag1)")
        .selectExpr(*DAY_KEY, "if(old IS NULL, 'inserted', 'updated') AS outcome")
    )
    hourly_changes = _plan_hourly_merge(
        replaceable_hourly, feed, readings, period_filter
    )
    warehouse.commit(
        *hourly_changes,
        daily_change,
        *derived_changes,
        Replace(DAILY_CHANGES, outcomes),
    )
    return _add_merge_outcome(warehouse, DAILY, DAILY_CHANGES, period_filter)


@scratch_scope()
def refresh_monthly_totals(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Recompute the stored monthly totals from hourly data, only for station-months in the feed.

    The messages are applied on top of the stored hours, so the result is the same whether or not they
    have already been merged. Returns the totals that were 'added', 'removed' or 'changed'.
    """
    key_cols = list(MONTH_KEY)
    readings = materialize(get_latest_valid_readings(feed))
    date_filters = DateFilters.of(readings)
    months = readings.select(*key_cols).distinct()
    hourly = warehouse.read(HOURLY, date_filters.months()).join(
        months, key_cols, "left_semi"
    )
    old_totals = warehouse.read(MONTHLY_TOTALS_FROM_HOURLY, date_filters.years()).join(
        months, key_cols, "left_semi"
    )
    new_totals = complete_months_hourly(upsert_readings(hourly, readings))
    outcome_expr = """
        CASE
            WHEN old_units_flag IS NULL THEN 'added'
            WHEN new_units_flag IS NULL THEN 'removed'
            ELSE 'changed'
        END AS outcome
    """
    changes = materialize(
        old_totals.toDF(*key_cols, "old_amount", "old_units_flag")
        .join(
            new_totals.toDF(*key_cols, "new_amount", "new_units_flag"), key_cols, "full"
        )
        .filter("NOT (old_amount <=> new_amount AND old_units_flag <=> new_units_flag)")
        .selectExpr("*", outcome_expr)
    )
    upserts = changes.filter("outcome <> 'removed'").selectExpr(
        *key_cols, "new_amount AS amount", "new_units_flag AS units_flag"
    )
    stale_keys = changes.filter("outcome <> 'added'").select(*key_cols)
    warehouse.commit(
        Merge(MONTHLY_TOTALS_FROM_HOURLY, upserts, stale_keys, date_filters.years()),
        Replace(TOTAL_CHANGES, changes),
    )
    return warehouse.read(TOTAL_CHANGES)
