"""Jobs that repair the stored daily flags and compute coverage and rainfall totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from rainledger.functions.calendar import date_to_period, period_to_year
from rainledger.functions.flags import REPAIRED_FLAG, is_error_day
from rainledger.operators import repair, totals
from rainledger.operators.coverage import monthly_coverage
from rainledger.operators.selection import Range, in_ranges, select_hourly_range
from rainledger.operators.sifting import (
    prefilter_by_keys_or_condition,
    prefiltered_join,
)
from rainledger.operators.skew import disable_broadcast
from rainledger.plans.dimensions import plan_dimension_updates
from rainledger.plans.tables import append_table, replace_table
from rainledger.schemas import (
    COVERAGE,
    DAILY,
    DAILY_ERROR_DAYS,
    DAY_KEY,
    HOURLY,
    HOURLY_ERROR_DAYS,
    MARKER_DAYS,
    MISMATCH_DAYS,
    MONTH_KEY,
    MONTHLY_TOTALS_FROM_DAILY,
    MONTHLY_TOTALS_FROM_HOURLY,
    ORIGINAL_FLAGS,
    YEARLY_TOTALS_FROM_DAILY,
    YEARLY_TOTALS_FROM_HOURLY,
    Table,
)
from rainledger.scratch import materialize, scratch_scope
from rainledger.sources.pruning import DateFilters
from rainledger.sources.warehouse import (
    Append,
    Change,
    Merge,
    Pending,
    Replace,
    Warehouse,
)


def read_station_months(
    warehouse: Warehouse, months: DataFrame, period_filter: Column
) -> list[DataFrame]:
    """Return the hourly and daily rows of the given station-months, scanning each table once.

    The third DataFrame holds every hourly row that a reading in those months could replace,
    including rows stored under the wrong period.
    """
    has_wrong_period = col("period") != date_to_period("read_date")
    hourly = prefilter_by_keys_or_condition(
        warehouse.read(HOURLY, period_filter), months, MONTH_KEY, has_wrong_period
    )
    hourly = materialize(
        hourly.join(
            disable_broadcast(months.withColumn("wanted", lit(True))),
            list(MONTH_KEY),
            "left",
        )
    )
    daily = materialize(
        prefiltered_join(
            warehouse.read(DAILY, period_filter), months, MONTH_KEY, "left_semi"
        )
    )
    return [hourly.filter("wanted").drop("wanted"), daily, hourly.drop("wanted")]


def restore_original_flags(warehouse: Warehouse, daily: DataFrame) -> DataFrame:
    """Return the stored daily rows with their pre-repair flags restored."""
    if not warehouse.has(ORIGINAL_FLAGS):
        return daily
    original_flags = warehouse.read(ORIGINAL_FLAGS).withColumn(
        "was_repaired", lit(True)
    )
    joined = prefiltered_join(daily, original_flags, DAY_KEY, "left")
    return joined.withColumn(
        "flag1", expr("if(was_repaired, sent_flag, flag1)")
    ).select(*daily.columns)


def plan_repair_log_cleanup(
    warehouse: Warehouse, reloaded_keys: DataFrame
) -> list[Change]:
    """Plan the deletion of repair log entries for station-days or station-months whose daily rows are reloaded."""
    return (
        [Merge(ORIGINAL_FLAGS, warehouse.read(ORIGINAL_FLAGS).limit(0), reloaded_keys)]
        if warehouse.has(ORIGINAL_FLAGS)
        else []
    )


def repaired_days(hourly: DataFrame, raw_daily: DataFrame) -> dict[Table, DataFrame]:
    """Return the repaired daily rows, the four error tables and the overwritten flags. Scans ``hourly`` once.

    The audit tables only need days with an error flag or a repair-relevant hour, so those are materialized once too.
    """
    relevant_hours = materialize(repair.filter_repair_relevant_hours(hourly))
    candidate_days = materialize(
        prefilter_by_keys_or_condition(
            raw_daily, relevant_hours, DAY_KEY, is_error_day()
        )
    )
    mismatches = materialize(repair.flag_mismatches(relevant_hours, candidate_days))
    overwritten_days = candidate_days.join(
        disable_broadcast(mismatches), list(DAY_KEY), "left_semi"
    )
    return {
        DAILY: repair.repair_daily_flags(relevant_hours, raw_daily),
        DAILY_ERROR_DAYS: repair.daily_error_days(candidate_days),
        HOURLY_ERROR_DAYS: repair.hourly_error_days(relevant_hours),
        MARKER_DAYS: repair.accumulation_marker_counts(relevant_hours),
        MISMATCH_DAYS: mismatches,
        ORIGINAL_FLAGS: overwritten_days.withColumnRenamed("flag1", "sent_flag"),
    }


def plan_repair_tables(warehouse: Warehouse) -> list[Change]:
    """Plan an upsert of the daily rows whose flag must change, and rebuild the audit tables from pre-repair flags.

    Earlier repairs that no longer apply are reverted. The repair is idempotent.
    """
    stored_daily = warehouse.read(DAILY)
    raw_daily = restore_original_flags(warehouse, stored_daily)
    audit_tables = repaired_days(warehouse.read(HOURLY), raw_daily)
    del audit_tables[DAILY]
    updates = (
        audit_tables[ORIGINAL_FLAGS]
        .withColumn("flag1", lit(REPAIRED_FLAG))
        .select(*DAILY.columns)
    )
    if warehouse.has(ORIGINAL_FLAGS):
        key = list(DAY_KEY)
        previous_repairs = warehouse.read(ORIGINAL_FLAGS)
        reverted = raw_daily.join(
            previous_repairs.join(audit_tables[MISMATCH_DAYS], key, "left_anti"),
            key,
            "left_semi",
        )
        updates = updates.join(previous_repairs, key, "left_anti").unionByName(reverted)
    return [
        Merge(DAILY, updates),
        *(Replace(table, df) for table, df in audit_tables.items()),
    ]


@scratch_scope()
def repair_daily_table(warehouse: Warehouse) -> DataFrame:
    """Set the missing error flags in the stored daily table, and write the audit tables in the same commit."""
    warehouse.commit(*plan_repair_tables(warehouse))
    return warehouse.read(DAILY)


def build_monthly_coverage(warehouse: Warehouse) -> DataFrame:
    """Store the coverage of every station-month."""
    return replace_table(warehouse, COVERAGE, monthly_coverage(warehouse.read(HOURLY)))


def coverage_over_range(
    warehouse: Warehouse, stations: Range, periods: Range
) -> DataFrame:
    """Append the coverage of the requested station-months. Raises without writing if any is already stored."""
    range_filter = in_ranges(stations, periods)
    return append_table(
        warehouse, COVERAGE, monthly_coverage(warehouse.read(HOURLY, range_filter))
    )


def extract_hourly_range(
    warehouse: Warehouse, stations: Range, periods: Range
) -> DataFrame:
    """Return the stored hourly rows in the given ranges, sorted, reading only the matching month partitions."""
    return select_hourly_range(warehouse.read(HOURLY), stations, periods)


def _compute_months_from_days(warehouse: Warehouse) -> DataFrame:
    return totals.complete_months_after_repair(
        warehouse.read(HOURLY), warehouse.read(DAILY)
    )


def _compute_months_from_hours(warehouse: Warehouse) -> DataFrame:
    return totals.complete_months_hourly(warehouse.read(HOURLY))


def build_monthly_totals_from_days(warehouse: Warehouse) -> DataFrame:
    """Store the monthly totals from daily data. Flags are repaired first, whether or not a repair was persisted."""
    return replace_table(
        warehouse, MONTHLY_TOTALS_FROM_DAILY, _compute_months_from_days(warehouse)
    )


def build_monthly_totals_from_hours(warehouse: Warehouse) -> DataFrame:
    """Store the monthly totals from hourly data."""
    return replace_table(
        warehouse, MONTHLY_TOTALS_FROM_HOURLY, _compute_months_from_hours(warehouse)
    )


def build_yearly_totals_from_days(warehouse: Warehouse) -> DataFrame:
    """Store the totals of the years whose twelve months have complete daily data."""
    yearly_totals = totals.complete_years(_compute_months_from_days(warehouse))
    return replace_table(warehouse, YEARLY_TOTALS_FROM_DAILY, yearly_totals)


def build_yearly_totals_from_hours(warehouse: Warehouse) -> DataFrame:
    """Store the totals of the years whose twelve months have complete hourly data."""
    yearly_totals = totals.complete_years(_compute_months_from_hours(warehouse))
    return replace_table(warehouse, YEARLY_TOTALS_FROM_HOURLY, yearly_totals)


def plan_month_tables(warehouse: Warehouse) -> list[Change]:
    """Plan the coverage and both monthly totals with one hourly scan. The daily table must already be repaired."""
    hourly = materialize(totals.preaggregate_hours(warehouse.read(HOURLY)))
    daily = warehouse.read(DAILY)
    return [
        Replace(COVERAGE, monthly_coverage(hourly)),
        Replace(MONTHLY_TOTALS_FROM_HOURLY, totals.complete_months_hourly(hourly)),
        Replace(MONTHLY_TOTALS_FROM_DAILY, totals.complete_months_daily(daily)),
    ]


def plan_year_tables(warehouse: Warehouse) -> list[Change]:
    """Plan both yearly tables from the stored monthly totals, without rescanning the fact tables."""
    return [
        Replace(
            YEARLY_TOTALS_FROM_DAILY,
            totals.complete_years(warehouse.read(MONTHLY_TOTALS_FROM_DAILY)),
        ),
        Replace(
            YEARLY_TOTALS_FROM_HOURLY,
            totals.complete_years(warehouse.read(MONTHLY_TOTALS_FROM_HOURLY)),
        ),
    ]


@scratch_scope()
def rebuild_summaries(warehouse: Warehouse) -> None:
    """Repair the daily table, then fully rebuild the coverage table and all four totals tables."""
    repair_daily_table(warehouse)
    warehouse.commit(*plan_month_tables(warehouse))
    warehouse.commit(*plan_year_tables(warehouse))


def plan_incremental_refresh(
    warehouse: Warehouse, months: DataFrame, hourly: DataFrame, raw_daily: DataFrame
) -> list[Change | Pending]:
    """Plan the downstream updates for some station-months, given all their hourly and unrepaired daily rows.

    The first change writes their repaired daily rows. The rest update their audit tables, coverage and
    totals, the totals of their station-years, and any new stations and calendar days. If no other month
    has changed, the result matches a full rebuild.
    """
    date_filters = DateFilters.of(months)
    audit_tables = repaired_days(hourly, raw_daily)
    repaired_daily = materialize(audit_tables.pop(DAILY))
    changes = [
        Merge(DAILY, repaired_daily, months, date_filters.months()),
        *(
            Merge(table, df, months, date_filters.years())
            for table, df in audit_tables.items()
        ),
        *_plan_hourly_summaries(warehouse, months, date_filters, hourly),
        *_plan_daily_summaries(warehouse, months, date_filters, repaired_daily),
    ]
    return [
        *_filter_maintained_tables(warehouse, changes),
        lambda: plan_dimension_updates(warehouse, raw_daily),
    ]


def plan_station_day_upsert(
    warehouse: Warehouse, hourly: DataFrame, raw_daily: DataFrame, all_new: bool = False
) -> list[Change | Pending]:
    """Plan an upsert of whole, repaired station-days into the fact tables, and a refresh of downstream tables.

    Each day is repaired independently, so the daily and audit rows of other days are untouched. Coverage
    and totals are recomputed only for the affected station-months and station-years. With ``all_new``,
    the days are appended without scanning the day-level tables for rows to replace.
    """
    day_keys = raw_daily.select(*DAY_KEY)
    months = materialize(raw_daily.select(*MONTH_KEY).distinct())
    date_filters = DateFilters.of(months)

    def plan_upsert(table: Table, df: DataFrame) -> Change:
        partition_filter = (
            date_filters.years() if table.partition == "year" else date_filters.months()
        )
        return (
            Append(table, df)
            if all_new
            else Merge(table, df, day_keys, partition_filter)
        )

    def merge_with_stored_months(fact_table: Table, incoming: DataFrame) -> DataFrame:
        stored = prefiltered_join(
            warehouse.read(fact_table, date_filters.months()),
            months,
            MONTH_KEY,
            "left_semi",
        )
        unchanged = (
            stored
            if all_new
            else stored.join(disable_broadcast(day_keys), list(DAY_KEY), "left_anti")
        )
        return incoming.unionByName(materialize(unchanged))

    def plan_hourly_changes() -> list[Change]:
        return _filter_maintained_tables(
            warehouse,
            _plan_hourly_summaries(
                warehouse,
                months,
                date_filters,
                merge_with_stored_months(HOURLY, hourly),
            ),
        )

    def plan_daily_changes() -> list[Change]:
        tables = repaired_days(hourly, raw_daily)
        tables[DAILY] = materialize(tables[DAILY])
        summary_changes = _plan_daily_summaries(
            warehouse,
            months,
            date_filters,
            merge_with_stored_months(DAILY, tables[DAILY]),
        )
        return _filter_maintained_tables(
            warehouse,
            [
                *(plan_upsert(table, df) for table, df in tables.items()),
                *summary_changes,
            ],
        )

    return [
        plan_upsert(HOURLY, hourly),
        plan_hourly_changes,
        plan_daily_changes,
        lambda: plan_dimension_updates(warehouse, raw_daily),
    ]


@scratch_scope()
def refresh_summaries(
    warehouse: Warehouse, months: DataFrame, marks: dict[str, object] | None = None
) -> None:
    """Rerun the repair for the given stored station-months, and refresh their audit tables, coverage and totals."""
    months = materialize(months.select(*MONTH_KEY).distinct())
    hourly, daily, _ = read_station_months(
        warehouse, months, DateFilters.of(months).months()
    )
    raw_daily = materialize(restore_original_flags(warehouse, daily))
    warehouse.commit(
        *plan_incremental_refresh(warehouse, months, hourly, raw_daily), marks=marks
    )


def _plan_hourly_summaries(
    warehouse: Warehouse,
    months: DataFrame,
    date_filters: DateFilters,
    hourly: DataFrame,
) -> list[Change]:
    new_totals = totals.complete_months_hourly(hourly)
    totals_changes = _plan_totals_refresh(
        warehouse,
        MONTHLY_TOTALS_FROM_HOURLY,
        YEARLY_TOTALS_FROM_HOURLY,
        months,
        date_filters,
        new_totals,
    )
    return [
        Merge(COVERAGE, monthly_coverage(hourly), months, date_filters.years()),
        *totals_changes,
    ]


def _plan_daily_summaries(
    warehouse: Warehouse,
    months: DataFrame,
    date_filters: DateFilters,
    repaired_daily: DataFrame,
) -> list[Change]:
    new_totals = totals.complete_months_daily(repaired_daily)
    return _plan_totals_refresh(
        warehouse,
        MONTHLY_TOTALS_FROM_DAILY,
        YEARLY_TOTALS_FROM_DAILY,
        months,
        date_filters,
        new_totals,
    )


def _plan_totals_refresh(
    warehouse: Warehouse,
    month_table: Table,
    year_table: Table,
    months: DataFrame,
    date_filters: DateFilters,
    new_totals: DataFrame,
) -> list[Change]:
    """Replace the station-months' totals with ``new_totals``, and recompute their station-years from the monthly table."""
    new_totals = materialize(new_totals)
    years = months.select("station", period_to_year().alias("year")).distinct()
    unchanged_totals = (
        warehouse.read(month_table, date_filters.years())
        .withColumn("year", period_to_year())
        .join(disable_broadcast(years), years.columns, "left_semi")
        .join(disable_broadcast(months), list(MONTH_KEY), "left_anti")
    )
    yearly_totals = totals.complete_years(
        unchanged_totals.drop("year").unionByName(new_totals)
    )
    return [
        Merge(month_table, new_totals, months, date_filters.years()),
        Merge(year_table, yearly_totals, years, date_filters.years()),
    ]


def _filter_maintained_tables(
    warehouse: Warehouse, changes: list[Change]
) -> list[Change]:
    """Skip derived tables that were never built if facts already exist, as they would cover only the new data."""
    is_empty = not (warehouse.has(HOURLY) or warehouse.has(DAILY))
    return [
        change
        for change in changes
        if is_empty
        or change.table in (DAILY, ORIGINAL_FLAGS)
        or warehouse.has(change.table)
    ]
