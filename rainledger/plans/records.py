"""Jobs that bring day records into the hourly and daily tables."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull, lit

from rainledger.functions.calendar import date_to_period
from rainledger.operators import audit
from rainledger.operators.admission import admit_files
from rainledger.operators.archives import get_file_identities
from rainledger.operators.records import (
    RejectedLinesError,
    violates_constraints,
    has_flagged_reading,
    in_record_file,
    ingest_daily,
    ingest_hourly,
    rejected_lines,
    deduplicate_station_days,
    stage_lines,
    parse_staged_records,
)
from rainledger.operators.skew import broadcast_if_small, disable_broadcast
from rainledger.plans import summaries
from rainledger.schemas import (
    APPEND_LOG,
    APPENDED_MONTHS,
    ARCHIVE_QUARANTINE,
    DAILY,
    DAY_KEY,
    HOURLY,
    KNOWN_ARCHIVES,
    MONTH_KEY,
    RECORD_QUARANTINE,
    RELOADED_MONTHS,
    ORIGINAL_FLAGS,
)
from rainledger.scratch import materialize, scratch_scope
from rainledger.sources.landing import with_line_numbers
from rainledger.sources.pruning import build_period_filter
from rainledger.sources.warehouse import (
    Append,
    Change,
    Merge,
    Pending,
    Replace,
    Warehouse,
)

# The mark that lists the appends whose months still wait for their repair and summaries.
_PENDING_REFRESH_NAME = "unrefreshed appends"


@dataclass
class StagedBatch:
    """Checked lines, and what they say about each station-day."""

    staged: DataFrame
    days: DataFrame

    @property
    def records(self) -> DataFrame:
        """One record for each station-day that can be loaded."""
        return self.days.filter("agree")

    @cached_property
    def rejected(self) -> DataFrame:
        """The lines that are set aside. Finding them runs jobs that the fact tables need not wait for."""
        return with_line_numbers(rejected_lines(self.staged, self.days), self.staged)

    def quarantines(self) -> list[Change]:
        """The lines that are set aside, in one table for each kind of source that the delivery has."""
        origins = {"line_id": RECORD_QUARANTINE, "archive_id": ARCHIVE_QUARANTINE}
        return [
            Replace(table, self.rejected.filter(isnotnull(origin)))
            for origin, table in origins.items()
            if origin in self.staged.columns
        ]


def prepare_batch(staged: DataFrame, strict: bool = False) -> StagedBatch:
    """Settle staged lines once for both fact tables, and check the result before anything is written.

    With ``strict``, a malformed or conflicting line raises instead of being set aside.
    """
    days = materialize(
        deduplicate_station_days(staged).withColumn("broken", violates_constraints())
    )
    if examples := days.filter("broken").select(*DAY_KEY).take(3):
        raise audit.ConstraintViolationError(
            f"Records such as {[row.asDict() for row in examples]}"
        )
    delivery = StagedBatch(staged, days)
    if strict:
        offending = delivery.rejected.filter("reason <> 'repeat'").drop("line")
        if examples := offending.take(3):
            raise RejectedLinesError(
                f"Lines such as {[row.asDict() for row in examples]}"
            )
    return delivery


def plan_fact_tables(
    warehouse: Warehouse,
    records: DataFrame,
    archive_files: DataFrame | None = None,
    repair: bool = False,
) -> list[Change | Pending]:
    """Both fact tables, from one record per station-day. Records are shuffled before they become hours.

    With ``repair``, the daily rows are repaired on their way in, and the evidence is stored with them.
    From then on, only the ``archive_files`` that the records came from count as taken in.
    """
    sent = ingest_daily(records)

    def repaired() -> list[Change]:
        flagged = ingest_hourly(records.filter(has_flagged_reading()))
        return [
            Replace(table, rows)
            for table, rows in summaries.repaired_days(flagged, sent).items()
        ]

    hourly = ingest_hourly(records.repartitionByRange(HOURLY.partition, *DAY_KEY))
    daily = (
        [repaired]
        if repair
        else [Replace(DAILY, sent), *warehouse.emptied(ORIGINAL_FLAGS)]
    )
    known = warehouse.emptied(KNOWN_ARCHIVES)
    if archive_files is not None:
        known = [Replace(KNOWN_ARCHIVES, get_file_identities(archive_files))]
    return [
        Replace(HOURLY, hourly, ranged=True),
        *daily,
        *known,
        *warehouse.emptied(APPENDED_MONTHS),
    ]


@scratch_scope()
def load_record_files(
    warehouse: Warehouse, lines: DataFrame, strict: bool = False
) -> None:
    """Make the record files' lines the whole of both fact tables, so a retry never doubles them."""
    delivery = prepare_batch(stage_lines(lines.filter(in_record_file())), strict)
    warehouse.commit(
        *plan_fact_tables(warehouse, delivery.records), delivery.quarantines
    )


@scratch_scope()
def quarantine_record_lines(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Store the lines that a load would not take, without loading anything."""
    staged = stage_lines(lines.filter(in_record_file()))
    warehouse.commit(
        Replace(
            RECORD_QUARANTINE,
            StagedBatch(staged, deduplicate_station_days(staged)).rejected,
        )
    )
    return warehouse.read(RECORD_QUARANTINE)


def reconcile_load(
    warehouse: Warehouse, lines: DataFrame, expected: DataFrame | None = None
) -> DataFrame:
    """Compare a count of the files with the stored fact tables, and with control totals if given."""
    source = audit.yearly_source_counts(lines)
    return audit.reconcile_counts(
        source, warehouse.read(HOURLY), warehouse.read(DAILY), expected
    )


@scratch_scope()
def append_record_files(
    warehouse: Warehouse, lines: DataFrame, refresh: bool = False
) -> DataFrame:
    """Append each file whole or not at all, in landing order, and log what became of it.

    A file is refused as 'malformed' if a line is, or as 'duplicate' if it holds a station-day
    twice, or one that is stored or that an accepted earlier file brought. However many files there
    are, the stored keys are read once, and the rows and the log are published in one commit.

    With ``refresh``, that commit also repairs the new days and renews the summaries of their months,
    so no stop can come between the two. Without it, the months wait for :func:`refresh_appended`, or
    for the next append that refreshes.
    """
    if refresh:
        refresh_appended(warehouse)
    staged = stage_lines(lines.filter(in_record_file()))
    within = build_period_filter(
        staged.filter("fault IS NULL").select(
            date_to_period("read_date").alias("period")
        )
    )
    stored_daily, stored_hourly = (
        warehouse.read(table, within).select(*DAY_KEY) for table in (DAILY, HOURLY)
    )
    outcome = materialize(admit_files(staged, stored_daily.union(stored_hourly)))
    accepted = broadcast_if_small(
        outcome.filter("status = 'appended'").select("file_name")
    )
    records = parse_staged_records(staged.join(accepted, "file_name", "left_semi"))
    hourly = materialize(ingest_hourly(records))
    daily = materialize(ingest_daily(records))
    attempt = warehouse.version + 1
    months = daily.groupBy(*MONTH_KEY).agg(count("*").alias("days_added"))
    if refresh:
        facts = summaries.plan_station_day_upsert(
            warehouse, hourly, daily, all_new=True
        )
        waiting = []
    else:
        facts = [Append(HOURLY, hourly), Append(DAILY, daily)]
        waiting = [*warehouse.mark(_PENDING_REFRESH_NAME, []), attempt]
    warehouse.commit(
        *facts,
        Append(APPEND_LOG, outcome.withColumn("attempt", lit(attempt))),
        Append(APPENDED_MONTHS, months.withColumn("attempt", lit(attempt))),
        marks={_PENDING_REFRESH_NAME: waiting},
    )
    return warehouse.read(APPEND_LOG).filter(col("attempt") == attempt).drop("attempt")


def refresh_appended(warehouse: Warehouse) -> None:
    """Repair and summarise the station-months that were appended to without a refresh, if there are any."""
    if waiting := warehouse.mark(_PENDING_REFRESH_NAME):
        months = warehouse.read(APPENDED_MONTHS, col("attempt").isin(waiting))
        summaries.refresh_summaries(
            warehouse, months, marks={_PENDING_REFRESH_NAME: []}
        )


@scratch_scope()
def reload_station_months(
    warehouse: Warehouse, lines: DataFrame, refresh: bool = False
) -> DataFrame:
    """Replace every station-month that the delivery has a record for, in both fact tables.

    With ``refresh``, the same commit repairs those months and renews their evidence and summaries.
    Returns rows and amounts per stored station-month, with its ``origin``: 'kept', 'replaced' or 'new'.
    """
    delivery = prepare_batch(stage_lines(lines.filter(in_record_file())))
    records, key = delivery.records, list(MONTH_KEY)
    months = materialize(records.select(*key).distinct())
    within = build_period_filter(months)
    before = audit.fact_totals(
        warehouse.read(HOURLY, within), warehouse.read(DAILY, within), key
    )
    origins = months.join(disable_broadcast(before), key, "left").selectExpr(
        *key, "if(day_rows IS NULL, 'new', 'replaced') AS origin"
    )
    hourly = ingest_hourly(records)
    daily = ingest_daily(records)
    if refresh:
        from_days = summaries.plan_incremental_refresh(warehouse, months, hourly, daily)
    else:
        from_days = [
            Merge(DAILY, daily, months, within),
            *summaries.plan_repair_log_cleanup(warehouse, months),
        ]
    warehouse.commit(
        Merge(HOURLY, hourly, months, within),
        *from_days,
        Merge(
            RECORD_QUARANTINE,
            delivery.rejected,
            delivery.staged.select("file_name").distinct(),
        ),
        Replace(RELOADED_MONTHS, origins),
    )
    after = audit.fact_totals(warehouse.read(HOURLY), warehouse.read(DAILY), key)
    return after.join(
        disable_broadcast(warehouse.read(RELOADED_MONTHS)), key, "left"
    ).selectExpr(*key, "coalesce(origin, 'kept') AS origin", *audit.FACT_TOTALS)
