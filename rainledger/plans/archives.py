"""Jobs that ingest the compressed state-year archives."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, isnull, lit, when

from rainledger.functions.calendar import period_to_year
from rainledger.operators.archives import (
    ARCHIVE_YEARS,
    UnpackResult,
    get_file_identities,
    ingest_archives,
    is_archive,
    find_new_files,
)
from rainledger.operators.audit import FACT_TOTALS, fact_totals, reconcile_archives
from rainledger.operators.records import ingest_daily, ingest_hourly, stage_lines
from rainledger.operators.skew import disable_broadcast
from rainledger.plans.records import (
    StagedBatch,
    plan_fact_tables,
    refresh_appended,
    prepare_batch,
)
from rainledger.plans.summaries import plan_station_day_upsert
from rainledger.schemas import (
    ARCHIVE_QUARANTINE,
    ARCHIVE_RECONCILIATION,
    BACKFILL_LOG,
    DAILY,
    DAY_KEY,
    HOURLY,
    KNOWN_ARCHIVES,
    RECORD_QUARANTINE,
    UNREADABLE_ARCHIVES,
    YEAR_LINES,
)
from rainledger.scratch import materialize, scratch_scope
from rainledger.sources.pruning import collect_distinct_values, build_key_range_filter
from rainledger.sources.warehouse import Append, Replace, Warehouse

log = logging.getLogger(__name__)


def unpack_year_archives(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Write the archive lines as text, partitioned by year, and return them with their source metadata.

    Only the partitions of the unpacked years are overwritten.
    """
    _, lines, unreadable = ingest_archives(files)
    years = collect_distinct_values(lines, "year")
    warehouse.commit(
        Replace(YEAR_LINES, lines, years), Replace(UNREADABLE_ARCHIVES, unreadable)
    )
    return lines.select("year", "archive_id", "member", "line_no", "line")


@scratch_scope()
def load_archives(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Overwrite both fact tables with the archive records and return totals by state and year.

    The source lines are then reconciled with the stored rows. The yearly comparison is written to
    ``archive_reconciliation``, and unbalanced years are logged.
    """
    archives, staged, unreadable = ingest_archives(files, stage_lines)
    batch = prepare_batch(staged)
    fact_changes = plan_fact_tables(warehouse, batch.records, files)
    warehouse.commit(
        *fact_changes, batch.quarantines, Replace(UNREADABLE_ARCHIVES, unreadable)
    )
    hourly, daily = (
        warehouse.read(table).withColumn("year", period_to_year())
        for table in (HOURLY, DAILY)
    )
    report = reconcile_archives(archives, staged, hourly, daily, ARCHIVE_YEARS)
    warehouse.commit(Replace(ARCHIVE_RECONCILIATION, report))
    if (
        unbalanced := warehouse.read(ARCHIVE_RECONCILIATION)
        .filter("NOT balanced")
        .collect()
    ):
        log.warning(
            "Archives and tables differ in %s", sorted(row.year for row in unbalanced)
        )
    return (
        fact_totals(hourly, daily, ["state_code", "year", "station"])
        .groupBy("state_code", "year")
        .agg(
            count("*").alias("stations"),
            *(F.sum(name).alias(name) for name in FACT_TOTALS),
        )
    )


@scratch_scope()
def backfill_archives(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Backfill missing station-days from archives that have not been ingested yet.

    ``files`` may include processed files: only new ones are unpacked, and stored keys are read only for
    their months. A day already in either fact table is left unchanged, since it may have been corrected.
    A day with conflicting lines, in this or an earlier load, is excluded. Rows, repairs, summaries,
    dimensions, quarantines and the log are published in one commit, so retries are idempotent.

    Returns each new file's ``status``: 'loaded', 'resent', 'unreadable' or 'stray'. Its count of non-blank
    ``lines`` is the sum of ``lines_set_aside``, ``days_present`` and ``days_added``.
    """
    refresh_appended(warehouse)
    files = find_new_files(files, warehouse.read(KNOWN_ARCHIVES))
    attempt = warehouse.version + 1
    if not (new_files := files.filter("NOT seen")).isEmpty():
        unpacked = ingest_archives(files, stage_lines)
        batch = _deduplicate_with_quarantined_conflicts(warehouse, unpacked.lines)
        records = materialize(_filter_new_records(warehouse, batch.records))
        rejected = materialize(batch.rejected)
        warehouse.commit(
            *plan_station_day_upsert(
                warehouse, ingest_hourly(records), ingest_daily(records), all_new=True
            ),
            Append(ARCHIVE_QUARANTINE, rejected),
            Append(UNREADABLE_ARCHIVES, unpacked.unreadable),
            Append(KNOWN_ARCHIVES, get_file_identities(new_files)),
            Append(
                BACKFILL_LOG,
                _build_archive_outcomes(
                    new_files, unpacked, records, rejected
                ).withColumn("attempt", lit(attempt)),
            ),
        )
    return warehouse.read(BACKFILL_LOG, col("attempt") == attempt).drop("attempt")


def _deduplicate_with_quarantined_conflicts(
    warehouse: Warehouse, staged: DataFrame
) -> StagedBatch:
    """Deduplicate lines together with quarantined conflicts, so a late-arriving line cannot override one."""
    file_conflicts, archive_conflicts = (
        warehouse.read(quarantine, expr("reason = 'conflict'")).select("line")
        for quarantine in (RECORD_QUARANTINE, ARCHIVE_QUARANTINE)
    )
    conflicts = stage_lines(file_conflicts.union(archive_conflicts))
    return StagedBatch(
        staged,
        prepare_batch(staged.unionByName(conflicts, allowMissingColumns=True)).days,
    )


def _filter_new_records(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Return the records whose station-day is in neither fact table."""
    key_filter = build_key_range_filter(records, DAILY)
    daily, hourly = (
        warehouse.read(table, key_filter).select(*DAY_KEY) for table in (DAILY, HOURLY)
    )
    return records.join(
        disable_broadcast(daily.union(hourly).distinct()), list(DAY_KEY), "left_anti"
    )


def _build_archive_outcomes(
    files: DataFrame, unpacked: UnpackResult, added: DataFrame, rejected: DataFrame
) -> DataFrame:
    count_cols = "lines", "lines_set_aside", "days_added", "hours_added"
    counts = (
        unpacked.archives.selectExpr(
            "archive_id", *(f"0L AS {name}" for name in count_cols)
        )
        .union(unpacked.lines.selectExpr("archive_id", "1", "0", "0", "0"))
        .union(rejected.selectExpr("archive_id", "0", "1", "0", "0"))
        .union(
            added.selectExpr(
                "first_line.archive_id", "0", "0", "1", "length(groups) div 12"
            )
        )
        .groupBy("archive_id")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )
    status = (
        when(~is_archive(), "stray")
        .when(isnotnull("reason"), "unreadable")
        .when(isnull("lines"), "resent")
        .otherwise("loaded")
    )
    return (
        files.select("archive_id", "folder", "file_name")
        .join(counts, "archive_id", "left")
        .join(unpacked.unreadable.select("archive_id", "reason"), "archive_id", "left")
        .withColumn("status", status)
        .fillna(0, list(count_cols))
        .withColumn("days_present", expr("lines - lines_set_aside - days_added"))
    )
