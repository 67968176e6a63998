"""Full warehouse build from compressed archives and text files."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from rainledger import schemas
from rainledger.operators import audit
from rainledger.operators.archives import ingest_archives
from rainledger.operators.records import in_record_file, stage_lines
from rainledger.plans import dimensions, records, summaries
from rainledger.plans.reports import compute_table_checks, year_report
from rainledger.sources import landing
from rainledger.sources.states import build_standard_states
from rainledger.sources.tables import create_literal_df
from rainledger.sources.warehouse import Change, Pending, Replace, Warehouse

log = logging.getLogger(__name__)

_PROGRESS = "build"


class BuildInputs(NamedTuple):
    """Inputs to a build. The line sources are callables because only the first step needs them."""

    record_lines: Callable[[], DataFrame]
    station_lines: Callable[[], DataFrame]
    states: DataFrame
    control_totals: DataFrame | None = None
    archive_files: DataFrame | None = None


class BuildReport(NamedTuple):
    """Per-table checks, per-year reports, and the years that failed reconciliation.

    ``unbalanced_years`` do not match the source counts from the archives and files.
    ``years_off_controls`` do not match the control totals.
    """

    tables: DataFrame
    years: DataFrame
    unbalanced_years: list[int]
    years_off_controls: list[int]


def build_from_folders(
    spark: SparkSession,
    record_folder: str,
    history_path: str,
    output: str,
    states: DataFrame | None = None,
    control_totals: DataFrame | None = None,
    strict: bool = False,
    archive_folder: str | None = None,
) -> BuildReport:
    """Build the warehouse at ``output`` from record files, a station history file and optional archives.

    ``states`` defaults to the standard list. With ``control_totals`` (year, day_count, hour_count), the
    yearly ``build_audit`` is also written. An interrupted build resumes unless an input has changed.
    """
    inputs = BuildInputs(
        partial(landing.scan_record_files, spark, record_folder),
        partial(landing.scan_history_file, spark, history_path),
        build_standard_states(spark) if states is None else states,
        control_totals,
        (
            None
            if archive_folder is None
            else landing.scan_archive_files(spark, archive_folder)
        ),
    )
    input_dfs = (
        df
        for df in (inputs.states, control_totals, inputs.archive_files)
        if df is not None
    )
    fingerprints = [
        landing.compute_listing_fingerprint(spark, record_folder, history_path),
        *map(landing.fingerprint, input_dfs),
    ]
    return build_warehouse(
        Warehouse(spark, output), inputs, "/".join([*fingerprints, str(strict)]), strict
    )


def build_warehouse(
    warehouse: Warehouse, inputs: BuildInputs, build_id: str = "", strict: bool = False
) -> BuildReport:
    """Load, repair, summarise and validate, overwriting all tables. Rows of unbalanced years are kept.

    Archives and files form one batch: a station-day is loaded once if its lines agree across both, and
    neither source overwrites the other's rows for a year. With ``strict``, any line or archive that
    would be quarantined fails the build before anything is published.

    Each step commits its tables together with a checkpoint. After an interruption, a call with the
    same ``build_id`` resumes at the first unfinished step; after success it starts a new build.
    """
    steps = {
        "load and repair": lambda: _load(warehouse, inputs, strict),
        "summarise": lambda: _summarise(warehouse),
        "total and report years": lambda: _plan_year_tables(
            warehouse, inputs.control_totals
        ),
    }
    completed = warehouse.mark(_PROGRESS, {}).get(build_id, [])
    for name, plan_step in steps.items():
        if name in completed:
            log.info("Step '%s' is already done", name)
            continue
        log.info("Step '%s'", name)
        completed = [*completed, name]
        warehouse.commit(
            plan_step,
            marks={
                _PROGRESS: (
                    {build_id: completed} if len(completed) < len(steps) else None
                )
            },
        )

    def collect_years(table: schemas.Table, condition: str) -> list[int]:
        return sorted(
            row.year for row in warehouse.read(table).filter(condition).collect()
        )

    return BuildReport(
        compute_table_checks(warehouse),
        warehouse.read(schemas.YEAR_REPORT),
        collect_years(schemas.YEAR_REPORT, "NOT balanced"),
        collect_years(schemas.BUILD_AUDIT, "status = 'unbalanced'"),
    )


def _load(warehouse: Warehouse, inputs: BuildInputs, strict: bool) -> list[Pending]:
    if inputs.control_totals is not None:
        audit.validate_constraints(inputs.control_totals, schemas.CONTROL_TOTALS)
    return [
        lambda: _load_records(warehouse, inputs, strict),
        lambda: dimensions.plan_history_tables(inputs.station_lines()),
        lambda: [dimensions.plan_state_table(inputs.states)],
    ]


def _load_records(
    warehouse: Warehouse, inputs: BuildInputs, strict: bool
) -> list[Change | Pending]:
    """Plan the repaired facts, quarantines and source counts. All source text is read and staged once."""
    staged = file_lines = stage_lines(inputs.record_lines().filter(in_record_file()))
    archive_lines, quarantine_changes = None, warehouse.emptied(
        schemas.ARCHIVE_QUARANTINE, schemas.UNREADABLE_ARCHIVES
    )
    if inputs.archive_files is not None:
        _, archive_lines, unreadable = ingest_archives(
            inputs.archive_files, stage_lines, strict
        )
        staged = file_lines.unionByName(archive_lines, allowMissingColumns=True)
        quarantine_changes = [Replace(schemas.UNREADABLE_ARCHIVES, unreadable)]
    batch = records.prepare_batch(staged, strict)
    return [
        *records.plan_fact_tables(
            warehouse, batch.records, inputs.archive_files, repair=True
        ),
        batch.quarantines,
        *quarantine_changes,
        lambda: [
            Replace(
                schemas.SOURCE_COUNTS, audit.counts_by_source(file_lines, archive_lines)
            )
        ],
    ]


def _summarise(warehouse: Warehouse) -> list[Pending]:
    reconciliation_inputs = map(
        warehouse.read, (schemas.SOURCE_COUNTS, schemas.HOURLY, schemas.DAILY)
    )
    return [
        lambda: summaries.plan_month_tables(warehouse),
        lambda: dimensions.plan_station_tables(warehouse),
        lambda: [dimensions.plan_date_table(warehouse)],
        lambda: [
            Replace(
                schemas.RECONCILIATION, audit.reconcile_counts(*reconciliation_inputs)
            )
        ],
    ]


def _plan_year_tables(
    warehouse: Warehouse, control_totals: DataFrame | None
) -> list[Pending]:
    return [
        lambda: summaries.plan_year_tables(warehouse),
        lambda: [Replace(schemas.YEAR_REPORT, year_report(warehouse))],
        lambda: _plan_yearly_audit(warehouse, control_totals),
    ]


def _plan_yearly_audit(
    warehouse: Warehouse, control_totals: DataFrame | None
) -> list[Change]:
    """Plan the yearly audit. Without control totals, only refresh an existing audit to avoid stale results."""
    if control_totals is None:
        if not warehouse.has(schemas.BUILD_AUDIT):
            return []
        control_totals = create_literal_df(
            warehouse.spark, [], schemas.CONTROL_TOTALS.schema
        )
    audit_inputs = map(
        warehouse.read, (schemas.HOURLY, schemas.DAILY, schemas.STATION, schemas.STATE)
    )
    return [
        Replace(schemas.BUILD_AUDIT, audit.audit_years(*audit_inputs, control_totals))
    ]
