"""Command-line interface with one subcommand per job.

Each subcommand is a function in this module. Its parameters after the Spark session become the
command-line arguments, and its docstring becomes the help text.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rainledger import schemas
from rainledger.operators.archives import archive_inventory
from rainledger.operators.selection import Range
from rainledger.plans import archives, corrections, dimensions, records, summaries
from rainledger.plans.build import build_from_folders
from rainledger.plans.export import export_record_files
from rainledger.plans.reports import month_report, compute_table_checks
from rainledger.queries.catalog import all_queries
from rainledger.scratch import scratch_scope
from rainledger.session import build_session
from rainledger.sources import landing
from rainledger.sources.tables import stream_parquet
from rainledger.sources.warehouse import Warehouse
from rainledger.streaming import monitoring, readings, runner
from rainledger.streaming.records import update_facts_from_text

FEED_STREAMS = {
    "health": monitoring.update_feed_health,
    "silences": monitoring.update_silences,
    "daily-totals": readings.update_daily_totals,
    "alerts": readings.update_alerts,
    "storms": readings.update_storms,
    "coverage": readings.update_coverage,
}


def _parse_range(text: str) -> Range:
    first, _, last = text.partition("..")
    return first, last or None


def _parse_choice(name: str, choices: dict):
    if name not in choices:
        raise SystemExit(f"'{name}' is not one of: {', '.join(choices)}")
    return choices[name]


def _read_optional_csv(
    spark: SparkSession, path: str | None, table: schemas.Table
) -> DataFrame | None:
    return (
        spark.read.csv(path, table.schema, header=True, mode="FAILFAST")
        if path
        else None
    )


def build(
    spark,
    warehouse,
    record_folder,
    history_file,
    archives=None,
    states=None,
    control_totals=None,
    strict=False,
):
    """Build all tables from record files and any archives, or resume a build. States and control totals are CSV."""
    optional_dfs = _read_optional_csv(spark, states, schemas.STATE), _read_optional_csv(
        spark, control_totals, schemas.CONTROL_TOTALS
    )
    report = build_from_folders(
        spark, record_folder, history_file, warehouse, *optional_dfs, strict, archives
    )
    if report.unbalanced_years:
        print("Years that differ from the sources:", *report.unbalanced_years)
    if report.years_off_controls:
        print("Years that differ from the control totals:", *report.years_off_controls)
    return report.tables


def load(spark, warehouse, record_folder, strict=False):
    """Truncate the fact tables and load them from a folder of record files."""
    lines = landing.scan_record_files(spark, record_folder)
    records.load_record_files(Warehouse(spark, warehouse), lines, strict)
    return records.reconcile_load(Warehouse(spark, warehouse), lines)


def reconcile(spark, warehouse, record_folder, control_totals=None):
    """Compare the fact tables with the files, and with a CSV of year, day_count, hour_count."""
    expected_totals = _read_optional_csv(spark, control_totals, schemas.CONTROL_TOTALS)
    lines = landing.scan_record_files(spark, record_folder)
    return records.reconcile_load(Warehouse(spark, warehouse), lines, expected_totals)


def append(spark, warehouse, record_folder, facts_only=False):
    """Append record files, accepting or rejecting each in full, and refresh the repairs and summaries."""
    lines = landing.scan_record_files(spark, record_folder)
    return records.append_record_files(
        Warehouse(spark, warehouse), lines, refresh=not facts_only
    )


def refresh(spark, warehouse):
    """Repair and summarise the months that were appended with --facts-only."""
    records.refresh_appended(Warehouse(spark, warehouse))


def reload(spark, warehouse, record_folder):
    """Overwrite the station-months present in the record files and refresh the derived tables."""
    lines = landing.scan_record_files(spark, record_folder)
    report = records.reload_station_months(
        Warehouse(spark, warehouse), lines, refresh=True
    )
    return report.filter("origin <> 'kept'")


def inventory(spark, archive_folder):
    """Check landed archives against the expected states and years, without opening them."""
    return archive_inventory(landing.list_files(spark, archive_folder))


def unpack(spark, warehouse, archive_folder):
    """Unpack archives into one folder of text files per year, and list the unreadable archives."""
    target = Warehouse(spark, warehouse)
    archives.unpack_year_archives(
        target, landing.scan_archive_files(spark, archive_folder)
    )
    return target.read(schemas.UNREADABLE_ARCHIVES)


def load_archives(spark, warehouse, archive_folder):
    """Truncate the fact tables and load them directly from the archives."""
    files = landing.scan_archive_files(spark, archive_folder)
    return archives.load_archives(Warehouse(spark, warehouse), files)


def backfill(spark, warehouse, archive_folder):
    """Backfill missing days from archives that landed since the last load, and refresh the derived tables."""
    return archives.backfill_archives(
        Warehouse(spark, warehouse), landing.scan_archive_files(spark, archive_folder)
    )


def history(spark, warehouse, history_file, merge=False):
    """Load a station history file, or merge it into the stored history, and rebuild the station master."""
    job = dimensions.merge_station_history if merge else dimensions.load_station_history
    job(Warehouse(spark, warehouse), landing.scan_history_file(spark, history_file))
    return dimensions.build_station_master(Warehouse(spark, warehouse))


def calendar(spark, warehouse, first_day, last_day):
    """Build the date dimension for a range of ISO dates."""
    date_bounds = map(dt.date.fromisoformat, (first_day, last_day))
    return dimensions.build_date_dimension(Warehouse(spark, warehouse), *date_bounds)


def repair(spark, warehouse):
    """Set the missing daily error flags, and list the reasons."""
    summaries.repair_daily_table(Warehouse(spark, warehouse))
    return Warehouse(spark, warehouse).read(schemas.MISMATCH_DAYS)


def coverage(spark, warehouse, stations=None, periods=None):
    """Rebuild the coverage table, or append the coverage of ranges given as FIRST..LAST."""
    if not (stations or periods):
        return summaries.build_monthly_coverage(Warehouse(spark, warehouse))
    ranges = _parse_range(stations or "000000..999999"), _parse_range(
        periods or "0001-01..9999-12"
    )
    return summaries.coverage_over_range(Warehouse(spark, warehouse), *ranges)


def summarise(spark, warehouse):
    """Repair the daily flags, then rebuild the coverage and the monthly and yearly totals."""
    summaries.rebuild_summaries(Warehouse(spark, warehouse))
    return compute_table_checks(Warehouse(spark, warehouse), schemas.SUMMARY_TABLES)


def correct(spark, warehouse, feed_folder):
    """Merge a Parquet batch of feed messages into the facts and summaries, and list the changed days."""
    feed = spark.read.schema(schemas.HOURLY_FEED.schema).parquet(feed_folder)
    day_outcomes = corrections.refresh_repaired_days(Warehouse(spark, warehouse), feed)
    return day_outcomes.filter("outcome <> 'unchanged'")


def extract(spark, warehouse, stations, periods):
    """Extract the hourly readings for a station and period, or for ranges given as FIRST..LAST."""
    return summaries.extract_hourly_range(
        Warehouse(spark, warehouse), _parse_range(stations), _parse_range(periods)
    )


def follow_records(spark, warehouse, record_folder, every=None, facts_only=False):
    """Stream incoming record files into the facts and summaries. Without --every, stop once caught up."""
    source = landing.stream_record_files(spark, record_folder)
    update_fn = partial(update_facts_from_text, refresh=not facts_only)
    runner.start(
        Warehouse(spark, warehouse), "records", source, update_fn, every
    ).awaitTermination()


def follow_feed(spark, warehouse, feed_folder, job, every=None):
    """Run a streaming job on the feed: health, silences, daily-totals, alerts, storms or coverage."""
    source = stream_parquet(spark, feed_folder, schemas.HOURLY_FEED)
    update_fn = _parse_choice(job, FEED_STREAMS)
    runner.start(
        Warehouse(spark, warehouse), job, source, update_fn, every
    ).awaitTermination()


def months(spark, warehouse):
    """Report the stored row counts, errors, repairs, coverage and totals for each station-month."""
    return month_report(Warehouse(spark, warehouse))


def table(spark, warehouse, name):
    """Read a warehouse table by name."""
    source = Warehouse(spark, warehouse)
    return source.read(_parse_choice(name, source.tables()))


def export(spark, warehouse):
    """Export the repaired facts as fixed-width record files, and list the days that do not fit the format."""
    export_record_files(Warehouse(spark, warehouse))
    return Warehouse(spark, warehouse).read(schemas.UNEXPORTED_DAYS)


def query(spark, name, table_folder):
    """Run a predefined query on a folder of NAME.parquet tables."""
    return _parse_choice(name, all_queries())(spark, table_folder)


COMMANDS: tuple[Callable[..., DataFrame | None], ...] = (
    build,
    load,
    reconcile,
    append,
    refresh,
    reload,
    inventory,
    unpack,
    load_archives,
    backfill,
    history,
    calendar,
    repair,
    coverage,
    summarise,
    correct,
    extract,
    follow_records,
    follow_feed,
    months,
    table,
    export,
    query,
)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rainledger", description="Rain-gauge jobs on Spark."
    )
    parser.add_argument("--master", help="Spark master, such as local[8]")
    parser.add_argument("--output", help="write the result to this new Parquet folder")
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        subparser = subcommands.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name)
            else:
                action = "store_true" if parameter.default is False else "store"
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}", action=action
                )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    arguments = vars(_build_parser().parse_args(argv))
    command, master, output = (
        arguments.pop(name) for name in ("command", "master", "output")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("rainledger").setLevel(logging.INFO)
    with scratch_scope():
        result = command(spark or build_session(master), **arguments)
        if result is not None and output:
            result.write.parquet(output)
        elif result is not None:
            result.show(50, truncate=False)
