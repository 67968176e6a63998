"""Test that appends and streams produce the same derived tables as a full rebuild. Malformed lines are synthetic."""

import datetime as dt

import pytest

from rainledger import schemas
from rainledger.plans import corrections, dimensions, records, summaries
from rainledger.plans.reports import month_report
from rainledger.sources.warehouse import Replace, Warehouse
from rainledger.streaming import runner
from rainledger.streaming.records import update_warehouse
from tests.builders import (
    STATION,
    frame,
    hour,
    make_feed_message,
    record_files,
    make_record_line,
    to_sorted_tuples,
)
from tests.builders import version as station_version

REFRESHED_TABLES = (
    schemas.HOURLY,
    schemas.DAILY,
    schemas.ORIGINAL_FLAGS,
    *schemas.WAREHOUSE_TABLES[6:],
)


def line(
    year: int, month: int, day: int = 1, flags: str = "  ", day_flag: str = " "
) -> str:
    return make_record_line(
        dt.date(year, month, day), [(100, month, flags)], (month, f"{day_flag} ")
    )


# Two complete years, a third with December missing, and one day that requires repair.
INITIAL_LINES = [
    *[line(year, month) for year in (1999, 2000, 2001) for month in range(1, 13)][:-1],
    line(2002, 1, 1, "[ "),
]
LANDED_FILES = {
    "spoils.dat": [
        line(2000, 5, 2, " Q"),
        line(2002, 1, 2, "a "),
        line(2002, 1, 3, "A ", "I"),
    ],
    "refused.dat": [line(1999, 5, 2, " Q"), "noise"],
    "completes.dat": [line(2001, 12), make_record_line(dt.date(2003, 1, 1), [])],
}


def read_refreshed_tables(warehouse: Warehouse) -> dict[str, list[tuple]]:
    return {
        table.name: to_sorted_tuples(warehouse.read(table))
        for table in REFRESHED_TABLES
    }


def rebuild_warehouse(warehouse: Warehouse, lines: list[str]) -> Warehouse:
    records.load_record_files(
        warehouse, record_files(warehouse.spark, {"all.txt": lines})
    )
    summaries.rebuild_summaries(warehouse)
    return warehouse


@pytest.fixture(scope="module")
def rebuilt(spark, tmp_path_factory):
    lines = [
        *INITIAL_LINES,
        *LANDED_FILES["spoils.dat"],
        *LANDED_FILES["completes.dat"],
    ]
    return read_refreshed_tables(
        rebuild_warehouse(
            Warehouse(spark, str(tmp_path_factory.mktemp("rebuilt"))), lines
        )
    )


def test_append_with_refresh_matches_rebuild_without_rewriting_fact_tables(
    spark, warehouse, tmp_path, rebuilt
):
    initial_version = rebuild_warehouse(warehouse, INITIAL_LINES).version
    initial_files = set((tmp_path / "warehouse").rglob("*.parquet"))
    for _ in range(2):
        records.append_record_files(
            warehouse, record_files(spark, LANDED_FILES), refresh=True
        )
        assert read_refreshed_tables(warehouse) == rebuilt
    assert warehouse.version == initial_version + 2
    rewritten_partitions = {file.parent for file in initial_files if not file.exists()}
    assert {partition.parent.name for partition in rewritten_partitions} == {
        table.name for table in schemas.SUMMARY_TABLES
    }
    assert {partition.name for partition in rewritten_partitions} == {
        "year=2000",
        "year=2002",
    }
    columns = "period days_added error_days repaired_days cov_flag complete_h amount_d year_amount_d".split()
    assert to_sorted_tuples(
        month_report(warehouse).filter("days_added > 0"), *columns
    ) == [
        ("2000-05", 1, 1, 1, "P", False, None, None),
        ("2001-12", 1, 0, 0, "F", True, 12, 78),
        ("2002-01", 2, 3, 2, "F", False, None, None),
        ("2003-01", 1, 0, 0, None, False, 10, None),
    ]


def test_next_append_refreshes_pending_months_after_restart(spark, warehouse, rebuilt):
    first_file, *other_files = LANDED_FILES
    records.append_record_files(
        rebuild_warehouse(warehouse, INITIAL_LINES),
        record_files(spark, {first_file: LANDED_FILES[first_file]}),
    )
    assert (STATION, 2000, 78, 1) in to_sorted_tuples(
        warehouse.read(schemas.YEARLY_TOTALS_FROM_DAILY)
    )
    reopened = Warehouse(spark, warehouse.root)
    records.append_record_files(
        reopened,
        record_files(spark, {name: LANDED_FILES[name] for name in other_files}),
        refresh=True,
    )
    assert read_refreshed_tables(reopened) == rebuilt
    version = reopened.version
    records.refresh_appended(reopened)
    assert reopened.version == version


def test_stream_retracts_rows_derived_from_superseded_lines(spark, warehouse, rebuilt):
    def process_batch(
        batch_id: int, first_line_id: int, lines: list[str]
    ) -> list[tuple]:
        batch_df = frame(
            spark,
            schemas.RECORD_LINES,
            [(n, "a.dat", text) for n, text in enumerate(lines, first_line_id)],
        )
        runner.apply_batch(warehouse, "test", update_warehouse, batch_df, batch_id)
        return to_sorted_tuples(
            warehouse.read(schemas.YEARLY_TOTALS_FROM_DAILY), "year"
        )

    superseded_lines = [
        line(1999, 3, 1, "aQ"),
        line(2000, 5, 2),
        line(2003, 1, 1, "{ ", "I"),
    ]
    assert process_batch(0, 100, [*INITIAL_LINES, *superseded_lines]) == [(2000,)]
    assert process_batch(
        1,
        200,
        [line(1999, 3), *LANDED_FILES["spoils.dat"], *LANDED_FILES["completes.dat"]],
    ) == [(1999,), (2001,)]
    assert process_batch(2, 0, superseded_lines) == [(1999,), (2001,)]
    assert read_refreshed_tables(warehouse) == rebuilt


def test_all_update_paths_add_new_stations_and_years_to_dimensions(spark, warehouse):
    def make_batch(station: str, year: int):
        return record_files(
            spark,
            {f"{year}.txt": [make_record_line(dt.date(year, 1, 1), station=station)]},
        )

    def read_dimensions() -> list[list[tuple]]:
        return [
            to_sorted_tuples(warehouse.read(table))
            for table in (schemas.STATION, schemas.AMBIGUOUS_STATIONS, schemas.DATE)
        ]

    history = [
        *map(station_version, [STATION, "020001", "020002", "020003"]),
        station_version("020001", lat=1.0),
    ]
    records.load_record_files(warehouse, make_batch(STATION, 1999))
    warehouse.commit(
        Replace(schemas.STATION_HISTORY, frame(spark, schemas.STATION_HISTORY, history))
    )
    warehouse.commit(
        *dimensions.plan_station_tables(warehouse),
        dimensions.plan_date_table(warehouse),
    )

    records.append_record_files(warehouse, make_batch("020001", 2001), refresh=True)
    runner.apply_batch(
        warehouse, "test", update_warehouse, make_batch("020001", 2000), 0
    )
    reading = hour(1, station="020002", start=dt.date(2003, 5, 1))
    corrections.refresh_repaired_days(
        warehouse, frame(spark, schemas.HOURLY_FEED, [make_feed_message(1, reading)])
    )
    stations, ambiguous_stations, dates = read_dimensions()
    assert [row[0] for row in stations] == [STATION, "020001", "020001", "020002"]
    assert (ambiguous_stations, dates[-1][1]) == ([("020001", 2)], "2003-12-31")
    warehouse.commit(
        *dimensions.plan_station_tables(warehouse),
        dimensions.plan_date_table(warehouse),
    )
    assert read_dimensions() == [stations, ambiguous_stations, dates]
