"""Tests for batch jobs on warehouse tables: loading, rejection and resumption. Malformed lines are synthetic."""

import datetime as dt
import random

import pytest

from rainledger import schemas
from rainledger.operators.audit import ConstraintViolationError
from rainledger.operators.records import RejectedLinesError
from rainledger.operators.totals import complete_months_hourly
from rainledger.plans import build, corrections, records, summaries
from rainledger.schemas import DAILY, HOURLY, HOURLY_FEED
from rainledger.sources import landing
from rainledger.sources.tables import read_table, table_path
from rainledger.sources.warehouse import Replace, Warehouse
from tests.builders import (
    BASE_DATE,
    STATION,
    day,
    parse_flagged_hours,
    frame,
    make_history_line,
    hour,
    make_feed_message,
    record_files,
    make_record_line,
    to_sorted_tuples,
)


def line_of(number: int, amount: int = 10) -> str:
    """Build a record line for the ``number``-th day of 1999."""
    return make_record_line(
        BASE_DATE + dt.timedelta(number - 1), [(100, amount, "  ")], (amount, "  ")
    )


def read_stored_days(warehouse) -> list[tuple]:
    hourly, daily = (
        to_sorted_tuples(warehouse.read(t), "dayofyear(read_date)", "amount")
        for t in (HOURLY, DAILY)
    )
    assert hourly == daily
    return daily


def test_load_is_idempotent(spark, warehouse):
    files = {
        "1999.txt": [line_of(1), "noise", line_of(2)],
        "b.dat": [line_of(2, 7)],
        "c.bak": [line_of(3)],
    }
    for _ in range(2):
        records.load_record_files(warehouse, record_files(spark, files))
    assert read_stored_days(warehouse) == [(1, 10)]
    assert to_sorted_tuples(warehouse.read(schemas.RECORD_QUARANTINE)) == [
        (2, "1999.txt", "station", "noise"),
        (3, "1999.txt", "conflict", line_of(2)),
        (4, "b.dat", "conflict", line_of(2, 7)),
    ]


def test_strict_load_tolerates_only_exact_duplicates(spark, warehouse):
    records.load_record_files(
        warehouse, record_files(spark, {"a.txt": [line_of(1)] * 2}), strict=True
    )
    for bad_line in ("noise", line_of(2, 7)):
        with pytest.raises(RejectedLinesError):
            records.load_record_files(
                warehouse, record_files(spark, {"a.txt": [line_of(2), bad_line]}), True
            )
    assert read_stored_days(warehouse) == [(1, 10)]


def test_reconciliation_reports_late_records_and_control_totals(spark, warehouse):
    lines = record_files(
        spark, {"1999.txt": [line_of(1)], "3240jan2000.dat": [line_of(365)]}
    )
    records.load_record_files(warehouse, lines)
    control_totals = frame(
        spark,
        "year int, day_count bigint, hour_count bigint",
        [(1998, 1, 1), (1999, 2, 2)],
    )
    report = records.reconcile_load(warehouse, lines, control_totals).filter(
        "year <= 2001"
    )
    assert to_sorted_tuples(report, "year", "day_diff", "balanced", "as_expected") == [
        (1998, 0, True, False),
        (1999, 1, False, True),
        (2000, -1, False, None),
        (2001, 0, True, None),
    ]


def test_rejected_file_does_not_block_later_files(spark, warehouse):
    # Each file overlaps the next by one day.
    lines = record_files(
        spark, {f"{n:03d}.dat": [line_of(n + 1), line_of(n + 2)] for n in range(70)}
    )
    results = to_sorted_tuples(records.append_record_files(warehouse, lines))
    assert [row[1:] for row in results] == [
        ("appended", 2, 2),
        ("duplicate", 0, 0),
    ] * 35
    rerun_df = records.append_record_files(warehouse, lines)
    assert to_sorted_tuples(rerun_df, "status") == [("duplicate",)] * 70
    assert read_stored_days(warehouse) == [(number, 10) for number in range(1, 71)]
    assert warehouse.read(schemas.APPEND_LOG).count() == 140


def test_bulk_append_uses_one_commit_and_matches_sequential_appends(spark, warehouse):
    rng = random.Random(7)
    files = {
        f"{999 - n}.dat": rng.choices(range(1, 330), k=rng.randint(1, 3))
        for n in range(400)
    }
    loaded_days, expected = set(), []
    for name, days in files.items():
        accepted = len(set(days) - loaded_days) == len(days)
        loaded_days.update(days if accepted else ())
        expected.append(
            (
                name,
                "appended" if accepted else "duplicate",
                accepted * len(days),
                accepted * len(days),
            )
        )
    lines = record_files(
        spark, {name: list(map(line_of, days)) for name, days in files.items()}
    )
    assert to_sorted_tuples(records.append_record_files(warehouse, lines)) == sorted(
        expected
    )
    assert read_stored_days(warehouse) == [
        (number, 10) for number in sorted(loaded_days)
    ]
    assert warehouse.version == 1


def test_append_treats_day_only_in_hourly_table_as_duplicate(spark, warehouse):
    warehouse.commit(Replace(HOURLY, frame(spark, HOURLY, [hour(5)])))
    lines = record_files(
        spark, {"a.dat": [line_of(1)], "b.dat": [line_of(2), "noise"], "c.dat": [""]}
    )
    assert to_sorted_tuples(
        records.append_record_files(warehouse, lines), "file_name", "status"
    ) == [
        ("a.dat", "duplicate"),
        ("b.dat", "malformed"),
        ("c.dat", "appended"),
    ]
    assert warehouse.read(DAILY).isEmpty()


def test_reload_overwrites_only_affected_months(spark, warehouse):
    records.load_record_files(
        warehouse, record_files(spark, {"a.txt": [*map(line_of, (1, 2, 32)), "noise"]})
    )
    new_lines = record_files(
        spark, {"b.dat": [line_of(3, 7), line_of(60, 7), "more noise"]}
    )
    report = records.reload_station_months(warehouse, new_lines)
    assert [origin for _, origin in to_sorted_tuples(report, "period", "origin")] == [
        "replaced",
        "kept",
        "new",
    ]
    records.reload_station_months(warehouse, new_lines)
    assert read_stored_days(warehouse) == [(3, 7), (32, 10), (60, 7)]
    assert to_sorted_tuples(warehouse.read(schemas.RECORD_QUARANTINE), "line") == [
        ("more noise",),
        ("noise",),
    ]


@pytest.mark.parametrize("at_once", [True, False])
def test_incremental_refresh_after_reload_matches_full_rebuild(
    spark, warehouse, at_once
):
    def make_month_line(year: int, month: int, flags: str = "  ") -> str:
        return make_record_line(
            dt.date(year, month, 1), [(100, month, flags)], (month, "  ")
        )

    def read_summaries() -> list[list[tuple]]:
        return [
            to_sorted_tuples(warehouse.read(table))
            for table in (DAILY, *schemas.WAREHOUSE_TABLES[6:])
        ]

    initial_lines = [
        make_month_line(year, month)
        for year in (1999, 2000, 2001)
        for month in range(1, 13)
    ][:-1]
    records.load_record_files(warehouse, record_files(spark, {"a.txt": initial_lines}))
    summaries.rebuild_summaries(warehouse)
    new_lines = record_files(
        spark, {"b.dat": [make_month_line(2000, 5, " Q"), make_month_line(2001, 12)]}
    )
    records.reload_station_months(warehouse, new_lines, refresh=at_once)
    if not at_once:
        summaries.refresh_summaries(warehouse, warehouse.read(schemas.RELOADED_MONTHS))
    assert to_sorted_tuples(
        warehouse.read(DAILY).filter("flag1 = 'P'"), "period", "amount"
    ) == [("2000-05", 5)]
    assert to_sorted_tuples(
        warehouse.read(schemas.YEARLY_TOTALS_FROM_DAILY), "year", "amount"
    ) == [(1999, 78), (2001, 78)]
    refreshed = read_summaries()
    summaries.rebuild_summaries(warehouse)
    assert read_summaries() == refreshed


def test_repair_writes_audit_tables_from_pre_repair_state(spark, warehouse):
    hourly = frame(spark, HOURLY, parse_flagged_hours("A/Q@1 [@25"))
    warehouse.commit(
        Replace(HOURLY, hourly), Replace(DAILY, frame(spark, DAILY, [day(BASE_DATE)]))
    )
    assert to_sorted_tuples(summaries.repair_daily_table(warehouse)) == [
        day(BASE_DATE, flag1="P")
    ]
    mismatches = warehouse.read(schemas.MISMATCH_DAYS)
    assert to_sorted_tuples(mismatches, "day(read_date)", "flag") == [
        (1, "F"),
        (1, "O"),
        (2, "F"),
    ]
    audit_tables = (
        schemas.DAILY_ERROR_DAYS,
        schemas.HOURLY_ERROR_DAYS,
        schemas.MARKER_DAYS,
    )
    assert [warehouse.read(table).count() for table in audit_tables] == [0, 2, 1]


def test_coverage_ranges_append_unless_they_overlap(spark, warehouse):
    warehouse.commit(
        Replace(HOURLY, frame(spark, HOURLY, [hour(1), hour(800), hour(1500)]))
    )
    assert to_sorted_tuples(
        summaries.coverage_over_range(warehouse, STATION, "1999-02"), "period"
    ) == [("1999-02",)]
    with pytest.raises(ConstraintViolationError):
        summaries.coverage_over_range(warehouse, STATION, ("1999-01", "1999-03"))
    assert summaries.coverage_over_range(
        warehouse, STATION, ("1999-03", "1999-01")
    ).isEmpty()
    summaries.coverage_over_range(warehouse, (STATION, None), ("1999-03", "z"))
    assert to_sorted_tuples(warehouse.read(schemas.COVERAGE), "period") == [
        ("1999-02",),
        ("1999-03",),
    ]


def test_corrections_are_idempotent_and_totals_match_full_rebuild(
    spark, warehouse, awkward_tables
):
    warehouse.adopt({HOURLY: table_path(awkward_tables, HOURLY)})
    feed = read_table(spark, awkward_tables, HOURLY_FEED)
    summaries.build_monthly_totals_from_hours(warehouse)
    assert not corrections.refresh_monthly_totals(warehouse, feed).isEmpty()
    merged = to_sorted_tuples(
        corrections.upsert_hourly_corrections(warehouse, feed).drop("outcome")
    )
    quarantined = to_sorted_tuples(warehouse.read(schemas.FEED_QUARANTINE))
    rerun_df = corrections.upsert_hourly_corrections(warehouse, feed)
    assert to_sorted_tuples(rerun_df) == [(*row, "unchanged") for row in merged]
    assert (
        to_sorted_tuples(warehouse.read(schemas.FEED_QUARANTINE)) == quarantined != []
    )
    assert corrections.refresh_monthly_totals(warehouse, feed).isEmpty()
    rebuilt = complete_months_hourly(warehouse.read(HOURLY))
    assert to_sorted_tuples(
        warehouse.read(schemas.MONTHLY_TOTALS_FROM_HOURLY)
    ) == to_sorted_tuples(rebuilt)


def test_corrections_revert_and_apply_repairs_matching_full_rebuild(spark, warehouse):
    dates = [BASE_DATE + dt.timedelta(n) for n in range(5)]
    hours = [
        hour(1, flag2="Q"),
        hour(2, 99999),
        hour(25, flag2="Q"),
        hour(49),
        hour(73, flag2="Q"),
    ]
    days = [
        day(dates[0], flag1=None),
        day(dates[1], flag1="I"),
        day(dates[2], 77),
        day(dates[3], 77),
    ]
    warehouse.commit(
        Replace(HOURLY, frame(spark, HOURLY, hours)),
        Replace(DAILY, frame(spark, DAILY, days)),
    )
    summaries.rebuild_summaries(warehouse)
    updates = [hour(1, -3), hour(25), hour(49, flag1="["), hour(97, None, units="HT")]
    feed = frame(
        spark,
        HOURLY_FEED,
        [make_feed_message(number, row) for number, row in enumerate(updates)],
    )
    derived_tables = [*schemas.WAREHOUSE_TABLES[6:], DAILY, schemas.ORIGINAL_FLAGS]

    assert to_sorted_tuples(corrections.refresh_repaired_days(warehouse, feed)) == [
        (*day(dates[0], -3, None), "updated"),
        (*day(dates[1], 10, "I"), "unchanged"),
        (*day(dates[2], 10, "P"), "updated"),
        (*day(dates[3], 77, "P"), "unchanged"),
        (*day(dates[4], 0, units="HT"), "inserted"),
    ]
    refreshed = [to_sorted_tuples(warehouse.read(table)) for table in derived_tables]
    assert to_sorted_tuples(warehouse.read(schemas.MISMATCH_DAYS), "read_date") == [
        (dates[2],),
        (dates[3],),
    ]
    assert (
        to_sorted_tuples(corrections.refresh_repaired_days(warehouse, feed), "outcome")
        == [("unchanged",)] * 5
    )
    summaries.rebuild_summaries(warehouse)
    assert [
        to_sorted_tuples(warehouse.read(table)) for table in derived_tables
    ] == refreshed


def test_build_resumes_after_each_commit_without_rereading_source_files(
    spark, tmp_path, monkeypatch
):
    lines_1999 = [make_record_line(dt.date(1999, month, 1)) for month in range(1, 13)]
    (tmp_path / "records").mkdir()
    lines = [
        *lines_1999,
        make_record_line(dt.date(2000, 1, 1), [(100, 5, " Q")], station="990001"),
    ]
    (tmp_path / "records" / "1999.txt").write_text("\n".join(lines))
    (tmp_path / "history.txt").write_text(make_history_line(coop_id=STATION))
    states = frame(spark, schemas.STATE, [("01", "XX", "Made Up")])
    control_totals = frame(
        spark, schemas.CONTROL_TOTALS, [(1998, 0, 0), (1999, 12, 13)]
    )
    paths = [str(tmp_path / name) for name in ("records", "history.txt", "warehouse")]
    original_commit = Warehouse.commit

    def commit_and_interrupt(*args, **kwargs):
        original_commit(*args, **kwargs)
        monkeypatch.setattr(landing, "landed_lines", None)
        raise InterruptedError

    monkeypatch.setattr(Warehouse, "commit", commit_and_interrupt)
    for _ in range(2):
        with pytest.raises(InterruptedError):
            build.build_from_folders(spark, *paths, states, control_totals)
    monkeypatch.setattr(Warehouse, "commit", original_commit)
    report = build.build_from_folders(spark, *paths, states, control_totals)
    warehouse = Warehouse(spark, paths[2])
    resumed_stats = to_sorted_tuples(report.tables)

    assert (warehouse.version, report.unbalanced_years, report.years_off_controls) == (
        3,
        [1999, 2000],
        [1999],
    )
    assert {
        ("station_year_d", 1, 120),
        ("station_period_d", 12, 120),
        ("error_days_ha", 0, 0),
    } < set(resumed_stats)
    assert to_sorted_tuples(warehouse.read(schemas.STATE)) == to_sorted_tuples(states)
    assert to_sorted_tuples(warehouse.read(schemas.BUILD_AUDIT)) == [
        (1998, 0, 0, 0, 0, 0, 0, "balanced", 0, 0, 0),
        (1999, 12, 13, 12, 12, 0, -1, "unbalanced", 0, 0, 0),
        (2000, None, None, 1, 1, None, None, "unchecked", 1, 0, 1),
    ]
    monkeypatch.undo()
    assert (
        to_sorted_tuples(build.build_from_folders(spark, *paths, states).tables)
        == resumed_stats
    )
    assert (warehouse.version, warehouse.read(DAILY).filter("flag1 = 'P'").count()) == (
        6,
        1,
    )
