"""Test that jobs reuse intermediate results instead of rescanning large tables. The rows are synthetic."""

import datetime as dt

import pytest

from rainledger import schemas
from rainledger.operators.coverage import monthly_coverage
from rainledger.operators.totals import complete_months_hourly
from rainledger.plans import corrections, summaries
from rainledger.schemas import DAILY, HOURLY, HOURLY_FEED
from rainledger.sources.warehouse import Replace
from tests.builders import (
    BASE_DATE,
    STATION,
    day,
    parse_flagged_hours,
    frame,
    hour,
    make_feed_message,
    to_sorted_tuples,
)

FEBRUARY = dt.date(1999, 2, 1)


@pytest.fixture
def readers_of(spark, monkeypatch):
    """Return a function that counts the subsequent writes, including scratch tables, that scan a given table."""
    df_class = type(spark.range(0))
    input_files_per_write = []
    original_write = df_class.write.fget

    def write_spy(df):
        input_files_per_write.append(" ".join(df.inputFiles()))
        return original_write(df)

    monkeypatch.setattr(df_class, "write", property(write_spy))
    return lambda table: sum(
        f"/{table.name}/" in files for files in input_files_per_write
    )


def store(warehouse, hourly_rows, daily_rows):
    spark = warehouse.spark
    warehouse.commit(
        Replace(HOURLY, frame(spark, HOURLY, hourly_rows)),
        Replace(DAILY, frame(spark, DAILY, daily_rows)),
    )


def test_repair_audit_tables_share_one_daily_scan_with_null_and_duplicate_keys(
    warehouse, readers_of
):
    null_station_row = (None, *day(BASE_DATE, flag1="I")[1:])
    daily_rows = [
        *[day(BASE_DATE, flag1=None)] * 2,
        day(FEBRUARY, flag1="I"),
        null_station_row,
    ]
    store(warehouse, [hour(1, flag2="Q"), (None, *hour(1, flag2="Q")[1:])], daily_rows)
    tables = summaries.repaired_days(warehouse.read(HOURLY), warehouse.read(DAILY))
    del tables[DAILY]
    assert readers_of(DAILY) == 1
    assert not any(
        f"/{DAILY.name}/" in path for df in tables.values() for path in df.inputFiles()
    )
    assert to_sorted_tuples(tables[schemas.DAILY_ERROR_DAYS]) == [
        (None, BASE_DATE),
        (STATION, FEBRUARY),
    ]
    assert to_sorted_tuples(tables[schemas.MISMATCH_DAYS]) == [
        (None, BASE_DATE, "F"),
        (STATION, BASE_DATE, "F"),
    ]
    assert (
        to_sorted_tuples(tables[schemas.ORIGINAL_FLAGS], "read_date", "sent_flag")
        == [(BASE_DATE, None)] * 2
    )


def test_corrections_reuse_selected_hours_including_rows_with_wrong_period(
    spark, warehouse, readers_of
):
    store(warehouse, [hour(1), (*hour(2)[:-1], "1999-02")], [day(BASE_DATE)])
    incoming_rows = [hour(1), hour(2, 7), hour(3, station="020001", start=FEBRUARY)]
    corrections.refresh_repaired_days(
        warehouse,
        frame(
            spark,
            HOURLY_FEED,
            [make_feed_message(*row) for row in enumerate(incoming_rows)],
        ),
    )
    changes_df = warehouse.read(schemas.HOURLY_CHANGES)
    assert to_sorted_tuples(changes_df, "read_hour", "outcome") == [
        (200, "updated"),
        (300, "inserted"),
    ]
    # One scan selects the affected months and the other rewrites the table.
    assert readers_of(HOURLY) == 2


EDGE_CASE_HOURS = [
    *parse_flagged_hours("[@1 ]@5 ./Q@7 ./Q@7 a@9 a@9 A/Q@12 .@13"),
    *[hour(1, 2**31 - 1, None, None, start=FEBRUARY)] * 2,
    hour(2, -3, units=None, start=FEBRUARY),
    (None, *hour(1, None)[1:]),
]


@pytest.mark.parametrize("hours", [EDGE_CASE_HOURS, []])
def test_coverage_and_monthly_totals_share_one_hourly_scan(
    warehouse, readers_of, hours
):
    store(warehouse, hours, [])
    warehouse.commit(*summaries.plan_month_tables(warehouse))
    assert readers_of(HOURLY) <= 1
    hourly_df = warehouse.read(HOURLY)
    assert to_sorted_tuples(warehouse.read(schemas.COVERAGE)) == to_sorted_tuples(
        monthly_coverage(hourly_df)
    )
    assert to_sorted_tuples(
        warehouse.read(schemas.MONTHLY_TOTALS_FROM_HOURLY)
    ) == to_sorted_tuples(complete_months_hourly(hourly_df))
