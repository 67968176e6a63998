"""Test that joins between batches and stored tables are exact and broadcast neither side. The rows are synthetic."""

import datetime as dt
import re

import pytest

from rainledger.operators import sifting
from rainledger.operators.audit import key_violations
from rainledger.plans import corrections, records, summaries
from rainledger.schemas import (
    COVERAGE,
    DAILY,
    HOUR_KEY,
    HOURLY,
    HOURLY_FEED,
    MISMATCH_DAYS,
    MONTHLY_TOTALS_FROM_DAILY,
)
from rainledger.sources import warehouse as storage
from rainledger.sources.warehouse import Replace
from rainledger.streaming import readings, runner
from tests.builders import (
    BASE_DATE,
    day,
    frame,
    hour,
    make_feed_message,
    record_files,
    make_record_line,
    to_sorted_tuples,
)
from tests.comparison import get_query_plan

JANUARY_END = dt.date(1999, 1, 31)
FEBRUARY = dt.date(1999, 2, 1)


@pytest.fixture
def built(spark, warehouse):
    """Return a warehouse with summaries built and one repaired day in each of January and February."""
    hourly_rows = [hour(1, flag2="Q", start=date) for date in (JANUARY_END, FEBRUARY)]
    daily_rows = [day(JANUARY_END), day(FEBRUARY)]
    warehouse.commit(
        Replace(HOURLY, frame(spark, HOURLY, hourly_rows)),
        Replace(DAILY, frame(spark, DAILY, daily_rows)),
    )
    summaries.rebuild_summaries(warehouse)
    return warehouse


@pytest.fixture
def written_plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plan of every subsequent write, including scratch tables."""
    df_class, plans = type(spark.range(0)), []
    original_write = df_class.write.fget

    def write_spy(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write(df)

    monkeypatch.setattr(df_class, "write", property(write_spy))
    return plans


def get_broadcast_join_keys(*plans: str) -> list[str]:
    """Return the join keys of all broadcast hash joins, except those that broadcast the prefilter bitmap."""
    return [
        keys
        for keys in re.findall(r"BroadcastHashJoin \[(.*?)\]", "".join(plans))
        if "sieve_row" not in keys
    ]


@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
def test_prefiltered_join_matches_plain_join_with_colliding_duplicate_and_null_keys(
    spark, monkeypatch, how
):
    monkeypatch.setattr(sifting, "SIEVE_ROWS", 1)
    stored_rows = [(n, str(n % 50), n // 50) for n in range(2000)] + [
        (0, "0", 0),
        (1, None, 1),
        (2, "1", None),
    ]
    batch_rows = [(str(n % 50), n // 50, -n) for n in range(0, 3000, 7)] + [
        ("0", 0, 5),
        (None, 1, 6),
        ("1", None, 7),
    ]
    stored_df = frame(spark, "value int, a string, b int", stored_rows)
    batch_df = frame(spark, "a string, b bigint, new int", batch_rows)
    assert to_sorted_tuples(
        sifting.prefiltered_join(stored_df, batch_df, ["a", "b"], how)
    ) == to_sorted_tuples(stored_df.join(batch_df, ["a", "b"], how))


def test_key_violation_check_broadcasts_neither_side(spark):
    batch_df = frame(spark, HOURLY, [hour(2), hour(3)])
    stored_df = frame(spark, HOURLY, [hour(1), hour(2), hour(99)])
    violations_df = key_violations(batch_df, HOUR_KEY, stored=stored_df)
    assert get_broadcast_join_keys(get_query_plan(violations_df)) == []
    assert to_sorted_tuples(violations_df, "read_hour", "already_stored") == [
        (200, True)
    ]


def test_reload_with_refresh_avoids_broadcasting_rows_and_exploding_months_into_days(
    spark, built, written_plans
):
    records.reload_station_months(
        built,
        record_files(spark, {"1999.txt": [make_record_line(BASE_DATE)]}),
        refresh=True,
    )
    # Joins on line_id are exempt: rejected line positions are counted before they are broadcast.
    assert [
        keys
        for keys in get_broadcast_join_keys(*written_plans)
        if "line_id" not in keys
    ] == []
    assert not any("explode(sequence(" in plan for plan in written_plans)
    assert to_sorted_tuples(built.read(MISMATCH_DAYS), "read_date") == [(FEBRUARY,)]
    assert to_sorted_tuples(
        built.read(MONTHLY_TOTALS_FROM_DAILY), "period", "amount"
    ) == [("1999-01", 10)]


def test_refreshing_corrected_days_broadcasts_no_rows(spark, built, written_plans):
    feed_df = frame(
        spark,
        HOURLY_FEED,
        [
            make_feed_message(1, hour(1, 7, start=FEBRUARY)),
            make_feed_message(2, hour(1, 3)),
        ],
    )
    days_df = corrections.refresh_repaired_days(built, feed_df)
    assert get_broadcast_join_keys(*written_plans, get_query_plan(days_df)) == []
    assert to_sorted_tuples(days_df, "read_date", "amount", "flag1", "outcome") == [
        (BASE_DATE, 3, " ", "inserted"),
        (JANUARY_END, 10, "P", "unchanged"),
        (FEBRUARY, 7, " ", "updated"),
    ]


def test_upsert_bounds_sort_task_size_and_reports_without_shuffling_unchanged_days(
    spark, warehouse, monkeypatch
):
    num_tasks = spark.sparkContext.defaultParallelism + 4
    warehouse.commit(
        Replace(
            HOURLY,
            frame(
                spark,
                HOURLY,
                [hour(1, station=f"{n:06d}") for n in range(10 * num_tasks)],
            ),
        )
    )
    monkeypatch.setattr(storage, "ROWS_PER_TASK", 10)
    feed_df = frame(
        spark, HOURLY_FEED, [make_feed_message(1, hour(1, 7, station="000003"))]
    )
    merged_df = corrections.upsert_hourly_corrections(warehouse, feed_df)
    assert "sieve_row" in get_query_plan(merged_df)
    assert len(warehouse.read(HOURLY).inputFiles()) == num_tasks
    assert to_sorted_tuples(merged_df, "amount", "outcome") == [
        (7, "updated"),
        *[(10, "unchanged")] * (10 * num_tasks - 1),
    ]


def test_append_with_refresh_parses_hourly_rows_once(spark, built, written_plans):
    landed_df = record_files(
        spark,
        {
            "new.dat": [
                make_record_line(BASE_DATE),
                make_record_line(dt.date(1999, 3, 1)),
            ]
        },
    )
    assert to_sorted_tuples(
        records.append_record_files(built, landed_df, refresh=True)
    ) == [("new.dat", "appended", 2, 2)]
    assert sum("respelt" in plan and "read_hour" in plan for plan in written_plans) == 1
    assert to_sorted_tuples(
        built.read(MONTHLY_TOTALS_FROM_DAILY), "period", "amount"
    ) == [("1999-03", 10)]


def test_coverage_stream_does_not_broadcast_batch(spark, warehouse, written_plans):
    warehouse.commit(
        Replace(
            HOURLY,
            frame(
                spark, HOURLY, [hour(1, flag1="["), hour(5), hour(1, start=FEBRUARY)]
            ),
        )
    )
    feed_df = frame(spark, HOURLY_FEED, [make_feed_message(1, hour(5, flag1="]"))])
    runner.apply_batch(warehouse, "feed", readings.update_coverage, feed_df, 0)
    assert get_broadcast_join_keys(*written_plans) == []
    assert to_sorted_tuples(warehouse.read(COVERAGE), "period", "missing_hours") == [
        ("1999-01", 5)
    ]
