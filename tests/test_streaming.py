"""Streams end with the same tables however their input is ordered, split, repeated or interrupted."""

import datetime as dt
import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rainledger import schemas
from rainledger.plans.reports import month_report
from rainledger.queries import streams_sql
from rainledger.schemas import HOURLY, HOURLY_FEED, RECORD_LINES
from rainledger.session import run_concurrently
from rainledger.sources.tables import read_table, stream_parquet, table_path
from rainledger.sources.warehouse import Warehouse
from rainledger.streaming import monitoring, readings, records, runner
from tests.builders import (
    frame,
    hour,
    make_feed_message,
    make_record_line,
    to_sorted_tuples,
)
from tests.comparison import assert_matches_sql, connect_duckdb


@pytest.fixture
def stream_in_pieces(spark, warehouse, awkward_tables, tmp_path, monkeypatch):
    """Streams a table in four shuffled pieces, with stops before and after a commit, and a compaction."""

    def run(source: schemas.Table, update: runner.BatchHandler) -> None:
        rows = pq.read_table(table_path(awkward_tables, source))
        order = random.Random(2).sample(range(len(rows)), len(rows))
        landing = tmp_path / "landing"
        landing.mkdir()
        cuts = [
            0,
            len(rows) // 2,
            len(rows) * 9 // 10,
            len(rows) * 99 // 100,
            len(rows),
        ]
        for number in range(4):
            pq.write_table(
                rows.take(order[cuts[number] : cuts[number + 1]]),
                landing / f"{number}.parquet",
            )
        commit = Warehouse.commit
        fates = iter(["sound", "stop before", "stop after"])

        def unreliable_commit(*args, **kwargs):
            fate = next(fates, "sound")
            if fate != "stop before":
                commit(*args, **kwargs)
            if fate != "sound":
                raise InterruptedError(fate)

        def catch_up():
            stream = stream_parquet(spark, landing, source, files_per_batch=1)
            runner.start(warehouse, "test", stream, update).awaitTermination()

        monkeypatch.setattr(runner, "BATCHES_PER_COMPACTION", 3)
        monkeypatch.setattr(Warehouse, "commit", unreliable_commit)
        for fate in ("stop before", "stop after"):
            with pytest.raises(StreamingQueryException, match=fate):
                catch_up()
        catch_up()
        assert warehouse.mark("stream/test") == 3

    return run


def count(folder: str, sql: str) -> int:
    return connect_duckdb(folder).sql(sql).fetchall()[0][0]


def test_record_lines(stream_in_pieces, warehouse, awkward_tables):
    stream_in_pieces(RECORD_LINES, records.update_facts)
    assert_matches_sql(
        records.get_current_days(warehouse),
        streams_sql.STREAM_RECORD_FILES,
        awkward_tables,
    )
    set_aside = to_sorted_tuples(warehouse.read(schemas.RECORD_QUARANTINE), "line_id")
    assert len(set(set_aside)) == len(set_aside) > 0


def test_warehouse_summaries(stream_in_pieces, warehouse, awkward_tables):
    stream_in_pieces(RECORD_LINES, records.update_warehouse)
    sql = streams_sql.STREAM_WAREHOUSE_SUMMARIES
    report = month_report(warehouse).select(
        connect_duckdb(awkward_tables).sql(sql).columns
    )
    assert_matches_sql(report, sql, awkward_tables)


def test_feed_health(spark, stream_in_pieces, warehouse, awkward_tables):
    stream_in_pieces(HOURLY_FEED, monitoring.update_feed_health)
    health = monitoring.feed_health(
        warehouse, read_table(spark, awkward_tables, schemas.STATE_CODES)
    )
    assert_matches_sql(health, streams_sql.STREAM_FEED_HEALTH, awkward_tables)
    invalid = count(
        awkward_tables,
        f"SELECT sum(invalid_messages) FROM ({streams_sql.STREAM_FEED_HEALTH})",
    )
    assert warehouse.read(schemas.FEED_QUARANTINE).count() == invalid > 0


def test_silences(stream_in_pieces, warehouse, awkward_tables):
    stream_in_pieces(HOURLY_FEED, monitoring.update_silences)
    silences = warehouse.read(monitoring.SILENCES).drop("period")
    assert_matches_sql(silences, streams_sql.STREAM_SILENT_STATIONS, awkward_tables)


def test_daily_totals(stream_in_pieces, warehouse, awkward_tables):
    stream_in_pieces(HOURLY_FEED, readings.update_daily_totals)
    totals = warehouse.read(readings.DAILY_TOTALS)
    assert_matches_sql(totals, streams_sql.STREAM_DAILY_TOTALS, awkward_tables)
    unused = to_sorted_tuples(
        warehouse.read(readings.REJECTED_MESSAGES), "feed_id", "reason"
    )
    assert len(dict(unused)) == len(unused)
    assert {reason for _, reason in unused} == {"invalid", "late"}


def test_alerts(stream_in_pieces, warehouse, awkward_tables):
    stream_in_pieces(HOURLY_FEED, readings.update_alerts)
    alerts = warehouse.read(readings.ALERTS)
    assert_matches_sql(alerts, streams_sql.STREAM_HEAVY_RAIN_ALERTS, awkward_tables)


def test_storms(stream_in_pieces, warehouse, awkward_tables):
    stream_in_pieces(HOURLY_FEED, readings.update_storms)
    storms = warehouse.read(readings.STORMS)
    assert_matches_sql(storms, streams_sql.STREAM_STORM_TRACKING, awkward_tables)


def test_coverage(stream_in_pieces, warehouse, awkward_tables):
    warehouse.adopt({HOURLY: table_path(awkward_tables, HOURLY)})
    stream_in_pieces(HOURLY_FEED, readings.update_coverage)
    assert_matches_sql(
        warehouse.read(schemas.COVERAGE),
        streams_sql.STREAM_MONTHLY_COVERAGE,
        awkward_tables,
    )


@pytest.fixture
def send(spark, warehouse):
    def apply(update: runner.BatchHandler, *messages: tuple) -> None:
        runner.apply_batch(
            warehouse,
            "test",
            update,
            frame(spark, HOURLY_FEED, messages),
            warehouse.version,
        )

    return apply


def test_a_correction_withdraws_an_alert_in_the_next_year(send, warehouse):
    send(readings.update_alerts, make_feed_message(1, hour(8762, 50)))
    send(readings.update_alerts, make_feed_message(2, hour(8757, 100)))
    assert to_sorted_tuples(
        warehouse.read(readings.ALERTS), "read_date", "six_hour_amount"
    ) == [(dt.date(2000, 1, 1), 150)]
    send(readings.update_alerts, make_feed_message(3, hour(8757, 99)))
    send(readings.update_alerts, make_feed_message(2, hour(8757, 100)))
    assert warehouse.read(readings.ALERTS).isEmpty()


def test_one_late_hour_joins_two_long_storms_and_its_correction_parts_them(
    send, warehouse
):
    bridge = 8757
    apart = [
        make_feed_message(n, hour(n, 1))
        for n in range(bridge - 1200, bridge + 1201, 6)
        if n != bridge
    ]
    send(readings.update_storms, *apart, make_feed_message(1, hour(bridge - 1207, 5)))
    send(readings.update_storms, make_feed_message(2, hour(bridge, 1)))
    assert to_sorted_tuples(warehouse.read(readings.STORMS), "total_amount") == [
        (5,),
        (401,),
    ]
    send(readings.update_storms, make_feed_message(3, hour(bridge, 1, flag2="Q")))
    assert to_sorted_tuples(warehouse.read(readings.STORMS), "total_amount") == [
        (5,),
        (200,),
        (200,),
    ]


def test_a_silence_opens_closes_and_vanishes(send, warehouse):
    def silences():
        return to_sorted_tuples(
            warehouse.read(monitoring.SILENCES), "silent_until", "silent_hours"
        )

    send(
        monitoring.update_silences,
        make_feed_message(1, hour(1)),
        make_feed_message(2, hour(401, station="020000")),
    )
    assert silences() == [(None, 400)]
    send(monitoring.update_silences, make_feed_message(3, hour(481)))
    assert silences() == [(dt.datetime(1999, 1, 21, 1, 5), 480)]
    send(monitoring.update_silences, make_feed_message(4, hour(240)))
    assert silences() == []


@pytest.mark.parametrize(
    "update",
    [
        readings.update_daily_totals,
        readings.update_alerts,
        readings.update_storms,
        readings.update_coverage,
        monitoring.update_silences,
        records.update_facts,
    ],
)
def test_rows_written_per_batch_do_not_grow_with_the_age_of_the_tables(
    spark, warehouse, tmp_path, update
):
    seen, written = set(), []
    for month in range(1, 5):
        date, stations = dt.date(1999, month, 15), [
            (100 * month + n, f"{n:06d}") for n in range(20)
        ]
        if update is records.update_facts:
            batch = frame(
                spark,
                RECORD_LINES,
                [(n, "a.dat", make_record_line(date, station=s)) for n, s in stations],
            )
        else:
            batch = frame(
                spark,
                HOURLY_FEED,
                [
                    make_feed_message(n, hour(1, 200, station=s, start=date))
                    for n, s in stations
                ],
            )
        runner.apply_batch(warehouse, "test", update, batch, month)
        files = set((tmp_path / "warehouse").glob("[a-z]*/**/*.parquet"))
        written.append(sum(pq.read_metadata(file).num_rows for file in files - seen))
        seen = files
    assert written[1] == written[2] == written[3] > 0


def test_thirty_daily_batches_of_one_month_write_equally_many_rows_and_leave_no_old_copies(
    spark, tmp_path
):
    def batch(update: runner.BatchHandler, number: int):
        """A day's records, or rain at both its ends with a correction of the hour before it."""
        date = dt.date(1999, 1, number)
        stations = [(100 * number + n, f"{n:06d}") for n in range(20)]
        if update is records.update_facts:
            return frame(
                spark,
                RECORD_LINES,
                [(n, "a.dat", make_record_line(date, station=s)) for n, s in stations],
            )
        rain = [
            make_feed_message(25 * n + at, hour(at, 200, station=s, start=date))
            for n, s in stations
            for at in (0, 1, 24)
        ]
        return frame(spark, HOURLY_FEED, rain)

    def rows_written(update: runner.BatchHandler) -> set[int]:
        root, seen, written = tmp_path / update.__name__, set(), []
        warehouse = Warehouse(spark, str(root))
        for number in range(1, 31):
            runner.apply_batch(warehouse, "test", update, batch(update, number), number)
            files = set(root.rglob("*.parquet"))
            written.append(
                sum(pq.read_metadata(file).num_rows for file in files - seen)
            )
            seen = files
        return set(written[1:])

    updates = (
        records.update_facts,
        readings.update_daily_totals,
        readings.update_alerts,
        readings.update_storms,
    )
    assert run_concurrently(spark, rows_written, updates) == [{60}, {100}, {140}, {120}]
    assert not list(tmp_path.glob("*/_superseded/*"))
