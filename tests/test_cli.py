"""End-to-end tests for the CLI and landing file readers, using real folders. Malformed lines are synthetic."""

import datetime as dt
import os

import pytest

from rainledger import cli, schemas
from tests.awkward import write_table
from tests.builders import (
    STATION,
    compress,
    make_history_line,
    hour,
    make_feed_message,
    make_record_line,
    tar,
    to_sorted_tuples,
)


@pytest.fixture
def run(spark, tmp_path_factory):
    def run_command(*args):
        output = tmp_path_factory.mktemp("output") / "rows"
        cli.main(["--output", str(output), *map(str, args)], spark)
        return spark.read.parquet(str(output)) if output.exists() else None

    return run_command


def write_landing_file(folder, name: str, *lines: str):
    """Write a file with a later modification time than the other files in the folder."""
    folder.mkdir(exist_ok=True)
    (folder / name).write_bytes("\n".join(lines).encode())
    os.utime(folder / name, (0, 1_700_000_000 + len(list(folder.iterdir()))))
    return folder


def test_warehouse_lifecycle(run, tmp_path):
    root = tmp_path / "warehouse"
    feed_path = tmp_path / "feed.parquet"
    initial_dir = write_landing_file(
        tmp_path / "first",
        "1999.txt",
        *(make_record_line(dt.date(1999, m, 1)) for m in range(1, 12)),
    )
    december_dir = write_landing_file(
        tmp_path / "december", "3240dec1999.dat", make_record_line(dt.date(1999, 12, 1))
    )
    history_dir = write_landing_file(
        tmp_path / "history",
        "stations.txt",
        make_history_line(source_id=1, coop_id=STATION, lat=31.5),
    )
    controls_dir = write_landing_file(
        tmp_path / "controls", "totals.csv", "year,day_count,hour_count", "1999,11,11"
    )
    write_table(feed_path, schemas.HOURLY_FEED, [make_feed_message(1, hour(1, 200))])

    row_counts = dict(
        to_sorted_tuples(
            run("build", root, initial_dir, history_dir / "stations.txt"),
            "table_name",
            "row_count",
        )
    )
    assert (
        len(row_counts),
        row_counts["hourly_raw"],
        row_counts["station"],
        row_counts["station_year_h"],
    ) == (15, 11, 1, 0)
    reconciliation_df = run(
        "reconcile", root, initial_dir, "--control-totals", controls_dir / "totals.csv"
    )
    assert to_sorted_tuples(
        reconciliation_df.filter("as_expected AND balanced"), "year"
    ) == [(1999,)]
    assert to_sorted_tuples(
        run("append", root, december_dir, "--facts-only"), "status"
    ) == [("appended",)]
    assert run("repair", root).isEmpty()
    assert to_sorted_tuples(
        run("coverage", root, "--periods", "1999-12"), "cov_flag"
    ) == [("F",)]
    run("refresh", root)
    assert to_sorted_tuples(
        run("months", root).filter("days_added > 0"), "period", "year_amount_h"
    ) == [("1999-12", 120)]
    assert to_sorted_tuples(run("reload", root, december_dir), "period", "origin") == [
        ("1999-12", "replaced")
    ]
    assert to_sorted_tuples(run("table", root, "station_year_d"), "amount") == [(120,)]
    assert to_sorted_tuples(run("correct", root, feed_path), "amount", "outcome") == [
        (200, "updated")
    ]
    assert to_sorted_tuples(run("table", root, "station_year_d"), "amount") == [(310,)]
    assert to_sorted_tuples(run("table", root, "station_year_h"), "amount") == [(310,)]
    run("summarise", root)
    assert run("export", root).isEmpty()
    assert (
        to_sorted_tuples(
            run("load", tmp_path / "copy", root / "record_files").filter("NOT balanced")
        )
        == []
    )
    for table_name in ("hourly_raw", "daily_raw"):
        assert to_sorted_tuples(
            run("table", tmp_path / "copy", table_name)
        ) == to_sorted_tuples(run("table", root, table_name))
    assert to_sorted_tuples(run("table", root, "station_year_h"), "amount") == [(310,)]
    assert to_sorted_tuples(
        run("extract", root, STATION, "1999-01..1999-02"), "amount"
    ) == [(10,), (200,)]
    assert to_sorted_tuples(run("history", root, history_dir, "--merge"), "lat") == [
        (31.5,)
    ]
    assert run("calendar", root, "2000-02-01", "2000-03-01").count() == 30
    run("follow-feed", root, feed_path, "alerts")
    assert to_sorted_tuples(
        run("table", root, "heavy_rain_alerts"), "six_hour_amount"
    ) == [(200,)]


def test_later_file_overrides_streamed_records_regardless_of_mtime(run, tmp_path):
    root = tmp_path / "warehouse"
    landing_dir = tmp_path / "landing"
    two_hour_line = make_record_line(readings=[(100, 1, "  "), (200, 2, "  ")])
    run(
        "follow-records",
        root,
        write_landing_file(
            landing_dir, "z.dat", "noise", make_record_line(), two_hour_line
        ),
    )
    assert to_sorted_tuples(run("table", root, "hourly_raw"), "amount") == [(1,), (2,)]
    write_landing_file(
        landing_dir, "a.dat", make_record_line(readings=[(300, 3, "  ")])
    )
    os.utime(landing_dir / "a.dat", (0, 1_000_000_000))
    run("follow-records", root, landing_dir)
    assert to_sorted_tuples(run("table", root, "hourly_raw"), "amount") == [(3,)]
    assert to_sorted_tuples(run("table", root, "station_period_h"), "amount") == [(3,)]
    assert to_sorted_tuples(
        run("table", root, "record_quarantine"), "file_name", "line_id", "line"
    ) == [("z.dat", 1, "noise")]


def test_archives_are_read_from_nested_folders(run, tmp_path):
    root = tmp_path / "warehouse"
    deliveries_dir = tmp_path / "deliveries"
    valid_archive = compress(tar({"gauge": make_record_line()}))
    for folder, content in {
        "first/01": valid_archive,
        "again": valid_archive,
        "failed": b"timed out",
        "a + b ": b"",
    }.items():
        (deliveries_dir / folder).mkdir(parents=True)
        (deliveries_dir / folder / "3240_01_1999-1999.tar.Z").write_bytes(content)
    assert to_sorted_tuples(
        run("inventory", deliveries_dir).filter("copies > 0"), "year", "copies"
    ) == [(1999, 3)]
    unreadable = to_sorted_tuples(
        run("unpack", root, deliveries_dir), "right(folder, 6)", "reason"
    )
    assert unreadable == [("a + b ", "empty"), ("failed", "not_compressed")]
    assert to_sorted_tuples(run("load-archives", root, deliveries_dir), "day_rows") == [
        (1,)
    ]
    reconciliation_df = run("reconcile", root, root / "year_lines").filter(
        "year = 1999"
    )
    assert to_sorted_tuples(reconciliation_df, "source_days", "balanced") == [(1, True)]
    monthly_dir = write_landing_file(
        tmp_path / "monthly", "3240dec1999.dat", make_record_line(dt.date(1999, 12, 1))
    )
    run(
        "build",
        root,
        monthly_dir,
        write_landing_file(tmp_path / "history", "stations.txt"),
        "--archives",
        deliveries_dir,
    )
    year_report_df = run("table", root, "year_report").filter("day_rows > 0")
    assert to_sorted_tuples(
        year_report_df, "archive_days", "file_days", "balanced"
    ) == [(1, 1, True)]


def test_queries_run_by_name(run, data_dir):
    assert run("query", "observed_stations", data_dir / "sf0.001").count() > 0
    with pytest.raises(SystemExit, match="observed_stations"):
        run("query", "no_such_query", data_dir / "sf0.001")
