"""Tests for atomic warehouse commits that rewrite only the affected partitions."""

import datetime as dt
import re
import shutil
import threading
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import raise_error

from rainledger import scratch
from rainledger.operators.audit import ConstraintViolationError
from rainledger.plans.tables import append_table
from rainledger.schemas import (
    DAILY,
    DAY_KEY,
    HOURLY,
    MISMATCH_DAYS,
    MONTHLY_TOTALS_FROM_DAILY,
)
from rainledger.sources.files import Folder
from rainledger.sources.pruning import build_key_range_filter
from rainledger.sources.warehouse import Append, Merge, Replace, Warehouse
from tests.builders import day, frame, hour, to_sorted_tuples
from tests.comparison import get_query_plan

DAYS = [
    day(dt.date(year, 1, day_of_month))
    for year in (1999, 2000)
    for day_of_month in (1, 2)
]
CORRECTED_DAY = day(dt.date(2000, 1, 2), amount=99)


def correct(spark, warehouse):
    updates_df = frame(spark, DAILY, [CORRECTED_DAY])
    warehouse.commit(Merge(DAILY, updates_df, updates_df.select(*DAY_KEY)))


def test_unwritten_table_reads_as_empty(warehouse):
    assert warehouse.read(HOURLY).columns == HOURLY.columns
    assert warehouse.read(HOURLY).isEmpty()


def test_merge_rewrites_only_affected_partition_and_matches_plain_parquet_read(
    spark, warehouse, tmp_path
):
    table_dir = tmp_path / "warehouse" / DAILY.name
    february_row = day(dt.date(2000, 2, 1))
    warehouse.commit(Replace(DAILY, frame(spark, DAILY, [*DAYS, february_row])))
    files_before = set(table_dir.rglob("*.parquet"))
    correct(spark, warehouse)
    assert {
        file.parent.name for file in set(table_dir.rglob("*.parquet")) ^ files_before
    } == {"period=2000-01"}
    parquet_df = spark.read.parquet(str(table_dir)).select(*DAILY.columns)
    assert (
        to_sorted_tuples(warehouse.read(DAILY))
        == to_sorted_tuples(parquet_df)
        == [*DAYS[:3], CORRECTED_DAY, february_row]
    )


def test_merge_without_explicit_keys_upserts_by_table_key(spark, warehouse, tmp_path):
    table_dir = tmp_path / "warehouse" / DAILY.name
    february_row = day(dt.date(2000, 2, 1))
    warehouse.commit(Merge(DAILY, frame(spark, DAILY, DAYS)))
    unaffected_files = set(table_dir.glob("period=1999-01/*"))
    warehouse.commit(Merge(DAILY, frame(spark, DAILY, [CORRECTED_DAY, february_row])))
    assert to_sorted_tuples(warehouse.read(DAILY)) == [
        *DAYS[:3],
        CORRECTED_DAY,
        february_row,
    ]
    assert set(table_dir.glob("period=1999-01/*")) == unaffected_files != set()


def test_callable_changes_run_concurrently_and_commit_atomically(spark, warehouse):
    barrier = threading.Barrier(2, timeout=60)

    def build_daily_changes():
        barrier.wait()
        materialized_df = scratch.materialize(frame(spark, DAILY, DAYS))
        return [lambda: [Replace(DAILY, materialized_df)]]

    def build_hourly_changes():
        barrier.wait()
        return [Replace(HOURLY, frame(spark, HOURLY, [hour(1)]))]

    warehouse.commit(build_daily_changes, build_hourly_changes)
    with pytest.raises(ValueError, match="one change per table"):
        warehouse.commit(
            build_daily_changes,
            build_hourly_changes,
            Replace(DAILY, frame(spark, DAILY, [])),
        )
    assert (
        warehouse.version,
        to_sorted_tuples(warehouse.read(DAILY)),
        to_sorted_tuples(warehouse.read(HOURLY)),
    ) == (1, DAYS, [hour(1)])


def test_merge_drops_emptied_partition(spark, warehouse):
    warehouse.commit(Replace(DAILY, frame(spark, DAILY, DAYS)))
    warehouse.commit(
        Merge(
            DAILY,
            frame(spark, DAILY, []),
            frame(spark, "period string", [("1999-01",)]),
        )
    )
    assert to_sorted_tuples(warehouse.read(DAILY)) == DAYS[2:]


def test_large_partition_files_have_disjoint_station_ranges(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [day(dt.date(1999, 1, 1), station=f"{n * 7 % 400:06d}") for n in range(400)]
    Warehouse(session, str(tmp_path)).commit(
        Replace(DAILY, frame(session, DAILY, rows))
    )
    files = sorted(tmp_path.glob("daily_raw/*/*.parquet"))
    stations = [
        station
        for file in files
        for station in pq.read_table(file)["station"].to_pylist()
    ]
    assert len(files) > 4 and stations == sorted(row[0] for row in rows)


def test_copied_warehouse_returns_same_rows(spark, warehouse, tmp_path):
    warehouse.commit(Replace(DAILY, frame(spark, DAILY, DAYS)))
    correct(spark, warehouse)
    copied_warehouse = Warehouse(
        spark, shutil.copytree(tmp_path / "warehouse", tmp_path / "a copy")
    )
    assert copied_warehouse.tables() == {DAILY.name: DAILY}
    assert to_sorted_tuples(copied_warehouse.read(DAILY)) == [*DAYS[:3], CORRECTED_DAY]


def test_merge_does_not_modify_adopted_source_dataset(spark, warehouse, tmp_path):
    source_path = str(tmp_path / "the original")
    frame(spark, DAILY, DAYS).repartition(3).write.parquet(source_path)
    warehouse.adopt({DAILY: source_path})
    correct(spark, warehouse)
    assert to_sorted_tuples(warehouse.read(DAILY)) == [*DAYS[:3], CORRECTED_DAY]
    assert to_sorted_tuples(spark.read.parquet(source_path)) == DAYS


def test_failed_write_commits_no_tables_or_marks(spark, warehouse):
    failing_df = (
        frame(spark, HOURLY, [hour(1)])
        .repartition(1)
        .withColumn("amount", raise_error("disk full"))
    )
    with pytest.raises(Exception, match="disk full"):
        warehouse.commit(
            Replace(DAILY, frame(spark, DAILY, DAYS)),
            Replace(HOURLY, failing_df),
            marks={"m": 1},
        )
    reopened = Warehouse(spark, warehouse.root)
    assert (reopened.version, reopened.mark("m"), reopened.read(DAILY).count()) == (
        0,
        None,
        0,
    )


@pytest.mark.parametrize("done", range(4))
def test_next_reader_recovers_commit_interrupted_between_renames(
    spark, warehouse, monkeypatch, done
):
    warehouse.commit(
        Replace(DAILY, frame(spark, DAILY, DAYS)),
        Replace(HOURLY, frame(spark, HOURLY, [hour(1)])),
    )
    original_rename_all = Folder.rename_all
    updates_df = frame(spark, DAILY, [CORRECTED_DAY])

    def rename_then_interrupt(folder, renames):
        original_rename_all(folder, renames[:done])
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "rename_all", rename_then_interrupt)
        changes = Merge(DAILY, updates_df, updates_df.select(*DAY_KEY)), Append(
            HOURLY, frame(spark, HOURLY, [hour(2)])
        )
        warehouse.commit(*changes, marks={"m": 1})
    reopened = Warehouse(spark, warehouse.root)
    assert to_sorted_tuples(reopened.read(DAILY)) == [*DAYS[:3], CORRECTED_DAY]
    assert (to_sorted_tuples(reopened.read(HOURLY)), reopened.mark("m")) == (
        [hour(1), hour(2)],
        1,
    )


@pytest.mark.parametrize(
    "rows",
    [
        DAYS[1:],
        DAYS[2:] * 2,
        [day(dt.date(2001, 1, 1), units=None)],
        [(*DAYS[0][:-1], "2005-05")],
    ],
)
def test_append_rejects_entire_batch_on_constraint_violation(spark, warehouse, rows):
    append_table(warehouse, DAILY, frame(spark, DAILY, DAYS[:2]))
    with pytest.raises(ConstraintViolationError):
        append_table(warehouse, DAILY, frame(spark, DAILY, rows))
    assert to_sorted_tuples(warehouse.read(DAILY)) == DAYS[:2]


def test_append_key_check_scans_only_affected_partition(spark, warehouse, tmp_path):
    warehouse.commit(
        Replace(
            DAILY,
            frame(
                spark, DAILY, [day(dt.date(1999, month, 1)) for month in range(1, 13)]
            ),
        )
    )
    for file in (tmp_path / "warehouse" / DAILY.name).rglob("*.parquet"):
        if file.parent.name != "period=1999-07":
            file.write_text(
                "Damage made up for the test: reading this file would fail."
            )
    batch_df = frame(spark, DAILY, [day(dt.date(1999, 7, 2))])
    append_table(warehouse, DAILY, batch_df)
    append_table(warehouse, DAILY, batch_df.limit(0))
    with pytest.raises(ConstraintViolationError, match="'already_stored': True"):
        append_table(warehouse, DAILY, batch_df)


@pytest.mark.parametrize(
    "table, row, partition",
    [
        (HOURLY, hour(1), r"period#\d+ = 1999-01"),
        (MISMATCH_DAYS, ("010008", dt.date(1999, 1, 1), "F"), r"year#\d+ = 1999"),
        (MONTHLY_TOTALS_FROM_DAILY, ("010008", "1999-01", 5, 1), r"year#\d+ = 1999"),
    ],
)
def test_key_range_filter_is_pushed_down_to_scan(
    spark, warehouse, table, row, partition
):
    batch_df = append_table(warehouse, table, frame(spark, table, [row]))
    plan = get_query_plan(
        warehouse.read(table, build_key_range_filter(batch_df, table)), "formatted"
    )
    assert re.search(f"PartitionFilters: .*{partition}", plan)
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(station,010008\).*LessThanOrEqual\(station,010008\)",
        plan,
    )


def test_superseded_files_are_retained_unless_written_by_same_run(
    spark, warehouse, tmp_path, monkeypatch
):
    with monkeypatch.context() as earlier_run:
        earlier_run.setattr("rainledger.sources.warehouse.OWN_FILES", "part-earlier")
        warehouse.commit(Replace(DAILY, frame(spark, DAILY, DAYS[:3])))
    warehouse.commit(Append(DAILY, frame(spark, DAILY, DAYS[3:])))
    for _ in range(3):
        correct(spark, warehouse)
    (retained_file,) = (tmp_path / "warehouse" / "_superseded").rglob("*.parquet")
    assert retained_file.name.startswith("part-earlier") and to_sorted_tuples(
        warehouse.read(DAILY)
    ) == [*DAYS[:3], CORRECTED_DAY]


def test_first_write_migrates_table_to_new_partition_column(spark, warehouse, tmp_path):
    rows = [("010008", period, 5, 1) for period in ("1999-01", "2000-01", "2000-02")]
    warehouse.commit(
        Replace(
            replace(MONTHLY_TOTALS_FROM_DAILY, partition="period"),
            frame(spark, MONTHLY_TOTALS_FROM_DAILY, rows[:2]),
        )
    )
    append_table(
        warehouse,
        MONTHLY_TOTALS_FROM_DAILY,
        frame(spark, MONTHLY_TOTALS_FROM_DAILY, rows[2:]),
    )
    assert to_sorted_tuples(warehouse.read(MONTHLY_TOTALS_FROM_DAILY)) == rows
    assert {
        path.name
        for path in tmp_path.glob(f"warehouse/{MONTHLY_TOTALS_FROM_DAILY.name}/*")
    } == {"year=1999", "year=2000"}


def test_scratch_scope_deletes_only_files_created_in_scope(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope():
        scoped_file = Path(
            urlparse(scratch.materialize(spark.range(3)).inputFiles()[0]).path
        )
        assert (
            scoped_file.is_relative_to(spark.conf.get(scratch.CHECKPOINT_DIR_KEY))
            and scoped_file.exists()
        )
    assert not scoped_file.exists()
    assert outer_df.count() == 3


def test_cluster_session_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.get_scratch_root(SimpleNamespace(conf={}, sparkContext=spark_context))
