"""Tests for landing directory ingestion: file listing, reads and shuffles. All file contents are synthetic."""

import os
import re

import pyarrow as pa
import pytest
from pyspark.sql.classic.dataframe import DataFrame

from rainledger.kernels import untar
from rainledger.operators.archives import archive_inventory, ingest_archives
from rainledger.plans.records import quarantine_record_lines
from rainledger.scratch import materialize
from rainledger.sources import landing
from rainledger.sources.warehouse import Warehouse
from tests.builders import compress, make_record_line, tar, to_sorted_tuples
from tests.comparison import get_query_plan
from tests.test_archives import landed, name

ONE = compress(tar({"m": "one"}))
OTHER = compress(tar({"m": "two"}))
DELIVERIES = {
    f"a/01/{name(2000)}": ONE,
    f"b + c%20/{name(2000)}": ONE,
    f"d/{name(2000)}": OTHER,
    f"d/{name(2001)}": b"",
    name(2002, state=7): ONE,
    "d/notes.txt": b"stray",
    f"_partial/{name(2003)}": ONE,
}


@pytest.fixture
def deliveries(tmp_path):
    for path, content in DELIVERIES.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(content)
    (tmp_path / "nothing yet").mkdir()
    return tmp_path


@pytest.mark.parametrize(
    "settings",
    [{}, {"maxPartitionBytes": 500}, {"maxPartitionBytes": 90, "maxPartitionNum": 2}],
)
def test_line_order_is_preserved_across_file_splits(spark, tmp_path, settings):
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(f"spark.sql.files.{key}", value)
    lines = [f"line {number}\r" if number % 7 else "" for number in range(1, 401)]
    for file, mtime in {
        "z.txt": 999,
        "a.dat": 1000,
        "a.dat.txt": 1000,
        "b.txt.bak": 1,
    }.items():
        (tmp_path / file).write_bytes("\n".join(lines).encode())
        os.utime(tmp_path / file, (0, mtime))
    actual = to_sorted_tuples(landing.scan_record_files(session, tmp_path))
    assert [row[2:] for row in actual] == [
        (file, line) for file in ("z.txt", "a.dat", "a.dat.txt") for line in lines
    ]
    assert len({row[:2] for row in actual}) == len(actual)


@pytest.mark.parametrize(
    "settings", [{}, {"maxPartitionBytes": 90, "maxPartitionNum": 2}]
)
def test_quarantined_lines_have_one_based_source_line_numbers(
    spark, tmp_path, warehouse, settings
):
    session = spark.newSession()
    input_dir = tmp_path / "records"
    for key, value in settings.items():
        session.conf.set(f"spark.sql.files.{key}", value)
    lines = [
        (
            f"noise {n}"
            if n % 9 == 1
            else make_record_line(station=f"{n:06d}") * (n % 4 > 0)
        )
        for n in range(1, 101)
    ]
    files = {"1999.txt": lines, "2000.txt": ["", "", lines[1]]}
    input_dir.mkdir()
    for file, content in files.items():
        (input_dir / file).write_bytes("\r\n".join(content).encode())
    actual = quarantine_record_lines(
        Warehouse(session, warehouse.root),
        landing.scan_record_files(session, input_dir),
    )
    malformed = [("1999.txt", number, "station") for number in range(1, 101, 9)]
    assert to_sorted_tuples(actual, "file_name", "line_id", "reason") == [
        *malformed,
        ("2000.txt", 3, "repeat"),
    ]


def test_line_numbers_are_contiguous_in_block_with_millions_of_lines(spark, tmp_path):
    numbers = [1, 2**20, 2**20 + 1, 2**21 + 5]
    (tmp_path / "1999.txt").write_text(
        "".join("\n" * (b - a) + str(b) for a, b in zip([1, *numbers], numbers))
    )
    lines_df = materialize(landing.scan_record_files(spark, tmp_path))
    numbered_df = landing.with_line_numbers(lines_df.filter("line <> ''"), lines_df)
    assert to_sorted_tuples(numbered_df, "line_id", "line") == [
        (number, str(number)) for number in numbers
    ]


def test_line_positions_require_only_one_text_scan(spark, tmp_path):
    (tmp_path / "1999.txt").write_text("a\nb")
    plan = get_query_plan(landing.scan_record_files(spark, tmp_path))
    assert plan.count("FileScan text") == 1 and not re.search(
        "Join|Exchange|Window|parquet", plan
    )


def test_archives_are_unpacked_by_path_without_collecting_listing_to_driver(
    spark, deliveries, monkeypatch
):
    plans = []
    collected = []
    original_collect = DataFrame.collect

    def spy_materialize(df):
        plans.append(get_query_plan(df))
        return materialize(df)

    def spy_collect(df):
        collected.append(original_collect(df))
        return collected[-1]

    with monkeypatch.context() as patch:
        patch.setattr(DataFrame, "inputFiles", None)
        patch.setattr(DataFrame, "collect", spy_collect)
        files = landing.scan_archive_files(spark, deliveries)
        unpacked = ingest_archives(files, spy_materialize)
    assert "tar.Z" not in str(collected)
    assert "hashpartitioning(path" in plans[0] and not re.search(
        "content|binaryFile", plans[0]
    )
    paths = [
        path.removeprefix(f"file:{deliveries}/")
        for _, path in to_sorted_tuples(files, "archive_id", "path")
    ]
    assert paths == sorted(path for path in DELIVERIES if not path.startswith("_"))
    assert to_sorted_tuples(unpacked.lines, "archive_id", "line") == [
        (1, "one"),
        (2, "one"),
        (4, "two"),
    ]
    assert to_sorted_tuples(unpacked.unreadable, "archive_id", "reason") == [
        (5, "empty")
    ]


def test_inventory_reads_sizes_from_file_listing(spark, deliveries):
    # A sparse file uses no extra disk space. This one exceeds the largest value Spark can read.
    os.truncate(deliveries / name(2002, state=7), 2**31)
    inventory = archive_inventory(landing.list_files(spark, deliveries))
    assert to_sorted_tuples(
        inventory.filter("copies > 0"), "state_code", "year", "copies", "total_bytes"
    ) == [
        ("01", 2000, 3, 3 * len(ONE)),
        ("07", 2002, 1, 2**31),
    ]


def test_empty_directory_has_no_archives_and_missing_directory_raises(spark, tmp_path):
    assert all(
        df.isEmpty()
        for df in ingest_archives(landing.scan_archive_files(spark, tmp_path))
    )
    with pytest.raises(Exception, match="FileNotFoundError"):
        landing.list_files(spark, tmp_path / "misspelt")


def test_content_already_partitioned_across_cores_is_not_shuffled(spark):
    plans = []
    cores = spark.sparkContext.defaultParallelism
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", cores)
    files = landed(session, *((name(2000 + n), ONE) for n in range(4 * cores)))
    ingest_archives(
        materialize(files.repartition(cores)),
        lambda df: plans.append(get_query_plan(df)) or df,
    )
    assert "Exchange hashpartitioning" not in plans[0]


def test_unpacking_is_all_or_nothing_when_archive_exceeds_buffer_limit(monkeypatch):
    def unpack(content: bytes) -> list[tuple]:
        (batch,) = untar.unpack_archives(
            [pa.record_batch({"content": [compress(content)]})]
        )
        return [(row["text"], row["reason"]) for row in batch.to_pylist()]

    monkeypatch.setattr(untar, "HELD_BYTES", 5)
    archive = tar({"a": "first", "b": "second", "c": "x" * 2000})
    assert unpack(archive) == [("first", None), ("second", None), ("x" * 2000, None)]
    assert unpack(archive[:3000]) == [("", "broken_off")]


def test_io_error_fails_task_instead_of_marking_archive_unreadable(monkeypatch):
    def raise_connection_reset(*args):
        raise ConnectionResetError

    monkeypatch.setattr(untar.shutil, "copyfileobj", raise_connection_reset)
    with pytest.raises(ConnectionResetError):
        list(untar.unpack_archives([pa.record_batch({"content": [ONE]})]))
