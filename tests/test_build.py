"""Tests for building a warehouse from archive and record file folders. All lines, valid or malformed, are synthetic."""

import datetime as dt
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rainledger import schemas
from rainledger.operators.archives import UnreadableArchivesError
from rainledger.plans import build
from rainledger.queries import loading, loading_sql
from rainledger.sources.files import OwnedFolder
from tests.awkward import write_table
from tests.builders import (
    STATION,
    compress,
    frame,
    make_history_line,
    make_record_line,
    tar,
    to_sorted_tuples,
)
from tests.comparison import assert_matches_sql
from tests.test_archives import name, unpack_sequentially


def line(
    year: int, month: int, day: int = 1, amount: int = 10, flags: str = "  "
) -> str:
    return make_record_line(
        dt.date(year, month, day), [(100, amount, flags)], (amount, "  ")
    )


# For 2011, an archive covers January to November and a record file covers December. The sources overlap in 2010.
ARCHIVES = {
    f"first/{name(2011)}": [line(2011, month) for month in range(1, 12)],
    f"resent/{name(2011)}": [line(2011, month) for month in range(1, 12)],
    f"first/{name(2010)}": [
        line(2010, 1),
        line(2010, 2),
        line(2010, 3, flags=" Q"),
        "noise",
    ],
}
FILES = {
    "3240dec2011.dat": [line(2011, 12)],
    "2010.txt": [line(2010, 1), "", line(2010, 2, amount=7)],
}
EXPECTED_ROWS_BY_YEAR = {
    2010: (2010, 4, 2, 5, 2, 2, False, 1, 1, 1, 10, 10),
    2011: (2011, 11, 1, 12, 12, 12, True, 0, 1, 0, 120, 120),
}
EXPECTED_REPORT = [
    EXPECTED_ROWS_BY_YEAR.get(year, (year, 0, 0, 0, 0, 0, True, 0, 0, 0, 0, 0))
    for year in range(1999, 2014)
]


@pytest.fixture
def run_build(spark, tmp_path):
    contents = {
        f"archives/{path}": compress(tar({"gauge": "\n".join(lines)}))
        for path, lines in ARCHIVES.items()
    }
    contents |= {
        f"records/{path}": "\n".join(lines).encode() for path, lines in FILES.items()
    }
    contents |= {
        f"archives/failed/{name(2009)}": b"",
        "history.txt": make_history_line(coop_id=STATION).encode(),
    }
    for path, content in contents.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(content)
    paths = [str(tmp_path / part) for part in ("records", "history.txt", "warehouse")]

    def run(**options) -> build.BuildReport:
        return build.build_from_folders(
            spark, *paths, **{"archive_folder": str(tmp_path / "archives"), **options}
        )

    return run


def test_build_combines_archives_and_record_files(spark, run_build, warehouse):
    report = run_build(
        control_totals=frame(
            spark, schemas.CONTROL_TOTALS, [(2010, 2, 2), (2011, 12, 13)]
        )
    )
    assert to_sorted_tuples(report.years) == EXPECTED_REPORT
    assert (report.unbalanced_years, report.years_off_controls) == ([2010], [2011])
    assert all(map(warehouse.has, schemas.WAREHOUSE_TABLES))
    assert to_sorted_tuples(warehouse.read(schemas.YEARLY_TOTALS_FROM_DAILY)) == [
        (STATION, 2011, 120, 1)
    ]
    assert to_sorted_tuples(
        warehouse.read(schemas.UNREADABLE_ARCHIVES), "file_name", "reason"
    ) == [(name(2009), "empty")]
    assert to_sorted_tuples(
        warehouse.read(schemas.ARCHIVE_QUARANTINE), "line_no", "reason"
    ) == [(2, "conflict"), (4, "station")]
    assert to_sorted_tuples(
        warehouse.read(schemas.RECORD_QUARANTINE), "reason", "line"
    ) == [
        ("conflict", line(2010, 2, amount=7)),
        ("repeat", line(2010, 1)),
    ]

    assert run_build(archive_folder=None).unbalanced_years == []
    daily_rows = to_sorted_tuples(warehouse.read(schemas.DAILY), "period", "amount")
    assert daily_rows == [("2010-01", 10), ("2010-02", 7), ("2011-12", 10)]
    stale_tables = (
        schemas.ARCHIVE_QUARANTINE,
        schemas.UNREADABLE_ARCHIVES,
        schemas.ORIGINAL_FLAGS,
        schemas.YEARLY_TOTALS_FROM_DAILY,
    )
    assert all(warehouse.read(table).isEmpty() for table in stale_tables)


def test_interrupted_build_resumes_unless_a_new_archive_has_landed(
    run_build, warehouse, tmp_path, monkeypatch
):
    def interrupt(*args):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(build, "_summarise", interrupt)
        for new_archives, expected_version in [([], 1), ([], 1), ([name(2008)], 2)]:
            for file_name in new_archives:
                (tmp_path / "archives" / file_name).touch()
            with pytest.raises(InterruptedError):
                run_build()
            assert warehouse.version == expected_version
    monkeypatch.setattr(build, "_load", interrupt)
    assert to_sorted_tuples(run_build().years) == EXPECTED_REPORT


def test_strict_build_commits_nothing_if_an_archive_is_unreadable(run_build, warehouse):
    with pytest.raises(UnreadableArchivesError, match="empty"):
        run_build(strict=True)
    assert warehouse.version == 0


def test_raw_text_is_stored_once_and_no_table_is_written_twice(
    run_build, tmp_path, monkeypatch
):
    stored_values = []
    original_remove = OwnedFolder.remove

    def inspect_and_remove(folder):
        for file in Path(folder.uri.removeprefix("file:")).glob("rows/*.parquet"):
            stored_values.extend(
                str(value)
                for row in pq.read_table(file).to_pylist()
                for value in row.values()
            )
        original_remove(folder)

    monkeypatch.setattr(OwnedFolder, "remove", inspect_and_remove)
    run_build()
    assert [
        sum(line(2011, month) in value for value in stored_values) for month in (1, 12)
    ] == [1, 1]
    assert not any(
        "_superseded" in commit_file.read_text()
        for commit_file in (tmp_path / "warehouse" / "_commits").iterdir()
    )


def test_sample_build_matches_sql_over_sequentially_unpacked_lines(
    spark, sample, tmp_path
):
    for table in (schemas.RECORD_LINES, schemas.STATION_LINES):
        (tmp_path / f"{table.name}.parquet").symlink_to(
            f"{sample}/{table.name}.parquet"
        )
    lines = [(row[0], row[-1]) for row in unpack_sequentially(sample)]
    write_table(
        tmp_path / "archive_lines.parquet",
        schemas.Table("lines", "year int, line string"),
        lines,
    )
    report_df = loading.build_from_archives_and_files(spark, sample)
    assert_matches_sql(report_df, loading_sql.YEARS_FROM_ARCHIVES_AND_FILES, tmp_path)
