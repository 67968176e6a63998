"""Exact round-trip tests for archive ingestion. The corrupt archives are synthetic."""

import datetime as dt
import gzip
import io
import re
import subprocess
import tarfile

from rainledger import schemas
from rainledger.operators.archives import ingest_archives
from rainledger.plans import archives
from rainledger.queries import inputs_sql, loading
from tests.awkward import write_table
from tests.builders import compress, frame, make_record_line, tar, to_sorted_tuples
from tests.comparison import assert_matches_sql, connect_duckdb


def name(year: int, state: int = 1) -> str:
    return f"3240_{state:02d}_{year}-{year}.tar.Z"


def landed(spark, *files: tuple[str, bytes]):
    return frame(
        spark,
        schemas.ARCHIVE_FILES,
        [(n, f"d{n}", *file) for n, file in enumerate(files)],
    )


def test_lines_round_trip_unchanged(spark):
    members = {
        "sub": None,
        "sub/one": "a\r\n\n \t\nñ\rb \r\r\na\nlast\r",
        "empty": "",
        "two": "c\n",
    }
    files_df = landed(spark, ("3240_01_1948-1998.tar.Z", compress(tar(members))))
    assert to_sorted_tuples(
        ingest_archives(files_df).lines, "year", "member", "line_no", "line"
    ) == [
        (1998, "sub/one", 1, "a"),
        (1998, "sub/one", 4, "ñ\rb \r"),
        (1998, "sub/one", 5, "a"),
        (1998, "sub/one", 6, "last\r"),
        (1998, "two", 1, "c"),
    ]


def test_member_spanning_multiple_chunks_preserves_line_numbers(spark):
    text = "".join(f"{number:099d}\n" for number in range(1, 25_001))
    lines_df = ingest_archives(
        landed(spark, (name(2000), compress(tar({"big": text}))))
    ).lines
    assert to_sorted_tuples(lines_df, "count(*)", "count_if(int(line) = line_no)") == [
        (25_000, 25_000)
    ]


def test_archives_are_deduplicated_by_name_and_content(spark):
    first = compress(tar({"m": "first"}))
    second = compress(tar({"m": "second"}))
    deliveries = [
        (name(2000), first),
        (name(2000), first),
        (name(2000), second),
        (name(2001), first),
    ]
    files_df = landed(
        spark, *deliveries, (name(2002) + ".tmp", first), (name(2002).lower(), first)
    )
    lines_df = ingest_archives(files_df).lines
    assert to_sorted_tuples(lines_df, "archive_id", "line") == [
        (0, "first"),
        (2, "second"),
        (3, "first"),
    ]


def test_corrupt_archive_reports_a_reason_and_yields_no_lines(spark):
    valid_tar = tar({"sound": "kept\n", "later": "x" * 2000})
    cases = {
        b"": "empty",
        b"transfer failed": "not_compressed",
        gzip.compress(valid_tar): "not_compressed",
        compress(b"just some text" * 99): "not_tar",
        compress(valid_tar[:2000]): "broken_off",
        compress(valid_tar[:1100]): "broken_off",
        compress(valid_tar[:1024] + b"?" * 512): "broken_off",
        compress(valid_tar)[:2500]: "broken_off",
        compress(valid_tar[:1024])[:-1] + b"\xf0" + b"\xff" * 9: "broken_off",
    }
    without_end_marker = compress(valid_tar[:1024])
    files = [(name(2000), content) for content in [*cases, without_end_marker]]
    unpacked = ingest_archives(landed(spark, *files))
    assert to_sorted_tuples(unpacked.unreadable, "archive_id", "reason") == list(
        enumerate(cases.values())
    )
    assert to_sorted_tuples(unpacked.lines, "archive_id", "line") == [
        (len(cases), "kept")
    ]


def test_unpacking_a_year_again_overwrites_only_its_partition(
    spark, warehouse, tmp_path
):
    def make_archive(year: int, text: str):
        return name(year), compress(tar({"m": text}))

    archives.unpack_year_archives(
        warehouse, landed(spark, make_archive(2000, "old"), make_archive(2001, "other"))
    )
    for _ in range(2):
        archives.unpack_year_archives(
            warehouse, landed(spark, make_archive(2000, "new"))
        )
    assert to_sorted_tuples(warehouse.read(schemas.YEAR_LINES)) == [
        ("new", 2000),
        ("other", 2001),
    ]
    files = sorted((tmp_path / "warehouse" / "year_lines").rglob("*.txt"))
    assert [(f.parent.name, f.read_text()) for f in files] == [
        ("year=2000", "new\n"),
        ("year=2001", "other\n"),
    ]


def test_backfill_quarantines_invalid_lines_and_unreadable_archives(spark, warehouse):
    valid_line = make_record_line()
    conflicting_line = make_record_line(dt.date(1999, 1, 2))
    files_df = landed(
        spark,
        (name(2005), compress(tar({"m": f"{valid_line}\n{conflicting_line}\nnoise"}))),
        (
            name(2006),
            compress(
                tar({"m": f"{valid_line}\n{conflicting_line.replace('HI', 'HT')}"})
            ),
        ),
        (name(2007), b""),
    )
    for _ in range(2):
        assert to_sorted_tuples(archives.load_archives(warehouse, files_df)) == [
            ("01", 1999, 1, 1, 1, 10, 10)
        ]
    assert to_sorted_tuples(
        warehouse.read(schemas.ARCHIVE_QUARANTINE), "archive_id", "line_no", "reason"
    ) == [
        (0, 2, "conflict"),
        (0, 3, "station"),
        (1, 1, "repeat"),
        (1, 2, "conflict"),
    ]
    assert to_sorted_tuples(warehouse.read(schemas.UNREADABLE_ARCHIVES)) == [
        (2, "d2", name(2007), "empty")
    ]
    report_df = warehouse.read(schemas.ARCHIVE_RECONCILIATION)
    assert to_sorted_tuples(report_df, "year") == [
        (year,) for year in range(1999, 2012)
    ]
    assert to_sorted_tuples(
        report_df.filter("year IN (1999, 2000, 2005, 2006, 2007)")
    ) == [
        (1999, 0, 0, 0, 0, 0, 1, 1, 1, 1, False),
        (2000, 0, 0, 0, 0, 0, 0, 0, 0, 0, True),
        (2005, 1, 0, 3, 2, 1, 0, 0, -3, -2, False),
        (2006, 1, 0, 2, 2, 0, 0, 0, -2, -2, False),
        (2007, 1, 1, 0, 0, 0, 0, 0, 0, 0, True),
    ]


def unpack_sequentially(folder: str) -> list[tuple]:
    rows = []
    distinct_archives_sql = r"""SELECT min(archive_id), file_name, content FROM archive_files
        WHERE regexp_full_match(file_name, '3240_\d\d_\d{4}-\d{4}\.tar\.Z') GROUP BY ALL"""
    for archive_id, file_name, content in (
        connect_duckdb(folder).sql(distinct_archives_sql).fetchall()
    ):
        decompressed = subprocess.run(
            ["gzip", "-dc"], input=content, capture_output=True
        ).stdout
        try:
            with tarfile.open(fileobj=io.BytesIO(decompressed)) as archive:
                text_by_member = {
                    m.name: archive.extractfile(m).read().decode()
                    for m in archive
                    if m.isreg()
                }
        except tarfile.TarError:
            continue
        for member, text in text_by_member.items():
            lines = enumerate(re.split("\r?\n", text), start=1)
            rows += [
                (int(file_name[13:17]), archive_id, member, *line)
                for line in lines
                if line[1].strip()
            ]
    return sorted(rows)


def test_sample_archives_match_sequential_unpacking(spark, sample, tmp_path):
    expected = unpack_sequentially(sample)
    assert (
        to_sorted_tuples(loading.unpack_year_archives(spark, sample)) == expected != []
    )
    write_table(
        tmp_path / "lines.parquet",
        schemas.Table("lines", "line string"),
        [r[-1:] for r in expected],
    )
    totals_sql = """
        SELECT state_code, year(read_date)::INT AS year, count(DISTINCT station) AS stations,
            count(*) AS day_rows, sum(n - 1)::BIGINT AS hour_rows, sum(total_amount)::BIGINT AS day_amount,
            coalesce(sum(list_sum([r.amount FOR r IN readings])), 0)::BIGINT AS hour_amount
        FROM (
            FROM records WINDOW same_day AS (PARTITION BY station, read_date)
            QUALIFY count(DISTINCT content) OVER same_day = 1 AND row_number() OVER same_day = 1)
        GROUP BY 1, 2"""
    sql = inputs_sql.build_statement(inputs_sql.PARSED, totals_sql)
    assert_matches_sql(loading.load_archives_to_tables(spark, sample), sql, tmp_path)
