"""Test parsing of day records and station history. The malformed lines are synthetic."""

import datetime as dt

import pytest
from pyspark.errors import SparkRuntimeException

from rainledger.operators import history, records
from rainledger.schemas import STATION_LINES
from tests.builders import (
    frame,
    make_history_line,
    overwrite_at,
    record_files,
    make_record_line,
    to_sorted_tuples,
)

SAMPLE_LINE = make_record_line(
    dt.date(2000, 2, 29),
    [(100, 10, "a "), (2400, -20, "AQ")],
    (30, "P "),
    "041234",
    "HT",
)


def faults(spark, lines: list[str]) -> list[str | None]:
    validated_df = records.validate_lines(record_files(spark, {"2000.txt": lines}))
    return [fault for _, fault in to_sorted_tuples(validated_df, "line_id", "fault")]


def test_parses_line_into_hourly_and_daily_rows(spark):
    parsed_df = records.ingest_day_records(
        record_files(spark, {"2000.txt": [SAMPLE_LINE]})
    )
    header = "041234", "04", "HT", dt.date(2000, 2, 29)
    assert to_sorted_tuples(parsed_df, "day_ordinal", "year") == [(730179, 2000)]
    assert to_sorted_tuples(records.ingest_daily(parsed_df)) == [
        (*header, 30, "P", " ", "2000-02")
    ]
    assert to_sorted_tuples(records.ingest_hourly(parsed_df)) == [
        (*header, 100, 10, "a", " ", "2000-02"),
        (*header, 2400, -20, "A", "Q", "2000-02"),
    ]


def test_parses_records_with_0_to_24_readings(spark):
    full_day = [(read_hour, 1, "  ") for read_hour in range(100, 2500, 100)]
    lines_df = record_files(
        spark,
        {
            "1999.txt": [
                make_record_line(readings=[]),
                "",
                make_record_line(readings=full_day),
            ]
        },
    )
    assert to_sorted_tuples(records.ingest_day_records(lines_df), "size(readings)") == [
        (0,),
        (24,),
    ]


def test_validation_reports_first_failing_check(spark):
    cases = {
        overwrite_at(SAMPLE_LINE, 9, "x")[:20]: "station",
        overwrite_at(SAMPLE_LINE, 26, "30"): "date",
        overwrite_at(SAMPLE_LINE, 18, "0000"): "date",
        overwrite_at(SAMPLE_LINE, 22, " 2"): "date",
        overwrite_at(SAMPLE_LINE, 28, "000"): "count",
        overwrite_at(SAMPLE_LINE, 28, "026"): "count",
        overwrite_at(SAMPLE_LINE, 28, " 03"): "count",
        SAMPLE_LINE[:-3]: "length",
        SAMPLE_LINE[:-3] + "\r": "length",
        overwrite_at(SAMPLE_LINE, 31, "0130"): "hour",
        overwrite_at(SAMPLE_LINE, 31, "2400"): "hour",
        overwrite_at(SAMPLE_LINE, 35, "10    "): "amount",
        overwrite_at(SAMPLE_LINE, 35, "-   10"): "amount",
        overwrite_at(SAMPLE_LINE, 59, "     -"): "amount",
        overwrite_at(SAMPLE_LINE, 24, "xx"): None,
        overwrite_at(SAMPLE_LINE, 55, "0100"): None,
    }
    assert faults(spark, list(cases)) == list(cases.values())


def test_deduplication_ignores_formatting_differences(spark):
    variants = [
        SAMPLE_LINE,
        SAMPLE_LINE.rstrip(),
        SAMPLE_LINE.rstrip() + "\r",
        SAMPLE_LINE + "tail",
        overwrite_at(SAMPLE_LINE, 35, "   +10"),
    ]
    lines_df = record_files(spark, {"2000.txt": variants})
    lines_df = records.stage_lines(lines_df)
    days_df = records.deduplicate_station_days(lines_df)
    assert to_sorted_tuples(days_df, "lines", "agree") == [(5, True)]
    assert to_sorted_tuples(
        records.rejected_lines(lines_df, days_df), "line_id", "reason"
    ) == [(line_id, "repeat") for line_id in (2, 3, 4, 5)]


def test_conflicting_line_rejects_all_lines_for_station_day(spark):
    lines_df = record_files(
        spark,
        {"2000.txt": [SAMPLE_LINE, SAMPLE_LINE, overwrite_at(SAMPLE_LINE, 54, "q")]},
    )
    staged_df = records.stage_lines(lines_df)
    rejected_df = records.rejected_lines(
        staged_df, records.deduplicate_station_days(staged_df)
    )
    assert to_sorted_tuples(rejected_df, "reason") == [("conflict",)] * 3


def test_malformed_lines_fail_the_job_unless_quarantined(spark):
    lines_df = record_files(spark, {"2000.txt": [SAMPLE_LINE, "*** end of reel ***"]})
    with pytest.raises(SparkRuntimeException, match="end of reel"):
        records.ingest_day_records(lines_df).count()
    assert records.ingest_day_records(lines_df, "quarantine").count() == 1


def test_cast_columns_trims_whitespace_and_nulls_invalid_values(spark):
    expected = {
        " 12.5\t": ("12.5", 12.5, None),
        " +7\r": ("+7", 7.0, 7),
        "7.0": ("7.0", 7.0, None),
        "1e2": ("1e2", 100.0, None),
        "2147483648": ("2147483648", 2147483648.0, None),
        " \t": (None, None, None),
        **{
            text: (text, None, None)
            for text in ("12f", "1d", "nan", "inf", "1_0", "0x1A", "1e999")
        },
    }
    raw_df = frame(
        spark,
        "raw string, s string, d string, i string",
        [[text] * 4 for text in expected],
    )
    cleaned_df = history.cast_columns(
        raw_df, {"s": "string", "d": "double", "i": "int"}
    )
    assert {row[0]: row[1:] for row in to_sorted_tuples(cleaned_df)} == expected


def test_history_lines_require_valid_begin_and_end_dates(spark):
    raw_lines = [
        make_history_line(
            coop_id="010008",
            begin_date="00010101",
            county="Ñandú",
            lat="-1.5",
            hpd_id="0" * 20,
        ),
        make_history_line(coop_id="010009", end_date="19000229"),
        "",
    ]
    lines_df = frame(spark, STATION_LINES, enumerate(raw_lines))
    history_df = history.ingest_station_history(lines_df)
    assert to_sorted_tuples(
        history_df, "coop_id", "begin_date", "county", "lat", "lon", "hpd_id"
    ) == [("010008", dt.date.min, "Ñandú", -1.5, None, "0" * 20)]
    assert to_sorted_tuples(history.rejected_history_lines(lines_df)) == [
        (1, "date", raw_lines[1])
    ]
    assert to_sorted_tuples(
        history.rejected_history_lines(lines_df, True), "reason"
    ) == [("date",), ("source_id",)]
