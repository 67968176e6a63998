"""Check that an export processes a bounded number of fact rows per task. The rows are synthetic."""

from pathlib import Path
from urllib.parse import urlparse

from rainledger.operators.export import format_day_records
from rainledger.plans import export
from rainledger.schemas import DAILY, HOURLY, RECORD_FILES
from rainledger.sources.warehouse import Replace
from tests.builders import (
    BASE_DATE,
    STATION,
    day,
    frame,
    hour,
    make_record_line,
    to_sorted_tuples,
)
from tests.comparison import get_query_plan


def test_no_aggregation_before_shuffle_and_null_keys_and_duplicates_are_preserved(
    spark,
):
    hourly_df = frame(spark, HOURLY, [hour(1), hour(1), (None, *hour(2)[1:])])
    records_df = format_day_records(hourly_df, frame(spark, DAILY, [day(BASE_DATE)]))
    assert "Aggregate" not in get_query_plan(records_df).rsplit("Exchange ", 1)[1]
    assert to_sorted_tuples(records_df, "station", "reason") == [
        (None, "no_daily_row"),
        (STATION, None),
    ]
    assert to_sorted_tuples(records_df.filter("reason IS NULL"), "line") == [
        (make_record_line(readings=[(100, 10, "  ")] * 2),)
    ]


def test_partition_count_scales_with_fact_rows_and_part_files_stay_sorted(
    spark, warehouse, monkeypatch
):
    stations = [f"{number:06d}" for number in range(60)]
    warehouse.commit(
        Replace(
            HOURLY,
            frame(spark, HOURLY, [hour(1, station=station) for station in stations]),
        ),
        Replace(
            DAILY,
            frame(
                spark, DAILY, [day(BASE_DATE, station=station) for station in stations]
            ),
        ),
    )
    monkeypatch.setattr(export, "FACTS_PER_TASK", 10)
    export.export_record_files(warehouse)
    part_files = [
        Path(urlparse(uri).path)
        for uri in sorted(warehouse.read(RECORD_FILES).inputFiles())
    ]
    assert len(part_files) == 12
    lines = [
        line for part_file in part_files for line in part_file.read_text().splitlines()
    ]
    assert lines == [make_record_line(station=station) for station in stations]


def test_empty_warehouse_exports_no_lines(warehouse):
    assert export.export_record_files(warehouse).isEmpty()
