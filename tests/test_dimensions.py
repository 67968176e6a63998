import datetime as dt

import pytest

from rainledger import schemas
from rainledger.operators.audit import ConstraintViolationError
from rainledger.plans import dimensions
from rainledger.sources.states import build_standard_states
from rainledger.sources.warehouse import Replace
from tests.builders import (
    BASE_DATE,
    day,
    frame,
    make_history_line,
    to_sorted_tuples,
    version,
)

LATER_DATE = dt.date(2005, 1, 1)


def test_station_master_keeps_and_reports_conflicting_tied_versions(spark, warehouse):
    versions = [
        version("000001", lat=1.0),
        version("000001", LATER_DATE, lat=2.0),
        version("000002", LATER_DATE, lat=3.0, source="one"),
        version("000002", LATER_DATE, lat=3.0, source="another"),
        version("000003", LATER_DATE, lat=4.0),
        version("000003", LATER_DATE, lat=None),
        version("000004", end_date=LATER_DATE, lat=5.0),
        version("999999", lat=6.0),
        version(None, lat=7.0),
    ]
    daily_rows = [day(BASE_DATE, station=f"{number:06d}") for number in range(1, 6)]
    warehouse.commit(
        Replace(
            schemas.STATION_HISTORY, frame(spark, schemas.STATION_HISTORY, versions)
        ),
        Replace(schemas.DAILY, frame(spark, schemas.DAILY, daily_rows)),
    )
    assert to_sorted_tuples(
        dimensions.build_station_master(warehouse), "station", "lat"
    ) == [
        ("000001", 2.0),
        ("000002", 3.0),
        ("000003", None),
        ("000003", 4.0),
        ("000004", 5.0),
    ]
    assert to_sorted_tuples(warehouse.read(schemas.AMBIGUOUS_STATIONS)) == [
        ("000003", 2)
    ]


def test_date_dimension_ranges(warehouse):
    assert dimensions.build_date_dimension(warehouse).count() == 14_245
    epoch = dt.date(1970, 1, 1)
    assert to_sorted_tuples(
        dimensions.build_date_dimension(warehouse, epoch, epoch)
    ) == [(719163, "1970-01-01", 1970, 1, 1, 1, "1970-01")]
    assert dimensions.build_date_dimension(warehouse, LATER_DATE, BASE_DATE).isEmpty()


def test_store_states_preserves_leading_zeros_and_rejects_duplicates(spark, warehouse):
    states_df = build_standard_states(spark)
    stored_rows = to_sorted_tuples(dimensions.store_states(warehouse, states_df))
    assert len(stored_rows) == 53
    assert (stored_rows[0], stored_rows[-1]) == (
        ("01", "AL", "Alabama"),
        ("91", "XX", "Pacific Islands"),
    )
    with pytest.raises(ConstraintViolationError):
        dimensions.store_states(warehouse, states_df.union(states_df))


def test_history_merge_replaces_rows_by_source_id_and_is_idempotent(spark, warehouse):
    def make_lines_df(*versions):
        lines = [
            make_history_line(source_id=source_id, lat=lat)
            for source_id, lat in versions
        ]
        return frame(spark, schemas.STATION_LINES, enumerate(lines))

    dimensions.load_station_history(
        warehouse, make_lines_df(("a", 1), ("a", 2), ("b", 3), ("", 4))
    )
    updates_df = make_lines_df(("a", 5), ("c", 6), ("c", 6), ("", 7))
    merged_rows = to_sorted_tuples(
        dimensions.merge_station_history(warehouse, updates_df), "lat", "origin"
    )
    assert merged_rows == [
        (3, "kept"),
        (4, "kept"),
        (5, "revised"),
        (6, "new"),
        (6, "new"),
    ]
    assert to_sorted_tuples(
        warehouse.read(schemas.HISTORY_QUARANTINE), "line_id", "reason"
    ) == [(3, "source_id")]
    assert to_sorted_tuples(
        dimensions.merge_station_history(warehouse, updates_df), "lat"
    ) == [row[:1] for row in merged_rows]
