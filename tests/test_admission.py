"""Tests for admitting overlapping files when there are too many to process in a single task."""

import datetime as dt
import random

import pytest

from rainledger.operators import admission
from rainledger.operators.records import stage_lines
from tests.builders import (
    BASE_DATE,
    frame,
    record_files,
    make_record_line,
    to_sorted_tuples,
)

SHARES_AT_ONCE = 16

# The day offsets in each file, with files listed in arrival order.
DELIVERIES = {
    "each file overlaps the next": [[day, day + 1] for day in range(19)],
    "one file sent again and again": [[1, 2]] * 40,
    "random overlaps": [random.Random(seed).sample(range(20), 2) for seed in range(24)],
    "one file overlaps all others": [list(range(18)), *([day] for day in range(18))],
}


@pytest.mark.parametrize("delivery", DELIVERIES)
def test_memory_bounded_admission_matches_sequential_admission(
    spark, monkeypatch, delivery
):
    original_refuse_latecomers = admission.refuse_latecomers

    def refuse_with_row_limit(batches):
        batches = list(batches)
        if sum(map(len, batches)) > SHARES_AT_ONCE:
            raise MemoryError
        return original_refuse_latecomers(batches)

    monkeypatch.setattr(admission, "SHARES_AT_ONCE", SHARES_AT_ONCE)
    monkeypatch.setattr(admission, "refuse_latecomers", refuse_with_row_limit)
    days_by_file = {
        f"{99 - index}.dat": days for index, days in enumerate(DELIVERIES[delivery])
    }
    admitted_days, expected = set(), []
    for name, days in days_by_file.items():
        is_admitted = admitted_days.isdisjoint(days)
        admitted_days.update(days if is_admitted else ())
        expected.append((name, "appended" if is_admitted else "duplicate"))

    lines_by_file = {
        name: [make_record_line(BASE_DATE + dt.timedelta(day)) for day in days]
        for name, days in days_by_file.items()
    }
    existing_keys_df = frame(spark, "station string, read_date date", [])
    status_df = admission.admit_files(
        stage_lines(record_files(spark, lines_by_file)), existing_keys_df
    )
    assert to_sorted_tuples(status_df, "file_name", "status") == sorted(expected)
