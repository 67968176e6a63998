"""Tests for coverage, repair and totals: hand-computed cases and property-based tests on random flags."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from rainledger.operators import coverage, repair, totals
from rainledger.schemas import DAILY, HOURLY
from rainledger.sources.tables import read_table
from tests.builders import (
    BASE_DATE,
    day,
    parse_flagged_hours,
    frame,
    hour,
    to_sorted_tuples,
)

# Hourly flags for one January ('.' is blank) -> (missing hours, coverage flag, anomalies).
MONTH_CASES = {
    ".@1": (0, "F", []),
    "[@3 ]@7": (5, "P", []),
    "{@23 }@26": (4, "P", []),
    "a@1 A@5": (0, "F", []),
    "a@1 A/Q@5": (5, "P", []),
    "a@1 A/q@5": (0, "F", []),
    "./Q@1 ./q@2": (2, "P", []),
    "[@1 ./Q@3 ]@5": (6, "P", []),
    "[@1 [@3 ]@5": (5, "P", ["duplicate_start"]),
    "A/Q@5": (0, "F", ["missing_start"]),
    "[@1": (0, "F", []),
    "[@1 A@5": (0, "F", []),
    "a@1 }@5": (5, "P", []),
    "[@1 ]@744": (744, "M", []),
    "[@1 ./Q@3 ]@744": (745, "P", []),
    ",@1 A/Q@5": (0, "F", ["missing_start"]),
    "[/Q@1 ]/Q@2": (2, "P", []),
    "[@1 ]@2 {@10 }@12": (5, "P", []),
    "]@5": (0, "F", ["orphan_close"]),
}

# (hourly flags for one day, daily flag) -> (mismatch reasons, daily flag after repair).
DAYS = {
    ("[ ]", " "): ("F", "P"),
    ("[ ]", "I"): ("", "I"),
    ("./q", None): ("F", "P"),
    ("a", ""): ("O", "P"),
    ("a A", " "): ("", " "),
    ("a A/Q", " "): ("F", "P"),
    ("A a", " "): ("E", "P"),
    ("A/Q", " "): ("FO", "P"),
    ("a a", " "): ("", " "),
    ("a A A a", None): ("", None),
    (",", " "): ("", " "),
    ("{", "T"): ("F", "P"),
}


def key_by_station_id(cases) -> dict:
    return {f"{number:06d}": case for number, case in enumerate(cases)}


def test_coverage_cases(spark):
    cases = key_by_station_id(MONTH_CASES)
    rows = [
        row
        for station, text in cases.items()
        for row in parse_flagged_hours(text, station=station)
    ]
    hourly_df = frame(spark, HOURLY, rows)
    anomalies = coverage.flag_sequence_anomalies(hourly_df).collect()
    assert MONTH_CASES == {
        cases[row.station]: (
            row.missing_hours,
            row.cov_flag,
            [
                anomaly_row.anomaly
                for anomaly_row in anomalies
                if anomaly_row.station == row.station
            ],
        )
        for row in coverage.monthly_coverage(hourly_df).collect()
    }


def test_span_does_not_cross_month_boundary(spark):
    hourly_df = frame(spark, HOURLY, parse_flagged_hours("[@740 ]@750"))
    assert to_sorted_tuples(
        coverage.monthly_coverage(hourly_df), "period", "hours", "missing_hours"
    ) == [
        ("1999-01", 744, 0),
        ("1999-02", 672, 0),
    ]


def test_february_hours_follow_leap_year_rules(spark):
    hourly_df = frame(
        spark, HOURLY, [hour(1, start=dt.date(year, 2, 1)) for year in (1900, 2000)]
    )
    coverage_df = coverage.monthly_coverage(hourly_df)
    assert to_sorted_tuples(coverage_df, "period", "hours") == [
        ("1900-02", 672),
        ("2000-02", 696),
    ]


def reference_missing_hours(flags: dict[int, tuple]) -> int:
    """Count missing hours, pairing each end flag with the first start flag after the previous end flag."""
    start_hours = [hour_no for hour_no, (flag1, _) in flags.items() if flag1 in "a[{"]
    end_hours = sorted(
        hour_no for hour_no, (flag1, _) in flags.items() if flag1 in "A]}"
    )
    span_lengths = [
        end
        + 1
        - min(
            (start for start in start_hours if prev_end < start < end), default=end + 1
        )
        for prev_end, end in zip([0, *end_hours], end_hours)
        if flags[end][0] != "A" or flags[end][1] == "Q"
    ]
    return sum(span_lengths) + sum(
        flag1 not in "a[{A]}" and flag2 in "Qq" for flag1, flag2 in flags.values()
    )


month_flags_strategy = st.dictionaries(
    st.integers(1, 744),
    st.tuples(st.sampled_from("aA[]{}, g"), st.sampled_from(" QqZ")),
    min_size=1,
)


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    months=st.lists(month_flags_strategy, min_size=15, max_size=25),
    partitions=st.integers(1, 5),
)
def test_missing_hours_match_reference_implementation(spark, months, partitions):
    cases = key_by_station_id(months)
    rows = [
        hour(hour_no, 1, *flag_pair, station)
        for station, flags in cases.items()
        for hour_no, flag_pair in flags.items()
    ]
    actual_df = coverage.missing_hours(
        frame(spark, HOURLY, rows).repartition(partitions)
    )
    assert to_sorted_tuples(actual_df, "station", "missing_hours") == [
        (station, reference_missing_hours(flags)) for station, flags in cases.items()
    ]


def test_repair_cases(spark):
    cases = key_by_station_id(DAYS)
    rows = [
        row
        for station, (text, _) in cases.items()
        for row in parse_flagged_hours(text, station=station)
    ]
    hourly_df = frame(spark, HOURLY, rows)
    daily_df = frame(
        spark,
        DAILY,
        [day(BASE_DATE, flag1=flag, station=s) for s, (_, flag) in cases.items()],
    )
    mismatches = to_sorted_tuples(
        repair.flag_mismatches(hourly_df, daily_df), "station", "flag"
    )
    assert list(DAYS.values()) == [
        (
            "".join(
                reason
                for mismatch_station, reason in mismatches
                if mismatch_station == station
            ),
            flag,
        )
        for station, flag in to_sorted_tuples(
            repair.repair_daily_flags(hourly_df, daily_df), "station", "flag1"
        )
    ]


def test_repair_is_idempotent_and_consistent_with_totals(spark, awkward_tables):
    hourly_df, daily_df = (
        read_table(spark, awkward_tables, table) for table in (HOURLY, DAILY)
    )
    repaired_df = repair.repair_daily_flags(hourly_df, daily_df)
    assert (
        to_sorted_tuples(repair.repair_daily_flags(hourly_df, repaired_df))
        == to_sorted_tuples(repaired_df)
        != to_sorted_tuples(daily_df)
    )
    assert to_sorted_tuples(
        totals.complete_months_after_repair(hourly_df, daily_df)
    ) == to_sorted_tuples(totals.complete_months_daily(repaired_df))


def test_months_with_complete_hours_have_full_coverage(spark, awkward_tables):
    hourly_df = read_table(spark, awkward_tables, HOURLY)
    coverage_df = coverage.monthly_coverage(hourly_df)
    complete_months_df = totals.complete_months_hourly(hourly_df).join(
        coverage_df, ["station", "period"]
    )
    assert to_sorted_tuples(complete_months_df.select("cov_flag").distinct()) == [
        ("F",)
    ]


def test_mixed_units_count_as_fine_resolution_for_coverage_but_not_for_totals(spark):
    hourly_df = frame(spark, HOURLY, [hour(1, 10, units="HI"), hour(2, 20, units="HT")])
    assert to_sorted_tuples(coverage.monthly_coverage(hourly_df), "units_flag") == [
        (1,)
    ]
    assert to_sorted_tuples(
        totals.complete_months_hourly(hourly_df), "amount", "units_flag"
    ) == [(30, 2)]


def test_same_day_accumulation_excludes_year_from_hourly_totals_only(spark):
    month_starts = [dt.date(1999, month, 1) for month in range(1, 13)]
    hourly_df = frame(
        spark,
        HOURLY,
        [hour(9, 30, start=month_start) for month_start in month_starts]
        + parse_flagged_hours("a A"),
    )
    daily_df = frame(
        spark, DAILY, [day(month_start, 30) for month_start in month_starts]
    )
    yearly_from_daily_df = totals.complete_years(
        totals.complete_months_after_repair(hourly_df, daily_df)
    )
    assert to_sorted_tuples(yearly_from_daily_df, "year", "amount") == [(1999, 360)]
    assert totals.complete_years(totals.complete_months_hourly(hourly_df)).isEmpty()
