"""Edge-case query tests on small synthetic inputs with hand-computed expected results."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from rainledger.analysis.storage import simulate_storm_storage
from rainledger.operators.export import format_day_records
from rainledger.queries.catalog import all_queries
from rainledger.schemas import DAILY, HOURLY
from tests import awkward
from tests.builders import (
    STATION,
    day,
    parse_flagged_hours,
    frame,
    hour,
    make_feed_message,
    make_record_line,
    to_sorted_tuples,
    version,
)

S = STATION


def january_date(day_number: int) -> dt.date:
    return dt.date(1999, 1, 1) + dt.timedelta(day_number - 1)


def after(hours: int, seconds: int = 0) -> dt.timedelta:
    return dt.timedelta(hours=hours, seconds=seconds)


# Maps each query name to its input tables and complete expected result.
EXAMPLES = {
    "flag_intervals": (
        {
            "hourly_raw": parse_flagged_hours(
                "a@1 [@2 A/q@4 {@24 ,@25 A/Q@26 ]@30 a@40 }@41 [@744 ]@745"
            )
        },
        [
            (
                S,
                "1999-01",
                january_date(1),
                100,
                "a",
                january_date(1),
                400,
                "A",
                4,
                False,
            ),
            (
                S,
                "1999-01",
                january_date(1),
                2400,
                "{",
                january_date(2),
                200,
                "A",
                3,
                True,
            ),
            (
                S,
                "1999-01",
                january_date(2),
                1600,
                "a",
                january_date(2),
                1700,
                "}",
                2,
                True,
            ),
        ],
    ),
    "file_record_counts": (
        {
            "record_lines": [
                *(
                    (n, "a.txt", line)
                    for n, line in enumerate(
                        ["x" * 27 + "999", " \t", "x" * 27 + "000", "x"]
                    )
                ),
                (4, "a.txt", make_record_line()),
                (5, "b.dat", ""),
                (6, "c.TXT", make_record_line()),
            ]
        },
        [("a.txt", 4, 999, 1, 2), ("b.dat", 0, 0, 1, 0)],
    ),
    "error_day_evidence": (
        {
            "hourly_raw": parse_flagged_hours("a@1 A/q@2 a@3 }@25 ,@49 g/Z@50"),
            "daily_raw": [
                day(january_date(1), flag1="I"),
                day(january_date(3), flag1="p"),
                day(january_date(4), flag1="P"),
            ],
        },
        [
            ("error_days_d", S, january_date(1), None),
            ("error_days_d", S, january_date(4), None),
            ("error_days_h", S, january_date(1), None),
            ("error_days_h", S, january_date(2), None),
            ("error_days_ha", S, january_date(1), 3),
        ],
    ),
    "repair_rate_by_quarter": (
        {
            "hourly_raw": [
                *parse_flagged_hours("a/Q@1 [@25 A@49 a@50 ]@73"),
                hour(1, flag2="q", station="020001"),
            ],
            "daily_raw": [
                *(
                    day(january_date(1)),
                    day(january_date(2), flag1="I"),
                    day(january_date(3), flag1=None),
                    day(january_date(90)),
                    day(january_date(91)),
                ),
                day(january_date(1), station="020001"),
            ],
        },
        [(1999, 1, 5, 1, 3, 2, 0.75), (1999, 2, 1, 0, 0, 0, None)],
    ),
    "station_identity_groups": (
        {
            "station_hist": [
                version("010001", source_id="9"),
                version("010002", source_id="9", ghcnd_id="g"),
                version(None, source_id="10", ghcnd_id="g", ncdcstn_id="n"),
                version("010002", source_id="11"),
                version(None, source_id="12", ghcnd_id="n"),
                version("010003", source_id="13"),
                version("010003", ghcnd_id="g"),
            ]
        },
        [
            ("10", "10", 3, 2),
            ("11", "10", 3, 2),
            ("12", "12", 1, 0),
            ("13", "13", 1, 1),
            ("9", "10", 3, 2),
        ],
    ),
    "key_violations": (
        {
            "hourly_raw": [hour(1), hour(9)],
            "hourly_feed": [
                make_feed_message(n, hour(n, units=None if n == 3 else "HI"))
                for n in (1, 2, 2, 3, 4)
            ],
        },
        [
            (S, january_date(1), 100, 1, 0, True),
            (S, january_date(1), 200, 2, 0, False),
            (S, january_date(1), 300, 1, 1, False),
        ],
    ),
    "yearly_table_counts": (
        {
            "hourly_raw": [hour(1), hour(8760, None)],
            "daily_raw": [day(january_date(366))],
        },
        [("1999", 2, 0), ("2000", 0, 1), ("total", 2, 1)],
    ),
    "daily_total_check": (
        {
            "hourly_raw": [
                hour(1, 12),
                hour(2, -2),
                hour(3, 99999),
                hour(25, None),
                hour(49),
                hour(73),
            ],
            "daily_raw": [
                day(january_date(1)),
                day(january_date(3), 99999),
                day(january_date(4), 11),
                day(january_date(5), None),
            ],
        },
        [
            (S, january_date(2), None, 0, "no_daily_row"),
            (S, january_date(3), 99999, 10, "unknown_total"),
            (S, january_date(4), 11, 10, "differs"),
            (S, january_date(5), None, None, "no_hourly_rows"),
        ],
    ),
    "station_timeline_audit": (
        {
            "station_hist": [
                version(S, january_date(start), january_date(end))
                for start, end in [(1, 9), (1, 9), (3, 4), (10, 12), (15, 16), (8, 6)]
            ]
        },
        [
            (S, january_date(3), january_date(4), "overlap", 2),
            (S, january_date(8), january_date(6), "reversed", 2),
            (S, january_date(15), january_date(16), "gap", 2),
        ],
    ),
    "daily_with_station_version": (
        {
            "daily_raw": [day(january_date(n)) for n in (1, 2, 3, 4)],
            "station_hist": [
                version(S, january_date(1), january_date(3), lat=1.0),
                version(S, january_date(2), january_date(2), lon=5.0),
                version(S, january_date(2), january_date(2), lat=99.0),
            ],
        },
        [
            (S, january_date(1), 10, january_date(1), 1.0, None, None),
            (S, january_date(2), 10, january_date(2), 99.0, None, None),
            (S, january_date(3), 10, january_date(1), 1.0, None, None),
            (S, january_date(4), 10, None, None, None, None),
        ],
    ),
    "storm_events": (
        {
            "hourly_raw": [
                hour(20, 3),
                hour(26, 9),
                hour(27, 9),
                hour(30, flag2="Q"),
                hour(34, 1),
            ]
        },
        [
            (S, january_date(1), 2000, january_date(2), 300, 8, 3, 21, 9, 6),
            (S, january_date(2), 1000, january_date(2), 1000, 1, 1, 1, 1, 0),
        ],
    ),
    "dry_and_wet_spells": (
        {
            "daily_raw": [
                day(january_date(1), 0),
                day(january_date(31), 4),
                day(january_date(32), 5),
                day(january_date(60), 0, "I"),
            ]
        },
        [
            (S, january_date(1), january_date(30), "dry", 30, 0, True),
            (S, january_date(31), january_date(32), "wet", 2, 9, False),
            (S, january_date(33), january_date(59), "dry", 27, 0, True),
        ],
    ),
    "spread_accumulations": (
        {
            "hourly_raw": [
                hour(743, 0, "a"),
                hour(744, 99999, "A"),
                hour(745, 8, "A"),
                *parse_flagged_hours("a@1 A/Q@2"),
            ]
        },
        [
            (S, january_date(31), 2300, 2, 3),
            (S, january_date(31), 2400, 3, 3),
            (S, january_date(32), 100, 3, 3),
        ],
    ),
    "stream_daily_totals": (
        {
            "hourly_feed": [
                make_feed_message(1, hour(24, 5)),
                make_feed_message(2, hour(24, 7), after(72, -1)),
                make_feed_message(3, hour(24, 9), after(72)),
                make_feed_message(4, hour(25, 99999, "A")),
                make_feed_message(5, hour(26, 2, "a")),
            ]
        },
        [(S, january_date(1), 1, 7, " "), (S, january_date(2), 2, 2, "P")],
    ),
    "stream_feed_health": (
        {
            "state_codes": [("01", "XX", "Made Up")],
            "hourly_feed": [
                *[make_feed_message(1, hour(1), after(24))] * 2,
                make_feed_message(2, hour(1), after(24, 1)),
                (
                    3,
                    dt.datetime(1999, 1, 2),
                    None,
                    "HI",
                    january_date(1),
                    100,
                    1,
                    " ",
                    " ",
                ),
            ],
        },
        [
            (january_date(2), "01", "Made Up", 2, 0, 1),
            (january_date(2), "none", None, 1, 1, 0),
        ],
    ),
    "stream_monthly_coverage": (
        {
            "hourly_raw": [hour(1, flag1="["), hour(800)],
            "hourly_feed": [make_feed_message(1, hour(186, flag1="]"))],
        },
        [(S, "1999-01", 744, 186, 0.75, "P", 1)],
    ),
    "export_record_files": (
        {
            "hourly_raw": [hour(24, -5, "", "Q"), hour(1, None, None)],
            "daily_raw": [day(january_date(1), 7), day(dt.date(2011, 12, 1), 0)],
        },
        [
            (
                S,
                january_date(1),
                "1999.txt",
                "HPD01000800HPCPHI19990100010030100 99999  2400-00005 Q2500 00007P ",
            ),
            (
                S,
                dt.date(2011, 12, 1),
                "3240dec2011.dat",
                "HPD01000800HPCPHI20111200010012500 00000  ",
            ),
        ],
    ),
}


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(spark, tmp_path, name):
    tables, expected = EXAMPLES[name]
    input_dir = awkward.write_tables(
        tmp_path, {table: tables.get(table.name, []) for table in awkward.INPUT_TABLES}
    )
    assert to_sorted_tuples(all_queries()[name](spark, input_dir)) == expected


def test_format_day_records_reports_rejection_reasons(spark):
    hourly_rows = [hour(1), hour(25, -100_000), hour(49, flag1="ab")]
    daily_rows = [
        day(january_date(2)),
        day(january_date(3)),
        day(january_date(4), units="H"),
        day(january_date(5), -99_999),
    ]
    formatted_df = format_day_records(
        frame(spark, HOURLY, hourly_rows), frame(spark, DAILY, daily_rows)
    )
    reasons = [
        reason for _, reason in to_sorted_tuples(formatted_df, "read_date", "reason")
    ]
    assert reasons == [
        "no_daily_row",
        "amount_or_flag",
        "amount_or_flag",
        "units",
        None,
    ]


def test_storm_storage_matches_hourly_reference_simulation_across_years(spark):
    rng, rows, expected = random.Random(1), [], []
    for station in ("000001", "000002", "000003"):
        rain_by_hour = {
            center_hour + rng.randint(-90, 90): rng.randint(1, 60)
            for center_hour in (100, 8760, 26304)
            for _ in range(12)
        }
        rain_by_hour[8000] = rng.choice([1, 30_000])
        rows += [
            hour(hour_number, amount, station=station)
            for hour_number, amount in rain_by_hour.items()
        ]
        for capacity in (25, 200, 25_000):
            level, wet_hours_by_year = 0, defaultdict(list)
            for hour_number in range(1, max(rain_by_hour) + 1):
                uncapped_level = max(level + rain_by_hour.get(hour_number, 0) - 1, 0)
                level = min(uncapped_level, capacity)
                if hour_number in rain_by_hour:
                    date = january_date((hour_number - 1) // 24 + 1)
                    wet_hours_by_year[date.year].append(
                        (rain_by_hour[hour_number], uncapped_level - level, level, date)
                    )
            for year, wet_hours in wet_hours_by_year.items():
                amounts, overflows, levels, _ = zip(*wet_hours)
                overflow_dates = [
                    date for _, overflow, _, date in wet_hours if overflow
                ]
                metrics = (
                    sum(amounts),
                    sum(overflows),
                    len(overflow_dates),
                    len(set(overflow_dates)),
                    max(levels),
                )
                expected.append(
                    (
                        station,
                        year,
                        capacity,
                        *metrics,
                        1 - sum(overflows) / sum(amounts),
                    )
                )
    rows += [hour(2, 99999, station="000001"), hour(3, 500, "A", station="000001")]
    assert to_sorted_tuples(
        simulate_storm_storage(frame(spark, HOURLY, rows), (25, 200, 25_000))
    ) == sorted(expected)
