"""Test the rainfall analyses on small synthetic boundary cases with hand-computed expected results."""

import datetime as dt

import pytest

from rainledger.queries.catalog import all_queries
from tests import awkward
from tests.builders import (
    BASE_DATE,
    STATION,
    day,
    parse_flagged_hours,
    hour,
    to_sorted_tuples,
    version,
)

S, T, U = STATION, "010009", "010010"


def jan(day_number: int) -> dt.date:
    return BASE_DATE + dt.timedelta(day_number - 1)


def months(*totals: tuple[str, int, int, int]) -> dict[str, list[tuple]]:
    """Build hourly and daily fact rows for complete months from (station, year, month, amount) tuples."""
    month_starts = [
        (station, dt.date(year, month, 1), amount)
        for station, year, month, amount in totals
    ]
    return {
        "hourly_raw": [
            hour(1, amount, station=station, start=start_date)
            for station, start_date, amount in month_starts
        ],
        "daily_raw": [
            day(start_date, amount, station=station)
            for station, start_date, amount in month_starts
        ],
    }


def make_year_totals(
    year: int, january_amount: int, length: int = 12
) -> list[tuple[str, int, int, int]]:
    return [
        (S, year, month, january_amount * (month == 1))
        for month in range(1, length + 1)
    ]


def round_floats(rows: list[tuple]) -> list[tuple]:
    return [
        tuple(round(value, 3) if isinstance(value, float) else value for value in row)
        for row in rows
    ]


# Query name -> (input tables, filter applied to the result, expected rows).
EXAMPLES = {
    "dense_hourly_days": (
        {"hourly_raw": parse_flagged_hours(".@1 [@3 ]@5 ./Q@7 ]@9 a@743")},
        "day(read_date) IN (1, 2, 31)",
        [
            (S, jan(1), [10, 0, None, None, None, 0, None, 0, None] + [0] * 15, 19, 10),
            (S, jan(2), [0] * 24, 24, 0),
            (S, jan(31), [0] * 22 + [None] * 2, 22, 0),
        ],
    ),
    "utc_hourly_rain": (
        {
            "hourly_raw": [
                hour(1, 10),
                hour(24, 3),
                hour(1, 4, station=T),
                hour(1, 50, station=U),
            ],
            "station_hist": [
                version(S, utc_offset=5.5),
                version(T, utc_offset=7.0),
                version(T, utc_offset=6.0),
                version(T, BASE_DATE, utc_offset=99.0),
            ],
        },
        "true",
        [("01", jan(0), 18, 2, 14, 10), ("01", jan(1), 17, 1, 3, 3)],
    ),
    "diurnal_cycle": (
        {
            "hourly_raw": [
                hour(2, 99999),
                hour(24, 30, start=jan(59)),
                hour(1, start=jan(60)),
                hour(1, start=jan(365)),
            ]
        },
        "wet_hours > 0 OR read_hour = 200",
        [
            ("01", "DJF", 100, 1, 10, 0.25),
            ("01", "DJF", 200, 0, 0, 0.0),
            ("01", "DJF", 2400, 1, 30, 0.75),
            ("01", "MAM", 100, 1, 10, 1.0),
            ("01", "MAM", 200, 0, 0, 0.0),
        ],
    ),
    "annual_duration_maxima": (
        {"hourly_raw": [hour(8760, 20), hour(8762, 5), hour(8783, 5)]},
        "year = 2000",
        [
            *((S, 2000, hours, 5, jan(366), 200) for hours in (1, 2)),
            *((S, 2000, hours, 25, jan(366), 200) for hours in (3, 6, 12)),
            (S, 2000, 24, 30, jan(366), 2300),
        ],
    ),
    "design_rain_depths": (
        months(
            *make_year_totals(1999, 10),
            *make_year_totals(2000, 20),
            *make_year_totals(2001, 30),
            *make_year_totals(2002, 500, length=11)
        ),
        "duration_hours = 2 AND return_years IN (2, 100)",
        [(S, 2, 2, 3, 18.357, 9.179), (S, 2, 100, 3, 51.367, 25.683)],
    ),
    "rolling_rain_totals": (
        {
            "daily_raw": [
                day(jan(1), 100),
                day(jan(7), 10),
                day(jan(32), flag1="I"),
                day(jan(60), 5),
            ]
        },
        "dayofyear(read_date) IN (6, 7, 8, 30, 32, 60)",
        [
            (S, jan(6), 0, None, None, None, 59.049),
            (S, jan(7), 10, 110, None, None, 63.144),
            (S, jan(8), 0, 10, None, None, 56.830),
            (S, jan(30), 0, 0, 110, None, 5.596),
            (S, jan(60), 5, None, None, None, 5.0),
        ],
    ),
    "yearly_rain_indices": (
        {
            "daily_raw": [
                *months(
                    *make_year_totals(1999, 0), *make_year_totals(2000, 500, length=11)
                )["daily_raw"],
                *map(day, (jan(28), jan(30), jan(33)), (100, 99, 1)),
            ]
        },
        "true",
        [(S, 1999, 200, 3, 1, 100, 199, 100, 0)],
    ),
    "wettest_days_by_state": (
        {
            "daily_raw": [
                day(jan(n), amount)
                for n, amount in enumerate([500, 99999, 49, 50, *range(50, 60)], 1)
            ],
            "hourly_raw": [hour(1, 500, flag2="Q")],
        },
        "place NOT BETWEEN 2 AND 9",
        [
            ("01", 1, S, jan(14), 59),
            ("01", 10, S, jan(4), 50),
            ("01", 10, S, jan(5), 50),
        ],
    ),
    "monthly_normals": (
        months(
            (S, 1999, 1, 10),
            (S, 2000, 1, 20),
            (S, 2001, 1, 30),
            (S, 2005, 1, 100),
            (S, 1999, 2, 7),
        ),
        "true",
        [(S, 1, 4, 40.0, 25.0, 40.825, 10, 100), (S, 2, 1, 7.0, 7.0, None, 7, 7)],
    ),
    "state_monthly_rain": (
        months(
            (S, 1999, 1, 10), (S, 2000, 1, 30), (T, 2000, 1, 30), ("990001", 1999, 1, 0)
        )
        | {"state_codes": [("01", "AL", "Alabama")]},
        "true",
        [
            ("01", "1999-01", "Alabama", 1, 10.0, 20.0, 50.0, S),
            ("01", "2000-01", "Alabama", 2, 30.0, 25.0, 120.0, S),
            ("99", "1999-01", None, 1, 0.0, 0.0, None, "990001"),
        ],
    ),
    "station_trends": (
        months(
            (S, 1999, 1, 10),
            (S, 2000, 1, 10),
            (S, 2003, 1, 30),
            (S, 1999, 2, 4),
            (S, 2001, 2, 8),
            (T, 1999, 1, 1),
        ),
        "true",
        [(S, 4, 3, 3.5, 3.667, 1.044)],
    ),
    "drought_index": (
        months(
            (S, 1999, 1, 10),
            (S, 2000, 1, 10),
            (S, 2001, 1, 30),
            (S, 1999, 2, 1),
            (S, 2000, 2, 2),
        ),
        "true",
        [
            (S, "1999-01", 1, 10, 3, 0.375, -0.319),
            (S, "2000-01", 1, 10, 3, 0.375, -0.319),
            (S, "2001-01", 1, 30, 3, 0.75, 0.674),
        ],
    ),
    "approx_intensity_quantiles": (
        {
            "hourly_raw": [
                hour(n, amount)
                for n, amount in enumerate([0, 1, 1, 1, 1, 2, 2, 2, 2, 9, 9, 99999], 1)
            ]
        },
        "state_code = 'all'",
        [
            ("all", 500, 10, 2),
            ("all", 900, 10, 9),
            ("all", 990, 10, 9),
            ("all", 999, 10, 9),
        ],
    ),
    "approx_frequent_amounts": (
        {
            "hourly_raw": [
                hour(n, amount)
                for n, amount in enumerate([1] * 195 + [10] * 4 + [7], 1)
            ]
        },
        "true",
        [("01", "HI", 1, 200, 195), ("01", "HI", 10, 200, 4)],
    ),
    "approx_wet_station_counts": (
        {
            "hourly_raw": [
                *map(hour, (1, 2, 25, 8761)),
                hour(1, station=T),
                hour(1, 0, station=U),
            ]
        },
        "state_code = '01'",
        [("01", "1999", 4, 2, 3), ("01", "2000", 1, 1, 1), ("01", "all", 5, 2, 4)],
    ),
    "neighbour_correlation": (
        {
            "daily_raw": [
                day(jan(1)),
                day(jan(32)),
                day(jan(2), 5, station=T),
                day(jan(1), 0, station=U),
            ],
            "station_hist": [
                version(station, lat=0.0, lon=lon)
                for station, lon in ((S, 0.0), (T, 0.1), (U, 0.45))
            ],
        },
        "true",
        [(S, T, 11.119, 31, -1 / 30), (T, U, 38.918, 31, None)],
    ),
}


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(spark, tmp_path, name):
    tables, result_filter, expected = EXAMPLES[name]
    data_dir = awkward.write_tables(
        tmp_path, {table: tables.get(table.name, []) for table in awkward.INPUT_TABLES}
    )
    assert round_floats(
        to_sorted_tuples(all_queries()[name](spark, data_dir).filter(result_filter))
    ) == round_floats(expected)
