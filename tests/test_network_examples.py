"""Test the spatial and completeness reports on a few synthetic gauges against hand-computed results.

Most gauges are located on the equator, where a tenth of a degree is 11.119 km.
"""

import datetime as dt
from itertools import combinations

import numpy as np
import pytest

from rainledger.analysis.neighbours import neighbour_correlation
from rainledger.queries.catalog import all_queries
from rainledger.schemas import DAILY, STATION_HISTORY
from tests import awkward
from tests.builders import (
    day,
    parse_flagged_hours,
    frame,
    hour,
    to_sorted_tuples,
    version,
)
from tests.test_rainfall_examples import S, T, U, jan, months, round_floats

V, ELSEWHERE = "010011", "020001"


def make_equator_stations(*longitudes: float) -> list[tuple]:
    return [
        version(station, lat=0.0, lon=lon)
        for station, lon in zip((S, T, U, V), longitudes)
    ]


def make_january_rows(station: str, *amounts: int) -> list[tuple]:
    return [
        day(jan(day_of_month), amount, station=station)
        for day_of_month, amount in enumerate(amounts, start=1)
    ]


OBSERVED_DAILY_ROWS = [day(jan(1), station=station) for station in (S, T, U, V)]

# Query name -> (input tables, result filter, expected rows after filtering).
EXAMPLES = {
    "nearest_stations": (
        {
            "daily_raw": OBSERVED_DAILY_ROWS,
            "station_hist": make_equator_stations(179.9, -179.9, -179.9, 179.0),
        },
        "true",
        [
            (S, 1, T, 22.239),
            (S, 2, U, 22.239),
            (T, 1, U, 0.0),
            (T, 2, S, 22.239),
            (U, 1, T, 0.0),
            (U, 2, S, 22.239),
        ],
    ),
    "neighbour_check": (
        {
            "daily_raw": [
                *make_january_rows(S, 100, 99),
                *make_january_rows(T, 0, 0, 25, 24),
                *make_january_rows(U, 0, 0, 40, 40),
                day(jan(1), 500, "I", station=V),
            ],
            "station_hist": make_equator_stations(0.0, 0.1, 0.2, 0.3),
        },
        "true",
        [
            (S, jan(1), "isolated_wet", 100, 2, 0, 0),
            (S, jan(3), "isolated_dry", 0, 2, 25, 40),
        ],
    ),
    "fill_incomplete_months": (
        {
            **months(
                (S, 1999, 1, 10),
                (S, 1999, 4, 20),
                (T, 1999, 2, 100),
                (U, 1999, 2, 50),
                (T, 1999, 4, 70),
            ),
            "station_hist": make_equator_stations(0.0, 0.1, 0.2),
        },
        f"station = '{S}'",
        [
            (S, "1999-01", "observed", 10.0, 0),
            (S, "1999-02", "estimated", 90.0, 2),
            (S, "1999-03", "unknown", None, 0),
            (S, "1999-04", "observed", 20.0, 0),
        ],
    ),
    # The gauge at the cell centre has weight 1. The gauge on the cell edge has weight 1/773.
    "gridded_monthly_rain": (
        {
            **months((S, 1999, 1, 100), (T, 1999, 1, 874)),
            "station_hist": [
                version(S, lat=0.25, lon=179.75),
                version(T, lat=0.25, lon=180.0),
            ],
        },
        "true",
        [(180, 0, "1999-01", 1, 874.0), (180, 719, "1999-01", 2, 101.0)],
    ),
    "gauge_clusters": (
        {
            "daily_raw": OBSERVED_DAILY_ROWS,
            "station_hist": make_equator_stations(179.7, 179.9, -179.9, -179.67),
        },
        "true",
        [(S, S, 3, 1), (T, S, 3, 2), (U, S, 3, 1), (V, V, 1, 0)],
    ),
    "regional_rain_systems": (
        {
            "daily_raw": [
                *make_january_rows(S, 0, 0, 70, 49, 80),
                *make_january_rows(T, 0, 60),
                *make_january_rows(U, 50),
                day(jan(4), 90, "I", station=T),
            ],
            "station_hist": make_equator_stations(0.0, 0.4, 0.8),
        },
        "true",
        [(jan(1), U, jan(3), 3, 3, 180, 70), (jan(5), S, jan(5), 1, 1, 80, 80)],
    ),
    "state_coverage_rollup": (
        {
            "hourly_raw": [
                hour(1),
                *parse_flagged_hours("[@1 ]@186", station=T),
                *parse_flagged_hours("[@1 ]@744", station=ELSEWHERE),
            ]
        },
        "year = '1999' OR state_code = 'all'",
        [
            ("01", "1999", 2, 1, 1, 0, 1488, 186, 0.875),
            ("02", "1999", 1, 0, 0, 1, 744, 744, 0.0),
            ("all", "1999", 3, 1, 1, 1, 2232, 930, 0.583),
            ("all", "all", 3, 1, 1, 1, 2232, 930, 0.583),
        ],
    ),
    "month_completeness_matrix": (
        {
            "hourly_raw": [
                hour(1),
                *parse_flagged_hours("[@1 ]@5", station=T),
                hour(9, station=T, units="HT"),
            ],
            "daily_raw": OBSERVED_DAILY_ROWS,
        },
        "true",
        [
            (1999, "F", True, True, 1, 0),
            (1999, "P", False, False, 1, 1),
            (1999, "none", True, False, 2, 0),
        ],
    ),
    "outage_episodes": (
        {
            "hourly_raw": parse_flagged_hours(
                "[@743 ]@744 {@745 }@746 ./Q@747 [@748 ]@750"
            )
        },
        "true",
        [
            (S, jan(31), 2300, jan(32), 200, 2, 4, None),
            (S, jan(32), 400, jan(32), 600, 1, 3, 1),
        ],
    ),
    "station_record_inventory": (
        {
            "daily_raw": [
                *(day(dt.date(1999, month, 1)) for month in (1, 3, 7)),
                day(jan(2), None, "I", station=T),
            ],
            "station_hist": [version(S), version(S, jan(5)), version(S, jan(5))],
        },
        "true",
        [
            (S, jan(1), dt.date(1999, 7, 1), 3, 4, 3, 3, 2, jan(5)),
            (T, jan(2), jan(2), 1, 0, 0, 0, 0, None),
        ],
    ),
}


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(spark, tmp_path, name):
    tables, predicate, expected = EXAMPLES[name]
    tables_dir = awkward.write_tables(
        tmp_path, {table: tables.get(table.name, []) for table in awkward.INPUT_TABLES}
    )
    assert round_floats(
        to_sorted_tuples(all_queries()[name](spark, tables_dir).filter(predicate))
    ) == round_floats(expected)


def test_correlations_for_dense_cluster_spanning_multiple_blocks(spark):
    stations = [f"{number * 37 % 80:06d}" for number in range(80)]
    amounts = dict(
        zip(stations, np.random.default_rng(1).integers(0, 50, (80, 31)).tolist())
    )
    daily = frame(
        spark,
        DAILY,
        [
            row
            for station, series in amounts.items()
            for row in make_january_rows(station, *series)
        ],
    )
    sites = [
        version(station, lat=(n % 3 - 1) / 100, lon=n / 1000)
        for n, station in enumerate(stations)
    ]
    actual = to_sorted_tuples(
        neighbour_correlation(daily, frame(spark, STATION_HISTORY, sites))
    )
    pairs = list(combinations(sorted(stations), 2))
    assert [row[:2] for row in actual] == pairs
    assert [row[-1] for row in actual] == pytest.approx(
        [np.corrcoef(amounts[a], amounts[b])[0, 1] for a, b in pairs]
    )
