"""Test the storage tank simulation against an hour-by-hour reference implementation. The rainfall is synthetic."""

import random

from rainledger.analysis.storage import CAPACITIES, simulate_storm_storage
from rainledger.schemas import HOURLY
from tests.builders import frame, hour, to_sorted_tuples
from tests.comparison import get_query_plan


def compute_expected_storage(
    station: str, rain_by_hour: dict[int, int], capacity: int
) -> list[tuple]:
    level, hours_by_year = 0, {}
    for hour_number in range(1, max(rain_by_hour) + 1):
        uncapped_level = max(level + rain_by_hour.get(hour_number, 0) - 1, 0)
        level = min(uncapped_level, capacity)
        if hour_number in rain_by_hour:
            date = hour(hour_number)[3]
            hours_by_year.setdefault(date.year, []).append(
                (date, uncapped_level - level, level)
            )
    rows = []
    for year, hours in hours_by_year.items():
        _, overflows, levels = zip(*hours)
        overflow_dates = [date for date, overflow, _ in hours if overflow]
        rows.append(
            (
                station,
                year,
                capacity,
                sum(overflows),
                len(overflow_dates),
                len(set(overflow_dates)),
                max(levels),
            )
        )
    return rows


def test_simulation_matches_reference_for_uneven_years_without_array_aggregate(spark):
    rng = random.Random(4)
    year_boundary_hours = [*range(8600, 8900), *range(17400, 17700)]
    rain_by_station = {
        f"01000{n}": {
            hour_number: rng.randint(1, 30)
            for hour_number in rng.sample(year_boundary_hours, num_wet_hours)
        }
        for n, num_wet_hours in enumerate([1, 30, 60, 500])
    }
    rows = [
        hour(hour_number, amount, station=station)
        for station in rain_by_station
        for hour_number, amount in rain_by_station[station].items()
    ]
    storage_df = simulate_storm_storage(frame(spark, HOURLY, rows))
    assert "aggregate(hours" not in get_query_plan(storage_df, "extended")
    expected = [
        row
        for station in rain_by_station
        for capacity in CAPACITIES
        for row in compute_expected_storage(station, rain_by_station[station], capacity)
    ]
    assert to_sorted_tuples(storage_df.drop("rain_amount", "captured_share")) == sorted(
        expected
    )
