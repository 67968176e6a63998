"""Check that operators which partition work for scalability match naive reference implementations."""

import itertools
import math
import random
from collections import Counter

import pytest

from rainledger.operators import components, sequences, spatial
from tests.builders import frame, to_sorted_tuples


@pytest.mark.parametrize("block", [1, 7, 50, 10_000])
def test_runs_and_previous_values_are_independent_of_block_size(spark, block):
    rng = random.Random(block)
    spans = []
    expected_runs = []
    expected_previous = []
    for key in "ab":
        last = None
        for _ in range(150):
            gap = rng.choice([1, 2, 3, 4, 80])
            first = -900 if last is None else last + gap
            if last is None or gap > 3:
                expected_runs.append([key, first, None, 0])
            expected_previous.append((key, first, last))
            last = first + rng.choice([0, 0, 2, 60])
            expected_runs[-1][2:] = last, expected_runs[-1][3] + 1
            spans.append((key, first, last, 1))
    spans_df = frame(spark, "key string, first int, last int, n int", spans)
    assert to_sorted_tuples(
        sequences.merge_runs(spans_df, ["key"], 3, {"n": "sum"}, block)
    ) == list(map(tuple, expected_runs))
    lagged_df = sequences.with_previous_value(spans_df, ["key"], "first", "last", block)
    assert to_sorted_tuples(lagged_df, "key", "first", "previous") == expected_previous


def test_connected_components_converge_in_logarithmic_passes_across_partitions(
    spark, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    chain_edges = [(n, n + 1) for n in range(2999)]
    star_edges = [(5000, 5000 + n) for n in range(1, 1000)]
    edges_df = frame(
        session,
        "a bigint, b bigint",
        [*chain_edges, *star_edges, *star_edges, (7000, 7000), (7001, 7002)],
    )
    materialize_calls = []
    original_materialize = components.materialize
    monkeypatch.setattr(
        components,
        "materialize",
        lambda df: materialize_calls.append(1) or original_materialize(df),
    )
    labels = to_sorted_tuples(
        components.connected_components(edges_df), "component", "node"
    )
    groups = [
        [node for _, node in group]
        for _, group in itertools.groupby(labels, lambda row: row[0])
    ]
    assert sorted(groups) == [
        list(range(3000)),
        list(range(5000, 6000)),
        [7000],
        [7001, 7002],
    ]
    assert 1 < len(materialize_calls) <= 2 * math.log2(3000)


def distance(a: tuple, b: tuple) -> float:
    lat1, lon1, lat2, lon2 = map(math.radians, (*a, *b))
    h = (
        math.sin((lat2 - lat1) / 2) ** 2
        + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    )
    return 2 * 6371 * math.asin(math.sqrt(min(h, 1)))


@pytest.fixture(scope="module")
def crowded_sites() -> dict[str, tuple]:
    """Return site clusters ranging in spread from one point to 200 km, including at a pole and on the antimeridian."""
    rng, locations = random.Random(3), []
    centres = [(89.9, 0), (0, 180), (-40, 126)]
    spreads = [0, 1e-5, 1e-3, 0.1, 0.5, 2]
    for (lat, lon), spread in itertools.product(centres, spreads):
        for _ in range(25):
            wrapped_lon = (lon + rng.uniform(-spread, spread) + 180) % 360 - 180
            locations.append(
                (min(lat + rng.uniform(-spread, spread), 90.0), wrapped_lon)
            )
    rng.shuffle(locations)
    return {f"{number:06d}": location for number, location in enumerate(locations)}


def make_sites_df(spark, sites: dict[str, tuple]):
    return frame(
        spark,
        "station string, lat double, lon double",
        [(s, *location) for s, location in sites.items()],
    )


def test_nearest_sites_match_brute_force(spark, crowded_sites):
    expected = []
    for station, location in crowded_sites.items():
        distances = (
            (distance(location, other_location), other)
            for other, other_location in crowded_sites.items()
        )
        nearest = sorted(
            (round(km * 1000), other)
            for km, other in distances
            if km <= 100 and other != station
        )
        expected += [
            (station, rank, other)
            for rank, (_, other) in enumerate(nearest[:5], start=1)
        ]
    sites_df = make_sites_df(spark, crowded_sites)
    assert (
        to_sorted_tuples(
            spatial.nearest_sites(sites_df, sites_df, 5, 100),
            "station",
            "place",
            "neighbour",
        )
        == expected
    )


@pytest.mark.parametrize("radius", [0.05, 25])
def test_radius_searches_match_brute_force(spark, crowded_sites, radius):
    candidates = itertools.combinations(crowded_sites, 2)
    expected_pairs = [
        (a, b)
        for a, b in candidates
        if distance(crowded_sites[a], crowded_sites[b]) <= radius
    ]
    sites_df = make_sites_df(spark, crowded_sites)
    assert (
        to_sorted_tuples(spatial.site_pairs(sites_df, radius), "station_a", "station_b")
        == expected_pairs
    )
    neighbourhoods_df = spatial.build_neighbourhoods(sites_df, radius).reach
    site_counts_df = (
        sites_df.join(neighbourhoods_df, ["lat", "lon"]).groupBy("station").sum("sites")
    )
    assert dict(to_sorted_tuples(site_counts_df)) == Counter(
        itertools.chain(crowded_sites, *expected_pairs)
    )
