"""Scalability regression tests for physical query plans."""

import re

import pytest

from rainledger.plans.summaries import extract_hourly_range
from rainledger.queries.catalog import all_queries
from rainledger.schemas import HOURLY
from rainledger.sources.warehouse import Replace
from tests.builders import STATION, frame, hour
from tests.comparison import get_query_plan

# Maximum number of shuffles per query when no table is small enough to broadcast.
EXPECTED_SHUFFLES = {
    "parse_day_records": 0,
    "clean_station_numbers": 0,
    "file_record_counts": 1,
    "flag_intervals": 1,
    "suspect_hourly_readings": 1,
    "fit_wet_day_amounts": 1,
    "dense_hourly_days": 1,
    "monthly_coverage": 2,
    "flag_mismatches": 2,
    "storm_events": 2,
    "annual_duration_maxima": 2,
    "rolling_rain_totals": 2,
    "dry_and_wet_spells": 2,
    "drought_index": 4,
    "station_trends": 4,
}


@pytest.fixture(scope="module")
def at_scale(spark, sample):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return lambda name, mode="simple": get_query_plan(
        all_queries()[name](session, sample), mode
    )


@pytest.mark.parametrize("name", EXPECTED_SHUFFLES)
def test_plan_stays_within_shuffle_limit_and_avoids_python_udfs(at_scale, name):
    plan = at_scale(name)
    assert plan.count("Exchange ") <= EXPECTED_SHUFFLES[name]
    assert not re.search("SinglePartition|Python|InPandas|InArrow", plan)


@pytest.mark.parametrize(
    "name",
    [
        "nearest_stations",
        "neighbour_correlation",
        "gridded_monthly_rain",
        "daily_with_station_version",
    ],
)
def test_spatial_and_temporal_lookups_use_equi_joins(at_scale, name):
    assert not re.search(
        "Cartesian|NestedLoop|Broadcast|SinglePartition", at_scale(name)
    )


@pytest.mark.parametrize(
    "name", ["wettest_days_by_state", "audit_sample_months", "nearest_stations"]
)
def test_top_n_limit_is_applied_before_shuffle(at_scale, name):
    assert re.search("WindowGroupLimit .* Partial", at_scale(name))


def test_coverage_is_hash_aggregated_before_first_shuffle(at_scale):
    first_stage = at_scale("monthly_coverage").rsplit("Exchange ", 1)[1]
    assert (
        "HashAggregate" in first_stage
        and "Sort" not in first_stage
        and "amount" not in first_stage
    )


def test_stuck_gauge_detection_is_not_coalesced_into_large_sorts(at_scale):
    assert re.search(
        r"hashpartitioning\(station.*block.*REPARTITION_BY_NUM",
        at_scale("suspect_hourly_readings"),
    )


def test_flag_filters_are_pushed_down_to_scan(at_scale):
    assert re.search(
        r"PushedFilters: .*In\(flag1", at_scale("flag_intervals", "formatted")
    )


def test_range_query_prunes_partitions_and_row_groups(spark, warehouse):
    warehouse.commit(
        Replace(HOURLY, frame(spark, HOURLY, [hour(9000), hour(30), hour(2)]))
    )
    df = extract_hourly_range(warehouse, STATION, "1999-01")
    plan = get_query_plan(df, "formatted")
    assert re.search(
        r"PartitionFilters: .*period#\d+ >= 1999-01.*period#\d+ <= 1999-01", plan
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(station,.*LessThanOrEqual\(station,",
        plan,
    )
    assert list(map(tuple, df.collect())) == [hour(2), hour(30)]
