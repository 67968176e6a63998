"""Test that work stays balanced across tasks when one hot key holds half of all rows. The rows are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, overlay, spark_partition_id

from rainledger.analysis.screening import find_duplicate_months
from rainledger.analysis.storms import group_into_storms
from rainledger.numbering import numbered
from rainledger.operators import records, skew, spatial
from rainledger.operators.history import get_latest_station_versions
from tests.builders import frame, make_record_line, to_sorted_tuples
from tests.comparison import get_query_plan

ROW_COUNT = 20_000


@pytest.fixture(scope="module")
def ids(spark):
    """Return sequential IDs with a skewed key, in a session whose low thresholds simulate cluster-scale data."""
    session = spark.newSession()
    for setting, value in {
        "autoBroadcastJoinThreshold": "-1",
        "leafNodeDefaultParallelism": "8",
        "adaptive.coalescePartitions.enabled": "false",
        "adaptive.advisoryPartitionSizeInBytes": "1k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    }.items():
        session.conf.set(f"spark.sql.{setting}", value)
    return session.range(ROW_COUNT, numPartitions=8).selectExpr(
        "id", "lpad(id * (id % 2), 6, '0') AS key"
    )


def assert_evenly_distributed(df, expected_count: int) -> None:
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == expected_count
    assert max(partition_sizes) < expected_count / 4


def test_duplicate_lines_are_evenly_distributed(ids):
    lines_df = ids.select(
        col("id").alias("line_id"),
        overlay(lit(make_record_line()), "key", 4).alias("line"),
    )
    staged_df = records.stage_lines(lines_df)
    for transform in (records.losing_positions, records.rejected_lines):
        assert_evenly_distributed(
            transform(staged_df, records.deduplicate_station_days(staged_df)),
            ROW_COUNT // 2 - 1,
        )


def test_row_numbering_uses_multiple_partitions(ids):
    numbered_df = numbered(ids, ["key", "id"], "number")
    assert [n for _, n in to_sorted_tuples(numbered_df, "number", "id")] == [
        *range(0, ROW_COUNT, 2),
        *range(1, ROW_COUNT, 2),
    ]
    assert to_sorted_tuples(numbered_df, "number") == list(zip(range(1, ROW_COUNT + 1)))
    assert (
        len(
            {
                row[0]
                for row in numbered_df.select(spark_partition_id(), "number").collect()
            }
        )
        > 3
    )


def test_duplicate_months_are_evenly_distributed(ids):
    hourly_df = ids.selectExpr(
        "string(id) AS station",
        "'1999-01' AS period",
        "DATE '1999-01-01' AS read_date",
        "explode(sequence(100, 500, 100)) AS read_hour",
        "int(key) + 1 AS amount",
    )
    assert_evenly_distributed(find_duplicate_months(hourly_df), ROW_COUNT // 2)


def test_tied_station_versions_are_evenly_distributed(ids):
    history_df = ids.selectExpr(
        "key AS coop_id", "DATE '1999-01-01' AS begin_date", "md5(string(id)) AS source"
    )
    latest_pdf = (
        get_latest_station_versions(history_df)
        .withColumn("task", spark_partition_id())
        .toPandas()
    )
    assert len(latest_pdf) == ROW_COUNT
    assert latest_pdf.task.value_counts().max() < ROW_COUNT / 4


def test_storms_of_skewed_station_are_evenly_distributed(ids):
    assert_evenly_distributed(
        group_into_storms(
            ids.selectExpr("key AS station", "int(id) * 50 AS clock", "1 AS amount")
        ),
        ROW_COUNT,
    )


def test_dense_gauge_cluster_is_counted_without_pairwise_join(ids):
    sites_df = ids.selectExpr(
        "40 + id % 100 / 1e5 AS lat", "5 + id div 100 / 1e5 AS lon"
    )
    link_count, neighbour_count = (
        spatial.build_neighbourhoods(sites_df, 25)
        .reach.selectExpr("count(*)", "sum(sites)")
        .first()
    )
    assert neighbour_count == ROW_COUNT**2
    assert link_count <= 8 * ROW_COUNT


def test_neighbour_counts_for_dispersed_gauges_are_exact_and_scale_subquadratically(
    spark,
):
    def verify_and_count_links(num_gauges: int) -> int:
        coordinates = sorted(
            np.random.default_rng(1).uniform((40, 5), (41, 6), (num_gauges, 2)).tolist()
        )
        reach_df = spatial.build_neighbourhoods(
            frame(spark, "lat double, lon double", coordinates), 25
        ).reach
        gauge_counts = to_sorted_tuples(
            reach_df.groupBy("lat").agg(F.sum("sites"), count("*"))
        )
        lat, lon = np.radians(coordinates).T[:, :, None]
        cosines = np.sin(lat) * np.sin(lat.T) + np.cos(lat) * np.cos(lat.T) * np.cos(
            lon - lon.T
        )
        assert [row[1] for row in gauge_counts] == (cosines >= np.cos(25 / 6371)).sum(
            axis=1
        ).tolist()
        return sum(row[2] for row in gauge_counts)

    assert verify_and_count_links(4000) < 10 * verify_and_count_links(1000)


def test_broadcast_if_small_respects_row_limit(ids):
    def get_join_plan(limit: int) -> str:
        return get_query_plan(
            ids.join(skew.broadcast_if_small(ids.select("id"), limit), "id")
        )

    assert "Broadcast" in get_join_plan(ROW_COUNT)
    assert "Broadcast" not in get_join_plan(ROW_COUNT - 1)
