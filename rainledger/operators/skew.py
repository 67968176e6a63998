"""Salting, repartitioning and join hint helpers for handling data skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, collect_set, explode, expr

NUM_SALTS = 1024

# The maximum number of six-digit station IDs. With narrow rows, this is about 100 MB.
MAX_BROADCAST_ROWS = 1_000_000


def add_salt(df: DataFrame, *salt_by: str, salts: int = NUM_SALTS) -> DataFrame:
    """Add a ``salt`` column by hashing ``salt_by``, so that it is deterministic across task retries."""
    return df.withColumn("salt", expr(f"pmod(hash({', '.join(salt_by)}), {salts})"))


def collect_salts() -> Column:
    """Return an aggregate that collects a group's distinct salt values as ``salts``."""
    return collect_set("salt").alias("salts")


def explode_salts(groups_df: DataFrame) -> DataFrame:
    """Replicate each group's row once per salt. Only large groups have many salts."""
    return groups_df.withColumn("salt", explode("salts")).drop("salts")


def with_group_summary(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    salt_by: Sequence[str],
    having: str = "true",
) -> DataFrame:
    """Add group-level aggregates to every row, as a skew-resistant alternative to a window.

    The aggregates combine before the shuffle and are joined back on key and salt, so large groups
    are split across tasks. Rows with a null key and groups that fail ``having`` are dropped.
    """
    df = add_salt(df, *salt_by)
    groups_df = df.groupBy(*keys).agg(*aggregates, collect_salts()).filter(having)
    return df.join(explode_salts(groups_df), [*keys, "salt"]).drop("salt")


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join on ``keys``, salting by the ``salt_by`` columns to distribute each key across tasks.

    Each ``lookup_df`` row is replicated once per salt that its key has in ``skewed_df``, so only
    hot keys are heavily replicated. ``skewed_df`` is evaluated twice and should be cheap to read.
    """
    skewed_df = add_salt(skewed_df, *salt_by)
    replicated_df = (
        skewed_df.select(*keys, "salt")
        .distinct()
        .join(disable_broadcast(lookup_df), list(keys))
    )
    return skewed_df.join(disable_broadcast(replicated_df), [*keys, "salt"], how).drop(
        "salt"
    )


def repartition_for_explode(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition ahead of an operation that greatly increases the row count.

    Adaptive query execution (AQE) sizes tasks by input bytes and would coalesce these rows into too
    few partitions. An explicit partition count, at least one per core, prevents this.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism), *keys
    )


def prepare_for_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it on its grouping key to a potentially skewed DataFrame.

    AQE splits a skewed join only if both sides come directly from a shuffle. The added shuffle
    also exposes the aggregate's actual size, so it is broadcast when it is small.
    """
    return aggregated_df.hint("rebalance")


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a DataFrame that is much larger than its source files suggest.

    Spark estimates sizes from files, where a reading takes a few bytes, and does not account for
    exploded rows. Without the hint, it might broadcast millions of rows.
    """
    return df.hint("merge")


def broadcast_if_small(
    narrow_df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Count a narrow DataFrame and mark it for broadcast if it has at most ``max_rows`` rows.

    AQE would discover an aggregate's size on its own, but only after it has started shuffling the
    fact table on the other side of the join. Larger DataFrames use a sort-merge join.
    """
    return (
        broadcast(narrow_df)
        if narrow_df.count() <= max_rows
        else disable_broadcast(narrow_df)
    )
