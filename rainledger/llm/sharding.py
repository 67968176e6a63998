"""Size-balanced sharding using longest-processing-time (LPT) scheduling (Graham, 1969)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr, greatest, lit, struct, xxhash64

from rainledger.llm.kernels.loads import plan_shards
from rainledger.llm.ordering import add_row_numbers
from rainledger.llm.tasks import run_kernel
from rainledger.operators.skew import (
    repartition_for_explode,
    disable_broadcast,
    salted_join,
)
from rainledger.scratch import materialize


def assign_shards(
    df: DataFrame, num_shards: int, size: Column, group: Column
) -> DataFrame:
    """Add each row's zero-based ``shard`` and its zero-based, contiguous ``slot`` within that shard.

    Rows with the same ``group`` go to the same shard and get consecutive slots. Groups are assigned in
    descending order of total ``size`` to the least loaded shard, with ties going to the lower shard id.
    Shard sizes therefore differ by at most the size of the largest group. All columns are shuffled, so
    select only the ones you need.

    Null group keys form one group. A null or negative size counts as 0, and a group's size is at least 1.
    Duplicate rows each get a slot. Empty input returns no rows. Input columns named ``shard`` or
    ``slot`` are replaced, and no other column names can conflict.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    # A hash collision is harmless: it only puts two groups in the same shard.
    keyed_df = materialize(
        df.select(
            xxhash64(group).alias("group"),
            greatest(size.cast("bigint"), lit(0)).alias("size"),
            struct("*").alias("row"),
        ).withColumn("tie", xxhash64(col("row").cast("string")))
    )
    group_sizes = materialize(
        keyed_df.groupBy("group").agg(expr("greatest(sum(size), 1) AS size"))
    )
    sharded_df = salted_join(
        keyed_df.drop("size"),
        _assign_groups_to_shards(group_sizes, num_shards),
        ["group"],
        ["tie"],
    )
    numbered_df = add_row_numbers(
        materialize(sharded_df), "shard", ["group", "tie"], "slot"
    )
    passthrough_cols = [
        name for name in df.columns if name.lower() not in ("shard", "slot")
    ]
    return numbered_df.select(
        *(col("row")[name].alias(name) for name in passthrough_cols), "shard", "slot"
    )


def _assign_groups_to_shards(group_sizes: DataFrame, num_shards: int) -> DataFrame:
    """Compute the exact LPT assignment without sending every group through a single task.

    Groups of equal size are interchangeable, so the scheduler's heap only needs a histogram of sizes.
    A corpus of n bytes has fewer than sqrt(2n) distinct sizes. The resulting plan maps each group's
    size and rank within that size to a shard.
    """
    histogram = (
        group_sizes.groupBy("size")
        .count()
        .repartition(1)
        .sortWithinPartitions(desc("size"))
    )
    output_schema = (
        "size bigint, runs array<struct<shard: int, first: bigint, last: bigint>>"
    )
    rank_ranges = run_kernel(
        histogram, plan_shards, output_schema, shards=num_shards
    ).selectExpr("size", "inline(runs)")
    plan = repartition_for_explode(rank_ranges, "size", "first").selectExpr(
        "size", "explode(sequence(first, last)) AS rank", "shard"
    )
    ranked_groups = add_row_numbers(group_sizes, "size", ["group"], "rank")
    return ranked_groups.join(disable_broadcast(plan), ["size", "rank"]).select(
        "group", "shard"
    )
