"""Time-series window operations that avoid processing a station's entire history in one task.

Each helper partitions the time axis into blocks so that windows run per block, and handles the
rows at block boundaries separately.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, count_if, expr, isnull, lag, lead, when

# Block size in hours, slightly less than one year.
BLOCK_SIZE = 8192


def assign_overlapping_blocks(
    df: DataFrame, back: int = 0, ahead: int = 0, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Assign each row a ``block`` by ``clock``, and replicate it to neighbouring blocks that need it.

    ``own`` is true in a row's original block. From each such row, a window partitioned by block
    can look ``back`` hours backward and ``ahead`` hours forward.
    """
    blocks_sql = f"sequence(floor((clock - {ahead}) / {block_size}), floor((clock + {back}) / {block_size}))"
    return df.selectExpr("*", f"explode({blocks_sql}) AS block").selectExpr(
        "*", f"block = floor(clock / {block_size}) AS own"
    )


def with_previous_value(
    df: DataFrame,
    keys: Sequence[str],
    order_column: str,
    value_sql: str,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Add ``previous``: the lag of ``value_sql`` per key by ``order_column``, or null for the first row."""
    block_window = Window.partitionBy(*keys, "block").orderBy(order_column)
    lagged_df = df.withColumn(
        "block", expr(f"floor({order_column} / {block_size})")
    ).withColumns(
        {
            "previous": lag(expr(value_sql)).over(block_window),
            "is_first": isnull(lag(order_column).over(block_window)),
            "is_last": isnull(lead(order_column).over(block_window)),
        }
    )
    # Move each block's first and last rows to a shared null block to lag across block boundaries.
    cross_block_lag = when(col("is_first"), lag(expr(value_sql)).over(block_window))
    return (
        lagged_df.withColumn("block", expr("if(is_first OR is_last, NULL, block)"))
        .withColumn("previous", coalesce("previous", cross_block_lag))
        .selectExpr(*df.columns, "previous")
    )


def merge_runs(
    intervals: DataFrame,
    keys: Sequence[str],
    max_step: int,
    measures: Mapping[str, str],
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Merge intervals (``first``, ``last``) that start at most ``max_step`` after the previous one ends.

    Intervals for the same key must not overlap. ``measures`` maps each additional column to an
    aggregate function, such as 'sum' or 'max', which is also applied to partial results.
    """
    block_window = Window.partitionBy(*keys, "block").orderBy("first")
    cumulative_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    step = col("first") - lag("last").over(block_window)
    run_id = count_if(expr(f"step > {max_step}")).over(cumulative_window)
    aggregates = [
        expr("min(first) AS first"),
        expr("max(last) AS last"),
        *(expr(f"{agg_func}({name}) AS {name}") for name, agg_func in measures.items()),
    ]

    def merge_within_blocks(df: DataFrame) -> DataFrame:
        numbered_df = df.withColumn("step", step).withColumn("run", run_id)
        return numbered_df.groupBy(*keys, "block", "run").agg(*aggregates)

    partial_df = merge_within_blocks(
        intervals.withColumn("block", expr(f"floor(first / {block_size})"))
    )
    # Only a block's first run, or one near its end, can cross a boundary. Merge these in a shared null block.
    at_boundary_sql = f"run = 0 OR last + {max_step} >= (block + 1) * {block_size}"
    merged_df = merge_within_blocks(
        partial_df.withColumn("block", expr(f"if({at_boundary_sql}, NULL, block)"))
    )
    return merged_df.selectExpr(*keys, "first", "last", *measures)
