"""Row numbers and running sums over groups that are too large for one window partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
    struct,
    xxhash64,
)

from rainledger.llm.joins import join_lookup_table
from rainledger.numbering import numbered
from rainledger.operators.skew import broadcast_if_small
from rainledger.scratch import materialize

# monotonically_increasing_id() stores the row number within a partition in this many low bits.
_ROW_BITS = 33


def sort_into_range_partitions(df: DataFrame, *order_by: str) -> DataFrame:
    """Range-partition and sort the rows, adding a ``place`` id that is consecutive within each partition."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return sorted_df.withColumn("place", monotonically_increasing_id())


def _materialize_range_partitions(df: DataFrame, *order_by: str) -> DataFrame:
    """Add the partition id as ``range``, materializing first because range boundaries are sampled."""
    return materialize(sort_into_range_partitions(df, *order_by)).withColumn(
        "range", shiftright("place", _ROW_BITS)
    )


def sum_preceding_rows(
    value_col: str, partition_by: Sequence[str], order_by: Sequence[str]
) -> Column:
    """Return a window sum over the preceding rows, excluding the current one. Each group must fit in one task."""
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(value_col).over(window) - col(value_col)


def add_row_numbers(
    df: DataFrame, group_col: str, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Number each group's rows from 0. Large groups span many partitions, and only their counts are combined."""
    partitioned = _materialize_range_partitions(df, group_col, *order_by)
    offsets = (
        partitioned.groupBy(group_col, "range")
        .agg(count("*").alias("rows"), F.min("place").alias("first"))
        .select(
            group_col,
            "range",
            (sum_preceding_rows("rows", [group_col], ["range"]) - col("first")).alias(
                "shift"
            ),
        )
    )
    with_offsets = join_lookup_table(
        partitioned, materialize(offsets), [group_col, "range"], ["place"]
    )
    return with_offsets.withColumn(output_col, col("place") + col("shift")).drop(
        "place", "range", "shift"
    )


def add_file_order_index(df: DataFrame, output_col: str) -> DataFrame:
    """Add an increasing index to a Parquet table, ordered by file name and then by position in the file.

    A sorted table keeps its order on disk, but Spark reads its files back by size; the index recovers that order.
    Input that is not backed by Parquet files is materialized first. An existing ``output_col`` is replaced.
    """
    try:
        metadata = df.metadataColumn("_metadata")
        file_hash = xxhash64(metadata["file_path"]).alias("file")
        row_index = metadata["row_index"].alias("nth")
        with_metadata = df.select(
            struct("*").alias("row"),
            metadata["file_path"].alias("path"),
            file_hash,
            row_index,
        )
    except AnalysisException:
        return add_file_order_index(materialize(df), output_col)
    file_numbers = numbered(
        with_metadata.select("path", "file").distinct(), ["path"], "file_no"
    )
    with_file_numbers = with_metadata.drop("path").join(
        broadcast_if_small(file_numbers.drop("path")), "file"
    )
    original_cols = (
        col("row")[column].alias(column) for column in df.drop(output_col).columns
    )
    return with_file_numbers.select(
        *original_cols, (shiftleft("file_no", _ROW_BITS) + col("nth")).alias(output_col)
    )


def add_running_sum(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str],
    chunk_col: str,
    order_by: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Sum ``value_col`` over the preceding rows of each group, ordered by ``chunk_col`` and then ``order_by``.

    ``chunk_col`` splits a group into chunks that each fit in a task. One window runs over the chunk totals
    and another within each chunk. The grouping columns must not be null.
    """
    chunk_keys = [*group_cols, chunk_col]
    totals = df.groupBy(*chunk_keys).agg(F.sum(value_col).alias("total"))
    offsets = totals.select(
        *chunk_keys,
        sum_preceding_rows("total", group_cols, [chunk_col]).alias(output_col),
    )
    return df.join(offsets, chunk_keys).withColumn(
        output_col,
        col(output_col) + sum_preceding_rows(value_col, chunk_keys, order_by),
    )
