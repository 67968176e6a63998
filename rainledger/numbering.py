"""Assign global row numbers without shuffling all rows into a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, row_number, spark_partition_id

from rainledger.scratch import materialize


def numbered(df: DataFrame, order_by: Sequence[str], output_col: str) -> DataFrame:
    """Add a 1-based row number. Rows are range-partitioned, and only the partition counts go through one task."""
    # Range boundaries are sampled, so materialize to keep partition IDs stable before they are referenced.
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("range", spark_partition_id())
    )
    preceding_count = F.sum("count").over(Window.orderBy("range")) - col("count")
    offsets = (
        partitioned.groupBy("range")
        .count()
        .select("range", preceding_count.alias(output_col))
    )
    local_row_number = row_number().over(Window.partitionBy("range").orderBy(*order_by))
    return (
        partitioned.join(broadcast(offsets), "range")
        .withColumn(output_col, col(output_col) + local_row_number)
        .drop("range")
    )
