"""Helpers for overwriting or appending to a warehouse table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rainledger.operators.audit import validate_constraints, validate_partition_values
from rainledger.schemas import Table
from rainledger.scratch import materialize
from rainledger.sources.pruning import build_key_range_filter
from rainledger.sources.warehouse import Append, Replace, Warehouse


def replace_table(warehouse: Warehouse, table: Table, df: DataFrame) -> DataFrame:
    """Overwrite the table with ``df`` and return the stored result."""
    warehouse.commit(Replace(table, df))
    return warehouse.read(table)


def append_table(warehouse: Warehouse, table: Table, df: DataFrame) -> DataFrame:
    """Append ``df`` atomically and return its rows. Raises without writing if a key would be duplicated.

    The uniqueness check reads only the stored keys in the batch's months and station range, so its cost
    does not grow with the table. This requires each row's partition value to match its date, so a batch
    with mismatched partition values is also rejected.
    """
    df = materialize(df.selectExpr(*table.casts))
    validate_partition_values(df, table)
    validate_constraints(
        df,
        table,
        (
            warehouse.read(table, build_key_range_filter(df, table))
            if warehouse.has(table)
            else None
        ),
    )
    warehouse.commit(Append(table, df))
    return df
