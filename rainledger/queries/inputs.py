"""Shared helpers for loading query inputs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rainledger.operators.totals import usable_month_totals
from rainledger.plans.build import BuildInputs
from rainledger.schemas import (
    DAILY,
    HOURLY,
    RECORD_LINES,
    STATE_CODES,
    STATION_LINES,
    Table,
)
from rainledger.scratch import create_scratch_folder
from rainledger.sources.tables import read_table, table_path
from rainledger.sources.warehouse import Warehouse


def read_tables(spark: SparkSession, input_dir: str, *tables: Table) -> list[DataFrame]:
    return [read_table(spark, input_dir, table) for table in tables]


def create_scratch_warehouse(
    spark: SparkSession, input_dir: str, *seed_tables: Table
) -> Warehouse:
    """Create a warehouse in the shared scratch directory, seeded with the given input tables."""
    warehouse = Warehouse(spark, create_scratch_folder(spark, "warehouse"))
    if seed_tables:
        warehouse.adopt({table: table_path(input_dir, table) for table in seed_tables})
    return warehouse


def build_inputs(
    spark: SparkSession, input_dir: str, control_totals: DataFrame | None = None
) -> BuildInputs:
    line_readers = (
        partial(read_table, spark, input_dir, table)
        for table in (RECORD_LINES, STATION_LINES)
    )
    return BuildInputs(
        *line_readers, read_table(spark, input_dir, STATE_CODES), control_totals
    )


def read_month_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    return usable_month_totals(*read_tables(spark, input_dir, HOURLY, DAILY))
