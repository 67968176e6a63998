"""Helpers for running Arrow kernels in Spark tasks and validating their output folders."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rainledger.sources.files import Folder


def run_kernel(
    rows: DataFrame, kernel: Callable, columns: str, **parameters
) -> DataFrame:
    """Apply ``kernel(batches, schema, **parameters)`` to each partition. ``columns`` is the output schema as DDL."""
    output_schema = StructType.fromDDL(columns)
    return rows.mapInArrow(
        partial(kernel, schema=to_arrow_schema(output_schema), **parameters),
        output_schema,
    )


def require_empty_folder(spark: SparkSession, path: str) -> str:
    """Return the output folder's full URI, or raise if it is not empty. Existing files are never deleted."""
    folder = Folder(spark, path)
    if folder.has_entries():
        raise FileExistsError(f"{folder.uri} is not empty.")
    return folder.uri
