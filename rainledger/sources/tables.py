"""Batch and streaming readers for input tables stored as ``NAME.parquet`` in a common folder."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from rainledger.schemas import Table
from rainledger.sources.files import Folder

# Approximate input size per micro-batch when processing a backlog.
BYTES_PER_BATCH = 64 * 2**30


def table_path(folder: str, table: Table) -> str:
    return f"{str(folder).rstrip('/')}/{table.name}.parquet"


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a table using its declared schema."""
    return spark.read.schema(table.schema).parquet(table_path(folder, table))


def stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int | None
) -> DataStreamReader:
    # By default, Spark ignores incoming files whose timestamp is over a week older than the newest file's.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)


def stream_parquet(
    spark: SparkSession, path: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a Parquet table from either a single file or a folder that receives new files."""
    parent, _, name = Folder(spark, path).uri.rpartition("/")
    # The file source rejects a plain path to a single file, but accepts a glob that matches it.
    return stream_reader(spark, table.schema, files_per_batch).parquet(
        f"{parent}/{{{name}}}"
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
