"""Readers for landing zone files: daily records, station history and compressed archives."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from rainledger.kernels import storage
from rainledger.numbering import numbered
from rainledger.operators.skew import broadcast_if_small, repartition_for_explode
from rainledger.scratch import materialize
from rainledger.sources.files import Folder
from rainledger.sources.tables import create_literal_df, stream_reader

RECORD_FILES = "*.{dat,txt}"

# The low 33 bits of monotonically_increasing_id() are the row index within a task. Block offsets are
# scaled to reserve about a million ids per byte, which supports files of up to 8 TiB.
_IDS_PER_BYTE = 2**20
_LINE_ID = f"_metadata.file_block_start * {_IDS_PER_BYTE} + monotonically_increasing_id() % {2**33}"


def scan_record_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of a folder's monthly ``.dat`` and yearly ``.txt`` files, with their positions.

    ``file_key`` orders files by modification time and then by name. ``line_id`` increases within each
    file but is not consecutive. Both are computed in the scan, so nothing is materialized or shuffled.
    Another scan may split the files differently, which preserves the order but changes the ids.
    """
    return landed_lines(
        spark.read.text(str(folder), lineSep="\n", pathGlobFilter=RECORD_FILES)
    )


def stream_record_files(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from incoming record files. Apply :func:`landed_lines` per micro-batch to add positions."""
    text_df = stream_reader(spark, "value string", files_per_batch).text(
        str(folder), lineSep="\n", pathGlobFilter=RECORD_FILES
    )
    return text_df.select("*", "_metadata")


def scan_history_file(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a station history file, or of a folder of its part files."""
    return landed_lines(spark.read.text(str(path), lineSep="\n")).select(
        "line_id", "line"
    )


def landed_lines(text: DataFrame) -> DataFrame:
    """Project a text scan to ``file_key``, ``line_id``, ``file_name`` and ``line``.

    Part files of an exported file or an extracted year share one logical file name, derived from
    their partition column.
    """
    logical_name_exprs = {
        "file_name": "string(file_name)",
        "year": "format_string('%04d.txt', year)",
    }
    name_expr = next(
        (
            logical_name_exprs[column]
            for column in text.columns
            if column in logical_name_exprs
        ),
        "_metadata.file_name",
    )
    mtime_expr = "lpad(unix_millis(_metadata.file_modification_time), 14, '0')"
    key_exprs = ", ".join(dict.fromkeys([mtime_expr, name_expr, "_metadata.file_name"]))
    return text.selectExpr(
        f"concat_ws(' ', {key_exprs}) AS file_key",
        f"{_LINE_ID} AS line_id",
        f"{name_expr} AS file_name",
        "value AS line",
    )


def with_line_numbers(selected: DataFrame, stored: DataFrame) -> DataFrame:
    """Replace ``line_id`` with the 1-based line number for lines ``selected`` from the ``stored`` scan.

    Ids only have gaps between file blocks, so one count per id bucket is enough to compute the offsets.
    This reads no line text and joins only the selected lines. Lines from tables and archives are unchanged.
    """
    if "file_key" not in stored.columns:
        return selected
    id_bucket = expr(f"line_id div {_IDS_PER_BYTE}").alias("stretch")
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_key").orderBy("stretch")
    )
    offsets_df = materialize(
        stored.filter("file_key IS NOT NULL")
        .groupBy("file_key", id_bucket)
        .agg(count("*").alias("lines"), F.max("line_id").alias("last_id"))
        .select(
            "file_key", "stretch", (cumulative_lines - col("last_id")).alias("shift")
        )
    )
    return (
        selected.select("*", id_bucket)
        .join(broadcast_if_small(offsets_df), ["file_key", "stretch"])
        .withColumn("line_id", expr("line_id + shift"))
        .select(*selected.columns)
        .union(selected.filter("file_key IS NULL"))
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list files with their ``path``, ``folder``, ``file_name``, ``length`` and ``modified_ns``.

    The listing runs breadth-first on the executors and is not collected to the driver. No files are
    opened. Unlike Spark's built-in readers, this includes empty files.
    """
    folders_df = create_literal_df(spark, [(Folder(spark, folder).uri,)], "path string")
    level_dfs = []
    while not level_dfs or not folders_df.isEmpty():
        listing_df = (
            repartition_for_explode(folders_df, "path") if level_dfs else folders_df
        ).mapInArrow(storage.list_folders, storage.LISTING_SCHEMA)
        level_dfs.append(
            materialize(listing_df).selectExpr(
                "folder || '/' || file_name AS path", "*"
            )
        )
        folders_df = level_dfs[-1].filter("is_folder").select("path")
    return reduce(DataFrame.union, level_dfs).filter("NOT is_folder").drop("is_folder")


def scan_archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """List delivered archives with :func:`list_files` and assign an ``archive_id`` in path order."""
    return materialize(numbered(list_files(spark, folder), ["path"], "archive_id"))


def fingerprint(rows: DataFrame) -> str:
    """Return an order-independent checksum that changes when a row is added, removed or modified."""
    return str(rows.selectExpr("sum(CAST(xxhash64(*) AS decimal(19)))").first()[0])


def compute_listing_fingerprint(spark: SparkSession, *paths: str) -> str:
    """Return a checksum that detects added, removed or modified files under ``paths`` without reading them."""
    files_df = spark.read.load(
        [str(path) for path in paths], "binaryFile", recursiveFileLookup=True
    )
    return fingerprint(files_df.drop("content"))
