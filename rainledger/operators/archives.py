"""Inventory, deduplicate and unpack state-year archives.

An archive is a tar file in the Unix compress format, with one text file per station. Neither
Spark nor Python reads that format, so tasks pipe each archive through ``gzip``, which must be
installed on the executors.

Archives are passed as a DataFrame of files: either a listing with ``path`` and ``length`` columns,
or rows with the bytes in a ``content`` column.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    sha2,
    spark_partition_id,
)

from rainledger.functions.text import is_blank
from rainledger.kernels import storage, untar
from rainledger.numbering import numbered
from rainledger.operators.skew import (
    broadcast_if_small,
    repartition_for_explode,
    with_group_summary,
)
from rainledger.schemas import KNOWN_ARCHIVES, UNREADABLE_ARCHIVES
from rainledger.scratch import materialize

# The state codes and years for which archives are expected.
STATE_NUMBERS = range(1, 99)
ARCHIVE_YEARS = range(1999, 2012)

_ARCHIVE_NAME_PATTERN = r"^3240_[0-9]{2}_[0-9]{4}-[0-9]{4}\.tar\.Z\z"
_ARCHIVE_YEAR_SQL = "int(substring(file_name, 14, 4)) AS year"


class UnreadableArchivesError(ValueError):
    """Raised when a strict load finds unreadable archives that would otherwise be quarantined."""


class UnpackResult(NamedTuple):
    """The deduplicated ``archives``, the non-blank ``lines`` of the readable ones, and the ``unreadable`` ones."""

    archives: DataFrame
    lines: DataFrame
    unreadable: DataFrame


def is_archive() -> Column:
    """Return whether ``file_name`` matches the state-year archive naming pattern."""
    return col("file_name").rlike(_ARCHIVE_NAME_PATTERN)


def archive_inventory(
    files: DataFrame, states: range = STATE_NUMBERS, years: range = ARCHIVE_YEARS
) -> DataFrame:
    """Count the copies and bytes received for every expected state and year, ignoring empty files.

    A state is 'Pulled' if any of its archives has landed, otherwise 'Skipped'. Sizes come from the
    listing, so no file is opened.
    """
    expected_files = (
        files.sparkSession.range(
            states.start, states.stop, states.step, numPartitions=1
        )
        .select(expr("format_string('%02d', id) AS state_code"))
        .withColumn("year", explode(lit(list(years)).cast("array<int>")))
        .selectExpr(
            "*",
            "format_string('3240_%s_%d-%d.tar.Z', state_code, year, year) AS file_name",
        )
    )
    size_sql = "length" if "length" in files.columns else "length(content)"
    received_files = (
        files.selectExpr("file_name", f"{size_sql} AS bytes")
        .filter("bytes > 0")
        .groupBy("file_name")
        .agg(count("*").alias("landed"), F.sum("bytes").alias("bytes"))
    )
    return expected_files.join(received_files, "file_name", "left").selectExpr(
        "state_code",
        "year",
        "file_name",
        "coalesce(landed, 0) AS copies",
        "coalesce(bytes, 0) AS total_bytes",
        "if(count(landed) OVER (PARTITION BY state_code) > 0, 'Pulled', 'Skipped') AS state_status",
    )


def get_file_identities(files: DataFrame) -> DataFrame:
    """Select the columns that identify a file in :func:`find_new_files`.

    Rows with a ``content`` column need no length or modification time; missing columns are null.
    """
    return files.selectExpr(
        *(
            name if name in files.columns else f"NULL AS {name}"
            for name in KNOWN_ARCHIVES.columns
        )
    )


def find_new_files(files: DataFrame, known_files: DataFrame) -> DataFrame:
    """Return the files not in ``known_files``, plus the known files they may duplicate, marked as ``seen``.

    No content is read. A listed file is new if its location, length or modification time is new. It gets an
    ``archive_id`` above all known IDs, so the IDs in existing quarantine records remain valid.
    """
    if "path" not in files.columns:
        join_keys = ["archive_id", "folder", "file_name"]
        flagged_files = (
            files.select(*join_keys)
            .join(known_files.selectExpr(*join_keys, "true AS seen"), join_keys, "left")
            .fillna(False)
        )
        same_name_files = materialize(
            flagged_files.join(
                flagged_files.filter("NOT seen"), "file_name", "left_semi"
            )
        )
        return files.join(
            broadcast_if_small(same_name_files.select("archive_id", "seen")),
            "archive_id",
        )
    join_keys = KNOWN_ARCHIVES.columns[1:]
    listing = files.drop("archive_id")
    max_id = known_files.agg(F.max("archive_id")).first()[0] or 0
    new_files = numbered(
        listing.join(known_files, join_keys, "left_anti"), ["path"], "archive_id"
    )
    new_files = new_files.withColumns(
        {"archive_id": col("archive_id") + max_id, "seen": lit(False)}
    )
    same_name_files = listing.join(known_files, join_keys).join(
        new_files, ["file_name", "length"], "left_semi"
    )
    return materialize(
        new_files.unionByName(same_name_files.withColumn("seen", lit(True)))
    )


def ingest_archives(
    files: DataFrame,
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
    strict: bool = False,
) -> UnpackResult:
    """Deduplicate validly named archives by name and content, and unpack each one once.

    For a listing, only the paths are shuffled, and each task streams its archives from storage. A corrupt
    archive yields no lines, or raises if ``strict`` is set. ``materialize_fn`` writes the lines to scratch
    storage; the loader passes one that also parses them, so their text is written only once. Files marked
    as ``seen`` are skipped, along with their duplicates.
    """
    archives = (
        files if "seen" in files.columns else files.withColumn("seen", lit(False))
    ).filter(is_archive())
    deduplicated, to_unpack = (
        _deduplicate_listed_files(archives)
        if "path" in files.columns
        else _deduplicate_loaded_files(archives)
    )
    unpacked = materialize_fn(
        to_unpack.mapInArrow(untar.unpack_archives, untar.SCHEMA)
        .selectExpr(
            "* EXCEPT (text)", r"posexplode(split(text, '\r?\n')) AS (offset, line)"
        )
        .filter(isnotnull("reason") | ~is_blank("line"))
        .selectExpr(
            *UNREADABLE_ARCHIVES.columns,
            "member",
            "first_line + offset AS line_no",
            "line",
        )
    )
    unreadable = unpacked.filter("reason IS NOT NULL").select(
        *UNREADABLE_ARCHIVES.columns
    )
    if strict and (examples := unreadable.take(3)):
        raise UnreadableArchivesError(
            f"Archives such as {[row.asDict() for row in examples]}"
        )
    lines = unpacked.filter("reason IS NULL").selectExpr(
        _ARCHIVE_YEAR_SQL, "* EXCEPT (folder, reason)"
    )
    return UnpackResult(
        deduplicated.selectExpr("archive_id", _ARCHIVE_YEAR_SQL), lines, unreadable
    )


def _deduplicate_listed_files(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Keep the first of each set of identical files. Only files that share a name and length are read and hashed."""
    with_counts = with_group_summary(
        files, ["file_name", "length"], [count("*").alias("alike")], ["archive_id"]
    )
    candidates = with_counts.selectExpr(
        "archive_id", "file_name", "length", "seen", "if(alike > 1, path, NULL) AS path"
    )
    digest_schema = "archive_id bigint, file_name string, length bigint, seen boolean, digest string"
    deduplicated = materialize(
        repartition_for_explode(candidates, "archive_id")
        .mapInArrow(storage.digest_files, digest_schema)
        .groupBy("file_name", "length", "digest")
        .agg(F.min("archive_id").alias("archive_id"), bool_or("seen").alias("seen"))
        .filter("NOT seen")
    )
    to_unpack = files.join(deduplicated, "archive_id", "left_semi").select(
        "archive_id", "folder", "file_name", "path"
    )
    return deduplicated, repartition_for_explode(to_unpack, "path")


def _deduplicate_loaded_files(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Keep the first of each set of identical files. Content is shuffled only if its scan would leave most cores idle."""
    deduplicated = materialize(
        files.withColumn("task", spark_partition_id())
        .groupBy("file_name", sha2("content", 256).alias("digest"))
        .agg(
            F.min("archive_id").alias("archive_id"),
            F.min("task").alias("task"),
            bool_or("seen").alias("seen"),
        )
        .filter("NOT seen")
    )
    to_unpack = files.join(
        broadcast_if_small(deduplicated.select("archive_id")), "archive_id", "left_semi"
    )
    to_unpack = to_unpack.select("archive_id", "folder", "file_name", "content")
    has_enough_partitions = (
        2 * deduplicated.select("task").distinct().count()
        >= files.sparkSession.sparkContext.defaultParallelism
    )
    return deduplicated, (
        to_unpack
        if has_enough_partitions
        else repartition_for_explode(to_unpack, "archive_id")
    )
