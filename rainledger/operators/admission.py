"""Determine which record files can be appended in full without duplicating a station-day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from rainledger.kernels.precedence import refuse_latecomers
from rainledger.numbering import numbered
from rainledger.operators.records import line_order_sql
from rainledger.operators.sifting import prefilter_by_keys
from rainledger.operators.skew import (
    broadcast_if_small,
    disable_broadcast,
    salted_join,
    with_group_summary,
)
from rainledger.schemas import DAY_KEY
from rainledger.scratch import materialize

# Maximum (file, overlap) pairs per task. Each is a file name and a number, so a task holds about 100 MB at most.
SHARES_AT_ONCE = 1_000_000

_STATUS = "CASE WHEN faults > 0 THEN 'malformed' WHEN doubled OR too_late THEN 'duplicate' ELSE 'appended' END"


def admit_files(staged: DataFrame, stored_days: DataFrame) -> DataFrame:
    """Return each file's ``status``, ``days_added`` and ``hours_added``, as if files were loaded sequentially.

    ``staged`` is the output of ``stage_lines``, and ``stored_days`` holds the existing station-day keys.
    """
    file_days = materialize(
        staged.filter("NOT fault <=> 'blank'")
        .groupBy("file_name", *DAY_KEY)
        .agg(
            *map(
                expr,
                (
                    "count(fault) AS faults",
                    "count(*) AS days",
                    "sum(length(groups) div 12) AS hours",
                ),
            )
        )
    )
    existing_keys = (
        prefilter_by_keys(stored_days, file_days, DAY_KEY)
        .distinct()
        .withColumn("is_stored", lit(True))
    )
    counts = (F.sum(name).alias(name) for name in ("faults", "days", "hours"))
    file_stats = (
        file_days.join(disable_broadcast(existing_keys), list(DAY_KEY), "left")
        .groupBy("file_name")
        .agg(*counts, expr("bool_or(days > 1 OR is_stored) AS doubled"))
    )
    arrival_order = staged.groupBy("file_name").agg(
        expr(f"min({line_order_sql(staged)}) AS first_line")
    )
    files = materialize(
        arrival_order.join(file_stats, "file_name", "left").fillna(0).fillna(False)
    )

    valid_files = files.filter("faults = 0 AND NOT doubled").select(
        "file_name", "first_line"
    )
    file_keys = file_days.join(
        broadcast_if_small(valid_files.select("file_name")), "file_name"
    ).select("file_name", *DAY_KEY)
    return (
        files.join(
            _find_overlapping_files(file_keys, valid_files).withColumn(
                "too_late", lit(True)
            ),
            "file_name",
            "left",
        )
        .withColumn("status", expr(_STATUS))
        .selectExpr(
            "file_name",
            "status",
            "if(status = 'appended', days, 0) AS days_added",
            "if(status = 'appended', hours, 0) AS hours_added",
        )
    )


def _find_overlapping_files(
    file_keys: DataFrame, arrival_order: DataFrame
) -> DataFrame:
    """Return the names of files that share a station-day with an earlier accepted file.

    Station-days that appear in the same set of files form one overlap. Conflict resolution then needs
    only one row per (file, overlap) pair, regardless of the number of days, and skips files with no overlap.
    """
    aggregations = [
        count("*").alias("files"),
        expr("bit_xor(xxhash64(file_name)) AS overlap"),
    ]
    conflicts = with_group_summary(
        file_keys, DAY_KEY, aggregations, ["file_name"], having="files > 1"
    )
    return _resolve_rejected_files(
        conflicts.select("file_name", "overlap")
        .distinct()
        .join(arrival_order, "file_name")
    )


def _resolve_rejected_files(file_overlaps: DataFrame) -> DataFrame:
    """Return the files to reject. Arrival order matters because a rejected file does not block later ones.

    A task handles at most ``SHARES_AT_ONCE`` rows. Larger inputs are split: the earlier half of the files
    is resolved first, one join rejects every later file that overlaps an accepted one, and the remaining
    files are resolved recursively.
    """
    file_overlaps = materialize(file_overlaps)
    if file_overlaps.count() <= SHARES_AT_ONCE:
        sorted_overlaps = file_overlaps.coalesce(1).sortWithinPartitions(
            "first_line", "file_name"
        )
        return sorted_overlaps.select("file_name", "overlap").mapInArrow(
            refuse_latecomers, "file_name string"
        )
    files = materialize(
        numbered(
            file_overlaps.drop("overlap").distinct(),
            ["first_line", "file_name"],
            "turn",
        )
    )
    if not (midpoint := files.count() // 2):
        return files.select("file_name").limit(0)
    first_half = broadcast_if_small(
        files.filter(col("turn") <= midpoint).select("file_name")
    )
    earlier, later = (
        file_overlaps.join(first_half, "file_name", how)
        for how in ("left_semi", "left_anti")
    )
    rejected = materialize(_resolve_rejected_files(earlier))
    accepted_overlaps = earlier.join(rejected, "file_name", "left_anti").select(
        "overlap"
    )
    blocked = materialize(
        salted_join(later, accepted_overlaps, ["overlap"], ["file_name"])
        .select("file_name")
        .distinct()
    )
    return rejected.union(blocked).union(
        _resolve_rejected_files(later.join(blocked, "file_name", "left_anti"))
    )
