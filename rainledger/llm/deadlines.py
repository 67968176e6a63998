"""Parallel earliest-deadline-first scheduling of unit jobs, equivalent to filling slots sequentially.

The timeline is recursively halved into a binary tree of intervals (Dekel and Sahni, 1983). The bottom-up
pass determines whether each job spills past the end of its interval, considering only jobs released in it.
The top-down pass fills the first half of each interval with the most urgent jobs that were already waiting
or do not spill from it. Each step is one ranking, so n slots take 2 log n rankings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from rainledger.scratch import materialize

# Tree levels processed per task: many at the bottom, where a task sees one row per slot, and
# few higher up, where it sees the jobs that are open across each interval boundary.
FIRST_LEVELS = 14
LATER_LEVELS = 4


def schedule_earliest_deadline_first(jobs: DataFrame, num_slots: int) -> DataFrame:
    """Return ``job``, ``release``, ``deadline`` and ``slot`` for the jobs scheduled in the first ``num_slots`` slots.

    Each slot is assigned to the released job with the earliest deadline. Ties go to the smallest ``job``,
    which must be unique and non-null. The input must be feasible: every job can run before its deadline.
    """
    unit_jobs = jobs.selectExpr(
        "job", "release", "deadline", "1L AS size", "0 AS tier", "0L AS spills"
    )
    scheduled = _assign_start_slots(
        unit_jobs.filter(col("release") < num_slots), 0, max(num_slots.bit_length(), 1)
    )
    return scheduled.filter(col("slot") < num_slots).select(
        "job", "release", "deadline", "slot"
    )


def _assign_start_slots(jobs: DataFrame, low: int, top: int) -> DataFrame:
    """Add a ``slot`` column with the start of the 2**low-slot interval in which each job runs."""
    high = min(low + (LATER_LEVELS if low else FIRST_LEVELS), top)
    jobs = jobs.withColumn("frame", expr(f"release >> {high} << {high}")).repartition(
        "frame"
    )
    if not low:
        jobs = jobs.withColumn(
            "spills", expr(f"bigint({_cumulative_slots_sql('true', 'release')} > 1)")
        )
    for level in range(low, high):
        spills = f"getbit(spills, {level}) = 1"
        in_second_half = f"getbit(release, {level}) = 1"
        is_candidate = f"({spills}) != ({in_second_half})"
        spills_from_parent = f"IF({is_candidate}, {_cumulative_slots_sql(is_candidate, f'release >> {level + 1}')} > {2**level}, {spills})"
        jobs = jobs.withColumn(
            "spills", expr(f"spills + IF({spills_from_parent}, {2 ** (level + 1)}, 0)")
        )
    jobs = (
        _assign_frames(materialize(jobs), high, top)
        if high < top
        else jobs.withColumn("slot", col("frame"))
    )
    for level in reversed(range(low, high)):
        is_candidate = f"release < slot OR (release < slot + {2**level} AND getbit(spills, {level}) = 0)"
        fits_first_half = f"({is_candidate}) AND {_cumulative_slots_sql(is_candidate, 'slot')} <= {2**level}"
        jobs = jobs.withColumn(
            "slot", expr(f"slot + IF({fits_first_half}, 0, {2**level})")
        )
    return jobs


def _assign_frames(jobs: DataFrame, level: int, top: int) -> DataFrame:
    """Assign each job to the frame of 2**level slots in which it runs.

    Jobs due within their release frame stay in it. For the higher levels, they are aggregated into
    one urgent placeholder job per frame with their combined size.
    """
    due_in_frame = expr(f"deadline <= frame + {2**level}")
    placeholder_jobs = (
        jobs.filter(due_in_frame)
        .groupBy("frame")
        .agg(F.sum("size").alias("size"))
        .selectExpr(
            "frame AS release",
            "frame + 1 AS deadline",
            "size",
            f"{level} AS tier",
            "0L AS spills",
        )
    )
    reassigned = _assign_start_slots(
        jobs.filter(~due_in_frame).unionByName(
            placeholder_jobs, allowMissingColumns=True
        ),
        level,
        top,
    )
    assigned = (
        jobs.filter(due_in_frame)
        .withColumn("slot", col("frame"))
        .unionByName(reassigned.filter(col("tier") < level))
    )
    return assigned.withColumn("frame", col("slot")).repartition("frame")


def _cumulative_slots_sql(condition: str, interval: str) -> str:
    """Return SQL for the running total of slots used by an interval's jobs matching ``condition``, including this row."""
    window_spec = f"PARTITION BY frame, {interval} ORDER BY deadline, job ROWS UNBOUNDED PRECEDING"
    return f"sum(IF({condition}, size, 0)) OVER ({window_spec})"
