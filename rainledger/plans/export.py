"""Export of the fact tables as record files, for tools that read only the fixed-width format."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rainledger.operators.export import format_day_records
from rainledger.operators.records import extract_date_text, derive_time_keys
from rainledger.operators.repair import repair_daily_flags, filter_repair_relevant_hours
from rainledger.schemas import DAILY, HOURLY, RECORD_FILES, UNEXPORTED_DAYS
from rainledger.scratch import materialize, scratch_scope
from rainledger.sources.warehouse import ROWS_PER_TASK, Replace, Warehouse

# Halved because collecting a day's groups requires two sorts in the same task.
FACTS_PER_TASK = ROWS_PER_TASK // 2


def _estimate_task_count(hourly: DataFrame, daily: DataFrame) -> int:
    """Estimate the task count from row counts, which Parquet provides without a data scan."""
    shuffle_partitions = int(
        hourly.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return max(
        shuffle_partitions, math.ceil((hourly.count() + daily.count()) / FACTS_PER_TASK)
    )


@scratch_scope()
def export_record_files(warehouse: Warehouse) -> DataFrame:
    """Write the repaired facts as text, overwriting any previous export, and return the written lines.

    Each yearly or monthly file is a directory of part files, range-partitioned by station and date.
    Station-days that do not fit the fixed-width format are listed in ``unexported_days``.
    """
    hourly = warehouse.read(HOURLY)
    daily = warehouse.read(DAILY)
    num_partitions = _estimate_task_count(hourly, daily)
    repaired = repair_daily_flags(
        materialize(filter_repair_relevant_hours(hourly)), daily
    )
    day_records = materialize(format_day_records(hourly, repaired, num_partitions))
    range_cols = map(expr, (RECORD_FILES.partition, *RECORD_FILES.key))
    warehouse.commit(
        Replace(
            RECORD_FILES,
            day_records.filter("reason IS NULL").repartitionByRange(
                num_partitions, *range_cols
            ),
            ranged=True,
        ),
        Replace(UNEXPORTED_DAYS, day_records.filter("reason IS NOT NULL")),
    )
    exported = derive_time_keys(warehouse.read(RECORD_FILES), extract_date_text())
    return exported.selectExpr(
        "substring(line, 4, 6) AS station", "read_date", "file_name", "line"
    )
