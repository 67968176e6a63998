"""Plain Parquet tables with atomic multi-table commits.

Any Parquet reader can open a table's folder. Large tables are partitioned by day, month or year, and
each file in a partition holds a range of stations. A change appends files or overwrites whole partitions::

    root/hourly_raw/period=2004-07/part-00000.parquet

A job first writes all its output under ``_staging``. It then records the pending renames and its
progress markers in the ``_commits`` log, and renames the output into place. After a crash, opening the
warehouse completes any pending renames. Replaced files from earlier runs are retained under
``_superseded``; those from the current run are deleted. Only one process may use a warehouse at a time.
"""

from __future__ import annotations

import json
import threading
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rainledger.functions.calendar import date_to_period
from rainledger.operators.sifting import prefiltered_join
from rainledger.operators.skew import disable_broadcast
from rainledger.schemas import Table
from rainledger.scratch import materialize, scratch_scope
from rainledger.session import run_concurrently
from rainledger.sources.files import OWN_FILES, Folder
from rainledger.sources.pruning import build_in_filter, collect_distinct_values
from rainledger.sources.tables import create_literal_df

# A task can sort this many fact rows in about 300 MB of memory without spilling.
ROWS_PER_TASK = 2_000_000

_publish_lock = threading.RLock()


@dataclass(frozen=True)
class Replace:
    """Overwrite the whole table, or only the given ``partitions``, with ``rows``.

    Set ``ranged`` to skip the shuffle if ``rows`` is already range-partitioned by partition column and key.
    """

    table: Table
    rows: DataFrame
    partitions: list | None = None
    ranged: bool = False


@dataclass(frozen=True)
class Append:
    """Append ``rows`` to the table as new files."""

    table: Table
    rows: DataFrame


@dataclass(frozen=True)
class Merge:
    """Delete the stored rows that match ``keys`` on all of its columns, then insert ``rows``.

    Only partitions with a match are rewritten; the others are appended to. ``within`` restricts the
    search for matches. With ``compact``, every partition that receives rows is rewritten. The same applies
    without ``keys``: rows are then upserted by table key within their own partition, with no search.
    Daily tables without a ``period`` column can still be matched on it, as it is derived from ``read_date``.
    """

    table: Table
    rows: DataFrame
    keys: DataFrame | None = None
    within: Column | None = None
    compact: bool = False


Change = Replace | Append | Merge

# Changes that need Spark jobs to compute can be deferred as a callable, so they do not block the others.
type Pending = Callable[[], Sequence[Change | Pending]]


def _with_partition_column(table: Table, rows: DataFrame) -> DataFrame:
    """Cast ``rows`` to the table's schema, deriving the ``year`` partition column if the schema lacks it."""
    derived_exprs = (
        []
        if table.partition in (None, *table.columns)
        else [f"{table.partition_of_key} AS year"]
    )
    return rows.selectExpr(*table.casts, *derived_exprs)


def _join_merge_keys(
    table: Table, stored: DataFrame, keys_df: DataFrame, how: str
) -> DataFrame:
    """Semi or anti join with the merge keys. Prefiltering only pays off for the large, month-partitioned tables."""
    if "period" in keys_df.columns and "period" not in table.columns:
        stored = stored.withColumn("period", date_to_period("read_date"))
    if table.partition == "period":
        return prefiltered_join(stored, keys_df, keys_df.columns, how)
    return stored.join(disable_broadcast(keys_df), keys_df.columns, how)


def _repartition_by_range(
    rows: DataFrame, sort_columns: list[Column], rewrite_row_count: int
) -> DataFrame:
    """Range-partition ``rows``, scaling the partition count with the number of stored rows being rewritten.

    AQE sizes tasks by compressed bytes, which for readings is a tenth of the memory needed to sort them.
    """
    num_partitions = rewrite_row_count // ROWS_PER_TASK
    if num_partitions > rows.sparkSession.sparkContext.defaultParallelism:
        return rows.repartitionByRange(num_partitions, *sort_columns)
    return rows.repartitionByRange(*sort_columns)


def _write_table(
    table: Table, rows: DataFrame, path: str, ranged: bool, rewrite_row_count: int
) -> None:
    rows = _with_partition_column(table, rows)
    partition_columns = [table.partition] if table.partition else []
    if table.partition and table.key:
        sort_columns = [
            F.expr(expr) for expr in dict.fromkeys([table.partition, *table.key])
        ]
        rows = (
            rows
            if ranged
            else _repartition_by_range(rows, sort_columns, rewrite_row_count)
        ).sortWithinPartitions(*sort_columns)
    write_options = {
        "mapreduce.output.basename": OWN_FILES,
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
    }
    rows.write.save(path, table.format, partitionBy=partition_columns, **write_options)


class Warehouse:
    """A folder of published tables, tracked by a commit log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._folder = Folder(spark, root)
        self.root = self._folder.uri
        self._commits = Folder(spark, f"{self.root}/_commits")
        self._version = max(
            (int(name[:10]) - 1 for name in self._commits.names()), default=0
        )
        self._latest: dict = {"tables": {}, "adopted": {}, "marks": {}}
        self._state()

    @property
    def version(self) -> int:
        """The number of published commits."""
        self._state()
        return self._version

    def tables(self) -> dict[str, Table]:
        """Return the stored table definitions, keyed by name."""
        return {
            name: Table(
                **{
                    k: tuple(v) if isinstance(v, list) else v
                    for k, v in definition.items()
                }
            )
            for name, definition in self._state()["tables"].items()
        }

    def has(self, table: Table) -> bool:
        return table.name in self._state()["tables"]

    def mark(self, name: str, default=None):
        """Return the last committed value of the progress marker ``name``, or ``default`` if unset."""
        value = self._state()["marks"].get(name)
        return default if value is None else value

    def read(self, table: Table, condition: Column | None = None) -> DataFrame:
        """Read a table. The result is valid until the table next changes, and empty if it was never written."""
        df = self._scan(table)
        return (df if condition is None else df.filter(condition)).selectExpr(
            *table.columns
        )

    def emptied(self, *tables: Table) -> list[Change]:
        """Return changes that truncate the given tables, skipping any that do not exist."""
        return [
            Replace(table, create_literal_df(self.spark, [], table.schema))
            for table in tables
            if self.has(table)
        ]

    def adopt(self, datasets: dict[Table, str]) -> None:
        """Register existing Parquet datasets as tables. They are read in place and copied on first write."""
        paths = {
            table.name: Folder(self.spark, path).uri for table, path in datasets.items()
        }
        self._publish(list(datasets), paths, {}, [])

    def commit(
        self, *changes: Change | Pending, marks: dict[str, object] | None = None
    ) -> None:
        """Compute and stage the changes concurrently, then publish them atomically with the progress markers."""
        staging_folder = self._folder.new_subfolder(f"_staging/{self.version + 1:010d}")
        staging_id = staging_folder.uri.rpartition("/")[2]
        changed_tables: list[Table] = []

        @scratch_scope()
        def stage_change(change: Change | Pending) -> list[tuple[str, str]]:
            if callable(change):
                return sum(run_concurrently(self.spark, stage_change, change()), [])
            changed_tables.append(change.table)
            if [table.name for table in changed_tables].count(change.table.name) > 1:
                raise ValueError(
                    f"A commit takes one change per table, but got several for {change.table.name}"
                )
            return self._stage(change, staging_id)

        try:
            renames = stage_change(lambda: changes)
        except BaseException:
            staging_folder.remove()
            raise
        self._publish(
            changed_tables,
            {table.name: None for table in changed_tables},
            marks or {},
            renames,
        )
        staging_folder.remove()
        self._folder.remove_own_files(f"_superseded/{staging_id}")

    def _other_layout(self, table: Table) -> str | None:
        """Return the table's path if it was adopted or is stored with a different partition column, else None."""
        state = self._state()
        if (
            self.has(table)
            and state["tables"][table.name]["partition"] != table.partition
        ):
            return state["adopted"].get(table.name) or f"{self.root}/{table.name}"
        return state["adopted"].get(table.name)

    def _scan(self, table: Table) -> DataFrame:
        if path := self._other_layout(table):
            return _with_partition_column(
                table, self.spark.read.schema(table.schema).parquet(path)
            )
        schema = (
            table.schema
            if table.partition in (None, *table.columns)
            else f"{table.schema}, year int"
        )
        if not (self.has(table) and self._folder.has_entries(table.name)):
            return create_literal_df(self.spark, [], schema)
        return self.spark.read.load(
            f"{self.root}/{table.name}", table.format, schema, lineSep="\n"
        )

    def _stage(self, change: Change, staging_id: str) -> list[tuple[str, str]]:
        """Write a change to the staging folder and return the renames needed to publish it."""
        table = change.table
        rows = change.rows
        staging_path = f"_staging/{staging_id}"
        has_current_layout = self.has(table) and not self._other_layout(table)
        partitions = (
            change.partitions
            if isinstance(change, Replace) and has_current_layout
            else None
        )
        rewrite_row_count = 0
        if isinstance(change, Merge) and self.has(table):
            rows, partitions = self._merged(
                change, by_partition=bool(has_current_layout and table.partition)
            )
            rewrite_row_count = self._rows_in_months(table, partitions)
        elif isinstance(change, Append) and has_current_layout:
            partitions = []
        elif isinstance(change, Append) and self.has(table):
            rows = self.read(table).union(rows.selectExpr(*table.columns))
            rewrite_row_count = self._rows_in_months(table, None)
        _write_table(
            table,
            rows,
            f"{self.root}/{staging_path}/{table.name}",
            isinstance(change, Replace) and change.ranged,
            rewrite_row_count,
        )

        if partitions is None:
            superseded_paths, new_paths = (
                [""] if self._folder.has(table.name) else []
            ), [""]
        else:
            staged_folder = Folder(
                self.spark, f"{self.root}/{staging_path}/{table.name}"
            )
            overwrite_paths = {f"/{table.partition}={value}" for value in partitions}
            superseded_paths, new_paths = [
                path
                for path in sorted(overwrite_paths)
                if self._folder.has(table.name + path)
            ], []
            for path in (f"/{name}" for name in staged_folder.names()):
                append_to_existing = path not in overwrite_paths and self._folder.has(
                    table.name + path
                )
                new_paths += (
                    [f"{path}/{name}" for name in staged_folder.names(path)]
                    if append_to_existing
                    else [path]
                )
        return [
            *(
                (f"{table.name}{path}", f"_superseded/{staging_id}/{table.name}{path}")
                for path in superseded_paths
            ),
            *(
                (f"{staging_path}/{table.name}{path}", f"{table.name}{path}")
                for path in new_paths
            ),
        ]

    def _rows_in_months(self, table: Table, months: list | None) -> int:
        """Count the rows in the given monthly partitions (all if None). This only reads Parquet metadata."""
        if table.partition != "period" or months == []:
            return 0
        return self.read(
            table, None if months is None else build_in_filter("period", months)
        ).count()

    def _merged(
        self, merge: Merge, by_partition: bool
    ) -> tuple[DataFrame, list | None]:
        """Return the rows to write for a merge and the partitions to overwrite (None for the whole table)."""
        table = merge.table
        rows = merge.rows
        partitions = None
        stored = self._scan(table)
        rewrite_target_partitions = merge.compact or merge.keys is None
        if rewrite_target_partitions:
            rows = materialize(_with_partition_column(table, rows))
        keys_df = rows.select(*table.key) if merge.keys is None else merge.keys
        if by_partition:
            partitions = (
                collect_distinct_values(rows, table.partition)
                if rewrite_target_partitions
                else []
            )
            if merge.keys is not None:
                candidates_df = (
                    stored if merge.within is None else stored.filter(merge.within)
                )
                partitions += collect_distinct_values(
                    _join_merge_keys(table, candidates_df, keys_df, "left_semi"),
                    table.partition,
                )
            stored = stored.filter(build_in_filter(table.partition, partitions))
        retained_df = _join_merge_keys(table, stored, keys_df, "left_anti")
        return (
            retained_df.selectExpr(*table.columns).union(
                rows.selectExpr(*table.columns)
            ),
            partitions,
        )

    def _state(self) -> dict:
        """Return the latest commit, completing any pending renames first."""
        with _publish_lock:
            while self._commits.has(
                f"{(commit_id := f'{self._version + 1:010d}')}.json"
            ):
                commit = json.loads(self._commits.read_text(f"{commit_id}.json"))
                if not self._commits.has(f"{commit_id}.done"):
                    self._folder.rename_all(commit["renames"])
                    self._commits.create_text(f"{commit_id}.done", "")
                self._latest, self._version = commit, self._version + 1
            return self._latest

    def _publish(
        self,
        tables: list[Table],
        adopted: dict,
        marks: dict,
        renames: list[tuple[str, str]],
    ) -> None:
        with _publish_lock:
            previous_commit = self._state()
            commit = {
                "tables": previous_commit["tables"]
                | {table.name: asdict(table) for table in tables},
                "adopted": previous_commit["adopted"] | adopted,
                "marks": previous_commit["marks"] | marks,
                "renames": renames,
            }
            if not self._commits.create_text(
                f"{self._version + 1:010d}.json", json.dumps(commit)
            ):
                raise RuntimeError("Another process is publishing to this warehouse.")
            self._state()
