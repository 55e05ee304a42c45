"""Parquet tables committed atomically with a job's progress markers, so that the job can safely stop at any point.

Data is only ever written to new directories. A commit is a small manifest file listing each table's current
directories and the markers, such as a watermark. Output from a failed run is never committed, so it is never visible.
A store supports a single writer; a concurrent writer fails on commit.
"""

from __future__ import annotations

import copy
import json
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from itertools import count
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from dockledger.functions.dates import day_of, month_of
from dockledger.sources.files import SharedPath
from dockledger.sources.tables import to_ddl_schema

# This many appended directories at one level are compacted into one at the next, so a table has O(log n) of them.
FOLDERS_PER_MERGE = 8
# Parquet skips data by row group and page, so keeping both small makes lookups in a sorted table cheap.
_DATA_SKIPPING_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.row.count.limit": "256",
}


@dataclass(frozen=True)
class Table:
    """A table definition. With a ``time_column``, it is partitioned by day or month and overwritten per partition.

    If ``sorted_by`` is set, the files in each directory hold disjoint ranges of that column. ``fold``
    reduces appended rows to a smaller, equivalent set and is applied during compaction.
    """

    name: str
    columns: Mapping[str, str]
    time_column: str | None = None
    grain: Literal["day", "month"] = "month"
    sorted_by: str | None = None
    fold: Callable[[DataFrame], DataFrame] = lambda rows: rows

    def period(self) -> Column:
        """Return a row's partition value: the start date of its day or month."""
        return (
            day_of(self.time_column)
            if self.grain == "day"
            else month_of(self.time_column)
        )

    def periods_in(self, rows: DataFrame) -> set[date]:
        """Collect the distinct partition dates of ``rows``. The result size is bounded by their date range."""
        return {period for [period] in rows.select(self.period()).distinct().collect()}


def _commit_name(version: int) -> str:
    return f"{version:012d}.json"


def _partition_label(part_name: str) -> str:
    """Return a directory's partition date or, for an unpartitioned table, its compaction level."""
    return part_name.partition(" ")[0]


class Store:
    """The tables and progress markers in a directory, as of its latest commit."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._folder = folder
        self._commits = SharedPath(spark, f"{folder}/commits")
        self._state = {"version": 0, "marks": {}, "tables": {}}
        if version := self._latest_version():
            self._state = json.loads(
                (self._commits / _commit_name(version)).read_text()
            )

    @property
    def marks(self) -> dict:
        """The job's progress markers, as JSON values. Modify them inside a transaction."""
        return self._state["marks"]

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Atomically commit the table and marker changes made in the block, or roll them back on error."""
        previous_state = copy.deepcopy(self._state)
        try:
            yield
            self._state["version"] += 1
            self._commits.create_file(
                _commit_name(self._state["version"]), json.dumps(self._state, indent=1)
            )
        except BaseException:
            self._state = previous_state
            raise

    def folders(
        self, table: Table, periods: Collection[date] | None = None
    ) -> list[str]:
        """List a table's current Parquet directories, optionally limited to the given partitions."""
        labels = set(map(str, periods or ()))
        parts = sorted(self._parts(table).items())
        return [
            f"{self._folder}/{part}"
            for name, part in parts
            if periods is None or _partition_label(name) in labels
        ]

    def scattered_periods(self, table: Table) -> set[date]:
        """Return the partitions that are fragmented enough by appends to be worth compacting."""
        dir_counts = Counter(map(_partition_label, self._parts(table)))
        return {
            date.fromisoformat(period)
            for period, num_dirs in dir_counts.items()
            if num_dirs >= FOLDERS_PER_MERGE
        }

    def outdated_folders(self) -> list[str]:
        """List the directories not referenced by any table or in-progress write. Their owner may delete them."""
        root = SharedPath(self.spark, self._folder)
        stale_dirs = []
        for table_name, parts in self._state["tables"].items():
            active_dirs = {f"{self._folder}/{part}" for part in parts.values()}
            for write_id in (root / table_name).names():
                if int(write_id.partition("-")[0]) <= self._state["version"]:
                    write_dir = root / table_name / write_id
                    partition_dirs = [
                        f"{write_dir}/{period}"
                        for period in write_dir.names("period=*")
                    ]
                    stale_dirs += [
                        path
                        for path in partition_dirs or [str(write_dir)]
                        if path not in active_dirs
                    ]
        return stale_dirs

    def read(self, table: Table, periods: Collection[date] | None = None) -> DataFrame:
        """Read a snapshot of a table or of the given partitions. Later changes don't affect the returned DataFrame."""
        if paths := self.folders(table, periods):
            return self.spark.read.schema(to_ddl_schema(table.columns)).parquet(*paths)
        null_columns = [
            lit(None).cast(data_type).alias(name)
            for name, data_type in table.columns.items()
        ]
        return self.spark.range(1).select(*null_columns).limit(0)

    def append(
        self, table: Table, rows: DataFrame, in_ranges: bool = False
    ) -> DataFrame:
        """Append rows to an unpartitioned table and return them as stored.

        Set ``in_ranges`` to skip the shuffle when the rows are already range-partitioned by the table's sort column.
        """
        self._compact(table)
        part = self._write(table, rows, in_ranges=in_ranges)
        self._parts(table)[f"0 {part}"] = part
        return self.spark.read.schema(to_ddl_schema(table.columns)).parquet(
            f"{self._folder}/{part}"
        )

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Overwrite the entire table with ``rows``."""
        parts = (
            self._write_periods(table, rows)
            if table.time_column
            else {"all": self._write(table, rows)}
        )
        self._state["tables"][table.name] = parts

    def replace_periods(
        self,
        table: Table,
        rows: DataFrame,
        periods: Collection[date],
        add_rest: bool = False,
    ) -> None:
        """Overwrite the given partitions with ``rows``; those with no matching rows become empty.

        Rows in other partitions are appended if ``add_rest`` is set, and raise ``ValueError`` otherwise.
        """
        replaced = set(map(str, periods))
        new_parts = self._write_periods(table, rows)
        if not add_rest and (
            unexpected := set(map(_partition_label, new_parts)) - replaced
        ):
            raise ValueError(
                f"rows for {table.name} lie outside the replaced periods: {sorted(unexpected)}"
            )
        retained = {
            name: part
            for name, part in self._parts(table).items()
            if _partition_label(name) not in replaced
        }
        self._state["tables"][table.name] = retained | new_parts

    def _latest_version(self) -> int:
        """Find the latest commit by exponential search. Versions are consecutive, so no listing is needed."""
        version, step = 0, 1
        while (self._commits / _commit_name(step)).exists():
            step *= 2
        while step := step // 2:
            version += step * (self._commits / _commit_name(version + step)).exists()
        return version

    def _compact(self, table: Table) -> None:
        parts = self._parts(table)
        for level in count():
            part_names = [
                name for name in parts if _partition_label(name) == str(level)
            ]
            if len(part_names) < FOLDERS_PER_MERGE:
                return
            paths = [f"{self._folder}/{parts.pop(name)}" for name in part_names]
            merged = self._write(
                table,
                table.fold(
                    self.spark.read.schema(to_ddl_schema(table.columns)).parquet(*paths)
                ),
            )
            parts[f"{level + 1} {merged}"] = merged

    def _parts(self, table: Table) -> dict[str, str]:
        return self._state["tables"].setdefault(table.name, {})

    def _write(
        self,
        table: Table,
        rows: DataFrame,
        *partition_columns: str,
        in_ranges: bool = False,
    ) -> str:
        part = f"{table.name}/{self._state['version'] + 1}-{uuid.uuid4().hex}"
        typed_columns = [
            col(name).cast(data_type) for name, data_type in table.columns.items()
        ]
        rows = rows.select(*typed_columns, *partition_columns)
        if table.sorted_by:
            # Salt with the row hash to spread a skewed key across several tasks.
            partitioned_df = (
                rows
                if in_ranges
                else rows.repartitionByRange(table.sorted_by, F.hash(*table.columns))
            )
            rows = partitioned_df.sortWithinPartitions(table.sorted_by)
        writer = rows.write.options(**_DATA_SKIPPING_OPTIONS if table.sorted_by else {})
        writer.partitionBy(*partition_columns).parquet(f"{self._folder}/{part}")
        return part

    def _write_periods(self, table: Table, rows: DataFrame) -> dict[str, str]:
        """Write rows by period. Daily partitions are rebalanced to avoid small files; Spark still splits large ones."""
        df = rows.withColumn("period", table.period())
        part = self._write(
            table,
            df.hint("rebalance", "period") if table.grain == "day" else df,
            "period",
        )
        partition_names = SharedPath(self.spark, f"{self._folder}/{part}").names()
        return {
            f"{name.removeprefix('period=')} {part}": f"{part}/{name}"
            for name in partition_names
        }
