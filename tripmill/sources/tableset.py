"""Parquet tables with atomic multi-table transactions.

Overwriting a Parquet directory is not atomic, and a job cannot overwrite its own input. Each write therefore
goes to a new directory, and a small commit file lists the writes that make up each table and the loads
applied so far. A job that fails before committing has no visible effect, and a rerun can detect that its
load was already committed. Tables are partitioned so that a change rewrites only the affected partitions.
Data files are never deleted here, so a reader's snapshot stays valid across later commits.

    root/trips/write=3f9c.../month=202405/city_bucket=3/part-00000.parquet
    root/_commits/0000000007.json
"""

import json
import time
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id
from pyspark.sql.types import StructType

from tripmill.schemas import PARQUET_OPTIONS, TEXT, build_schema
from tripmill.sources.files import Folder
from tripmill.workspace import pin

SMALL_FOLDER_BYTES = 128 << 20

_COMMITS = "_commits"
# The commit file marks a write as complete, so no _SUCCESS marker is needed.
_WRITE_OPTIONS = {
    **PARQUET_OPTIONS,
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}


@dataclass(frozen=True)
class Layout:
    """A partitioning scheme: `part` computes each row's partition value, and `order` sorts rows within files.

    With `in_ranges`, a partition's files also cover non-overlapping ranges of the sort key. This costs an extra
    sampling pass and is worthwhile when partitions are few and large. With `buckets`, each partition is
    further split into subdirectories that Spark can prune.
    """

    name: str
    part: Callable[[], Column]
    order: tuple[str, ...] = ()
    in_ranges: bool = False
    buckets: "Layout | None" = None

    def folder_columns(self) -> dict[str, Column]:
        """Return the partition and bucket expressions, keyed by column name."""
        return {level.name: level.part() for level in (self, self.buckets) if level}

    def parts_of(self, df: DataFrame) -> set[int]:
        """Collect the distinct partition values of `df`."""
        return {row[0] for row in df.select(self.part()).distinct().collect()}

    def gather(self, df: DataFrame) -> DataFrame:
        """Shuffle `df` to split large partitions across tasks and combine small ones. Requires `folder_columns`."""
        if not self.in_ranges:
            return df.hint("rebalance", *self.folder_columns())
        # Add a salt that varies by row, or at least by task, as the last key so that hot keys can be split.
        salted_df = df.withColumn("_spread", F.hash(*df.columns, spark_partition_id()))
        return salted_df.repartitionByRange(
            *self.folder_columns(), *self.order, "_spread"
        ).drop("_spread")


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition in a `TableSet`. `keys` identify a row; a table without a layout is unpartitioned."""

    name: str
    schema: StructType
    keys: tuple[str, ...] = ()
    layout: Layout | None = None


class TableSet:
    """The tables under one root, as of their latest commit. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._root = Folder(spark, root)
        self._commits = Folder(spark, self._root.locate(_COMMITS))
        self.refresh()

    def refresh(self) -> None:
        """Load the latest commit, discarding uncommitted changes."""
        # Commit versions are contiguous, so binary search finds the latest however long the log is.
        upper_bound = 1
        while self._is_committed(upper_bound):
            upper_bound *= 2
        self.version = bisect_left(
            range(1, upper_bound),
            True,
            key=lambda version: not self._is_committed(version),
        )
        state = self._committed(self.version)
        self._loads: dict[str, int | list] = state.get("loads", {})
        # Table name -> write directory -> partition subdirectories replaced by later writes.
        self._writes: dict[str, dict[str, list[str]]] = state.get("writes", {})

    def has(self, load: str, batch: int = 0) -> bool:
        """Return whether a load, or the given batch of it, has been committed."""
        return self._loads.get(load, -1) >= batch

    def progress(self, load: str) -> int | list | None:
        """Return the last committed `batch` of a load."""
        return self._loads.get(load)

    def writes(self, table: Table) -> list[str]:
        """Return a table's active write directories, oldest first."""
        return list(self._writes.get(table.name, {}))

    def holds(self, table: Table) -> bool:
        """Return whether a table has any active writes."""
        return bool(self.writes(table))

    def layout_name(self, table_name: str) -> str | None:
        """Return the name of the layout a table was written with, or None if it has no partitions."""
        entries = (
            entry
            for write_dir in self._writes.get(table_name, {})
            for entry in self._root.names(write_dir)
        )
        return next(
            (entry.partition("=")[0] for entry in entries if "=" in entry), None
        )

    def read(
        self,
        table: Table,
        parts: Collection[int] | None = None,
        buckets: Collection[int] | None = None,
    ) -> DataFrame:
        """Read a table, or selected partitions and buckets, including changes from the open transaction."""
        writes = self._writes.get(table.name, {})
        full_writes = [
            write_dir
            for write_dir, replaced in writes.items()
            if parts is None and not replaced
        ]
        partition_dirs = self._folders(table, writes.keys() - full_writes)
        return self._scan(
            table,
            full_writes
            + [
                name
                for name in partition_dirs
                if parts is None or _parse_partition_value(name) in parts
            ],
            buckets,
        )

    @contextmanager
    def transaction(
        self, load: str | None = None, batch: int | list = 0
    ) -> Iterator[None]:
        """Atomically commit the changes made in the block and record them as `load`. Roll back on error."""
        try:
            yield
            if load is not None:
                self.record(load, batch)
            state = json.dumps(
                {"time": time.time(), "loads": self._loads, "writes": self._writes}
            )
            self._commits.write_text(
                _commit_file_name(self.version + 1), state, replace=False
            )
        except BaseException:
            self.refresh()
            raise
        self.version += 1

    def record(self, load: str, batch: int | list) -> None:
        """Record a load's progress. Call within a transaction."""
        self._loads[load] = batch

    def clear(self, table: Table | None = None) -> None:
        """Truncate a table. If none is given, truncate all tables and reset the load history."""
        if table is None:
            self._loads, self._writes = {}, {}
        else:
            self._writes.pop(table.name, None)

    def append(self, table: Table, df: DataFrame) -> None:
        """Append `df` to a table."""
        self.replace(table, df, parts=())

    def last_written(self, table: Table) -> DataFrame:
        """Read only the files from a table's latest write."""
        return self._scan(table, self.writes(table)[-1:])

    def replace(
        self,
        table: Table,
        df: DataFrame,
        parts: Collection[int] | None = None,
        shuffle: bool = True,
    ) -> None:
        """Overwrite a table, or only the partitions in `parts`, with `df`.

        `shuffle` can be disabled when `df` is just a filtered read of the table's own files.
        """
        if parts is None:
            self.clear(table)
        elif parts:
            self._retire(
                table,
                [
                    name
                    for name in self._folders(table, self.writes(table))
                    if _parse_partition_value(name) in parts
                ],
            )
        self._write(table, df, shuffle)

    def merge(
        self, table: Table, df: DataFrame, merge_fn: Callable[..., DataFrame]
    ) -> None:
        """Overwrite the partitions affected by `df` with `merge_fn(existing_df, df, table.keys)`."""
        partitions = None
        if table.layout and self.holds(table):
            df = pin(df)
            partitions = table.layout.parts_of(df)
        self.replace(
            table, merge_fn(self.read(table, partitions), df, table.keys), partitions
        )

    def merge_small_folders(self, table: Table) -> None:
        """Compact each partition's small directories into one, leaving large directories untouched."""
        folders = self._folders(table, self.writes(table))
        small_dirs = [
            name for name in folders if self._root.size(name) < SMALL_FOLDER_BYTES
        ]
        dirs_per_partition = Counter(map(_parse_partition_value, small_dirs))
        dirs_to_compact = [
            name
            for name in small_dirs
            if dirs_per_partition[_parse_partition_value(name)] > 1
        ]
        if dirs_to_compact:
            df = self._scan(table, dirs_to_compact)
            self._retire(table, dirs_to_compact)
            self.append(table, df if table.layout else df.hint("rebalance"))

    def unused_folders(self, for_seconds: float = 0) -> list[str]:
        """List directories unreferenced and unmodified for at least `for_seconds`, for the storage owner to purge."""
        cutoff = time.time() - for_seconds
        referenced: dict[str, list[str]] = {}
        for version in range(self.version, 0, -1):
            state = self._committed(version)
            for writes in state["writes"].values():
                referenced |= writes
            if state["time"] <= cutoff:
                break
        candidates = (
            f"{table}/{write_dir}"
            for table in self._root.names("")
            for write_dir in self._root.names(table)
        )
        unreferenced = [
            name for name in candidates if "/write=" in name and name not in referenced
        ]
        unreferenced += [
            f"{write_dir}/{partition}"
            for write_dir, replaced in referenced.items()
            for partition in replaced
        ]
        expired = (
            name
            for name in unreferenced
            if self._root.exists(name) and self._root.modified(name) <= cutoff
        )
        return sorted(map(self._root.locate, expired))

    def _is_committed(self, version: int) -> bool:
        return self._commits.exists(_commit_file_name(version))

    def _committed(self, version: int) -> dict:
        state = (
            json.loads(self._commits.read_text(_commit_file_name(version)))
            if version
            else {}
        )
        if state and "writes" not in state:
            raise ValueError(
                f"{self._root.path} is in the format of tripmill 0.1; export it with that version"
            )
        return state

    def _folders(self, table: Table, writes: Collection[str]) -> list[str]:
        """List the active partition directories in `writes`, or the write directories if unpartitioned."""
        if table.layout is None:
            return sorted(writes)
        replaced = self._writes.get(table.name, {})
        return sorted(
            f"{write_dir}/{partition}"
            for write_dir in writes
            for partition in {*self._root.names(write_dir)} - {*replaced[write_dir]}
        )

    def _retire(self, table: Table, folders: list[str]) -> None:
        writes = self._writes.get(table.name, {})
        affected_writes = set()
        for name in folders:
            write_dir, _, partition = (
                name.rpartition("/") if table.layout else (name, "", "")
            )
            writes[write_dir].append(partition)
            affected_writes.add(write_dir)
        for write_dir in affected_writes:
            if table.layout is None or not self._folders(table, [write_dir]):
                del writes[write_dir]

    def _write(self, table: Table, df: DataFrame, shuffle: bool) -> None:
        folder = f"{table.name}/write={uuid.uuid4().hex}"
        layout = table.layout
        df = df.select(table.schema.names).to(table.schema)
        partition_columns = layout.folder_columns() if layout else {}
        if layout:
            df = df.withColumns(partition_columns)
            df = (layout.gather(df) if shuffle else df).sortWithinPartitions(
                *partition_columns, *layout.order
            )
        df.write.options(**_WRITE_OPTIONS).partitionBy(*partition_columns).parquet(
            self._root.locate(folder)
        )
        if self._root.names(folder):
            self._writes.setdefault(table.name, {})[folder] = []

    def _scan(
        self, table: Table, folders: list[str], buckets: Collection[int] | None = None
    ) -> DataFrame:
        if not folders:
            null_row = lit(None).cast(table.schema).alias("row")
            return self.spark.range(0).select(null_row).select("row.*").limit(0)
        reader = self.spark.read.schema(build_schema(table.schema, write=TEXT))
        df = reader.option("basePath", self._root.locate(table.name)).parquet(
            *map(self._root.locate, folders)
        )
        if buckets is not None:
            df = df.filter(col(table.layout.buckets.name).isin(*buckets))
        return df.select(table.schema.names)


def is_table_set(spark: SparkSession, root: str) -> bool:
    """Return whether `root` has at least one commit."""
    return Folder(spark, root).exists(f"{_COMMITS}/{_commit_file_name(1)}")


def _commit_file_name(version: int) -> str:
    return f"{version:010d}.json"


def _parse_partition_value(folder: str) -> int | None:
    """Parse a directory's integer partition value. Return None for unpartitioned tables and null partitions."""
    value = folder.rpartition("=")[2]
    return int(value) if value.removeprefix("-").isdigit() else None
