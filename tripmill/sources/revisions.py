"""Merge-on-read updates that supersede individual rows without rewriting their partitions.

A job appends new rows to the table and the keys of the superseded rows to a tombstone table. Readers
anti-join against the tombstones until compaction rewrites the affected partitions. The table's `keys` must
uniquely identify a row and include the columns that determine its partition.
"""

from collections.abc import Callable, Collection
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.types import StructType

from tripmill.sources.tableset import Table, TableSet


def get_tombstone_table(table: Table) -> Table:
    """Return the tombstone table that stores the keys of superseded rows in `table`."""
    layout = table.layout and replace(
        table.layout, order=(), in_ranges=False, buckets=None
    )
    return Table(
        f"superseded_{table.name}",
        StructType([table.schema[key] for key in table.keys]),
        layout=layout,
    )


def read_current_rows(
    tables: TableSet,
    table: Table,
    partitions: Collection[int] | None = None,
    buckets: Collection[int] | None = None,
    among: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Read the rows that have no tombstone. `among` filters both tables on key columns before the anti-join."""
    df = among(tables.read(table, partitions, buckets))
    if not tables.holds(get_tombstone_table(table)):
        return df
    tombstones = among(tables.read(get_tombstone_table(table), partitions)).select(
        struct(*table.keys).alias("gone")
    )
    return df.join(tombstones, struct(*table.keys) == col("gone"), "anti")


def drop_superseded(tables: TableSet, table: Table) -> None:
    """Rewrite partitions to drop superseded rows, so readers skip the anti-join. Call within a transaction."""
    if tables.holds(get_tombstone_table(table)):
        partitions = table.layout and table.layout.parts_of(
            tables.read(get_tombstone_table(table))
        )
        tables.replace(table, read_current_rows(tables, table, partitions), partitions)
        tables.clear(get_tombstone_table(table))
