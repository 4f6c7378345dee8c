"""Distributed prefix sums over groups of any size, in an order that is stable across reruns and task retries."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright, struct

from tripmill.llm.columns import unique_column_name
from tripmill.workspace import get_shuffle_partitions

Columns = Sequence[str | Column]


@dataclass(frozen=True)
class Queue:
    """An ordering of the rows in each `group`: first by the bucket key `cell`, then by `order` within a bucket.

    Rows are sorted per bucket and only the bucket subtotals are combined per group, so this scales even if a
    single group contains every row.
    """

    group: Sequence[str]
    cell: Columns
    order: Columns

    @classmethod
    def by_lot(
        cls,
        spark: SparkSession,
        hash_col: Column,
        group: Sequence[str] = (),
        first: Columns = (),
    ) -> "Queue":
        """Order by `first`, then by the 64-bit `hash_col`, whose leading bits define evenly sized buckets."""
        leading_bits = get_shuffle_partitions(spark).bit_length() + 1
        return cls(group, [*first, shiftright(hash_col, 64 - leading_bits)], [hash_col])

    def subtotals(self, df: DataFrame, measure: Column) -> DataFrame:
        """Return the `subtotal` of `measure` per bucket, keyed by `cell`, a struct starting with the group columns."""
        return df.groupBy(self._cell().alias("cell")).agg(
            F.sum(measure).alias("subtotal")
        )

    def with_sum_ahead(
        self,
        df: DataFrame,
        output_col: str,
        measure: Column,
        subtotals: DataFrame | None = None,
    ) -> DataFrame:
        """Add `output_col`, the sum of `measure` over the preceding rows in the group (an exclusive prefix sum).

        Pass `subtotals` if already computed. Any extra columns it has are joined to the rows of the matching bucket.
        """
        bucket_col = unique_column_name(df, "cell")
        subtotals = self.subtotals(df, measure) if subtotals is None else subtotals
        group_window = Window.partitionBy(
            *(f"cell.{key}" for key in self.group)
        ).orderBy("cell.place")
        offsets = subtotals.withColumn(
            output_col, F.sum("subtotal").over(group_window) - col("subtotal")
        )
        offsets = offsets.drop("subtotal").withColumnRenamed("cell", bucket_col)
        bucket_window = (
            Window.partitionBy(bucket_col)
            .orderBy(*self.order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        # An implicit cast of the join key, even just for nullability, would make the window shuffle again.
        join_key = self._cell().cast(offsets.schema[bucket_col].dataType)
        joined = (
            df.drop(*offsets.columns)
            .withColumn(bucket_col, join_key)
            .join(offsets, bucket_col)
        )
        return joined.withColumn(
            output_col, col(output_col) + F.sum(measure).over(bucket_window) - measure
        ).drop(bucket_col)

    def _cell(self) -> Column:
        return struct(*self.group, struct(*self.cell).alias("place"))
