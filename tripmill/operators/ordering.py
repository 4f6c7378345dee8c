"""Row numbering, running totals and top-N that avoid moving a whole large group or table into one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, spark_partition_id, struct

from tripmill.workspace import is_single_partition, pin, get_shuffle_partitions

SortOrder = Sequence[str | Column]

_TOP_FAN_IN = 256
_SINGLE_TASK_TOP_N_LIMIT = 10_000


def assign_range_slices(df: DataFrame, order: SortOrder) -> DataFrame:
    """Range-partition by `order` into slices of roughly equal size, storing the partition ID in `slice`.

    The range boundaries are sampled, so pin the result, or a DataFrame derived from it, before reading it twice.
    """
    return df.repartitionByRange(*order).withColumn("slice", spark_partition_id())


def repartition_by_slice(sliced_df: DataFrame) -> DataFrame:
    """Put each slice in its own partition for a window by `slice`, avoiding hash partitioning collisions."""
    return sliced_df.repartitionById(
        get_shuffle_partitions(sliced_df.sparkSession), "slice"
    )


def with_position(df: DataFrame, order: SortOrder) -> DataFrame:
    """Add `position`, the global 1-based row number in `order`."""
    numbered_df = with_running_total(df.withColumn("_one", lit(1)), [], order, "_one")
    return numbered_df.select(
        *df.columns, col("running_total").cast("int").alias("position")
    )


def with_running_total(
    df: DataFrame, keys: Sequence[str], order: SortOrder, measure: str
) -> DataFrame:
    """Add `running_total`, the cumulative sum of `measure` within each group, and `group_total`.

    Rows are range-partitioned into slices unless they fit in one partition. A large group then spans many
    slices, and only their subtotals are combined in a single task. Null keys form a group.
    """

    def cumulative_sum(*partition_columns: str) -> Column:
        window = Window.partitionBy(*partition_columns).orderBy(*order)
        return F.sum(measure).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    df = pin(df)
    if is_single_partition(df):
        group_total = F.sum(measure).over(Window.partitionBy(*keys))
        return df.withColumns(
            {"group_total": group_total, "running_total": cumulative_sum(*keys)}
        )

    sliced_df = pin(assign_range_slices(df, [*keys, *order])).withColumn(
        "_cell", struct("slice", *keys)
    )
    group_window = Window.partitionBy(*(f"_cell.{key}" for key in keys))
    subtotals = sliced_df.groupBy("_cell").agg(F.sum(measure).alias("subtotal"))
    offsets = subtotals.select(
        "_cell",
        (
            F.sum("subtotal").over(group_window.orderBy("_cell.slice"))
            - col("subtotal")
        ).alias("_before"),
        F.sum("subtotal").over(group_window).alias("group_total"),
    )
    return (
        repartition_by_slice(sliced_df.join(offsets, "_cell"))
        .withColumn("running_total", col("_before") + cumulative_sum("slice", *keys))
        .drop("_cell", "_before", "slice")
    )


def top(df: DataFrame, order: SortOrder, n: int) -> DataFrame:
    """Return the first `n` rows in `order` with their `position`, avoiding a full sort when `n` is small."""
    if n > _SINGLE_TASK_TOP_N_LIMIT:
        return with_position(df, order).filter(col("position") <= n).orderBy("position")
    return (
        df.orderBy(*order)
        .limit(n)
        .withColumn("position", row_number().over(Window.orderBy(*order)))
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str | Column],
    order: SortOrder,
    n: int,
    spread: bool = False,
) -> DataFrame:
    """Return the first `n` rows of each group in `order` with their `position`.

    For `n` up to 1,000, Spark applies the group limit before the shuffle. On raw trips, the partial results of
    many input tasks can still overload one task; `spread` adds an intermediate top-N stage to reduce them.
    """
    if spread:
        bucketed_df = df.withColumn("_share", spark_partition_id() % _TOP_FAN_IN)
        df = top_n_per_group(bucketed_df, [*keys, "_share"], order, n).drop(
            "_share", "position"
        )
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("position", position).filter(col("position") <= n)


def first_per_group(
    df: DataFrame, keys: Sequence[str | Column], order: SortOrder
) -> DataFrame:
    """Return the first row of each group in `order`. Each task shuffles at most one row per group."""
    return top_n_per_group(df, keys, order, 1).drop("position")
