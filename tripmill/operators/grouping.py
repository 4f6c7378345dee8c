"""Aggregation helpers: counts, single-scan grouping sets and mergeable totals."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from tripmill.functions.amounts import exact_sum, split_amount

Groupings = Mapping[str, Sequence[str]]


def trip_count() -> Column:
    """Return a row count aggregate aliased to `trip_count`, the name used in every result."""
    return count("*").alias("trip_count")


def count_by(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Group by `keys` and count rows as `trip_count`. Null keys form their own group."""
    return df.groupBy(*keys).agg(trip_count())


def sum_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by `keys` and sum every other column."""
    return df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in df.columns if name not in keys)
    )


def merge_counts(
    current: DataFrame, delta: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the `delta` counts to `current`. New keys start from zero, and key matching is null-safe."""
    return sum_by(current.unionByName(delta), keys)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def aggregate_grouping_sets(
    df: DataFrame, groupings: Groupings, *measures: Column
) -> DataFrame:
    """Aggregate over several distinct, named grouping sets in one scan and one shuffle.

    The `grouping` column names each row's grouping set. Keys outside that set are null.
    """
    keys = _all_keys(groupings)
    labels = []
    for name, group_keys in groupings.items():
        grouping_id = sum(
            1 << bit for bit, key in enumerate(reversed(keys)) if key not in group_keys
        )
        labels.append(when(F.grouping_id() == grouping_id, name))
    grouped = df.groupingSets(
        [list(group_keys) for group_keys in groupings.values()], *keys
    )
    return grouped.agg(coalesce(*labels).alias("grouping"), *measures)


def compute_trip_totals(trips: DataFrame, groupings: Groupings) -> DataFrame:
    """Compute additive totals for several grouping sets in a single scan.

    Each group has `trip_count` and its exact distance sum (`EXACT_SUM_SCHEMA`), which is the input to `exact_mean`.
    """
    return aggregate_grouping_sets(
        trips.withColumns(split_amount("distance_km")),
        groupings,
        trip_count(),
        *exact_sum()
    )


def select_grouping(df: DataFrame, name: str) -> DataFrame:
    """Filter the output of `aggregate_grouping_sets` or `compute_trip_totals` to one grouping set."""
    return df.filter(col("grouping") == name)


def _all_keys(groupings: Groupings) -> list[str]:
    return list(dict.fromkeys(key for keys in groupings.values() for key in keys))
