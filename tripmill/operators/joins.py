"""Joins that broadcast tables up to a size limit and use salting to handle skewed keys."""

import copy
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import StringType

from tripmill.workspace import pin, get_shuffle_partitions

BROADCAST_LIMIT_SETTING = "spark.tripmill.broadcastLimitBytes"
BROADCAST_LIMIT_BYTES = 64 << 20

_FIELD_BYTES = 16
# Fraction of rows sampled to detect hot keys. The sample affects only load balancing, never the result.
_KEY_SAMPLE_FRACTION = 0.01
# Several salts per task are needed to distribute the load evenly.
_SALTS_PER_TASK = 8


class Lookup:
    """A lookup table with a flat schema, for joining to a much larger DataFrame.

    Its size is estimated once. Within the broadcast limit it is broadcast, so the large side is not
    shuffled. Above the limit, both sides are shuffled and hot keys are salted across all tasks.
    Both sides may be read twice, so pin them first if they are expensive to compute.
    """

    def __init__(self, table: DataFrame):
        self._table = table
        self.is_small = _estimate_size_bytes(table) <= _get_broadcast_limit(
            table.sparkSession
        )

    def select(self, *columns: str | Column) -> "Lookup":
        """Return a deduplicated lookup of the given, optionally aliased, columns, reusing the size estimate."""
        projected = copy.copy(self)
        projected._table = self._table.select(*columns).distinct()
        return projected

    def join(self, df: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
        """Return the equivalent of `df.join(table, keys, how)` for an inner, left, semi or anti join."""
        if self.is_small:
            return df.join(broadcast(self._table), list(keys), how)
        return _salted_join(df, self._table, keys, how)


def _salted_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join with each hot key of `df` salted in proportion to its frequency, replicating `table` rows per salt."""
    num_partitions = get_shuffle_partitions(df.sparkSession)
    key_schema = df.select(*keys).union(table.select(*keys)).schema
    # Cast the join keys to their common type so that equal keys hash identically on both sides.
    key_hash = xxhash64(*(col(field.name).cast(field.dataType) for field in key_schema))
    total_salts = _SALTS_PER_TASK * num_partitions
    key_counts = pin(
        df.select(key_hash.alias("_key"))
        .sample(_KEY_SAMPLE_FRACTION, seed=0)
        .groupBy("_key")
        .count()
    )
    key_fraction = col("count") / key_counts.agg(F.sum("count")).scalar()
    # The fractions sum to one, so fewer than `total_salts` keys can have more than one salt.
    hot_keys = key_counts.select(
        "_key", ceil(key_fraction * total_salts).alias("_salts")
    ).filter("_salts > 1")
    num_salts = coalesce("_salts", lit(1))

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        side_df = side_df.join(
            broadcast(hot_keys), key_hash == col("_key"), "left"
        ).select(*side_df.columns, salt.alias("_salt"))
        if how not in ("inner", "left"):
            # Spark pushes semi and anti joins below a repartition, which would cause a second shuffle.
            return side_df
        # Assign a key's salts to partitions round-robin. Hashing could put many of them in the same partition.
        round_robin_salt = (pmod(key_hash, num_partitions) + col("_salt")).cast("int")
        return side_df.withColumn("_salt", round_robin_salt).repartitionById(
            num_partitions, "_salt"
        )

    salted_df = add_salt(df, pmod(F.hash(*df.columns, spark_partition_id()), num_salts))
    replicated_table = add_salt(table, explode(sequence(lit(0), num_salts - 1)))
    return salted_df.join(replicated_table, [*keys, "_salt"], how).drop("_salt")


def _get_broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(BROADCAST_LIMIT_BYTES)))


def _estimate_size_bytes(table: DataFrame) -> int:
    string_columns = (
        field.name for field in table.schema if isinstance(field.dataType, StringType)
    )
    fixed_bytes = lit(_FIELD_BYTES * len(table.columns)).cast("long")
    row_bytes = sum(
        (coalesce(octet_length(name), lit(0)) for name in string_columns), fixed_bytes
    )
    return table.agg(F.sum(row_bytes)).first()[0] or 0
