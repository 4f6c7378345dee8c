"""Generate a synthetic trip feed of any size for demos and load tests."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    get,
    lit,
    make_dt_interval,
    md5,
    pmod,
    regexp_replace,
    xxhash64,
)

from tripmill.functions.wallclock import timestamp_ntz_literal
from tripmill.schemas import DISTANCE_RANGE_KM, PRICE_RANGE_EUR

# Cities and zone labels for the demo network.
CITIES = ("Paris", "Lyon", "Marseille", "Toulouse", "Bordeaux")
ZONES = ("Zone A", "Zone B", "Zone C", "Zone D", "Zone E")
DEFAULT_TRIPS = 500_000
SPAN_DAYS = 365


def synthesize_feed(
    spark: SparkSession,
    until: str,
    count: int = DEFAULT_TRIPS,
    seed: int = 0,
    cities: Sequence[str] = CITIES,
    zones: Sequence[str] = ZONES,
    partitions: int | None = None,
) -> DataFrame:
    """Generate `count` trip messages for the year ending at `until`, sampling fields uniformly and independently.

    Values are derived from a hash of the seed, row ID and field name, so the output is deterministic
    regardless of partitioning or task retries.
    """

    def random_int(field: str, upper_bound: int) -> Column:
        return pmod(xxhash64("id", lit(f"{seed}/{field}")), lit(upper_bound)).cast(
            "int"
        )

    def random_choice(field: str, values: Sequence[str]) -> Column:
        return get(lit(list(values)), random_int(field, len(values))).alias(field)

    def random_amount(field: str, bounds: tuple[float, float]) -> Column:
        lower, upper = (int(bound * 100) for bound in bounds)
        return ((lower + random_int(field, upper - lower + 1)) / 100).alias(field)

    def random_uuid(field: str) -> Column:
        digest = md5(concat_ws("/", "id", lit(f"{seed}/{field}")))
        return regexp_replace(
            digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-4$3-8$4-$5"
        ).alias(field)

    departure = timestamp_ntz_literal(until) - make_dt_interval(
        mins=random_int("timestamp", SPAN_DAYS * 24 * 60)
    )
    return spark.range(1, count + 1, numPartitions=partitions).select(
        col("id").alias("message_id"),
        departure.alias("received_at"),
        random_uuid("trip_id"),
        random_uuid("user_id"),
        random_choice("city", cities),
        random_choice("zone_start", zones),
        random_choice("zone_end", zones),
        random_amount("distance_km", DISTANCE_RANGE_KM),
        random_amount("price_eur", PRICE_RANGE_EUR),
        departure.alias("timestamp"),
    )
