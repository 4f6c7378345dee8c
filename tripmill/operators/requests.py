"""Batch processing of a service request log. Each distinct query is computed only once."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    explode,
    least,
    lit,
    sequence,
    when,
)

from tripmill.functions.wallclock import epoch_hour
from tripmill.operators.aggregates import (
    DEFAULT_TOP_ZONES,
    RESULT_SPECS,
    count_trips_by_zone,
)
from tripmill.operators.dashboard import (
    NO_FILTER,
    aggregate_by_selection,
    explode_matching_filters,
)
from tripmill.operators.grouping import (
    aggregate_grouping_sets,
    count_by,
    sum_by,
    trip_count,
)
from tripmill.operators.joins import Lookup
from tripmill.operators.ordering import top_n_per_group, with_position
from tripmill.operators.trips import (
    DEFAULT_LISTING_LIMIT,
    MAX_LISTING_LIMIT,
    listing_order,
)
from tripmill.schemas import TRIP
from tripmill.workspace import pin, get_shuffle_partitions

STATS_ENDPOINTS = {"/stats/daily": ["city", "date"], "/stats/hourly": ["city", "hour"]}
ZONES_ENDPOINT = "/top-zones"
LISTING_ENDPOINT = "/trips"

_FILTER_COLUMNS = ["city_filter", "date_filter"]


def answer_stats_requests(requests: DataFrame, trips: DataFrame) -> DataFrame:
    """Return trip counts per date or hour for each requested endpoint and city, with the request count."""
    request_counts = (
        requests.filter(col("endpoint").isin(*STATS_ENDPOINTS))
        .groupBy("endpoint", _normalize_filter("city"))
        .agg(count_distinct("request_id").alias("request_count"))
    )
    city_counts = aggregate_grouping_sets(trips, STATS_ENDPOINTS, trip_count())
    responses = aggregate_by_selection(
        city_counts, ["grouping", "date", "hour"]
    ).withColumnsRenamed({"grouping": "endpoint", "selection": "city_filter"})
    return responses.join(request_counts, ["endpoint", "city_filter"])


def answer_zone_requests(requests: DataFrame, trips: DataFrame) -> DataFrame:
    """Return the busiest departure zones for each requested limit, with status 'ok' and the request count.

    A negative limit, or one that yields no zones, gets a single row at position 0 with status 'bad_limit'
    or 'empty'.
    """
    ranking = with_position(
        count_trips_by_zone(trips), RESULT_SPECS["top_zones"].sort_columns()
    )
    request_counts = (
        requests.filter(col("endpoint") == ZONES_ENDPOINT)
        .groupBy(coalesce("row_limit", lit(DEFAULT_TOP_ZONES)).alias("row_limit"))
        .agg(count_distinct("request_id").alias("request_count"))
        .withColumn("matches", ranking.agg(F.max("position")).scalar())
    )
    repartitioned = request_counts.repartition(
        get_shuffle_partitions(trips.sparkSession), "row_limit"
    )
    responses = _explode_positions(repartitioned, allowed=col("row_limit") >= 0).join(
        ranking, "position", "left"
    )
    return responses.select(
        "row_limit", "position", "status", "zone", "trip_count", "request_count"
    )


def answer_trip_requests(requests: DataFrame, trips: DataFrame) -> DataFrame:
    """Return the matching trips for each listing request, up to its limit, with status 'ok'.

    A request with a limit out of range, or without matches, gets a single row at position 0 with status
    'bad_limit' or 'empty'.
    """
    limit = coalesce("row_limit", lit(DEFAULT_LISTING_LIMIT)).alias("row_limit")
    listing_requests = requests.filter(col("endpoint") == LISTING_ENDPOINT).select(
        "request_id", _normalize_filter("city"), _normalize_filter("date"), limit
    )
    is_valid_limit = col("row_limit").between(1, MAX_LISTING_LIMIT)
    queries = (
        listing_requests.filter(is_valid_limit)
        .groupBy(*_FILTER_COLUMNS)
        .agg(F.max("row_limit").alias("longest"))
    )
    bounds_lookup = Lookup(pin(_compute_listing_bounds(queries, trips)))
    trip_lookup = Lookup(pin(_get_first_matches(trips, bounds_lookup)))

    # Each request explodes into many rows, so repartition across all tasks even when there are few requests.
    distinct_requests = listing_requests.distinct().repartition(
        get_shuffle_partitions(trips.sparkSession), "request_id"
    )
    request_positions = _explode_positions(
        bounds_lookup.join(distinct_requests, _FILTER_COLUMNS), is_valid_limit
    )
    responses = trip_lookup.join(
        request_positions.select("request_id", *_FILTER_COLUMNS, "status", "position"),
        [*_FILTER_COLUMNS, "position"],
    )
    return responses.select("request_id", "position", "status", *TRIP.names)


def _explode_positions(requests: DataFrame, allowed: Column) -> DataFrame:
    """Add `status` and explode to one row per result `position`, based on `row_limit` and the `matches` count."""
    result_size = least("row_limit", coalesce("matches", lit(0))).cast("int")
    status = when(~allowed, "bad_limit").when(result_size == 0, "empty").otherwise("ok")
    positions = when(col("status") == "ok", sequence(lit(1), result_size)).otherwise(
        array(lit(0))
    )
    return requests.withColumn("status", status).withColumn(
        "position", explode(positions)
    )


def _compute_listing_bounds(queries: DataFrame, trips: DataFrame) -> DataFrame:
    """Compute each non-empty query's `matches` count and the `last_slot` needed to fill its largest limit.

    Hourly counts are enough to find this cutoff, which avoids sorting the trips that depart after it.
    """
    hourly_counts = count_by(
        trips, "city", "date", _departure_hour_slot().alias("slot")
    )
    slot_counts = sum_by(
        _explode_filter_pairs(hourly_counts).drop("city", "date"),
        [*_FILTER_COLUMNS, "slot"],
    ).join(queries, _FILTER_COLUMNS)
    preceding_count = F.sum("trip_count").over(
        Window.partitionBy(*_FILTER_COLUMNS).orderBy("slot")
    ) - col("trip_count")
    return (
        slot_counts.withColumn(
            "needed", when(preceding_count < col("longest"), col("slot"))
        )
        .groupBy(*_FILTER_COLUMNS, "longest")
        .agg(F.sum("trip_count").alias("matches"), F.max("needed").alias("last_slot"))
    )


def _get_first_matches(trips: DataFrame, bounds_lookup: Lookup) -> DataFrame:
    """Return the first matching trips for each filter pair, up to its largest requested limit."""
    candidates = bounds_lookup.join(
        _explode_filter_pairs(trips.withColumn("slot", _departure_hour_slot())),
        _FILTER_COLUMNS,
        "inner",
    )
    pruned = candidates.filter(col("slot") <= col("last_slot"))
    ranked = top_n_per_group(
        pruned, _FILTER_COLUMNS, listing_order(), MAX_LISTING_LIMIT, spread=True
    )
    return ranked.filter(col("position") <= col("longest")).select(
        *_FILTER_COLUMNS, "position", *TRIP.names
    )


def _explode_filter_pairs(df: DataFrame) -> DataFrame:
    """Explode each row into one row per matching pair of city and date filters (at most four)."""
    return df.withColumn("city_filter", explode_matching_filters("city")).withColumn(
        "date_filter", explode_matching_filters("date")
    )


def _departure_hour_slot() -> Column:
    """Return the epoch hour of departure, with a sentinel that sorts null timestamps last, as listings do."""
    return coalesce(epoch_hour(), lit(2**63 - 1))


def _normalize_filter(parameter: str) -> Column:
    return coalesce(parameter, lit(NO_FILTER)).alias(f"{parameter}_filter")
