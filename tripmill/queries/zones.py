"""Zone demand and origin-destination flow queries."""

from pyspark.sql import DataFrame, SparkSession

from tripmill.operators import demand, network, zones
from tripmill.sources.tables import read_input

_HAS_CITY_AND_ZONES = (
    "city IS NOT NULL AND zone_start IS NOT NULL AND zone_end IS NOT NULL"
)
_FLOWS = f"(SELECT city, zone_start, zone_end, count(*) AS trip_count FROM trips WHERE {_HAS_CITY_AND_ZONES} GROUP BY ALL)"


def top_zones_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's top ten departure zones with their individual and cumulative shares of its trips."""
    return zones.get_top_zones_per_city(read_input(spark, data_dir, "trips"))


TOP_ZONES_PER_CITY_SQL = """
SELECT city, row_number() OVER busiest::INT AS position, zone, trip_count,
    trip_count / sum(trip_count) OVER (PARTITION BY city) AS share,
    sum(trip_count) OVER busiest / sum(trip_count) OVER (PARTITION BY city) AS cumulative_share
FROM (SELECT city, zone_start AS zone, count(*) AS trip_count
      FROM trips WHERE city IS NOT NULL AND zone_start IS NOT NULL GROUP BY ALL)
WINDOW busiest AS (PARTITION BY city ORDER BY trip_count DESC, zone)
QUALIFY position <= 10
"""


def zone_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each departure zone's peak hour, separately for weekdays and weekends."""
    return demand.find_zone_peak_hours(read_input(spark, data_dir, "trips"))


ZONE_PEAK_HOURS_SQL = """
SELECT city, zone, day_type, sum(n)::BIGINT AS trip_count, first(hour ORDER BY n DESC, hour DESC) AS peak_hour,
    max(n) AS peak_trips, max(n) / sum(n) AS peak_share
FROM (SELECT city, zone_start AS zone, hour("timestamp")::INT AS hour, count(*) AS n,
          CASE WHEN isodow("timestamp") >= 6 THEN 'weekend' ELSE 'weekday' END AS day_type
      FROM trips WHERE city IS NOT NULL AND zone_start IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY ALL)
GROUP BY ALL
"""


def zone_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's origin-destination matrix, with each flow's origin share and reverse trip count."""
    return zones.compute_zone_flows(read_input(spark, data_dir, "trips"))


ZONE_FLOWS_SQL = f"""
SELECT city, zone_start, zone_end, count(*) AS trip_count,
    count(*) / sum(count(*)) OVER (PARTITION BY city, zone_start) AS origin_share,
    (sum(count(*)) OVER (PARTITION BY city, least(zone_start, zone_end), greatest(zone_start, zone_end))
        - count(*) FILTER (zone_start <> zone_end))::BIGINT AS reverse_count,
    avg(distance_km) FILTER (distance_km BETWEEN 0.5 AND 50) AS avg_distance
FROM trips WHERE {_HAS_CITY_AND_ZONES} GROUP BY city, zone_start, zone_end
"""


def zone_balance_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's net arrivals per hour of day and their running total."""
    return zones.zone_balance_by_hour(read_input(spark, data_dir, "trips"))


ZONE_BALANCE_BY_HOUR_SQL = f"""
SELECT city, zone, hour, count(*) FILTER (gain < 0) AS departures, count(*) FILTER (gain > 0) AS arrivals,
    sum(gain)::BIGINT AS net_arrivals,
    (sum(sum(gain)) OVER (PARTITION BY city, zone ORDER BY hour))::BIGINT AS cumulative_net
FROM (SELECT city, hour("timestamp")::INT AS hour, unnest([zone_start, zone_end]) AS zone, unnest([-1, 1]) AS gain
      FROM trips WHERE {_HAS_CITY_AND_ZONES} AND "timestamp" IS NOT NULL)
GROUP BY city, zone, hour
"""


def zone_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each city's zones by PageRank on its trip flow graph."""
    return network.compute_zone_pagerank(read_input(spark, data_dir, "trips"))


def zone_shortest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shortest paths between each city's zones, using observed trips as edges."""
    return network.find_shortest_routes(read_input(spark, data_dir, "trips"))


def zone_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each city's catchments: the connected components formed by each zone's largest outgoing flow."""
    return network.find_zone_catchments(read_input(spark, data_dir, "trips"))


ZONE_CATCHMENTS_SQL = f"""
WITH RECURSIVE strongest AS (
    SELECT city, zone_start AS zone, first(zone_end ORDER BY trip_count DESC, zone_end) AS main_destination
    FROM {_FLOWS} WHERE zone_start <> zone_end GROUP BY ALL),
joins AS (
    SELECT city, zone AS member, main_destination AS neighbour FROM strongest
    UNION SELECT city, main_destination, zone FROM strongest),
reach AS (
    SELECT city, zone, zone AS member FROM (SELECT city, unnest([zone_start, zone_end]) AS zone FROM {_FLOWS})
    UNION SELECT city, zone, neighbour FROM reach JOIN joins USING (city, member))
SELECT city, zone, main_destination, min(member) AS catchment, count(*) AS catchment_zones
FROM reach LEFT JOIN strongest USING (city, zone) GROUP BY ALL
"""


def flow_matrix_balancing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the stored origin-destination matrix to match the feed's departure and arrival totals."""
    return network.balance_flows(
        read_input(spark, data_dir, "trips"), read_input(spark, data_dir, "trip_feed")
    )
