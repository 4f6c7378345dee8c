"""Queries for demand, trip distance and revenue over time."""

from pyspark.sql import DataFrame, SparkSession

from tripmill.operators import demand, measures
from tripmill.queries.common import DEDUPLICATED_TRIPS
from tripmill.sources.tables import read_input

_CITY_DAYS = """(
    SELECT city, "timestamp"::DATE AS day, count(*) AS trip_count
    FROM trips WHERE "timestamp" IS NOT NULL GROUP BY ALL)"""
_DEPARTURES = '(SELECT city, "timestamp" AS departure FROM trips WHERE city IS NOT NULL AND departure IS NOT NULL)'


def demand_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip count and mean distance for every combination of city, weekday and hour, with all subtotals."""
    return demand.demand_cube(read_input(spark, data_dir, "trips"))


DEMAND_CUBE_SQL = """
SELECT concat_ws(',', CASE WHEN grouping(city) = 0 THEN 'city' END,
        CASE WHEN grouping(day_of_week) = 0 THEN 'day_of_week' END,
        CASE WHEN grouping(hour) = 0 THEN 'hour' END) AS grouped_by,
    city, day_of_week, hour, count(*) AS trip_count,
    avg(distance_km) FILTER (isfinite(distance_km)) AS avg_distance
FROM trips GROUP BY CUBE (city, day_of_week, hour) HAVING count(*) > 0
"""


def daily_city_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily trips per city, with a seven-day moving average, week-over-week change and running total."""
    return demand.compute_daily_trend(read_input(spark, data_dir, "trips"))


DAILY_CITY_TREND_SQL = f"""
SELECT today.city, today.day::VARCHAR AS date, today.trip_count,
    sum(past.trip_count) FILTER (past.day > today.day - 7) / 7 AS mean_7d,
    coalesce(max(past.trip_count) FILTER (past.day = today.day - 7), 0) AS week_before,
    (today.trip_count - week_before) / nullif(week_before, 0) AS weekly_change,
    sum(past.trip_count)::BIGINT AS running_total
FROM {_CITY_DAYS} AS today
JOIN {_CITY_DAYS} AS past ON past.city IS NOT DISTINCT FROM today.city AND past.day <= today.day
GROUP BY today.city, today.day, today.trip_count
"""


def monthly_city_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by monthly trip count, alongside their rank in the previous month."""
    return demand.rank_cities_by_month(read_input(spark, data_dir, "trips"))


MONTHLY_CITY_RANKING_SQL = f"""
WITH ranked AS (
    SELECT *, trip_count / sum(trip_count) OVER (PARTITION BY period) AS share,
        rank() OVER (PARTITION BY period ORDER BY trip_count DESC)::INT AS city_rank
    FROM (SELECT date_trunc('month', departure) AS period, city, count(*) AS trip_count
          FROM {_DEPARTURES} GROUP BY ALL))
SELECT strftime(now.period, '%Y-%m') AS month, now.* EXCLUDE (period), earlier.city_rank AS previous_rank
FROM ranked AS now
LEFT JOIN ranked AS earlier ON earlier.city = now.city AND earlier.period = now.period - INTERVAL 1 MONTH
"""


def busiest_sixty_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the busiest 60-minute sliding window per city and day."""
    return demand.find_busiest_windows(read_input(spark, data_dir, "trips"))


BUSIEST_SIXTY_MINUTES_SQL = f"""
WITH windows AS (
    SELECT city, strftime(departure, '%Y-%m-%d') AS date, departure, count(*) OVER (
        PARTITION BY city ORDER BY epoch_us(departure) RANGE BETWEEN CURRENT ROW AND 3599999999 FOLLOWING
    ) AS inside
    FROM {_DEPARTURES})
SELECT city, date, first(departure ORDER BY inside DESC, departure DESC) AS window_start,
    max(inside) AS peak_trips, count(*) AS day_trips
FROM windows GROUP BY ALL
"""


def demand_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag daily demand surges and drops per city against a baseline of the same weekday in recent weeks."""
    return demand.detect_demand_anomalies(read_input(spark, data_dir, "trips"))


DEMAND_ANOMALIES_SQL = f"""
WITH days AS (SELECT * FROM {_CITY_DAYS} WHERE city IS NOT NULL),
usual AS (
    SELECT city, later AS day, avg(trip_count) AS baseline
    FROM (SELECT *, day + unnest([7, 14, 21, 28]) AS later FROM days)
    WHERE later <= (SELECT max(day) FROM days) GROUP BY city, later HAVING count(*) >= 2),
compared AS (
    SELECT city, day::VARCHAR AS date, coalesce(trip_count, 0) AS trip_count, baseline
    FROM usual LEFT JOIN days USING (city, day))
SELECT *, (trip_count - baseline) / sqrt(baseline) AS score,
    CASE WHEN score > 3 AND trip_count > 1.5 * baseline THEN 'surge'
         WHEN score < -3 AND trip_count < baseline / 2 THEN 'drop' ELSE 'normal' END AS verdict
FROM compared
"""


def service_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than six hours between consecutive trips in each city."""
    return demand.service_gaps(read_input(spark, data_dir, "trips"))


SERVICE_GAPS_SQL = f"""
SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) / 3.6e9 AS gap_hours
FROM (SELECT city, lag(departure) OVER (PARTITION BY city ORDER BY departure) AS gap_start, departure AS gap_end
      FROM {_DEPARTURES})
WHERE gap_end > gap_start + INTERVAL 6 HOUR
"""


def distance_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact trip distance percentiles per city."""
    return measures.compute_distance_distribution(read_input(spark, data_dir, "trips"))


DISTANCE_DISTRIBUTION_SQL = """
SELECT city, trip_count, n AS measured_trips, km[1] AS min_km, km[(50 * n + 99) // 100] AS p50_km,
    km[(90 * n + 99) // 100] AS p90_km, km[(99 * n + 99) // 100] AS p99_km, km[n] AS max_km
FROM (SELECT city, count(*) AS trip_count, count(*) FILTER (isfinite(distance_km)) AS n,
          list(distance_km ORDER BY distance_km) FILTER (isfinite(distance_km)) AS km
      FROM trips GROUP BY city)
"""


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per city and month from deduplicated trips."""
    return measures.monthly_revenue(read_input(spark, data_dir, "trips"))


MONTHLY_REVENUE_SQL = f"""
SELECT city, strftime("timestamp", '%Y-%m') AS month, count(*) AS trip_count, count(fare) AS priced_trips,
    coalesce(sum(fare), 0)::DECIMAL(18, 2) AS revenue_eur, avg(fare) AS avg_price
FROM (SELECT *, CASE WHEN price_eur BETWEEN 1 AND 25 THEN price_eur::VARCHAR::DECIMAL(18, 2) END AS fare
      FROM {DEDUPLICATED_TRIPS})
GROUP BY ALL
"""
