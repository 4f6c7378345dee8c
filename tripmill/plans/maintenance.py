"""End-to-end store maintenance job that leaves trips, counters and published results consistent."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tripmill.operators import quality
from tripmill.operators.grouping import union_all, sum_by
from tripmill.operators.versions import split_duplicates
from tripmill.plans import counting
from tripmill.plans.checks import require_equal_totals
from tripmill.plans.publishing import publish_results
from tripmill.plans.upkeep import KEEP_DAYS, REMOVED_DUPLICATES, is_expired
from tripmill.sources.results import read_result_array
from tripmill.sources.store import (
    ARCHIVE,
    HOUR_COUNTERS,
    ZONE_COUNTERS,
    lookup_trips,
    replace_trips,
    stored_trips,
)
from tripmill.sources.tableset import TableSet
from tripmill.workspace import pin, run_concurrently


def run_maintenance(
    tables: TableSet,
    service_zones: DataFrame,
    as_of: str,
    results_dir: str,
    retention_days: int = KEEP_DAYS,
) -> None:
    """Normalize city names, repair calendar columns, deduplicate and archive expired trips; then recount and publish.

    The four cleanup steps share one rewrite and one transaction, which commits only if the row counts reconcile.
    The job is idempotent, so it can be rerun to recover from an interruption at any point.
    """
    trips = lookup_trips(tables)
    city_mapping, count_before = run_concurrently(
        tables.spark,
        lambda: pin(quality.build_city_name_mapping(trips, service_zones)),
        _get_row_locations(tables).count,
    )
    deduplicated, removed = split_duplicates(
        quality.repair_calendar(quality.normalize_city_names(trips, city_mapping))
    )
    expired = is_expired(as_of, retention_days)
    with tables.transaction():
        run_concurrently(
            tables.spark,
            lambda: replace_trips(tables, deduplicated.filter(~expired)),
            lambda: tables.append(ARCHIVE, deduplicated.filter(expired)),
            lambda: tables.append(REMOVED_DUPLICATES, removed),
        )
        require_equal_totals(
            start=count_before,
            kept_archived_and_removed=_get_row_locations(tables).count(),
        )
    retained = stored_trips(tables)
    run_concurrently(
        tables.spark,
        lambda: counting.rebuild(tables, retained),
        lambda: publish_results(retained, results_dir),
    )


def build_maintenance_report(tables: TableSet, results_dir: str) -> DataFrame:
    """Return per-city counts of retained, archived and removed trips, counter rows and published results."""
    weekday_stats = read_result_array(tables.spark, results_dir, "by_day_of_week")
    city_stats = read_result_array(tables.spark, results_dir, "avg_distance")
    metrics = union_all(
        _get_row_locations(tables),
        _to_count_indicator(tables.read(HOUR_COUNTERS), "hour_rows"),
        _to_count_indicator(tables.read(ZONE_COUNTERS), "zone_rows"),
        _to_count_indicator(weekday_stats, "weekday_rows"),
        city_stats.selectExpr("city", "trip_count AS published_trips"),
    )
    return sum_by(metrics.fillna(0), ["city"])


def _get_row_locations(tables: TableSet) -> DataFrame:
    return union_all(
        _to_count_indicator(tables.read(REMOVED_DUPLICATES), "removed_copies"),
        _to_count_indicator(tables.read(ARCHIVE), "archived_trips"),
        _to_count_indicator(stored_trips(tables), "kept_trips"),
    )


def _to_count_indicator(df: DataFrame, metric_name: str) -> DataFrame:
    return df.select("city", lit(1).alias(metric_name))
