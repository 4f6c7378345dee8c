"""Publish, incrementally refresh and serve the standard results."""

import json
import logging
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from tripmill.functions.amounts import EXACT_SUM_SCHEMA
from tripmill.functions.picks import total
from tripmill.operators.aggregates import (
    RESULT_KEYS,
    RESULT_SPECS,
    get_distinct_cities,
    compute_live_result,
    compute_result_from_totals,
    result_totals,
)
from tripmill.operators.dashboard import build_overview
from tripmill.operators.grouping import merge_counts, union_all
from tripmill.operators.ordering import with_position
from tripmill.operators.trips import filter_trips, with_calendar
from tripmill.plans.backlog import get_increments_after
from tripmill.plans.loading import full_reload
from tripmill.schemas import LONG, TEXT, build_schema
from tripmill.sources.files import Folder
from tripmill.sources.results import read_result, read_result_array, write_result
from tripmill.sources.store import stored_trips
from tripmill.sources.tableset import Table, TableSet
from tripmill.workspace import pin, run_concurrently

log = logging.getLogger(__name__)

RESULT_TOTALS = Table(
    "result_totals",
    build_schema(RESULT_KEYS, EXACT_SUM_SCHEMA, grouping=TEXT, trip_count=LONG),
    keys=("grouping", *RESULT_KEYS.names),
)
HEADLINE_FILE = "headline.json"
# Parameterless endpoints: those that serve a standard result, and the city list.
OVERVIEW_ENDPOINTS = {
    "/stats/cities": "avg_distance",
    "/stats/weekday": "by_day_of_week",
}
CITIES_ENDPOINT = "/cities"


@dataclass(frozen=True)
class Question:
    """A request for a standard result, with an optional city filter and row limit."""

    result: str
    city: str | None = None
    limit: int | None = None

    def __post_init__(self) -> None:
        if self.result not in RESULT_SPECS:
            raise ValueError(
                f"there is no result '{self.result}'; choose from {', '.join(RESULT_SPECS)}"
            )
        if self.limit is not None and self.limit < 0:
            raise ValueError(f"the limit must not be negative, not {self.limit}")


def publish_results(
    trips: DataFrame,
    results_dir: str,
    result_names: Collection[str] = tuple(RESULT_SPECS),
) -> dict[str, int]:
    """Publish standard results from a single scan. Return the `trips` count and each result's row count."""
    totals = pin(result_totals(trips, result_names))
    grouping = col("grouping")
    counts = totals.agg(
        total(when(grouping == "avg_distance", col("trip_count"))).alias("trips"),
        *(count_if(grouping == name).alias(name) for name in result_names),
    )
    metrics, _ = run_concurrently(
        trips.sparkSession,
        counts.first,
        lambda: _publish(totals, results_dir, result_names),
    )
    log.info("published to %s: %s", results_dir, metrics.asDict())
    return metrics.asDict()


def refresh_results(
    new_trips: DataFrame, increment_id: str, state_dir: str, results_dir: str
) -> None:
    """Merge new trips into the totals in `state_dir` and republish all results without rescanning older trips.

    Idempotent per `increment_id`: a retry only republishes, which also recovers from a failure between
    committing the totals and publishing.
    """
    state = TableSet(new_trips.sparkSession, state_dir)
    if not state.has(f"refresh/{increment_id}"):
        with state.transaction(f"refresh/{increment_id}"):
            state.merge(RESULT_TOTALS, result_totals(new_trips), merge_counts)
    _publish(pin(state.read(RESULT_TOTALS)), results_dir, RESULT_SPECS)


def refresh_from_backlog(
    feed: DataFrame, state_dir: str, results_dir: str, increments: int = 1
) -> None:
    """Like `refresh_results`, but for the feed rows after the last committed watermark."""
    state = TableSet(feed.sparkSession, state_dir)
    pending = get_increments_after(feed, state.progress("backlog"), increments)
    for watermark, messages in pending.items():
        with state.transaction("backlog", list(watermark)):
            state.merge(
                RESULT_TOTALS, result_totals(with_calendar(messages)), merge_counts
            )
        _publish(pin(state.read(RESULT_TOTALS)), results_dir, RESULT_SPECS)
    if not pending:
        _publish(pin(state.read(RESULT_TOTALS)), results_dir, RESULT_SPECS)


def _publish(totals: DataFrame, results_dir: str, names: Collection[str]) -> None:
    writes = (
        partial(
            write_result, compute_result_from_totals(totals, name), results_dir, name
        )
        for name in names
    )
    run_concurrently(totals.sparkSession, *writes)


def read_published_results(spark: SparkSession, results_dir: str) -> DataFrame:
    """Return one row per element of the five published arrays, with its `result` and `position`."""
    arrays = (
        read_result_array(spark, results_dir, name).withColumn("result", lit(name))
        for name in RESULT_SPECS
    )
    position = col("position").cast("long")
    return union_all(*arrays).select(
        "result", position, *RESULT_KEYS.names, "avg_distance", "trip_count"
    )


def answer(request: Question, live_trips: DataFrame, results_dir: str) -> DataFrame:
    """Return the requested standard result in its sort order, with a `source` column.

    The published result is used ('stored'), even if stale, when it exists, is non-empty and the request has
    no city filter. Otherwise the result is computed from `live_trips` ('live').
    """
    result_df = (
        None
        if request.city
        else read_result(live_trips.sparkSession, results_dir, request.result)
    )
    source = "live" if result_df is None or result_df.isEmpty() else "stored"
    if source == "live":
        result_df = compute_live_result(
            filter_trips(live_trips, request.city), request.result
        )
    sorted_df = RESULT_SPECS[request.result].ordered(result_df)
    limited_df = sorted_df if request.limit is None else sorted_df.limit(request.limit)
    return limited_df.withColumn("source", lit(source))


def answer_result_requests(
    requests: Mapping[str, Question], live_trips: DataFrame, results_dir: str
) -> DataFrame:
    """Union the trip counts for several named requests. `label` holds each result's last grouping key."""

    def build_response(name: str, request: Question) -> DataFrame:
        *leading_keys, last_key = RESULT_SPECS[request.result].keys
        return answer(request, live_trips, results_dir).select(
            lit(name).alias("request"),
            (col("city") if leading_keys else lit(None)).cast("string").alias("city"),
            col(last_key).cast("string").alias("label"),
            "source",
            "trip_count",
        )

    tasks = (
        partial(build_response, name, request) for name, request in requests.items()
    )
    return union_all(*run_concurrently(live_trips.sparkSession, *tasks))


def answer_overview_requests(
    requests: DataFrame, live_trips: DataFrame, results_dir: str
) -> DataFrame:
    """Return the rows for each requested parameterless endpoint, with `position` and `request_count`.

    The two statistics endpoints are served by `answer`. The city list is always computed live and is unordered.
    """

    def build_response(endpoint: str, name: str) -> DataFrame:
        df = with_position(
            answer(Question(name), live_trips, results_dir),
            RESULT_SPECS[name].sort_columns(),
        )
        return df.withColumn("endpoint", lit(endpoint))

    stats = run_concurrently(
        requests.sparkSession,
        *(partial(build_response, *item) for item in OVERVIEW_ENDPOINTS.items()),
    )
    responses = union_all(
        *stats,
        get_distinct_cities(live_trips).withColumn("endpoint", lit(CITIES_ENDPOINT)),
    )
    request_counts = (
        requests.filter(col("endpoint").isin(*OVERVIEW_ENDPOINTS, CITIES_ENDPOINT))
        .groupBy("endpoint")
        .agg(count_distinct("request_id").alias("request_count"))
    )
    return responses.join(broadcast(request_counts), "endpoint").selectExpr(
        "endpoint",
        "city",
        "day_of_week",
        "bigint(position)",
        "avg_distance",
        "trip_count",
        "request_count",
    )


def audit_results(live_trips: DataFrame, results_dir: str) -> DataFrame:
    """Return the daily counts and city statistics that differ between the published files and the live trips.

    `state` is 'missing' for a group that was not published, and 'changed' otherwise. A published group
    that no longer has trips has a `live_count` of 0.
    """
    result_names = ("daily", "avg_distance")
    totals = pin(result_totals(live_trips, result_names))
    comparison_dfs = []
    for name in result_names:
        live = compute_result_from_totals(totals, name)
        stored = read_result(live_trips.sparkSession, results_dir, name)
        for source, df in (
            ("stored", live.limit(0) if stored is None else stored),
            ("live", live),
        ):
            mean_expr = (
                "avg_distance" if "avg_distance" in df.columns else "double(NULL)"
            )
            comparison_dfs.append(
                df.selectExpr(
                    f"'{name}' AS result",
                    f"{RESULT_SPECS[name].keys[0]} AS label",
                    f"trip_count AS {source}_count",
                    f"{mean_expr} AS {source}_mean",
                )
            )
    comparison = (
        union_all(*comparison_dfs)
        .groupBy("result", "label")
        .agg(
            when(count("stored_count") == 0, "missing")
            .otherwise("changed")
            .alias("state"),
            F.sum("stored_count").alias("stored_count"),
            total("live_count").alias("live_count"),
            F.max("stored_mean").alias("stored_mean"),
            F.max("live_mean").alias("live_mean"),
        )
    )
    return comparison.filter(
        "NOT (stored_count <=> live_count AND stored_mean <=> live_mean)"
    )


def load_to_dashboard(feed: DataFrame, output_dir: str, run: str) -> DataFrame:
    """Reload `output_dir/store` from the feed, then write results and headline metrics to `output_dir/results`.

    Each completed stage is checkpointed under the run ID `run`. Rerunning with the same ID resumes after
    the last completed stage, and a new ID starts over. Returns the headline metrics read back from the file.
    """
    spark = feed.sparkSession
    store_dir = f"{output_dir}/store"
    results_folder = Folder(spark, f"{output_dir}/results")
    tables = TableSet(spark, store_dir)
    if not tables.has(f"{run}/loaded"):
        tables = full_reload(feed, store_dir, load=f"{run}/loaded")
    if not tables.has(f"{run}/published"):
        with tables.transaction(f"{run}/published"):
            publish_results(stored_trips(tables), results_folder.path)

    result_names = ("daily", "rush_hours", "avg_distance", "top_zones")
    headline = build_overview(
        *(read_result_array(spark, results_folder.path, name) for name in result_names)
    )
    if not tables.has(f"{run}/summarised"):
        with tables.transaction(f"{run}/summarised"):
            results_folder.write_text(
                HEADLINE_FILE, json.dumps(headline.first().asDict()) + "\n"
            )
    return spark.read.schema(headline.schema).json(
        results_folder.locate(HEADLINE_FILE), mode="FAILFAST"
    )
