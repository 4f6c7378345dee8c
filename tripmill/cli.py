"""Command-line interface: `python -m tripmill JOB ...` or `spark-submit tripmill/__main__.py JOB ...`.

Each job is a function below. Its positional parameters are the job's arguments, its keyword parameters are
the options, and its docstring is the help text.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import Literal, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from tripmill import schemas
from tripmill.operators.aggregates import RESULT_SPECS
from tripmill.operators.trips import (
    DEFAULT_LISTING_LIMIT,
    filter_trips,
    list_trips,
    with_calendar,
)
from tripmill.plans import (
    counting,
    external,
    intake,
    learning,
    loading,
    maintenance,
    publishing,
    upkeep,
)
from tripmill.queries import get_query_catalogue
from tripmill.session import build_session
from tripmill.sources import exchange, synthetic
from tripmill.sources.external import SETTING_PREFIX, ExternalTable
from tripmill.sources.revisions import read_current_rows
from tripmill.sources.store import (
    ARCHIVE,
    HOUR_COUNTERS,
    LAYOUTS,
    REJECTED_TRIPS,
    ZONE_COUNTERS,
    lookup_trips,
    open_store,
    read_store,
    write_store,
)
from tripmill.sources.tables import read_parquet, save_table
from tripmill.sources.tableset import TableSet, is_table_set
from tripmill.streaming import board, corrections, counters, ingest, sessions
from tripmill.streaming.runner import read_feed_stream

MAX_DISPLAY_ROWS = 50
# Pass one of these instead of a path to read the external trips table, with string or native departure timestamps.
EXTERNAL = "external:"
EXTERNAL_NATIVE = "external:native"
STREAMS = {
    "ingest": ingest.ingest_trips,
    "drop-redeliveries": ingest.drop_redeliveries,
    "late-split": ingest.split_late_trips,
    "hour-counters": counters.keep_hour_counters,
    "zone-counters": counters.keep_zone_counters,
    "sliding-demand": counters.keep_sliding_demand,
    "corrected-counters": corrections.keep_corrected_counters,
    "city-board": board.keep_city_board,
    "rider-sessions": sessions.keep_rider_sessions,
}
# All tables, other than trips, that a store or streaming target may contain.
TABLES = {
    table.name: table
    for table in (
        HOUR_COUNTERS,
        ZONE_COUNTERS,
        REJECTED_TRIPS,
        ARCHIVE,
        counting.ADJUSTMENTS,
        upkeep.REMOVED_DUPLICATES,
        ingest.MESSAGES,
        ingest.SEEN_MESSAGES,
        ingest.QUARANTINE,
        ingest.MAIN,
        ingest.BACKFILL,
        ingest.FEED_DELAYS,
        counters.SLIDING_DEMAND,
        corrections.CORRECTED_COUNTERS,
        board.LEADERBOARD,
        sessions.SESSIONS,
    )
}
JOBS: dict[str, Callable] = {}

FormatName = Literal[*exchange.FORMATS]
LayoutName = Literal[*LAYOUTS]
QueryName = Literal[*get_query_catalogue()]
ResultName = Literal[*RESULT_SPECS]
StreamName = Literal[*STREAMS]
TableName = Literal[*TABLES]


def job(function: Callable) -> Callable:
    """Register a function as a subcommand. Any DataFrame it returns is shown, or written to `--output`."""
    JOBS[function.__name__.replace("_", "-")] = function
    return function


def _trips(
    spark: SparkSession, source: str, city: str | None = None, date: str | None = None
) -> DataFrame:
    """Read trips from the external document database, a trip store or a plain Parquet table."""
    if source in (EXTERNAL, EXTERNAL_NATIVE):
        trips_table = _get_external_table(spark, "trips")
        return filter_trips(
            external.read_external_trips(spark, trips_table, source == EXTERNAL_NATIVE),
            city,
            date,
        )
    if is_table_set(spark, source):
        return read_store(spark, source, city, date)
    return filter_trips(
        read_parquet(spark, source, schemas.KEYED_TRIP, verify=True), city, date
    )


def _get_external_table(spark: SparkSession, name: str) -> ExternalTable:
    table = ExternalTable.from_settings(spark, name)
    if table is None:
        raise ValueError(f"{SETTING_PREFIX}.{name}.format is not set")
    return table


def _read_feed(spark: SparkSession, source: str) -> DataFrame:
    return read_parquet(spark, source, schemas.FEED, verify=True)


def _read_zones(spark: SparkSession, source: str) -> DataFrame:
    return read_parquet(spark, source, schemas.SERVICE_ZONES, verify=True)


@job
def generate(
    spark: SparkSession,
    feed: str,
    until: str,
    *,
    count: int = synthetic.DEFAULT_TRIPS,
    seed: int = 0,
):
    """Write a synthetic feed covering the year before the timestamp UNTIL to the new directory FEED."""
    synthetic.synthesize_feed(spark, until, count, seed).write.parquet(feed)


@job
def validate(spark: SparkSession, feed: str, zones: str, target: str):
    """Split a feed into accepted and quarantined messages, and count the failures per rule."""
    return intake.validate_feed(
        _read_feed(spark, feed), _read_zones(spark, zones), target
    ).report


@job
def import_lines(spark: SparkSession, source: str, target: str):
    """Import JSON Lines files into TARGET/store, and count the lines per file and status."""
    return intake.import_lines(exchange.read_raw_lines(spark, source), target).report


@job
def discover_fields(spark: SparkSession, source: str, target: str):
    """Report the fields and types in JSON Lines files, and any drift from the trip schema."""
    return intake.write_field_report(exchange.read_raw_lines(spark, source), target)


@job
def export(
    spark: SparkSession,
    trips: str,
    target: str,
    *,
    city: str = "",
    date: str = "",
    file_format: FormatName = "json",
):
    """Export trips to TARGET/trips, as JSON Lines by default."""
    exchange.write_trips(_trips(spark, trips, city, date), target, file_format)


@job
def create_store(
    spark: SparkSession, trips: str, store: str, *, layout: LayoutName | None = None
):
    """Overwrite the store's trips with the given table, without transforming it."""
    write_store(_trips(spark, trips), store, LAYOUTS.get(layout))


@job
def reload(
    spark: SparkSession, feed: str, store: str, *, layout: LayoutName | None = None
):
    """Overwrite the store and both counter tables with a full load of the feed."""
    return loading.compare_totals_by_city(
        loading.full_reload(_read_feed(spark, feed), store, LAYOUTS.get(layout))
    )


@job
def append(spark: SparkSession, feed: str, store: str, increment: str):
    """Append the feed's new trips to the store as a named increment."""
    loading.append_increments(
        TableSet(spark, store), {increment: _read_feed(spark, feed)}
    )


@job
def append_all(spark: SparkSession, feed: str, store: str, load: str):
    """Append all feed rows, including duplicates, to the store as a named load."""
    loading.append_all(TableSet(spark, store), _read_feed(spark, feed), load)


@job
def upsert(spark: SparkSession, feed: str, store: str):
    """Upsert the feed's latest message for each trip into the store."""
    loading.upsert_messages(TableSet(spark, store), _read_feed(spark, feed))


@job
def load_external(spark: SparkSession, feed: str):
    """Overwrite the trips and counters in the databases configured under spark.tripmill.external."""
    table_names = ("trips", HOUR_COUNTERS.name, ZONE_COUNTERS.name)
    targets = [_get_external_table(spark, name) for name in table_names]
    external.load_external(_read_feed(spark, feed), *targets)


@job
def stream(
    spark: SparkSession,
    name: StreamName,
    feed: str,
    target: str,
    *,
    every: str | None = None,
):
    """Run a streaming job on the directory FEED until it catches up, or at a trigger interval like '1 minute'."""
    STREAMS[name](read_feed_stream(spark, feed), target, every).awaitTermination()


@job
def stream_validated(
    spark: SparkSession, feed: str, zones: str, store: str, *, every: str | None = None
):
    """Stream valid, deduplicated messages from the directory FEED into the store, and quarantine invalid ones."""
    messages = read_feed_stream(spark, feed)
    ingest.ingest_valid_trips(
        messages, store, every, service_zones=_read_zones(spark, zones)
    ).awaitTermination()


@job
def publish(spark: SparkSession, trips: str, results: str):
    """Publish the five standard results as JSON arrays."""
    publishing.publish_results(_trips(spark, trips), results)


@job
def start_refresh(spark: SparkSession, trips: str, state: str, results: str):
    """Publish the five results from historical trips, and initialise the aggregate state for `refresh`."""
    publishing.refresh_results(_trips(spark, trips), "history", state, results)


@job
def refresh(spark: SparkSession, feed: str, state: str, results: str, increment: str):
    """Merge a named feed increment into the aggregate state, and republish the five results."""
    publishing.refresh_results(
        with_calendar(_read_feed(spark, feed)), increment, state, results
    )


@job
def refresh_backlog(
    spark: SparkSession, feed: str, state: str, results: str, *, increments: int = 1
):
    """Merge feed rows added since the last run into the aggregate state, and republish the results."""
    publishing.refresh_from_backlog(_read_feed(spark, feed), state, results, increments)


@job
def dashboard(spark: SparkSession, feed: str, target: str, run: str):
    """Load, publish and summarise in a single run. Reuse a RUN name to resume that run."""
    return publishing.load_to_dashboard(_read_feed(spark, feed), target, run)


@job
def answer(
    spark: SparkSession,
    result: ResultName,
    trips: str,
    results: str,
    *,
    city: str = "",
    limit: int | None = None,
):
    """Show a standard result from its published file, or compute it from the trips if the file is unusable."""
    return publishing.answer(
        publishing.Question(result, city, limit), _trips(spark, trips, city), results
    )


@job
def audit(spark: SparkSession, trips: str, results: str):
    """Show where the published daily counts and city statistics no longer match the trips."""
    return publishing.audit_results(_trips(spark, trips), results)


@job
def listing(
    spark: SparkSession,
    trips: str,
    *,
    city: str = "",
    date: str = "",
    limit: int = DEFAULT_LISTING_LIMIT,
):
    """Show the earliest trips, optionally filtered by city and date."""
    return list_trips(_trips(spark, trips, city, date), limit=limit)


@job
def show(spark: SparkSession, table: TableName, store: str):
    """Show a table from a store or streaming target."""
    return read_current_rows(open_store(spark, store), TABLES[table])


@job
def add_counts(spark: SparkSession, feed: str, store: str, load: str):
    """Apply a named feed load to both counter tables, skipping any table it was already applied to."""
    for counter in counting.COUNTER_TABLES:
        counting.apply_loads(
            TableSet(spark, store),
            counter,
            {load: with_calendar(_read_feed(spark, feed))},
        )


@job
def count_backlog(spark: SparkSession, feed: str, store: str, *, loads: int = 1):
    """Update both counter tables with feed rows added since the last run."""
    for counter in counting.COUNTER_TABLES:
        counting.apply_backlog(
            TableSet(spark, store), counter, _read_feed(spark, feed), loads
        )


@job
def restore_counters(spark: SparkSession, log: str, store: str):
    """Overwrite both counter tables by replaying a log of increments and truncations."""
    counting.restore_from_log(
        TableSet(spark, store),
        read_parquet(spark, log, schemas.COUNTER_LOG, verify=True),
    )


@job
def reconcile_counters(spark: SparkSession, trips: str, store: str):
    """Repair the store's counters where they differ from the trips, and show the adjustments."""
    tables = TableSet(spark, store)
    return counting.reconcile_counter_tables(
        tables, counting.read_counters(tables), _trips(spark, trips)
    )


@job
def rebuild_counters(
    spark: SparkSession,
    store: str,
    *,
    opening_hours: str | None = None,
    opening_zones: str | None = None,
):
    """Rebuild the counter tables from the store's trips, adding opening counts if provided."""
    paths = {HOUR_COUNTERS: opening_hours, ZONE_COUNTERS: opening_zones}
    baselines = {
        table: read_parquet(spark, path, table.schema, verify=True)
        for table, path in paths.items()
        if path
    }
    tables = open_store(spark, store)
    counting.rebuild(tables, lookup_trips(tables), baselines)


@job
def compact(spark: SparkSession, store: str):
    """Deduplicate the store, keeping the last inserted row for each trip."""
    tables = open_store(spark, store)
    upkeep.compact_duplicates(tables, lookup_trips(tables))


@job
def repair_calendar(spark: SparkSession, store: str):
    """Correct the stored hour, weekday and date columns, and show the affected trips."""
    tables = open_store(spark, store)
    return upkeep.repair_calendar(tables, lookup_trips(tables))


@job
def standardize(spark: SparkSession, store: str, zones: str):
    """Replace spelling variants of served cities in the store with canonical names, and show all spellings."""
    tables = open_store(spark, store)
    return upkeep.standardize_cities(
        tables, lookup_trips(tables), _read_zones(spark, zones)
    )


@job
def expire(
    spark: SparkSession, store: str, as_of: str, *, keep_days: int = upkeep.KEEP_DAYS
):
    """Archive trips that are past the retention period on the date AS_OF."""
    tables = open_store(spark, store)
    upkeep.expire_trips(tables, as_of, keep_days)
    return upkeep.summarize_retention_by_city(tables)


@job
def maintain(
    spark: SparkSession,
    store: str,
    zones: str,
    as_of: str,
    results: str,
    *,
    keep_days: int = upkeep.KEEP_DAYS,
):
    """Standardise, repair, deduplicate and expire trips in one rewrite, then rebuild counters and republish."""
    tables = open_store(spark, store)
    maintenance.run_maintenance(
        tables, _read_zones(spark, zones), as_of, results, keep_days
    )
    return maintenance.build_maintenance_report(tables, results)


@job
def consolidate(spark: SparkSession, store: str, *, layout: LayoutName | None = None):
    """Drop the store's superseded rows and compact its small files, or rewrite it into another layout."""
    upkeep.consolidate(open_store(spark, store), LAYOUTS.get(layout), TABLES.values())


@job
def unused_folders(spark: SparkSession, store: str, *, hours: float = 24.0):
    """List store directories that have been unused for the given number of hours. Nothing is deleted."""
    for folder in open_store(spark, store).unused_folders(for_seconds=hours * 3600):
        print(folder)


@job
def forecast(spark: SparkSession, trips: str, zones: str, start: str, target: str):
    """Forecast four weeks of hourly demand from the date START for every served city."""
    return learning.forecast_demand(
        _trips(spark, trips), _read_zones(spark, zones), start, target
    )


@job
def learn_fares(spark: SparkSession, trips: str, target: str):
    """Fit each city's base fare and price per kilometre."""
    return learning.learn_fares(_trips(spark, trips), target)


@job
def fill_distances(spark: SparkSession, trips: str, feed: str, target: str):
    """Fit a trip distance model, and estimate the distance for every feed message."""
    return learning.fill_distances(
        _trips(spark, trips), _read_feed(spark, feed), target
    )


@job
def predict_destinations(spark: SparkSession, trips: str, start: str, target: str):
    """Train on trips before the timestamp START, and predict destinations for trips from START onwards."""
    return learning.predict_destinations(_trips(spark, trips), start, target)


@job
def cluster_zones(spark: SparkSession, trips: str, target: str):
    """Group zones into four clusters by daily demand profile."""
    return save_table(
        learning.cluster_zones(_trips(spark, trips), target), target, "zones"
    )


@job
def segment_riders(spark: SparkSession, trips: str, target: str):
    """Group regular riders into three segments by when they travel."""
    return save_table(
        learning.segment_riders(_trips(spark, trips), target), target, "riders"
    )


@job
def count_riders(spark: SparkSession, trips: str, target: str):
    """Save rider sketches per city and month, and estimate distinct riders from them."""
    return learning.count_riders(_trips(spark, trips), target)


@job
def sample(spark: SparkSession, trips: str, target: str):
    """Save a deterministic 10 percent sample of the trips."""
    return learning.sample_trips(_trips(spark, trips), target)


@job
def query(
    spark: SparkSession,
    name: QueryName,
    data_dir: str,
    *,
    city: str | None = None,
    date: str | None = None,
    limit: int | None = None,
):
    """Run a predefined query on a directory of input tables. Options it does not support are rejected."""
    run_query = get_query_catalogue()[name].run
    all_options = {"city": city, "date": date, "limit": limit}
    options = {
        option: value for option, value in all_options.items() if value is not None
    }
    if unsupported := options.keys() - inspect.signature(run_query).parameters.keys():
        raise ValueError(f"{name} takes no {' or '.join(sorted(unsupported))}")
    return run_query(spark, data_dir, **options)


@job
def list_queries():
    """List the predefined queries and what each returns."""
    for name, query_spec in get_query_catalogue().items():
        print(f"{query_spec.topic:<12}{name:<31}{query_spec.purpose}")


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per entry in `JOBS`."""
    parser = argparse.ArgumentParser(
        prog="tripmill", description="Load, maintain and analyse city trips."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, function in JOBS.items():
        job_parser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        for parameter in inspect.signature(function).parameters.values():
            if parameter.name != "spark":
                _add_argument(job_parser, parameter)
        job_parser.add_argument(
            "--output", help="write all rows that the job would show to this new folder"
        )
    return parser


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    arg_type = (
        get_args(parameter.annotation)[0]
        if parameter.default is None
        else parameter.annotation
    )
    kwargs = {"type": arg_type}
    if get_origin(arg_type) is Literal:
        kwargs = {
            "choices": get_args(arg_type),
            "help": f"one of {', '.join(get_args(arg_type))}",
        }
    if parameter.kind is parameter.KEYWORD_ONLY:
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}", default=parameter.default, **kwargs
        )
    else:
        parser.add_argument(parameter.name, metavar=parameter.name.upper(), **kwargs)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = vars(build_parser().parse_args(argv))
    function = JOBS[args.pop("job")]
    output_path = args.pop("output")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tripmill").setLevel(logging.INFO)
    if "spark" in inspect.signature(function).parameters:
        args["spark"] = SparkSession.getActiveSession() or build_session()
    result_df = function(**args)
    if result_df is not None and output_path:
        result_df.write.parquet(output_path)
    elif result_df is not None:
        result_df.show(MAX_DISPLAY_ROWS, truncate=40)
