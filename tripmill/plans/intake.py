"""Ingestion validation: accept valid records and quarantine invalid ones with a rejection reason."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, length, when

from tripmill.operators.documents import discover_fields, without_unknown_members
from tripmill.operators.grouping import union_all
from tripmill.operators.quality import (
    validate_messages,
    feed_validation_rules,
    parse_trip_lines,
)
from tripmill.operators.trips import with_calendar
from tripmill.operators.versions import distinct_messages
from tripmill.schemas import EXPORT_LINES, FEED, require_columns
from tripmill.sources.store import hex_key, write_store
from tripmill.sources.tables import save_table, save_tables
from tripmill.workspace import run_concurrently, repartition_for_parallelism, stage

# Lines up to this length cannot exceed Spark's JSON parser limits on number length, name length or nesting depth.
_PARSER_SAFE_LENGTH = 1000


@dataclass(frozen=True)
class IngestResult:
    """Per-row validation results and the summary written to the `report` table."""

    verdicts: DataFrame
    report: DataFrame


def import_lines(lines: DataFrame, target: str) -> IngestResult:
    """Load JSON lines into the trip store at `target/store`. Invalid lines never fail the job.

    Unparseable lines go to `target/quarantine`, and the report counts lines per file and status.
    Long lines that Spark marks as malformed are reparsed, since they may only have exceeded its parser limits.
    """
    is_ok = col("status") == "ok"
    parsed = _parse_and_stage(repartition_for_parallelism(lines, "line_id"))
    may_be_oversized = (col("status") == "malformed") & (
        length("line_text") > _PARSER_SAFE_LENGTH
    )
    retry_lines = parsed.filter(may_be_oversized).select(EXPORT_LINES.names)
    if not retry_lines.isEmpty():
        parsed = parsed.filter(~may_be_oversized).unionByName(
            _parse_and_stage(retry_lines, without_unknown_members)
        )
    trips = with_calendar(parsed.filter(is_ok)).withColumn(
        "_id", hex_key(col("line_id"))
    )
    outputs = {
        "quarantine": parsed.filter(~is_ok).select(*EXPORT_LINES.names, "status"),
        "report": parsed.groupBy("file_name", "status").agg(
            count("*").alias("line_count")
        ),
    }
    _, saved = run_concurrently(
        lines.sparkSession,
        lambda: write_store(trips, f"{target}/store"),
        lambda: save_tables(outputs, target),
    )
    return IngestResult(parsed.drop("file_name", "line_text"), saved["report"])


def _parse_and_stage(
    lines: DataFrame, preprocess: Callable[[DataFrame], DataFrame] = lambda df: df
) -> DataFrame:
    """Parse and stage lines. Only non-'ok' rows retain their raw text, as it was before `preprocess`."""
    parsed = parse_trip_lines(
        preprocess(lines.withColumn("as_given", col("line_text")))
    )
    return stage(
        parsed.withColumn(
            "line_text", when(col("status") != "ok", col("as_given"))
        ).drop("as_given")
    )


def write_field_report(lines: DataFrame, target: str) -> DataFrame:
    """Write the JSON fields found in each file, and any drift from the trip schema, to `target/fields`."""
    return save_table(
        discover_fields(repartition_for_parallelism(lines, "line_id")), target, "fields"
    )


def validate_feed(
    feed: DataFrame, service_zones: DataFrame, target: str
) -> IngestResult:
    """Split the feed into `target/accepted` and `target/quarantine`, deduplicated but otherwise unchanged.

    Both tables include a `deliveries` count per message. The report counts the messages that failed each rule.
    """
    require_columns(feed.schema, FEED)
    # Validate before the shuffle so that each row is shuffled and written for only one of the two tables.
    validated = validate_messages(feed.select(FEED.names), service_zones)
    outputs = {
        "accepted": distinct_messages(validated.filter("accepted").select(FEED.names)),
        "quarantine": distinct_messages(
            validated.filter("NOT accepted").drop("accepted")
        ),
    }
    accepted, quarantine = save_tables(outputs, target).values()

    rules = list(feed_validation_rules())
    failures = quarantine.selectExpr(
        *(f"count_if(find_in_set('{rule}', reasons) > 0) AS {rule}" for rule in rules)
    )
    results = union_all(
        accepted.selectExpr(
            "message_id", "deliveries", "true AS accepted", "'' AS reasons"
        ),
        quarantine.selectExpr(
            "message_id", "deliveries", "false AS accepted", "reasons"
        ),
    )
    return IngestResult(
        results,
        save_table(
            failures.unpivot([], rules, "rule", "failed_messages"), target, "report"
        ),
    )
