"""Test the CLI, including the full lifecycle of a store."""

import json
import shlex
from pathlib import Path

import pytest

from tests.compare import assert_matches_sql
from tests.samples import read_rows
from tripmill import cli
from tripmill.plans.counting import validate_totals
from tripmill.queries import get_query_catalogue
from tripmill.queries.streams import STREAM_ZONE_COUNTERS_SQL
from tripmill.sources.store import ARCHIVE, read_store
from tripmill.sources.tableset import TableSet


def run(command: str) -> None:
    cli.main(shlex.split(command))


def published_trips(results_dir: str) -> int:
    return sum(
        row["trip_count"]
        for row in json.loads(Path(results_dir, "daily.json").read_text())
    )


def test_store_lifecycle_load_append_maintain_and_publish(spark, tmp_path, capsys):
    store_dir = f"{tmp_path}/store"
    results_dir = f"{tmp_path}/results"
    for seed, name in enumerate(["first", "second", "third"]):
        run(f"generate {tmp_path}/{name} 2024-07-01 --count 100 --seed {seed}")

    run(f"reload {tmp_path}/first {store_dir}")
    run(f"stream ingest {tmp_path}/first {store_dir}")
    run(f"append {tmp_path}/second {store_dir} monday")
    run(f"add-counts {tmp_path}/second {store_dir} monday")
    assert set(
        validate_totals(
            TableSet(spark, store_dir), read_store(spark, store_dir)
        ).values()
    ) == {300}

    run(f"upsert {tmp_path}/third {store_dir}")
    run(f"compact {store_dir}")
    run(f"expire {store_dir} 2024-07-01 --keep-days 180")
    run(f"consolidate {store_dir} --layout city_bucket")
    run(f"reconcile-counters {store_dir} {store_dir}")
    tables = TableSet(spark, store_dir)
    [retained_count] = set(
        validate_totals(tables, read_store(spark, store_dir)).values()
    )
    assert 0 < retained_count == 300 - tables.read(ARCHIVE).count() < 300

    run(f"publish {store_dir} {results_dir}")
    assert published_trips(results_dir) == retained_count
    run(f"start-refresh {store_dir} {tmp_path}/totals {results_dir}")
    run(f"refresh {tmp_path}/second {tmp_path}/totals {results_dir} tuesday")
    assert published_trips(results_dir) == retained_count + 100

    capsys.readouterr()
    run(f"answer top_zones {store_dir} {results_dir} --limit 2")
    assert capsys.readouterr().out.count("stored") == 2
    run(f"listing {store_dir} --city Lyon --limit 3")
    assert capsys.readouterr().out.count("Lyon") == 3
    run(f"query count_trips {store_dir}")
    assert f" {retained_count}|" in capsys.readouterr().out
    run(f"audit {store_dir} {results_dir}")
    assert "changed" in capsys.readouterr().out
    run(f"unused-folders {store_dir}")
    assert capsys.readouterr().out == ""
    run(f"unused-folders {store_dir} --hours 0")
    assert capsys.readouterr().out.split() == tables.unused_folders()


def test_show_exports_streaming_output_table(spark, awkward_dir, target, tmp_path):
    run(f"stream zone-counters {awkward_dir}/trip_feed.parquet {target}")
    run(f"consolidate {target}")
    run(f"show trips_by_zone {target} --output {tmp_path}/copy")
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/copy"), STREAM_ZONE_COUNTERS_SQL, awkward_dir
    )


def test_export_import_round_trip(spark, data_dir, tmp_path):
    run(f"export {data_dir}/trips.parquet {tmp_path}/export --city Orvelune")
    run(
        f"import-lines {tmp_path}/export/trips {tmp_path}/import --output {tmp_path}/report"
    )
    assert {
        row.status for row in spark.read.parquet(f"{tmp_path}/report").collect()
    } == {"ok"}
    exported_count = (
        spark.read.parquet(f"{data_dir}/trips.parquet")
        .filter("city = 'Orvelune'")
        .count()
    )
    assert read_store(spark, f"{tmp_path}/import/store").count() == exported_count


@pytest.mark.parametrize(
    "command",
    [
        "validate {feed} {zones} {target}",
        "stream-validated {feed} {zones} {target}",
        "export {trips} {target} --file-format parquet",
        "dashboard {feed} {target} monday",
        "restore-counters {data}/counter_log.parquet {target}",
        "create-store {trips} {target}; repair-calendar {target}; standardize {target} {zones}",
        "create-store {trips} {target}; rebuild-counters {target} --opening-zones {data}/prior_zone_counts.parquet",
        "append-all {feed} {target}/store all; maintain {target}/store {zones} 2024-07-29 {target}/results",
        "count-backlog {feed} {target}/store; refresh-backlog {feed} {target}/totals {target}/results",
        "export {trips} {target}/lines; discover-fields {target}/lines/trips {target}",
        "forecast {trips} {zones} 2024-06-03 {target}",
        "learn-fares {trips} {target}",
        "fill-distances {trips} {feed} {target}",
        "predict-destinations {trips} 2024-06-03 {target}",
        "cluster-zones {trips} {target}",
        "segment-riders {trips} {target}",
        "count-riders {trips} {target}",
        "sample {trips} {target}",
        "query top_zones {data} --output {target}",
    ],
)
def test_other_jobs_write_parquet_to_target(spark, awkward_dir, target, command):
    tables = {"trips": "trips", "feed": "trip_feed", "zones": "service_zones"}
    paths = {key: f"{awkward_dir}/{name}.parquet" for key, name in tables.items()}
    for step in command.format(data=awkward_dir, target=target, **paths).split("; "):
        run(step)
    assert any(Path(target).rglob("*.parquet"))


def test_publishes_results_from_external_trips(spark, configure, awkward_dir, tmp_path):
    for name in ("trips", "trips_by_hour", "trips_by_zone"):
        configure(f"spark.tripmill.external.{name}.format", "json")
        configure(f"spark.tripmill.external.{name}.path", f"{tmp_path}/{name}")
    run(f"load-external {awkward_dir}/trip_feed.parquet")
    run(f"publish external: {tmp_path}/results")
    assert published_trips(f"{tmp_path}/results") == len(
        read_rows(awkward_dir, "trip_feed")
    )


def test_query_accepts_only_supported_options(spark, awkward_dir, capsys):
    run(f"query list_trips {awkward_dir} --city a/b=c --limit 2")
    assert capsys.readouterr().out.count("a/b=c") == 2
    with pytest.raises(ValueError, match="takes no date"):
        run(f"query peak_hour {awkward_dir} --city Paris --date 2024-05-18")


def test_load_external_requires_store_config(spark, awkward_dir):
    with pytest.raises(ValueError, match="external.trips.format is not set"):
        run(f"load-external {awkward_dir}/trip_feed.parquet")


def test_list_queries_prints_full_catalogue(spark, capsys):
    run("list-queries")
    assert [line.split()[1] for line in capsys.readouterr().out.splitlines()] == list(
        get_query_catalogue()
    )
