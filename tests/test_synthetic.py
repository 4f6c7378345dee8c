"""Tests for the synthetic feed generator."""

import uuid

import pytest

from tests.compare import assert_rows_equal, rows_of
from tests.samples import to_datetime, create_df
from tripmill.operators.quality import validate_messages
from tripmill.schemas import FEED, SERVICE_ZONES, require_columns
from tripmill.sources.synthetic import CITIES, ZONES, synthesize_feed

UNTIL = "2024-07-01 12:00:00"


def test_messages_are_valid_and_uniformly_distributed(spark):
    feed = synthesize_feed(spark, UNTIL, 20_000)
    zones = create_df(
        spark,
        [{"city": city, "zone": zone} for city in CITIES for zone in ZONES],
        SERVICE_ZONES,
    )
    require_columns(feed.schema, FEED)
    assert validate_messages(feed, zones).where("accepted").count() == 20_000

    pdf = feed.toPandas()
    assert len({*pdf.trip_id, *pdf.user_id}) == 40_000
    assert {uuid.UUID(trip_id).version for trip_id in pdf.trip_id} == {4}
    assert (
        to_datetime("2023-07-02 12:00")
        < pdf.timestamp.min()
        < to_datetime("2023-07-04")
        < pdf.timestamp.max()
        <= to_datetime(UNTIL)
    )
    assert list(
        pdf.groupby(["city", "zone_start", "zone_end"]).size()
    ) == pytest.approx([160] * 125, abs=60)
    assert (pdf.distance_km.mean(), pdf.price_eur.mean()) == pytest.approx(
        (25.25, 13), rel=0.02
    )


def test_rows_depend_on_seed_but_not_partition_count(spark):
    feed = synthesize_feed(spark, UNTIL, 100, seed=1, partitions=1)
    assert_rows_equal(feed, synthesize_feed(spark, UNTIL, 100, seed=1, partitions=7))
    assert not set(rows_of(feed)) & set(
        rows_of(synthesize_feed(spark, UNTIL, 100, seed=2))
    )
