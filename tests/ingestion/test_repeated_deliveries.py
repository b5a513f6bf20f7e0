"""Tests that repeated deliveries of one reading do not skew data onto a single task."""

from unittest.mock import patch

import pytest

from obsflow import catalog
from obsflow.ingestion import loader
from obsflow.ingestion.intake import feed_to_deliveries
from tests.support.compare import assert_same_rows, values
from tests.support.rows import make_feed_record, make_df, march


@pytest.fixture
def deliveries(spark, small_tasks):
    """Build three readings (two with a null key column) in 50 versions, each delivered twice.

    The latest version sets the temperature to null. A fourth reading is delivered once.
    """
    versions = [
        make_feed_record(
            ts, n or None, city_name=city_name, latitude=n, received_at=march(25, -n)
        )
        for city_name, ts in (("Alba", march(4)), (None, march(4)), ("Alba", None))
        for n in range(50)
    ]
    unique_record = make_feed_record(march(4), 7.0, city_name="Bonn")
    return feed_to_deliveries(
        make_df(spark, "feed_records", [*versions, *versions, unique_record])
    )


def test_deliveries_are_deduplicated_before_repartitioning(warehouse, deliveries):
    with patch.object(
        loader, "spread_strands", wraps=loader.spread_strands
    ) as repartition_spy:
        load_counts = loader.load_deliveries(warehouse, deliveries)

    assert repartition_spy.call_args.args[0].count() == 4
    assert load_counts == {"feed": 301}


def test_deduplication_does_not_change_loaded_rows_or_ids(warehouse, deliveries):
    loader.load_deliveries(warehouse, deliveries, ["delivery_order"])
    raw_df = warehouse.read(catalog.RAW)

    assert_same_rows(
        raw_df, loader.upsert_readings(raw_df.limit(0), deliveries, last_id=0, size=301)
    )
    redelivered_df = raw_df.filter("city_name IS DISTINCT FROM 'Bonn'")
    assert values(redelivered_df, "latitude", "temperature_celsius") == [(49, None)] * 3
