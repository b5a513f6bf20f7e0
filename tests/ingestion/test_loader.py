from datetime import datetime

import pytest

from obsflow import catalog
from obsflow.ingestion.intake import feed_intake, response_intake
from obsflow.ingestion.loader import ingest, ingest_sources, ensure_raw_table
from obsflow.ingestion.metrics import load_totals
from obsflow.plans.transform import update_staging
from obsflow.sandbox import create_sandbox
from tests.support.compare import assert_same_rows, records, values
from tests.support.rows import (
    make_response_body,
    city,
    make_feed_record,
    make_df,
    march,
    make_reading,
    make_response,
)


@pytest.fixture
def load_feed(spark, warehouse):
    return lambda *rows: ingest(
        warehouse, [feed_intake(make_df(spark, "feed_records", rows))]
    )


def test_upsert_updates_measures_and_preserves_id_and_coordinates(
    spark, warehouse, load_feed
):
    existing_row = make_reading(march(12), 20.0)
    warehouse.store(catalog.RAW, make_df(spark, "raw_observations", [existing_row]))

    load_feed(
        make_feed_record(
            march(12), None, latitude=1.0, wind_speed_kmh=3.0, received_at=march(13)
        )
    )

    changes = {
        "temperature_celsius": None,
        "wind_speed_kmh": 3.0,
        "ingested_at": march(13),
    }
    assert records(warehouse.read(catalog.RAW)) == [existing_row | changes]


def test_insert_uses_earliest_coordinates_and_latest_measures(warehouse, load_feed):
    latest = make_feed_record(march(12), 3.0, latitude=3.0, received_at=march(22))
    earliest = make_feed_record(march(12), 1.0, latitude=1.0, received_at=march(21))

    assert load_feed(latest, earliest, earliest) == {"feed": 2}
    assert values(warehouse.read(catalog.RAW), "latitude", "temperature_celsius") == [
        (1.0, 3.0)
    ]


def test_invalid_record_rejects_only_its_own_batch(warehouse, load_feed):
    load_counts = load_feed(
        make_feed_record(march(12, 1), 1.0, batch_id=1),
        make_feed_record(march(12, 2), 2.0, batch_id=1, city_name="x" * 101),
        make_feed_record(march(12, 3), 3.0, batch_id=2, city_name="é" * 100),
    )

    assert load_counts == {"feed": 1}
    assert values(warehouse.read(catalog.RAW), "temperature_celsius") == [3.0]
    assert values(warehouse.read(catalog.REJECTED_RECORDS), "temperature_celsius") == [
        1.0,
        2.0,
    ]


def test_empty_load_writes_nothing(warehouse, load_feed):
    version = ensure_raw_table(warehouse).version

    assert load_feed() == {"feed": 0}
    assert warehouse.open(catalog.RAW).version == version


def test_load_preserves_other_week_partitions_and_assigns_higher_ids(
    spark, warehouse, load_feed
):
    existing_row = make_reading(march(1))
    files_before = warehouse.store(
        catalog.RAW, make_df(spark, "raw_observations", [existing_row])
    ).inputFiles()

    load_feed(make_feed_record(march(20)))

    raw_df = warehouse.read(catalog.RAW)
    assert set(files_before) < set(raw_df.inputFiles())
    assert values(raw_df, "id", "observed_at")[0] == (existing_row["id"], march(1))


def test_late_correction_writes_one_row_without_rewriting_partitions(
    spark, warehouse, load_feed
):
    existing_rows = [make_reading(march(4, hour), 1.0) for hour in range(100)]
    warehouse.store(catalog.RAW, make_df(spark, "raw_observations", existing_rows))
    update_staging(warehouse)
    files_by_table = {
        spec: warehouse.read(spec).inputFiles()
        for spec in (catalog.RAW, catalog.STAGING)
    }

    load_feed(make_feed_record(march(4, 7), 2.0))
    update_staging(warehouse)
    warehouse.compact(*catalog.UPSERT_TABLES)

    for spec, files_before in files_by_table.items():
        files_after = set(warehouse.read(spec).inputFiles())
        assert files_after > set(files_before)
        assert spark.read.parquet(*files_after.difference(files_before)).count() == 1
        assert values(warehouse.read(spec), "temperature_celsius") == [1.0] * 99 + [2.0]


def test_upsert_handles_min_and_max_timestamps(warehouse, load_feed):
    for celsius in (1.0, 2.0):
        load_feed(
            make_feed_record(datetime.min, celsius),
            make_feed_record(datetime.max, celsius),
        )

    actual = values(warehouse.read(catalog.RAW), "observed_at", "temperature_celsius")
    assert actual == [(datetime.min, 2.0), (datetime.max, 2.0)]


def test_response_load_uses_city_coordinates_and_records_failures(spark, warehouse):
    # The second response body is intentionally truncated.
    responses = [
        make_response(make_response_body(march(20), [1.0, 2.0])),
        make_response('{"hourly"'),
        make_response(None),
    ]
    responses[2]["http_status"] = 429
    cities_df = make_df(spark, "cities", [city("Alba", 7.0, 8.0)])

    load_counts = ingest(
        warehouse,
        [response_intake(make_df(spark, "api_responses", responses), cities_df)],
    )

    assert load_counts == {"api": 2}
    assert (
        values(warehouse.read(catalog.RAW), "latitude", "ingested_at")
        == [(7.0, march(21))] * 2
    )
    assert values(warehouse.read(catalog.FAILED_RESPONSES), "reason", "body") == [
        ("malformed_json", '{"hourly"'),
        ("rate_limited", None),
    ]
    metric_cols = ("deliveries", "rate_limited", "failed_deliveries", "rows_loaded")
    assert values(load_totals(warehouse.read(catalog.RECEIPTS)), *metric_cols) == [
        (3, 1, 2, 2)
    ]


def test_reload_is_idempotent_regardless_of_source_order(odd):
    output_tables = (catalog.RAW, catalog.FAILED_RESPONSES, catalog.REJECTED_RECORDS)
    warehouse = create_sandbox(odd.inputs, catalog.RAW)
    load_counts = ingest_sources(warehouse, odd.inputs, ["api", "feed"])
    snapshots = {
        spec: warehouse.read(spec) for spec in (*output_tables, catalog.RECEIPTS)
    }

    assert ingest_sources(warehouse, odd.inputs, ["feed", "api"]) == load_counts
    for spec, expected_df in snapshots.items():
        assert_same_rows(warehouse.read(spec), expected_df)
