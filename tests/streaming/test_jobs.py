"""Tests for streaming jobs. Each micro-batch is applied, fails before commit, and is replayed."""

from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from obsflow import catalog
from obsflow.sources.inputs import Inputs
from obsflow.sources.landing import land_responses
from obsflow.streaming.live import LIVE_JOBS
from tests.support.compare import values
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
def deliver(spark, warehouse, tmp_path):
    """Return a function that appends rows to input tables and runs a job on them as one batch."""
    inputs = Inputs(spark, str(tmp_path))

    def run_job(job_name, **rows_by_table):
        for table, rows in rows_by_table.items():
            make_df(spark, table, rows).write.mode("append").parquet(inputs.path(table))
        job = LIVE_JOBS[job_name](warehouse, inputs)

        def apply_and_fail(batch_df, batch_id):
            job.apply_batch(batch_df, batch_id)
            raise InterruptedError("stopped after the batch")

        with pytest.raises(StreamingQueryException, match="stopped after the batch"):
            replace(job, apply_batch=apply_and_fail).catch_up()
        job.catch_up()

    return run_job


def test_older_response_does_not_overwrite_newer(warehouse, deliver):
    failed = make_response(None, http_status=503)
    newer = make_response(make_response_body(march(20), [2.0]), run_at=march(22))
    older = make_response(make_response_body(march(20), [1.0, 1.0]), run_at=march(21))

    deliver("response_ingest", cities=[city()], api_responses=[newer, failed])
    (first_id,) = values(warehouse.read(catalog.RAW), "id")
    deliver("response_ingest", api_responses=[older, failed])

    raw_df = warehouse.read(catalog.RAW)
    assert values(raw_df, "temperature_celsius") == [1.0, 2.0]
    assert values(raw_df, "id", "temperature_celsius", "ingested_at")[0] == (
        first_id,
        2.0,
        march(22),
    )
    assert warehouse.read(catalog.FAILED_RESPONSES).count() == 1


def test_redelivered_response_does_not_duplicate_readings(
    spark, warehouse, deliver, tmp_path
):
    responses_df = make_df(
        spark,
        "api_responses",
        [make_response(make_response_body(march(20), [1.0, 2.0]))],
    )
    for _ in range(2):
        land_responses(responses_df, str(tmp_path / "landing"))
        deliver("landed_readings")

    assert values(warehouse.read(catalog.LANDED_READINGS), "temperature_celsius") == [
        1.0,
        2.0,
    ]


def test_staging_accepts_rows_regardless_of_ingestion_time(warehouse, deliver):
    original = make_reading(march(5), 1.0)
    deliver("staging", raw_observations=[original, make_reading(march(6), 2.0)])
    revised = original | {"temperature_celsius": 3.0, "ingested_at": march(1)}
    deliver(
        "staging",
        raw_observations=[revised, make_reading(march(7), 4.0, ingested_at=None)],
    )

    assert values(warehouse.read(catalog.STAGING), "temperature_celsius") == [
        2.0,
        3.0,
        4.0,
    ]


def test_staging_deduplicates_row_versions_within_batch(warehouse, deliver):
    original = make_reading(march(5), 9.0)
    revised = original | {"temperature_celsius": 3.0, "ingested_at": march(25)}
    deliver("staging", raw_observations=[revised, original])

    assert values(warehouse.read(catalog.STAGING), "temperature_celsius") == [3.0]


def test_revision_lowers_daily_max_and_retraction_deletes_day(warehouse, deliver):
    deliver(
        "feed_daily",
        feed_records=[
            make_feed_record(march(5), 30.0),
            make_feed_record(march(6), 1.0),
        ],
    )
    stale_record = make_feed_record(march(5), 99.0, received_at=march(6))
    revisions = [
        make_feed_record(march(5), 10.0),
        make_feed_record(march(6), None),
        stale_record,
    ]
    deliver("feed_daily", feed_records=revisions)

    daily_df = warehouse.read(catalog.FEED_DAILY)
    assert values(daily_df, "max_temp_celsius", "hourly_readings") == [(10.0, 1)]


def test_batch_without_valid_records_is_noop(warehouse, deliver):
    deliver("feed_daily", feed_records=[make_feed_record(None)])
    assert warehouse.read(catalog.FEED_DAILY).isEmpty()


def test_daily_aggregation_handles_min_and_max_dates(warehouse, deliver):
    deliver(
        "feed_daily",
        feed_records=[make_feed_record(datetime.min), make_feed_record(datetime.max)],
    )
    assert values(warehouse.read(catalog.FEED_DAILY), "observation_date") == [
        date.min,
        date.max,
    ]


def test_correction_propagates_to_both_marts(spark, warehouse, deliver):
    readings = [
        make_reading(march(5), 30.0),
        make_reading(march(5, 1), 12.0),
        make_reading(march(6), 1.0),
    ]
    readings.append(make_reading(march(5), 40.0, city_name="Untouched"))
    warehouse.store(catalog.RAW, make_df(spark, "raw_observations", readings))

    deliver(
        "mart_refresh",
        feed_records=[
            make_feed_record(march(5), 10.0),
            make_feed_record(march(6), None),
        ],
    )

    stats_df = warehouse.read(catalog.CITY_STATS)
    assert values(stats_df, "days_tracked", "all_time_max_temp_celsius") == [
        (1, 12.0),
        (1, 40.0),
    ]
    assert values(warehouse.read(catalog.EXTREME_DAYS), "max_temp_celsius") == [
        12.0,
        40.0,
    ]


def test_current_conditions_ignore_late_readings_and_forecasts(warehouse, deliver):
    deliver("current_conditions", feed_records=[make_feed_record(march(20), 1.0)])
    late = make_feed_record(march(19), 2.0, received_at=march(25))
    forecast = make_feed_record(march(30), 3.0)
    deliver("current_conditions", feed_records=[late, forecast])

    assert values(
        warehouse.read(catalog.CURRENT_CONDITIONS), "temperature_celsius"
    ) == [1.0]


def test_day_is_complete_after_last_hour_arrives(warehouse, deliver):
    deliver(
        "day_completeness",
        feed_records=[make_feed_record(march(10, n / 2)) for n in range(46)],
    )
    assert values(warehouse.read(catalog.DAY_COMPLETENESS), "hours_measured") == [23]

    deliver("day_completeness", feed_records=[make_feed_record(march(10, 23))])
    assert values(warehouse.read(catalog.DAY_COMPLETENESS), "is_complete") == [True]


def test_feed_quality_deduplicates_records_across_batches(warehouse, deliver):
    invalid_record = make_feed_record(march(20), None)
    deliver("feed_quality", feed_records=[invalid_record])
    deliver("feed_quality", feed_records=[invalid_record, make_feed_record(march(20))])

    assert values(
        warehouse.read(catalog.FEED_QUALITY), "records", "null_temperatures"
    ) == [(2, 1)]


def test_response_is_counted_once_in_each_overlapping_window(warehouse, deliver):
    rate_limited = make_response(None, http_status=429, fetched_at=march(10, 2.25))
    deliver("request_health", api_responses=[rate_limited, rate_limited])

    assert values(
        warehouse.read(catalog.REQUEST_HEALTH), "window_start", "rate_limited"
    ) == [
        (march(10, 2).replace(minute=10), 1),
        (march(10, 2).replace(minute=15), 1),
    ]


def test_late_reading_merges_rain_events_across_month_boundary(warehouse, deliver):
    def make_rain_reading(hour):
        return make_reading(march(1, hour), None, precipitation_mm=0.1)

    deliver(
        "rain_events", raw_observations=[make_rain_reading(-2), make_rain_reading(4)]
    )
    assert warehouse.read(catalog.RAIN_EVENTS).count() == 2

    deliver("rain_events", raw_observations=[make_rain_reading(1)])
    assert values(warehouse.read(catalog.RAIN_EVENTS), "readings", "total_mm") == [
        (3, 0.3)
    ]


def test_revision_resolves_disagreement_between_sources(warehouse, deliver):
    responses = [make_response(make_response_body(march(20), [1.2, 1.2, 1.2]))]
    feed_records = [
        make_feed_record(march(20, hour), celsius)
        for hour, celsius in enumerate([2.2, 5.0, 6.0])
    ]
    deliver("disagreements", api_responses=responses, feed_records=feed_records)
    assert values(warehouse.read(catalog.DISAGREEMENTS), "difference_celsius") == [
        3.8,
        4.8,
    ]

    deliver(
        "disagreements",
        feed_records=[make_feed_record(march(20, 1), 1.5, received_at=march(22))],
    )
    assert values(warehouse.read(catalog.DISAGREEMENTS), "difference_celsius") == [4.8]
