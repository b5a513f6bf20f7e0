from datetime import date, timedelta

import pytest

from obsflow.ingestion import queries, sql
from obsflow.session import temporary_defaults
from tests.support.compare import assert_same_readings, values
from tests.support.dataset import parametrize_queries_with_sql
from tests.support.rows import (
    make_response_body,
    city,
    march,
    make_reading,
    make_response,
)

LOAD_CASES = {
    queries.response_ingest: ("raw_observations", sql.RAW_AFTER_RESPONSES),
    queries.raw_upsert: ("raw_observations", sql.RAW_AFTER_FEED),
    queries.multi_source_ingest: ("raw_observations", sql.RAW_AFTER_BOTH),
    queries.raw_schema_upgrade: ("legacy_observations", sql.LEGACY_AFTER_FEED),
}


@parametrize_queries_with_sql(queries, sql)
def test_reports_match_sql(dataset, query, statement):
    dataset.assert_agree(query, statement)


@pytest.mark.parametrize("query", LOAD_CASES)
def test_loads_match_sql(dataset, query):
    initial_table, statement = LOAD_CASES[query]
    assert_same_readings(
        dataset.run(query), dataset.sql(statement), dataset.sql(f"FROM {initial_table}")
    )


def test_upsert_matches_sql_with_auto_broadcast_disabled(spark, odd):
    with temporary_defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        loaded_df = queries.raw_upsert(spark, odd.inputs.data_dir)
    assert_same_readings(
        loaded_df, odd.sql(sql.RAW_AFTER_FEED), odd.sql("FROM raw_observations")
    )


def test_lookback_window_can_be_shortened(spark, tables):
    timestamps = [march(17, 23), march(18), march(20, 23), march(21)]
    dataset = tables(
        cities=[city()], raw_observations=[make_reading(ts) for ts in timestamps]
    )

    extract_df = queries.lookback_extract(spark, dataset.inputs.data_dir, past_days=2)

    expected = [(march(18), False), (march(20, 23), True)]
    assert values(extract_df, "observed_at", "is_forecast") == expected


def test_refetch_plan_covers_oldest_incomplete_day(tables):
    def make_hourly_readings(city_name):
        return [
            make_reading(march(5, hour), city_name=city_name) for hour in range(15 * 24)
        ]

    with_gap = make_hourly_readings("Gap")
    with_forecast = make_hourly_readings("Forecast")
    del with_gap[30]
    with_forecast[100]["ingested_at"] = march(1)
    raw_rows = [
        *make_hourly_readings("Complete"),
        *with_gap,
        *with_forecast,
        make_reading(march(-200), city_name="Old"),
    ]
    city_names = ("Complete", "Forecast", "Gap", "New", "Old")

    plan_df = tables(cities=[*map(city, city_names)], raw_observations=raw_rows).run(
        queries.refetch_plan
    )

    # The last run was on the 20th, so the next run needs a 15-day lookback to cover the 6th.
    assert values(
        plan_df, "city_name", "incomplete_days", "out_of_reach", "past_days"
    ) == [
        ("Complete", 0, 0, 7),
        ("Forecast", 1, 0, 12),
        ("Gap", 1, 0, 15),
        ("New", 0, 0, 90),
        ("Old", 220, 131, 90),
    ]
    assert values(plan_df.filter("has_no_data"), "city_name") == ["New"]


def test_redelivered_reading_counts_as_one_gap_fill(tables):
    celsius_by_day = {21: 5.0, 22: 5.0, 23: 5.5}
    responses = [
        make_response(make_response_body(march(20), [celsius]), march(day))
        for day, celsius in celsius_by_day.items()
    ]
    revisions_df = tables(cities=[city()], api_responses=responses).run(
        queries.revisions_by_age
    )

    assert values(
        revisions_df, "age_days", "filled", "revised", "avg_revision_celsius"
    ) == [
        (1, 1, 0, None),
        (2, 0, 0, None),
        (3, 0, 1, 0.5),
    ]


def test_retry_is_counted_once_under_previous_failure_reason(tables):
    def make_attempts(request_id, *results):
        return [
            make_response(
                "{}",
                request_id=request_id,
                attempt=attempt,
                http_status=status,
                fetched_at=march(21) + timedelta(seconds=offset_seconds),
            )
            for attempt, (status, offset_seconds) in enumerate(results, start=1)
        ]

    retried_twice = make_attempts(1, (429, 0), (None, 4), (200, 34))
    retried_once = [
        *make_attempts(2, (429, 0), (200, 7)),
        *make_attempts(3, (500, 1), (503, 3)),
    ]
    responses = [
        *retried_twice,
        retried_twice[1],
        *retried_once,
        *make_attempts(4, (200, 0)),
    ]
    outcomes_df = tables(api_responses=responses).run(queries.retry_outcomes)

    metric_cols = ("retries", "answered", "avg_wait_seconds", "max_wait_seconds")
    assert values(outcomes_df, "attempt", "after_fault", *metric_cols) == [
        (2, "http_error", 1, 0, 2, 2),
        (2, "rate_limited", 2, 1, 5.5, 7),
        (3, "no_answer", 1, 1, 30, 30),
    ]


def test_flags_forecasts_outside_next_lookback_window(tables):
    raw_rows = [
        make_reading(march(day, 5), ingested_at=march(day)) for day in (13, 14, 20)
    ]
    unrevised_df = tables(raw_observations=raw_rows).run(queries.unrevised_forecasts)

    assert values(unrevised_df.filter("is_stranded"), "observation_date") == [
        date(2024, 3, 13)
    ]


def test_schema_drift_reports_unit_changes_and_unknown_arrays(tables):
    def make_array_response(array_name, unit):
        return make_response(
            f'{{"hourly_units": {{"{array_name}": "{unit}"}}, "hourly": {{"{array_name}": []}}}}'
        )

    celsius_response = make_array_response("temperature_2m", "°C")
    responses = [
        celsius_response,
        celsius_response,
        make_array_response("temperature_2m", "°F"),
        make_array_response("snowfall", "cm"),
    ]
    drift_df = tables(api_responses=responses).run(queries.response_schema_drift)

    assert values(drift_df, "array_name", "unit", "is_loaded", "responses") == [
        ("snowfall", "cm", False, 1),
        ("temperature_2m", "°C", True, 1),
        ("temperature_2m", "°F", True, 1),
    ]
