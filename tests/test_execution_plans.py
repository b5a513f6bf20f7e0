"""Tests for the physical plan properties that determine how the jobs scale."""

import re
from datetime import date

import pytest

from obsflow import catalog
from obsflow.analytics import queries as analytics
from obsflow.ingestion import queries as ingestion
from obsflow.ingestion.intake import feed_to_deliveries
from obsflow.ingestion.loader import upsert_readings
from obsflow.plans.models import daily_from_raw, extreme_days_model, staging_model
from obsflow.sandbox import create_sandbox
from obsflow.sources.inputs import Inputs
from obsflow.sources.responses import validate_responses


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_shuffle_keys(plan_text):
    keys = re.findall(r"hashpartitioning\((.*), \d+\)", plan_text)
    return [re.sub(r"#\d+L?", "", columns) for columns in keys]


def test_staging_needs_no_shuffle(plan, sample):
    assert extract_shuffle_keys(plan(staging_model(sample.inputs.raw))) == []


def test_upsert_shuffles_each_side_once_by_composite_key(plan, sample):
    upserted_df = upsert_readings(
        sample.inputs.raw, feed_to_deliveries(sample.inputs.feed), last_id=0
    )
    assert extract_shuffle_keys(plan(upserted_df)) == ["city_name, observed_at"] * 2


def test_five_rankings_share_one_shuffle_of_daily_aggregates(plan, sample):
    plan_text = plan(extreme_days_model(daily_from_raw(sample.inputs.raw)))

    assert "partial_max" in plan_text
    assert len(extract_shuffle_keys(plan_text)) == 2


def test_report_prunes_unused_columns(plan, sample):
    schema_prefix = "ReadSchema: struct<city_name:string,observed_at:timestamp_ntz,temperature_celsius:"
    assert f"{schema_prefix}double>" in plan(sample.run(analytics.warm_spells))


def test_date_filters_are_pushed_down_to_parquet_scan(plan, sample):
    recent_df = (
        create_sandbox(sample.inputs, catalog.RAW)
        .open(catalog.RAW)
        .read_since(date(2024, 3, 30))
    )

    for df in (recent_df, sample.run(ingestion.lookback_extract)):
        assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(observed_at", plan(df))


def test_valid_response_body_is_parsed_once(plan, sample):
    plan_text = plan(
        ingestion.response_readings(sample.inputs.spark, sample.inputs.data_dir)
    )
    assert (
        len(
            re.findall(
                r"from_json\(StructField\(items,ArrayType\(StructType", plan_text
            )
        )
        == 1
    )


def test_response_bodies_are_shuffled_once_by_response_id(plan, spark, sample):
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    inputs = Inputs(no_broadcast_session, sample.inputs.data_dir)
    plan_text = plan(validate_responses(inputs.responses, inputs.cities))

    body_exchanges = re.findall(r"Exchange\nInput .*body#.*\n.*", plan_text)
    assert extract_shuffle_keys("\n".join(body_exchanges)) == ["response_id"]
