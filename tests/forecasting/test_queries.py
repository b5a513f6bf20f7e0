"""Test model accuracy on held-out rows and check for data leakage past the training cutoff."""

import math
from datetime import datetime

import numpy as np
import pytest

from obsflow.forecasting import queries, sql
from obsflow.plans.sql import DAILY_AGGREGATES
from tests.support.compare import assert_same_rows, records, values
from tests.support.dataset import parametrize_queries_with_sql
from tests.support.odd_tables import odd_tables
from tests.support.rows import march, make_reading

NEXT_DAYS_SQL = f"""
WITH daily AS ({DAILY_AGGREGATES})
SELECT d.city_name, d.observation_date + 1 AS target_date, d.avg_temp_celsius AS previous_celsius,
       n.avg_temp_celsius AS actual_celsius, n.total_precipitation_mm >= 1 AS was_wet
FROM daily d LEFT JOIN daily n
  ON n.city_name = d.city_name AND n.observation_date = d.observation_date + 1
WHERE target_date >= '2024-03-15'
"""
USABLE_READINGS_SQL = """
SELECT id, apparent_temperature,
       CASE WHEN apparent_temperature IS NULL THEN 'fill'
            WHEN observed_at < '2024-03-15' THEN 'train' ELSE 'test' END AS split
FROM raw_observations WHERE temperature_celsius IS NOT NULL
                        AND relative_humidity_pct BETWEEN 0 AND 100 AND wind_speed_kmh >= 0
"""
LATER_FORECASTS_SQL = """
WITH usable AS (
    SELECT DISTINCT * FROM feed_records
    WHERE city_name IS NOT NULL AND temperature_celsius IS NOT NULL
)
SELECT record_id, city_name, observed_at, temperature_celsius AS forecast_celsius, (
    SELECT o.temperature_celsius FROM usable o
    WHERE o.city_name = f.city_name AND o.observed_at = f.observed_at
      AND o.observed_at <= o.received_at
    ORDER BY o.received_at DESC, o.record_id DESC LIMIT 1
) AS actual_celsius
FROM usable f WHERE observed_at > received_at AND received_at >= '2024-04-04'
"""
MODELS = {
    queries.apparent_temperature_model: (USABLE_READINGS_SQL, "predicted_celsius"),
    queries.next_day_temperature: (NEXT_DAYS_SQL, "predicted_celsius"),
    queries.rain_tomorrow: (NEXT_DAYS_SQL, "wet_probability"),
    queries.forecast_bias_correction: (LATER_FORECASTS_SQL, "corrected_celsius"),
}


def mean_squared(errors):
    return np.mean(np.square(errors))


@parametrize_queries_with_sql(queries, sql)
def test_evaluations_match_reference_sql(dataset, query, statement):
    dataset.assert_agree(query, statement)


@pytest.mark.parametrize("query", MODELS)
def test_every_eligible_row_has_a_finite_prediction(dataset, query):
    statement, prediction_col = MODELS[query]
    rows = records(dataset.run(query))

    assert_same_rows(rows, dataset.sql(statement), ignoring=[prediction_col])
    assert all(math.isfinite(row[prediction_col]) for row in rows)


def test_apparent_temperature_halves_rmse_of_air_temperature_baseline(sample):
    held_out = sample.run(queries.apparent_temperature_model).where("split = 'test'")
    rows = held_out.join(
        sample.inputs.raw.select("id", "temperature_celsius"), "id"
    ).toPandas()

    model_mse = mean_squared(rows.predicted_celsius - rows.apparent_temperature)
    baseline_mse = mean_squared(rows.temperature_celsius - rows.apparent_temperature)
    assert math.sqrt(model_mse) <= math.sqrt(baseline_mse) / 2


def test_next_day_temperature_beats_persistence_baseline(sample):
    rows = sample.run(queries.next_day_temperature).dropna().toPandas()

    model_mse = mean_squared(rows.predicted_celsius - rows.actual_celsius)
    assert model_mse < mean_squared(rows.previous_celsius - rows.actual_celsius)


def test_rain_probability_beats_climatology_baseline(sample):
    rows = sample.run(queries.rain_tomorrow).dropna().toPandas()
    training_days = sample.sql(
        f"FROM ({DAILY_AGGREGATES}) WHERE observation_date < '2024-03-15'"
    )
    base_rate = np.mean([day["total_precipitation_mm"] >= 1 for day in training_days])

    assert rows.wet_probability.between(0, 1).all()
    brier_score = mean_squared(rows.wet_probability - rows.was_wet)
    assert brier_score <= 0.95 * mean_squared(base_rate - rows.was_wet)


def test_bias_correction_reduces_forecast_mae(sample):
    rows = sample.run(queries.forecast_bias_correction).dropna().toPandas()

    corrected_mae = (rows.corrected_celsius - rows.actual_celsius).abs().mean()
    assert (
        corrected_mae
        <= 0.8 * (rows.forecast_celsius - rows.actual_celsius).abs().mean()
    )


def test_apparent_temperature_falls_back_to_air_temperature_without_training_data(
    tables,
):
    data = tables(raw_observations=[make_reading(march(20), 7.5)])
    assert values(
        data.run(queries.apparent_temperature_model), "predicted_celsius"
    ) == [7.5]


def test_rain_probability_is_low_for_city_with_no_rain(tables):
    data = tables(raw_observations=[make_reading(march(day)) for day in range(1, 20)])
    assert max(values(data.run(queries.rain_tomorrow), "wet_probability")) < 0.05


def modify_rows_since(tables, table, time, since, **changes):
    rows = odd_tables()[table]
    return tables(
        **{table: [row | changes if row[time] >= since else row for row in rows]}
    )


@pytest.mark.parametrize("query", [queries.next_day_temperature, queries.rain_tomorrow])
def test_prediction_ignores_readings_on_or_after_target_date(odd, tables, query):
    overrides = {
        "temperature_celsius": 40.0,
        "precipitation_mm": 9.0,
        "relative_humidity_pct": 99.0,
    }
    modified = modify_rows_since(
        tables, "raw_observations", "observed_at", march(15), **overrides
    )
    before, after = (
        data.run(query).where("target_date = '2024-03-15'") for data in (odd, modified)
    )

    assert not before.isEmpty()
    assert_same_rows(before, after, ignoring=["actual_celsius", "was_wet"])


def test_held_out_apparent_temperatures_do_not_leak_into_model(odd, tables):
    modified = modify_rows_since(
        tables, "raw_observations", "observed_at", march(15), apparent_temperature=99
    )
    before, after = (
        data.run(queries.apparent_temperature_model) for data in (odd, modified)
    )

    assert_same_rows(before, after, ignoring=["split", "apparent_temperature"])


def test_actuals_after_cutoff_do_not_leak_into_bias_correction(odd, tables):
    cutoff = datetime(2024, 4, 4)
    history_and_forecasts = [
        record
        for record in odd_tables()["feed_records"]
        if record["received_at"] < max(cutoff, record["observed_at"] or cutoff)
    ]
    without_later_actuals = tables(feed_records=history_and_forecasts)
    before, after = (
        data.run(queries.forecast_bias_correction)
        for data in (odd, without_later_actuals)
    )

    assert not before.isEmpty()
    assert_same_rows(before, after, ignoring=["actual_celsius"])
