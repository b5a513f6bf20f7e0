"""Prediction and evaluation queries that run on a directory of input tables."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from obsflow.forecasting.apparent import predict_apparent_temperature
from obsflow.forecasting.forecast_errors import correct_forecasts, error_by_lead
from obsflow.forecasting.next_day import predict_rain, predict_temperature
from obsflow.operators.spread import spread
from obsflow.sources.inputs import Inputs
from obsflow.sources.responses import (
    estimate_readings,
    explode_readings,
    parse_distinct_responses,
)


def forecast_error_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics by lead time for the hourly forecasts stored by each run."""
    responses_df = Inputs(spark, data_dir).responses
    estimated_rows = estimate_readings(responses_df)
    parsed_df = parse_distinct_responses(
        spread(responses_df, ["response_id"], estimated_rows)
    )
    return error_by_lead(explode_readings(parsed_df), estimated_rows)


def forecast_bias_correction(
    spark: SparkSession, data_dir: str, learn_before: datetime = datetime(2024, 4, 4)
) -> DataFrame:
    """Bias-correct feed forecasts from the cutoff onward using each city's earlier errors."""
    return correct_forecasts(Inputs(spark, data_dir).feed, learn_before)


def apparent_temperature_model(
    spark: SparkSession, data_dir: str, learn_before: datetime = datetime(2024, 3, 15)
) -> DataFrame:
    """Predict each reading's apparent temperature from temperature, humidity and wind speed."""
    return predict_apparent_temperature(Inputs(spark, data_dir).raw, learn_before)


def next_day_temperature(
    spark: SparkSession, data_dir: str, first_target: date = date(2024, 3, 15)
) -> DataFrame:
    """Return each city's predicted and actual next-day mean temperature."""
    return predict_temperature(Inputs(spark, data_dir).raw, first_target)


def rain_tomorrow(
    spark: SparkSession, data_dir: str, first_target: date = date(2024, 3, 15)
) -> DataFrame:
    """Return each city's next-day rain probability and the actual outcome."""
    return predict_rain(Inputs(spark, data_dir).raw, first_target)
