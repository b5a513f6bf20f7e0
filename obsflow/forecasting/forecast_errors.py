"""Error metrics and bias correction for the forecasts that the sources provide."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obsflow.catalog import CITY_KEY
from obsflow.functions.exact import from_fixed_point, round_fixed_point, to_fixed_point
from obsflow.functions.timestamps import timestamp_literal
from obsflow.operators.merge import get_latest_per_key
from obsflow.operators.spread import STRAND, spread_strands
from obsflow.sources.feed import RECORD_ORDER
from obsflow.sources.responses import RESPONSE_ORDER
from obsflow.sources.schemas import READING_KEY
from obsflow.storage.scratch import materialise

# Pseudo-count, in forecasts, used to shrink each city's bias toward the global bias.
_PRIOR_WEIGHT = 0.5


def error_by_lead(readings_df: DataFrame, size: int = 0) -> DataFrame:
    """Compute the bias, MAE and maximum absolute error of API forecasts by whole lead hours.

    A reading is a forecast if its timestamp is after its run time. It is compared with the latest
    non-forecast reading for the same city and timestamp. ``size`` is the estimated number of
    readings and is used to size the partitions.
    """
    lead_time = F.col("observed_at") - F.col("run_at")
    is_forecast = F.col("observed_at") > F.col("run_at")
    scaled_temp = to_fixed_point("temperature_celsius")
    # Count identical forecasts and keep only the latest actual before matching them in a window,
    # so the readings are parsed once and heavily duplicated keys don't cause skew.
    aggregated_df = (
        spread_strands(readings_df, *READING_KEY, size)
        .groupBy(
            *READING_KEY,
            STRAND,
            F.when(
                is_forecast, F.floor(lead_time.cast("long") / 3600).cast("int")
            ).alias("lead_hours"),
            F.when(is_forecast, scaled_temp).alias("forecast"),
        )
        .agg(
            F.count("*").alias("copies"),
            F.max(
                F.when(
                    ~is_forecast, F.struct(*RESPONSE_ORDER, scaled_temp.alias("units"))
                )
            ).alias("last"),
        )
    )
    actual = F.max("last.units").over(Window.partitionBy(*READING_KEY, STRAND))
    error, weight = F.col("error"), F.col("copies")
    return (
        aggregated_df.withColumn("error", F.col("forecast") - actual)
        .filter(error.isNotNull())
        .groupBy("lead_hours")
        .agg(
            F.sum(weight).alias("pairs"),
            round_fixed_point(F.sum(error * weight), F.sum(weight)).alias(
                "bias_celsius"
            ),
            round_fixed_point(F.sum(F.abs(error) * weight), F.sum(weight)).alias(
                "mae_celsius"
            ),
            round_fixed_point(F.max(F.abs(error))).alias("worst_celsius"),
        )
    )


def correct_forecasts(records_df: DataFrame, train_cutoff: datetime) -> DataFrame:
    """Bias-correct feed forecasts from the cutoff onward using each city's earlier median error.

    Cities with few or no past forecasts are corrected mostly by the global bias.
    """
    columns = [*READING_KEY, *RECORD_ORDER, "temperature_celsius"]
    valid_df = records_df.select(*columns).dropna()
    is_train = F.col("received_at") < timestamp_literal(train_cutoff)

    error = F.col("forecast_celsius") - F.col("actual_celsius")
    errors_df = _join_forecasts_with_outcomes(valid_df.filter(is_train)).filter(
        error.isNotNull()
    )
    # The median is robust to faulty readings. Partial aggregates merge counts per distinct error.
    median_total = F.rint(F.median(to_fixed_point(error)) * F.count("*")).alias(
        "error_units"
    )
    city_errors_df = errors_df.groupBy(*CITY_KEY).agg(
        median_total, F.count("*").alias("forecasts")
    )
    city_errors_df = materialise(city_errors_df, "bias")
    global_bias = (
        city_errors_df.agg(F.sum("error_units") / F.sum("forecasts")).first()[0] or 0.0
    )
    bias = from_fixed_point(
        F.zeroifnull("error_units") + global_bias * _PRIOR_WEIGHT
    ) / (F.zeroifnull("forecasts") + _PRIOR_WEIGHT)
    test_df = _join_forecasts_with_outcomes(valid_df.filter(~is_train))
    return test_df.join(city_errors_df, list(CITY_KEY), "left").select(
        *test_df.columns, (F.col("forecast_celsius") - bias).alias("corrected_celsius")
    )


def _join_forecasts_with_outcomes(records_df: DataFrame) -> DataFrame:
    """Left-join each distinct forecast to the latest actual for the same city and timestamp.

    An actual is always received after its forecast, so callers can filter out older records.
    """
    is_forecast = F.col("observed_at") > F.col("received_at")
    actuals_df = get_latest_per_key(
        records_df.filter(~is_forecast), READING_KEY, RECORD_ORDER
    ).select(*READING_KEY, F.col("temperature_celsius").alias("actual_celsius"))
    joined_df = (
        records_df.filter(is_forecast)
        .distinct()
        .join(actuals_df, list(READING_KEY), "left")
    )
    forecast = F.col("temperature_celsius").alias("forecast_celsius")
    return joined_df.select("record_id", *READING_KEY, forecast, "actual_celsius")
