"""Regression model that imputes apparent temperature better than an air temperature fallback."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow.functions.timestamps import timestamp_literal
from obsflow.operators.regression import fit_linear
from obsflow.plans.models import valid_readings


def predict_apparent_temperature(
    raw_df: DataFrame, train_cutoff: datetime
) -> DataFrame:
    """Predict the apparent temperature of every reading with valid humidity and wind speed.

    ``split`` is ``fill`` where the reported value is null, otherwise ``train`` before the cutoff
    and ``test`` from then on. The model fits the offset from air temperature, which humidity
    raises and wind lowers.
    """
    temperature = F.col("temperature_celsius")
    reported = F.col("apparent_temperature")
    humidity = F.col("relative_humidity_pct")
    wind = F.col("wind_speed_kmh")
    valid_df = valid_readings(raw_df).filter(humidity.between(0, 100) & (wind >= 0))
    is_train = F.col("observed_at") < timestamp_literal(train_cutoff)

    vapour_pressure = humidity / 100 * _saturation_pressure_hpa(temperature)
    features = [temperature, humidity, vapour_pressure, wind, F.sqrt(wind)]
    offset = fit_linear(valid_df.filter(is_train), features, reported - temperature)
    split = F.when(reported.isNull(), "fill").when(is_train, "train").otherwise("test")
    return valid_df.select(
        "id",
        split.alias("split"),
        reported,
        (temperature + offset).alias("predicted_celsius"),
    )


def _saturation_pressure_hpa(celsius: Column) -> Column:
    """Apply Tetens' formula, clamping the input so it can't diverge on invalid readings."""
    clamped = F.least(F.greatest(celsius, F.lit(-90.0)), F.lit(50.0))
    return 6.1078 * F.exp(17.27 * clamped / (clamped + 237.3))
