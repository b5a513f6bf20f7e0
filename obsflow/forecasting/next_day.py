"""Next-day temperature and rain probability models based on daily and evening aggregates.

Each model is shared by all cities. Features are mostly anomalies relative to a city's own history,
so new cities can be scored without training data. No feature uses data from a later day.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from obsflow.analytics.periods import WET_DAY_THRESHOLD_MM
from obsflow.catalog import CITY_KEY
from obsflow.functions.exact import exact_mean, exact_sum
from obsflow.functions.timestamps import epoch_days
from obsflow.operators.regression import fit_linear, fit_logistic
from obsflow.plans.models import valid_readings
from obsflow.storage.scratch import materialise

_EVENING_START_HOUR = 18
_LATE_EVENING_START_HOUR = 21
_RECENT_DAYS = 14
# Prior used to smooth each city's wet-day rate: a pseudo-count of days and their wet-day rate.
_PRIOR_DAYS, _PRIOR_WET_SHARE = 3, 0.2


def predict_temperature(raw_df: DataFrame, train_cutoff: date) -> DataFrame:
    """Predict the next day's mean temperature for each city and day.

    Trains on target dates before ``train_cutoff``. The day-over-day change is modelled as a
    continuation of the evening trend plus reversion to the city's recent mean.
    """
    temperature = F.col("temperature_celsius")
    mean = F.col("mean")
    daily_df = _aggregate_by_city_day(
        raw_df,
        mean=exact_mean(temperature),
        evening=_mean_from_hour(_EVENING_START_HOUR, temperature),
        last_hours=_mean_from_hour(_LATE_EVENING_START_HOUR, temperature),
    )
    features = {
        "above_usual": _anomaly(mean),
        "above_recent": _anomaly(mean, _RECENT_DAYS),
        "evening_turn": _anomaly(F.col("evening") - mean),
        "last_turn": _anomaly(F.col("last_hours") - mean),
    }
    train_df, test_df = _build_train_test_sets(daily_df, features, "mean", train_cutoff)
    predicted_change = fit_linear(
        train_df, [*map(F.col, features)], F.col("outcome") - mean
    )
    return test_df.select(
        *CITY_KEY,
        "target_date",
        mean.alias("previous_celsius"),
        F.col("outcome").alias("actual_celsius"),
        (mean + predicted_change).alias("predicted_celsius"),
    )


def predict_rain(raw_df: DataFrame, train_cutoff: date) -> DataFrame:
    """Predict the probability that the next day is wet for each city and day.

    Trains on target dates before ``train_cutoff``. The features capture rain persistence and the
    high humidity that tends to precede rain.
    """
    rain_mm = F.coalesce("precipitation_mm", F.lit(0.0))
    is_raining = (rain_mm > 0).cast("int")
    reported_humidity = F.col("relative_humidity_pct")
    humidity = F.when(reported_humidity.between(0, 100), reported_humidity)
    daily_df = _aggregate_by_city_day(
        raw_df,
        wet=exact_sum(rain_mm) >= WET_DAY_THRESHOLD_MM,
        rainy=F.avg(is_raining),
        rainy_late=_mean_from_hour(_LATE_EVENING_START_HOUR, is_raining),
        rainy_last_hour=_mean_from_hour(23, is_raining),
        humidity=F.avg(humidity),
        humidity_evening=_mean_from_hour(_EVENING_START_HOUR, humidity),
        humidity_late=_mean_from_hour(_LATE_EVENING_START_HOUR, humidity),
    )
    wet_count = (
        F.count_if("wet").over(_city_day_window()) + _PRIOR_DAYS * _PRIOR_WET_SHARE
    )
    dry_count = F.count_if(~F.col("wet")).over(_city_day_window()) + _PRIOR_DAYS * (
        1 - _PRIOR_WET_SHARE
    )
    features = {
        "usual_log_odds": F.log(wet_count / dry_count),
        "wet_today": F.col("wet"),
        "rain_share": F.col("rainy"),
        "late_rain_share": F.coalesce("rainy_late", "rainy"),
        "last_rain_share": F.coalesce("rainy_last_hour", "rainy_late", "rainy"),
        "damp": _anomaly(F.col("humidity")),
        "damp_evening": _anomaly(F.col("humidity_evening")),
        "damp_late": _anomaly(F.col("humidity_late")),
    }
    train_df, test_df = _build_train_test_sets(daily_df, features, "wet", train_cutoff)
    probability = fit_logistic(train_df, [*map(F.col, features)], F.col("outcome"))
    was_wet = F.col("outcome").alias("was_wet")
    return test_df.select(
        *CITY_KEY, "target_date", was_wet, probability.alias("wet_probability")
    )


def _aggregate_by_city_day(raw_df: DataFrame, **aggregates: Column) -> DataFrame:
    grouped = valid_readings(raw_df).groupBy(
        *CITY_KEY, epoch_days("observed_at").alias("day")
    )
    return grouped.agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )


def _mean_from_hour(start_hour: int, value: Column) -> Column:
    return F.avg(F.when(F.hour("observed_at") >= start_hour, value))


def _city_day_window() -> WindowSpec:
    return Window.partitionBy(*CITY_KEY).orderBy("day")


def _anomaly(value: Column, days: int | None = None) -> Column:
    """Return the deviation from the city's cumulative mean, or 0 if the value is null.

    If ``days`` is given, use a rolling mean over that many days instead.
    """
    window = (
        _city_day_window()
        if days is None
        else _city_day_window().rangeBetween(1 - days, 0)
    )
    return F.coalesce(value - F.avg(value).over(window), F.lit(0.0))


def _build_train_test_sets(
    daily_df: DataFrame,
    features: dict[str, Column],
    target_col: str,
    train_cutoff: date,
) -> tuple[DataFrame, DataFrame]:
    """Build features and the next-day ``outcome`` label, then split into train and test sets."""
    has_next_day = F.lead("day").over(_city_day_window()) == F.col("day") + 1
    examples_df = daily_df.select(
        *CITY_KEY,
        target_col,
        F.date_from_unix_date(F.col("day") + 1).alias("target_date"),
        F.when(has_next_day, F.lead(target_col).over(_city_day_window())).alias(
            "outcome"
        ),
        *(feature.alias(name) for name, feature in features.items()),
    )
    examples_df = materialise(examples_df, "examples")
    is_train = F.col("target_date") < train_cutoff
    return examples_df.filter(is_train), examples_df.filter(~is_train)
