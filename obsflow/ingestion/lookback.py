"""Lookback windows, refetch planning for incomplete days and detection of unrevised forecasts."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow.functions.columns import single_bit
from obsflow.functions.timestamps import date_of
from obsflow.operators.skew import salted_join
from obsflow.sources.cities import filter_valid_cities
from obsflow.sources.schemas import COORDINATES, MEASURES

# Days of history requested before the run date: the default, and the maximum for a backfill.
DEFAULT_PAST_DAYS = 7
MAX_PAST_DAYS = 90


def is_forecast() -> Column:
    """Return whether a reading was future-dated when last written; null without ``ingested_at``."""
    return F.col("observed_at") > F.col("ingested_at")


def get_last_run_date(raw: DataFrame) -> date | None:
    """Return the date of the latest ``ingested_at`` in the raw table, or None if there is none."""
    return raw.agg(date_of(F.max("ingested_at"))).first()[0]


def lookback_window(
    raw: DataFrame,
    cities: DataFrame,
    run_date: date | None,
    past_days: int = DEFAULT_PAST_DAYS,
) -> DataFrame:
    """Return the listed cities' readings in the lookback window, with coordinates from ``cities``.

    The window covers the ``past_days`` before the run date and the entire run date, so readings
    later than their ingestion time are included and flagged as forecasts.
    """
    end_date = F.lit(run_date).cast("date")
    recent = raw.filter(
        date_of("observed_at").between(F.date_sub(end_date, past_days), end_date)
    )
    return (
        salted_join(recent.drop(*COORDINATES), cities, ["city_name"], ["observed_at"])
        .withColumn("is_forecast", is_forecast())
        .select("city_name", *COORDINATES, "observed_at", *MEASURES, "is_forecast")
    )


def build_refetch_plan(
    raw: DataFrame, cities: DataFrame, run_date: date | None
) -> DataFrame:
    """Compute the ``past_days`` that the run after ``run_date`` must request for each valid city.

    A day is complete if every hour has a non-forecast temperature. Days are checked from a city's
    first reading to the day before ``run_date``. ``out_of_reach`` counts the ``incomplete_days``
    beyond the maximum lookback. Cities flagged ``has_no_data`` get the maximum lookback.
    """
    age = F.datediff(
        F.date_add(F.lit(run_date).cast("date"), 1), date_of("observed_at")
    )
    is_measured = F.isnotnull("temperature_celsius") & ~is_forecast().eqNullSafe(True)
    measured_hours = F.bit_count(
        F.bit_or(F.when(is_measured, single_bit(F.hour("observed_at"))))
    )
    expected_ages = F.when(
        F.max("age") > 1, F.sequence(F.lit(2), F.max("age"))
    ).otherwise(F.array())
    complete_ages = F.collect_list(F.when(F.col("hours") == 24, F.col("age")))
    gaps = (
        raw.groupBy("city_name", age.alias("age"))
        .agg(measured_hours.alias("hours"))
        .groupBy("city_name")
        .agg(F.array_except(expected_ages, complete_ages).alias("ages"))
    )
    fetchable_ages = F.filter("ages", lambda days: days <= MAX_PAST_DAYS)
    required_days = F.greatest(F.array_max(fetchable_ages), F.lit(DEFAULT_PAST_DAYS))
    plan_columns = {
        "has_no_data": F.isnull("ages"),
        "incomplete_days": F.zeroifnull(F.array_size("ages")),
        "out_of_reach": F.zeroifnull(
            F.array_size("ages") - F.array_size(fetchable_ages)
        ),
        "past_days": F.when(F.isnull("ages"), MAX_PAST_DAYS).otherwise(required_days),
    }
    return (
        filter_valid_cities(cities)
        .join(gaps, "city_name", "left")
        .withColumns(plan_columns)
        .drop("ages")
    )


def find_unrevised_forecasts(
    raw: DataFrame, run_date: date | None, past_days: int = DEFAULT_PAST_DAYS
) -> DataFrame:
    """Return the city-days whose stored temperatures include forecasts that were never revised.

    ``is_stranded`` flags days outside the lookback window of the run after ``run_date``. These
    will not be refetched, so their forecasts would remain in the marts permanently.
    """
    daily_counts = (
        raw.filter(F.isnotnull("temperature_celsius"))
        .groupBy("city_name", date_of("observed_at").alias("observation_date"))
        .agg(
            F.count("*").alias("readings"), F.count_if(is_forecast()).alias("forecasts")
        )
    )
    age = F.datediff(F.lit(run_date).cast("date"), "observation_date")
    return daily_counts.filter(F.col("forecasts") > 0).withColumn(
        "is_stranded", age >= past_days
    )
