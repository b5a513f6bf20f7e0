"""Weather extremes: record-breaking days, city rankings, warm spells and peak rainfall."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obsflow.catalog import CITY_KEY, CITY_DAY_KEY
from obsflow.operators.ranking import leaders
from obsflow.operators.series import peak_window_sums
from obsflow.plans.models import EXTREME_DAY_CRITERIA, EXTREME_DAYS_TOP_N


def record_breaking_days(daily: DataFrame) -> DataFrame:
    """Return the days on which a city broke its previous record in a category."""
    prior_days_window = (
        Window.partitionBy(*CITY_KEY)
        .orderBy("observation_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    entries = _category_entries()
    comparisons = (
        F.struct(
            entry.alias("today"), F.min(entry).over(prior_days_window).alias("record")
        )
        for entry in entries
    )
    return (
        daily.select(*CITY_DAY_KEY, F.array(*comparisons).alias("contests"))
        .select(*CITY_DAY_KEY, F.inline("contests"))
        .filter(F.col("today.sort_key") < F.col("record.sort_key"))
        .select(
            *CITY_DAY_KEY,
            "today.category",
            "today.figure",
            F.col("record.figure").alias("previous_record"),
            F.col("record.observation_date").alias("previous_record_date"),
        )
    )


def city_leaders(daily: DataFrame, places: int = EXTREME_DAYS_TOP_N) -> DataFrame:
    """Return the top-ranked cities for each date and category, including ties."""
    entries = daily.select(*CITY_KEY, F.inline(F.array(*_category_entries())))
    return leaders(
        entries, ["observation_date", "category"], "sort_key", places
    ).select(
        "observation_date",
        "category",
        *CITY_KEY,
        "figure",
        F.col("rank").alias("city_rank"),
        F.col("group_size").alias("cities_reporting"),
    )


def warm_spells(daily: DataFrame, percentile: int = 80, min_days: int = 3) -> DataFrame:
    """Find runs of consecutive days with highs at or above a percentile of the city's highs."""
    city_window = Window.partitionBy(*CITY_KEY)
    max_temp = F.col("max_temp_celsius")
    reaches_percentile = F.col("position") * 100 >= F.col("days") * percentile
    warm_days = (
        daily.withColumn("position", F.row_number().over(city_window.orderBy(max_temp)))
        .withColumn("days", F.count("*").over(city_window))
        .withColumn(
            "threshold", F.min(F.when(reaches_percentile, max_temp)).over(city_window)
        )
        .filter(max_temp >= F.col("threshold"))
    )
    # Gaps and islands: the date minus the row number is constant across consecutive dates.
    row_number = F.row_number().over(city_window.orderBy("observation_date"))
    return (
        warm_days.withColumn("spell", F.date_sub("observation_date", row_number))
        .groupBy(*CITY_KEY, "spell")
        .agg(
            F.min("observation_date").alias("start_date"),
            F.max("observation_date").alias("end_date"),
            F.count("*").alias("spell_days"),
            F.max(max_temp).alias("peak_celsius"),
            F.max("threshold").alias("threshold_celsius"),
        )
        .filter(F.col("spell_days") >= min_days)
        .drop("spell")
    )


def peak_rain(raw: DataFrame, window_hours: Sequence[int] = (3, 24, 72)) -> DataFrame:
    """Return each city's peak rolling rainfall total and its end time for each window length."""
    wet_readings = raw.filter(F.col("precipitation_mm") > 0)
    peaks = peak_window_sums(
        wet_readings, CITY_KEY, "observed_at", "precipitation_mm", window_hours
    )
    return peaks.withColumnRenamed("peak", "peak_mm")


def _category_entries() -> list[Column]:
    """Build one struct per category that sorts by most extreme value, then by earliest date."""
    return [
        F.struct(
            category.sort_key().alias("sort_key"),
            "observation_date",
            F.lit(category.name).alias("category"),
            F.col(category.column).alias("figure"),
        )
        for category in EXTREME_DAY_CRITERIA
    ]
