"""Per-city audits of freshness, name consistency, coordinate drift and completeness."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.functions.columns import all_of
from obsflow.functions.exact import exact_mean
from obsflow.functions.text import normalize_name
from obsflow.functions.timestamps import date_of
from obsflow.operators.layout import union_all
from obsflow.plans.models import measures_with_defaults, valid_readings
from obsflow.plans.transform import DEFAULT_LOOKBACK_DAYS
from obsflow.sources.schemas import COORDINATES
from obsflow.storage.scratch import materialise


def freshness(
    raw: DataFrame, cities: DataFrame, lookback_days: int = DEFAULT_LOOKBACK_DAYS
) -> DataFrame:
    """Report how far each city's latest valid reading lags the latest across all cities.

    A city with status ``behind`` has fallen outside the daily table's lookback window.
    """
    is_valid = F.isnotnull("temperature_celsius")
    reading_stats = raw.groupBy("city_name").agg(
        F.count_if(is_valid).alias("readings"),
        F.max(F.when(is_valid, F.col("observed_at"))).alias("last_observed_at"),
        F.max(F.when(is_valid, F.col("ingested_at"))).alias("last_ingested_at"),
    )
    max_observed_at = valid_readings(raw).agg(F.max("observed_at")).scalar()
    lag = F.col("days_behind")
    status = F.when(lag <= lookback_days, "current").when(lag > lookback_days, "behind")
    return (
        cities.select("city_name", F.lit(True).alias("is_listed"))
        .join(reading_stats, "city_name", "full")
        .fillna({"is_listed": False, "readings": 0})
        .withColumn(
            "days_behind",
            F.datediff(date_of(max_observed_at), date_of("last_observed_at")),
        )
        .withColumn("status", status.otherwise("no_data"))
    )


def coordinate_drift(raw: DataFrame, cities: DataFrame) -> DataFrame:
    """Compare each distinct position in a city's readings with its listed coordinates."""
    positions = raw.groupBy("city_name", *COORDINATES).agg(
        F.min("observed_at").alias("first_observed_at"),
        F.max("observed_at").alias("last_observed_at"),
        F.count("*").alias("readings"),
    )
    listed = F.col("listed")
    is_match = all_of(F.col(name) == listed[name] for name in COORDINATES)
    listed_cities = cities.select("city_name", F.struct(*COORDINATES).alias("listed"))
    return positions.join(listed_cities, "city_name", "left").select(
        "city_name",
        "first_observed_at",
        "last_observed_at",
        *COORDINATES,
        "readings",
        *(listed[name].alias(f"listed_{name}") for name in COORDINATES),
        F.when(listed.isNull(), "unlisted")
        .when(is_match, "same")
        .otherwise("differs")
        .alias("status"),
    )


def name_variants(cities: DataFrame, raw: DataFrame, feed: DataFrame) -> DataFrame:
    """Find city names that differ only in case, leading or trailing spaces, or Unicode form."""
    sources = {"cities": cities, "raw": raw, "feed": feed}
    occurrences = union_all(
        rows.select("city_name", F.lit(name).alias("origin"))
        for name, rows in sources.items()
    )
    names = materialise(
        occurrences.filter(F.isnotnull("city_name"))
        .groupBy("city_name")
        .agg(
            F.count_if(F.col("origin") == "raw").alias("raw_readings"),
            F.bool_or(F.col("origin") == "cities").alias("is_listed"),
        )
        .withColumn("folded_name", normalize_name("city_name")),
        "names",
    )
    variant_counts = names.groupBy("folded_name").agg(F.count("*").alias("spellings"))
    variants = names.join(variant_counts.filter(F.col("spellings") > 1), "folded_name")
    return variants.select(
        "city_name", "folded_name", "spellings", "raw_readings", "is_listed"
    )


def default_fill_bias(raw: DataFrame) -> DataFrame:
    """Compare each optional measure's mean per city before and after staging fills its nulls."""
    comparisons = (
        F.struct(
            F.lit(measure).alias("measure"),
            F.count("*").alias("readings"),
            F.count_if(F.isnull(measure)).alias("filled"),
            exact_mean(measure).alias("mean_reported"),
            exact_mean(filled_column).alias("mean_filled"),
        )
        for measure, filled_column in measures_with_defaults().items()
    )
    per_city = (
        valid_readings(raw)
        .groupBy("city_name")
        .agg(F.array(*comparisons).alias("measures"))
    )
    return per_city.select("city_name", F.inline("measures"))
