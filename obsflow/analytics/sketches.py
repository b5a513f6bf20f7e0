"""Approximate aggregates using bounded-size sketches that can be merged across tasks and days."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obsflow.catalog import CITY_KEY
from obsflow.functions.geo import floor_to_grid, is_latitude
from obsflow.functions.timestamps import date_of
from obsflow.plans.models import valid_readings
from obsflow.sources.schemas import MEASURES, READING_KEY

BAND_DEGREES = 30

# A KLL sketch of this size has a rank error of about 0.35%.
_KLL_SIZE = 800
# A HyperLogLog sketch with 2^16 registers has a relative error of about 0.4%.
_HLL_BITS = 16


def city_percentiles(raw: DataFrame) -> DataFrame:
    """Count non-null values and estimate p5, p50 and p95 for each city and measure."""
    summaries = (
        F.struct(
            F.lit(measure).alias("measure"),
            F.count(measure).alias("readings"),
            F.kll_sketch_agg_double(measure, _KLL_SIZE).alias("sketch"),
        )
        for measure in MEASURES
    )
    city_sketches = raw.groupBy(*CITY_KEY).agg(F.array(*summaries).alias("summaries"))
    measure_sketches = city_sketches.select(*CITY_KEY, F.inline("summaries")).filter(
        F.col("readings") > 0
    )
    return _estimate_quantiles(measure_sketches, p05=0.05, p50=0.5, p95=0.95)


def build_temperature_sketches(raw: DataFrame) -> DataFrame:
    """Build one KLL sketch of the temperature distribution per latitude band and date."""
    return (
        valid_readings(raw)
        .filter(is_latitude("latitude"))
        .groupBy(
            floor_to_grid("latitude", BAND_DEGREES).alias("band_latitude"),
            date_of("observed_at").alias("observation_date"),
        )
        .agg(
            F.count("*").alias("readings"),
            F.kll_sketch_agg_double("temperature_celsius", _KLL_SIZE).alias("sketch"),
        )
    )


def monthly_percentiles(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate p10, p50 and p90 for each latitude band and month."""
    month_start = F.trunc("observation_date", "month").alias("month_start")
    monthly_sketches = daily_sketches.groupBy("band_latitude", month_start).agg(
        F.sum("readings").alias("readings"),
        F.count("*").alias("days_seen"),
        F.kll_merge_agg_double("sketch").alias("sketch"),
    )
    return _estimate_quantiles(monthly_sketches, p10=0.1, p50=0.5, p90=0.9)


def distinct_coverage(records: DataFrame) -> DataFrame:
    """Estimate distinct cities and readings per load date, and distinct readings to date."""
    daily_sketches = (
        records.dropna(subset=READING_KEY)
        .groupBy(date_of("received_at").alias("load_date"))
        .agg(
            F.count("*").alias("deliveries"),
            F.hll_sketch_agg(F.xxhash64(*CITY_KEY), _HLL_BITS).alias("cities"),
            F.hll_sketch_agg(F.xxhash64(*READING_KEY), _HLL_BITS).alias("readings"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per date.
    cumulative_sketch = F.hll_union_agg("readings").over(Window.orderBy("load_date"))
    return daily_sketches.select(
        "load_date",
        "deliveries",
        F.hll_sketch_estimate("cities").alias("approx_cities"),
        F.hll_sketch_estimate("readings").alias("approx_readings"),
        F.hll_sketch_estimate(cumulative_sketch).alias("approx_readings_to_date"),
    )


def _estimate_quantiles(sketches: DataFrame, **quantiles: float) -> DataFrame:
    estimates = {
        name: F.kll_sketch_get_quantile_double("sketch", F.lit(quantile))
        for name, quantile in quantiles.items()
    }
    return sketches.withColumns(estimates).drop("sketch")
