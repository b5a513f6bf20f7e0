"""Weather aggregates by month, trailing week, local day and hour of day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obsflow.catalog import CITY_KEY, CITY_DAY_KEY
from obsflow.functions.columns import single_bit
from obsflow.functions.exact import round_fixed_point, to_fixed_point
from obsflow.functions.geo import is_longitude
from obsflow.functions.timestamps import epoch_days
from obsflow.operators.summaries import Max, Min, Mean, Sum, build_metric_columns
from obsflow.plans.models import DAILY_METRICS, daily_model

# Minimum precipitation for a day to count as wet.
WET_DAY_THRESHOLD_MM = 1


def monthly_rollup(daily: DataFrame) -> DataFrame:
    """Aggregate daily metrics by city and month, with subtotals for each and a grand total."""
    metrics = {
        "avg_temp_celsius": Mean("avg_temp_celsius"),
        "max_temp_celsius": Max("max_temp_celsius"),
        "min_temp_celsius": Min("min_temp_celsius"),
        "total_precipitation_mm": Sum("total_precipitation_mm"),
    }
    grains = F.lit(["city_month", "city", "month", "all"])
    aggregates = (
        daily.withColumn("month_start", F.trunc("observation_date", "month"))
        .cube("city_name", "month_start")
        .agg(
            grains[F.grouping_id().cast("int")].alias("grain"),
            F.count("*").alias("city_days"),
            F.count_if(F.col("total_precipitation_mm") >= WET_DAY_THRESHOLD_MM).alias(
                "wet_days"
            ),
            *build_metric_columns(daily, metrics),
        )
    )
    return aggregates.select(
        "grain", "city_name", "month_start", "city_days", "wet_days", *metrics
    )


def solar_days(cleaned: DataFrame) -> DataFrame:
    """Compute daily metrics by local solar date (UTC plus one hour per 15 degrees east).

    Far from Greenwich, UTC midnight splits the afternoon, so one hot day counts towards two dates.
    """
    utc_offset = F.make_dt_interval(hours=F.round(F.col("longitude") / 15).cast("int"))
    valid_readings = cleaned.filter(is_longitude("longitude"))
    daily = daily_model(
        valid_readings.withColumn("observed_at", F.col("observed_at") + utc_offset)
    )
    return daily.withColumnRenamed("observation_date", "local_date")


def trailing_week(daily: DataFrame) -> DataFrame:
    """Compute rolling metrics per city over each date and the six preceding calendar days."""
    metrics = {
        "week_avg_temp_celsius": Mean("avg_temp_celsius"),
        "week_max_temp_celsius": Max("max_temp_celsius"),
        "week_min_temp_celsius": Min("min_temp_celsius"),
        "week_precipitation_mm": Sum("total_precipitation_mm"),
    }
    week_window = Window.partitionBy(*CITY_KEY).orderBy("day").rangeBetween(-6, 0)
    return daily.withColumn("day", epoch_days("observation_date")).select(
        *CITY_DAY_KEY,
        F.count("*").over(week_window).alias("days_in_window"),
        *build_metric_columns(daily, metrics, week_window),
    )


def diurnal_profile(cleaned: DataFrame) -> DataFrame:
    """Compute each city's mean conditions by UTC hour of day."""
    mean_columns = {
        name: metric.column
        for name, metric in DAILY_METRICS.items()
        if isinstance(metric, Mean)
    }
    # A distinct count of dates would shuffle a row per date and hour, which is nearly every
    # reading. A bitmap combines 64 dates into one value before the shuffle.
    day = epoch_days("observed_at")
    hour = F.hour("observed_at").alias("utc_hour")
    partial_aggregates = cleaned.groupBy(*CITY_KEY, hour, F.floor(day / 64)).agg(
        F.count("*").alias("count"),
        F.bit_or(single_bit(F.pmod(day, F.lit(64)))).alias("days"),
        F.count_if(F.col("precipitation_mm") > 0).alias("wet"),
        *(
            F.sum(to_fixed_point(measure)).alias(measure)
            for measure in mean_columns.values()
        ),
    )
    return partial_aggregates.groupBy(*CITY_KEY, "utc_hour").agg(
        F.sum("count").alias("readings"),
        F.sum(F.bit_count("days")).alias("days_seen"),
        F.sum("wet").alias("wet_readings"),
        *(
            round_fixed_point(F.sum(measure), F.sum("count")).alias(name)
            for name, measure in mean_columns.items()
        ),
    )
