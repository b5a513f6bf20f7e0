"""Monthly climate indices used in energy, agriculture and climate reporting."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obsflow.analytics.periods import WET_DAY_THRESHOLD_MM
from obsflow.catalog import CITY_KEY
from obsflow.functions.exact import exact_sum

# Base daily mean temperatures for heating/cooling degree days and for growing degree days.
COMFORT_BASE_CELSIUS = 18
GROWING_BASE_CELSIUS = 10


def monthly_indices(daily: DataFrame) -> DataFrame:
    """Compute degree days, threshold day counts and the longest dry spell per city and month.

    A dry spell is a run of consecutive dry days within the month; a date without readings ends it.
    """
    avg_temp, max_temp, min_temp = (
        F.col(f"{stat}_temp_celsius") for stat in ("avg", "max", "min")
    )
    threshold_days = {
        "frost_days": min_temp < 0,
        "ice_days": max_temp < 0,
        "summer_days": max_temp > 25,
        "tropical_nights": min_temp > 20,
    }
    degree_days = {
        "heating_degree_days": COMFORT_BASE_CELSIUS - avg_temp,
        "cooling_degree_days": avg_temp - COMFORT_BASE_CELSIUS,
        "growing_degree_days": avg_temp - GROWING_BASE_CELSIUS,
    }
    return (
        daily.withColumn("month_start", F.trunc("observation_date", "month"))
        .withColumn("dry_so_far", _consecutive_dry_days())
        .groupBy(*CITY_KEY, "month_start")
        .agg(
            F.count("*").alias("days_seen"),
            *(
                exact_sum(F.greatest(delta, F.lit(0))).alias(name)
                for name, delta in degree_days.items()
            ),
            *(
                F.count_if(condition).alias(name)
                for name, condition in threshold_days.items()
            ),
            F.max("dry_so_far").alias("longest_dry_spell"),
        )
    )


def _consecutive_dry_days() -> Column:
    day = F.col("observation_date")
    precipitation = F.col("total_precipitation_mm")
    month_to_date_window = Window.partitionBy(*CITY_KEY, "month_start").orderBy(day)
    dry_day = F.when(precipitation < WET_DAY_THRESHOLD_MM, day)
    follows_dry_day = (
        F.lag(dry_day).over(month_to_date_window).eqNullSafe(F.date_sub(day, 1))
    )
    spell_start = F.max(F.when(~follows_dry_day, day)).over(month_to_date_window)
    return F.zeroifnull(F.datediff(dry_day, spell_start) + 1)
