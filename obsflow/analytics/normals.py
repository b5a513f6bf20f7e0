"""Per-city climate normals, temperature trends and anomaly detection."""

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obsflow.catalog import CITY_KEY, CITY_DAY_KEY
from obsflow.functions.columns import all_of
from obsflow.functions.exact import from_fixed_point, to_fixed_point
from obsflow.functions.timestamps import epoch_days
from obsflow.operators.clipping import compute_sigma_clipped_stats
from obsflow.operators.smoothing import with_exponential_moving_average

# A city's metrics are treated as collinear if their correlation matrix has a smaller determinant.
_MIN_DETERMINANT = 1e-6


def clipped_normals(raw: DataFrame) -> DataFrame:
    """Compute each city's sigma-clipped temperature mean, standard deviation, min and max."""
    normals = compute_sigma_clipped_stats(raw, CITY_KEY, "temperature_celsius")
    return normals.withColumnsRenamed(
        {stat: f"{stat}_celsius" for stat in ("mean", "stddev", "min", "max")}
    )


def smoothed_temperature(daily: DataFrame, decay: float = 0.8) -> DataFrame:
    """Return each city's daily mean temperature with its exponential moving average."""
    daily_means = daily.select(*CITY_DAY_KEY, "avg_temp_celsius")
    return with_exponential_moving_average(
        daily_means,
        CITY_KEY,
        "observation_date",
        "avg_temp_celsius",
        decay,
        "smoothed_celsius",
    )


def temperature_trend(daily: DataFrame, min_days: int = 3) -> DataFrame:
    """Fit a least-squares line to each city's daily mean temperatures.

    The sums use integer-valued offsets from the city's first day and lowest mean, so a constant
    series has a slope of exactly zero regardless of row order.
    """
    day = epoch_days("observation_date").cast("double")
    scaled_temp = to_fixed_point("avg_temp_celsius")
    city_window = Window.partitionBy(*CITY_KEY)
    min_scaled_temp = F.min(scaled_temp).over(city_window)
    points = daily.withColumns(
        {"x": day - F.min(day).over(city_window), "y": scaled_temp - min_scaled_temp}
    )
    terms = {name: F.expr("*".join(name)) for name in ("x", "y", "xx", "xy", "yy")}
    sums = points.groupBy(*CITY_KEY).agg(
        F.count("*").alias("days_used"),
        F.min(scaled_temp).alias("lowest"),
        *(F.sum(term).alias(name) for name, term in terms.items()),
    )
    n = F.col("days_used")
    xx, xy, yy = (F.col(a + b) * n - F.col(a) * F.col(b) for a, b in ("xx", "xy", "yy"))
    slope = xy / xx
    intercept = F.col("lowest") + (F.col("y") - slope * F.col("x")) / n
    return sums.filter(n >= min_days).select(
        *CITY_KEY,
        n,
        from_fixed_point(slope).alias("slope_celsius_per_day"),
        from_fixed_point(intercept).alias("start_celsius"),
        F.try_divide(xy * xy, xx * yy).alias("r_squared"),
    )


def unusual_days(
    daily: DataFrame, min_days: int = 20, min_score: float = 3
) -> DataFrame:
    """Find days that are multivariate outliers for their city in temperature, humidity and wind.

    The ``score`` is the Mahalanobis distance under the city's sample covariance. Cities with fewer
    than ``min_days`` days, a constant metric or collinear metrics are skipped.
    """
    metrics = ("avg_temp_celsius", "avg_relative_humidity_pct", "avg_wind_speed_kmh")
    city_window = Window.partitionBy(*CITY_KEY)
    has_variance = all_of(
        F.min(name).over(city_window) < F.max(name).over(city_window)
        for name in metrics
    )
    z_scores = (
        F.try_divide(
            F.col(name) - F.avg(name).over(city_window),
            F.stddev_samp(name).over(city_window),
        )
        for name in metrics
    )
    correlations = (
        F.covar_samp(F.col("z")[i], F.col("z")[j]).over(city_window)
        for i, j in combinations(range(3), 2)
    )
    fitted = (
        daily.withColumn(
            "fits", (F.count("*").over(city_window) >= min_days) & has_variance
        )
        .withColumn("z", F.array(*z_scores))
        .filter("fits")
        .withColumn("r", F.array(*correlations))
    )
    # Compute z' R^-1 z, using cofactors to invert the 3 x 3 correlation matrix.
    (t, h, w), (th, tw, hw) = (
        [F.col(name)[i] for i in range(3)] for name in ("z", "r")
    )
    determinant = 1 + 2 * th * tw * hw - th * th - tw * tw - hw * hw
    squared_terms = (
        (1 - hw * hw) * t * t + (1 - tw * tw) * h * h + (1 - th * th) * w * w
    )
    cross_terms = (
        (tw * hw - th) * t * h + (th * hw - tw) * t * w + (th * tw - hw) * h * w
    )
    score = F.when(
        determinant >= _MIN_DETERMINANT,
        F.sqrt((squared_terms + 2 * cross_terms) / determinant),
    )
    scored = fitted.select(*CITY_DAY_KEY, *metrics, score.alias("score"))
    return scored.filter(F.col("score") > min_score)
