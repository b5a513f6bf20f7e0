"""DuckDB reference SQL for the expected contents of each layer after each job, used in tests."""

from obsflow.functions.sql import difference, mean, total
from obsflow.ingestion.sql import ACCEPTED_RECORDS, RAW_AFTER_FEED, RAW_AFTER_RESPONSES


def cleaned_readings_sql(readings: str) -> str:
    """Return SQL that keeps readings with a temperature and fills nulls in the other measures."""
    return f"""
    SELECT * REPLACE (coalesce(apparent_temperature, temperature_celsius) AS apparent_temperature,
                      coalesce(relative_humidity_pct, 0) AS relative_humidity_pct,
                      coalesce(precipitation_mm, 0) AS precipitation_mm,
                      coalesce(wind_speed_kmh, 0) AS wind_speed_kmh)
    FROM {readings} WHERE temperature_celsius IS NOT NULL
    """


def staging_sql(raw: str) -> str:
    """Return SQL for a full build of staging."""
    return f"""
    SELECT id AS observation_id, city_name, latitude, longitude, observed_at, temperature_celsius,
           apparent_temperature, relative_humidity_pct, precipitation_mm, wind_speed_kmh,
           ingested_at
    FROM ({cleaned_readings_sql(raw)})
    """


def daily_sql(readings: str) -> str:
    """Return SQL for a full build of the daily table from raw or staged readings."""
    return f"""
    SELECT city_name, observed_at::DATE AS observation_date,
           {mean("temperature_celsius")} AS avg_temp_celsius,
           max(temperature_celsius) AS max_temp_celsius,
           min(temperature_celsius) AS min_temp_celsius,
           {mean("apparent_temperature")} AS avg_apparent_temp_celsius,
           max(apparent_temperature) AS max_apparent_temp_celsius,
           min(apparent_temperature) AS min_apparent_temp_celsius,
           {mean("relative_humidity_pct")} AS avg_relative_humidity_pct,
           {total("precipitation_mm")} AS total_precipitation_mm,
           {mean("wind_speed_kmh")} AS avg_wind_speed_kmh,
           count(*) AS hourly_readings
    FROM ({cleaned_readings_sql(readings)}) GROUP BY city_name, observation_date
    """


# The thirteen lifetime statistics, as aggregates over a daily table aliased as "d".
LIFETIME_AGGREGATES = f"""
    count(DISTINCT d.observation_date) AS days_tracked,
    min(d.observation_date) AS tracking_start_date,
    max(d.observation_date) AS tracking_end_date,
    {mean("d.avg_temp_celsius")} AS avg_temp_celsius,
    max(d.max_temp_celsius) AS all_time_max_temp_celsius,
    min(d.min_temp_celsius) AS all_time_min_temp_celsius,
    {difference("max(d.max_temp_celsius)", "min(d.min_temp_celsius)")} AS temp_range_celsius,
    {mean("d.avg_apparent_temp_celsius")} AS avg_apparent_temp_celsius,
    max(d.max_apparent_temp_celsius) AS all_time_max_apparent_temp_celsius,
    min(d.min_apparent_temp_celsius) AS all_time_min_apparent_temp_celsius,
    {mean("d.avg_relative_humidity_pct")} AS avg_relative_humidity_pct,
    {total("d.total_precipitation_mm")} AS total_precipitation_mm,
    {mean("d.avg_wind_speed_kmh")} AS avg_wind_speed_kmh
"""


def city_stats_sql(daily: str) -> str:
    """Return SQL that builds the city mart from a daily table."""
    return f"SELECT city_name, {LIFETIME_AGGREGATES} FROM {daily} d GROUP BY city_name"


def city_stats_from_raw_sql(raw: str) -> str:
    """Return SQL that builds the city mart from raw readings."""
    return city_stats_sql(f"({daily_sql(raw)})")


def extreme_days_sql(daily: str) -> str:
    """Return SQL that builds the extreme-days mart from a daily table."""
    return f"""
    SELECT * EXCLUDE (avg_temp_celsius, avg_apparent_temp_celsius, hourly_readings),
           rank() OVER (w ORDER BY max_temp_celsius DESC) AS hottest_rank,
           rank() OVER (w ORDER BY min_temp_celsius) AS coldest_rank,
           rank() OVER (w ORDER BY total_precipitation_mm DESC) AS wettest_rank,
           rank() OVER (w ORDER BY avg_relative_humidity_pct DESC) AS most_humid_rank,
           rank() OVER (w ORDER BY avg_wind_speed_kmh DESC) AS windiest_rank,
           true AS is_notable_day
    FROM {daily} WINDOW w AS (PARTITION BY city_name)
    QUALIFY least(hottest_rank, coldest_rank, wettest_rank, most_humid_rank, windiest_rank) <= 5
    """


def incremental_staging_sql(staging: str, raw: str) -> str:
    """Return SQL for the staging table after an incremental run."""
    return f"""
    SELECT * EXCLUDE (age) FROM (
        SELECT *, 1 AS age FROM {staging}
        UNION ALL
        SELECT *, 0 FROM ({staging_sql(raw)})
        WHERE ingested_at > (SELECT max(ingested_at) FROM {staging})
           OR (SELECT max(ingested_at) FROM {staging}) IS NULL
    ) QUALIFY age = min(age) OVER (PARTITION BY observation_id)
    """


def incremental_daily_sql(daily: str, staging: str) -> str:
    """Return SQL for the daily table after an incremental run."""
    return f"""
    SELECT * EXCLUDE (age) FROM (
        SELECT *, 1 AS age FROM {daily}
        UNION ALL
        SELECT *, 0 FROM ({daily_sql(staging)})
        WHERE coalesce((SELECT max(observation_date) FROM {daily}) - observation_date <= 1, true)
    ) QUALIFY age = min(age) OVER (PARTITION BY city_name, observation_date)
    """


STAGING_BUILD = staging_sql("raw_observations")
DAILY_AGGREGATES = daily_sql("raw_observations")
CITY_STATS = city_stats_from_raw_sql("raw_observations")
EXTREME_DAYS = extreme_days_sql(f"({DAILY_AGGREGATES})")


def _layers_after_load_sql(load_sql: str) -> str:
    return f"""
    WITH first_staging AS ({STAGING_BUILD}), first_daily AS ({DAILY_AGGREGATES}),
         loaded AS ({load_sql}),
         staging AS ({incremental_staging_sql("first_staging", "loaded")}),
         daily AS ({incremental_daily_sql("first_daily", "staging")})
    """


STAGING_AFTER_FEED = f"{_layers_after_load_sql(RAW_AFTER_FEED)} SELECT * FROM staging"
DAILY_INCREMENTAL = f"{_layers_after_load_sql(RAW_AFTER_FEED)} SELECT * FROM daily"
TRANSFORM_RUN = f"{_layers_after_load_sql(RAW_AFTER_FEED)} {extreme_days_sql('daily')}"
TRANSFORM_FULL_REFRESH = city_stats_from_raw_sql(f"({RAW_AFTER_FEED})")
SCHEDULED_RUN_RESTART = (
    f"{_layers_after_load_sql(RAW_AFTER_RESPONSES)} SELECT * FROM daily"
)

INCREMENTAL_DRIFT = f"""
{_layers_after_load_sql(RAW_AFTER_FEED)}, rebuilt AS ({daily_sql("loaded")})
SELECT city_name, observation_date,
       CASE WHEN k.city_name IS NULL THEN 'missing' WHEN r.city_name IS NULL THEN 'extra'
            ELSE 'stale' END AS drift,
       k.hourly_readings AS kept_readings, r.hourly_readings AS rebuilt_readings,
       k.avg_temp_celsius AS kept_avg_temp_celsius, r.avg_temp_celsius AS rebuilt_avg_temp_celsius,
       k.total_precipitation_mm AS kept_precipitation_mm,
       r.total_precipitation_mm AS rebuilt_precipitation_mm
FROM (FROM daily EXCEPT FROM rebuilt) k
FULL JOIN (FROM rebuilt EXCEPT FROM daily) r USING (city_name, observation_date)
"""

LAYER_RECONCILIATION = f"""
{_layers_after_load_sql(RAW_AFTER_FEED)},
wanted AS (SELECT * EXCLUDE (ingested_at), observed_at::DATE AS day FROM ({staging_sql("loaded")})),
held AS (SELECT * EXCLUDE (ingested_at), observed_at::DATE AS day FROM staging),
differing AS ((FROM wanted EXCEPT FROM held) UNION (FROM held EXCEPT FROM wanted)),
counted AS (
    SELECT day, 1 AS valid FROM wanted
    UNION ALL BY NAME SELECT day, 1 AS staged FROM held
    UNION ALL BY NAME SELECT observation_date AS day, hourly_readings FROM daily
)
SELECT day AS observation_date, count(valid) AS valid_readings, count(staged) AS staged_readings,
       coalesce(sum(hourly_readings), 0)::BIGINT AS summarised_readings,
       CASE WHEN day IN (SELECT day FROM differing) THEN 'staging'
            WHEN staged_readings <> summarised_readings THEN 'daily' END AS lagging_layer
FROM counted GROUP BY day
"""

LATE_DAY_REPAIR = f"""
SELECT *, EXISTS (
    FROM ({ACCEPTED_RECORDS}) a
    WHERE a.city_name = d.city_name AND a.observed_at::DATE = d.observation_date
) AS recomputed
FROM ({daily_sql(f"({RAW_AFTER_FEED})")}) d
"""
