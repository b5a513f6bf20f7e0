"""DuckDB reference SQL for testing the streaming jobs' tables after all input is processed."""

from obsflow.functions.sql import difference, total
from obsflow.ingestion.sql import IS_FAULTY, MEASURE_LIST, RESPONSE_READINGS
from obsflow.plans.sql import city_stats_from_raw_sql, cleaned_readings_sql, daily_sql


def _latest_records_sql(condition: str) -> str:
    return f"""(
    FROM feed_records WHERE city_name IS NOT NULL AND observed_at IS NOT NULL AND {condition}
    QUALIFY row_number() OVER (
        PARTITION BY city_name, observed_at ORDER BY received_at DESC, record_id DESC) = 1
    )"""


LANDED_FILES_INGEST = f"""
SELECT response_id, run_at::DATE AS run_date, city_name, count(*) AS readings,
       min(observed_at) AS first_observed_at, max(observed_at) AS last_observed_at
FROM ({RESPONSE_READINGS}) GROUP BY ALL
"""

STREAM_DAILY_AGGREGATES = daily_sql(_latest_records_sql("true"))

STREAM_MART_REFRESH = f"""
WITH streamed AS {_latest_records_sql(f"NOT {IS_FAULTY}")}, merged AS (
    FROM raw_observations ANTI JOIN streamed USING (city_name, observed_at)
    UNION ALL BY NAME FROM streamed
)
{city_stats_from_raw_sql("merged")}
"""

STREAM_CURRENT_CONDITIONS = f"""
SELECT city_name, observed_at, received_at, record_id, {MEASURE_LIST}
FROM ({cleaned_readings_sql("feed_records")}) WHERE city_name IS NOT NULL AND observed_at <= received_at
QUALIFY row_number() OVER (
    PARTITION BY city_name ORDER BY observed_at DESC, received_at DESC, record_id DESC) = 1
"""

STREAM_DAY_COMPLETENESS = """
SELECT city_name, observed_at::DATE AS observation_date,
       count(DISTINCT hour(observed_at))::INT AS hours_measured, hours_measured = 24 AS is_complete
FROM feed_records
WHERE city_name IS NOT NULL AND temperature_celsius IS NOT NULL AND observed_at <= received_at
GROUP BY city_name, observation_date
"""

STREAM_QUALITY_COUNTS = """
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS records,
       count(*) FILTER (city_name IS NULL OR observed_at IS NULL) AS null_keys,
       count(*) FILTER (temperature_celsius IS NULL) AS null_temperatures,
       count(*) FILTER (relative_humidity_pct NOT BETWEEN 0 AND 100) AS bad_humidity,
       count(*) FILTER (precipitation_mm < 0) AS bad_precipitation,
       count(*) FILTER (wind_speed_kmh < 0) AS bad_wind
FROM (SELECT DISTINCT * FROM feed_records) GROUP BY hour_start
"""

STREAM_REQUEST_HEALTH = """
WITH placed AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, fetched_at)
              - to_minutes(unnest([0, 5])) AS window_start
    FROM (SELECT DISTINCT * FROM api_responses)
)
SELECT window_start, count(*) AS attempts, count(*) FILTER (http_status = 429) AS rate_limited,
       count(*) FILTER (http_status IS NULL) AS timeouts,
       count(*) FILTER (http_status NOT IN (200, 429)) AS other_errors,
       count(*) FILTER (attempt > 1) AS retries,
       (rate_limited + timeouts + other_errors)::DOUBLE / attempts AS error_share
FROM placed GROUP BY window_start
"""

STREAM_RAIN_EVENTS = f"""
WITH marked AS (
    SELECT *, observed_at - lag(observed_at) OVER (PARTITION BY city_name ORDER BY observed_at)
              <= INTERVAL 3 HOUR AS continues
    FROM raw_observations WHERE precipitation_mm > 0
), numbered AS (
    SELECT *, sum(if(continues, 0, 1)) OVER (PARTITION BY city_name ORDER BY observed_at) AS number
    FROM marked
)
SELECT city_name, min(observed_at) AS event_start, max(observed_at) AS event_end,
       count(*) AS readings, {total("precipitation_mm")} AS total_mm,
       max(precipitation_mm) AS peak_mm
FROM numbered GROUP BY city_name, number
"""

STREAM_SOURCE_DISAGREEMENT = f"""
WITH served AS (
    FROM ({RESPONSE_READINGS}) QUALIFY row_number() OVER (
        PARTITION BY city_name, observed_at
        ORDER BY run_at DESC, fetched_at DESC, response_id DESC, array_index DESC) = 1
)
SELECT city_name, observed_at, response_id, record_id,
       a.temperature_celsius AS api_celsius, f.temperature_celsius AS feed_celsius,
       {difference("f.temperature_celsius", "a.temperature_celsius")} AS difference_celsius
FROM served a JOIN {_latest_records_sql("temperature_celsius IS NOT NULL")} f
     USING (city_name, observed_at)
WHERE abs(difference_celsius) > 1
"""
