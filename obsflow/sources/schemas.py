"""Declared schemas of the input tables. All timestamps are UTC, stored without a time zone."""

READING_KEY = ("city_name", "observed_at")
COORDINATES = ("latitude", "longitude")
MEASURES = (
    "temperature_celsius",
    "apparent_temperature",
    "relative_humidity_pct",
    "precipitation_mm",
    "wind_speed_kmh",
)

# The longest city name, in Unicode code points, that the raw table accepts.
MAX_NAME_LENGTH = 100

SCHEMAS = {
    "cities": "city_name string, latitude double, longitude double",
    "api_responses": """
        response_id bigint, request_id bigint, run_at timestamp_ntz, city_name string,
        past_days int, attempt int, fetched_at timestamp_ntz, http_status int, body string
    """,
    "feed_records": """
        record_id bigint, batch_id bigint, received_at timestamp_ntz,
        city_name string, latitude double, longitude double, observed_at timestamp_ntz,
        temperature_celsius double, apparent_temperature double, relative_humidity_pct double,
        precipitation_mm double, wind_speed_kmh double
    """,
    "raw_observations": """
        id bigint, city_name string, latitude double, longitude double, observed_at timestamp_ntz,
        temperature_celsius double, apparent_temperature double, relative_humidity_pct double,
        precipitation_mm double, wind_speed_kmh double, ingested_at timestamp_ntz
    """,
    "legacy_observations": """
        id bigint, city_name string, latitude double, longitude double, observed_at timestamp_ntz,
        temperature_celsius double, precipitation_mm double, wind_speed_kmh double,
        ingested_at timestamp_ntz
    """,
    "city_stats_history": """
        scd_id string, city_name string,
        days_tracked bigint, tracking_start_date date, tracking_end_date date,
        avg_temp_celsius decimal(18,2),
        all_time_max_temp_celsius decimal(18,2), all_time_min_temp_celsius decimal(18,2),
        temp_range_celsius decimal(18,2), avg_apparent_temp_celsius decimal(18,2),
        all_time_max_apparent_temp_celsius decimal(18,2),
        all_time_min_apparent_temp_celsius decimal(18,2),
        avg_relative_humidity_pct decimal(18,2), total_precipitation_mm decimal(18,2),
        avg_wind_speed_kmh decimal(18,2),
        updated_at timestamp_ntz, valid_from timestamp_ntz, valid_to timestamp_ntz
    """,
    "stat_lookups": "lookup_id bigint, city_name string, as_of timestamp_ntz",
    "quality_rules": """
        rule_id bigint, table_name string, column_name string, check_kind string,
        min_value double, max_value double
    """,
    "events": "event_type string, ts timestamp_ntz, value double",
    "lineitem": """
        l_suppkey bigint, l_shipdate timestamp_ntz, l_extendedprice double, l_quantity double
    """,
}
