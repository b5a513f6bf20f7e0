"""DuckDB reference queries for the data quality checks and audits, used by the tests."""

from obsflow.functions.sql import to_hundredths, difference, mean, rounded
from obsflow.operators.checks import NOT_NULL, UNIQUE, Check
from obsflow.plans import sql as layers
from obsflow.quality.suite import CHECKS

VALID_READINGS = "(FROM raw_observations WHERE temperature_celsius IS NOT NULL)"


def _check_result_sql(check: Check) -> str:
    column = check.column_name
    if check.check_kind == NOT_NULL:
        failure_clause = f"{column} IS NULL"
    elif check.check_kind == UNIQUE:
        failure_clause = f"{column} IS NOT NULL GROUP BY {column} HAVING count(*) > 1"
    elif check.max_value is None:
        failure_clause = f"{column} < {check.min_value}"
    else:
        failure_clause = f"{column} NOT BETWEEN {check.min_value} AND {check.max_value}"
    return f"""
    SELECT '{check.table_name}' AS table_name, '{column}' AS column_name,
           '{check.check_kind}' AS check_kind, count(*) AS failures, count(*) = 0 AS passed
    FROM (SELECT 1 FROM {check.table_name} WHERE {failure_clause})
    """


QUALITY_SUITE = f"""
WITH staging_build AS ({layers.STAGING_BUILD}), daily_aggregates AS ({layers.DAILY_AGGREGATES}),
     city_stats AS ({layers.CITY_STATS}), extreme_days AS ({layers.EXTREME_DAYS})
{" UNION ALL ".join(map(_check_result_sql, CHECKS))}
"""


def _cells(table: str, row_id_col: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, {row_id_col} AS row_id, city_name, observed_at,
           unnest(json_keys(to_json(t))) AS column_name, unnest(to_json(t) ->> '$.*') AS content
    FROM {table} t
    """


# Defines the CTEs "rules" (each rule with a usable flag) and "failing" (cells that violate a rule).
_RULES_APPLIED = f"""
known_columns AS (
    SELECT 'raw_observations' AS table_name, * FROM (DESCRIBE raw_observations)
    UNION ALL SELECT 'feed_records', * FROM (DESCRIBE feed_records)
), rules AS (
    SELECT r.*, column_type IS NOT NULL AND (check_kind IN ('not_null', 'unique')
                OR check_kind = 'accepted_range' AND column_type IN ('BIGINT', 'DOUBLE')) AS usable
    FROM quality_rules r LEFT JOIN known_columns USING (table_name, column_name)
), cells AS (
    SELECT *, count(content) OVER (PARTITION BY table_name, column_name, content) AS occurrences
    FROM ({_cells("raw_observations", "id")} UNION ALL {_cells("feed_records", "record_id")})
), failing AS (
    SELECT * FROM cells JOIN rules USING (table_name, column_name)
    WHERE usable AND CASE check_kind
        WHEN 'not_null' THEN content IS NULL
        WHEN 'unique' THEN occurrences > 1
        ELSE try_cast(content AS DOUBLE) < min_value OR try_cast(content AS DOUBLE) > max_value END
)"""

RULE_CHECKS = f"""
WITH {_RULES_APPLIED}, counted AS (
    SELECT rule_id, if(check_kind = 'unique', count(DISTINCT content), count(*)) AS found
    FROM failing GROUP BY rule_id, check_kind
)
SELECT rule_id, table_name, column_name, check_kind,
       if(usable, coalesce(found, 0), NULL) AS failures,
       CASE WHEN NOT usable THEN 'error' WHEN found IS NULL THEN 'pass' ELSE 'fail' END AS status
FROM rules LEFT JOIN counted USING (rule_id)
"""

RULE_FAILING_ROWS = f"""
WITH {_RULES_APPLIED}
SELECT DISTINCT rule_id, row_id, table_name, column_name, city_name, observed_at FROM failing
"""

SOURCE_FRESHNESS = f"""
WITH latest AS (
    SELECT city_name, city_name IN (SELECT city_name FROM cities) AS is_listed,
           count(id) AS readings, max(observed_at) AS last_observed_at,
           max(ingested_at) AS last_ingested_at
    FROM (SELECT city_name FROM cities UNION SELECT city_name FROM raw_observations)
    LEFT JOIN {VALID_READINGS} USING (city_name) GROUP BY city_name
)
SELECT *, (max(last_observed_at::DATE) OVER () - last_observed_at::DATE)::INT AS days_behind,
       CASE WHEN readings = 0 THEN 'no_data' WHEN days_behind <= 1 THEN 'current'
            ELSE 'behind' END AS status
FROM latest
"""

COORDINATE_DRIFT = """
SELECT r.city_name, min(observed_at) AS first_observed_at, max(observed_at) AS last_observed_at,
       r.latitude, r.longitude, count(*) AS readings,
       c.latitude AS listed_latitude, c.longitude AS listed_longitude,
       CASE WHEN c.city_name IS NULL THEN 'unlisted'
            WHEN r.latitude = c.latitude AND r.longitude = c.longitude THEN 'same'
            ELSE 'differs' END AS status
FROM raw_observations r LEFT JOIN cities c ON r.city_name = c.city_name GROUP BY ALL
"""

CITY_NAME_VARIANTS = """
SELECT city_name, nfc_normalize(lower(trim(city_name, ' '))) AS folded_name,
       count(*) OVER (PARTITION BY folded_name) AS spellings,
       (SELECT count(*) FROM raw_observations r WHERE r.city_name = n.city_name) AS raw_readings,
       city_name IN (SELECT city_name FROM cities) AS is_listed
FROM (
    SELECT city_name FROM cities UNION SELECT city_name FROM raw_observations
    UNION SELECT city_name FROM feed_records WHERE city_name IS NOT NULL
) n QUALIFY spellings > 1
"""

DEFAULT_FILL_BIAS = " UNION ALL ".join(
    f"""
    SELECT city_name, '{measure}' AS measure, count(*) AS readings,
           count(*) - count({measure}) AS filled, {mean(measure)} AS mean_reported,
           {mean(f"coalesce({measure}, {default})")} AS mean_filled
    FROM {VALID_READINGS} GROUP BY city_name
    """
    for measure, default in (
        ("apparent_temperature", "temperature_celsius"),
        ("relative_humidity_pct", "0"),
        ("precipitation_mm", "0"),
        ("wind_speed_kmh", "0"),
    )
)

# An hourly grid per city, as-of joined to the nearest observed hour on each side (inclusive).
_ALL_HOURS = f"""
WITH covered AS (
    SELECT city_name, date_trunc('hour', observed_at) AS hour_start, count(*) AS readings,
           {mean("temperature_celsius")} AS mean
    FROM {VALID_READINGS} GROUP BY ALL
), grid AS (
    SELECT city_name,
           unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM covered GROUP BY city_name
)
SELECT g.*, a.readings, a.mean AS mean_before, b.mean AS mean_after,
       date_diff('hour', a.hour_start, g.hour_start) AS hours_since,
       date_diff('hour', g.hour_start, b.hour_start) AS hours_until
FROM grid g
ASOF JOIN covered a ON g.city_name = a.city_name AND g.hour_start >= a.hour_start
ASOF JOIN covered b ON g.city_name = b.city_name AND g.hour_start <= b.hour_start
"""

HOURLY_GAPS = f"""
SELECT city_name, hour_start AS gap_start, hour_start + to_hours(hours_until) AS gap_end,
       hours_until AS missing_hours
FROM ({_ALL_HOURS}) WHERE hours_since = 1
"""

_ON_THE_LINE = rounded(
    f"{to_hundredths('mean_before')} * hours_until + {to_hundredths('mean_after')} * hours_since",
    "hours_since + hours_until",
)

HOURLY_GRID_FILL = f"""
SELECT city_name, hour_start, if(origin = 'observed', readings, 0) AS readings,
       CASE origin WHEN 'observed' THEN mean_before WHEN 'interpolated' THEN {_ON_THE_LINE} END
           AS temperature_celsius,
       origin
FROM (
    SELECT *, CASE WHEN hours_since = 0 THEN 'observed'
                   WHEN hours_since + hours_until <= 7 THEN 'interpolated'
                   ELSE 'missing' END AS origin
    FROM ({_ALL_HOURS})
)
"""

_RISE = difference("temperature_celsius", "previous_celsius")
_FALL = difference("temperature_celsius", "next_celsius")

TEMPERATURE_SPIKES = f"""
SELECT * FROM (
    SELECT id, city_name, observed_at, temperature_celsius,
           lag(temperature_celsius) OVER w AS previous_celsius,
           lead(temperature_celsius) OVER w AS next_celsius
    FROM {VALID_READINGS} WINDOW w AS (PARTITION BY city_name ORDER BY observed_at)
    QUALIFY observed_at - lag(observed_at) OVER w <= INTERVAL 2 HOUR
        AND lead(observed_at) OVER w - observed_at <= INTERVAL 2 HOUR
) WHERE {_RISE} > 10 AND {_FALL} > 10 OR {_RISE} < -10 AND {_FALL} < -10
"""

STUCK_SENSOR_RUNS = f"""
WITH marked AS (
    SELECT *, temperature_celsius = lag(temperature_celsius) OVER w
              AND observed_at - lag(observed_at) OVER w <= INTERVAL 1 HOUR AS continues
    FROM {VALID_READINGS} WINDOW w AS (PARTITION BY city_name ORDER BY observed_at)
), numbered AS (
    SELECT *, sum(if(continues, 0, 1)) OVER (PARTITION BY city_name ORDER BY observed_at) AS run
    FROM marked
)
SELECT city_name, min(observed_at) AS run_start, max(observed_at) AS run_end,
       count(*) AS readings, min(temperature_celsius) AS temperature_celsius
FROM numbered GROUP BY city_name, run HAVING run_end - run_start >= INTERVAL 5 HOUR
"""
