"""What the ingestion queries return, stated in DuckDB SQL for the tests."""

from obsflow.functions.sql import mean
from obsflow.sources.responses import HOURLY_ARRAYS
from obsflow.sources.schemas import MEASURES

MEASURE_LIST = ", ".join(MEASURES)

_MISSHAPEN_ARRAY = " OR ".join(
    [f"json_type(doc, '$.hourly.{name}') <> 'ARRAY'" for name in HOURLY_ARRAYS]
    + [
        f"list_has_any(json_type(doc, '$.hourly.{name}[*]'), "
        "['VARCHAR', 'BOOLEAN', 'ARRAY', 'OBJECT'])"
        for name in HOURLY_ARRAYS
        if name != "time"
    ]
)
_ARRAYS = ", ".join(f"doc ->> '$.hourly.{name}[*]' AS {name}" for name in HOURLY_ARRAYS)

# Defines "parsed", each response once with its reason, and "readings".
_PARSING = rf"""
documents AS (
    SELECT DISTINCT *, if(json_valid(body), body, NULL) AS doc FROM api_responses
), shaped AS (
    SELECT *, {_ARRAYS},
           CASE WHEN http_status IS NULL THEN 'no_answer'
                WHEN http_status = 429 THEN 'rate_limited'
                WHEN http_status <> 200 THEN 'http_error'
                WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed_json'
                WHEN json_type(doc, '$.hourly') <> 'OBJECT' OR {_MISSHAPEN_ARRAY} THEN 'bad_shape'
           END AS fault
    FROM documents
), positions AS (
    SELECT response_id, generate_subscripts(time, 1) - 1 AS array_index,
           least({", ".join(f"len({name})" for name in HOURLY_ARRAYS)}) AS shortest,
           {", ".join(f"unnest({name}) AS {name}_text" for name in HOURLY_ARRAYS)}
    FROM shaped WHERE fault IS NULL
), remaining AS (
    SELECT *, if(regexp_full_match(time_text, '\d{{4}}-\d\d-\d\dT\d\d:\d\d(:\d\d)?'),
                 try_strptime(time_text, ['%Y-%m-%dT%H:%M', '%Y-%m-%dT%H:%M:%S']),
                 NULL) AS observed_at
    FROM positions WHERE array_index < shortest AND temperature_2m_text IS NOT NULL
), parsed AS (
    SELECT response_id, request_id, run_at, fetched_at, city_name, http_status,
           coalesce(fault, if(
               response_id IN (SELECT response_id FROM remaining WHERE observed_at IS NULL),
               'bad_time', NULL)) AS reason
    FROM shaped
), readings AS (
    SELECT response_id, array_index::INT AS array_index, city_name, run_at, fetched_at, observed_at,
           temperature_2m_text::DOUBLE AS temperature_celsius,
           coalesce(nullif(apparent_temperature_text::DOUBLE, 0), temperature_celsius)
               AS apparent_temperature,
           coalesce(relative_humidity_2m_text::DOUBLE, 0) AS relative_humidity_pct,
           coalesce(precipitation_text::DOUBLE, 0) AS precipitation_mm,
           coalesce(wind_speed_10m_text::DOUBLE, 0) AS wind_speed_kmh
    FROM remaining JOIN parsed USING (response_id) WHERE reason IS NULL
)"""

# Also defines "screened", whose reason takes the city list into account.
_SCREENING = f"""{_PARSING}, screened AS (
    SELECT p.* EXCLUDE (reason), c.latitude, c.longitude,
           CASE WHEN p.reason IS NOT NULL THEN p.reason
                WHEN c.city_name IS NULL THEN 'unlisted_city'
                WHEN c.latitude IS NULL OR c.longitude IS NULL OR length(c.city_name) > 100
                THEN 'bad_city'
           END AS reason
    FROM parsed p LEFT JOIN cities c ON p.city_name = c.city_name
)"""

RESPONSE_READINGS = f"WITH {_PARSING} SELECT * FROM readings"

RESPONSE_QUARANTINE = f"""
WITH {_SCREENING}
SELECT response_id, request_id, run_at, city_name, http_status, reason
FROM screened WHERE reason IS NOT NULL
"""

INGEST_CITY_METRICS = f"""
WITH {_PARSING}
SELECT city_name, count(*) AS api_requests, count(*) FILTER (http_status = 429) AS api_errors,
       (SELECT count(*) FROM readings r WHERE r.city_name = p.city_name) AS observations_fetched
FROM parsed p GROUP BY city_name
"""

INGEST_RUN_METRICS = f"""
WITH {_SCREENING}, per_request AS (
    SELECT run_at, count(*) AS attempts, bool_or(reason IS NULL) AS loads
    FROM screened GROUP BY run_at, request_id
), loaded AS (
    SELECT * FROM readings
    WHERE response_id IN (SELECT response_id FROM screened WHERE reason IS NULL)
)
SELECT run_at, count(*) AS requests, count(*) FILTER (attempts > 1) AS retried_requests,
       count(*) FILTER (NOT loads) AS failed_requests,
       (SELECT count(*) FROM loaded l WHERE l.run_at = r.run_at) AS rows_loaded,
       (SELECT count(DISTINCT (city_name, observed_at)) FROM loaded l WHERE l.run_at = r.run_at)
           AS distinct_readings
FROM per_request r GROUP BY run_at
"""

IS_FAULTY = """(city_name IS NULL OR length(city_name) > 100
    OR latitude IS NULL OR longitude IS NULL OR observed_at IS NULL)"""

ACCEPTED_RECORDS = f"""
SELECT DISTINCT * FROM feed_records
WHERE batch_id NOT IN (SELECT batch_id FROM feed_records WHERE {IS_FAULTY})
"""

API_DELIVERIES = f"""
WITH {_SCREENING}
SELECT r.city_name, latitude, longitude, observed_at, {MEASURE_LIST},
       r.run_at AS ingested_at, 'api' AS last_source,
       [epoch_us(r.run_at), 0, epoch_us(r.fetched_at), response_id, array_index] AS arrival
FROM readings r JOIN screened USING (response_id) WHERE reason IS NULL
"""

FEED_DELIVERIES = f"""
SELECT city_name, latitude, longitude, observed_at, {MEASURE_LIST},
       received_at AS ingested_at, 'feed' AS last_source,
       [epoch_us(received_at), 1, record_id] AS arrival
FROM ({ACCEPTED_RECORDS})
"""


def upsert_readings(stored: str, deliveries: str) -> str:
    """A raw table after a load, with ``last_source``. New ids are one of many valid choices."""
    updates = ", ".join(
        f"if(c.city_name IS NULL, s.{name}, c.{name}) AS {name}"
        for name in (*MEASURES, "ingested_at")
    )
    return f"""
    SELECT coalesce(s.id, coalesce(max(s.id) OVER (), 0)
                          + row_number() OVER (ORDER BY city_name, observed_at)) AS id,
           city_name, coalesce(s.latitude, c.latitude) AS latitude,
           coalesce(s.longitude, c.longitude) AS longitude, observed_at, {updates},
           coalesce(c.last_source, 'stored') AS last_source
    FROM {stored} s FULL JOIN (
        SELECT * REPLACE (first(latitude) OVER w AS latitude, first(longitude) OVER w AS longitude)
        FROM ({deliveries})
        WINDOW w AS (PARTITION BY city_name, observed_at ORDER BY arrival)
        QUALIFY lead(arrival) OVER w IS NULL
    ) c USING (city_name, observed_at)
    """


RAW_AFTER_RESPONSES = upsert_readings("raw_observations", API_DELIVERIES)
RAW_AFTER_FEED = upsert_readings("raw_observations", FEED_DELIVERIES)
RAW_AFTER_BOTH = upsert_readings(
    "raw_observations", f"({API_DELIVERIES}) UNION ALL {FEED_DELIVERIES}"
)
RAW_FROM_RESPONSES = upsert_readings("(FROM raw_observations LIMIT 0)", API_DELIVERIES)
LEGACY_AFTER_FEED = upsert_readings(
    "(FROM legacy_observations UNION ALL BY NAME (FROM raw_observations LIMIT 0))",
    FEED_DELIVERIES,
)

LOOKBACK_EXTRACT = f"""
SELECT city_name, c.latitude, c.longitude, observed_at, {MEASURE_LIST},
       observed_at > ingested_at AS is_forecast
FROM raw_observations JOIN cities c USING (city_name)
WHERE (SELECT max(ingested_at)::DATE FROM raw_observations) - observed_at::DATE BETWEEN 0 AND 7
"""

CITY_LIST_VALIDATION = """
SELECT city_name, city_name = '' AS empty_name, length(city_name) > 100 AS long_name,
       coalesce(abs(latitude) > 90, true) AS bad_latitude,
       coalesce(abs(longitude) > 180, true) AS bad_longitude,
       NOT (empty_name OR long_name OR bad_latitude OR bad_longitude) AS is_valid
FROM cities
"""

FEED_LATEST_RECORDS = f"""
SELECT city_name, observed_at, record_id, received_at, {MEASURE_LIST},
       count(*) OVER w AS deliveries, count(DISTINCT record_id) OVER w AS versions
FROM feed_records WHERE city_name IS NOT NULL AND observed_at IS NOT NULL
WINDOW w AS (PARTITION BY city_name, observed_at)
QUALIFY row_number() OVER (w ORDER BY received_at DESC, record_id DESC) = 1
"""

FEED_REJECTED_BATCHES = f"""
SELECT batch_id, count(*) AS records, count(*) FILTER {IS_FAULTY} AS bad_records,
       count(*) FILTER (city_name IS NULL) AS null_names,
       count(*) FILTER (length(city_name) > 100) AS long_names,
       count(*) FILTER (latitude IS NULL OR longitude IS NULL) AS null_coordinates,
       count(*) FILTER (observed_at IS NULL) AS null_times
FROM (SELECT DISTINCT * FROM feed_records) GROUP BY batch_id HAVING bad_records > 0
"""

SURROGATE_IDS = f"""
SELECT city_name, observed_at, record_id AS first_record_id,
       (SELECT coalesce(max(id), 0) FROM raw_observations)
           + row_number() OVER (ORDER BY received_at, record_id) AS id
FROM (
    SELECT * FROM ({ACCEPTED_RECORDS}) ANTI JOIN raw_observations USING (city_name, observed_at)
    QUALIFY row_number() OVER (
        PARTITION BY city_name, observed_at ORDER BY received_at, record_id) = 1
)
"""

UPSERT_CHANGE_COUNTS = f"""
WITH writes AS (
    SELECT received_at, [{MEASURE_LIST}] AS written, lag([{MEASURE_LIST}]) OVER (
        PARTITION BY city_name, observed_at ORDER BY received_at NULLS FIRST, record_id) AS held
    FROM (FROM raw_observations UNION ALL BY NAME {ACCEPTED_RECORDS})
)
SELECT received_at::DATE AS load_date, count(*) AS attempted,
       count(*) FILTER (held IS NULL) AS inserted,
       count(held) FILTER (held IS DISTINCT FROM written) AS changed,
       count(held) FILTER (held IS NOT DISTINCT FROM written) AS unchanged
FROM writes WHERE received_at IS NOT NULL GROUP BY load_date
"""

FEED_LATENESS = """
SELECT (received_at::DATE - observed_at::DATE)::INT AS days_late, count(*) AS records,
       count(DISTINCT (city_name, observed_at::DATE)) AS city_days,
       sum(count(*)) OVER (ORDER BY days_late)::DOUBLE / sum(count(*)) OVER () AS covered_share
FROM (SELECT DISTINCT * FROM feed_records)
WHERE city_name IS NOT NULL AND observed_at IS NOT NULL GROUP BY days_late
"""

RESPONSE_SCHEMA_DRIFT = f"""
WITH arrays AS (
    SELECT response_id, run_at, body, unnest(json_keys(body, '$.hourly')) AS array_name
    FROM api_responses WHERE http_status = 200 AND json_valid(body)
)
SELECT run_at, array_name, (body -> 'hourly_units') ->> array_name AS unit,
       array_name IN {tuple(HOURLY_ARRAYS)} AS is_loaded, count(DISTINCT response_id) AS responses
FROM arrays GROUP BY ALL
"""

RETRY_OUTCOMES = f"""
WITH attempts AS (
    FROM api_responses QUALIFY row_number() OVER (
        PARTITION BY request_id, attempt ORDER BY fetched_at, response_id) = 1
), retries AS (
    SELECT a.attempt, a.http_status, date_sub('second', b.fetched_at, a.fetched_at) AS wait,
           CASE WHEN b.http_status IS NULL THEN 'no_answer'
                WHEN b.http_status = 429 THEN 'rate_limited' ELSE 'http_error' END AS after_fault
    FROM attempts a ASOF JOIN attempts b ON a.request_id = b.request_id AND a.attempt > b.attempt
    WHERE b.http_status IS DISTINCT FROM 200
)
SELECT attempt, after_fault, count(*) AS retries, count(*) FILTER (http_status = 200) AS answered,
       {mean("wait")} AS avg_wait_seconds, max(wait) AS max_wait_seconds
FROM retries GROUP BY ALL
"""

REVISIONS_BY_AGE = f"""
WITH compared AS (
    SELECT (d.ingested_at::DATE - observed_at::DATE)::INT AS age_days,
           abs(d.temperature_celsius - coalesce(lag(d.temperature_celsius) OVER (
               PARTITION BY city_name, observed_at ORDER BY arrival
           ), r.temperature_celsius)) AS change
    FROM ({API_DELIVERIES}) d LEFT JOIN raw_observations r USING (city_name, observed_at)
)
SELECT age_days, count(*) AS deliveries, count(*) - count(change) AS filled,
       count(nullif(change, 0)) AS revised, {mean("nullif(change, 0)")} AS avg_revision_celsius
FROM compared GROUP BY age_days
"""

_LAST_RUN_DATE = "(SELECT max(ingested_at)::DATE FROM raw_observations)"

REFETCH_PLAN = f"""
WITH aged AS (
    SELECT *, {_LAST_RUN_DATE} + 1 - observed_at::DATE AS age FROM raw_observations
), incomplete AS (
    SELECT city_name, unnest(generate_series(2, max(age))) AS age FROM aged GROUP BY city_name
    EXCEPT
    SELECT city_name, age FROM aged
    WHERE temperature_celsius IS NOT NULL AND (observed_at > ingested_at) IS NOT TRUE
    GROUP BY ALL HAVING count(DISTINCT hour(observed_at)) = 24
)
SELECT city_name, latitude, longitude, count(age)::INT AS incomplete_days,
       (count(*) FILTER (age > 90))::INT AS out_of_reach, has_no_data,
       if(has_no_data, 90, greatest(max(age) FILTER (age <= 90), 7))::INT AS past_days
FROM (SELECT *, city_name NOT IN (SELECT city_name FROM aged) AS has_no_data FROM cities)
JOIN ({CITY_LIST_VALIDATION}) USING (city_name) LEFT JOIN incomplete USING (city_name)
WHERE is_valid GROUP BY city_name, latitude, longitude, has_no_data
"""

UNREVISED_FORECASTS = f"""
SELECT *, {_LAST_RUN_DATE} + 1 - observation_date > 7 AS is_stranded FROM (
    SELECT city_name, observed_at::DATE AS observation_date, count(*) AS readings,
           count(*) FILTER (observed_at > ingested_at) AS forecasts
    FROM raw_observations WHERE temperature_celsius IS NOT NULL GROUP BY ALL HAVING forecasts > 0
)
"""
