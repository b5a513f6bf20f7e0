"""Brute-force DuckDB reference queries used to test the spatial reports."""

from obsflow.functions.sql import to_hundredths, mean, total
from obsflow.plans.sql import CITY_STATS, DAILY_AGGREGATES, STAGING_BUILD

# Haversine distance for every ordered pair of geolocated cities, including self-pairs.
_DISTANCES = """
WITH placed AS (FROM cities WHERE abs(latitude) <= 90 AND abs(longitude) <= 180)
SELECT a.city_name, b.city_name AS other, 2 * 6371 * asin(sqrt(least(1,
           pow(sin(radians(b.latitude - a.latitude) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude))
             * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS km
FROM placed a, placed b
"""

NEIGHBOUR_CHECK = f"""
WITH daily AS (SELECT *, {to_hundredths("avg_temp_celsius")}::DOUBLE AS cents FROM ({DAILY_AGGREGATES}))
SELECT d.city_name, d.observation_date, d.avg_temp_celsius, count(*) AS neighbours,
       median(n.cents) / 100 AS neighbour_median_celsius,
       (d.cents - median(n.cents)) / 100 AS deviation_celsius,
       abs(deviation_celsius) > 5 AS is_suspect
FROM daily d
JOIN ({_DISTANCES}) p ON p.city_name = d.city_name AND p.other <> d.city_name AND km <= 100
JOIN daily n ON n.city_name = p.other AND n.observation_date = d.observation_date
GROUP BY d.city_name, d.observation_date, d.avg_temp_celsius, d.cents HAVING neighbours >= 2
"""

NEAREST_REPORTING_CITIES = f"""
SELECT city_name,
       row_number() OVER (PARTITION BY city_name ORDER BY round(km * 1000), other)::INT
           AS neighbour_rank,
       other AS neighbour_name, km AS distance_km
FROM ({_DISTANCES})
WHERE other <> city_name AND other IN (SELECT city_name FROM ({STAGING_BUILD}))
QUALIFY neighbour_rank <= 3
"""

NEIGHBOUR_GAP_FILL = f"""
WITH daily AS ({DAILY_AGGREGATES}), offers AS (
    SELECT s.city_name, n.observation_date, d.avg_temp_celsius AS own, n.avg_temp_celsius
           + {mean("d.avg_temp_celsius - n.avg_temp_celsius", "OVER pair")} AS offer
    FROM ({NEAREST_REPORTING_CITIES}) s JOIN daily n ON n.city_name = s.neighbour_name
    LEFT JOIN daily d ON d.city_name = s.city_name AND d.observation_date = n.observation_date
    WINDOW pair AS (PARTITION BY s.city_name, s.neighbour_name)
), tracked AS (
    SELECT city_name, unnest(generate_series(
        tracking_start_date, tracking_end_date, INTERVAL 1 DAY))::DATE AS observation_date
    FROM ({CITY_STATS})
)
SELECT city_name, observation_date, count(offer) AS neighbours, {mean("offer")} AS estimated_celsius
FROM tracked ANTI JOIN daily USING (city_name, observation_date)
LEFT JOIN offers USING (city_name, observation_date)
GROUP BY ALL
"""

GRID_CELL_DAILY = f"""
WITH per_city AS (
    SELECT (floor(latitude / 5) * 5)::INT AS cell_latitude,
           (floor(longitude / 5) * 5)::INT AS cell_longitude,
           observed_at::DATE AS observation_date, city_name, count(*) AS n,
           {mean("temperature_celsius")} AS mean, {total("precipitation_mm")} AS rain,
           max(temperature_celsius) AS high, min(temperature_celsius) AS low
    FROM ({STAGING_BUILD}) WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 GROUP BY ALL
)
SELECT cell_latitude, cell_longitude, observation_date, count(*) AS city_count,
       sum(n)::BIGINT AS readings, {mean("mean")} AS avg_temp_celsius,
       {mean("rain")} AS avg_precipitation_mm,
       max(high) AS max_temp_celsius, min(low) AS min_temp_celsius
FROM per_city GROUP BY ALL
"""

METRO_AREAS = f"""
WITH RECURSIVE links AS (SELECT city_name, other FROM ({_DISTANCES}) WHERE km <= 25), reached AS (
    FROM links
    UNION
    SELECT r.city_name, l.other FROM reached r JOIN links l ON l.city_name = r.other
)
SELECT city_name, min(other) AS area_name, count(*) AS area_size FROM reached GROUP BY city_name
"""

RAIN_SYSTEMS = f"""
WITH RECURSIVE wet AS MATERIALIZED (
    SELECT city_name, observed_at::DATE AS date, {total("precipitation_mm")} AS rain,
           row_number() OVER (ORDER BY date, city_name) AS node
    FROM raw_observations WHERE precipitation_mm > 0 GROUP BY city_name, date HAVING rain >= 5
), links AS MATERIALIZED (
    SELECT a.node, b.node AS other
    FROM wet a JOIN ({_DISTANCES}) p ON p.city_name = a.city_name AND km <= 50
    JOIN wet b ON b.city_name = p.other AND abs(a.date - b.date) <= 1
), reached AS (
    FROM links
    UNION
    SELECT r.node, l.other FROM reached r JOIN links l ON l.node = r.other
)
SELECT min(date) AS start_date, arg_min(city_name, node) AS first_city, max(date) AS end_date,
       count(DISTINCT city_name) AS city_count, count(*) AS city_days, {total("rain")} AS total_mm
FROM wet JOIN (SELECT node, min(other) AS first_node FROM reached GROUP BY node) USING (node)
GROUP BY first_node
"""
