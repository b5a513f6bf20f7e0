"""DuckDB reference queries used to test the exact weather reports."""

from obsflow.functions.sql import to_hundredths, difference, mean, rounded, total
from obsflow.plans.sql import DAILY_AGGREGATES, STAGING_BUILD, daily_sql

MONTHLY_ROLLUP = " UNION ALL ".join(
    f"""
    SELECT '{grain}' AS grain, {city} AS city_name, {month} AS month_start, count(*) AS city_days,
           count(*) FILTER (d.total_precipitation_mm >= 1) AS wet_days,
           {mean("d.avg_temp_celsius")} AS avg_temp_celsius,
           max(d.max_temp_celsius) AS max_temp_celsius, min(d.min_temp_celsius) AS min_temp_celsius,
           {total("d.total_precipitation_mm")} AS total_precipitation_mm
    FROM ({DAILY_AGGREGATES}) d GROUP BY 2, 3 HAVING count(*) > 0
    """
    for grain, city, month in (
        ("city_month", "city_name", "date_trunc('month', observation_date)::DATE"),
        ("city", "city_name", "NULL::DATE"),
        ("month", "NULL::VARCHAR", "date_trunc('month', observation_date)::DATE"),
        ("all", "NULL::VARCHAR", "NULL::DATE"),
    )
)

MONTHLY_CLIMATE_INDICES = f"""
WITH daily AS (
    SELECT *, date_trunc('month', observation_date)::DATE AS month_start FROM ({DAILY_AGGREGATES})
), dry AS (
    SELECT city_name, month_start, observation_date - row_number() OVER (
        PARTITION BY city_name ORDER BY observation_date)::INT AS spell
    FROM daily WHERE total_precipitation_mm < 1
), longest AS (
    SELECT city_name, month_start, max(n)::INT AS n
    FROM (SELECT *, count(*) AS n FROM dry GROUP BY ALL) GROUP BY ALL
)
SELECT city_name, month_start, count(*) AS days_seen,
       {total("greatest(18 - avg_temp_celsius, 0)")} AS heating_degree_days,
       {total("greatest(avg_temp_celsius - 18, 0)")} AS cooling_degree_days,
       {total("greatest(avg_temp_celsius - 10, 0)")} AS growing_degree_days,
       count(*) FILTER (min_temp_celsius < 0) AS frost_days,
       count(*) FILTER (max_temp_celsius < 0) AS ice_days,
       count(*) FILTER (max_temp_celsius > 25) AS summer_days,
       count(*) FILTER (min_temp_celsius > 20) AS tropical_nights,
       coalesce(max(n), 0) AS longest_dry_spell
FROM daily LEFT JOIN longest USING (city_name, month_start) GROUP BY ALL
"""

ROLLING_WEEK_STATS = f"""
WITH daily AS ({DAILY_AGGREGATES})
SELECT d.city_name, d.observation_date, count(*) AS days_in_window,
       {mean("w.avg_temp_celsius")} AS week_avg_temp_celsius,
       max(w.max_temp_celsius) AS week_max_temp_celsius,
       min(w.min_temp_celsius) AS week_min_temp_celsius,
       {total("w.total_precipitation_mm")} AS week_precipitation_mm
FROM daily d JOIN daily w
  ON w.city_name = d.city_name AND d.observation_date - w.observation_date BETWEEN 0 AND 6
GROUP BY ALL
"""

_IN_SOLAR_TIME = """(
    SELECT * REPLACE (observed_at + to_hours(round(longitude / 15)::INT) AS observed_at)
    FROM raw_observations WHERE abs(longitude) <= 180
)"""

LOCAL_DAY_AGGREGATES = f"""
SELECT * RENAME (observation_date AS local_date) FROM ({daily_sql(_IN_SOLAR_TIME)})
"""

DIURNAL_PROFILE = f"""
SELECT city_name, hour(observed_at)::INT AS utc_hour, count(*) AS readings,
       count(DISTINCT observed_at::DATE) AS days_seen,
       count(*) FILTER (precipitation_mm > 0) AS wet_readings,
       {mean("temperature_celsius")} AS avg_temp_celsius,
       {mean("apparent_temperature")} AS avg_apparent_temp_celsius,
       {mean("relative_humidity_pct")} AS avg_relative_humidity_pct,
       {mean("wind_speed_kmh")} AS avg_wind_speed_kmh
FROM ({STAGING_BUILD}) GROUP BY ALL
"""

# One row per city, date and category. A higher score is more extreme.
_ENTRIES = f"""
SELECT *, if(category = 'coldest', -figure, figure) AS score FROM (
    SELECT city_name, observation_date,
           unnest(['hottest', 'coldest', 'wettest', 'most_humid', 'windiest']) AS category,
           unnest([max_temp_celsius, min_temp_celsius, total_precipitation_mm,
                   avg_relative_humidity_pct, avg_wind_speed_kmh]) AS figure
    FROM ({DAILY_AGGREGATES})
)
"""

RECORD_BREAKING_DAYS = f"""
WITH entries AS ({_ENTRIES})
SELECT e.city_name, e.observation_date, e.category, e.figure,
       p.figure AS previous_record, p.observation_date AS previous_record_date
FROM entries e JOIN entries p
  ON p.city_name = e.city_name AND p.category = e.category
 AND p.observation_date < e.observation_date
QUALIFY e.score > p.score AND row_number() OVER (
    PARTITION BY e.city_name, e.observation_date, e.category
    ORDER BY p.score DESC, p.observation_date) = 1
"""

DAILY_CITY_LEADERS = f"""
SELECT observation_date, category, city_name, figure,
       rank() OVER (w ORDER BY score DESC) AS city_rank, count(*) OVER w AS cities_reporting
FROM ({_ENTRIES}) WINDOW w AS (PARTITION BY observation_date, category) QUALIFY city_rank <= 5
"""

WARM_SPELLS = f"""
WITH daily AS ({DAILY_AGGREGATES}), thresholds AS (
    SELECT city_name,
           list_sort(list(max_temp_celsius))[(4 * count(*) + 4) // 5] AS threshold_celsius
    FROM daily GROUP BY city_name
), warm AS (
    SELECT *, observation_date - row_number() OVER (
        PARTITION BY city_name ORDER BY observation_date)::INT AS spell
    FROM daily JOIN thresholds USING (city_name) WHERE max_temp_celsius >= threshold_celsius
)
SELECT city_name, min(observation_date) AS start_date, max(observation_date) AS end_date,
       count(*) AS spell_days, max(max_temp_celsius) AS peak_celsius, threshold_celsius
FROM warm GROUP BY city_name, spell, threshold_celsius HAVING spell_days >= 3
"""

PEAK_RAIN_WINDOWS = " UNION ALL ".join(f"""(
    SELECT * FROM (
        SELECT city_name, {hours} AS window_hours,
               {total("precipitation_mm", "OVER w")} AS peak_mm, observed_at AS window_end
        FROM raw_observations WHERE precipitation_mm > 0
        WINDOW w AS (PARTITION BY city_name ORDER BY epoch_us(observed_at)
                     RANGE {hours * 3_600_000_000 - 1} PRECEDING)
    ) QUALIFY row_number() OVER (PARTITION BY city_name ORDER BY peak_mm DESC, window_end) = 1
    )""" for hours in (3, 24, 72))

CLIPPED_CITY_NORMALS = f"""
WITH RECURSIVE clipping AS (
    SELECT city_name, list({to_hundredths("temperature_celsius")}) AS xs,
           count(*) AS everything, 0 AS rounds
    FROM raw_observations WHERE temperature_celsius IS NOT NULL GROUP BY city_name
    UNION ALL
    SELECT city_name,
           list_filter(xs, lambda x: (n * x - s) * (n * x - s) <= 9 * (n * q - s * s)) AS inside,
           everything, rounds + 1
    FROM (
        SELECT *, len(xs) AS n, list_sum(xs) AS s,
               list_sum(list_transform(xs, lambda x: x * x)) AS q
        FROM clipping
    ) WHERE len(inside) < n
)
SELECT city_name, len(xs) AS kept, everything - len(xs) AS removed, rounds,
       {rounded("list_sum(xs)", "len(xs)")} AS mean_celsius,
       list_stddev_pop(xs::DOUBLE[]) / 100 AS stddev_celsius,
       {rounded("list_min(xs)")} AS min_celsius, {rounded("list_max(xs)")} AS max_celsius
FROM clipping QUALIFY rounds = max(rounds) OVER (PARTITION BY city_name)
"""

SMOOTHED_DAILY_TEMPERATURE = f"""
WITH RECURSIVE numbered AS (
    SELECT city_name, observation_date, avg_temp_celsius,
           row_number() OVER (PARTITION BY city_name ORDER BY observation_date) AS n
    FROM ({DAILY_AGGREGATES})
), smoothed AS (
    SELECT *, avg_temp_celsius AS smoothed_celsius FROM numbered WHERE n = 1
    UNION ALL
    SELECT d.*, d.avg_temp_celsius + (s.smoothed_celsius - d.avg_temp_celsius)
                                     * pow(0.8, d.observation_date - s.observation_date)
    FROM smoothed s JOIN numbered d ON d.city_name = s.city_name AND d.n = s.n + 1
)
SELECT * EXCLUDE (n) FROM smoothed
"""

CITY_TEMPERATURE_TREND = f"""
SELECT city_name, count(*) AS days_used, regr_slope(y, x) AS slope_celsius_per_day,
       regr_intercept(y, x) AS start_celsius, if(min(y) < max(y), regr_r2(y, x), NULL) AS r_squared
FROM (
    SELECT city_name, avg_temp_celsius AS y,
           observation_date - min(observation_date) OVER (PARTITION BY city_name) AS x
    FROM ({DAILY_AGGREGATES})
) GROUP BY city_name HAVING days_used >= 3
"""

# Mahalanobis distance from regression residuals: humidity given temperature, then wind given both.
UNUSUAL_DAYS = f"""
WITH centred AS (
    SELECT *, avg_temp_celsius - avg(avg_temp_celsius) OVER c AS t,
           avg_relative_humidity_pct - avg(avg_relative_humidity_pct) OVER c AS h,
           avg_wind_speed_kmh - avg(avg_wind_speed_kmh) OVER c AS w
    FROM ({DAILY_AGGREGATES}) WINDOW c AS (PARTITION BY city_name)
    QUALIFY count(*) OVER c >= 20 AND count(DISTINCT avg_temp_celsius) OVER c > 1
        AND count(DISTINCT avg_relative_humidity_pct) OVER c > 1
        AND count(DISTINCT avg_wind_speed_kmh) OVER c > 1
), given_one AS (
    SELECT *, h - t * regr_slope(h, t) OVER c AS h_rest, w - t * regr_slope(w, t) OVER c AS w_part
    FROM centred WINDOW c AS (PARTITION BY city_name)
), given_two AS (
    SELECT *, w_part - h_rest * regr_slope(w_part, h_rest) OVER c AS w_rest
    FROM given_one WINDOW c AS (PARTITION BY city_name) QUALIFY var_samp(h_rest) OVER c > 0
)
SELECT city_name, observation_date, avg_temp_celsius, avg_relative_humidity_pct, avg_wind_speed_kmh,
       sqrt(t * t / var_samp(t) OVER c + h_rest * h_rest / var_samp(h_rest) OVER c
            + w_rest * w_rest / nullif(var_samp(w_rest) OVER c, 0)) AS score
FROM given_two WINDOW c AS (PARTITION BY city_name)
QUALIFY score > 3 AND var_samp(h_rest) OVER c * var_samp(w_rest) OVER c
                      >= 0.000001 * var_samp(h) OVER c * var_samp(w) OVER c
"""


def _to_fixed_point(value: str) -> str:
    return f"CAST({value}::VARCHAR::DECIMAL(30, 4) * 10000 AS HUGEINT)"


EVENT_LIFETIME_STATS = f"""
WITH usable AS (
    SELECT event_type, ts::DATE AS date, {_to_fixed_point("value")} AS v FROM events
    WHERE event_type IS NOT NULL AND ts IS NOT NULL AND abs(value) < 1e12
), daily AS (
    SELECT event_type, date, {rounded("sum(v)", "100 * count(*)")} AS mean,
           {rounded("max(v)", "100")} AS high, {rounded("min(v)", "100")} AS low,
           {rounded("sum(v)", "100")} AS total
    FROM usable GROUP BY ALL
)
SELECT event_type, count(*) AS days_tracked,
       min(date) AS tracking_start_date, max(date) AS tracking_end_date,
       {mean("mean")} AS avg_value, max(high) AS max_value, min(low) AS min_value,
       {difference("max(high)", "min(low)")} AS value_range, {total("total")} AS total_value
FROM daily GROUP BY event_type
"""

SUPPLIER_EXTREME_DAYS = f"""
WITH usable AS (
    SELECT l_suppkey, l_shipdate::DATE AS ship_date, {_to_fixed_point("l_extendedprice")} AS price,
           {_to_fixed_point("l_quantity")} AS quantity
    FROM lineitem WHERE l_suppkey IS NOT NULL AND l_shipdate IS NOT NULL
                    AND abs(l_extendedprice) < 1e12 AND abs(l_quantity) < 1e12
), daily AS (
    SELECT l_suppkey, ship_date, {rounded("max(price)", "100")} AS max_price,
           {rounded("min(price)", "100")} AS min_price,
           {rounded("sum(quantity)", "100")} AS total_quantity
    FROM usable GROUP BY ALL
)
SELECT *, rank() OVER (w ORDER BY max_price DESC) AS dearest_rank,
       rank() OVER (w ORDER BY min_price) AS cheapest_rank,
       rank() OVER (w ORDER BY total_quantity DESC) AS busiest_rank
FROM daily WINDOW w AS (PARTITION BY l_suppkey)
QUALIFY least(dearest_rank, cheapest_rank, busiest_rank) <= 5
"""
