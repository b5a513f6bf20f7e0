"""DuckDB reference SQL for testing the forecast evaluation."""

from obsflow.functions.sql import difference, mean
from obsflow.ingestion.sql import RESPONSE_READINGS

FORECAST_ERROR_BY_LEAD = f"""
WITH delivered AS ({RESPONSE_READINGS}), outcomes AS (
    FROM delivered WHERE observed_at <= run_at
    QUALIFY row_number() OVER (
        PARTITION BY city_name, observed_at
        ORDER BY run_at DESC, fetched_at DESC, response_id DESC, array_index DESC) = 1
), errors AS (
    SELECT date_sub('hour', f.run_at, f.observed_at)::INT AS lead_hours,
           {difference("f.temperature_celsius", "o.temperature_celsius")} AS miss
    FROM delivered f JOIN outcomes o USING (city_name, observed_at) WHERE f.observed_at > f.run_at
)
SELECT lead_hours, count(*) AS pairs, {mean("miss")} AS bias_celsius,
       {mean("abs(miss)")} AS mae_celsius, max(abs(miss)) AS worst_celsius
FROM errors GROUP BY lead_hours
"""
