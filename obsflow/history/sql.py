"""DuckDB reference SQL for testing the history jobs and reports."""

from collections.abc import Sequence
from datetime import datetime

from obsflow.ingestion.sql import API_DELIVERIES, RAW_FROM_RESPONSES, upsert_readings
from obsflow.plans import sql as layers
from obsflow.plans.models import LIFETIME_METRICS, CITY_STATS_COLUMNS

_STATISTIC_LIST = ", ".join(CITY_STATS_COLUMNS)

_STORED_HISTORY = f"""
SELECT city_name, days_tracked, tracking_start_date, tracking_end_date,
       {", ".join(f"{name}::DOUBLE AS {name}" for name in LIFETIME_METRICS)},
       scd_id, updated_at, valid_from, valid_to
FROM city_stats_history
"""


def open_versions(mart: str, time: str) -> str:
    """Return SQL that selects a mart's rows as open SCD Type 2 versions valid from ``time``."""
    return f"""
    SELECT *, md5(city_name || '|' || strftime({time}, '%Y-%m-%d %H:%M:%S')) AS scd_id,
           {time} AS updated_at, {time} AS valid_from, NULL::TIMESTAMP AS valid_to
    FROM {mart}
    """


def apply_snapshot(history: str, mart: str, at: datetime) -> str:
    """Return SQL that merges a snapshot of ``mart`` into the SCD Type 2 ``history``."""
    snapshot_time = f"TIMESTAMP '{at}'"
    return f"""
    WITH mart AS MATERIALIZED ({mart}),
    held AS (SELECT city_name, {_STATISTIC_LIST} FROM {history} WHERE valid_to IS NULL),
    changed AS MATERIALIZED (
        FROM mart WHERE city_name NOT IN (SELECT city_name FROM held)
                     OR city_name IN (SELECT city_name FROM (FROM held EXCEPT FROM mart))
    )
    SELECT * REPLACE (coalesce(
        valid_to, if(city_name IN (SELECT city_name FROM changed), {snapshot_time}, NULL)) AS valid_to)
    FROM {history}
    UNION ALL {open_versions("changed", snapshot_time)}
    """


def history_after_runs(run_times: Sequence[datetime]) -> str:
    """Return SQL for the history table after applying the given daily runs incrementally."""
    ctes = [
        f"deliveries AS MATERIALIZED ({API_DELIVERIES})",
        "raw_0 AS (FROM raw_observations)",
        f"staging_0 AS ({layers.STAGING_BUILD})",
        f"daily_0 AS ({layers.DAILY_AGGREGATES})",
        f"history_0 AS ({_STORED_HISTORY})",
    ]
    for prev, run_at in enumerate(run_times):
        curr = prev + 1
        tables = {
            "raw": upsert_readings(
                f"raw_{prev}", f"FROM deliveries WHERE ingested_at = '{run_at}'"
            ),
            "staging": layers.incremental_staging_sql(f"staging_{prev}", f"raw_{curr}"),
            "daily": layers.incremental_daily_sql(f"daily_{prev}", f"staging_{curr}"),
            "history": apply_snapshot(
                f"history_{prev}", layers.city_stats_sql(f"daily_{curr}"), run_at
            ),
        }
        ctes += [
            f"{name}_{curr} AS MATERIALIZED ({query})" for name, query in tables.items()
        ]
    return f"WITH {', '.join(ctes)} SELECT * FROM history_{len(run_times)}"


def _as_of_join(left_table: str, id_col: str, time: str) -> str:
    return f"""
    SELECT p.*, h.* EXCLUDE (city_name)
    FROM {left_table} p LEFT JOIN ({_STORED_HISTORY}) h
      ON h.city_name = p.city_name AND h.valid_from <= p.{time}
     AND p.{time} < coalesce(h.valid_to, 'infinity')
    QUALIFY row_number() OVER (PARTITION BY p.{id_col} ORDER BY h.valid_from DESC) = 1
    """


_BEFORE_LAST_DAY = layers.city_stats_from_raw_sql(
    "(FROM raw_observations WHERE observed_at < '2024-03-31')"
)

CITY_STATS_SNAPSHOT = f"""
WITH stored AS ({_STORED_HISTORY}),
     caught_up AS ({apply_snapshot("stored", _BEFORE_LAST_DAY, datetime(2024, 3, 31, 2))})
SELECT * FROM ({apply_snapshot("caught_up", layers.CITY_STATS, datetime(2024, 4, 1, 2))})
"""

FIRST_RUN = open_versions(
    f"({layers.city_stats_from_raw_sql(f'({RAW_FROM_RESPONSES})')})",
    "(SELECT max(run_at) FROM api_responses)",
)

SNAPSHOT_BACKFILL = f"""
WITH daily AS ({layers.DAILY_AGGREGATES}), versions AS (
    SELECT d.city_name, {layers.LIFETIME_AGGREGATES},
           (through.observation_date + 1)::TIMESTAMP AS valid_from
    FROM daily through JOIN daily d
      ON d.city_name = through.city_name AND d.observation_date <= through.observation_date
    GROUP BY d.city_name, through.observation_date
)
SELECT *, lead(valid_from) OVER (PARTITION BY city_name ORDER BY valid_from) AS valid_to
FROM versions
"""

STATS_AS_OF_INSTANT = f"""
SELECT city_name, {_STATISTIC_LIST}, valid_from, valid_to FROM ({_STORED_HISTORY})
WHERE valid_from <= '2024-03-26 12:00' AND coalesce(valid_to > '2024-03-26 12:00', true)
QUALIFY valid_from = max(valid_from) OVER (PARTITION BY city_name)
"""

STATS_AS_OF_LOOKUPS = f"""
SELECT lookup_id, city_name, as_of, scd_id, valid_from, days_tracked, avg_temp_celsius,
       all_time_max_temp_celsius, all_time_min_temp_celsius, total_precipitation_mm
FROM ({_as_of_join("stat_lookups", "lookup_id", "as_of")})
"""

READINGS_BEYOND_KNOWN_RECORDS = f"""
SELECT id, city_name, observed_at, temperature_celsius,
       CASE WHEN temperature_celsius > all_time_max_temp_celsius THEN 'high'
            WHEN temperature_celsius < all_time_min_temp_celsius THEN 'low' END AS side,
       if(side = 'high', all_time_max_temp_celsius, all_time_min_temp_celsius)
           AS known_record_celsius,
       scd_id
FROM ({_as_of_join("raw_observations", "id", "observed_at")}) WHERE side IS NOT NULL
"""

SNAPSHOT_CHANGE_LOG = " UNION ALL ".join(f"""(
    SELECT city_name, valid_from, '{name}' AS statistic,
           (lag({name}) OVER w)::DOUBLE AS old_value, {name}::DOUBLE AS new_value,
           ({name} - lag({name}) OVER w)::DOUBLE AS difference
    FROM city_stats_history WINDOW w AS (PARTITION BY city_name ORDER BY valid_from)
    QUALIFY row_number() OVER w > 1 AND old_value IS DISTINCT FROM new_value
    )""" for name in ("days_tracked", *LIFETIME_METRICS))

SNAPSHOT_INTEGRITY_AUDIT = f"""
WITH followed AS (
    SELECT *, lead(valid_from) OVER w AS next_valid_from,
           lead(row({_STATISTIC_LIST})) OVER w IS NOT DISTINCT FROM row({_STATISTIC_LIST}) AS same
    FROM city_stats_history WINDOW w AS (PARTITION BY city_name ORDER BY valid_from)
), issues AS (
    SELECT scd_id, unnest([
               if(valid_to IS NULL AND next_valid_from IS NOT NULL, 'left_open', NULL),
               if(valid_to > next_valid_from, 'overlap', NULL),
               if(valid_to < next_valid_from, 'gap', NULL),
               if(same, 'no_change', NULL),
               if(valid_to IS NOT NULL AND next_valid_from IS NULL, 'none_open', NULL),
               if(valid_to <= valid_from, 'empty_interval', NULL)
           ]) AS issue, city_name, valid_from, valid_to, next_valid_from
    FROM followed
)
SELECT * FROM issues WHERE issue IS NOT NULL
"""

SNAPSHOT_REPAIR = f"""
SELECT * REPLACE (lead(valid_from) OVER (PARTITION BY city_name ORDER BY valid_from) AS valid_to)
FROM (
    FROM ({_STORED_HISTORY}) WHERE coalesce(valid_to > valid_from, true)
    QUALIFY row({_STATISTIC_LIST}) IS DISTINCT FROM
            lag(row({_STATISTIC_LIST})) OVER (PARTITION BY city_name ORDER BY valid_from)
)
"""
