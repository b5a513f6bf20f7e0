"""Warehouse table definitions: the layer, key and time partitioning of each table.

Reading tables are partitioned by week: each run reloads the past seven days, so it touches two
partitions regardless of history length. Tables at city-day grain are partitioned by month.
"""

from typing import Any

from obsflow.sources.schemas import READING_KEY
from obsflow.storage.spec import TableSpec

CITY_KEY = ("city_name",)
CITY_DAY_KEY = ("city_name", "observation_date")

TABLES: list[TableSpec] = []


def _register_table(
    qualified_name: str, keys: tuple[str, ...], **layout: Any
) -> TableSpec:
    TABLES.append(TableSpec(*qualified_name.split("."), keys, **layout))
    return TABLES[-1]


_WEEKLY_LAYOUT = {"dated_by": "observed_at"}
_READINGS_LAYOUT = _WEEKLY_LAYOUT | {"serial_ids": True}
_MONTHLY_LAYOUT = {"dated_by": "observation_date", "period": "month"}

# Tables updated by the daily run, in dependency order.
RAW = _register_table(
    "raw.observations", READING_KEY, **_READINGS_LAYOUT, marks=("id", "ingested_at")
)
STAGING = _register_table(
    "staging.observations",
    ("observation_id",),
    **_READINGS_LAYOUT,
    marks=("ingested_at",)
)
DAILY = _register_table(
    "intermediate.daily_aggregates",
    CITY_DAY_KEY,
    **_MONTHLY_LAYOUT,
    marks=("observation_date",)
)
CITY_STATS = _register_table("marts.city_stats", CITY_KEY)
EXTREME_DAYS = _register_table("marts.extreme_days", CITY_DAY_KEY)
HISTORY = _register_table(
    "snapshots.city_stats",
    (*CITY_KEY, "valid_from"),
    dated_by="valid_to",
    period="month",
)

# Readings moved out of the raw table after its retention period.
ARCHIVE = _register_table(
    "archive.observations", READING_KEY, **_READINGS_LAYOUT, marks=("id",)
)

# Quarantine tables for input that could not be loaded.
FAILED_RESPONSES = _register_table(
    "quarantine.responses", ("response_id",), dated_by="run_at"
)
REJECTED_RECORDS = _register_table(
    "quarantine.feed_records", ("record_id",), dated_by="received_at"
)

# Job run history and data quality results.
RECEIPTS = _register_table(
    "monitoring.receipts", ("source", "delivery_id"), dated_by="due_at"
)
FINISHED_RUNS = _register_table("monitoring.finished_runs", ("run_at",))
RUN_METRICS = _register_table("monitoring.run_metrics", ("run_at",))
TEST_REPORTS = _register_table(
    "monitoring.test_reports", ("run_at", "table_name", "column_name", "check_kind")
)
RULE_REPORT = _register_table("monitoring.rule_report", ("rule_id",))
RULE_FAILURES = _register_table("monitoring.rule_failures", ("rule_id", "row_id"))

# Tables that accumulate changes until compaction.
UPSERT_TABLES = (RAW, STAGING, FAILED_RESPONSES, REJECTED_RECORDS, RECEIPTS)

TEMPERATURE_SKETCHES = _register_table(
    "intermediate.temperature_sketches",
    ("band_latitude", "observation_date"),
    **_MONTHLY_LAYOUT
)

# Tables maintained only by the streaming jobs.
LANDED_READINGS = _register_table(
    "raw.landed_readings", ("response_id", "array_index"), dated_by="run_date"
)
RAW_CORRECTIONS = _register_table("live.raw_corrections", READING_KEY, **_WEEKLY_LAYOUT)
FEED_READINGS = _register_table("live.feed_readings", READING_KEY, **_WEEKLY_LAYOUT)
SOURCE_TEMPERATURES = _register_table(
    "live.source_temperatures", READING_KEY, **_WEEKLY_LAYOUT
)
DISAGREEMENTS = _register_table(
    "live.source_disagreements", READING_KEY, **_WEEKLY_LAYOUT
)
FEED_DAILY = _register_table(
    "live.feed_daily_aggregates", CITY_DAY_KEY, **_MONTHLY_LAYOUT
)
DAY_COMPLETENESS = _register_table(
    "live.day_completeness", CITY_DAY_KEY, **_MONTHLY_LAYOUT
)
CURRENT_CONDITIONS = _register_table("live.current_conditions", CITY_KEY)
RAIN_EVENTS = _register_table(
    "live.rain_events", (*CITY_KEY, "event_start"), dated_by="event_end", period="month"
)
FEED_QUALITY = _register_table("live.feed_quality", ("hour_start",))
REQUEST_HEALTH = _register_table("live.request_health", ("window_start",))
