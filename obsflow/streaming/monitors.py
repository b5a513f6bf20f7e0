"""Streaming jobs that monitor weather conditions and data source health."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow import catalog
from obsflow.catalog import CITY_KEY
from obsflow.functions.columns import single_bit
from obsflow.functions.exact import exact_difference, exact_sum
from obsflow.functions.timestamps import date_of, epoch_hours, from_epoch_hours
from obsflow.operators.merge import get_latest_per_key
from obsflow.operators.series import merge_intervals
from obsflow.plans.models import clean_readings, valid_readings
from obsflow.plans.repair import AffectedDays
from obsflow.sources.feed import RECORD_ORDER
from obsflow.sources.responses import (
    HTTP_OK,
    HTTP_RATE_LIMITED,
    RESPONSE_ORDER,
    explode_readings,
    parse_responses,
)
from obsflow.sources.schemas import MEASURES, READING_KEY
from obsflow.storage.scratch import materialise
from obsflow.storage.spec import TableSpec
from obsflow.storage.warehouse import Warehouse
from obsflow.streaming.job import StreamJob

# A gap without rain longer than this ends a rain event.
RAIN_EVENT_GAP = timedelta(hours=3)

_LAST_BATCH = "last_batch"


def current_conditions_job(warehouse: Warehouse, records: DataFrame) -> StreamJob:
    """Maintain each city's latest observation, ignoring forecasts and late-arriving older rows."""
    order_cols = ("observed_at", *RECORD_ORDER)
    latest = get_latest_per_key(
        _filter_observed_readings(records).select(*CITY_KEY, *order_cols, *MEASURES),
        CITY_KEY,
        order_cols,
    )
    return _build_aggregate_sync_job(warehouse, catalog.CURRENT_CONDITIONS, latest)


def day_completeness_job(warehouse: Warehouse, records: DataFrame) -> StreamJob:
    """Count the distinct observed hours per city-day and flag the days that are complete.

    Hours are tracked in a bitmask. Duplicates set the same bit, so no per-record state is needed.
    """
    hours_measured = F.bit_count(F.bit_or(single_bit(F.hour("observed_at"))))
    completeness = (
        _filter_observed_readings(records)
        .groupBy(*CITY_KEY, date_of("observed_at").alias("observation_date"))
        .agg(
            hours_measured.alias("hours_measured"),
            (hours_measured == 24).alias("is_complete"),
        )
    )
    return _build_aggregate_sync_job(warehouse, catalog.DAY_COMPLETENESS, completeness)


def feed_quality_job(warehouse: Warehouse, records: DataFrame) -> StreamJob:
    """Count data quality violations in the feed per arrival hour, deduplicating by record id."""
    violation_conditions = {
        "null_keys": F.isnull("city_name") | F.isnull("observed_at"),
        "null_temperatures": F.isnull("temperature_celsius"),
        "bad_humidity": ~F.col("relative_humidity_pct").between(0, 100),
        "bad_precipitation": F.col("precipitation_mm") < 0,
        "bad_wind": F.col("wind_speed_kmh") < 0,
    }
    hourly_counts = (
        records.dropDuplicates(["record_id"])
        .groupBy(from_epoch_hours(epoch_hours("received_at")).alias("hour_start"))
        .agg(
            F.count("*").alias("records"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in violation_conditions.items()
            ),
        )
    )
    return _build_aggregate_sync_job(warehouse, catalog.FEED_QUALITY, hourly_counts)


def request_health_job(warehouse: Warehouse, responses: DataFrame) -> StreamJob:
    """Count request attempts and failures in ten-minute windows that slide every five minutes."""
    status = F.col("http_status")
    window_metrics = (
        responses.select("response_id", "fetched_at", "attempt", "http_status")
        .dropDuplicates(["response_id"])
        .groupBy(
            F.window("fetched_at", "10 minutes", "5 minutes").start.alias(
                "window_start"
            )
        )
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(status == HTTP_RATE_LIMITED).alias("rate_limited"),
            F.count_if(status.isNull()).alias("timeouts"),
            F.count_if(~status.isin(HTTP_OK, HTTP_RATE_LIMITED)).alias("other_errors"),
            F.count_if(F.col("attempt") > 1).alias("retries"),
            (F.count_if(~status.eqNullSafe(HTTP_OK)) / F.count("*")).alias(
                "error_share"
            ),
        )
    )
    return _build_aggregate_sync_job(warehouse, catalog.REQUEST_HEALTH, window_metrics)


def source_disagreement_job(
    warehouse: Warehouse,
    responses: DataFrame,
    records: DataFrame,
    tolerance_celsius: float = 1,
) -> StreamJob:
    """Track readings whose latest API and feed temperatures differ by more than the tolerance.

    A stream-stream join would pair every revision with every other and hold them all in state.
    Instead, each micro-batch appends its latest revisions per source to a log and the affected
    city-days are compared again, so a revision that resolves a mismatch deletes its row.
    """
    api_readings = explode_readings(parse_responses(responses)).select(
        *READING_KEY, F.struct(*RESPONSE_ORDER, "temperature_celsius").alias("api")
    )
    feed_readings = valid_readings(records.dropna(subset=READING_KEY)).select(
        *READING_KEY, F.struct(*RECORD_ORDER, "temperature_celsius").alias("feed")
    )
    source_readings = api_readings.unionByName(feed_readings, allowMissingColumns=True)

    def apply_batch(batch: DataFrame, _: int) -> None:
        log, mismatch_table = map(
            warehouse.open, (catalog.SOURCE_TEMPERATURES, catalog.DISAGREEMENTS)
        )
        affected_days = AffectedDays(
            log.append(_get_latest_per_source(batch), compact=_get_latest_per_source)
        )
        mismatch_table.merge(
            _find_source_mismatches(
                _get_latest_per_source(affected_days.readings_in(log)),
                tolerance_celsius,
            ),
            scope=affected_days.readings_in(mismatch_table),
            periods=mismatch_table.spec.periods_of(affected_days.dates),
        )

    warehouse.open(catalog.DISAGREEMENTS).ensure_columns(
        _find_source_mismatches(source_readings, 0).schema
    )
    return StreamJob(
        warehouse, catalog.DISAGREEMENTS.name, source_readings, apply_batch
    )


def rain_events_job(warehouse: Warehouse, raw: DataFrame) -> StreamJob:
    """Sessionise readings with rain into events per city. A late reading can merge two events.

    Spark's session windows would sort all readings for a city in one task. Instead, each batch is
    pre-aggregated to one interval per city and hour, then merged with those cities' stored events.
    """
    aggregations = {
        "readings": F.sum("readings"),
        "total_mm": exact_sum("total_mm"),
        "peak_mm": F.max("peak_mm"),
    }

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        events_table = warehouse.open(catalog.RAIN_EVENTS)
        min_observed_at = batch.agg(F.min("observed_at")).first()[0]
        # Sums aren't idempotent, so the batch id is committed with the data to detect replays.
        if min_observed_at is None or events_table.properties.get(_LAST_BATCH) == str(
            batch_id
        ):
            return
        candidate_periods = events_table.periods_since(
            (min_observed_at - RAIN_EVENT_GAP).date()
        )
        new_intervals = materialise(_aggregate_hourly_rain(batch), "wet-hours")
        existing_events = events_table.read(candidate_periods)
        affected, unaffected = (
            existing_events.join(new_intervals, list(CITY_KEY), how)
            for how in ("semi", "anti")
        )
        intervals = affected.unionByName(new_intervals)
        merged = merge_intervals(
            intervals,
            CITY_KEY,
            "event_start",
            "event_end",
            RAIN_EVENT_GAP,
            aggregations,
        )
        events_table.write(
            merged.unionByName(unaffected),
            candidate_periods,
            {_LAST_BATCH: str(batch_id)},
        )

    rain_readings = raw.filter(F.col("precipitation_mm") > 0).select(
        *READING_KEY, "precipitation_mm"
    )
    warehouse.open(catalog.RAIN_EVENTS).ensure_columns(
        _aggregate_hourly_rain(rain_readings).schema
    )
    return StreamJob(warehouse, catalog.RAIN_EVENTS.name, rain_readings, apply_batch)


def _filter_observed_readings(records: DataFrame) -> DataFrame:
    is_observed = F.col("observed_at") <= F.col("received_at")
    return clean_readings(records).filter(F.isnotnull("city_name") & is_observed)


def _get_latest_per_source(claims: DataFrame) -> DataFrame:
    return claims.groupBy(*READING_KEY).agg(
        F.max("api").alias("api"), F.max("feed").alias("feed")
    )


def _find_source_mismatches(
    latest_readings: DataFrame, tolerance_celsius: float
) -> DataFrame:
    api_celsius = F.col("api.temperature_celsius")
    feed_celsius = F.col("feed.temperature_celsius")
    difference = exact_difference(feed_celsius, api_celsius)
    return latest_readings.filter(F.abs(difference) > tolerance_celsius).select(
        *READING_KEY,
        "api.response_id",
        "feed.record_id",
        api_celsius.alias("api_celsius"),
        feed_celsius.alias("feed_celsius"),
        difference.alias("difference_celsius"),
    )


def _aggregate_hourly_rain(rain_readings: DataFrame) -> DataFrame:
    hourly_rain = rain_readings.groupBy(
        *CITY_KEY, epoch_hours("observed_at").alias("hour")
    ).agg(
        F.min("observed_at").alias("event_start"),
        F.max("observed_at").alias("event_end"),
        F.count("*").alias("readings"),
        exact_sum("precipitation_mm").alias("total_mm"),
        F.max("precipitation_mm").alias("peak_mm"),
    )
    return hourly_rain.drop("hour")


def _build_aggregate_sync_job(
    warehouse: Warehouse, spec: TableSpec, aggregates: DataFrame
) -> StreamJob:
    """Build a job that syncs a streaming aggregation to a table, upserting only changed groups."""

    def apply_batch(updates: DataFrame, _: int) -> None:
        table = warehouse.open(spec)
        table.upsert(updates)
        table.compact()

    warehouse.open(spec).ensure_columns(aggregates.schema)
    return StreamJob(warehouse, spec.name, aggregates, apply_batch)
