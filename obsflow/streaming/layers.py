"""Streaming counterparts of the batch layers, from landed responses to the marts.

State is stored in the tables themselves, and each micro-batch reads only the weeks it affects.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow import catalog
from obsflow.ingestion.intake import response_intake
from obsflow.ingestion.loader import ingest, ensure_raw_table
from obsflow.operators.merge import drop_superseded, get_latest_per_key, merge_by_key
from obsflow.plans.models import daily_from_raw, staging_model
from obsflow.plans.repair import AffectedDays
from obsflow.plans.transform import rebuild_marts, refresh_marts
from obsflow.sources.feed import RECORD_ORDER, is_invalid_record
from obsflow.sources.responses import explode_readings, parse_distinct_responses
from obsflow.sources.schemas import MEASURES, READING_KEY
from obsflow.storage.scratch import materialise
from obsflow.storage.warehouse import Warehouse
from obsflow.streaming.job import StreamJob


def landed_readings_job(warehouse: Warehouse, landed_responses: DataFrame) -> StreamJob:
    """Append readings from landed responses, skipping responses that are already stored."""

    def extract_readings(responses: DataFrame) -> DataFrame:
        return explode_readings(parse_distinct_responses(responses), "run_date")

    def apply_batch(batch: DataFrame, _: int) -> None:
        table = warehouse.open(catalog.LANDED_READINGS)
        existing_ids = (
            table.read(table.periods_of(batch)).select("response_id").distinct()
        )
        table.append(
            extract_readings(batch.join(existing_ids, "response_id", "left_anti"))
        )

    warehouse.open(catalog.LANDED_READINGS).ensure_columns(
        extract_readings(landed_responses).schema
    )
    return StreamJob(warehouse, "landed_readings", landed_responses, apply_batch)


def response_ingest_job(
    warehouse: Warehouse, responses: DataFrame, cities: DataFrame
) -> StreamJob:
    """Upsert incoming responses into the raw table, record load counts, and quarantine failures.

    The table stores each reading's ``delivery_order``, so a late-arriving older response
    never overwrites a newer one.
    """

    def apply_batch(batch: DataFrame, _: int) -> None:
        ingest(warehouse, [response_intake(batch, cities)], lineage=["delivery_order"])
        warehouse.compact(catalog.RAW, catalog.FAILED_RESPONSES, catalog.RECEIPTS)

    ensure_raw_table(warehouse)
    return StreamJob(warehouse, "response_ingest", responses, apply_batch)


def staging_job(warehouse: Warehouse, raw: DataFrame) -> StreamJob:
    """Upsert raw rows into staging as they are read, regardless of their ingestion timestamps.

    Rows are matched on id. Duplicates within a micro-batch resolve to the latest ``ingested_at``.
    """

    def apply_batch(batch: DataFrame, _: int) -> None:
        staging = warehouse.open(catalog.STAGING)
        staging.upsert(drop_superseded(batch, staging.spec.keys, ["ingested_at"]))
        staging.compact()

    staged = staging_model(raw)
    warehouse.open(catalog.STAGING).ensure_columns(staged.schema)
    return StreamJob(warehouse, "staging", staged, apply_batch)


def feed_daily_job(warehouse: Warehouse, records: DataFrame) -> StreamJob:
    """Maintain daily aggregates of the feed, using only the latest record for each reading.

    Records are appended to a log and deduplicated on read, so replaying a batch is safe. A maximum
    can't be retracted incrementally, so each affected city-day is recomputed from that log.
    """

    def apply_batch(batch: DataFrame, _: int) -> None:
        log = warehouse.open(catalog.FEED_READINGS)
        affected_days = AffectedDays(log.append(batch, compact=_get_latest_revisions))
        affected_days.recompute(
            warehouse.open(catalog.FEED_DAILY),
            _get_latest_revisions(affected_days.readings_in(log)),
        )

    revisions = _select_revisions(records.dropna(subset=READING_KEY))
    warehouse.open(catalog.FEED_DAILY).ensure_columns(daily_from_raw(revisions).schema)
    return StreamJob(warehouse, "feed_daily", revisions, apply_batch)


def mart_refresh_job(warehouse: Warehouse, records: DataFrame) -> StreamJob:
    """Incrementally refresh the daily table and both marts from the raw table and the feed stream.

    This replaces the batch transform. Streamed records are appended to a separate log that
    overrides the raw table, so a late correction doesn't rewrite a whole week of raw data.
    """

    def apply_batch(batch: DataFrame, _: int) -> None:
        log = warehouse.open(catalog.RAW_CORRECTIONS)
        affected_days = AffectedDays(log.append(batch, compact=_get_latest_revisions))
        raw_readings = affected_days.readings_in(warehouse.open(catalog.RAW))
        corrections = materialise(
            _get_latest_revisions(affected_days.readings_in(log)), "corrections"
        )
        corrected = merge_by_key(raw_readings, corrections, READING_KEY)
        affected_days.recompute(warehouse.open(catalog.DAILY), corrected)
        cities = materialise(
            affected_days.city_days.select(*catalog.CITY_KEY).distinct(),
            "touched-cities",
        )
        refresh_marts(warehouse, cities)

    if not warehouse.open(catalog.CITY_STATS).exists:
        warehouse.open(catalog.DAILY).overwrite(
            daily_from_raw(warehouse.read(catalog.RAW))
        )
        rebuild_marts(warehouse)
    valid_revisions = _select_revisions(records.filter(~is_invalid_record()))
    return StreamJob(warehouse, "mart_refresh", valid_revisions, apply_batch)


def summarise_landed(readings: DataFrame) -> DataFrame:
    """Return the reading count and observation time range for each landed response."""
    return readings.groupBy("response_id", "run_date", "city_name").agg(
        F.count("*").alias("readings"),
        F.min("observed_at").alias("first_observed_at"),
        F.max("observed_at").alias("last_observed_at"),
    )


def _select_revisions(records: DataFrame) -> DataFrame:
    return records.select(*READING_KEY, *RECORD_ORDER, *MEASURES)


def _get_latest_revisions(revisions: DataFrame) -> DataFrame:
    return get_latest_per_key(revisions, READING_KEY, RECORD_ORDER)
