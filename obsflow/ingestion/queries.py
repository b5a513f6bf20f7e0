"""Ingestion jobs and reports that run on a directory of input tables.

Jobs write only to a new scratch warehouse; the input is never modified.
"""

from pyspark.sql import DataFrame, SparkSession

from obsflow import catalog
from obsflow.ingestion import feed_reports, lookback, metrics, service_reports
from obsflow.ingestion.intake import (
    feed_intake,
    responses_to_deliveries,
    response_intake,
)
from obsflow.ingestion.loader import ingest, ingest_sources
from obsflow.sandbox import create_sandbox
from obsflow.sources.cities import validate_cities
from obsflow.sources.feed import get_rejected_records
from obsflow.sources.inputs import Inputs
from obsflow.sources.responses import (
    explode_readings,
    get_failed_responses,
    parse_distinct_responses,
    validate_responses,
)
from obsflow.storage.scratch import cached
from obsflow.storage.warehouse import Warehouse


def response_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the API responses, quarantining failures, and return the raw table."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_sandbox(inputs, catalog.RAW)
    ingest(warehouse, [response_intake(inputs.responses, inputs.cities)])
    return warehouse.read(catalog.RAW)


def raw_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed, quarantining batches with invalid records, and return the raw table."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_sandbox(inputs, catalog.RAW)
    ingest(warehouse, [feed_intake(inputs.feed)])
    return warehouse.read(catalog.RAW)


def multi_source_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both sources and return the raw table with the source that last wrote each reading."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_sandbox(inputs, catalog.RAW)
    ingest_sources(warehouse, inputs, lineage=["last_source"])
    return warehouse.read(catalog.RAW).fillna("stored", "last_source")


def raw_schema_upgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the two missing measures to a legacy raw table, load the feed and return the table."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.open(catalog.RAW).overwrite(inputs.legacy)
    ingest(warehouse, [feed_intake(inputs.feed)])
    return warehouse.read(catalog.RAW)


def response_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode parseable responses into one cleaned row per hour with a temperature."""
    return explode_readings(parse_distinct_responses(Inputs(spark, data_dir).responses))


def response_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine failed responses with their bodies and return the failure reason for each."""
    inputs = Inputs(spark, data_dir)
    failed = get_failed_responses(validate_responses(inputs.responses, inputs.cities))
    stored = Warehouse.scratch(spark).store(catalog.FAILED_RESPONSES, failed)
    return stored.drop("past_days", "attempt", "fetched_at", "body")


def lookback_extract(
    spark: SparkSession, data_dir: str, past_days: int = lookback.DEFAULT_PAST_DAYS
) -> DataFrame:
    """Return the tracked cities' readings in the latest run's lookback window."""
    inputs = Inputs(spark, data_dir)
    run_date = lookback.get_last_run_date(inputs.raw)
    return lookback.lookback_window(inputs.raw, inputs.cities, run_date, past_days)


def city_list_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the name and coordinates of each listed city."""
    return validate_cities(Inputs(spark, data_dir).cities)


def feed_latest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed to the latest record per city and timestamp, counting duplicates."""
    return feed_reports.get_latest_records(Inputs(spark, data_dir).feed)


def feed_rejected_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the records of rejected batches and return error counts per batch."""
    rejected = get_rejected_records(Inputs(spark, data_dir).feed)
    stored = Warehouse.scratch(spark).store(catalog.REJECTED_RECORDS, rejected)
    return feed_reports.rejected_batch_summary(stored)


def surrogate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign deterministic, gapless surrogate ids to the readings that the feed would insert."""
    inputs = Inputs(spark, data_dir)
    return feed_reports.assign_ids_by_arrival(inputs.raw, inputs.feed)


def upsert_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed's inserts, updates and no-ops per load date."""
    inputs = Inputs(spark, data_dir)
    return feed_reports.change_counts(inputs.raw, inputs.feed)


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile late-arriving feed records to choose how many days the daily table must recompute."""
    return feed_reports.lateness_profile(Inputs(spark, data_dir).feed)


def ingest_city_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests, rate-limit errors and fetched readings per city."""
    return metrics.city_counts(
        parse_distinct_responses(Inputs(spark, data_dir).responses)
    )


def ingest_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the metrics table: requests, retries, failures and loaded rows per run."""
    inputs = Inputs(spark, data_dir)
    with cached(
        validate_responses(inputs.responses, inputs.cities).drop("body")
    ) as validated:
        return Warehouse.scratch(spark).store(
            catalog.RUN_METRICS, metrics.run_metrics(validated)
        )


def response_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hourly arrays and units that the API returned per run, to detect schema drift."""
    return service_reports.schema_drift(Inputs(spark, data_dir).responses)


def retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often retries succeeded after each error type, to tune the retry policy."""
    return service_reports.retry_outcomes(Inputs(spark, data_dir).responses)


def revisions_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report filled gaps and revisions by reading age, to tune the lookback window."""
    inputs = Inputs(spark, data_dir)
    deliveries = responses_to_deliveries(
        validate_responses(inputs.responses, inputs.cities)
    )
    return service_reports.revisions_by_age(inputs.raw, deliveries)


def refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request that the next run needs to backfill each city's incomplete days."""
    inputs = Inputs(spark, data_dir)
    return lookback.build_refetch_plan(
        inputs.raw, inputs.cities, lookback.get_last_run_date(inputs.raw)
    )


def unrevised_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return city-days with unrevised forecasts, flagging those the next run will not refetch."""
    raw = Inputs(spark, data_dir).raw
    return lookback.find_unrevised_forecasts(raw, lookback.get_last_run_date(raw))
