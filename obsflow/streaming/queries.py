"""Queries that run the streaming jobs to completion over a directory of input tables.

Input is replayed in out-of-order batches, and the job is stopped and restarted between them.
Each query uses a new scratch warehouse and returns its result from the final stored table.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow import catalog
from obsflow.functions.timestamps import date_of
from obsflow.ingestion.intake import feed_intake
from obsflow.ingestion.loader import ingest
from obsflow.ingestion.metrics import load_totals
from obsflow.sandbox import create_sandbox
from obsflow.sources.inputs import Inputs
from obsflow.sources.landing import land_responses, stream_landed_responses
from obsflow.storage.scratch import scratch_folder
from obsflow.storage.spec import TableSpec
from obsflow.storage.warehouse import Warehouse
from obsflow.streaming import layers, monitors
from obsflow.streaming.job import StreamJob
from obsflow.streaming.replay import ReplaySource, replay


def landed_files_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest JSON files and summarise readings per response. The last run date lands late."""
    responses = Inputs(spark, data_dir).responses
    warehouse = Warehouse.scratch(spark)
    landing_dir = scratch_folder(spark, "landing").path
    last_run_date = responses.agg(date_of(F.max("run_at"))).first()[0]
    is_last_run_date = date_of("run_at") == F.lit(last_run_date)
    for batch in (
        responses.filter(~is_last_run_date),
        responses.filter(is_last_run_date),
    ):
        land_responses(batch, landing_dir)
        layers.landed_readings_job(
            warehouse, stream_landed_responses(spark, landing_dir)
        ).catch_up()
    return layers.summarise_landed(warehouse.read(catalog.LANDED_READINGS))


def stream_response_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw table from the response stream, keeping the latest delivery of each reading."""
    inputs = Inputs(spark, data_dir)
    job = partial(layers.response_ingest_job, cities=inputs.cities)
    return _replay_and_read_table(
        spark, job, catalog.RAW, _responses_replay_source(inputs)
    ).drop("delivery_order")


def load_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return load counters per source and day for a feed load and the response stream."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    ingest(warehouse, [feed_intake(inputs.feed)], lineage=["delivery_order"])
    replay(
        partial(layers.response_ingest_job, cities=inputs.cities),
        warehouse,
        _responses_replay_source(inputs),
    )
    load_date = date_of("due_at").alias("load_date")
    return load_totals(warehouse.read(catalog.RECEIPTS), "source", load_date)


def stream_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staging from a stream of raw rows, including those a high-water mark would skip."""
    raw_source = ReplaySource(Inputs(spark, data_dir).raw, F.col("id"))
    return _replay_and_read_table(
        spark, layers.staging_job, catalog.STAGING, raw_source
    )


def stream_daily_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily aggregates per city from a feed with duplicate and revised readings."""
    feed_source = _feed_replay_source(Inputs(spark, data_dir))
    return _replay_and_read_table(
        spark, layers.feed_daily_job, catalog.FEED_DAILY, feed_source
    )


def stream_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return city statistics for the stored readings with the feed's inserts and corrections."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_sandbox(inputs, catalog.RAW)
    replay(layers.mart_refresh_job, warehouse, _feed_replay_source(inputs))
    return warehouse.read(catalog.CITY_STATS)


def stream_current_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's latest observed conditions from the feed."""
    feed_source = _feed_replay_source(Inputs(spark, data_dir))
    return _replay_and_read_table(
        spark, monitors.current_conditions_job, catalog.CURRENT_CONDITIONS, feed_source
    )


def stream_day_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's observed hour count and a completeness flag for each city-day."""
    feed_source = _feed_replay_source(Inputs(spark, data_dir))
    return _replay_and_read_table(
        spark, monitors.day_completeness_job, catalog.DAY_COMPLETENESS, feed_source
    )


def stream_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of feed records and data quality violations per arrival hour."""
    feed_source = _feed_replay_source(Inputs(spark, data_dir))
    return _replay_and_read_table(
        spark, monitors.feed_quality_job, catalog.FEED_QUALITY, feed_source
    )


def stream_request_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of weather API rate limits, timeouts and other errors per sliding window."""
    response_source = ReplaySource(
        Inputs(spark, data_dir).responses.drop("body"), F.col("response_id")
    )
    return _replay_and_read_table(
        spark, monitors.request_health_job, catalog.REQUEST_HEALTH, response_source
    )


def stream_rain_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's rain events: sessions of readings with rain at most three hours apart."""
    precipitation = Inputs(spark, data_dir).raw.select(
        "city_name", "observed_at", "precipitation_mm"
    )
    precipitation_source = ReplaySource(precipitation, date_of("observed_at"))
    return _replay_and_read_table(
        spark, monitors.rain_events_job, catalog.RAIN_EVENTS, precipitation_source
    )


def stream_source_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings whose API and feed temperatures differ by more than one degree."""
    inputs = Inputs(spark, data_dir)
    sources = (_responses_replay_source(inputs), _feed_replay_source(inputs))
    return _replay_and_read_table(
        spark, monitors.source_disagreement_job, catalog.DISAGREEMENTS, *sources
    )


def _replay_and_read_table(
    spark: SparkSession,
    job: Callable[..., StreamJob],
    spec: TableSpec,
    *recordings: ReplaySource
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    replay(job, warehouse, *recordings)
    return warehouse.read(spec)


def _responses_replay_source(inputs: Inputs) -> ReplaySource:
    return ReplaySource(inputs.responses, F.col("response_id"))


def _feed_replay_source(inputs: Inputs) -> ReplaySource:
    return ReplaySource(inputs.feed, F.col("record_id"))
