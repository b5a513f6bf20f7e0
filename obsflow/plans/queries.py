"""Queries that run the layer jobs against a directory of input tables.

Each query runs in a new scratch warehouse and returns one of its tables as stored.
"""

from contextlib import suppress
from dataclasses import replace
from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow import catalog
from obsflow.functions.timestamps import utc_now
from obsflow.ingestion.intake import (
    API_SOURCE,
    feed_intake,
    open_sources,
    response_intake,
)
from obsflow.ingestion.loader import ingest
from obsflow.plans.models import city_stats_model, daily_from_raw, extreme_days_model
from obsflow.plans.repair import AffectedDays, find_daily_drift, reconcile_layers
from obsflow.plans.transform import transform, update_daily, update_staging
from obsflow.plans.upkeep import (
    archive_finished_months,
    canonicalise_city_names,
    count_rows_per_month,
)
from obsflow.sandbox import create_sandbox
from obsflow.sources.inputs import Inputs
from obsflow.storage.spec import TableSpec
from obsflow.storage.warehouse import Warehouse


def staging_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build staging in full from the raw readings that have a temperature, filling nulls."""
    warehouse = create_sandbox(Inputs(spark, data_dir), catalog.RAW)
    update_staging(warehouse)
    return warehouse.read(catalog.STAGING)


def staging_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staging after a full build, a feed load and an upsert of rows past its watermark."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_sandbox(inputs, catalog.RAW)
    update_staging(warehouse)
    ingest(warehouse, [feed_intake(inputs.feed)])
    update_staging(warehouse)
    return warehouse.read(catalog.STAGING)


def daily_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily table in full, with one row per city and day."""
    daily = daily_from_raw(Inputs(spark, data_dir).raw)
    return Warehouse.scratch(spark).store(catalog.DAILY, daily)


def daily_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily table after a full build, a feed load and a recompute of its latest days."""
    return _load_feed_and_update_daily(Inputs(spark, data_dir)).read(catalog.DAILY)


def city_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lifetime statistics mart, ordered by city."""
    mart = city_stats_model(daily_from_raw(Inputs(spark, data_dir).raw))
    return (
        Warehouse.scratch(spark)
        .store(catalog.CITY_STATS, mart)
        .orderBy(*catalog.CITY_KEY)
    )


def extreme_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mart of each city's most extreme days, ordered by city and date."""
    mart = extreme_days_model(daily_from_raw(Inputs(spark, data_dir).raw))
    return (
        Warehouse.scratch(spark)
        .store(catalog.EXTREME_DAYS, mart)
        .orderBy(*catalog.CITY_DAY_KEY)
    )


def transform_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extreme days after an initial transform, a feed load and an incremental run."""
    warehouse = _transform_then_load_feed(Inputs(spark, data_dir))
    transform(warehouse)
    return warehouse.read(catalog.EXTREME_DAYS)


def transform_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city statistics after an initial transform, a feed load and a full refresh."""
    warehouse = _transform_then_load_feed(Inputs(spark, data_dir))
    transform(warehouse, full_refresh=True)
    return warehouse.read(catalog.CITY_STATS)


def incremental_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the incrementally updated daily table with a full rebuild after a feed load."""
    warehouse = _load_feed_and_update_daily(Inputs(spark, data_dir))
    return find_daily_drift(
        warehouse.read(catalog.DAILY), daily_from_raw(warehouse.read(catalog.RAW))
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile staging and the daily table with the raw rows, per date, after a feed load."""
    warehouse = _load_feed_and_update_daily(Inputs(spark, data_dir))
    return reconcile_layers(
        *map(warehouse.read, (catalog.RAW, catalog.STAGING, catalog.DAILY))
    )


def late_day_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily table after recomputing only the city-days affected by a feed load."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_sandbox(inputs, catalog.RAW)
    daily = warehouse.open(catalog.DAILY)
    intake = feed_intake(inputs.feed)
    daily.overwrite(daily_from_raw(warehouse.read(catalog.RAW)))
    ingest(warehouse, [intake])
    affected_days = AffectedDays(intake.deliveries)
    affected_days.recompute(
        daily, affected_days.readings_in(warehouse.open(catalog.RAW))
    )
    flags = affected_days.city_days.withColumn("recomputed", F.lit(True))
    return (
        daily.read()
        .join(flags, list(catalog.CITY_DAY_KEY), "left")
        .fillna(False, "recomputed")
    )


def raw_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each layer's row counts per city and month after archiving finished months."""
    warehouse = create_sandbox(Inputs(spark, data_dir), catalog.RAW)
    transform(warehouse)
    archive_finished_months(warehouse)
    transform(warehouse)
    return count_rows_per_month(warehouse)


def city_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city statistics after merging name variants into their canonical names."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_sandbox(inputs, catalog.RAW)
    transform(warehouse)
    canonicalise_city_names(warehouse, inputs.cities)
    return warehouse.read(catalog.CITY_STATS)


def _load_feed_and_update_daily(inputs: Inputs) -> Warehouse:
    warehouse = create_sandbox(inputs, catalog.RAW)
    update_staging(warehouse)
    update_daily(warehouse)
    ingest(warehouse, [feed_intake(inputs.feed)])
    update_staging(warehouse)
    update_daily(warehouse)
    return warehouse


def _transform_then_load_feed(inputs: Inputs) -> Warehouse:
    warehouse = create_sandbox(inputs, catalog.RAW)
    transform(warehouse)
    ingest(warehouse, [feed_intake(inputs.feed)])
    return warehouse


def _bootstrap_warehouse(inputs: Inputs) -> Warehouse:
    """Seed a warehouse with the input readings and history, then fully build staging and daily."""
    warehouse = create_sandbox(inputs, catalog.RAW, catalog.HISTORY)
    update_staging(warehouse)
    update_daily(warehouse)
    return warehouse


def _last_run_time(inputs: Inputs) -> datetime:
    return inputs.responses.agg(F.max("run_at")).first()[0] or utc_now()
