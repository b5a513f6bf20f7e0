"""The transform job: bring staging, the daily table and both marts up to date with the raw table.

Each step derives its work from the stored tables alone and commits its result atomically, so any
step can be retried after a failure.
"""

import logging
from datetime import timedelta

from pyspark.sql import DataFrame

from obsflow import catalog
from obsflow.operators.merge import merge_by_key
from obsflow.operators.spread import spread
from obsflow.parallel import run_concurrently
from obsflow.plans.models import (
    EXTREME_DAY_CRITERIA,
    city_stats_model,
    daily_model,
    extreme_days_model,
    staging_model,
)
from obsflow.storage.table import Table
from obsflow.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

# The latest stored day was usually incomplete when aggregated, and the previous day may be too.
DEFAULT_LOOKBACK_DAYS = 1


def transform(
    warehouse: Warehouse,
    full_refresh: bool = False,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
) -> None:
    """Run all four models in dependency order.

    A full refresh also rebuilds the incremental tables, which picks up late-arriving readings,
    backdated ingestion timestamps and retractions.
    """
    update_staging(warehouse, full_refresh)
    update_daily(warehouse, full_refresh, lookback_days)
    rebuild_marts(warehouse)


def update_staging(warehouse: Warehouse, full_refresh: bool = False) -> None:
    """Upsert raw rows past staging's ``ingested_at`` watermark, or all rows if it has none.

    Until the next full refresh, rows at or below the watermark are skipped, and a staged reading
    whose temperature was retracted remains in staging.
    """
    staging = warehouse.open(catalog.STAGING)
    raw = warehouse.open(catalog.RAW)
    if full_refresh or not staging.exists:
        logger.info("building staging in full")
        staging.overwrite(staging_model(raw.read()))
    elif (watermark := staging.greatest("ingested_at")) is None:
        logger.info("merging all raw rows into staging, which has no mark")
        staging.merge(staging_model(raw.read()))
    else:
        logger.info("merging into staging the rows written after %s", watermark)
        staging.upsert(staging_model(raw.read_above("ingested_at", watermark)))


def update_daily(
    warehouse: Warehouse,
    full_refresh: bool = False,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
) -> None:
    """Recompute the daily aggregates, starting ``lookback_days`` before the latest stored day.

    The lookback window is the same for all cities. Older days are not updated even if staging has
    changed; :mod:`obsflow.plans.repair` detects and repairs those.
    """
    daily = warehouse.open(catalog.DAILY)
    staging = warehouse.open(catalog.STAGING)
    if full_refresh or not daily.periods:
        logger.info("building the daily table in full")
        daily.overwrite(daily_model(read_all_cleaned_readings(warehouse)))
        return
    start_date = daily.greatest("observation_date") - timedelta(days=lookback_days)
    logger.info("recomputing the daily table from %s", start_date)
    daily.merge(daily_model(staging.read_since(start_date)))


def read_all_cleaned_readings(warehouse: Warehouse) -> DataFrame:
    """Return the daily table's full input: staging merged with the archive, if one exists."""
    readings = warehouse.read(catalog.STAGING)
    for archive in warehouse.existing([catalog.ARCHIVE]):
        readings = merge_by_key(
            staging_model(archive.read()), readings, archive.spec.keys
        )
    return readings


def refresh_marts(warehouse: Warehouse, cities: DataFrame) -> None:
    """Recompute both marts for the given cities only, preserving the rows of other cities."""
    daily = warehouse.read(catalog.DAILY).join(
        cities, list(catalog.CITY_KEY), "left_semi"
    )

    def refresh(mart: Table, rows: DataFrame) -> None:
        mart.overwrite(
            rows.unionByName(
                mart.read().join(cities, list(catalog.CITY_KEY), "left_anti")
            )
        )

    run_concurrently(
        warehouse.spark,
        lambda: refresh(warehouse.open(catalog.CITY_STATS), city_stats_model(daily)),
        lambda: refresh(
            warehouse.open(catalog.EXTREME_DAYS), extreme_days_model(daily)
        ),
    )


def rebuild_marts(warehouse: Warehouse) -> None:
    """Rebuild both marts concurrently from the stored daily table."""
    daily = warehouse.read(catalog.DAILY)
    # Each task holds one sorted copy of its rows per ranking, so large partitions spill to disk.
    daily_by_city = spread(
        daily, catalog.CITY_KEY, daily.count() * len(EXTREME_DAY_CRITERIA)
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.open(catalog.CITY_STATS).overwrite(city_stats_model(daily)),
        lambda: warehouse.open(catalog.EXTREME_DAYS).overwrite(
            extreme_days_model(daily_by_city)
        ),
    )
