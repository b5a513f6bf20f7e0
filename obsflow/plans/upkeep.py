"""Maintenance jobs for the stored readings. Both are safe to rerun, even after an interruption."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obsflow import catalog
from obsflow.functions.text import normalize_name
from obsflow.functions.timestamps import date_of
from obsflow.ingestion.lookback import DEFAULT_PAST_DAYS
from obsflow.operators.merge import get_latest_per_key
from obsflow.operators.sieve import sift
from obsflow.operators.skew import salted_join
from obsflow.plans.repair import repair
from obsflow.plans.transform import rebuild_marts
from obsflow.storage.scratch import materialise
from obsflow.storage.warehouse import Warehouse


def archive_finished_months(
    warehouse: Warehouse, revision_window_days: int = DEFAULT_PAST_DAYS
) -> date | None:
    """Archive the months that are past the revision window and delete them from raw and staging.

    Returns the first retained date, or ``None`` if no reading has an ingestion timestamp. Raw is
    modified last, after the archive is written, so an interruption loses no data. The daily table
    and the marts are unchanged.
    """
    raw = warehouse.open(catalog.RAW)
    if (last_ingested_at := raw.greatest("ingested_at")) is None:
        return None
    cutoff = (
        (last_ingested_at - timedelta(days=revision_window_days)).date().replace(day=1)
    )
    is_expired = date_of("observed_at") < cutoff
    cutoff_week = raw.spec.period_of(cutoff)
    for table in (warehouse.open(catalog.STAGING), raw):
        weeks = [week for week in table.periods if week <= cutoff_week]
        expired_rows = table.read(weeks).filter(is_expired)
        if expired_rows.isEmpty():
            continue
        if table is raw:
            warehouse.open(catalog.ARCHIVE).upsert(expired_rows)
        table.write(table.read([cutoff_week]).filter(~is_expired), replacing=weeks)
    return cutoff


def count_rows_per_month(warehouse: Warehouse) -> DataFrame:
    """Count each layer's rows and the summarised readings, per city and month."""
    layers = {
        "raw_rows": catalog.RAW,
        "archived_rows": catalog.ARCHIVE,
        "staged_rows": catalog.STAGING,
        "daily_rows": catalog.DAILY,
    }
    daily = warehouse.read(catalog.DAILY).withColumnRenamed("observation_date", "day")
    rows = daily.select(*catalog.CITY_KEY, "day", "hourly_readings")
    for name, spec in layers.items():
        for table in warehouse.existing([spec]):
            labels = date_of(spec.dated_by).alias("day"), F.lit(name).alias("layer")
            rows = rows.unionByName(
                table.read().select(*catalog.CITY_KEY, *labels), True
            )
    return rows.groupBy(
        *catalog.CITY_KEY, F.trunc("day", "month").alias("month_start")
    ).agg(
        *(F.count_if(F.col("layer") == name).alias(name) for name in layers),
        F.zeroifnull(F.sum("hourly_readings")).alias("summarised_readings"),
    )


def canonicalise_city_names(warehouse: Warehouse, cities: DataFrame) -> None:
    """Replace each city's name variants with one canonical name in every layer.

    Readings that then share a city and timestamp are deduplicated, keeping the latest ingested.
    Only the weekly partitions containing affected cities are rewritten. Archived readings are not
    renamed.
    """
    raw = warehouse.open(catalog.RAW)
    variants = materialise(_find_name_variants(raw.read(), cities), "spellings")
    if variant_count := variants.count():
        candidates, _ = sift(raw.read(), variants, catalog.CITY_KEY, variant_count)
        affected = salted_join(
            candidates, variants, catalog.CITY_KEY, ["id"], counts=variants
        )
        affected = materialise(affected, "respelt")
        renamed = affected.withColumn("city_name", F.col("kept_name")).select(
            *raw.schema.names
        )
        raw.merge(
            get_latest_per_key(renamed, raw.spec.keys, ["ingested_at", "id"]),
            scope=affected,
        )
    if not repair(warehouse):
        # A previous attempt may have failed after updating the daily table but before the marts.
        rebuild_marts(warehouse)


def _find_name_variants(raw: DataFrame, cities: DataFrame) -> DataFrame:
    """Return each name that has variants, its reading ``count`` and its canonical ``kept_name``."""
    listed_cities = cities.select(*catalog.CITY_KEY, F.lit(True).alias("is_listed"))
    name_counts = (
        raw.groupBy(*catalog.CITY_KEY)
        .count()
        .join(listed_cities, list(catalog.CITY_KEY), "left")
    )
    city_window = Window.partitionBy("folded")
    priority_window = city_window.orderBy(
        F.desc_nulls_last("is_listed"), F.desc("count"), "city_name"
    )
    return (
        name_counts.withColumn("folded", normalize_name("city_name"))
        .withColumn("kept_name", F.first("city_name").over(priority_window))
        .withColumn("spellings", F.count("*").over(city_window))
        .filter("spellings > 1")
        .select(*catalog.CITY_KEY, "count", "kept_name")
    )
