"""Detect and repair the days that incremental runs miss."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow import catalog
from obsflow.catalog import CITY_DAY_KEY
from obsflow.functions.timestamps import date_of, epoch_days
from obsflow.operators.sieve import sift
from obsflow.operators.skew import salted_join
from obsflow.plans.models import (
    DAILY_METRICS,
    daily_from_raw,
    daily_model,
    staging_model,
)
from obsflow.plans.transform import read_all_cleaned_readings, rebuild_marts
from obsflow.sources.schemas import MEASURES
from obsflow.storage.scratch import materialise
from obsflow.storage.table import Table
from obsflow.storage.warehouse import Warehouse

# Broadcast the affected city-day keys if their worst-case size (one per reading) fits this limit.
_BROADCAST_BYTES = 32 << 20
_KEY_OVERHEAD_BYTES = 32


class AffectedDays:
    """The city and observation date pairs covered by a batch of readings, regardless of age."""

    def __init__(self, readings: DataFrame) -> None:
        observation_date = date_of("observed_at").alias("observation_date")
        self.city_days = readings.select("city_name", observation_date).distinct()
        key_bytes = F.sum(
            F.zeroifnull(F.octet_length("city_name")) + _KEY_OVERHEAD_BYTES
        )
        # Safe to collect: there is only one row per calendar date.
        bytes_per_date = dict(
            readings.groupBy(observation_date).agg(key_bytes).collect()
        )
        self.dates = sorted(bytes_per_date)
        self._key_bytes = sum(bytes_per_date.values())

    def readings_in(self, table: Table) -> DataFrame:
        """Return the table's readings for the affected city-days, scanning only their partitions.

        A small key set is broadcast to avoid shuffling stored rows. For a large one, rows are
        prefiltered and counted first, and skewed city-days are salted across tasks.
        """
        date_filter = date_of("observed_at").isin(
            [date_of(F.lit(str(day))) for day in self.dates]
        )
        rows = table.read(table.spec.periods_of(self.dates)).filter(date_filter)
        affected_keys = self.city_days.select(
            "city_name", epoch_days("observation_date").alias("_day")
        )
        keyed_rows = rows.withColumn("_day", epoch_days("observed_at"))
        if self._key_bytes <= _BROADCAST_BYTES:
            matched = keyed_rows.join(
                F.broadcast(affected_keys), affected_keys.columns, "left_semi"
            )
        else:
            max_keys = self._key_bytes // _KEY_OVERHEAD_BYTES
            candidates, _ = sift(
                keyed_rows, affected_keys, affected_keys.columns, max_keys
            )
            matched = salted_join(
                candidates,
                affected_keys,
                affected_keys.columns,
                ["observed_at"],
                "left_semi",
            )
        return matched.drop("_day")

    def recompute(self, daily: Table, readings: DataFrame) -> None:
        """Re-aggregate the affected days from all their readings, deleting days with none left."""
        periods = daily.spec.periods_of(self.dates)
        daily.merge(daily_from_raw(readings), scope=self.city_days, periods=periods)


def repair(warehouse: Warehouse) -> int:
    """Repair staging, the daily table and the marts so that they match a full rebuild.

    Returns the number of city-days that differed. All readings are scanned, but only the weekly
    and monthly partitions with differences are rewritten.
    """
    raw, staging, daily = map(
        warehouse.open, (catalog.RAW, catalog.STAGING, catalog.DAILY)
    )
    reconciliation = reconcile_layers(raw.read(), staging.read(), daily.read())
    stale_dates = (
        reconciliation.filter("lagging_layer = 'staging'")
        .select("observation_date")
        .collect()
    )
    if weeks := staging.spec.periods_of(day for (day,) in stale_dates):
        staging.write(staging_model(raw.read(weeks)), replacing=weeks)

    rebuilt = materialise(daily_model(read_all_cleaned_readings(warehouse)), "rebuilt")
    drifted_days = materialise(
        find_daily_drift(daily.read(), rebuilt).select(*CITY_DAY_KEY), "drifted"
    )
    daily.merge(
        rebuilt.join(drifted_days, list(CITY_DAY_KEY), "left_semi"), scope=drifted_days
    )
    if repaired_count := drifted_days.count():
        rebuild_marts(warehouse)
    return repaired_count


def find_daily_drift(kept: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Return the city-days that are ``missing``, ``extra`` or ``stale`` in the stored table."""
    metrics = F.struct(*DAILY_METRICS, "hourly_readings")
    joined = kept.select(*CITY_DAY_KEY, metrics.alias("kept")).join(
        rebuilt.select(*CITY_DAY_KEY, metrics.alias("rebuilt")),
        list(CITY_DAY_KEY),
        "full",
    )
    drift = (
        F.when(F.isnull("kept"), "missing")
        .when(F.isnull("rebuilt"), "extra")
        .otherwise("stale")
    )
    reported_metrics = {
        "readings": "hourly_readings",
        "avg_temp_celsius": "avg_temp_celsius",
        "precipitation_mm": "total_precipitation_mm",
    }
    comparison_columns = (
        F.col(side)[metric].alias(f"{side}_{name}")
        for name, metric in reported_metrics.items()
        for side in ("kept", "rebuilt")
    )
    mismatches = joined.filter(~F.col("kept").eqNullSafe(F.col("rebuilt")))
    return mismatches.select(*CITY_DAY_KEY, drift.alias("drift"), *comparison_columns)


def reconcile_layers(raw: DataFrame, staging: DataFrame, daily: DataFrame) -> DataFrame:
    """Return each layer's reading count and the first lagging layer, per date.

    Staging is also compared with the cleaned raw rows by checksum to detect missed revisions.
    Each table is aggregated to one row per date separately, so no readings are shuffled or joined.
    """

    def aggregate_by_date(readings: DataFrame, count_name: str) -> DataFrame:
        return readings.groupBy(date_of("observed_at").alias("observation_date")).agg(
            F.count("*").alias(count_name),
            F.bit_xor(F.xxhash64("observation_id", "city_name", *MEASURES)).alias(
                "checksum"
            ),
        )

    count_columns = ("valid_readings", "staged_readings", "summarised_readings")
    valid_count, staged_count, summarised_count = (
        F.zeroifnull(F.sum(name)) for name in count_columns
    )
    daily_counts = daily.select(
        "observation_date", F.col("hourly_readings").alias("summarised_readings")
    )
    lagging_layer = F.when(F.bit_xor("checksum") != 0, "staging").when(
        staged_count != summarised_count, "daily"
    )
    return (
        aggregate_by_date(staging_model(raw), "valid_readings")
        .unionByName(
            aggregate_by_date(staging, "staged_readings"), allowMissingColumns=True
        )
        .unionByName(daily_counts, allowMissingColumns=True)
        .groupBy("observation_date")
        .agg(valid_count, staged_count, summarised_count, lagging_layer)
        .toDF("observation_date", *count_columns, "lagging_layer")
    )
