"""Registry of reports by name, each bound to the warehouse tables it reads.

Day-level reports read the daily table, which has far fewer rows than the readings. The input
directory supplies only tables that aren't stored in the warehouse, such as the city list.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from obsflow.analytics import climate, extremes, indices, normals, periods, sketches
from obsflow.catalog import CITY_STATS, DAILY, HISTORY, RAW, STAGING
from obsflow.history import reports as history
from obsflow.ingestion import feed_reports
from obsflow.plans.repair import reconcile_layers
from obsflow.quality import coverage, sensors
from obsflow.sources.inputs import Inputs
from obsflow.spatial import neighbours, regions
from obsflow.storage.spec import TableSpec
from obsflow.storage.warehouse import Warehouse

Report = Callable[[Warehouse, Inputs], DataFrame]


def _bind_tables(
    report_fn: Callable[..., DataFrame], *tables: TableSpec | str
) -> Report:
    """Bind a report function to warehouse tables (by spec) and input tables (by name)."""

    def run_report(warehouse: Warehouse, inputs: Inputs) -> DataFrame:
        dfs = (
            inputs.read(t) if isinstance(t, str) else warehouse.read(t) for t in tables
        )
        return report_fn(*dfs)

    return run_report


REPORTS: dict[str, Report] = {
    "upsert_change_counts": _bind_tables(
        feed_reports.change_counts, RAW, "feed_records"
    ),
    "layer_reconciliation": _bind_tables(reconcile_layers, RAW, STAGING, DAILY),
    "stats_as_of_lookups": _bind_tables(
        history.answer_lookups, "stat_lookups", HISTORY
    ),
    "readings_beyond_known_records": _bind_tables(
        history.readings_beyond_records, RAW, HISTORY
    ),
    "snapshot_change_log": _bind_tables(history.change_log, HISTORY),
    "snapshot_integrity_audit": _bind_tables(history.integrity_issues, HISTORY),
    "source_freshness": _bind_tables(coverage.freshness, RAW, "cities"),
    "coordinate_drift": _bind_tables(coverage.coordinate_drift, RAW, "cities"),
    "city_name_variants": _bind_tables(
        coverage.name_variants, "cities", RAW, "feed_records"
    ),
    "default_fill_bias": _bind_tables(coverage.default_fill_bias, RAW),
    "hourly_gaps": _bind_tables(sensors.outages, RAW),
    "hourly_grid_fill": _bind_tables(sensors.hourly_grid, RAW),
    "temperature_spikes": _bind_tables(sensors.spikes, RAW),
    "stuck_sensor_runs": _bind_tables(sensors.stuck_runs, RAW),
    "monthly_rollup": _bind_tables(periods.monthly_rollup, DAILY),
    "monthly_climate_indices": _bind_tables(indices.monthly_indices, DAILY),
    "rolling_week_stats": _bind_tables(periods.trailing_week, DAILY),
    "local_day_aggregates": _bind_tables(periods.solar_days, STAGING),
    "diurnal_profile": _bind_tables(periods.diurnal_profile, STAGING),
    "record_breaking_days": _bind_tables(extremes.record_breaking_days, DAILY),
    "daily_city_leaders": _bind_tables(extremes.city_leaders, DAILY),
    "warm_spells": _bind_tables(extremes.warm_spells, DAILY),
    "peak_rain_windows": _bind_tables(extremes.peak_rain, RAW),
    "clipped_city_normals": _bind_tables(normals.clipped_normals, RAW),
    "smoothed_daily_temperature": _bind_tables(normals.smoothed_temperature, DAILY),
    "city_temperature_trend": _bind_tables(normals.temperature_trend, DAILY),
    "unusual_days": _bind_tables(normals.unusual_days, DAILY),
    "climate_clusters": _bind_tables(climate.climate_clusters, CITY_STATS),
    "approx_city_percentiles": _bind_tables(sketches.city_percentiles, RAW),
    "neighbour_check": _bind_tables(neighbours.neighbour_check, DAILY, "cities"),
    "nearest_reporting_cities": _bind_tables(
        neighbours.nearest_reporting, "cities", RAW
    ),
    "grid_cell_daily": _bind_tables(regions.grid_cell_daily, STAGING),
    "rain_systems": _bind_tables(regions.rain_systems, RAW, "cities"),
}
