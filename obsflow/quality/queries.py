"""Data quality checks and audits that run on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from obsflow import catalog
from obsflow.functions.timestamps import utc_now
from obsflow.plans.transform import transform
from obsflow.quality import coverage, sensors
from obsflow.quality.rules import (
    ROW_ID_COLUMNS,
    read_rules,
    find_rule_failures,
    build_rule_report,
)
from obsflow.sandbox import create_sandbox
from obsflow.sources.inputs import Inputs
from obsflow.storage.warehouse import Warehouse


def rule_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the configured rules on the source tables, then store and return the report."""
    inputs = Inputs(spark, data_dir)
    tables = {name: inputs.read(name) for name in ROW_ID_COLUMNS}
    report = build_rule_report(tables, read_rules(inputs.read("quality_rules")))
    return Warehouse.scratch(spark).store(catalog.RULE_REPORT, report)


def rule_failing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the source rows that fail each configured rule."""
    inputs = Inputs(spark, data_dir)
    tables = {name: inputs.read(name) for name in ROW_ID_COLUMNS}
    failures = find_rule_failures(tables, read_rules(inputs.read("quality_rules")))
    return Warehouse.scratch(spark).store(catalog.RULE_FAILURES, failures)


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each city's data lag and whether it exceeds the recompute window."""
    inputs = Inputs(spark, data_dir)
    return coverage.freshness(inputs.raw, inputs.cities)


def coordinate_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the coordinates in each city's readings with those in the city list."""
    inputs = Inputs(spark, data_dir)
    return coverage.coordinate_drift(inputs.raw, inputs.cities)


def city_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cities whose data is split across multiple spellings of their name."""
    inputs = Inputs(spark, data_dir)
    return coverage.name_variants(inputs.cities, inputs.raw, inputs.feed)


def default_fill_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the staging defaults for missing values bias each city's means."""
    return coverage.default_fill_bias(Inputs(spark, data_dir).raw)


def hourly_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outages in each city's hourly series, to plan backfills."""
    return sensors.outages(Inputs(spark, data_dir).raw)


def hourly_grid_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each city's temperatures to hourly, interpolating gaps of up to six hours."""
    return sensors.hourly_grid(Inputs(spark, data_dir).raw)


def temperature_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find single-reading temperature spikes, which would corrupt all-time extremes."""
    return sensors.spikes(Inputs(spark, data_dir).raw)


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of five hours or more in which a city's temperature stayed constant."""
    return sensors.stuck_runs(Inputs(spark, data_dir).raw)
