"""Source adapters that validate and normalise input for the loader.

To add a source, write a function that returns a :class:`ValidatedInput`, wrap it in a
:class:`Source` and register a factory for that source in :data:`SOURCES`.
"""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow import catalog
from obsflow.functions.timestamps import timestamp_literal
from obsflow.ingestion.metrics import build_batch_receipts, build_response_receipts
from obsflow.sources.feed import BATCH_PART, validate_records
from obsflow.sources.inputs import Inputs
from obsflow.sources.responses import (
    explode_readings,
    get_failed_responses,
    validate_responses,
)
from obsflow.sources.schemas import COORDINATES, MEASURES, READING_KEY
from obsflow.storage.spec import TableSpec

API_SOURCE = "api"
FEED_SOURCE = "feed"


@dataclass(frozen=True)
class ValidatedInput:
    """One source's input for a single load, split into valid and quarantined rows."""

    source: str
    # Valid readings, in the schema produced by :func:`to_deliveries`.
    deliveries: DataFrame
    # Rows for the source's quarantine tables.
    records: Mapping[TableSpec, DataFrame]
    # One audit row per response or batch, whether valid or not.
    receipts: DataFrame
    # The validated DataFrame that the others derive from. Expensive, so cached during the load.
    screened: DataFrame


@dataclass(frozen=True)
class Source:
    """A source's landed data and the settings that scheduled runs use to ingest it."""

    name: str
    rows: DataFrame
    # Column that identifies a delivery. Rows with the same value load or fail together.
    delivery_id: str
    # A delivery is due once the run time reaches its maximum value in this column.
    due_by: str
    screen: Callable[[DataFrame], ValidatedInput]
    # Whether a delivery is attributed to its original run even if a later run ingests it.
    keeps_its_run: bool

    def intake(self, df: DataFrame, run_at: datetime) -> ValidatedInput:
        """Validate rows and set ``ingested_at`` to the run time so late arrivals reach staging."""
        validated_input = self.screen(df)
        deliveries = validated_input.deliveries.withColumn(
            "ingested_at", timestamp_literal(run_at)
        )
        if not self.keeps_its_run:
            order = F.col("delivery_order").withField("run", timestamp_literal(run_at))
            deliveries = deliveries.withColumn("delivery_order", order)
        return replace(validated_input, deliveries=deliveries)


def to_deliveries(
    readings: DataFrame,
    source: str,
    ingested_at_col: str,
    sent_at_col: str,
    message_id_col: str,
    position: Column,
) -> DataFrame:
    """Project readings to the loader's input schema.

    ``ingested_at_col`` becomes ``ingested_at``. Deliveries of the same reading are ordered by run
    (initially the ingestion time), then by ingestion time, source name, send time, message id and
    position within the message.
    """
    order = F.struct(
        F.col(ingested_at_col).alias("run"),
        F.col(ingested_at_col).alias("stamp"),
        F.lit(source).alias("source"),
        F.col(sent_at_col).alias("sent_at"),
        F.col(message_id_col).alias("message_id"),
        position.alias("position"),
    )
    return readings.select(
        *READING_KEY,
        *COORDINATES,
        *MEASURES,
        F.col(ingested_at_col).alias("ingested_at"),
        F.lit(source).alias("last_source"),
        order.alias("delivery_order"),
    )


def responses_to_deliveries(validated: DataFrame) -> DataFrame:
    """Convert valid responses to deliveries, using ``run_at`` as the ingestion time."""
    readings = explode_readings(validated.filter(F.isnull("reason")), *COORDINATES)
    return to_deliveries(
        readings,
        API_SOURCE,
        "run_at",
        "fetched_at",
        "response_id",
        F.col("array_index"),
    )


def feed_to_deliveries(records: DataFrame) -> DataFrame:
    """Convert feed records to deliveries, using ``received_at`` as the ingestion time."""
    return to_deliveries(
        records, FEED_SOURCE, "received_at", "received_at", "record_id", F.lit(0)
    )


def response_intake(responses: DataFrame, cities: DataFrame) -> ValidatedInput:
    """Validate API responses. Each gets a receipt, and failures are quarantined with a reason."""
    validated = validate_responses(responses, cities)
    failed = {catalog.FAILED_RESPONSES: get_failed_responses(validated)}
    return ValidatedInput(
        API_SOURCE,
        responses_to_deliveries(validated),
        failed,
        build_response_receipts(validated),
        validated,
    )


def feed_intake(records: DataFrame) -> ValidatedInput:
    """Validate feed batches. The whole batch is quarantined if any of its records is invalid."""
    validated = validate_records(records)
    deliveries = feed_to_deliveries(validated.filter("NOT rejected"))
    rejected = {
        catalog.REJECTED_RECORDS: validated.filter("rejected").drop(
            "rejected", BATCH_PART
        )
    }
    return ValidatedInput(
        FEED_SOURCE, deliveries, rejected, build_batch_receipts(validated), validated
    )


def _open_api_source(inputs: Inputs) -> Source:
    responses = inputs.responses
    validate = partial(response_intake, cities=inputs.cities)
    return Source(
        API_SOURCE, responses, "response_id", "run_at", validate, keeps_its_run=True
    )


def _open_feed_source(inputs: Inputs) -> Source:
    return Source(
        FEED_SOURCE,
        inputs.feed,
        "batch_id",
        "received_at",
        feed_intake,
        keeps_its_run=False,
    )


SOURCES: Mapping[str, Callable[[Inputs], Source]] = {
    API_SOURCE: _open_api_source,
    FEED_SOURCE: _open_feed_source,
}


def open_sources(inputs: Inputs, source_names: Iterable[str] = SOURCES) -> list[Source]:
    """Open the named sources (default: all registered) from a directory of input tables."""
    return [SOURCES[name](inputs) for name in dict.fromkeys(source_names)]
