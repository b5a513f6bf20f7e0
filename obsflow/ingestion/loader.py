"""Upsert readings into the raw table, which holds one row per city and timestamp."""

import logging
from collections import Counter
from collections.abc import Collection, Iterable, Sequence
from contextlib import ExitStack
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from obsflow import catalog
from obsflow.functions.timestamps import timestamp_literal
from obsflow.ingestion.intake import SOURCES, ValidatedInput, open_sources
from obsflow.operators.layout import union_all
from obsflow.operators.merge import get_latest_per_key, upsert
from obsflow.operators.numbering import with_unique_ids
from obsflow.operators.spread import (
    STRAND,
    is_hot_key,
    is_small,
    spread_strands,
    series_partition_key,
)
from obsflow.parallel import run_concurrently
from obsflow.session import temporary_defaults
from obsflow.sources.inputs import Inputs
from obsflow.sources.schemas import COORDINATES, READING_KEY, SCHEMAS
from obsflow.storage.scratch import cached
from obsflow.storage.table import Table
from obsflow.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Lets a join skip the shuffle when both sides are co-partitioned on a subset of the join keys.
_JOIN_IN_PLACE = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def ingest_sources(
    warehouse: Warehouse,
    inputs: Inputs,
    source_names: Iterable[str] = SOURCES,
    lineage: Sequence[str] = (),
) -> dict[str, int]:
    """Validate and :func:`ingest` the named sources (default: all registered)."""
    validated_inputs = [
        source.screen(source.rows) for source in open_sources(inputs, source_names)
    ]
    return ingest(warehouse, validated_inputs, lineage)


def ingest(
    warehouse: Warehouse,
    validated_inputs: Sequence[ValidatedInput],
    lineage: Sequence[str] = (),
    run_at: datetime | None = None,
) -> dict[str, int]:
    """Load all sources in one write, quarantine failures and return loaded row counts per source.

    Inserts, updates and no-ops all count as loaded. The sources are merged before the write, which
    prevents lost updates and race conditions between them. See :func:`load_deliveries` for
    ``lineage``.

    Receipts record the scheduled run, if any. They are written last, so a receipt guarantees that
    its delivery was loaded or quarantined.
    """
    with ExitStack() as caches:
        for validated_input in validated_inputs:
            caches.enter_context(cached(validated_input.screened))
        deliveries = union_all(
            validated_input.deliveries for validated_input in validated_inputs
        )
        quarantine_writes = [
            partial(warehouse.open(spec).upsert, df)
            for validated_input in validated_inputs
            for spec, df in validated_input.records.items()
        ]
        load = partial(load_deliveries, warehouse, deliveries, lineage)
        counts, *_ = run_concurrently(warehouse.spark, load, *quarantine_writes)
        run_timestamp = (
            timestamp_literal(run_at) if run_at else F.lit(None).cast("timestamp_ntz")
        )
        receipts = union_all(
            i.receipts.withColumn("source", F.lit(i.source)) for i in validated_inputs
        )
        warehouse.open(catalog.RECEIPTS).upsert(
            receipts.withColumn("taken_at", run_timestamp)
        )
    rows_loaded = {i.source: counts[i.source] for i in validated_inputs}
    logger.info("rows loaded: %s", rows_loaded)
    return rows_loaded


def ensure_raw_table(warehouse: Warehouse) -> Table:
    """Create the raw table, or add any columns missing from an older schema."""
    raw = warehouse.open(catalog.RAW)
    if added_columns := raw.ensure_columns(
        StructType.fromDDL(SCHEMAS["raw_observations"])
    ):
        logger.info("columns added to the raw table: %s", ", ".join(added_columns))
    return raw


def load_deliveries(
    warehouse: Warehouse, deliveries: DataFrame, lineage: Sequence[str] = ()
) -> Counter[str]:
    """Upsert deliveries, writing only the affected readings, and return row counts per source.

    ``lineage`` lists delivery columns to add permanently to the table: ``last_source`` to track
    where a reading came from, or ``delivery_order`` to prevent a late-arriving delivery from
    overwriting a newer one.
    """
    raw = ensure_raw_table(warehouse)
    raw.ensure_columns(
        StructType([*raw.schema, *(deliveries.schema[name] for name in lineage)])
    )
    source_counts = Counter()
    week_counts = Counter()
    hot_keys = set()
    for source, week, row_count, group_hot_keys in _compute_delivery_stats(
        deliveries
    ).collect():
        source_counts[source] += row_count
        week_counts[week.isoformat()] += row_count
        hot_keys.update(group_hot_keys)
    if size := week_counts.total():
        last_id = _get_max_id(warehouse, raw)
        stored = raw.read_candidates(deliveries, week_counts)
        with temporary_defaults(
            warehouse.spark, {} if is_small(size) else _JOIN_IN_PLACE
        ):
            raw.upsert(upsert_readings(stored, deliveries, last_id, size, hot_keys))
    return source_counts


def upsert_readings(
    stored: DataFrame,
    deliveries: DataFrame,
    last_id: int,
    size: int = 0,
    hot_keys: Collection[int] = (),
) -> DataFrame:
    """Return the rows to upsert, taking each reading's measures from its latest delivery.

    Stored readings keep their id and coordinates. New ones get an id above ``last_id`` and the
    coordinates of their first delivery. Each side is shuffled once: by city and timestamp, or by
    series partition key if the delivery count ``size`` is large.

    That shuffle would leave one task sorting all duplicates of a reading. To limit skew, deliveries
    whose partition key is in ``hot_keys`` are deduplicated first, starting on the map side.
    """
    keys = READING_KEY
    if not is_small(size):
        if hot_keys:
            has_hot_key = series_partition_key(*READING_KEY).isin(sorted(hot_keys))
            deduplicated = _deduplicate_deliveries(deliveries.filter(has_hot_key), keys)
            deliveries = deliveries.filter(~has_hot_key).unionByName(deduplicated)
        stored = spread_strands(stored, *READING_KEY, size)
        deliveries = spread_strands(deliveries, *READING_KEY, size)
        keys = (*READING_KEY, STRAND)
    changes = _deduplicate_deliveries(deliveries, keys)
    return upsert(
        stored,
        with_unique_ids(changes, keys, "id", last_id),
        keys,
        keep=("id", *COORDINATES),
        unless_older_by=(
            "delivery_order" if "delivery_order" in stored.columns else None
        ),
    ).drop(STRAND)


def _deduplicate_deliveries(deliveries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest delivery for each reading, with the coordinates of its first delivery."""
    first_delivery = F.min(F.struct("delivery_order", *COORDINATES))
    coordinates = {name: first_delivery[name] for name in COORDINATES}
    return get_latest_per_key(deliveries, keys, ["delivery_order"], **coordinates)


def _compute_delivery_stats(deliveries: DataFrame) -> DataFrame:
    """Return the delivery count and hot partition keys (a few per task) by source and week."""
    week = catalog.RAW.period_column().alias("week")
    partition_key = series_partition_key(*READING_KEY).alias(STRAND)
    key_counts = deliveries.groupBy("last_source", week, partition_key).count()
    hot_keys = F.collect_list(F.when(is_hot_key(F.col("count")), F.col(STRAND)))
    return key_counts.groupBy("last_source", "week").agg(F.sum("count"), hot_keys)


def _get_max_id(warehouse: Warehouse, raw: Table) -> int:
    return max(
        table.greatest("id") or 0
        for table in (raw, *warehouse.existing([catalog.ARCHIVE]))
    )
