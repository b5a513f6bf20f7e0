"""Dry-run reports that show the effect of a feed load without performing it."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obsflow.functions.timestamps import date_of
from obsflow.operators.merge import get_latest_per_key
from obsflow.operators.numbering import with_sequential_ids
from obsflow.operators.series import with_lag_and_lead
from obsflow.sources.feed import (
    RECORD_ORDER,
    get_accepted_records,
    is_invalid_record,
    record_error_conditions,
)
from obsflow.sources.schemas import MEASURES, READING_KEY
from obsflow.storage.scratch import cached, materialise


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return the latest record for each reading, with its delivery and distinct version counts."""
    keyed = records.dropna(subset=READING_KEY)
    versions = keyed.groupBy(*READING_KEY, "record_id", "received_at", *MEASURES).agg(
        F.count("*").alias("deliveries")
    )
    return get_latest_per_key(
        versions,
        READING_KEY,
        RECORD_ORDER,
        deliveries=F.sum("deliveries"),
        versions=F.count("*"),
    )


def rejected_batch_summary(rejected: DataFrame) -> DataFrame:
    """Count total records, invalid records and errors by type for each rejected batch."""
    return rejected.groupBy("batch_id").agg(
        F.count("*").alias("records"),
        F.count_if(is_invalid_record()).alias("bad_records"),
        *(
            F.count_if(condition).alias(name)
            for name, condition in record_error_conditions().items()
        ),
    )


def assign_ids_by_arrival(raw: DataFrame, records: DataFrame) -> DataFrame:
    """Assign sequential ids to new readings by first arrival, starting after the max stored id."""
    first_arrivals = (
        get_accepted_records(records)
        .groupBy(*READING_KEY)
        .agg(F.min(F.struct(*RECORD_ORDER)).alias("first"))
        .select(*READING_KEY, "first.*")
    )
    new_readings = first_arrivals.join(raw, list(READING_KEY), "left_anti")
    last_id = raw.agg(F.max("id")).first()[0] or 0
    with cached(new_readings):
        numbered = with_sequential_ids(new_readings, RECORD_ORDER, "id", after=last_id)
    return numbered.select(
        *READING_KEY, F.col("record_id").alias("first_record_id"), "id"
    )


def change_counts(raw: DataFrame, records: DataFrame) -> DataFrame:
    """Count the inserts, updates and no-ops among the accepted records for each load date."""
    accepted = get_accepted_records(records).select(
        *READING_KEY, *RECORD_ORDER, *MEASURES
    )
    accepted = materialise(accepted, "accepted")
    with_previous = with_lag_and_lead(accepted, READING_KEY, RECORD_ORDER, MEASURES)
    stored = raw.select(*READING_KEY, F.struct(*MEASURES).alias("stored"))
    before = F.coalesce("previous", "stored")
    after = F.struct(*MEASURES)
    return (
        with_previous.join(stored, list(READING_KEY), "left")
        .groupBy(date_of("received_at").alias("load_date"))
        .agg(
            F.count("*").alias("attempted"),
            F.count_if(before.isNull()).alias("inserted"),
            F.count_if(before != after).alias("changed"),
            F.count_if(before == after).alias("unchanged"),
        )
    )


def lateness_profile(records: DataFrame) -> DataFrame:
    """Count records by days late, with the cumulative share each lookback window would cover."""
    delays = (
        records.dropna(subset=READING_KEY)
        .select(
            "record_id",
            "city_name",
            date_of("observed_at").alias("day"),
            F.datediff(date_of("received_at"), date_of("observed_at")).alias(
                "days_late"
            ),
        )
        .distinct()
    )
    profile = delays.groupBy("days_late").agg(
        F.count("*").alias("records"),
        F.count_distinct("city_name", "day").alias("city_days"),
    )
    # There is only one row per days_late value, so unpartitioned windows are safe.
    running_total = F.sum("records").over(Window.orderBy("days_late"))
    total = F.sum("records").over(Window.partitionBy())
    return profile.withColumn("covered_share", running_total / total)
