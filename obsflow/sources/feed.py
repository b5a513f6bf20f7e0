"""Validation for the feed of flat readings. Each batch is accepted or rejected as a whole."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow.functions.columns import any_of
from obsflow.operators.sieve import sift
from obsflow.operators.spread import with_join_hint, is_small, spread
from obsflow.sources.schemas import MAX_NAME_LENGTH

# Ordering columns for records of the same reading. The greatest is the latest.
RECORD_ORDER = ("received_at", "record_id")

# Split batches across tasks in chunks of at most 2 ** _PART_BITS records to support any batch size.
BATCH_PART = "_batch_part"
_PART_BITS = 16


def record_error_conditions() -> dict[str, Column]:
    """Return a violation condition for each raw table constraint. None evaluates to null."""
    name = F.col("city_name")
    return {
        "null_names": name.isNull(),
        "long_names": name.isNotNull() & (F.length(name) > MAX_NAME_LENGTH),
        "null_coordinates": F.isnull("latitude") | F.isnull("longitude"),
        "null_times": F.isnull("observed_at"),
    }


def is_invalid_record() -> Column:
    """Return whether a record violates any raw table constraint."""
    return any_of(record_error_conditions().values())


def get_accepted_records(records: DataFrame) -> DataFrame:
    """Return the deduplicated records from batches with no invalid records."""
    return records.join(
        _find_invalid_batches(records), "batch_id", "left_anti"
    ).distinct()


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return all deduplicated records, valid or not, from batches with an invalid record."""
    return records.join(
        _find_invalid_batches(records), "batch_id", "left_semi"
    ).distinct()


def validate_records(records: DataFrame) -> DataFrame:
    """Deduplicate records and add ``BATCH_PART`` and a batch-level ``rejected`` flag.

    This produces both accepted and rejected records in a single shuffle. If there are too many
    invalid batches to broadcast, only records that pass a prefilter are reshuffled for the join.
    """
    row_count, invalid_count = records.agg(
        F.count("*"), F.count_if(is_invalid_record())
    ).first()
    invalid_batches = _find_invalid_batches(records).withColumn("rejected", F.lit(True))
    candidates = records
    known_valid = records.limit(0)
    if not is_small(invalid_count):
        candidates, known_valid = sift(
            records, invalid_batches, ["batch_id"], invalid_count
        )
    flagged = candidates.join(
        with_join_hint(invalid_batches, invalid_count), "batch_id", "left"
    )
    flagged = flagged.unionByName(known_valid, allowMissingColumns=True).fillna(
        False, "rejected"
    )
    chunked = flagged.withColumn(BATCH_PART, F.shiftright("record_id", _PART_BITS))
    return spread(chunked, ["batch_id", BATCH_PART], row_count).distinct()


def _find_invalid_batches(records: DataFrame) -> DataFrame:
    return records.filter(is_invalid_record()).select("batch_id").distinct()
