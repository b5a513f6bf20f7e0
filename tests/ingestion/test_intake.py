"""Tests for the shuffles that each source intake performs before the loader runs."""

import re

import pytest

from obsflow import catalog
from obsflow.ingestion.intake import feed_intake
from obsflow.storage.scratch import cached
from tests.support.compare import values
from tests.support.plans import get_physical_plan
from tests.support.rows import make_feed_record, march


def feed(tables, num_invalid_batches):
    """Build six two-record batches, all duplicated. Each invalid batch has a null timestamp."""
    timestamps = [None if n < num_invalid_batches else march(20, n) for n in range(12)]
    records = [
        make_feed_record(ts, batch_id=n % 6, record_id=n << 20)
        for n, ts in enumerate(timestamps)
    ]
    return tables(feed_records=records * 2).inputs.feed


@pytest.mark.parametrize("faulty_batches", [1, 4])
def test_accepted_and_rejected_records_share_one_validation_pass(
    tables, small_tasks, faulty_batches
):
    feed_df = feed(tables, faulty_batches)
    intake = feed_intake(feed_df)
    rejected_df = intake.records[catalog.REJECTED_RECORDS]

    with cached(intake.screened):
        assert (
            "Exchange"
            not in get_physical_plan(rejected_df).partition("InMemoryRelation")[0]
        )
        assert rejected_df.columns == ["batch_id", *feed_df.drop("batch_id").columns]
        assert values(rejected_df, "batch_id") == sorted([*range(faulty_batches)] * 2)
        assert intake.deliveries.count() == 12 - 2 * faulty_batches


def test_receipt_counts_do_not_reshuffle_record_ids(tables, small_tasks):
    receipts_df = feed_intake(feed(tables, 1)).receipts

    assert not re.search(
        r"hashpartitioning\(.*record_id", get_physical_plan(receipts_df)
    )
    assert values(receipts_df, "delivery_id", "failed", "rows_fetched") == [
        (batch_id, batch_id == 0, 2) for batch_id in range(6)
    ]
