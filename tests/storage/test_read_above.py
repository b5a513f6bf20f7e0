"""Tests that rows above a high-water mark are read without scanning those written below it."""

from unittest.mock import patch

import pytest

from obsflow import catalog
from obsflow.ingestion.intake import feed_to_deliveries
from obsflow.ingestion.loader import load_deliveries
from obsflow.plans.transform import update_staging
from obsflow.sandbox import create_sandbox
from obsflow.storage.spec import TableSpec
from obsflow.storage.table import Table
from tests.support.compare import assert_same_rows, values
from tests.support.rows import make_feed_record, make_df, march, make_reading

SPEC = TableSpec("test", "stamps", ("key",), dated_by="at", marks=("stamp",))


@pytest.fixture
def stamped(spark):
    def make_stamped_df(*pairs, at=march(4)):
        rows = [(key, at, stamp) for key, stamp in pairs]
        return make_df(spark, "key long, at timestamp_ntz, stamp long", rows)

    return make_stamped_df


@pytest.fixture
def table(warehouse, stamped):
    table = warehouse.open(SPEC)
    table.overwrite(stamped((1, 1), (2, 1), (2, 1), (3, None), (None, 1)))
    table.greatest("stamp")
    return table


def assert_read_above_matches_filter(table, *watermarks):
    for watermark in watermarks:
        assert_same_rows(
            table.read_above("stamp", watermark),
            table.read().filter(f"stamp > {watermark}"),
        )


def test_staging_reads_only_files_from_latest_load(spark, tables):
    inputs = tables(
        raw_observations=[make_reading(march(19, n), 1.0) for n in range(3)]
    ).inputs
    warehouse = create_sandbox(inputs, catalog.RAW)
    update_staging(warehouse)
    for n in (1, 2):
        files_before = set(warehouse.read(catalog.RAW).inputFiles())
        record = make_feed_record(march(19, n), 1.0 + n, received_at=march(21 + n))
        load_deliveries(
            warehouse, feed_to_deliveries(make_df(spark, "feed_records", [record]))
        )
        with patch.object(
            Table, "upsert", autospec=True, side_effect=Table.upsert
        ) as upsert_spy:
            update_staging(warehouse)

        scanned_files = set(upsert_spy.call_args.args[1].inputFiles())
        assert (
            scanned_files
            == set(warehouse.read(catalog.RAW).inputFiles()) - files_before
        )

    assert values(warehouse.read(catalog.STAGING), "temperature_celsius") == [
        1.0,
        2.0,
        3.0,
    ]


def test_read_above_matches_full_scan_with_nulls_and_duplicate_keys(table, stamped):
    table.upsert(stamped((2, 2), (2, 2), (None, 2)).union(stamped((7, None), at=None)))
    assert_read_above_matches_filter(table, 0, 1)

    table.upsert(
        stamped((1, 3), (1, 3), (3, None), (None, 3)).union(stamped((7, 3), at=None))
    )
    assert_read_above_matches_filter(table, 0, 1, 2, 3)


def test_read_above_excludes_row_updated_to_below_watermark(
    table, stamped, monkeypatch
):
    table.upsert(stamped((1, 5), (3, 2)))
    table.upsert(stamped((1, 0), (4, 6)))
    assert values(table.read_above("stamp", 1), "key") == [3, 4]

    monkeypatch.setattr("obsflow.storage.table._MAX_CHANGES_PER_PERIOD", 1)
    for threshold in (1, 0):
        table.compact(threshold)
        assert_read_above_matches_filter(table, 1, 5)


def test_read_above_includes_rows_appended_after_upsert(table, stamped):
    table.upsert(stamped((1, 2)))
    table.append(stamped((8, 3)))
    assert values(table.read_above("stamp", 1), "key") == [1, 8]

    table.upsert(stamped((9, 4)))
    assert values(table.read_above("stamp", 2), "key") == [8, 9]
