"""Tests for how pending upserts are handled when their partition is rewritten."""

from datetime import date

import pytest

from obsflow.storage.spec import TableSpec
from tests.support.compare import values

SPEC = TableSpec("test", "levels", ("key",), dated_by="day")
DAYS = {1: date(2024, 3, 4), 2: date(2024, 3, 5), 3: date(2024, 3, 11)}
FIRST_WEEK = "2024-03-04"


@pytest.fixture
def levels(spark):
    def make_levels_df(*pairs):
        rows = [(key, DAYS[key], level) for key, level in pairs]
        return spark.createDataFrame(rows, "key long, day date, level string")

    return make_levels_df


@pytest.fixture
def table(warehouse, levels):
    """A table with two weekly partitions, each with one uncompacted upsert."""
    table = warehouse.open(SPEC)
    table.overwrite(levels((1, "old"), (2, "old"), (3, "old")))
    table.upsert(levels((1, "changed"), (3, "changed")))
    return table


def test_overwrite_discards_pending_upserts(table, levels):
    table.overwrite(levels((2, "new"), (3, "new")))
    assert values(table.read(), "key", "level") == [(2, "new"), (3, "new")]


def test_partition_overwrite_preserves_upserts_in_other_partitions(table, levels):
    table.write(levels((2, "new")), replacing=[FIRST_WEEK])
    assert values(table.read(), "key", "level") == [(2, "new"), (3, "changed")]


def test_merge_supersedes_earlier_upsert(table, levels):
    table.merge(levels((1, "new")))
    assert values(table.read(), "key", "level") == [
        (1, "new"),
        (2, "old"),
        (3, "changed"),
    ]


def test_compaction_applies_and_clears_pending_upserts(table):
    files_before = set(table.read().inputFiles())
    table.compact(share=0)
    version = table.version
    table.compact(share=0)

    assert table.version == version
    assert files_before.isdisjoint(table.read().inputFiles())
    assert values(table.read(), "key", "level") == [
        (1, "changed"),
        (2, "old"),
        (3, "changed"),
    ]
