"""Tests that key prefiltering shuffles few base rows, even when upserts are skewed to one week."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from obsflow.operators import merge, sieve
from obsflow.storage.spec import TableSpec
from tests.support.compare import values

SPEC = TableSpec("test", "levels", ("id",), dated_by="day", marks=("id",))
ROWS_PER_WEEK = 5000
# Matches ten rows in each of the first two weeks and 10% of the third.
AFFECTED_ROWS_PREDICATE = "id % if(week = 2, 10, 500) = 0"


@pytest.fixture
def rows(spark):
    df = spark.range(3 * ROWS_PER_WEEK).withColumn(
        "week", F.expr(f"int(id div {ROWS_PER_WEEK})")
    )
    return df.selectExpr(
        "*", "date_add(DATE '2024-03-04', 7 * week) AS day", "'old' AS level"
    )


@pytest.fixture
def table(warehouse, rows, small_tasks, monkeypatch):
    """Three weekly partitions with known row counts, and key prefilters sized for 64 keys."""
    monkeypatch.setattr(sieve, "_MAX_WORDS", 16)
    table = warehouse.open(SPEC)
    table.overwrite(rows)
    table.greatest("id")
    return table


def test_read_with_skewed_upserts_limits_shuffle_of_other_partitions(
    table, rows, monkeypatch
):
    shuffled_by_week = Counter()

    def sift_spy(*args):
        candidates_df, unmatched_df = sieve.sift(*args)
        shuffled_by_week.update(values(candidates_df, "week"))
        return candidates_df, unmatched_df

    table.upsert(rows.filter(AFFECTED_ROWS_PREDICATE).withColumn("level", F.lit("new")))
    monkeypatch.setattr(merge, "sift", sift_spy)

    expected_df = rows.withColumn(
        "level", F.expr(f"if({AFFECTED_ROWS_PREDICATE}, 'new', 'old')")
    )
    assert values(table.read(), "id", "level") == values(expected_df, "id", "level")
    assert 20 <= shuffled_by_week[0] + shuffled_by_week[1] < 200


def test_large_key_lookup_does_not_shuffle_entire_partition(table, rows, monkeypatch):
    monkeypatch.setattr(sieve, "_MAX_WORDS", 128)
    lookup_df = rows.filter("id % if(week = 2, 5, 500) = 0")

    candidates_df = table.read_candidates(
        lookup_df, dict(zip(table.periods, (10, 10, 1000)))
    )

    ids = values(candidates_df, "id")
    assert set(values(lookup_df, "id")) <= set(ids)
    assert len(ids) == len(set(ids)) < 1300
