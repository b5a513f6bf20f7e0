"""Tests for selective key lookups in weekly partitions with uncompacted upserts."""

import pytest
from pyspark.sql import functions as F

from obsflow.operators.sieve import sift
from obsflow.storage.spec import TableSpec
from tests.support.compare import assert_same_rows, values
from tests.support.plans import get_physical_plan

SPEC = TableSpec("test", "levels", ("id",), dated_by="day")
SCHEMA = "id long, day date, level string"


@pytest.fixture
def rows(spark):
    """Two weeks of 500 rows each. The first row has a null id."""
    day_expr = "date_add(DATE '2024-03-04', int(id div 500) * 7) AS day"
    return spark.range(1000).selectExpr(
        "nullif(id, 0) AS id", day_expr, "'old' AS level"
    )


@pytest.fixture
def table(warehouse, rows, tmp_path_factory):
    """External files with two duplicate rows, a few upserts in one week and many in the other."""
    path = str(tmp_path_factory.mktemp("export") / "adopted")
    rows.union(rows.filter("id IN (2, 30)")).write.parquet(path)
    table = warehouse.open(SPEC)
    table.adopt(path, SCHEMA)
    for level, predicate in (
        ("new", "id < 10 OR id > 700"),
        ("newest", "id IS NULL OR id = 1"),
    ):
        table.upsert(rows.filter(predicate).withColumn("level", F.lit(level)))
    return table


def test_lookup_scans_base_files_once(table, rows, small_tasks):
    result_df = table.read_candidates(
        rows.filter("id IN (1, 600)"), dict.fromkeys(table.periods, 1)
    )

    assert get_physical_plan(result_df).count("/adopted]") == 1
    assert values(result_df.filter("id IN (1, 600)"), "id", "level") == [
        (1, "newest"),
        (600, "old"),
    ]


@pytest.mark.parametrize("many_changes", [False, True])
def test_lookup_matches_full_scan_for_null_and_duplicate_keys(
    table, rows, request, many_changes
):
    if many_changes:
        request.getfixturevalue("small_tasks")
    lookup_df = rows.filter("id IS NULL OR id IN (1, 2, 30, 600, 601, 800, 801)")

    result_df = table.read_candidates(lookup_df, dict.fromkeys(table.periods, 4))

    assert_same_rows(result_df, sift(table.read(), lookup_df, SPEC.keys, 8)[0])
    assert values(result_df.filter("id IS NULL"), "level") == ["newest", "old"]
    assert values(result_df.filter("id IN (2, 30)"), "level") == ["new", "old", "old"]
