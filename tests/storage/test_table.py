from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from obsflow.storage.spec import UNDATED, TableSpec
from obsflow.storage.table import ConcurrentWriteError, MissingTableError
from tests.support.compare import values
from tests.support.rows import make_df, march

SPEC = TableSpec("layer", "things", ("id",), dated_by="at", marks=("id",))
SCHEMA = "id bigint, at timestamp_ntz, note string"
FIRST_WEEK = "2024-03-04"
SECOND_WEEK = "2024-03-11"
INITIAL_ROWS = [
    (1, march(4), "old"),
    (2, march(10, 23.99), "old"),
    (3, march(11), "old"),
]


@pytest.fixture
def table(spark, warehouse):
    table = warehouse.open(SPEC)
    table.overwrite(make_df(spark, SCHEMA, INITIAL_ROWS))
    return table


def test_reading_missing_table_raises(warehouse):
    with pytest.raises(MissingTableError, match="layer/things"):
        warehouse.read(SPEC)


def test_empty_table_preserves_columns(spark, warehouse):
    stored_df = warehouse.store(SPEC, make_df(spark, SCHEMA, []))
    assert (stored_df.columns, stored_df.count()) == (["id", "at", "note"], 0)


def test_read_prunes_partitions(spark, table):
    table.write(make_df(spark, SCHEMA, [(4, None, "undated")]))

    assert table.periods == [FIRST_WEEK, SECOND_WEEK, UNDATED]
    assert values(table.read([FIRST_WEEK]), "id") == [1, 2]
    assert values(table.read_since(date(2024, 3, 10)), "id") == [2, 3]
    assert all(SECOND_WEEK in path for path in table.read([SECOND_WEEK]).inputFiles())


def test_append_compacts_only_when_partition_exceeds_folder_limit(
    spark, table, monkeypatch
):
    monkeypatch.setattr("obsflow.storage.table._MAX_FOLDERS_PER_PERIOD", 2)
    files_before = set(table.read().inputFiles())
    duplicate_df = make_df(spark, SCHEMA, INITIAL_ROWS[:1])

    assert values(table.append(duplicate_df, compact=DataFrame.distinct), "id") == [1]
    assert files_before < set(table.read().inputFiles())
    assert values(table.read(), "id") == [1, 1, 2, 3]

    assert values(table.append(duplicate_df, compact=DataFrame.distinct), "id") == [1]
    assert values(table.read(), "id") == [1, 2, 3]


def test_merge_rewrites_only_affected_partitions(spark, warehouse, table):
    unaffected_files = table.read([SECOND_WEEK]).inputFiles()

    table.merge(make_df(spark, SCHEMA, [(1, march(4), "new"), (9, march(30), "new")]))

    expected = [(1, "new"), (2, "old"), (3, "old"), (9, "new")]
    assert values(warehouse.read(SPEC), "id", "note") == expected
    assert table.read([SECOND_WEEK]).inputFiles() == unaffected_files


def test_upserts_are_merged_on_read_until_compaction_threshold(
    spark, table, monkeypatch
):
    monkeypatch.setattr("obsflow.storage.table._MAX_CHANGES_PER_PERIOD", 1)
    base_files = set(table.read().inputFiles())
    assert table.greatest("id") == 3

    table.upsert(
        make_df(spark, SCHEMA, [(1, march(4), "b"), (7, march(5), "b"), (9, None, "b")])
    )
    table.upsert(make_df(spark, SCHEMA, [(1, march(4), None), (3, march(11), "a")]))
    expected = [(1, None), (2, "old"), (3, "a"), (7, "b"), (9, "b")]
    assert values(table.read(), "id", "note") == expected
    assert table.periods_above("id", 3) == [FIRST_WEEK, UNDATED]

    table.compact(share=1)
    assert values(table.read(), "id", "note") == expected
    assert base_files < set(table.read().inputFiles())

    table.compact(share=0)
    assert values(table.read(), "id", "note") == expected
    assert base_files.isdisjoint(table.read().inputFiles())


def test_merge_deletes_in_scope_keys_missing_from_source(spark, table):
    scope_df = make_df(spark, SCHEMA, [INITIAL_ROWS[0], INITIAL_ROWS[2]])
    table.merge(make_df(spark, SCHEMA, [(1, march(4), "new")]), scope=scope_df)

    assert values(table.read(), "id", "note") == [(1, "new"), (2, "old")]
    assert table.periods == [FIRST_WEEK]


def test_empty_merge_does_not_commit_new_version(spark, table):
    table.merge(make_df(spark, SCHEMA, []))
    assert table.version == 1


def test_merge_migrates_all_rows_to_new_schema(spark, table):
    table.merge(
        make_df(spark, "id int, at timestamp_ntz, size double", [(1, march(4), 0.5)])
    )

    assert table.read().dtypes == [
        ("id", "int"),
        ("at", "timestamp_ntz"),
        ("size", "double"),
    ]
    assert values(table.read(), "id", "size") == [(1, 0.5), (2, None), (3, None)]


def test_merge_across_many_partitions_preserves_all_rows(spark, table):
    weekly_rows = [(n, march(7 * n), "old") for n in range(40)]
    table.overwrite(make_df(spark, SCHEMA, weekly_rows))
    table.merge(
        make_df(
            spark, SCHEMA, [(-n, timestamp, "new") for n, timestamp, _ in weekly_rows]
        )
    )

    assert values(table.read(), "id") == list(range(-39, 40))


def test_adding_columns_does_not_rewrite_files(table):
    files_before = table.read().inputFiles()
    new_schema = StructType.fromDDL(f"{SCHEMA}, size double")

    assert table.ensure_columns(new_schema) == ["size"]
    assert table.ensure_columns(new_schema) == []
    assert values(table.read(), "size") == [None] * 3
    assert sorted(table.read().inputFiles()) == sorted(files_before)


def test_table_opens_at_latest_version(warehouse):
    for version in range(1, 13):
        warehouse.open(SPEC).ensure_columns(StructType.fromDDL(f"column_{version} int"))
        assert warehouse.open(SPEC).version == version


def test_reader_keeps_snapshot_after_overwrite(spark, warehouse, table):
    snapshot_df = warehouse.read(SPEC)
    table.overwrite(make_df(spark, SCHEMA, [(9, march(4), "new")]))

    assert values(snapshot_df, "id") == [1, 2, 3]
    assert values(warehouse.read(SPEC), "id") == [9]


def test_failed_write_leaves_table_unchanged(warehouse, table):
    failing_expr = F.when(F.col("id") == 3, F.raise_error("disk full")).otherwise("new")
    with pytest.raises(Exception, match="disk full"):
        table.overwrite(table.read().withColumn("note", failing_expr))

    assert values(warehouse.read(SPEC), "note") == ["old"] * 3


def test_second_concurrent_write_is_rejected(spark, warehouse, table):
    stale_table = warehouse.open(SPEC)
    table.merge(make_df(spark, SCHEMA, [(8, march(4), "first")]))

    with pytest.raises(ConcurrentWriteError):
        stale_table.merge(make_df(spark, SCHEMA, [(9, march(4), "second")]))
    assert values(warehouse.read(SPEC), "id") == [1, 2, 3, 8]


def test_column_max_reflects_inserts_and_deletes(spark, warehouse, table):
    assert table.greatest("id") == 3

    table.write(make_df(spark, SCHEMA, [(7, march(5), "new")]))
    assert warehouse.open(SPEC).periods_above("id", 3) == [FIRST_WEEK]
    assert table.greatest("id") == 7

    table.write(make_df(spark, SCHEMA, []), replacing=[FIRST_WEEK])
    assert warehouse.open(SPEC).greatest("id") == 3


def test_external_files_are_read_in_place_until_partition_is_rewritten(
    spark, warehouse, tmp_path
):
    path = str(tmp_path / "export")
    make_df(spark, SCHEMA, [*INITIAL_ROWS, (4, None, "old")]).write.parquet(path)
    table = warehouse.open(SPEC)
    table.adopt(path, SCHEMA)

    table.merge(make_df(spark, SCHEMA, [(3, march(11), "new")]))

    assert values(table.read(), "id", "note") == [
        (1, "old"),
        (2, "old"),
        (3, "new"),
        (4, "old"),
    ]
    assert values(table.read([FIRST_WEEK]), "id") == [1, 2]
    assert values(spark.read.parquet(path), "note") == ["old"] * 4
    with pytest.raises(FileExistsError):
        table.adopt(path, SCHEMA)


def test_superseded_folders_are_listed_as_unused(spark, table):
    assert table.unused_folders() == []
    table.merge(make_df(spark, SCHEMA, [(1, march(4), "new")]))

    (unused_folder,) = table.unused_folders()
    assert unused_folder.endswith(FIRST_WEEK)
    assert not any(unused_folder in path for path in table.read().inputFiles())
