"""Tests that large loads avoid key broadcasts, shuffle few stored rows and match small-load results."""

from unittest.mock import patch

from pyspark.sql import functions as F

from obsflow import catalog
from obsflow.ingestion import loader
from obsflow.ingestion.intake import feed_to_deliveries
from obsflow.operators import merge
from obsflow.plans import repair, upkeep
from obsflow.storage.table import Table
from tests.support.compare import values
from tests.support.plans import (
    has_string_key_broadcast,
    get_physical_plan,
    get_shuffle_partition_counts,
)
from tests.support.rows import make_feed_record, make_df, march


def deliveries(spark, hours, temperature, day=25):
    """Build one delivery for each hour offset in ``hours``, counted from Monday 4 March."""
    record = make_feed_record(march(4), temperature, received_at=march(day))
    hour_offset = F.explode(
        F.sequence(F.lit(hours.start), F.lit(hours.stop - 1), F.lit(hours.step))
    )
    feed_df = make_df(spark, "feed_records", [record]).withColumn("n", hour_offset)
    observed_at = F.expr("timestampadd(HOUR, n, observed_at)")
    return feed_to_deliveries(feed_df.withColumn("observed_at", observed_at))


def load(warehouse, deliveries_df):
    """Load the deliveries and return the DataFrame passed to ``Table.upsert``."""
    with patch.object(
        Table, "upsert", autospec=True, side_effect=Table.upsert
    ) as upsert_spy:
        loader.load_deliveries(warehouse, deliveries_df, ["delivery_order"])
    return upsert_spy.call_args.args[1]


def count_by_temperature(df):
    return dict(df.groupBy("temperature_celsius").count().collect())


def test_load_matches_stored_rows_without_broadcasting_keys(spark, warehouse):
    load(warehouse, deliveries(spark, range(336), 1.0))
    original_ids = values(warehouse.read(catalog.RAW), "observed_at", "id")
    sparse_df, dense_df = (
        deliveries(spark, hours, 2.0, 26) for hours in (range(3), range(168, 300))
    )

    assert not has_string_key_broadcast(load(warehouse, sparse_df.union(dense_df)))
    assert count_by_temperature(warehouse.read(catalog.RAW)) == {1.0: 201, 2.0: 135}
    assert values(warehouse.read(catalog.RAW), "observed_at", "id") == original_ids


def test_large_change_set_is_merged_on_read_without_broadcast(
    spark, warehouse, small_tasks
):
    load(warehouse, deliveries(spark, range(336), 1.0))
    sparse_df, dense_df = (
        deliveries(spark, hours, 2.0, 26) for hours in (range(9), range(168, 400))
    )
    load(warehouse, sparse_df.union(dense_df))

    assert not has_string_key_broadcast(warehouse.read(catalog.RAW))
    assert count_by_temperature(warehouse.read(catalog.RAW)) == {1.0: 159, 2.0: 241}


def test_successive_upserts_are_resolved_in_bounded_partitions(
    spark, warehouse, small_tasks
):
    for day, hours in enumerate((range(200), range(190), range(150), range(42)), 20):
        load(warehouse, deliveries(spark, hours, float(day), day))

    assert 12 in get_shuffle_partition_counts(warehouse.read(catalog.RAW))
    assert count_by_temperature(warehouse.read(catalog.RAW)) == {
        20: 10,
        21: 40,
        22: 108,
        23: 42,
    }


def test_large_merge_does_not_broadcast_keys(spark, warehouse, small_tasks):
    table = warehouse.open(catalog.FEED_READINGS)
    table.overwrite(deliveries(spark, range(336), 1.0))
    with patch.object(table, "_write_files", wraps=table._write_files) as write_spy:
        table.merge(deliveries(spark, range(0, 400, 4), 2.0))

    assert not any(
        has_string_key_broadcast(call.args[0]) for call in write_spy.call_args_list
    )
    assert count_by_temperature(table.read()) == {1.0: 252, 2.0: 100}


def test_duplicate_and_stale_deliveries_write_nothing(spark, warehouse):
    latest_df = deliveries(spark, range(200), 1.0)
    load(warehouse, latest_df)
    version = warehouse.open(catalog.RAW).version
    load(warehouse, latest_df)
    load(warehouse, deliveries(spark, range(200), 2.0, day=20))

    assert warehouse.open(catalog.RAW).version == version
    assert count_by_temperature(warehouse.read(catalog.RAW)) == {1.0: 200}


def test_partition_count_scales_with_load_size(spark, warehouse, small_tasks):
    load(warehouse, deliveries(spark, range(336), 1.0))
    original_ids = set(values(warehouse.read(catalog.RAW), "observed_at", "id"))
    written_df = load(warehouse, deliveries(spark, range(100, 700), 2.0, 26))
    raw_df = warehouse.read(catalog.RAW)

    assert get_shuffle_partition_counts(written_df).count(20) == 2
    assert count_by_temperature(raw_df) == {1.0: 100, 2.0: 600}
    assert original_ids < set(values(raw_df, "observed_at", "id"))
    assert len(set(values(raw_df, "id"))) == 700


def test_canonicalisation_joins_only_cities_with_multiple_spellings(spark, warehouse):
    city_name = F.expr(
        "CASE hour(observed_at) WHEN 0 THEN 'ulm' WHEN 1 THEN 'Ulm' ELSE 'Bonn' END"
    )
    load(
        warehouse, deliveries(spark, range(240), 1.0).withColumn("city_name", city_name)
    )
    with (
        patch.object(upkeep, "salted_join", wraps=upkeep.salted_join) as join_spy,
        patch.object(upkeep, "repair"),
    ):
        upkeep.canonicalise_city_names(warehouse, make_df(spark, "cities", []))

    assert join_spy.call_args.args[0].count() == 20
    assert (
        values(warehouse.read(catalog.RAW), "city_name")
        == ["Bonn"] * 220 + ["Ulm"] * 20
    )


def test_large_load_does_not_shuffle_unaffected_days(spark, warehouse, monkeypatch):
    monkeypatch.setattr(repair, "_BROADCAST_BYTES", 0)
    town = F.concat(F.lit("Town "), F.hour("observed_at"))
    table = warehouse.open(catalog.FEED_READINGS)
    stored_df = table.append(
        deliveries(spark, range(480), 1.0).withColumn("city_name", town)
    )
    with patch.object(repair, "salted_join", wraps=repair.salted_join) as join_spy:
        affected_df = repair.AffectedDays(
            stored_df.filter("city_name = 'Town 3'")
        ).readings_in(table)

    assert join_spy.call_args.args[0].count() < 40
    assert values(affected_df, "city_name") == ["Town 3"] * 20


def test_deduplication_shuffles_full_rows_only_if_keys_repeat(spark):
    unique_df = spark.range(100).selectExpr("nullif(id, 0) AS key", "1 AS stamp")
    updates_df = unique_df.filter("key IS NULL OR key < 5").withColumn(
        "stamp", F.lit(2)
    )
    latest_df = merge.drop_superseded(unique_df.union(updates_df), ["key"], ["stamp"])

    assert (
        get_shuffle_partition_counts(
            merge.drop_superseded(unique_df, ["key"], ["stamp"])
        )
        == []
    )
    assert values(latest_df, "stamp") == [1] * 95 + [2] * 5


def test_large_merge_prefilters_stored_rows_with_bloom_filter(spark, small_tasks):
    stored_df = deliveries(spark, range(300), 1.0)
    corrections_df = deliveries(spark, range(290, 320), 2.0)
    merged_df = merge.merge_by_key(stored_df, corrections_df, catalog.RAW.keys)

    assert "bit_or" in get_physical_plan(merged_df)
    assert not has_string_key_broadcast(merged_df)
    assert count_by_temperature(merged_df) == {1.0: 290, 2.0: 30}
