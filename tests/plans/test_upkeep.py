from datetime import date

from obsflow import catalog
from obsflow.plans import queries
from obsflow.plans.transform import transform
from obsflow.plans.upkeep import archive_finished_months, count_rows_per_month
from tests.support.compare import assert_same_rows, values
from tests.support.rows import city, make_df, march, make_reading

COUNT_COLUMNS = (
    "raw_rows",
    "archived_rows",
    "staged_rows",
    "daily_rows",
    "summarised_readings",
)


def test_full_refresh_preserves_aggregates_for_archived_months(spark, warehouse):
    raw_rows = [
        make_reading(march(-9), None),
        make_reading(march(0, 23), 1.0),
        make_reading(march(1), 2.0),
    ]
    warehouse.store(catalog.RAW, make_df(spark, "raw_observations", raw_rows))
    transform(warehouse)
    stats_df = warehouse.read(catalog.CITY_STATS)

    for _ in range(2):
        assert archive_finished_months(warehouse) == date(2024, 3, 1)
    transform(warehouse, full_refresh=True)

    assert values(count_rows_per_month(warehouse), *COUNT_COLUMNS) == [
        (0, 2, 0, 1, 1),
        (1, 0, 1, 1, 1),
    ]
    assert_same_rows(warehouse.read(catalog.ARCHIVE), raw_rows[:2])
    assert_same_rows(warehouse.read(catalog.CITY_STATS), stats_df)


def test_city_merge_uses_listed_or_most_frequent_name_and_keeps_latest_record(tables):
    raw_rows = [
        make_reading(march(5), 1.0, city_name="Alba"),
        make_reading(march(5), 2.0, city_name="ALBA ", ingested_at=march(21)),
        make_reading(march(6), 4.0, city_name="ALBA "),
        make_reading(march(6), 99.0, city_name="alba", ingested_at=None),
        make_reading(march(5), 1.0, city_name="Bre"),
        make_reading(march(6), 2.0, city_name="bre"),
        make_reading(march(7), 6.0, city_name="bre"),
        make_reading(march(5), 7.0, city_name="Cusa"),
    ]
    stats_df = tables(cities=[city()], raw_observations=raw_rows).run(
        queries.city_merge
    )

    assert values(stats_df, "city_name", "days_tracked", "avg_temp_celsius") == [
        ("Alba", 2, 3.0),
        ("Cusa", 1, 7.0),
        ("bre", 3, 3.0),
    ]
