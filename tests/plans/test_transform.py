import pytest

from obsflow import catalog
from obsflow.plans.models import daily_from_raw
from obsflow.plans.repair import repair
from obsflow.plans.transform import update_daily, update_staging
from tests.support.compare import assert_same_rows, values
from tests.support.rows import make_df, march, make_reading

MARK, LATER = march(20), march(21)


@pytest.fixture
def load(spark, warehouse):
    """Return a function that upserts raw rows and refreshes the staging and daily tables."""

    def upsert_and_refresh(*rows, full_refresh=False, lookback_days=1):
        warehouse.open(catalog.RAW).merge(make_df(spark, "raw_observations", rows))
        update_staging(warehouse, full_refresh)
        update_daily(warehouse, full_refresh, lookback_days)

    return upsert_and_refresh


def read_staged_temperatures(warehouse):
    return values(warehouse.read(catalog.STAGING), "temperature_celsius")


def read_daily_highs(warehouse):
    daily_rows = values(
        warehouse.read(catalog.DAILY), "observation_date", "max_temp_celsius"
    )
    return {day.day: max_temp for day, max_temp in daily_rows}


def test_staging_loads_only_rows_ingested_after_watermark(warehouse, load):
    load(make_reading(march(19), 1.0, ingested_at=MARK))
    load(
        make_reading(march(19, 1), 2.0, ingested_at=MARK),
        make_reading(march(19, 2), 3.0, ingested_at=None),
        make_reading(march(2), 4.0, ingested_at=LATER),
    )
    assert read_staged_temperatures(warehouse) == [1.0, 4.0]


def test_staging_loads_all_rows_without_watermark(warehouse, load):
    load(make_reading(march(19), 1.0, ingested_at=None))
    load(make_reading(march(19, 1), 2.0, ingested_at=None))
    assert read_staged_temperatures(warehouse) == [1.0, 2.0]


def test_invalidated_reading_is_retained_until_full_refresh(warehouse, load):
    original = make_reading(march(19), 1.0)
    load(original)

    load(original | {"temperature_celsius": None, "ingested_at": LATER})
    assert (read_staged_temperatures(warehouse), read_daily_highs(warehouse)) == (
        [1.0],
        {19: 1.0},
    )

    load(full_refresh=True)
    assert (read_staged_temperatures(warehouse), read_daily_highs(warehouse)) == (
        [],
        {},
    )


def test_lookback_window_is_the_same_for_all_cities(warehouse, load):
    lagging_row = make_reading(march(16), 1.0, city_name="Lagging")
    raw_rows = [
        lagging_row,
        make_reading(march(17), 1.0),
        make_reading(march(18), 1.0),
        make_reading(march(19), 1.0),
    ]
    load(*raw_rows)

    load(
        *(row | {"temperature_celsius": 9.0, "ingested_at": LATER} for row in raw_rows)
    )
    assert read_daily_highs(warehouse) == {16: 1.0, 17: 1.0, 18: 9.0, 19: 9.0}

    load(lookback_days=2)
    assert read_daily_highs(warehouse) == {16: 1.0, 17: 9.0, 18: 9.0, 19: 9.0}


def test_repair_fixes_stale_missing_and_extra_days(warehouse, load):
    stale = make_reading(march(1), 1.0)
    extra = make_reading(march(2), 1.0)
    load(stale, extra, make_reading(march(19), 1.0))
    load(
        stale | {"temperature_celsius": 9.0},
        extra | {"temperature_celsius": None},
        make_reading(march(-20), 5.0),
    )

    assert repair(warehouse) == 3
    assert_same_rows(
        warehouse.read(catalog.DAILY), daily_from_raw(warehouse.read(catalog.RAW))
    )
    assert repair(warehouse) == 0


def test_subsequent_transform_does_not_revert_repair(warehouse, load):
    invalidated = make_reading(march(19), 50.0)
    load(invalidated, make_reading(march(19, 1), 1.0))
    load(invalidated | {"temperature_celsius": None, "ingested_at": LATER})

    repair(warehouse)
    load()
    assert (read_staged_temperatures(warehouse), read_daily_highs(warehouse)) == (
        [1.0],
        {19: 1.0},
    )
