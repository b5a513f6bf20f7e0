from obsflow.plans.models import (
    city_stats_model,
    daily_from_raw,
    extreme_days_model,
    staging_model,
)
from obsflow.sources.schemas import MEASURES
from tests.support.compare import values
from tests.support.rows import make_df, march, make_reading


def test_staging_drops_null_temperatures_and_fills_other_null_measures(spark):
    raw_rows = [
        make_reading(march(1), None),
        make_reading(march(2), 5.0, **dict.fromkeys(MEASURES[1:])),
        make_reading(
            march(3), 6.0, apparent_temperature=0.0, relative_humidity_pct=130.0
        ),
    ]
    assert values(
        staging_model(make_df(spark, "raw_observations", raw_rows)), *MEASURES
    ) == [
        (5.0, 5.0, 0.0, 0.0, 0.0),
        (6.0, 0.0, 130.0, 0.0, 10.0),
    ]


def test_city_stats_weight_days_equally_regardless_of_reading_count(spark):
    raw_rows = [
        *(make_reading(march(1, hour), 10.0) for hour in range(24)),
        make_reading(march(5), 20.01),
    ]
    stats = city_stats_model(
        daily_from_raw(make_df(spark, "raw_observations", raw_rows))
    ).first()

    assert (stats.days_tracked, stats.avg_temp_celsius, stats.temp_range_celsius) == (
        2,
        15.01,
        10.01,
    )


def test_dry_days_tie_for_third_after_two_wet_days(spark):
    precipitation = [4.0, 2.0] + [0.0] * 10
    raw_rows = [
        make_reading(march(day), day, precipitation_mm=mm)
        for day, mm in enumerate(precipitation, start=1)
    ]
    extreme_days_df = extreme_days_model(
        daily_from_raw(make_df(spark, "raw_observations", raw_rows))
    )

    assert values(extreme_days_df, "wettest_rank") == [1, 2] + [3] * 10
    assert values(extreme_days_df, "hottest_rank") == list(range(1, 13))


def test_excludes_days_not_ranked_in_any_top_five(spark):
    raw_rows = [
        make_reading(march(day), **dict.fromkeys(MEASURES, day)) for day in range(1, 13)
    ]
    extreme_days_df = extreme_days_model(
        daily_from_raw(make_df(spark, "raw_observations", raw_rows))
    )

    assert values(extreme_days_df, "max_temp_celsius") == [
        1,
        2,
        3,
        4,
        5,
        8,
        9,
        10,
        11,
        12,
    ]
