from obsflow.analytics import queries, sql
from tests.support.compare import values
from tests.support.dataset import parametrize_queries_with_sql
from tests.support.rows import march, make_reading


@parametrize_queries_with_sql(queries, sql)
def test_queries_match_reference_sql(dataset, query, statement):
    dataset.assert_agree(query, statement)


def test_constant_series_has_zero_slope_and_linear_series_has_perfect_fit(tables):
    constant = [make_reading(march(day), 0.1, city_name="Flat") for day in (1, 2, 9)]
    linear = [
        make_reading(march(day), day / 2, city_name="Straight") for day in (1, 2, 9)
    ]
    trends = tables(raw_observations=constant + linear).run(
        queries.city_temperature_trend
    )

    assert values(trends, "slope_celsius_per_day", "r_squared") == [
        (0.0, None),
        (0.5, 1.0),
    ]


def test_city_with_constant_metric_has_no_unusual_days(tables):
    raw = [
        make_reading(march(day), 50.0 if day == 9 else day % 3) for day in range(1, 30)
    ]
    assert tables(raw_observations=raw).run(queries.unusual_days).isEmpty()


def test_dry_spell_ends_on_rain_missing_date_or_month_boundary(tables):
    rain_by_day = {-1: 0, 0: 0, 1: 0, 2: 0.99, 3: 0, 4: 1, 5: 0, 6: 0, 8: 0, 9: 0}
    raw = [
        make_reading(march(day), 15.5, precipitation_mm=mm)
        for day, mm in rain_by_day.items()
    ]
    monthly = tables(raw_observations=raw).run(queries.monthly_climate_indices)

    assert values(monthly, "days_seen", "longest_dry_spell", "heating_degree_days") == [
        (2, 2, 5.0),
        (8, 3, 20.0),
    ]
