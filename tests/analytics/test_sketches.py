from bisect import bisect_left, bisect_right

import pytest

from obsflow.analytics import queries
from obsflow.sources.schemas import MEASURES
from tests.support.compare import assert_same_rows, records


def assert_quantiles_are_close(estimated, exact, keys, probabilities, rank_error):
    assert_same_rows(estimated, exact, ignoring=probabilities)
    values_by_key = {tuple(row[key] for key in keys): row["figures"] for row in exact}
    for row in estimated:
        sorted_values = values_by_key[tuple(row[key] for key in keys)]
        quantiles = [
            sorted_values[0],
            *(row[name] for name in probabilities),
            sorted_values[-1],
        ]
        assert quantiles == sorted(quantiles)
        for name, probability in probabilities.items():
            assert (
                bisect_left(sorted_values, row[name])
                <= (probability + rank_error) * len(sorted_values) + 1
            )
            assert (
                bisect_right(sorted_values, row[name])
                >= (probability - rank_error) * len(sorted_values) - 1
            )


def test_city_percentiles_are_within_one_percent_rank_error(dataset):
    exact = dataset.sql(f"""
        SELECT city_name, measure, count(*) AS readings, list(x ORDER BY x) AS figures
        FROM (UNPIVOT raw_observations ON {", ".join(MEASURES)} INTO NAME measure VALUE x)
        GROUP BY ALL
    """)
    estimated = records(dataset.run(queries.approx_city_percentiles))
    probabilities = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    assert_quantiles_are_close(
        estimated, exact, ["city_name", "measure"], probabilities, 0.01
    )


def test_monthly_percentiles_are_within_two_percent_rank_error(dataset):
    exact = dataset.sql("""
        SELECT floor(latitude / 30)::INT * 30 AS band_latitude,
               date_trunc('month', observed_at)::DATE AS month_start,
               count(*) AS readings, count(DISTINCT observed_at::DATE) AS days_seen,
               list_sort(list(temperature_celsius)) AS figures
        FROM raw_observations WHERE temperature_celsius IS NOT NULL AND abs(latitude) <= 90
        GROUP BY ALL
    """)
    estimated = records(dataset.run(queries.approx_monthly_percentiles))
    probabilities = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    assert_quantiles_are_close(
        estimated, exact, ["band_latitude", "month_start"], probabilities, 0.02
    )


def test_distinct_counts_are_within_five_percent(dataset):
    exact = dataset.sql("""
        WITH keyed AS (
            SELECT received_at::DATE AS load_date, city_name, (city_name, observed_at) AS reading
            FROM feed_records WHERE city_name IS NOT NULL AND observed_at IS NOT NULL
        )
        SELECT load_date, count(*) AS deliveries, count(DISTINCT city_name) AS approx_cities,
               count(DISTINCT reading) AS approx_readings,
               (SELECT count(DISTINCT e.reading) FROM keyed e WHERE e.load_date <= k.load_date)
                   AS approx_readings_to_date
        FROM keyed k GROUP BY load_date ORDER BY load_date
    """)
    estimated = records(
        dataset.run(queries.approx_distinct_coverage).orderBy("load_date")
    )
    approx_cols = ("approx_cities", "approx_readings", "approx_readings_to_date")

    assert_same_rows(estimated, exact, ignoring=approx_cols)
    for row, expected in zip(estimated, exact):
        for name in approx_cols:
            assert row[name] == pytest.approx(expected[name], rel=0.05, abs=2)
