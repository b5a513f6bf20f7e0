from obsflow.quality import queries, sql
from tests.support.compare import values
from tests.support.dataset import parametrize_queries_with_sql
from tests.support.rows import march, make_reading


@parametrize_queries_with_sql(queries, sql)
def test_queries_match_reference_sql(dataset, query, statement):
    dataset.assert_agree(query, statement)


def make_series(*points):
    return [make_reading(march(9, hour), celsius) for hour, celsius in points]


def test_interpolates_only_gaps_up_to_six_hours(tables):
    data = tables(raw_observations=make_series((20, 0.0), (27, 7.0), (35, 1.0)))

    grid = values(
        data.run(queries.hourly_grid_fill), "hour_start", "temperature_celsius"
    )
    assert [celsius for _, celsius in grid] == [*range(8), *[None] * 7, 1.0]
    gaps = values(data.run(queries.hourly_gaps), "gap_start", "missing_hours")
    assert gaps == [(march(9, 21), 6), (march(10, 4), 7)]


def test_spike_differs_by_over_ten_degrees_from_both_nearby_readings(tables):
    at_threshold = [(0, 6.1), (1, 16.1), (2, 6.1)]
    spike = [(4, -4.0), (6, 6.1)]
    beyond_max_gap = [(8.01, 40.0), (9, 6.1)]
    data = tables(raw_observations=make_series(*at_threshold, *spike, *beyond_max_gap))

    assert values(data.run(queries.temperature_spikes), "temperature_celsius") == [-4.0]


def test_stuck_sensor_run_requires_five_consecutive_hours(tables):
    stuck = [(hour, 3.0) for hour in range(21, 27)]
    too_short = [(hour, 3.0) for hour in range(28, 33)]
    runs_df = tables(raw_observations=make_series(*stuck, *too_short)).run(
        queries.stuck_sensor_runs
    )

    assert values(runs_df, "run_start", "run_end", "readings") == [
        (march(9, 21), march(10, 2), 6)
    ]
