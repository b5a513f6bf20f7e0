"""Compare time series operators with plain Python, including a hot key that is split into slots."""

from datetime import timedelta
from itertools import groupby
from random import Random

import pytest

from obsflow.operators.series import (
    peak_window_sums,
    find_constant_runs,
    with_lag_and_lead,
)
from obsflow.operators.slots import HOT_BUCKET_ROWS
from tests.support.compare import values
from tests.support.rows import make_df, march


@pytest.fixture(scope="module")
def points():
    """Return chronologically ordered (timestamp, value) pairs for each entity."""
    rng, series = Random(3), {}
    for entity, row_count in (
        ("busy", 2 * HOT_BUCKET_ROWS),
        ("calm", 200),
        ("single", 1),
    ):
        ts, value, series[entity] = march(9), 1, []
        for _ in range(row_count):
            ts += timedelta(
                seconds=rng.choice([1e-6, 30, 60] * 30 + [600, 1800, 1801, 9000])
            )
            value = rng.randint(1, 3) if rng.random() < 0.03 else value
            series[entity].append((ts, value))
    return series


@pytest.fixture(scope="module")
def rows(spark, points):
    records = [
        (entity, *point) for entity, series in points.items() for point in series
    ]
    return make_df(
        spark, "entity string, at timestamp_ntz, value double", records
    ).repartition(5)


def test_lag_and_lead_cross_slot_boundaries(points, rows):
    expected = []
    for entity, series in points.items():
        timestamps = [None, *(ts for ts, _ in series), None]
        expected += [
            (entity, *window)
            for window in zip(timestamps[1:], timestamps, timestamps[2:])
        ]

    result_df = with_lag_and_lead(rows, ["entity"], ["at"], ["at"])
    result_df = result_df.selectExpr(
        "entity", "at", "previous.at AS before", "next.at AS after"
    )
    assert values(result_df, *result_df.columns) == expected


def test_constant_runs_are_merged_across_slots(points, rows):
    max_step = timedelta(minutes=30)
    min_duration = timedelta(minutes=4)
    expected = []
    for entity, series in points.items():
        run_ids, run_id = {series[0]: 0}, 0
        for previous, point in zip(series, series[1:]):
            run_id += point[1] != previous[1] or point[0] - previous[0] > max_step
            run_ids[point] = run_id
        for _, run_points in groupby(series, run_ids.get):
            timestamps = [ts for ts, _ in run_points]
            if timestamps[-1] - timestamps[0] >= min_duration:
                expected.append(
                    (entity, timestamps[0], timestamps[-1], len(timestamps))
                )

    runs_df = find_constant_runs(
        rows, ["entity"], "at", "value", max_step, min_duration
    )
    assert values(runs_df, "entity", "start", "end", "rows") == expected


def test_window_sums_cross_slot_boundaries(points, rows):
    expected = []
    for entity, series in points.items():
        for hours in (1, 24):
            duration = timedelta(hours=hours)
            sums = {
                end: sum(x for ts, x in series if ts <= end < ts + duration)
                for end, _ in series
            }
            expected.append(
                (entity, hours, max(sums.values()), max(sums, key=sums.get))
            )

    peaks_df = peak_window_sums(rows, ["entity"], "at", "value", [1, 24])
    assert values(peaks_df, "entity", "window_hours", "peak", "window_end") == expected
