"""Helpers for comparing results regardless of row order."""

import math
from collections.abc import Collection, Sequence
from typing import Any

from pyspark.sql import DataFrame

from tests.support.rows import Record

Rows = DataFrame | Sequence[Record]

# Computed floating-point columns are compared with a tolerance. All others must match exactly.
_APPROXIMATE_COLUMNS = {
    "distance_km",
    "r_squared",
    "score",
    "slope_celsius_per_day",
    "smoothed_celsius",
    "start_celsius",
    "stddev_celsius",
}


def records(rows: Rows) -> list[Record]:
    return rows.toArrow().to_pylist() if isinstance(rows, DataFrame) else list(rows)


def values(rows: Rows, *columns: str) -> list[Any]:
    """Return sorted values for one column, or sorted tuples for several, with nulls last."""
    projected = (
        tuple(_to_sortable(row[name]) for name in columns) for row in records(rows)
    )
    sorted_rows = sorted(
        projected, key=lambda row: [(value is None, value) for value in row]
    )
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows


def assert_same_rows(
    actual: Rows, expected: Rows, ignoring: Collection[str] = ()
) -> None:
    """Assert that the rows match, including duplicate counts, on the columns of ``actual``."""
    actual = records(actual)
    expected = records(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if not actual:
        return
    columns = sorted(
        actual[0].keys() - set(ignoring),
        key=lambda name: (name in _APPROXIMATE_COLUMNS, name),
    )
    for got, wanted in zip(values(actual, *columns), values(expected, *columns)):
        rows_match = got == wanted or all(map(_values_match, columns, got, wanted))
        assert (
            rows_match
        ), f"{dict(zip(columns, got))} instead of {dict(zip(columns, wanted))}"


def assert_same_readings(
    actual: Rows, expected: Rows, stored: Rows, id_column: str = "id"
) -> None:
    """Like :func:`assert_same_rows`, but allow new readings any unique id above the stored max.

    Readings already in ``stored`` must keep their ids.
    """
    actual = records(actual)
    assert_same_rows(actual, expected, ignoring=[id_column])
    stored_ids = {
        (row["city_name"], row["observed_at"]): row["id"] for row in records(stored)
    }
    max_id = max(stored_ids.values(), default=0)
    assert len({row[id_column] for row in actual}) == len(actual), "an id repeats"
    for row in actual:
        stored_id = stored_ids.get((row["city_name"], row["observed_at"]))
        assert (
            row[id_column] > max_id
            if stored_id is None
            else row[id_column] == stored_id
        ), row


def _to_sortable(value: Any) -> Any:
    return tuple(value.values()) if isinstance(value, dict) else value


def _values_match(column: str, got: Any, wanted: Any) -> bool:
    if column in _APPROXIMATE_COLUMNS and None not in (got, wanted):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
