from collections import Counter
from datetime import timedelta

import pytest

from obsflow.operators.slots import HOT_BUCKET_ROWS, with_slots
from obsflow.session import get_shuffle_partitions
from tests.support.compare import values
from tests.support.rows import make_df, march

HOT_BUCKET_INDICES = range(3 * HOT_BUCKET_ROWS)
OUTLIERS = [(march(-30_000), 1), (march(900), 2)]
SERIES = {
    "steady": [(march(9, n / 60), n) for n in HOT_BUCKET_INDICES],
    "burst": [(march(10, 2) + timedelta(microseconds=n), n) for n in HOT_BUCKET_INDICES]
    + OUTLIERS,
    "one instant": [(march(10), n - 2**62) for n in HOT_BUCKET_INDICES]
    + [(march(10), 2**62), *OUTLIERS],
    "calm": [(march(n), n) for n in range(HOT_BUCKET_ROWS)],
    "copies": [(march(10), 7) for _ in HOT_BUCKET_INDICES],
}


@pytest.fixture(scope="module")
def slots(spark):
    """Return each entity's slot assignments, ordered by timestamp and ID."""
    data = [(entity, *point) for entity, series in SERIES.items() for point in series]
    data = make_df(spark, "entity string, at timestamp_ntz, id bigint", data)
    slotted_rows = sorted(with_slots(data, ["entity"], ["at", "id"]).collect())
    return {
        entity: [row["_slot"] for row in slotted_rows if row.entity == entity]
        for entity in SERIES
    }


@pytest.mark.parametrize("entity", ["steady", "burst", "one instant"])
def test_hot_key_is_split_into_bounded_contiguous_slots(slots, entity):
    assert len(slots[entity]) == len(SERIES[entity])
    assert slots[entity] == sorted(slots[entity])
    assert max(Counter(slots[entity]).values()) <= HOT_BUCKET_ROWS


@pytest.mark.parametrize("entity", ["calm", "copies"])
def test_small_groups_and_tied_rows_are_not_split(slots, entity):
    assert len(set(slots[entity])) == 1


def test_slot_assignment_preserves_order_for_unsampled_rows(spark):
    row_count = 200_000
    df = spark.range(row_count).selectExpr(
        "1 AS entity", "if(id = 5, 8, 7) AS day", "id"
    )
    slotted_df = with_slots(df, ["entity"], ["day", "id"]).select(
        "day", "id", "_slot.*"
    )

    assigned_slots = [row[2:] for row in values(slotted_df, *slotted_df.columns)]
    assert len(assigned_slots) == row_count
    assert assigned_slots == sorted(assigned_slots)
    assert max(Counter(assigned_slots).values()) < row_count / get_shuffle_partitions(
        spark
    )
