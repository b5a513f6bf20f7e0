from datetime import datetime, timedelta

import pytest

from obsflow.functions.timestamps import (
    date_of,
    epoch_hours,
    timestamp_literal,
    epoch_micros,
    from_epoch_hours,
)

EDGE_CASE_TIMESTAMPS = {
    "skipped by local clocks": datetime(2024, 3, 10, 2, 30),
    "shown twice by local clocks": datetime(2024, 11, 3, 1, 30),
    "the end of a day": datetime(2024, 2, 29, 23, 59, 59, 999_999),
    "before 1970": datetime(1969, 12, 31, 23, 30),
}


@pytest.mark.parametrize(
    "moment", EDGE_CASE_TIMESTAMPS.values(), ids=EDGE_CASE_TIMESTAMPS
)
def test_timestamp_functions_ignore_session_time_zone(spark, moment):
    timestamp = timestamp_literal(moment)
    columns = (
        timestamp,
        date_of(timestamp),
        from_epoch_hours(epoch_hours(timestamp)),
        epoch_micros(timestamp),
    )

    assert tuple(spark.range(1).select(*columns).first()) == (
        moment,
        moment.date(),
        moment.replace(minute=0, second=0, microsecond=0),
        (moment - datetime(1970, 1, 1)) // timedelta(microseconds=1),
    )
