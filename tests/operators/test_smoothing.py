from datetime import date, timedelta
from random import Random

import pytest

from obsflow.operators.smoothing import with_exponential_moving_average
from tests.support.compare import values
from tests.support.rows import make_df


@pytest.mark.parametrize("decay", [0.1, 0.8, 0.999])
def test_ema_matches_recurrence_over_long_date_range(spark, decay):
    rng, day, ema = Random(2), date(1950, 1, 1), 5.0
    rows, expected = [(1, day, ema)], [ema]
    for _ in range(3000):
        gap_days = rng.choice([1] * 200 + [2, 30, 2500])
        value = rng.uniform(-30, 30)
        day += timedelta(days=gap_days)
        ema = decay**gap_days * ema + (1 - decay**gap_days) * value
        rows.append((1, day, value))
        expected.append(ema)

    daily_df = make_df(spark, "entity int, day date, value double", rows)
    result_df = with_exponential_moving_average(
        daily_df, ["entity"], "day", "value", decay, "mean"
    )
    assert [mean for _, mean in values(result_df, "day", "mean")] == pytest.approx(
        expected, abs=1e-9
    )
