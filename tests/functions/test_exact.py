from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest

from obsflow.functions.exact import exact_difference, exact_mean, exact_sum
from tests.support.rows import make_df


@pytest.mark.parametrize(
    ("figures", "mean"),
    [
        ([0.1] * 6 + [0.0] * 18, 0.03),
        ([-0.1] * 6 + [0.0] * 18, -0.03),
        ([1.0, 1.01], 1.01),
        ([2.675], 2.68),
        ([0.0099] + [0.0], 0.0),
        ([3.0, None], 3.0),
        ([None], None),
        ([1e20, 0.0], 5e19),
        ([1e20, 3.0, -1e20], 1.0),
        ([1e307], 1e307),
    ],
)
def test_mean_rounds_once_half_away_from_zero(spark, figures, mean):
    df = make_df(spark, "x double", [(value,) for value in figures])
    assert df.agg(exact_mean("x")).first()[0] == mean


def test_sums_and_means_match_decimal_arithmetic(spark):
    rng = Random(1)
    values_by_key = {
        key: [
            Decimal(rng.randint(-(10**7), 10**7)) / 100
            for _ in range(rng.randint(1, 8))
        ]
        for key in range(2000)
    }
    rows = [(key, float(x)) for key, values in values_by_key.items() for x in values]
    grouped = make_df(spark, "key int, x double", rows).repartition(5).groupBy("key")

    for key, total, mean in grouped.agg(exact_sum("x"), exact_mean("x")).collect():
        expected_sum = sum(values_by_key[key])
        assert total == float(expected_sum)
        assert mean == float(
            (expected_sum / len(values_by_key[key])).quantize(
                Decimal("0.01"), ROUND_HALF_UP
            )
        )


def test_difference_avoids_floating_point_error_at_threshold(spark):
    assert 16.1 - 6.1 > 10
    df = make_df(spark, "a double, b double", [(16.1, 6.1)])
    assert df.select(exact_difference("a", "b")).first()[0] == 10
