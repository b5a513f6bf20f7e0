import pytest

from obsflow.operators import sieve
from tests.support.compare import values


@pytest.mark.parametrize(("most_words", "most_passing"), [(1 << 20, 400), (2, 10_000)])
def test_key_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, most_words, most_passing
):
    monkeypatch.setattr(sieve, "_MAX_WORDS", most_words)
    keys_df = spark.range(0, 10_000, 50).selectExpr("int(id) AS id")

    splits = sieve.sift(spark.range(10_000), keys_df, ["id"], 200)
    candidate_ids, rejected_ids = (values(df, "id") for df in splits)

    assert sorted(candidate_ids + rejected_ids) == list(range(10_000))
    assert set(range(0, 10_000, 50)) <= set(candidate_ids)
    assert len(candidate_ids) <= most_passing


def test_groups_small_partitions_and_caps_filter_count_for_large_partitions():
    key_counts = dict.fromkeys("abcde", 10**9) | {"x": 5, "y": 0}

    assert sieve.plan_key_filter_groups(key_counts) == [
        ["y", "x"],
        ["a"],
        ["b"],
        ["c", "d", "e"],
    ]
    assert sieve.plan_key_filter_groups({}) == []
