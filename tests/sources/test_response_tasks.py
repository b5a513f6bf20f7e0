from obsflow.sources.responses import validate_responses
from tests.support.compare import values
from tests.support.plans import get_shuffle_partition_counts
from tests.support.rows import make_response_body, city, march, make_response


def test_shuffle_partitions_scale_with_response_count(tables, small_tasks):
    def make_validated_df(response_count):
        responses = [
            make_response(make_response_body(march(20), [1.0] * 48))
            for _ in range(response_count)
        ]
        inputs = tables(cities=[city()], api_responses=responses * 2).inputs
        return validate_responses(inputs.responses, inputs.cities)

    small_df = make_validated_df(4)
    large_df = make_validated_df(12)

    assert max(get_shuffle_partition_counts(large_df)) > 2 * max(
        get_shuffle_partition_counts(small_df)
    )
    assert values(large_df, "latitude", "reason") == [(40, None)] * 12
