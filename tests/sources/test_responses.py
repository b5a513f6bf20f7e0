import pytest

from obsflow.sources.responses import (
    explode_readings,
    parse_distinct_responses,
    reading_count,
    validate_responses,
)
from obsflow.sources.schemas import MEASURES
from tests.support.compare import values
from tests.support.rows import make_response_body, city, make_df, march, make_response


def make_three_hour_body(**arrays):
    return make_response_body(march(20), [10.5, 11.0, 12.0], **arrays)


def make_body_with_second_timestamp(timestamp):
    return make_three_hour_body(
        time=["2024-03-20T00:00", timestamp, "2024-03-20T02:00"]
    )


# Synthetic response bodies, most of them deliberately invalid. Each is paired with its
# expected reading count or failure reason.
BODY_CASES = {
    "sound": (make_three_hour_body(), 3),
    "many lines": (make_three_hour_body().replace(", ", ",\n") + "\n", 3),
    "extra array": (make_three_hour_body(snowfall=["deep"]), 3),
    "null temperature": (make_response_body(march(20), [1, None, 0]), 2),
    "uneven arrays": (make_three_hour_body(wind_speed_10m=[1, 2]), 2),
    "empty arrays": (make_response_body(march(20), []), 0),
    "missing array": (make_three_hour_body(precipitation=...), 0),
    "missing times": (make_three_hour_body(time=...), 0),
    "no hourly": ("{}", 0),
    "empty hourly": ('{"hourly": {}}', 0),
    "time with seconds": (make_body_with_second_timestamp("2024-03-20T01:00:30"), 3),
    "repeated time": (make_body_with_second_timestamp("2024-03-20T00:00"), 3),
    "bad time without temperature": (
        make_response_body(march(20), [None], time=["soon"]),
        0,
    ),
    "bad time past the shortest": (
        make_response_body(march(20), [1], time=["2024-03-20T00:00", "soon"]),
        1,
    ),
    "no body": (None, "malformed_json"),
    "empty body": ("", "malformed_json"),
    "cut off": (make_three_hour_body()[:-2], "malformed_json"),
    "html": ("<html>Bad gateway</html>", "malformed_json"),
    "top-level array": (f"[{make_three_hour_body()}]", "malformed_json"),
    "top-level null": ("null", "malformed_json"),
    "trailing text": (make_three_hour_body() + " oops", "malformed_json"),
    "closed by itself": (make_three_hour_body() + ",null]} <html>", "malformed_json"),
    "infinite number": (
        make_response_body(march(20), [7.25]).replace("7.25", "1e999"),
        "bad_shape",
    ),
    "two objects": (
        f"{make_three_hour_body()},{make_three_hour_body()}",
        "malformed_json",
    ),
    "single quotes": (make_three_hour_body().replace('"', "'"), "malformed_json"),
    "bare NaN": (
        make_three_hour_body(precipitation=[float("nan")] * 3),
        "malformed_json",
    ),
    "null hourly": ('{"hourly": null}', "bad_shape"),
    "hourly as array": ('{"hourly": []}', "bad_shape"),
    "hourly as text": ('{"hourly": "{}"}', "bad_shape"),
    "null array": (make_three_hour_body(precipitation=None), "bad_shape"),
    "number for array": (make_three_hour_body(precipitation=0), "bad_shape"),
    "text for times": (make_three_hour_body(time="2024-03-20T00:00"), "bad_shape"),
    "quoted number": (make_three_hour_body(precipitation=[0, "0.5", 0]), "bad_shape"),
    "quoted NaN": (make_three_hour_body(precipitation=[0, "NaN", 0]), "bad_shape"),
    "boolean value": (make_three_hour_body(precipitation=[0, True, 0]), "bad_shape"),
    "nested value": (make_three_hour_body(precipitation=[0, [1], 0]), "bad_shape"),
    "text past the shortest": (
        make_three_hour_body(precipitation=[0, 0, 0, "wet"]),
        "bad_shape",
    ),
    "null time": (make_body_with_second_timestamp(None), "bad_time"),
    "number as time": (make_body_with_second_timestamp(2024), "bad_time"),
    "date only": (make_body_with_second_timestamp("2024-03-20"), "bad_time"),
    "space for T": (make_body_with_second_timestamp("2024-03-20 01:00"), "bad_time"),
    "time with zone": (
        make_body_with_second_timestamp("2024-03-20T01:00:00Z"),
        "bad_time",
    ),
    "time with line break": (
        make_body_with_second_timestamp("2024-03-20T01:00\n"),
        "bad_time",
    ),
    "two times in one": (
        make_body_with_second_timestamp("2024-03-20T01:00:00,2024-03-20T01:30"),
        "bad_time",
    ),
    "no such date": (make_body_with_second_timestamp("2024-02-30T01:00"), "bad_time"),
    "no such hour": (make_body_with_second_timestamp("2024-03-20T24:00"), "bad_time"),
}


@pytest.fixture(scope="module")
def outcomes(spark):
    """Parse all bodies in one batch and map each case to its failure reason and reading count."""
    responses = [
        make_response(body, city_name=case) for case, (body, _) in BODY_CASES.items()
    ]
    parsed_df = parse_distinct_responses(make_df(spark, "api_responses", responses))
    rows = parsed_df.select("city_name", "reason", reading_count()).collect()
    return {case: (reason, num_readings) for case, reason, num_readings in rows}


@pytest.mark.parametrize("case", BODY_CASES)
def test_body_yields_readings_or_failure_reason(outcomes, case):
    _, expected = BODY_CASES[case]
    assert outcomes[case] == (
        (expected, 0) if isinstance(expected, str) else (None, expected)
    )


def test_explode_readings_preserves_array_index_and_fills_defaults(spark):
    body = make_response_body(
        march(10),
        [10.5, None, 11.0, 12.0],
        apparent_temperature=[9.0, 1.0, 0.0, None],
        relative_humidity_2m=[80, 1, None, 130],
        precipitation=[0.0, 1.0, 1.2, None],
        wind_speed_10m=[5.0, 1.0, None, -3.0],
    )
    duplicated_df = make_df(spark, "api_responses", [make_response(body)] * 2)
    readings_df = explode_readings(parse_distinct_responses(duplicated_df))

    assert values(readings_df, "array_index", "observed_at", *MEASURES) == [
        (0, march(10, 0), 10.5, 9.0, 80.0, 0.0, 5.0),
        (2, march(10, 2), 11.0, 11.0, 0.0, 1.2, 0.0),
        (3, march(10, 3), 12.0, 12.0, 130.0, 0.0, -3.0),
    ]


def test_validation_reports_first_matching_failure_reason(spark):
    long_name = "x" * 101
    cities = [city("Alba"), city("Unplaced", latitude=None), city(long_name)]
    cases = [
        (make_response(None, http_status=None, city_name="Nowhere"), "no_answer"),
        (make_response(make_three_hour_body(), http_status=429), "rate_limited"),
        (make_response(make_three_hour_body(), http_status=503), "http_error"),
        (make_response("{", city_name="Nowhere"), "malformed_json"),
        (make_response(make_three_hour_body(), city_name="alba"), "unlisted_city"),
        (make_response(make_three_hour_body(), city_name="Unplaced"), "bad_city"),
        (make_response(make_three_hour_body(), city_name=long_name), "bad_city"),
        (make_response(make_three_hour_body()), None),
    ]
    responses_df = make_df(spark, "api_responses", [response for response, _ in cases])
    validated_df = validate_responses(responses_df, make_df(spark, "cities", cities))

    expected = [(response["response_id"], reason) for response, reason in cases]
    assert values(validated_df, "response_id", "reason") == expected
