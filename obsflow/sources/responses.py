"""Parsing of landed weather API responses: JSON bodies with parallel arrays of hourly values.

A response yields either all its readings or an error reason. A malformed body never fails the job.
"""

import math
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow.functions.columns import any_of, evaluate_once
from obsflow.functions.text import parse_json_object
from obsflow.operators.skew import salted_join
from obsflow.operators.spread import spread
from obsflow.sources.schemas import COORDINATES, MAX_NAME_LENGTH

# Ordering columns for deliveries of the same reading. The greatest is the latest.
RESPONSE_ORDER = ("run_at", "fetched_at", "response_id", "array_index")

HTTP_OK = 200
HTTP_RATE_LIMITED = 429

# The API's names for the arrays in a body's "hourly" object, mapped to their element types.
HOURLY_ARRAYS = {
    "time": "string",
    "temperature_2m": "double",
    "apparent_temperature": "double",
    "relative_humidity_2m": "double",
    "precipitation": "double",
    "wind_speed_10m": "double",
}
_HOURLY_FIELDS = ", ".join(
    f"{name}: array<{dtype}>" for name, dtype in HOURLY_ARRAYS.items()
)
BODY_SCHEMA = f"struct<hourly: struct<{_HOURLY_FIELDS}>>"

_TIME_PATTERN = r"(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d(?::\d\d)?"
# Approximate size of one timestamp and its five measures in a response body.
_BYTES_PER_HOUR = 40


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse each response, adding its zipped arrays as ``hours`` or an error ``reason``."""
    parsed = responses
    for name, expr in _parsing_steps().items():
        parsed = parsed.withColumn(name, evaluate_once(expr))
    hours = F.when(F.isnull("reason"), F.col("_hours")).alias("hours")
    return parsed.select(*responses.columns, "reason", hours)


def parse_distinct_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate by ``response_id``, then apply :func:`parse_responses`."""
    return parse_responses(responses.dropDuplicates(["response_id"]))


def validate_responses(responses: DataFrame, cities: DataFrame) -> DataFrame:
    """Deduplicate, parse and validate responses, adding coordinates from the city list.

    ``reason`` is null for valid responses, and only invalid ones keep their ``body``. The city
    lookup uses only key columns, so bodies are shuffled once, by response ID and never by city.
    The partition count scales with total body size to avoid spilling during the sort.
    """
    city_lookup = cities.select("city_name", *COORDINATES, F.lit(True).alias("_listed"))
    has_null_coords = F.isnull("latitude") | F.isnull("longitude")
    reason = F.coalesce(
        "reason",
        F.when(F.isnull("_listed"), "unlisted_city"),
        F.when(has_null_coords | (F.length("city_name") > MAX_NAME_LENGTH), "bad_city"),
    )
    keys_df = responses.select("response_id", "city_name")
    coords = salted_join(
        keys_df, city_lookup, ["city_name"], ["response_id"], "left"
    ).drop("city_name")
    estimated_rows = estimate_readings(responses)
    bodies, coords = (
        spread(df, ["response_id"], estimated_rows) for df in (responses, coords)
    )
    parsed = parse_distinct_responses(bodies.join(coords.hint("merge"), "response_id"))
    validated = parsed.select(
        *responses.columns, *COORDINATES, reason.alias("reason"), "hours"
    )
    return validated.withColumn("body", F.when(F.isnotnull("reason"), F.col("body")))


def explode_readings(parsed: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode responses into one row per hour with a temperature, passing through ``extra_cols``.

    Missing measures get defaults. This source's zero apparent temperatures are treated as missing.
    """
    response_cols = ("city_name", "run_at", "fetched_at", *extra_cols)
    exploded = parsed.select(
        "response_id",
        *response_cols,
        F.posexplode("hours").alias("array_index", "hour"),
    )
    return exploded.filter(F.isnotnull("hour.temperature_2m")).selectExpr(
        "response_id",
        "array_index",
        *response_cols,
        "hour.time AS observed_at",
        "hour.temperature_2m AS temperature_celsius",
        "nvl(nullif(hour.apparent_temperature, 0), hour.temperature_2m) AS apparent_temperature",
        "coalesce(hour.relative_humidity_2m, 0) AS relative_humidity_pct",
        "coalesce(hour.precipitation, 0) AS precipitation_mm",
        "coalesce(hour.wind_speed_10m, 0) AS wind_speed_kmh",
    )


def reading_count() -> Column:
    """Return the number of rows :func:`explode_readings` produces for a parsed response."""
    return F.zeroifnull(F.array_size(F.array_compact("hours.temperature_2m")))


def estimate_readings(responses: DataFrame) -> int:
    """Estimate the number of readings from the total body size, without parsing."""
    return (
        responses.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    ) // _BYTES_PER_HOUR


def get_failed_responses(validated: DataFrame) -> DataFrame:
    """Return the responses that failed validation, with their original columns and ``reason``."""
    return validated.filter(F.isnotnull("reason")).drop(*COORDINATES, "hours")


def transport_error_reason() -> Column:
    """Return the error reason for a missing or non-200 HTTP status, or null on success."""
    status = F.col("http_status")
    return (
        F.when(status.isNull(), "no_answer")
        .when(status == HTTP_RATE_LIMITED, "rate_limited")
        .when(status != HTTP_OK, "http_error")
    )


@cache
def _parsing_steps() -> dict[str, Column]:
    """Build and cache the column expressions that parse a body into hours, in dependency order."""
    body = F.when(F.col("http_status") == HTTP_OK, F.col("body"))
    payload = F.col("_payload")
    arrays = {name: payload.hourly[name] for name in HOURLY_ARRAYS}
    is_incomplete = any_of(values.isNull() for values in arrays.values())
    has_bad_time = F.exists(
        "_hours", lambda hour: hour.time.isNull() & hour.temperature_2m.isNotNull()
    )
    # A number such as 1e999 is valid JSON but overflows a double.
    measures = [values for name, values in arrays.items() if name != "time"]
    has_inf = any_of(
        F.arrays_overlap(values, F.lit([math.inf, -math.inf])) for values in measures
    )
    return {
        "_payload": parse_json_object(body, BODY_SCHEMA),
        # Reparse the few bodies that lack any of the six arrays as string maps to find the cause.
        "_fields": parse_json_object(
            F.when(is_incomplete, body), "map<string, string>"
        ),
        "_hours": _zip_shortest(arrays),
        "reason": F.coalesce(
            transport_error_reason(),
            F.when(is_incomplete, _body_error_reason(F.col("_fields"), payload)),
            F.when(has_inf, "bad_shape"),
            F.when(has_bad_time, "bad_time"),
        ),
    }


def _body_error_reason(fields: Column, payload: Column) -> Column:
    """Return the error reason for a body with missing arrays, or null if the keys are just absent.

    An explicit JSON null counts as an error, not as an absent key.
    """
    hourly_keys = F.json_object_keys(F.try_element_at(fields, F.lit("hourly")))
    has_null_hourly = payload.hourly.isNull() & F.map_contains_key(fields, "hourly")
    has_null_array = any_of(
        payload.hourly[name].isNull() & F.array_contains(hourly_keys, name)
        for name in HOURLY_ARRAYS
    )
    has_schema_mismatch = payload.isNull() | has_null_hourly | has_null_array
    return F.when(fields.isNull(), "malformed_json").when(
        has_schema_mismatch, "bad_shape"
    )


def _parse_timestamps(strings: Column) -> Column:
    """Parse an array of strings into timestamps, with null for malformed values.

    The format is validated first because a cast alone accepts many other formats.
    """
    # A single regex match over the whole array is several times faster, and nearly always succeeds.
    all_match = F.array_join(strings, ",").rlike(rf"\A(?:{_TIME_PATTERN}(?:,|\z))*+\z")
    matching = F.transform(
        strings, lambda text: F.when(text.rlike(rf"\A{_TIME_PATTERN}\z"), text)
    )
    validated = F.when(all_match, strings).otherwise(matching)
    return F.transform(validated, lambda text: text.try_cast("timestamp_ntz"))


def _zip_shortest(arrays: dict[str, Column]) -> Column:
    """Zip the arrays, truncating to the shortest. ``arrays_zip`` alone pads to the longest."""
    min_length = F.least(
        *(F.zeroifnull(F.array_size(values)) for values in arrays.values())
    )
    typed_arrays = arrays | {"time": _parse_timestamps(arrays["time"])}
    zipped = F.arrays_zip(
        *(values.alias(name) for name, values in typed_arrays.items())
    )
    return F.slice(zipped, 1, min_length)
