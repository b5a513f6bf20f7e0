"""Row factories for the input tables, with defaults for the columns a test doesn't set."""

import json
from collections.abc import Sequence
from datetime import datetime, timedelta
from itertools import count
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from obsflow.sources.schemas import SCHEMAS

Record = dict[str, Any]

_ids = count(5_000_000_000, 7)
_READING_DEFAULTS = {
    "city_name": "Alba",
    "latitude": 40.0,
    "longitude": -74.0,
    "apparent_temperature": 18.5,
    "relative_humidity_pct": 65.0,
    "precipitation_mm": 0.0,
    "wind_speed_kmh": 10.0,
}


def march(day: int, hour: float = 0) -> datetime:
    """Return a datetime in March 2024 (the 4th is a Monday). Out-of-range days and hours roll over."""
    return datetime(2024, 3, 1) + timedelta(days=day - 1, hours=hour)


def city(
    name: str = "Alba", latitude: float | None = 40, longitude: float | None = -74
) -> Record:
    return {"city_name": name, "latitude": latitude, "longitude": longitude}


def make_reading(
    observed_at: datetime, celsius: float | None = 20.0, **overrides: Any
) -> Record:
    """Build a ``raw_observations`` row."""
    base_fields = {
        "id": next(_ids),
        "observed_at": observed_at,
        "ingested_at": march(20),
    }
    return (
        _READING_DEFAULTS | base_fields | {"temperature_celsius": celsius} | overrides
    )


def make_feed_record(
    observed_at: datetime | None, celsius: float | None = 20, **overrides: Any
) -> Record:
    """Build a ``feed_records`` row, with a unique batch ID by default."""
    base_fields = {
        "record_id": next(_ids),
        "batch_id": next(_ids),
        "received_at": march(21),
    }
    return (
        _READING_DEFAULTS
        | base_fields
        | {"observed_at": observed_at, "temperature_celsius": celsius}
        | overrides
    )


def make_response_body(
    first_hour: datetime, temperatures: Sequence[float | None], **overrides: Any
) -> str:
    """Build a JSON response body with one temperature per hour. Pass ``...`` to omit an array."""
    hours = [first_hour + timedelta(hours=n) for n in range(len(temperatures))]
    hourly = {
        "time": [hour.isoformat(timespec="minutes") for hour in hours],
        "temperature_2m": list(temperatures),
        "apparent_temperature": [9.0] * len(hours),
        "relative_humidity_2m": [80] * len(hours),
        "precipitation": [0.5] * len(hours),
        "wind_speed_10m": [5.0] * len(hours),
    }
    included_arrays = {
        name: array for name, array in (hourly | overrides).items() if array is not ...
    }
    return json.dumps({"latitude": 1.5, "longitude": 2.5, "hourly": included_arrays})


def make_response(
    text: str | None, run_at: datetime = march(21), **overrides: Any
) -> Record:
    """Build an ``api_responses`` row, by default the first attempt of a new request."""
    return {
        "response_id": next(_ids),
        "request_id": next(_ids),
        "run_at": run_at,
        "city_name": "Alba",
        "past_days": 7,
        "attempt": 1,
        "fetched_at": run_at + timedelta(seconds=3),
        "http_status": 200,
        "body": text,
    } | overrides


def make_arrow_table(schema: str, rows: Sequence[Record | tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Sequence[Record | tuple]
) -> DataFrame:
    """Build a DataFrame from rows. ``schema`` is a DDL string or the name of an input table."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)
