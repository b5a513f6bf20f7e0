"""Registry of streaming jobs by name, each bound to its input directories."""

from collections.abc import Callable

from obsflow.sources.inputs import Inputs
from obsflow.sources.landing import stream_landed_responses
from obsflow.storage.warehouse import Warehouse
from obsflow.streaming import layers, monitors
from obsflow.streaming.job import StreamJob

LiveJob = Callable[[Warehouse, Inputs], StreamJob]


def _bind_streams(job_factory: Callable[..., StreamJob], *table_names: str) -> LiveJob:
    return lambda warehouse, inputs: job_factory(
        warehouse, *map(inputs.stream, table_names)
    )


def _build_landed_readings_job(warehouse: Warehouse, inputs: Inputs) -> StreamJob:
    landed_responses = stream_landed_responses(
        inputs.spark, f"{inputs.data_dir}/landing"
    )
    return layers.landed_readings_job(warehouse, landed_responses)


def _build_response_ingest_job(warehouse: Warehouse, inputs: Inputs) -> StreamJob:
    return layers.response_ingest_job(
        warehouse, inputs.stream("api_responses"), inputs.cities
    )


LIVE_JOBS: dict[str, LiveJob] = {
    "landed_readings": _build_landed_readings_job,
    "response_ingest": _build_response_ingest_job,
    "staging": _bind_streams(layers.staging_job, "raw_observations"),
    "feed_daily": _bind_streams(layers.feed_daily_job, "feed_records"),
    "mart_refresh": _bind_streams(layers.mart_refresh_job, "feed_records"),
    "current_conditions": _bind_streams(
        monitors.current_conditions_job, "feed_records"
    ),
    "day_completeness": _bind_streams(monitors.day_completeness_job, "feed_records"),
    "feed_quality": _bind_streams(monitors.feed_quality_job, "feed_records"),
    "request_health": _bind_streams(monitors.request_health_job, "api_responses"),
    "rain_events": _bind_streams(monitors.rain_events_job, "raw_observations"),
    "disagreements": _bind_streams(
        monitors.source_disagreement_job, "api_responses", "feed_records"
    ),
}
