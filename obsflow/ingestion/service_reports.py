"""Reports on the weather API's behaviour, used to tune request settings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obsflow.functions.columns import evaluate_once
from obsflow.functions.exact import exact_difference, exact_mean
from obsflow.functions.text import parse_json_object
from obsflow.functions.timestamps import date_of
from obsflow.sources.responses import HOURLY_ARRAYS, HTTP_OK, transport_error_reason
from obsflow.sources.schemas import READING_KEY

_GENERIC_HOURLY_SCHEMA = (
    "struct<hourly: map<string, string>, hourly_units: map<string, string>>"
)


def schema_drift(responses: DataFrame) -> DataFrame:
    """Count responses by run, hourly array name and declared unit.

    The loader ignores unknown arrays and never checks units, so a renamed array or a switch to
    Fahrenheit would otherwise go unnoticed.
    """
    parsed = responses.filter(F.col("http_status") == HTTP_OK).withColumn(
        "payload",
        evaluate_once(parse_json_object(F.col("body"), _GENERIC_HOURLY_SCHEMA)),
    )
    arrays = parsed.select(
        "response_id",
        "run_at",
        "payload.hourly_units",
        F.explode(F.map_keys("payload.hourly")).alias("array_name"),
    )
    return arrays.groupBy(
        "run_at",
        "array_name",
        F.try_element_at("hourly_units", "array_name").alias("unit"),
        F.col("array_name").isin(*HOURLY_ARRAYS).alias("is_loaded"),
    ).agg(F.count_distinct("response_id").alias("responses"))


def retry_outcomes(responses: DataFrame) -> DataFrame:
    """Summarise retry successes and wait times by attempt number and the previous attempt's error.

    Each request attempt is deduplicated to its first response before the window is applied.
    """
    response = F.struct(
        "fetched_at", "response_id", transport_error_reason().alias("fault")
    )
    attempt_window = Window.partitionBy("request_id").orderBy("attempt")
    retries = (
        responses.groupBy("request_id", "attempt")
        .agg(F.min(response).alias("this"))
        .withColumn("before", F.lag("this").over(attempt_window))
        .filter(F.isnotnull("before.fault"))
    )
    wait_seconds = (F.col("this.fetched_at") - F.col("before.fetched_at")).cast("long")
    return retries.groupBy("attempt", F.col("before.fault").alias("after_fault")).agg(
        F.count("*").alias("retries"),
        F.count_if(F.isnull("this.fault")).alias("answered"),
        exact_mean(wait_seconds).alias("avg_wait_seconds"),
        F.max(wait_seconds).alias("max_wait_seconds"),
    )


def revisions_by_age(raw: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Count deliveries that fill a gap or revise a temperature, by reading age in days.

    Every run refetches past days; this shows how far back that still changes the data. Each
    delivery is compared with the previous one, and the first with the stored reading.
    """
    delivery_window = Window.partitionBy(*READING_KEY).orderBy("delivery_order")
    previous_temperature = F.coalesce(
        F.lag("temperature_celsius").over(delivery_window), "stored"
    )
    stored = raw.select(*READING_KEY, F.col("temperature_celsius").alias("stored"))
    change = F.abs(exact_difference("temperature_celsius", "stored"))
    age = F.datediff(date_of("ingested_at"), date_of("observed_at"))
    return (
        deliveries.join(stored, list(READING_KEY), "left")
        .withColumn("stored", previous_temperature)
        .groupBy(age.alias("age_days"))
        .agg(
            F.count("*").alias("deliveries"),
            F.count_if(F.isnull("stored")).alias("filled"),
            F.count_if(change > 0).alias("revised"),
            exact_mean(F.when(change > 0, change)).alias("avg_revision_celsius"),
        )
    )
