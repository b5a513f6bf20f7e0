"""The landing directory: API responses stored as JSON Lines, partitioned by run date."""

from pyspark.sql import DataFrame, SparkSession

from obsflow.functions.timestamps import date_of
from obsflow.sources.schemas import SCHEMAS

# Spark's default timestamp format would truncate microseconds to milliseconds.
TEXT_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}


def land_responses(responses: DataFrame, landing_dir: str) -> None:
    """Append the responses, unchanged, to the landing directory."""
    with_date = responses.withColumn("run_date", date_of("run_at"))
    with_date.write.mode("append").options(**TEXT_OPTIONS).partitionBy("run_date").json(
        landing_dir
    )


def stream_landed_responses(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read landed responses as a file stream, including the ``run_date`` partition column."""
    schema = f"{SCHEMAS['api_responses']}, run_date date"
    return spark.readStream.schema(schema).options(**TEXT_OPTIONS).json(landing_dir)
