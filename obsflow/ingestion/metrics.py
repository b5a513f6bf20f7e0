"""Ingestion metrics and audit receipts for fetched and loaded data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow.functions.columns import ColumnOrName
from obsflow.sources.feed import BATCH_PART, is_invalid_record
from obsflow.sources.responses import HTTP_RATE_LIMITED, explode_readings, reading_count


def city_counts(parsed: DataFrame) -> DataFrame:
    """Count request attempts, rate-limited attempts and fetched readings per city."""
    return parsed.groupBy("city_name").agg(*_fetch_counters())


def build_response_receipts(validated: DataFrame) -> DataFrame:
    """Build one receipt per response, recording its outcome. See :func:`load_totals`."""
    return validated.select(
        F.col("response_id").alias("delivery_id"),
        F.col("run_at").alias("due_at"),
        "city_name",
        F.isnotnull("reason").alias("failed"),
        F.col("http_status").eqNullSafe(HTTP_RATE_LIMITED).alias("rate_limited"),
        reading_count().cast("long").alias("rows_fetched"),
    )


def build_batch_receipts(validated: DataFrame) -> DataFrame:
    """Build one receipt per feed batch, pre-aggregating by part to reuse validation partitions."""
    part_stats = validated.groupBy("batch_id", BATCH_PART).agg(
        F.max("received_at").alias("due_at"),
        F.min("city_name").alias("city_name"),
        F.bool_or(is_invalid_record()).alias("failed"),
        F.count_distinct("record_id").alias("rows_fetched"),
    )
    return part_stats.groupBy(F.col("batch_id").alias("delivery_id")).agg(
        F.max("due_at").alias("due_at"),
        F.min("city_name").alias("city_name"),
        F.bool_or("failed").alias("failed"),
        F.lit(False).alias("rate_limited"),
        F.sum("rows_fetched").alias("rows_fetched"),
    )


def load_totals(receipts: DataFrame, *group_cols: ColumnOrName) -> DataFrame:
    """Aggregate receipts into load metrics, grouped by ``group_cols``.

    Every load upserts one receipt per response or batch, keyed by id, so duplicate deliveries and
    repeated loads are not double-counted.
    """
    rows_loaded = F.when(~F.col("failed"), F.col("rows_fetched"))
    return receipts.groupBy(*group_cols).agg(
        F.count("*").alias("deliveries"),
        F.count_if("failed").alias("failed_deliveries"),
        F.count_if("rate_limited").alias("rate_limited"),
        F.zeroifnull(F.sum("rows_fetched")).alias("rows_fetched"),
        F.zeroifnull(F.sum(rows_loaded)).alias("rows_loaded"),
    )


def run_metrics(validated: DataFrame) -> DataFrame:
    """Count total, retried and failed requests, loaded rows and distinct readings per run.

    ``validated`` is read twice, so callers should cache it.
    """
    request_stats = validated.groupBy("run_at", "request_id").agg(
        F.count("*").alias("attempts"),
        F.count("reason").alias("failures"),
        _rows_loaded(),
    )
    run_stats = request_stats.groupBy("run_at").agg(
        F.count("*").alias("requests"),
        F.count_if(F.col("attempts") > 1).alias("retried_requests"),
        F.count_if(F.col("attempts") == F.col("failures")).alias("failed_requests"),
        F.sum("rows_loaded").alias("rows_loaded"),
    )
    reading_counts = (
        explode_readings(validated.filter(F.isnull("reason")))
        .select("run_at", "city_name", "observed_at")
        .distinct()
        .groupBy("run_at")
        .agg(F.count("*").alias("distinct_readings"))
    )
    return run_stats.join(reading_counts, "run_at", "left").fillna(
        0, "distinct_readings"
    )


def _fetch_counters() -> list[Column]:
    return [
        F.count("*").alias("api_requests"),
        F.count_if(F.col("http_status") == HTTP_RATE_LIMITED).alias("api_errors"),
        F.sum(reading_count()).alias("observations_fetched"),
    ]


def _rows_loaded() -> Column:
    return F.sum(F.when(F.isnull("reason"), reading_count()).otherwise(0)).alias(
        "rows_loaded"
    )
