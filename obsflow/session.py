"""Spark session setup and configuration. None of these options affect query results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Tables mix large files from recent weeks with small files from late corrections. Spark's default
# 4 MB open cost effectively packs them into tasks by file count, so one task gets every large file.
SCAN_DEFAULTS = {"spark.sql.files.openCostInBytes": "128k"}


def start_session(
    app_name: str = "obsflow", options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the session configured by ``spark-submit``, applying any extra options."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=dict(options or {}))
        .getOrCreate()
    )


def set_defaults(spark: SparkSession, options: Mapping[str, str]) -> None:
    """Set each option that isn't already set on the session."""
    for key, value in options.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def temporary_defaults(
    spark: SparkSession, options: Mapping[str, str]
) -> Iterator[None]:
    """Set each option that isn't already set on the session, and unset it on exit."""
    unset_keys = [key for key in options if spark.conf.get(key, None) is None]
    set_defaults(spark, options)
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def local_options(cores: int, memory: str = "8g") -> dict[str, str]:
    """Return options for local mode, tuned for many short jobs on small files."""
    return SCAN_DEFAULTS | {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": str(cores),
        # Runs and stream restarts repeat the same plans, so let them reuse the codegen cache.
        "spark.sql.codegen.cache.maxEntries": "4000",
        "spark.sql.codegen.useIdInClassName": "false",
        "spark.sql.artifact.isolation.enabled": "false",
        # Capturing the Python call site of every expression triples the number of JVM calls.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
