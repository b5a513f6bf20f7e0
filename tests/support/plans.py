"""Helpers for inspecting physical plans."""

import io
import re
from contextlib import redirect_stdout

from pyspark.sql import DataFrame, SparkSession


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan with expression IDs stripped from column names."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return re.sub(r"#\d+L?", "", buffer.getvalue())


def get_executed_plans(spark: SparkSession, path: str) -> list[str]:
    """Return the physical plans of recent executions that read or wrote under a path, oldest first."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = (
        spark._jsparkSession.sharedState().statusStore().executionsList().takeRight(300)
    )
    plans = (
        executions.apply(n).physicalPlanDescription() for n in range(executions.size())
    )
    return [re.sub(r"#\d+L?", "", plan) for plan in plans if path in plan]


def has_string_key_broadcast(df: DataFrame) -> bool:
    """Return whether the plan broadcasts a relation with a string join key, such as a city name."""
    return bool(
        re.search(r"HashedRelationBroadcastMode\(.*string", get_physical_plan(df))
    )


def get_shuffle_partition_counts(df: DataFrame) -> list[int]:
    """Return the partition count of each hash-partitioned shuffle, in plan order."""
    return [
        int(count)
        for count in re.findall(r"hashpartitioning\(.*, (\d+)\)", get_physical_plan(df))
    ]
