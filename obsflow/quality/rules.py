"""Data quality checks on the source tables, configured in a rules table instead of in code."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.operators.checks import Check, check_report, failing_rows
from obsflow.operators.layout import union_all
from obsflow.sources.schemas import READING_KEY

# The tables that rules can reference, mapped to their row ID columns.
ROW_ID_COLUMNS = {"raw_observations": "id", "feed_records": "record_id"}


def read_rules(rules: DataFrame) -> list[Check]:
    """Collect the rules as checks. They are hand-written config, so they fit in driver memory."""
    return [Check(**rule.asDict()) for rule in rules.collect()]


def build_rule_report(
    tables: Mapping[str, DataFrame], rules: Sequence[Check]
) -> DataFrame:
    """Return one row per rule with status ``pass``, ``fail``, or ``error`` if it can't run."""
    failures = F.col("failures")
    status = F.when(failures == 0, "pass").when(failures > 0, "fail").otherwise("error")
    return check_report(tables, rules).withColumn("status", status)


def find_rule_failures(
    tables: Mapping[str, DataFrame], rules: Sequence[Check]
) -> DataFrame:
    """Return one row per rule and failing row. Duplicate source rows are reported once."""
    failure_dfs = (
        failing_rows(table, [rule for rule in rules if rule.table_name == name]).select(
            "check.rule_id",
            F.col(ROW_ID_COLUMNS[name]).alias("row_id"),
            "check.table_name",
            "check.column_name",
            *READING_KEY,
        )
        for name, table in tables.items()
    )
    return union_all(failure_dfs).distinct()
