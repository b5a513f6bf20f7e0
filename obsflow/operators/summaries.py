"""Daily and lifetime summary metrics per entity, exact to two decimal places."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import cache

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from obsflow.functions.exact import divide_half_away, exact_sum, round_to_hundredths
from obsflow.functions.timestamps import date_of


class _DoubleArithmetic:
    """Exact arithmetic on a column of doubles, over a group or a window."""

    def __init__(self, window: WindowSpec | None) -> None:
        self._window = window

    def scoped(self, aggregate: Column) -> Column:
        return aggregate if self._window is None else aggregate.over(self._window)

    def rounded(self, value: Column) -> Column:
        return round_to_hundredths(value)

    def total(self, column: str) -> Column:
        return exact_sum(column, window=self._window)

    def mean(self, column: str) -> Column:
        return exact_sum(column, self.scoped(F.count(column)), self._window)


class _DecimalArithmetic(_DoubleArithmetic):
    """Exact arithmetic on a column of decimals, producing decimal results."""

    def rounded(self, value: Column) -> Column:
        return F.round(value, 2)

    def total(self, column: str) -> Column:
        return self.rounded(self.scoped(F.sum(column)))

    def mean(self, column: str) -> Column:
        total = self.scoped(F.sum(column))
        count = self.scoped(F.count(column))
        return divide_half_away(total * 100, count) * Decimal("0.01")


@dataclass(frozen=True)
class Metric(ABC):
    """An aggregate of one column, rounded half away from zero to two decimal places."""

    column: str

    @abstractmethod
    def expression(self, arithmetic: _DoubleArithmetic) -> Column:
        """Return the aggregate expression that computes the metric."""


class Mean(Metric):
    """The mean of the non-null values."""

    def expression(self, arithmetic: _DoubleArithmetic) -> Column:
        return arithmetic.mean(self.column)


class Sum(Metric):
    """The sum of the values."""

    def expression(self, arithmetic: _DoubleArithmetic) -> Column:
        return arithmetic.total(self.column)


class Max(Metric):
    """The maximum value."""

    def expression(self, arithmetic: _DoubleArithmetic) -> Column:
        return arithmetic.rounded(arithmetic.scoped(F.max(self.column)))


class Min(Metric):
    """The minimum value."""

    def expression(self, arithmetic: _DoubleArithmetic) -> Column:
        return arithmetic.rounded(arithmetic.scoped(F.min(self.column)))


@dataclass(frozen=True)
class Range(Metric):
    """The maximum of ``column`` minus the minimum of ``down_to``."""

    down_to: str

    def expression(self, arithmetic: _DoubleArithmetic) -> Column:
        max_value, min_value = map(
            arithmetic.scoped, (F.max(self.column), F.min(self.down_to))
        )
        return arithmetic.rounded(max_value - min_value)


def build_metric_columns(
    df: DataFrame, metrics: Mapping[str, Metric], window: WindowSpec | None = None
) -> list[Column]:
    """Build an aliased aggregate expression for each metric, evaluated over ``window`` if given."""
    columns = []
    for name, metric in metrics.items():
        is_decimal = isinstance(df.schema[metric.column].dataType, DecimalType)
        build_column = _cached_metric_column if window is None else _build_metric_column
        columns.append(build_column(metric, is_decimal, window).alias(name))
    return columns


def daily_summary(
    rows: DataFrame,
    entity: Sequence[str],
    time_col: str,
    metrics: Mapping[str, Metric],
    date_col: str,
    count_col: str = "readings",
) -> DataFrame:
    """Compute the metrics and row count per entity and calendar date of ``time_col``."""
    daily_groups = rows.groupBy(*entity, date_of(time_col).alias(date_col))
    return daily_groups.agg(
        *build_metric_columns(rows, metrics), F.count("*").alias(count_col)
    )


def lifetime_summary(
    daily_df: DataFrame,
    entity: Sequence[str],
    date_col: str,
    metrics: Mapping[str, Metric],
) -> DataFrame:
    """Aggregate daily rows into one row per entity, weighting each day equally."""
    tracking_aggs = (
        aggregate.alias(name)
        for name, aggregate in _tracking_aggregates(date_col).items()
    )
    return daily_df.groupBy(*entity).agg(
        *tracking_aggs, *build_metric_columns(daily_df, metrics)
    )


def cumulative_summary(
    daily_df: DataFrame,
    entity: Sequence[str],
    date_col: str,
    metrics: Mapping[str, Metric],
) -> DataFrame:
    """For each daily row, compute the entity's :func:`lifetime_summary` up to and including that day."""
    cumulative_window = (
        Window.partitionBy(*entity)
        .orderBy(date_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    tracking_aggs = (
        aggregate.over(cumulative_window).alias(name)
        for name, aggregate in _tracking_aggregates(date_col).items()
    )
    return daily_df.select(
        *entity,
        *tracking_aggs,
        *build_metric_columns(daily_df, metrics, cumulative_window)
    )


def _build_metric_column(
    figure: Metric, is_decimal: bool, window: WindowSpec | None
) -> Column:
    return figure.expression(
        _DecimalArithmetic(window) if is_decimal else _DoubleArithmetic(window)
    )


# Cache metric expressions: each takes hundreds of JVM calls to build, and every run uses the same ones.
_cached_metric_column = cache(_build_metric_column)


def _tracking_aggregates(date_col: str) -> dict[str, Column]:
    return {
        "days_tracked": F.count(date_col),
        "tracking_start_date": F.min(date_col),
        "tracking_end_date": F.max(date_col),
    }
