"""The aggregations and rankings of the city marts, applied to event types and suppliers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.functions.columns import all_of
from obsflow.operators.layout import cast_decimals_to_double
from obsflow.operators.ranking import Criterion, top_on_any
from obsflow.operators.summaries import (
    Max,
    Min,
    Mean,
    Range,
    Sum,
    daily_summary,
    lifetime_summary,
)
from obsflow.plans.models import EXTREME_DAYS_TOP_N

# Values of this magnitude or greater are treated as invalid, as are infinities and NaN.
_MAX_MAGNITUDE = 1e12


def event_type_stats(events: DataFrame) -> DataFrame:
    """Compute lifetime value statistics for each event type, weighting every day equally."""
    entity_key = ["event_type"]
    daily_metrics = {
        "mean": Mean("value"),
        "high": Max("value"),
        "low": Min("value"),
        "total": Sum("value"),
    }
    lifetime_metrics = {
        "avg_value": Mean("mean"),
        "max_value": Max("high"),
        "min_value": Min("low"),
        "value_range": Range("high", down_to="low"),
        "total_value": Sum("total"),
    }
    valid_events = _filter_and_cast_measures(events, [*entity_key, "ts"], ["value"])
    daily = daily_summary(valid_events, entity_key, "ts", daily_metrics, "date")
    return cast_decimals_to_double(
        lifetime_summary(daily, entity_key, "date", lifetime_metrics)
    )


def supplier_extreme_days(
    line_items: DataFrame, top_n: int = EXTREME_DAYS_TOP_N
) -> DataFrame:
    """Return each supplier's top shipping days by highest price, lowest price or total quantity.

    Each row includes its rank on all three criteria.
    """
    entity_key = ["l_suppkey"]
    daily_metrics = {
        "max_price": Max("l_extendedprice"),
        "min_price": Min("l_extendedprice"),
        "total_quantity": Sum("l_quantity"),
    }
    criteria = (
        Criterion("dearest", "max_price"),
        Criterion("cheapest", "min_price", lowest_first=True),
        Criterion("busiest", "total_quantity"),
    )
    measures = ["l_extendedprice", "l_quantity"]
    valid_items = _filter_and_cast_measures(
        line_items, [*entity_key, "l_shipdate"], measures
    )
    daily = daily_summary(
        valid_items, entity_key, "l_shipdate", daily_metrics, "ship_date"
    ).drop("readings")
    return cast_decimals_to_double(top_on_any(daily, entity_key, criteria, top_n))


def _filter_and_cast_measures(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    in_range = all_of(F.abs(name) < _MAX_MAGNITUDE for name in measures)
    decimal_columns = {name: F.col(name).cast("decimal(18,4)") for name in measures}
    return df.dropna(subset=list(keys)).filter(in_range).withColumns(decimal_columns)
