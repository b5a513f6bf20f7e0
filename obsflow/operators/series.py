"""Skew-resistant time series operators, applied per entity.

A window partitioned only by entity would send all rows of a hot key to one task. Instead, large
entities are processed in buckets of bounded size (``_slot``), and the results are combined across
bucket boundaries. For any entity, a task processes either one bucket or a few rows per bucket.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from obsflow.functions.exact import from_fixed_point, to_fixed_point
from obsflow.operators.slots import with_slots


def with_lag_and_lead(
    rows: DataFrame,
    entity: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    where: Column | None = None,
) -> DataFrame:
    """Add ``previous`` and ``next`` structs with the ``columns`` of the adjacent rows, or null.

    ``order`` must have no ties within an entity. Passing a filter as ``where`` is cheaper than
    filtering the result, since most rows can then be dropped after the first shuffle.
    """
    predicate = F.lit(True) if where is None else where
    bucket_window = Window.partitionBy(*entity, "_slot").orderBy(*order)
    payload = F.struct(*columns)
    neighbours = {
        "previous": F.lag(payload).over(bucket_window),
        "next": F.lead(payload).over(bucket_window),
    }
    has_both_neighbours = F.isnotnull("previous") & F.isnotnull("next")
    return (
        with_slots(rows, entity, order)
        .withColumns(neighbours)
        .filter(predicate | ~has_both_neighbours)
        # Move each entity's boundary rows to a shared null bucket to resolve their missing neighbours.
        .withColumn("_slot", F.when(has_both_neighbours, F.col("_slot")))
        .withColumns(
            {
                name: F.coalesce(name, window_expr)
                for name, window_expr in neighbours.items()
            }
        )
        .filter(predicate)
        .select(*rows.columns, *neighbours)
    )


def find_constant_runs(
    rows: DataFrame,
    entity: Sequence[str],
    time_col: str,
    value_col: str,
    max_gap: timedelta,
    min_duration: timedelta,
) -> DataFrame:
    """Find maximal runs of equal values whose consecutive rows are at most ``max_gap`` apart.

    Return ``start``, ``end``, ``rows`` and the value of each run lasting at least ``min_duration``.
    """

    def assign_run_ids(
        df: DataFrame, window: WindowSpec, can_extend_run: Column
    ) -> DataFrame:
        is_same_value = F.col(value_col) == F.lag(value_col).over(window)
        is_within_gap = F.col("start") <= F.lag("end").over(window) + max_gap
        new_run_flag = F.when(
            can_extend_run & is_same_value & is_within_gap, 0
        ).otherwise(1)
        return df.withColumn("_run", new_run_flag).withColumn(
            "_run", F.sum("_run").over(window)
        )

    run_aggs = (
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.sum("rows").alias("rows"),
    )
    meets_min_duration = F.col("end") >= F.col("start") + min_duration

    bucket_window = Window.partitionBy(*entity, "_slot").orderBy("start")
    points_df = (
        with_slots(rows, entity, [time_col])
        .withColumns(
            {"start": F.col(time_col), "end": F.col(time_col), "rows": F.lit(1)}
        )
        .withColumn("_is_last", F.lead("start").over(bucket_window).isNull())
    )
    is_first_in_bucket = F.col("_run") == 1
    partial_runs_df = (
        assign_run_ids(points_df, bucket_window, F.lit(True))
        .groupBy(*entity, "_slot", "_run", value_col)
        .agg(*run_aggs, F.max("_is_last").alias("_closes_slot"))
        .filter(is_first_in_bucket | F.col("_closes_slot") | meets_min_duration)
    )
    runs_df = assign_run_ids(
        partial_runs_df,
        Window.partitionBy(*entity).orderBy("start"),
        is_first_in_bucket,
    )
    return (
        runs_df.groupBy(*entity, "_run", value_col)
        .agg(*run_aggs)
        .filter(meets_min_duration)
        .drop("_run")
    )


def peak_window_sums(
    rows: DataFrame,
    entity: Sequence[str],
    time_col: str,
    value_col: str,
    window_hours: Sequence[int],
) -> DataFrame:
    """Return the ``peak`` rolling sum per entity and ``window_hours``, over windows ending at a row.

    A window includes its end, ``window_end``, and excludes its start; ties go to the earliest
    window. Each value is added at its timestamp and subtracted when it leaves the window. This
    turns rolling sums into cumulative sums, which can be computed per bucket.
    """
    events_df = (
        rows.withColumn("_units", to_fixed_point(value_col))
        .withColumn("_age", F.explode(F.lit([0, *window_hours])))
        .withColumn("_at", F.col(time_col) + F.make_dt_interval(hours="_age"))
        .transform(with_slots, entity, ["_at"])
    )
    is_window_entry = F.col("_age") == 0
    units = F.col("_units")
    bucket_window = Window.partitionBy(*entity, "_slot").orderBy("_at")
    entity_window = Window.partitionBy(*entity).orderBy("_slot")

    # Negate the sums so that min(struct(sum, time)) picks the largest sum, then the earliest time.
    running_sums = {}
    bucket_aggs = []
    adjusted_peaks = {}
    peaks = []
    for hours in window_hours:
        peak_col = f"_best_{hours}"
        net_col = f"_net_{hours}"
        delta = (
            F.when(is_window_entry, -units)
            .when(F.col("_age") == hours, units)
            .otherwise(0)
        )
        running_sums[peak_col] = F.when(
            is_window_entry,
            F.struct(F.sum(delta).over(bucket_window).alias("sum"), "_at"),
        )
        bucket_aggs += [F.min(peak_col).alias(peak_col), F.sum(delta).alias(net_col)]
        bucket_offset = F.sum(net_col).over(entity_window) - F.col(net_col)
        adjusted_peaks[peak_col] = F.col(peak_col).withField(
            "sum", F.col(peak_col)["sum"] + bucket_offset
        )
        peaks.append(
            F.struct(
                F.lit(hours).alias("window_hours"),
                from_fixed_point(-F.min(peak_col)["sum"]).alias("peak"),
                F.min(peak_col)["_at"].alias("window_end"),
            )
        )
    buckets_df = (
        events_df.withColumns(running_sums).groupBy(*entity, "_slot").agg(*bucket_aggs)
    )
    peaks_df = (
        buckets_df.withColumns(adjusted_peaks)
        .groupBy(*entity)
        .agg(F.array(*peaks).alias("_peaks"))
    )
    return peaks_df.select(*entity, F.inline("_peaks"))


def merge_intervals(
    intervals_df: DataFrame,
    entity: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: timedelta,
    aggregates: Mapping[str, Column],
) -> DataFrame:
    """Merge each entity's intervals that overlap or are at most ``max_gap`` apart.

    One task processes all of an entity's intervals, so pre-aggregate rows to one interval per hour.
    """
    entity_window = Window.partitionBy(*entity).orderBy(start_col, end_col)
    previous_max_end = F.max(end_col).over(
        entity_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_interval_flag = F.when(
        F.col(start_col) <= previous_max_end + max_gap, 0
    ).otherwise(1)
    interval_aggs = {start_col: F.min(start_col), end_col: F.max(end_col), **aggregates}
    return (
        intervals_df.withColumn("_span", new_interval_flag)
        .withColumn("_span", F.sum("_span").over(entity_window))
        .groupBy(*entity, "_span")
        .agg(*(aggregate.alias(name) for name, aggregate in interval_aggs.items()))
        .drop("_span")
    )
