"""Table definitions: location, key columns and partitioning by calendar period."""

from collections.abc import Collection, Iterable
from dataclasses import dataclass
from datetime import date, timedelta
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from obsflow.functions.timestamps import date_of

# A period is a date partition, identified by its start date in ISO format.
Period = str

# Sentinel partition for rows with a null date, and the only partition of an unpartitioned table.
UNDATED: Period = date.max.isoformat()

_MAX_DAYS_PER_PERIOD = {"week": 7, "month": 31}


@dataclass(frozen=True)
class TableSpec:
    """A table at ``<layer>/<name>``. Jobs read and rewrite only the affected partitions."""

    layer: str
    name: str
    keys: tuple[str, ...]
    dated_by: str | None = None
    period: Literal["week", "month"] = "week"
    # Watermark columns: integer, date or timestamp columns whose maximum value jobs query.
    marks: tuple[str, ...] = ()
    # Whether rows have sequential IDs, which take far less space with delta encoding.
    serial_ids: bool = False

    @property
    def view_name(self) -> str:
        """The table's SQL view name."""
        return f"{self.layer}_{self.name}"

    def period_column(self) -> Column:
        """Return an expression for the start date of each row's period."""
        undated_literal = f"DATE '{UNDATED}'"
        if self.dated_by is None:
            return F.expr(undated_literal)
        return F.expr(
            f"coalesce(trunc(date({self.dated_by}), '{self.period}'), {undated_literal})"
        )

    def period_of(self, day: date) -> Period:
        """Return the period containing a date. Weeks start on Monday."""
        offset_days = day.weekday() if self.period == "week" else day.day - 1
        return (day - timedelta(days=offset_days)).isoformat()

    def periods_of(self, days: Iterable[date]) -> set[Period]:
        """Return the periods containing the given dates."""
        return {self.period_of(day) for day in days}

    def is_in(self, periods: Collection[Period]) -> Column:
        """Build a filter for the given periods, with a date range for Parquet predicate pushdown."""
        start_dates = [date_of(F.lit(period)) for period in sorted(periods)]
        in_periods = self.period_column().isin(start_dates)
        if UNDATED in periods:
            return in_periods
        row_date = date_of(self.dated_by)
        end_date = F.date_add(start_dates[-1], _MAX_DAYS_PER_PERIOD[self.period])
        return in_periods & (row_date >= start_dates[0]) & (row_date < end_date)
