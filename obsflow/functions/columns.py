"""Small helpers for building column expressions."""

from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def to_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. An empty input evaluates to false."""
    return reduce(or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. An empty input evaluates to true."""
    return reduce(and_, conditions, F.lit(True))


def single_bit(position: Column) -> Column:
    """Return a 64-bit mask with only the bit at ``position`` (0 to 63) set."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), position)


def evaluate_once(expression: Column) -> Column:
    """Wrap an expensive ``withColumn`` expression so that Spark evaluates it once per row.

    Predicate pushdown inlines a column's expression into every filter pushed below its
    projection. A generator acts as an optimiser barrier and prevents this.
    """
    return F.explode(F.array(expression))
