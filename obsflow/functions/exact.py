"""Exact fixed-point arithmetic on values stored as doubles.

Floating-point sums depend on partition order and can round incorrectly at ties such as
0.6 / 24 = 0.025. Values are therefore scaled to whole units of 0.0001, summed, and rounded once to
two decimal places, half away from zero. Scaled values are stored as doubles, which add whole
numbers exactly and avoid both integer overflow and Spark's much slower decimal arithmetic.

Results are exact for values with up to four decimal places while their sum stays below 4e11; cast
higher-precision values to a decimal column first. Faulty readings can be arbitrarily large, so
large values are summed separately, at double precision, to avoid losing precision in the rest.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from obsflow.functions.columns import ColumnOrName, to_column

FIXED_POINT_SCALE = 10_000
_UNITS_PER_HUNDREDTH = FIXED_POINT_SCALE // 100
_LARGE_VALUE_THRESHOLD = 1e11


def to_fixed_point(value: ColumnOrName) -> Column:
    """Scale a value to a whole number of fixed-point units."""
    return F.rint(to_column(value) * FIXED_POINT_SCALE) + 0.0


def from_fixed_point(scaled: ColumnOrName) -> Column:
    """Convert a fixed-point value to the nearest double, without rounding to two decimal places."""
    return to_column(scaled) / FIXED_POINT_SCALE


def divide_half_away(dividend: Column, divisor: Column) -> Column:
    """Divide and round to an integer, half away from zero. ``divisor`` must be positive."""
    rounding_offset = F.when(dividend < 0, -divisor).otherwise(divisor)
    return F.call_function("div", dividend * 2 + rounding_offset, divisor * 2)


def round_fixed_point(scaled: ColumnOrName, divisor: Column | int = 1) -> Column:
    """Convert fixed-point ``scaled / divisor`` to a double rounded to two decimal places."""
    scaled = to_column(scaled)
    step = F.lit(divisor) * _UNITS_PER_HUNDREDTH
    # A quarter-unit offset breaks ties away from zero without affecting other results.
    return F.rint((scaled + F.signum(scaled) / 4) / step) / 100 + 0.0


def round_to_hundredths(value: Column) -> Column:
    """Round a value of any magnitude to two decimal places."""
    rounded = F.when(
        F.abs(value) < _LARGE_VALUE_THRESHOLD, round_fixed_point(to_fixed_point(value))
    )
    return rounded.otherwise(F.round(value, 2))


def exact_sum(
    value: ColumnOrName, divisor: Column | int = 1, window: WindowSpec | None = None
) -> Column:
    """Sum the non-null values, divide by ``divisor`` and round to two decimal places.

    Returns an aggregate expression, or a window expression if ``window`` is given.
    """
    value = to_column(value)
    is_large = F.abs(value) >= _LARGE_VALUE_THRESHOLD
    scaled_sum, large_sum = (
        F.sum(term) if window is None else F.sum(term).over(window)
        for term in (F.when(~is_large, to_fixed_point(value)), F.when(is_large, value))
    )
    combined = F.round(
        (large_sum + from_fixed_point(F.zeroifnull(scaled_sum))) / divisor, 2
    )
    return F.coalesce(combined, round_fixed_point(scaled_sum, divisor))


def exact_mean(value: ColumnOrName) -> Column:
    """Aggregate the non-null values to their mean, rounded to two decimal places."""
    return exact_sum(value, F.count(value))


def exact_difference(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return ``left - right`` without floating-point error, for safe threshold comparisons."""
    return from_fixed_point(to_fixed_point(left) - to_fixed_point(right))
