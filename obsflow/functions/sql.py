"""Helpers for building the DuckDB reference SQL that the Spark jobs are tested against.

Each package reimplements its queries in a ``sql`` module, written for simplicity rather than
scale. The jobs never run these statements.
"""


def to_hundredths(expression: str) -> str:
    """Return SQL that scales a value with two decimal places to integer hundredths."""
    return f"CAST(round(({expression}) * 100) AS HUGEINT)"


def rounded(hundredths: str, divisor: str = "1") -> str:
    """Return SQL that converts fixed-point ``hundredths / divisor`` to a double.

    The result is rounded to two decimal places, half away from zero.
    """
    magnitude = f"(2 * abs({hundredths}) + ({divisor})) // (2 * ({divisor}))"
    return f"(CAST(sign({hundredths}) * ({magnitude}) AS DOUBLE) / 100)"


def mean(expression: str, over: str = "") -> str:
    """Return SQL for the exact mean of an expression, rounded to two decimal places."""
    return rounded(
        f"sum({to_hundredths(expression)}) {over}",
        f"nullif(count({expression}) {over}, 0)",
    )


def total(expression: str, over: str = "") -> str:
    """Return SQL for the exact sum of an expression."""
    return rounded(f"sum({to_hundredths(expression)}) {over}")


def difference(left: str, right: str) -> str:
    """Return SQL for the exact difference ``left - right``."""
    return rounded(f"{to_hundredths(left)} - {to_hundredths(right)}")
