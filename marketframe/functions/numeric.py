"""Null-safe arithmetic: missing or undefined results are null instead of NaN or an error."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit, nullif, try_divide, when


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def finite_or_null(column: Column | str) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    value = as_column(column)
    return when(F.abs(value) < math.inf, value)


def relative_change(current: Column | str, previous: Column | str) -> Column:
    """Return ``current / previous - 1``: exactly 0 for equal values, null if ``previous`` is 0."""
    return try_divide(current, previous) - 1


def gain_loss(change: Column | str) -> tuple[Column, Column]:
    """Split a change into non-negative gain and loss columns, preserving nulls."""
    value = as_column(change)
    return when(value < 0, 0.0).otherwise(value), when(value >= 0, 0.0).otherwise(
        -value
    )


def unscale(scaled: Column | str, mean: Column | str, scale: Column | str) -> Column:
    """Convert a standardised value back to its original units."""
    return finite_or_null(as_column(scaled) * as_column(scale) + as_column(mean))


def integer_divide(dividend: Column | str, divisor: Column | int) -> Column:
    """Return the exact integer quotient, truncated toward zero, or null if the divisor is 0."""
    return call_function("div", as_column(dividend), nullif(lit(divisor), lit(0)))
