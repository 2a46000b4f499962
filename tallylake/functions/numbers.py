"""Arithmetic helpers that handle nulls, NaN, infinities and division by zero."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallylake.functions import ColumnOrName, as_column


def is_finite(value: ColumnOrName) -> Column:
    """Return whether a value is finite, or null for null input. NaN is false because Spark orders it above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace non-finite values with null so that aggregates ignore them."""
    return F.when(is_finite(value), as_column(value))


def safe_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two columns, returning null if either operand is null or the denominator is 0."""
    return F.try_divide(numerator, denominator)


def floor_divide(value: Column, divisor: int) -> Column:
    """Floor-divide an integer by a positive divisor without casting to double."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))
