"""Exact money arithmetic for amounts stored as doubles.

Floating-point sums depend on summation order, and therefore on Spark's partitioning. Amounts are converted to integer
cents before aggregation, and back to doubles only in the final step of a report.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tallylake.functions import ColumnOrName, as_column
from tallylake.functions.numbers import is_finite
from tallylake.schemas import DOUBLE, columns

# Storage schema for `Money`.
MONEY = columns(cents=DecimalType(38, 0), oversized=DOUBLE)
# Below this limit, an amount with two decimal places fits in a double's 15 guaranteed significant digits.
_EXACT_LIMIT = 1e13
# A trillion amounts below this threshold can be summed as cents without overflowing 38 digits.
_OVERSIZED_THRESHOLD = 1e24


@dataclass(frozen=True)
class Money:
    """A monetary value held as integer cents, plus a separate double for amounts too large to represent in cents.

    An extreme outlier therefore cannot overflow a sum, or leave a rounding error in the cents after it is subtracted.
    """

    cents: Column
    oversized: Column

    @classmethod
    def of(cls, amount: ColumnOrName, where: Column | None = None) -> Money:
        """Convert an amount to Money, rounding half cents away from zero.

        The result is 0 if the amount is null or non-finite, or if `where` is not true. Casting a double to a decimal
        is slow, so that path is used only for the rare amounts that need rounding.
        """
        amount = as_column(amount)
        rounded_cents = F.rint(amount * 100)
        magnitude = F.abs(amount)
        cents = (
            F.when(
                (magnitude < _EXACT_LIMIT) & (rounded_cents / 100 == amount),
                rounded_cents.cast("long"),
            )
            .when(
                magnitude < _OVERSIZED_THRESHOLD,
                (amount.cast("decimal(36, 2)") * 100).cast("decimal(38, 0)"),
            )
            .otherwise(0)
        )
        money = cls(
            cents,
            F.when(
                (magnitude >= _OVERSIZED_THRESHOLD) & is_finite(amount), amount
            ).otherwise(0.0),
        )
        return money if where is None else money.only(where)

    @classmethod
    def at(cls, col: ColumnOrName) -> Money:
        """Read Money from a struct column of type `MONEY`."""
        return cls(as_column(col)["cents"], as_column(col)["oversized"])

    def stored(self) -> Column:
        """Convert to a struct column of type `MONEY`."""
        return F.struct(self.cents.alias("cents"), self.oversized.alias("oversized"))

    def amount(self) -> Column:
        """Convert to the nearest double. Intended for final values, not for further arithmetic."""
        return (self.cents * Decimal("0.01")).cast("double") + self.oversized

    def is_zero(self) -> Column:
        return (self.cents == 0) & (self.oversized == 0)

    def only(self, condition: Column) -> Money:
        """Return this value where the condition is true, and 0 otherwise."""
        return self._each(lambda col: F.when(condition, col).otherwise(0))

    def sum(self, over: WindowSpec | None = None) -> Money:
        """Sum as an aggregate or over a window, returning 0 for empty input."""
        return self._each(
            lambda col: F.coalesce(
                F.sum(col) if over is None else F.sum(col).over(over), F.lit(0)
            )
        )

    def max(self, over: WindowSpec) -> Money:
        """Return the maximum over a window, or 0 if no value is positive."""
        largest = Money.at(
            F.max_by(self.stored(), F.struct(self.amount(), self.cents)).over(over)
        )
        return largest.only(largest.amount() > 0)

    def __sub__(self, other: Money) -> Money:
        return Money(self.cents - other.cents, self.oversized - other.oversized)

    def __mul__(self, integer_factor: Column | int) -> Money:
        return self._each(lambda col: col * integer_factor)

    def _each(self, func: Callable[[Column], Column]) -> Money:
        return Money(func(self.cents), func(self.oversized))


def sum_amounts(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Aggregate amounts converted with `Money.of` and return the sum as a double."""
    return Money.of(amount, where).sum().amount()
