"""Exact money arithmetic: decimals inside, doubles at the table boundary.

Amounts are read from text as doubles and summed as ``decimal(38,9)``. A sum that does not
fit, from 1e29 up, is NULL: its day has no total and no cost, and all others stand.
Rounding is half-up (away from zero on a tie) to cents, as Spark's decimal ``round``
does, and only the rounded value is turned into a DOUBLE.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

AMOUNT = DecimalType(38, 9)
# Bounded operands for division keep 20+ fractional digits in the quotient, so the
# half-up rounding to cents is not disturbed by an earlier rounding step. Larger amounts
# have fewer such digits, which a double does not hold anyway.
_DIVIDEND = DecimalType(24, 9)
_DIVISOR = DecimalType(19, 0)

# Optional sign, digits with an optional point, optional exponent. Anything else
# (currency signs, thousands separators, n/a, NaN, Infinity, blanks) is not an amount.
_DECIMAL_TEXT = r"\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"


def parse_amount(text: Column | str) -> Column:
    """Finite DOUBLE of an amount written as plain decimal text, else NULL."""
    s = F.col(text) if isinstance(text, str) else text
    value = s.try_cast("double")
    return F.when(s.rlike(_DECIMAL_TEXT) & (F.abs(value) < F.lit(float("inf"))), value)


def as_amount(x: Column | str) -> Column:
    """A stored DOUBLE amount back to its exact decimal (shortest round-trip digits)."""
    c = F.col(x) if isinstance(x, str) else x
    return c.try_cast(AMOUNT)


def total(x: Column | str) -> Column:
    """Exact sum of stored amounts; NULL when there are none or one is too large."""
    fits = F.count_if((F.col(x) if isinstance(x, str) else x).isNotNull() & as_amount(x).isNull()) == 0
    return F.when(fits, F.try_sum(as_amount(x)))


def cents(x: Column) -> Column:
    """Round a decimal half-up to 2 places and return a DOUBLE."""
    return F.round(x, 2).cast("double")


def ratio_cents(amount: Column, count: Column) -> Column:
    """``amount / count`` rounded half-up to cents as DOUBLE; NULL when count is 0."""
    n = count.cast(_DIVISOR)
    q = F.coalesce(F.round(F.try_divide(amount.try_cast(_DIVIDEND), n), 2), F.round(F.try_divide(amount, n), 2))
    return q.cast("double")
