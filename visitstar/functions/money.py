"""Money arithmetic.

Prices and amounts are stored as doubles, as they arrive, but summed as
decimals so totals carry no binary float noise.  A double becomes a decimal
through its shortest decimal text, so 39.99 is exactly 39.99.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Six decimals covers discounted prices; the other 32 digits hold any price and total.
MONEY = "decimal(38,6)"


def exact_money(value: Column) -> Column:
    """A double amount as an exact decimal of its shortest text form.

    NaN and infinite values give NULL; a finite one too large for ``MONEY``
    is an error rather than a silent gap in a total.
    """
    return F.when(F.abs(value) < float("inf"), value.cast(MONEY))


def line_total(price: Column, quantity: Column) -> Column:
    """price x quantity in decimal; NULL when either is NULL."""
    return exact_money(price) * quantity.cast("decimal(20,0)")


def to_cents(value: Column) -> Column:
    """Round value x 100 to a whole number, halves away from zero; NULL beyond 64 bits."""
    return F.round(value * 100).try_cast("bigint")


def has_float_noise(amount: Column) -> Column:
    """True when the double's shortest decimal form has more than two decimals.

    Rounding to cents and back gives the same double exactly when a form with
    at most two decimals names it.
    """
    cents = amount.try_cast("decimal(38,2)")
    return amount.isNotNull() & (cents.isNull() | (cents.cast("double") != amount))
