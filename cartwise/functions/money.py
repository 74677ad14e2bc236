"""Money arithmetic.

Prices arrive as DECIMAL(18,2). Sums are taken on whole cents held in BIGINT:
exact, independent of partitioning and far cheaper than wide decimals, which
Spark keeps as objects beyond 18 digits. A sum overflowing BIGINT raises an
error (ANSI mode) rather than wrapping. Cents are turned into a double only at
the end, which gives the double nearest to the exact decimal amount.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_cents(price: Column | str) -> Column:
    """A two-place amount as whole cents (exact below 10^13 currency units)."""
    return F.round(_col(price).cast("double") * 100).cast("long")


def line_cents(price: Column | str, quantity: Column | str) -> Column:
    """price * quantity in cents; null when either factor is null."""
    return to_cents(price) * _col(quantity)


def cents_to_amount(cents: Column | str) -> Column:
    return _col(cents).cast("double") / 100.0


def round_money(x: Column | str) -> Column:
    """Round a double to 2 places: x*100 to the nearest integer, ties to even."""
    return F.rint(_col(x) * 100) / 100


def percentage(part: Column | str, whole: Column | str) -> Column:
    """part / whole * 100 as a double, rounded to 2 places; null when whole is 0."""
    return round_money(F.try_divide(_col(part).cast("double"), _col(whole)) * 100)
