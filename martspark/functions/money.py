"""Exact decimal arithmetic for monetary amounts, with HALF_UP rounding (ties away from zero)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_to_cents(amount: str) -> Column:
    """Round ``amount`` to two decimal places, returning null if it exceeds 16 integer digits."""
    return F.expr(f"try_cast({amount} AS decimal(18, 2))")


def round_to_dollars(amount: str) -> Column:
    """Round ``amount`` to a whole number."""
    return F.expr(f"try_cast({amount} AS decimal(18, 0))")


def safe_divide(numerator: str, denominator: str, places: int = 2) -> Column:
    """Divide decimals or integers, rounding only once. Return null if the denominator is 0.

    Spark's decimal division rounds to as few as six places, so rounding its result again can be
    off by one in the last digit. Integer division avoids double rounding by truncating after one
    guard digit.
    """
    scaled_quotient = (
        f"(({numerator}) * {10 ** (places + 1)}) DIV nullif({denominator}, 0)"
    )
    return F.expr(
        f"try_cast(({scaled_quotient}) * 0.{'0' * places}1BD AS decimal(18, {places}))"
    )


def percent(part: str, total: str) -> Column:
    """Return ``part`` as a percentage of ``total`` to two decimals, or null if ``total`` is 0."""
    return safe_divide(f"100 * ({part})", total).cast("double")
