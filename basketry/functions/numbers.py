"""Exact rounding helpers.

Averages and percentages are computed in whole numbers so that rounding is
exactly half up (away from zero), with no intermediate rounding step and no
floating point.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def unscaled_cents(amount: Column | str) -> Column:
    """A decimal(…,2) value as a whole number of hundredths (bigint)."""
    c = F.col(amount) if isinstance(amount, str) else amount
    return (c * F.lit(100)).cast("bigint")


def half_up_ratio(numerator: Column, denominator: Column) -> Column:
    """round(numerator / denominator), halves away from zero, as bigint.

    Integral division only, so the result is exact for any whole-number
    inputs.  NULL when the denominator is 0 or NULL.
    """
    n = numerator.cast("bigint")
    d = denominator.cast("bigint")
    magnitude = F.call_function("div", F.abs(n) * 2 + F.abs(d), F.abs(d) * 2)
    negative = (n < 0) != (d < 0)
    return F.when(d.isNull() | (d == 0), F.lit(None).cast("bigint")).otherwise(
        F.when(negative, -magnitude).otherwise(magnitude)
    )


def mean_half_up_2dp(sum_cents: Column, count: Column) -> Column:
    """Exact mean of values given as a sum of cents and a count, rounded half
    up to two places, as decimal(38,2); NULL when the count is 0."""
    cents = half_up_ratio(sum_cents, count)
    return (cents.cast("decimal(38,0)") / F.lit(100)).cast("decimal(38,2)")
