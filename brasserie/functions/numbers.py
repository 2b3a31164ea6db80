"""Exact decimal arithmetic for money and ratings.

Means are computed from integer units so that rounding half up happens exactly once, at the
final scale, whatever the group size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mean_half_up(total: Column, count: Column, precision: int = 10, scale: int = 2) -> Column:
    """total / count rounded half up (away from zero) to `scale` places; null when count is 0.

    `total` must be an integer or a decimal with at most `scale` places, such as a sum of
    cents or a sum of star ratings.
    """
    factor = 10**scale
    units = (total * F.lit(factor)).cast("decimal(38,0)")
    n = count.cast("decimal(38,0)")
    num = F.abs(units) * 2 + n
    den = n * 2
    q = ((num - num % den) / den).cast("decimal(38,0)")
    signed = F.when(units < 0, -q).otherwise(q)
    return F.when(count > 0, (signed / F.lit(factor)).cast(f"decimal({precision},{scale})"))


def to_money(x: Column, precision: int = 10, scale: int = 2) -> Column:
    """Convert a number to decimal money, rounding half up; null when it does not fit."""
    return x.try_cast(f"decimal({precision},{scale})")
