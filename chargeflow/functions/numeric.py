"""Null-safe numeric helpers.

``greatest`` and ``least`` skip NULL arguments, so a plain clip would turn a
NULL into the lower bound; ``clip`` keeps NULL as NULL instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(x: object) -> Column:
    return x if isinstance(x, Column) else F.lit(x)


def clip(c: Column, lo: object, hi: object) -> Column:
    """``c`` limited to [lo, hi]; NULL stays NULL."""
    return F.when(c.isNotNull(), F.least(F.greatest(c, as_col(lo)), as_col(hi)))


def floor_at(c: Column, lo: object) -> Column:
    """max(c, lo), NULL preserving."""
    return F.when(c.isNotNull(), F.greatest(c, as_col(lo)))


def cap_at(c: Column, hi: object) -> Column:
    """min(c, hi), NULL preserving."""
    return F.when(c.isNotNull(), F.least(c, as_col(hi)))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, NULL when den is 0 or NULL (never raises under ANSI mode)."""
    return F.try_divide(num, den)


def percent_change(new: Column, old: Column, when_zero: object = 0.0) -> Column:
    """100 x (new - old) / old, ``when_zero`` when old is 0 or not positive."""
    return F.when(old > 0, 100.0 * (new - old) / old).otherwise(as_col(when_zero))
