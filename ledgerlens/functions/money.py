"""Money arithmetic in exact integer cents.

Tables carry money as doubles with two decimals. Sums of doubles drift, so
balance arithmetic runs on whole cents of up to 38 digits and converts back at
the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.functions._cols import as_col


def amount_or_null(c: Column | str) -> Column:
    """The value, with NaN turned into null so comparisons treat it as missing."""
    c = as_col(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def is_finite(c: Column | str) -> Column:
    c = as_col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def cents(c: Column | str) -> Column:
    """Double money to whole cents, rounded half away from zero.

    Null, NaN and infinite values give null, and so do those of over 38 digits.
    """
    c = as_col(c)
    return F.when(is_finite(c), F.round(c * 100).try_cast("decimal(38,0)"))


def from_cents(c: Column | str) -> Column:
    """Whole cents back to a double: the double nearest to ``cents / 100``."""
    return as_col(c) / F.lit(100.0)
