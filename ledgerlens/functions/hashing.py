"""Seeded hashes that replace random draws with reproducible ones.

A row's draw is a function of its key and a seed only, so a selection or a
rewrite gives the same result on any partitioning, in any order, on re-run.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.functions._cols import as_col


def seeded_md5(key: Column | str, seed: int | str = 42) -> Column:
    """Lowercase hex MD5 of the UTF-8 text ``"<seed>:<key>"``."""
    return F.md5(F.concat(F.lit(f"{seed}:"), as_col(key).cast("string")))


def hex_slice_value(h: Column | str, start: int, length: int) -> Column:
    """Characters ``start`` .. ``start + length - 1`` (from 1) of a hex string, as a number."""
    return F.conv(F.substring(as_col(h), start, length), 16, 10).cast("bigint")
