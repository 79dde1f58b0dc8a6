"""Text clean-up that keeps every other character as sent."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.functions._cols import as_col


def one_line(c: Column | str, separator: str = ", ") -> Column:
    """Put a multi-line postal address on one line.

    Every line break (``\\n``, or ``\\r\\n`` taken as one) becomes ``separator``;
    nothing else changes.
    """
    return F.regexp_replace(as_col(c), r"\r?\n", separator)


def join_labels(labels: Column | str, separator: str = ", ") -> Column:
    """Labels of an array joined by ``separator``; an empty array gives ``""``."""
    return F.coalesce(F.array_join(as_col(labels), separator), F.lit(""))
