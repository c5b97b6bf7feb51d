"""Missing-value and finiteness tests for measurement columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def is_missing(c: Column) -> Column:
    """True for NULL or NaN."""
    return c.isNull() | F.isnan(c)


def is_finite(c: Column) -> Column:
    """True for values that are neither NULL, NaN nor infinite.

    The NULL test comes first so the result is never NULL, which keeps it
    safe inside ``count_if`` and ``when``.
    """
    return F.coalesce(c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(INF)), F.lit(False))
