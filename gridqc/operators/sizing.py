"""Size-checked broadcasting and null-safe key joins."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Default ceilings for broadcasting a side: small lookup tables (catalogs,
# strata, per-slice fences) stay far below them; anything larger is joined by
# shuffle instead.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 64 * 1024 * 1024
# Elements assumed per array or map when estimating a row's width.
ASSUMED_ELEMENTS = 32


def row_bytes(dtype: T.DataType) -> int:
    """Generous width of one value of ``dtype`` in a broadcast hash table."""
    if isinstance(dtype, T.StructType):
        return 8 + sum(row_bytes(f.dataType) for f in dtype.fields)
    if isinstance(dtype, T.ArrayType):
        return 16 + ASSUMED_ELEMENTS * row_bytes(dtype.elementType)
    if isinstance(dtype, T.MapType):
        return 16 + ASSUMED_ELEMENTS * (row_bytes(dtype.keyType) + row_bytes(dtype.valueType))
    if isinstance(dtype, (T.StringType, T.BinaryType)):
        return 48
    return 8


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
               max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Broadcast ``df`` only when a count proves it small.

    The row bound is the smaller of ``max_rows`` and ``max_bytes`` divided by
    a generous estimate of the row width, so wide rows (quantile arrays)
    get a lower row limit.  The count stops at the bound, so checking a
    large side costs no more than reading that many rows.  Beyond the bound
    the DataFrame is returned unchanged and Spark plans a shuffle join, with
    adaptive execution splitting skewed partitions.
    """
    limit = max(1, min(max_rows, max_bytes // row_bytes(df.schema)))
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df


def key_match(left: DataFrame, right: DataFrame, keys: list[str],
              null_safe: tuple[str, ...] = ("level",)) -> Column:
    """Join condition on ``keys``; columns in ``null_safe`` match NULL to NULL."""
    conds = [(left[k].eqNullSafe(right[k]) if k in null_safe else left[k] == right[k])
             for k in keys]
    return reduce(lambda a, b: a & b, conds)


def join_on_keys(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner",
                 null_safe: tuple[str, ...] = ("level",)) -> DataFrame:
    """Join on shared key columns, NULL-safe for ``level``, keeping one copy of each key.

    The right side's key columns are renamed first so the result has the
    left's key columns only (for left, inner, semi and anti joins).
    """
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    conds = [(left[k].eqNullSafe(renamed[f"__r_{k}"]) if k in null_safe
              else left[k] == renamed[f"__r_{k}"]) for k in keys]
    out = left.join(renamed, reduce(lambda a, b: a & b, conds), how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return out
    return out.drop(*[f"__r_{k}" for k in keys])
