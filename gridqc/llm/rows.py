"""Telling repeated rows apart, and running totals over groups too large for one task."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Documents whose running total one task works out.
BLOCK_ROWS = 20_000
LEAST_BLOCKS = 64

ROW_KEY = ["doc_id", "text_hash", "repeat"]


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add ``text_hash`` and ``repeat``: with ``doc_id`` they name each row, equal ones numbered."""
    hashed = docs.withColumn("text_hash", F.xxhash64(F.col("text").cast("string")))
    same = Window.partitionBy("doc_id", "text_hash").orderBy(F.lit(0))
    return hashed.withColumn("repeat", F.row_number().over(same))


def join_by_row(docs: DataFrame, chosen: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of ``docs``, once for each row of ``chosen`` with their row key, plus its ``columns``.

    Columns of ``docs`` that are called like one of ``columns`` give way to it.
    """
    left = docs.select(*[c for c in docs.columns if c not in columns])
    right = chosen.select(*[F.col(k).alias(f"_{k}") for k in ROW_KEY], *columns)
    keyed = with_row_key(left.withColumnsRenamed({c: f"own_{c}" for c in left.columns
                                                  if c in ("text_hash", "repeat")}))
    match = reduce(lambda a, b: a & b, [keyed[k].eqNullSafe(right[f"_{k}"]) for k in ROW_KEY])
    joined = keyed.join(right, match).drop("text_hash", "repeat", *[f"_{k}" for k in ROW_KEY])
    return joined.withColumnsRenamed({f"own_{c}": c for c in ("text_hash", "repeat")})


def block_count(n_rows: int) -> int:
    return LEAST_BLOCKS + n_rows // BLOCK_ROWS


def with_total_before(df: DataFrame, within: list[str], block: str, order: list[str | Column],
                      amount: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over all earlier rows of the same ``within`` group.

    Rows are ordered by ``block`` and, inside it, by ``order``.  Sums of whole
    blocks are added up first, so that a group of any size is shared out
    by its blocks.
    """
    measured = df.withColumn("_amount", amount)
    keys = [*within, block]
    earlier = (Window.partitionBy(*within) if within else Window.partitionBy(F.lit(0))) \
        .orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    blocks = (measured.groupBy(*keys).agg(F.sum("_amount").alias("_sum"))
              .withColumn("_start", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)))
              .select(*[F.col(k).alias(f"_{k}") for k in keys], "_start"))
    match = reduce(lambda a, b: a & b, [measured[k].eqNullSafe(blocks[f"_{k}"]) for k in keys])
    inside = (Window.partitionBy(*keys).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (measured.join(blocks, match)
            .withColumn(name, F.col("_start") + F.coalesce(F.sum("_amount").over(inside), F.lit(0)))
            .drop("_amount", "_start", *[f"_{k}" for k in keys]))
