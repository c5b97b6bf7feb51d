"""Cells delivered more than once: pick one copy, or describe the copies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridqc.functions.predicates import is_missing

# A cell is one grid point of one variable at one time and level.
CELL_KEY = ["model", "collection", "variable", "time", "level", "lat", "lon"]


def copy_order(value: str = "value", ingested_at: str = "ingested_at",
               path: str | None = "path") -> list[Column]:
    """Sort fields whose minimum is the preferred copy of a cell.

    Latest ``ingested_at`` first, then the larger value with NULL and NaN
    lowest, then the smaller path.
    """
    v = F.col(value)
    order = [-F.unix_micros(F.col(ingested_at)),
             F.when(is_missing(v), F.lit(1)).otherwise(F.lit(0)),
             F.when(is_missing(v), F.lit(0.0)).otherwise(-v)]
    if path:
        order.append(F.col(path))
    return order


def latest_copies(df: DataFrame, payload: list[str], group_extra: list[str] | None = None,
                  count_copies: bool = False, use_path: bool = True,
                  tie_break: list[Column] | None = None) -> DataFrame:
    """One row per cell: the copy with the latest ``ingested_at``, then larger value.

    Runs as a single hash aggregate on the cell key.  ``min(struct)`` is a
    declarative aggregate, so exact repeats collapse map-side before the
    shuffle, and the full cell key spreads a hot variable over all tasks.
    ``group_extra`` adds columns that depend only on the cell (such as a
    period) so later steps need no recomputation.  ``tie_break`` adds sort
    fields after the standard ones, for copies that agree on all of them.
    """
    order = copy_order(path="path" if use_path else None) + list(tie_break or [])
    fields = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    fields += [F.col(c).alias(c) for c in payload]
    keys = CELL_KEY + (group_extra or [])
    aggs = [F.min(F.struct(*fields)).alias("_pick")]
    if count_copies:
        aggs.append(F.count(F.lit(1)).alias("n_copies"))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col(f"_pick.{c}").alias(c) for c in payload]
    if count_copies:
        cols.append(F.col("n_copies"))
    return out.select(*cols)


def deduplicate_cells(grid: DataFrame) -> DataFrame:
    """One row per cell with all columns of its chosen copy and ``n_copies``.

    Copies equal in ingestion time, value and path may still differ in
    ``units``; the copy that has units wins, then the smaller text.
    """
    payload = ["value", "units", "path", "ingested_at"]
    units_first = [F.col("units").isNull(), F.col("units")]
    return latest_copies(grid, payload, count_copies=True, tie_break=units_first).select(
        *CELL_KEY, "value", "units", "path", "ingested_at", "n_copies")


def combine_by_coords(grid: DataFrame) -> DataFrame:
    """Cells with two or more rows, their copy counts and whether the copies agree.

    Most cells have one row, so rows are first counted by a hash of the cell, and only those
    that share their hash are compared by the whole key.
    Distinct counts use Spark's distinct-aggregate rewrite, which never
    gathers a cell's copies into one list, however many there are.
    """
    v = F.col("value")
    present = F.when(~is_missing(v), v)
    hashed = grid.select(*CELL_KEY, "path", "value", F.xxhash64(*CELL_KEY).alias("cell_hash"))
    shared = hashed.groupBy("cell_hash").agg(F.count(F.lit(1)).alias("n")).where("n >= 2").select("cell_hash")
    return (hashed.join(shared, "cell_hash", "left_semi").groupBy(*CELL_KEY)
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.countDistinct("path").alias("n_paths"),
                 F.countDistinct(present).alias("n_values"),
                 F.min(present).alias("min_value"),
                 F.max(present).alias("max_value"))
            .where(F.col("n_rows") >= 2)
            .withColumn("conflict", F.col("n_values") > 1))
