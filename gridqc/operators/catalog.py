"""Catalog filtering: whitelisted collections and excluded variables per model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridqc.operators.sizing import small_side


def catalog_collections(catalog: DataFrame) -> DataFrame:
    """(model, collection) pairs a catalog whitelists."""
    return (catalog.select("model", F.explode("collections").alias("collection"))
            .where(F.col("collection").isNotNull()).distinct())


def apply_catalog(grid: DataFrame, catalog: DataFrame, with_cadence: bool = False) -> DataFrame:
    """Keep rows of whitelisted collections and drop each model's excluded variables.

    Matching is exact and case-sensitive.  The catalog (one row per model)
    is broadcast after a size check and both tests run as array lookups in
    the same map-side filter, so the grid is never shuffled.  With
    ``with_cadence`` the model's cadence (``day`` or ``month``) is attached.
    """
    cols = ["model", F.col("collections").alias("_allowed"), F.col("excluded").alias("_excluded")]
    if with_cadence:
        cols.append("cadence")
    lookup = small_side(catalog.select(*cols))
    kept = grid.join(lookup, "model").where(
        F.array_contains("_allowed", F.col("collection"))
        & ~F.coalesce(F.array_contains("_excluded", F.col("variable")), F.lit(False)))
    return kept.drop("_allowed", "_excluded")


QUARANTINE_REASONS = ["unknown_model", "off_catalog", "excluded", "bad_coordinate",
                      "missing", "infinite"]


def quarantine_reason(grid: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attach the first reason a landed row may not feed any summary, or NULL.

    Reasons in order: unknown_model, off_catalog, excluded, bad_coordinate,
    missing (NULL or NaN value) and infinite.
    """
    lookup = small_side(catalog.select("model", F.lit(True).alias("_known"),
                                       F.col("collections").alias("_allowed"),
                                       F.col("excluded").alias("_excluded")))
    g = grid.join(lookup, "model", "left")
    v = F.col("value")
    listed = F.coalesce(F.array_contains("_allowed", F.col("collection")), F.lit(False))
    dropped = F.coalesce(F.array_contains("_excluded", F.col("variable")), F.lit(False))
    reason = (F.when(F.col("_known").isNull(), F.lit("unknown_model"))
              .when(~listed, F.lit("off_catalog"))
              .when(dropped, F.lit("excluded"))
              .when(~F.col("lat").between(-90.0, 90.0) | ~F.col("lon").between(-180.0, 180.0)
                    | F.isnan("lat") | F.isnan("lon"), F.lit("bad_coordinate"))
              .when(v.isNull() | F.isnan(v), F.lit("missing"))
              .when(F.abs(v) == F.lit(float("inf")), F.lit("infinite")))
    return g.withColumn("reason", reason).drop("_known", "_allowed", "_excluded")
