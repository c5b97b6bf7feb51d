"""Latitude strata: a range join of cells to named latitude bands."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridqc.operators.sizing import small_side


def strata_buckets(strata: DataFrame) -> DataFrame:
    """One row per stratum and whole-degree latitude bucket it touches.

    ``_is_top`` marks the band with the highest upper edge (for half-open bands).
    """
    top = strata.agg(F.max("lat_max").alias("_top_edge"))
    flagged = strata.join(F.broadcast(top), F.col("lat_max") == F.col("_top_edge"), "left")
    return flagged.select(
        "stratum", "lat_min", "lat_max", F.col("_top_edge").isNotNull().alias("_is_top"),
        F.explode(F.sequence(F.floor("lat_min").cast("int"),
                             F.floor("lat_max").cast("int"))).alias("_lat_bucket"))


def assign_strata(df: DataFrame, strata: DataFrame, lat_col: str = "lat",
                  half_open: bool = False, keep_bounds: bool = False) -> DataFrame:
    """Join every row to each stratum whose band contains its latitude.

    Both band ends are inclusive by default, so a latitude on a shared edge
    belongs to both neighbours.  ``half_open`` uses [lat_min, lat_max) instead,
    except that the top band keeps its upper edge.  The band table is split
    into whole-degree buckets, which turns the range join into a broadcast
    equi-join followed by an exact bounds check.
    """
    b = strata_buckets(strata)
    lat = F.col(lat_col)
    joined = (df.withColumn("_lat_bucket", F.floor(lat).cast("int"))
              .join(small_side(b), "_lat_bucket"))
    if half_open:
        joined = joined.where(
            (lat >= F.col("lat_min"))
            & ((lat < F.col("lat_max")) | ((lat == F.col("lat_max")) & F.col("_is_top"))))
    else:
        joined = joined.where(lat.between(F.col("lat_min"), F.col("lat_max")))
    joined = joined.drop("_lat_bucket", "_is_top")
    return joined if keep_bounds else joined.drop("lat_min", "lat_max")
