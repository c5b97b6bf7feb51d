"""Reshape landed grids into observations: one row per cell with its value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OBSERVATION_IDS = ["model", "collection", "time", "level", "lat", "lon"]


def wide_to_observations(wide: DataFrame, variables: list[str],
                         ids: list[str] | None = None) -> DataFrame:
    """Unpivot a table with one column per variable into (ids, variable, value) rows.

    Typical input is a decoded collection with coordinates as columns and
    one measurement column per variable; a 2-D collection has a NULL level.
    Values are widened to double.  Runs as a single ``unpivot`` (no shuffle).
    """
    ids = ids or [c for c in OBSERVATION_IDS if c in wide.columns]
    cast = wide.select(*ids, *[F.col(v).cast("double").alias(v) for v in variables])
    return cast.unpivot(ids, variables, "variable", "value")


def array_rows_to_observations(rows: DataFrame, ids: list[str], lat: str = "lats",
                               lon: str = "lons", values: str = "values") -> DataFrame:
    """Flatten rows carrying aligned coordinate and value arrays into one row per cell.

    Each input row holds equally long ``lat``, ``lon`` and ``values`` arrays
    (for example one latitude band of one time step); ``inline(arrays_zip)``
    emits one row per element, keeping the ``ids`` columns.
    """
    z = F.arrays_zip(F.col(lat).alias("lat"), F.col(lon).alias("lon"),
                     F.col(values).cast("array<double>").alias("value"))
    return rows.select(*ids, F.inline(z))
