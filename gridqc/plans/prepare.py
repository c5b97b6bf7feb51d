"""Shared first stage of every job: from landed rows to clean slice cells."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridqc.functions.time import utc_date, utc_month
from gridqc.operators.catalog import apply_catalog
from gridqc.operators.cells import latest_copies
from gridqc.operators.strata import assign_strata


def period_of(rule: str) -> Column:
    """Period of a row: its UTC day, its UTC month, or whichever its model's cadence says."""
    if rule == "day":
        return utc_date(F.col("time"))
    if rule == "month":
        return utc_month(F.col("time"))
    if rule == "cadence":
        return F.when(F.col("cadence") == "day", utc_date(F.col("time"))) \
            .otherwise(utc_month(F.col("time")))
    raise ValueError(f"unknown period rule {rule!r}")


def slice_cells(grid: DataFrame, catalog: DataFrame, strata: DataFrame | None,
                period_rule: str | None = "cadence", payload: tuple[str, ...] = ("value",),
                extra: dict[str, Column] | None = None, row_filter: Column | None = None,
                cadence: str | None = None, group_extra: list[str] | None = None) -> DataFrame:
    """Catalog-filtered, de-duplicated cells, each joined to every stratum it lies in.

    Steps: broadcast catalog filter (map-side); optional row filter and
    ``cadence`` restriction; one hash aggregate on the cell key that keeps
    the latest copy; broadcast range join to the strata.  De-duplication
    comes before the strata join so a cell on a band edge is counted once
    in each of its two bands.
    """
    g = apply_catalog(grid, catalog, with_cadence=True)
    if cadence is not None:
        g = g.where(F.col("cadence") == cadence)
    if row_filter is not None:
        g = g.where(row_filter)
    extra_cols = list(group_extra or [])
    if period_rule is not None:
        g = g.withColumn("period", period_of(period_rule))
        extra_cols.append("period")
    for name, expr in (extra or {}).items():
        g = g.withColumn(name, expr)
        extra_cols.append(name)
    cells = latest_copies(g, list(payload), group_extra=extra_cols, use_path=False)
    if strata is None:
        return cells
    return assign_strata(cells, strata)


def day_or_month_filter(date: dt.date) -> Column:
    """Rows of a check date: its UTC day for day-cadence models, its UTC month otherwise."""
    day = utc_date(F.col("time"))
    return F.when(F.col("cadence") == "day", day == F.lit(date)).otherwise(
        F.trunc(day, "month") == F.lit(date.replace(day=1)))
