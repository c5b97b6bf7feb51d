"""Drill-down and housekeeping queries over raw cells, stored baselines and reports."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridqc.functions.keys import KEY, bound_text, slice_id, uuid3
from gridqc.functions.predicates import is_finite, is_missing
from gridqc.functions.quantiles import (FENCE_PROBABILITIES, QUANTILE_GRID, centroid_cumulative,
                                        fence_columns, grid_literal, nearest_quantile,
                                        with_digest_quantiles)
from gridqc.functions.time import (MICROS_PER_DAY, REFERENCE_OFFSETS, add_months, as_date,
                                   first_of_month, utc_date, utc_month)
from gridqc.operators.catalog import apply_catalog, quarantine_reason
from gridqc.operators.cells import CELL_KEY, combine_by_coords as combine_cells
from gridqc.operators.cells import deduplicate_cells as dedup_cells
from gridqc.operators.checks import (baseline_fences, distinct_baselines, usable_baselines)
from gridqc.operators.sizing import join_on_keys, small_side
from gridqc.operators.stats import exact_quantiles, histogram, slice_moments
from gridqc.operators.strata import assign_strata
from gridqc.plans.prepare import day_or_month_filter, slice_cells
from gridqc.plans.report import report_of_date
from gridqc.session import data_tag, table_path
from gridqc.sinks import VersionedTable, read_partitioned, store_result
from gridqc.sources import tables
from gridqc.sources.tables import GRID_COLUMNS

log = logging.getLogger("gridqc")


def _catalog_strata(spark, data_dir):
    return tables.model_catalog(spark, data_dir), tables.lat_strata(spark, data_dir)


def _month_range(month):
    m0 = first_of_month(as_date(month))
    return m0, add_months(m0, 1)


# ------------------------------------------------------------------ landed rows

def apply_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid rows of whitelisted collections without excluded variables, unchanged."""
    grid = tables.grid_values(spark, data_dir)
    return apply_catalog(grid, tables.model_catalog(spark, data_dir)).select(*GRID_COLUMNS)


def quarantine_grid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split landed rows into clean summary input and a quarantine with reasons.

    Both sides are written; the quarantine is returned.
    """
    grid = tables.grid_values(spark, data_dir)
    tagged = quarantine_reason(grid, tables.model_catalog(spark, data_dir))
    store_result(tagged.where(F.col("reason").isNull()).drop("reason"), data_dir, "grid_clean")
    return store_result(tagged.where(F.col("reason").isNotNull()).select(
        "path", "model", "collection", "variable", "time", "level", "lat", "lon", "value", "reason"),
        data_dir, "grid_quarantine")


def deduplicate_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per cell (latest copy) written as a table and read back."""
    return store_result(dedup_cells(tables.grid_values(spark, data_dir)), data_dir, "grid_cells")


def combine_by_coords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells delivered more than once, with copy counts and whether they disagree."""
    return combine_cells(tables.grid_values(spark, data_dir))


def late_arrival_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days (UTC) with rows that landed after the day closed (its end plus 24 hours)."""
    g = tables.grid_values(spark, data_dir, columns=["model", "time", "ingested_at"])
    day = utc_date(F.col("time"))
    close = (F.unix_date(day).cast("long") + 2) * F.lit(MICROS_PER_DAY)
    late = F.unix_micros("ingested_at") > close
    return (g.withColumn("day", day).groupBy("model", "day")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(late).alias("n_late"),
                 F.max("ingested_at").alias("last_ingested"))
            .where(F.col("n_late") > 0))


def reference_months_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three history months of every UTC date present in the raw data."""
    days = tables.grid_values(spark, data_dir, columns=["time"]).select(
        utc_date(F.col("time")).alias("day")).distinct()
    k = F.explode(F.array(*[F.lit(x) for x in REFERENCE_OFFSETS])).alias("k")
    return days.select("day", k).select(
        "day", F.col("k").cast("int").alias("k"),
        F.add_months(F.trunc("day", "month"), -F.col("k")).alias("reference_month"))


def with_slice_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Printable identifier of every slice present in the raw data."""
    catalog, strata = _catalog_strata(spark, data_dir)
    g = apply_catalog(tables.grid_values(spark, data_dir,
                                         columns=["model", "collection", "variable", "level",
                                                  "lat"]), catalog)
    s = assign_strata(g, strata).select("model", *KEY).distinct()
    return s.withColumn("id_string", slice_id())


# ------------------------------------------------------------------ stored baselines

def expand_slice_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored slice identifiers split back into typed parts, with stratum bounds.

    ``error`` names the first failing check: ``fields`` (not exactly four
    parts), ``level`` (neither None nor a number) or ``stratum`` (unknown).
    """
    ids = tables.baselines(spark, data_dir).select("id_string").distinct()
    strata = tables.lat_strata(spark, data_dir).select(
        F.col("stratum").alias("_s"), "lat_min", "lat_max")
    parts = F.split(F.col("id_string"), r"\|", -1)
    fields_ok = F.size(parts) == 4
    lev_txt = F.get(parts, 2)
    lev = F.when(fields_ok & (lev_txt != "None"), lev_txt.try_cast("double"))
    level_ok = fields_ok & ((lev_txt == "None") | lev.isNotNull())
    x = ids.select("id_string", parts.alias("_p"), fields_ok.alias("_fok"),
                   level_ok.alias("_lok"), lev.alias("level"))
    x = x.join(small_side(strata), F.get(F.col("_p"), 3) == F.col("_s"), "left")
    stratum_ok = F.col("_fok") & F.col("_s").isNotNull()
    error = (F.when(~F.col("_fok"), F.lit("fields")).when(~F.col("_lok"), F.lit("level"))
             .when(~stratum_ok, F.lit("stratum")))
    return x.select(
        "id_string",
        F.when(F.col("_fok"), F.get(F.col("_p"), 0)).alias("collection"),
        F.when(F.col("_fok"), F.get(F.col("_p"), 1)).alias("variable"),
        "level",
        F.when(stratum_ok, F.col("_s")).alias("stratum"),
        F.when(stratum_ok, F.col("lat_min")).alias("lat_min"),
        F.when(stratum_ok, F.col("lat_max")).alias("lat_max"),
        error.alias("error"))


def digest_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored baseline's quantiles recomputed from its centroids on the grid."""
    b = distinct_baselines(tables.baselines(spark, data_dir)).where(
        F.col("centroids").isNotNull() & (F.size("centroids") > 0))
    b = with_digest_quantiles(b, out="_qv")
    z = F.arrays_zip(grid_literal().alias("p"), F.col("_qv").alias("value"))
    return b.select("model", "year", "month", "id_string", F.inline(z))


def nearest_quantile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored values at the five fence probabilities, by nearest stored probability."""
    b = usable_baselines(tables.baselines(spark, data_dir))
    qs = F.explode(F.array(*[F.lit(float(q)) for q in FENCE_PROBABILITIES])).alias("q")
    return b.select("model", "year", "month", "id_string", "quantiles", "quantile_list", qs) \
        .select("model", "year", "month", "id_string", "q",
                nearest_quantile(F.col("quantiles"), F.col("quantile_list"), F.col("q"))
                .alias("value"))


def fences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low and high fence of every usable stored baseline."""
    return baseline_fences(tables.baselines(spark, data_dir)).select(
        "model", "year", "month", "id_string", "fence_low", "fence_high")


def centroid_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per stored centroid with its running weight and mid-rank."""
    b = distinct_baselines(tables.baselines(spark, data_dir)).where(F.col("centroids").isNotNull())
    b = b.withColumn("_cum", centroid_cumulative(F.col("centroids")))
    x = b.select("model", "year", "month", "id_string", "_cum",
                 F.posexplode("centroids").alias("position", "_c"))
    cum = F.get(F.col("_cum"), F.col("position") + 1)
    return x.select("model", "year", "month", "id_string", F.col("position").cast("int"),
                    F.col("_c.mean").alias("mean"), F.col("_c.weight").alias("weight"),
                    cum.alias("cum_weight"), (cum - F.col("_c.weight") / 2).alias("mid_rank"))


def quantile_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored curve's (probability, value) points with its extremes."""
    b = usable_baselines(tables.baselines(spark, data_dir))
    z = F.arrays_zip(F.col("quantile_list").alias("p"), F.col("quantiles").alias("value"))
    x = b.select("model", "year", "month", "id_string",
                 F.array_min("quantiles").alias("curve_min"),
                 F.array_max("quantiles").alias("curve_max"),
                 F.posexplode(z).alias("position", "_z"))
    return x.select("model", "year", "month", "id_string", F.col("position").cast("int"),
                    F.col("_z.p").alias("p"), F.col("_z.value").alias("value"),
                    "curve_min", "curve_max")


INCOMPLETE_CHECKS = ["model", "year", "month", "id_string", "compression", "centroids",
                     "quantiles", "quantile_list", "total_weight", "vmin", "vmax"]
FLOAT_CHECKS = {"total_weight", "vmin", "vmax"}
REQUIRED = ["model", "year", "month", "id_string", "compression", "centroids", "quantiles",
            "quantile_list"]


def incomplete_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored baselines with a missing field, naming the missing fields in order."""
    b = tables.baselines(spark, data_dir)
    flags = [F.when(is_missing(F.col(c)) if c in FLOAT_CHECKS else F.col(c).isNull(), F.lit(c))
             for c in INCOMPLETE_CHECKS]
    missing = F.filter(F.array(*flags), lambda x: x.isNotNull())
    return (b.select("model", "year", "month", "id_string", missing.alias("missing"))
            .where(F.size("missing") > 0))


def purge_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop baselines missing a required field and republish the table as one snapshot."""
    from gridqc.schemas import BASELINE_SCHEMA
    b = tables.baselines(spark, data_dir)
    keep = b.na.drop(how="any", subset=REQUIRED)
    store = VersionedTable(spark, table_path(spark, f"purged_baselines/{data_tag(data_dir)}"), BASELINE_SCHEMA,
                           partition_cols=())
    store.publish(keep.select(*[F.col(f.name).cast(f.dataType) for f in BASELINE_SCHEMA]))
    survivors = store.read()
    removed = b.count() - survivors.count()
    log.warning("purge_incomplete: removed %d baselines with a missing required field", removed)
    return survivors


def baseline_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored baselines per model and month: rows, complete rows, variables, largest digest."""
    b = tables.baselines(spark, data_dir)
    complete = (F.col("compression").isNotNull() & F.col("centroids").isNotNull()
                & F.col("quantiles").isNotNull() & F.col("quantile_list").isNotNull())
    return b.groupBy("model", "year", "month").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(complete).alias("n_complete"),
        F.countDistinct("variable").alias("n_variables"),
        F.max(F.when(F.col("centroids").isNotNull(), F.size("centroids"))).cast("int")
        .alias("n_centroids_max"))


QUANTILE_MATRIX_SLICES = ["inst_flx2d|tsurf|None|Strat1", "inst_prf3d|tair|500.0|Strat4",
                          "tavg_chm2d|so2col|None|Strat8"]


def quantile_matrix(spark: SparkSession, data_dir: str, model: str = "FCST9",
                    month="2023-02", slices=None) -> DataFrame:
    """Stored quantiles of chosen slices side by side, one row per probability."""
    slices = list(slices or QUANTILE_MATRIX_SLICES)
    m0 = as_date(month)
    b = distinct_baselines(tables.baselines(spark, data_dir)).where(
        (F.col("model") == model) & (F.col("year") == m0.year) & (F.col("month") == m0.month)
        & F.col("id_string").isin(slices))
    values = F.coalesce("quantiles", F.array().cast("array<double>"))
    z = F.arrays_zip(F.col("quantile_list").alias("p"), values.alias("v"))
    pts = b.select("id_string", F.inline(z)).where(F.col("p").isNotNull())
    aggs = [F.max(F.when(F.col("id_string") == s, F.col("v"))).alias(f"s{i + 1}")
            for i, s in enumerate(slices)]
    return pts.groupBy("p").agg(*aggs)


# ------------------------------------------------------------------ raw-cell drill-down

def select_slices(spark: SparkSession, data_dir: str, model: str = "FCST9",
                  variable: str = "tair", level: float | None = 500.0,
                  lat_range=(-45.0, -20.0), month="2024-02") -> DataFrame:
    """Raw cells (latest copy) of one variable, level and latitude range in one month."""
    m0, m1 = _month_range(month)
    grid = tables.grid_values(spark, data_dir, m0, m1)
    lev = F.col("level").isNull() if level is None else (F.col("level") == F.lit(float(level)))
    f = ((F.col("model") == model) & (F.col("variable") == variable) & lev
         & F.col("lat").between(float(lat_range[0]), float(lat_range[1])))
    cells = slice_cells(grid.where(f), tables.model_catalog(spark, data_dir), None,
                        period_rule=None)
    return cells.select("collection", "time", "lat", "lon", "value")


EXPORT_SLICES = ["inst_prf3d|tair|850.0|Strat2", "tavg_chm2d|so2col|None|Strat8"]


def _parse_keys(spark, ids) -> DataFrame:
    rows = []
    for s in ids:
        c, v, lev, st = s.split("|")
        rows.append((c, v, None if lev == "None" else float(lev), st))
    return spark.createDataFrame(rows, "collection string, variable string, level double, "
                                       "stratum string")


def export_slices(spark: SparkSession, data_dir: str, model: str = "FCST9", month="2024-02",
                  slices=None) -> DataFrame:
    """Save every raw cell behind chosen slices, partitioned by collection and variable."""
    m0, m1 = _month_range(month)
    keys = _parse_keys(spark, slices or EXPORT_SLICES)
    catalog, strata = _catalog_strata(spark, data_dir)
    grid = tables.grid_values(spark, data_dir, m0, m1).where(F.col("model") == model)
    grid = join_on_keys(grid, small_side(keys.select("collection", "variable", "level").distinct()),
                        ["collection", "variable", "level"], "left_semi")
    cells = slice_cells(grid, catalog, strata, period_rule=None)
    cells = join_on_keys(cells, small_side(keys), KEY, "left_semi")
    out = cells.select("model", "collection", "variable", "level", "stratum", "time", "lat",
                       "lon", "value")
    return store_result(out, data_dir, "exported_slices", ("collection", "variable"))


def map_frames(spark: SparkSession, data_dir: str, model: str = "FCST9",
               slice_key: str = "inst_prf3d|tair|850.0|Strat2", date="2024-02-15") -> DataFrame:
    """Latitude rows of one slice per time step, with a shared colour range."""
    d = as_date(date)
    keys = _parse_keys(spark, [slice_key])
    catalog, strata = _catalog_strata(spark, data_dir)
    grid = tables.grid_values(spark, data_dir, d, d + dt.timedelta(days=1)).where(F.col("model") == model)
    cells = slice_cells(grid, catalog, strata, period_rule=None)
    cells = join_on_keys(cells, small_side(keys), KEY, "left_semi")
    times = cells.select("model", *KEY, "time").distinct()
    frames = times.withColumn("frame", F.row_number().over(
        Window.partitionBy("model", *KEY).orderBy("time")).cast("int"))
    rng = cells.groupBy("model", *KEY).agg(
        F.min(F.when(is_finite(F.col("value")), F.col("value"))).alias("vmin"),
        F.max(F.when(is_finite(F.col("value")), F.col("value"))).alias("vmax"))
    v = F.when(is_missing(F.col("value")), F.lit(None).cast("double")).otherwise(F.col("value"))
    rows = (cells.groupBy("model", *KEY, "time", "lat")
            .agg(F.array_sort(F.collect_list(F.struct(F.col("lon").alias("lon"), v.alias("v"))))
                 .alias("_pts")))
    out = join_on_keys(join_on_keys(rows, frames, ["model"] + KEY + ["time"]), rng, ["model"] + KEY)
    return out.select("frame", "time", "lat",
                      F.transform("_pts", lambda p: p.getField("lon")).alias("lons"),
                      F.transform("_pts", lambda p: p.getField("v")).alias("values"),
                      "vmin", "vmax")


def slice_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, population deviation and extremes of finite values per slice and day."""
    catalog, strata = _catalog_strata(spark, data_dir)
    cells = slice_cells(tables.grid_values(spark, data_dir), catalog, strata, period_rule="day")
    cells = cells.withColumn("_finite", is_finite(F.col("value"))).withColumnRenamed("period", "day")
    return slice_moments(cells, ["model", "day"] + KEY)


def _month_histogram(spark, data_dir, bins=100):
    catalog, strata = _catalog_strata(spark, data_dir)
    cells = slice_cells(tables.grid_values(spark, data_dir), catalog, strata, period_rule="month")
    finite = cells.where(is_finite(F.col("value"))).withColumnRenamed("period", "month")
    return histogram(finite, ["model", "month"] + KEY, bins)


def slice_histogram(spark: SparkSession, data_dir: str, bins: int = 100) -> DataFrame:
    """Finite-value counts in equal-width bins per slice and month."""
    return _month_histogram(spark, data_dir, bins).drop("n")


def slice_density(spark: SparkSession, data_dir: str, bins: int = 100) -> DataFrame:
    """The slice-month histogram scaled to unit area."""
    h = _month_histogram(spark, data_dir, bins)
    dens = F.col("count") / (F.col("n") * (F.col("bin_hi") - F.col("bin_lo")))
    return h.select("model", "month", *KEY, "bin", "bin_lo", "bin_hi", dens.alias("density"))


def field_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-part identity of each field slice with its bounding box, and its version-3 UUID."""
    catalog, strata = _catalog_strata(spark, data_dir)
    g = apply_catalog(tables.grid_values(spark, data_dir, columns=[
        "model", "collection", "variable", "units", "level", "lat", "lon"]), catalog)
    s = assign_strata(g, strata)
    nlev = (g.where(F.col("level").isNotNull())
            .groupBy("model", "collection", "variable").agg(F.countDistinct("level").alias("_nlev")))
    box = s.groupBy("model", *KEY).agg(F.min("lat").alias("_la0"), F.max("lat").alias("_la1"),
                                        F.min("lon").alias("_lo0"), F.max("lon").alias("_lo1"))
    u = (s.where(F.col("units").isNotNull()).withColumn("_u", F.trim("units"))
         .groupBy("model", *KEY, "_u").agg(F.count(F.lit(1)).alias("_n")))
    u = u.withColumn("_r", F.row_number().over(
        Window.partitionBy("model", *KEY).orderBy(F.desc("_n"), F.asc("_u")))).where("_r = 1")
    x = join_on_keys(box, u.select("model", *KEY, "_u"), ["model"] + KEY, "left")
    x = x.join(nlev, ["model", "collection", "variable"], "left")
    vartype = (F.when(F.col("level").isNull(), F.lit("0"))
               .when(F.col("_nlev") < 72, F.lit("1"))
               .when(F.col("_nlev") < 180, F.lit("2")).otherwise(F.lit("3")))
    units = F.regexp_replace(F.coalesce(F.col("_u"), F.lit("")), "/", ":")
    # One formatting expression applied to all five numbers keeps the generated code small.
    nums = F.transform(F.array("level", "_la0", "_la1", "_lo0", "_lo1"), bound_text)
    identity = F.concat_ws("|", "model", "collection", "variable", vartype, units,
                           F.coalesce(F.get(nums, 0), F.lit("-1")), F.get(nums, 1),
                           F.get(nums, 2), F.get(nums, 3), F.get(nums, 4))
    return x.select("model", *KEY, identity.alias("identity")).withColumn(
        "uuid", uuid3(F.col("identity")))


# ------------------------------------------------------------------ checks against history

def lookup_baseline(spark: SparkSession, data_dir: str, period="2024-02",
                    ref_year: int = 2023, ref_month: int = 2) -> DataFrame:
    """For every slice present in a period, the baseline quantiles of a chosen month, if any."""
    m0, m1 = _month_range(period)
    catalog, strata = _catalog_strata(spark, data_dir)
    g = apply_catalog(tables.grid_values(spark, data_dir, m0, m1,
                                         columns=["model", "collection", "variable", "level",
                                                  "lat"]), catalog)
    slices = assign_strata(g, strata).select("model", *KEY).distinct()
    b = distinct_baselines(tables.baselines(spark, data_dir)).where(
        (F.col("year") == ref_year) & (F.col("month") == ref_month)).select(
        "model", *KEY, "quantiles", "quantile_list", F.lit(True).alias("_found"))
    out = join_on_keys(slices, small_side(b), ["model"] + KEY, "left")
    return out.select("model", *KEY, F.coalesce("_found", F.lit(False)).alias("found"),
                      "quantiles", "quantile_list")


def missing_baselines(spark: SparkSession, data_dir: str, date="2024-03-15") -> DataFrame:
    """Slices of a check date without a usable baseline for each reference month."""
    d = as_date(date)
    m0 = first_of_month(d)
    catalog, strata = _catalog_strata(spark, data_dir)
    g = apply_catalog(tables.checked_values(spark, data_dir, d), catalog,
                      with_cadence=True).where(day_or_month_filter(d))
    slices = assign_strata(g.select("model", "collection", "variable", "level", "lat"),
                           strata).select("model", *KEY).distinct()
    refs = slices.select("*", F.explode(F.array(*[F.lit(add_months(m0, -k))
                                                  for k in REFERENCE_OFFSETS])).alias("reference_month"))
    b = distinct_baselines(tables.baselines(spark, data_dir)).select(
        "model", *KEY, F.make_date("year", "month", F.lit(1)).alias("reference_month"),
        (F.col("quantiles").isNotNull() & F.col("quantile_list").isNotNull()).alias("_usable"))
    out = join_on_keys(refs, small_side(b), ["model", "reference_month"] + KEY, "left")
    return (out.where(~F.coalesce(F.col("_usable"), F.lit(False)))
            .select("model", "reference_month", *KEY,
                    F.col("_usable").isNotNull().alias("stored_incomplete")))


def outlier_cells(spark: SparkSession, data_dir: str, date="2024-02-15", k: int = 12) -> DataFrame:
    """Raw cells outside their slice's fence for one date and reference month, with side."""
    d = as_date(date)
    ref = add_months(first_of_month(d), -k)
    catalog, strata = _catalog_strata(spark, data_dir)
    grid = tables.checked_values(spark, data_dir, d)
    cells = slice_cells(grid, catalog, strata, period_rule=None, row_filter=day_or_month_filter(d))
    f = baseline_fences(tables.baselines(spark, data_dir)).where(
        (F.col("year") == ref.year) & (F.col("month") == ref.month)).select(
        "model", *KEY, "fence_low", "fence_high")
    x = join_on_keys(cells.where(is_finite(F.col("value"))), small_side(f), ["model"] + KEY)
    v = F.col("value")
    side = (F.when((v < F.col("fence_low")) & ~F.isnan("fence_low"), F.lit("low"))
            .when(v > F.col("fence_high"), F.lit("high")))
    return (x.withColumn("side", side).where(F.col("side").isNotNull())
            .select("model", *KEY, "time", "lat", "lon", "value", "side", "fence_low",
                    "fence_high"))


def constraint_counts(cells: DataFrame, constraints: DataFrame, group: list[str]) -> DataFrame:
    """Physically impossible values per group: negatives of positive variables and
    values outside [0, 1] of fractional ones."""
    c = small_side(constraints.select("variable", "is_positive", "is_fractional", "is_priority"))
    x = cells.join(c, "variable")
    v = F.col("value")
    fin = is_finite(v)
    return x.groupBy(*group).agg(
        F.count_if(fin).alias("n"),
        F.count_if(fin & F.col("is_positive") & (v < 0)).alias("n_negative"),
        F.count_if(fin & F.col("is_fractional") & ((v < 0) | (v > 1))).alias("n_outside"),
        F.max("is_priority").alias("is_priority"))


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, UTC day, collection and variable: finite values breaking physical limits."""
    cells = slice_cells(tables.grid_values(spark, data_dir), tables.model_catalog(spark, data_dir),
                        None, period_rule="day").withColumnRenamed("period", "day")
    return constraint_counts(cells, tables.var_constraints(spark, data_dir),
                             ["model", "day", "collection", "variable"])


def priority_violations(spark: SparkSession, data_dir: str, date="2024-02-15") -> DataFrame:
    """Flagged report rows of priority variables, with constraint breaches of the date."""
    d = as_date(date)
    report = report_of_date(spark, data_dir, d).where(F.col("no_of_total_violations") > 0)
    cons = tables.var_constraints(spark, data_dir)
    pri = cons.where(F.col("is_priority")).select("variable")
    report = report.join(small_side(pri), "variable", "left_semi")
    catalog, strata = _catalog_strata(spark, data_dir)
    grid = tables.grid_values(spark, data_dir, d, d + dt.timedelta(days=1))
    cells = slice_cells(grid, catalog, strata, period_rule=None)
    counts = constraint_counts(cells, cons, ["model"] + KEY)
    out = join_on_keys(report, counts.select("model", *KEY, "n_negative", "n_outside"),
                       ["model"] + KEY, "left")
    return out.select("model", "reference_month", "id_string", "no_of_total_violations",
                      F.coalesce("n_negative", F.lit(0)).cast("long").alias("n_negative"),
                      F.coalesce("n_outside", F.lit(0)).cast("long").alias("n_outside"))


def incomplete_report_rows(spark: SparkSession, data_dir: str, date="2024-02-15") -> DataFrame:
    """Rows of a date's violation report with a missing field (NULL, or NaN in a double).

    A slice whose baseline curve holds a missing point gets a NULL or NaN
    fence and can never be flagged; this lists such rows for inspection.
    """
    from gridqc.operators.checks import incomplete_rows
    return incomplete_rows(report_of_date(spark, data_dir, date, with_quantiles=True))


REPORT_NUMERIC = ["n_finite", "no_of_violations_left", "no_of_violations_right",
                  "no_of_total_violations", "fence_low", "fence_high"]


def half_open_slice_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells and finite cells of each slice, with every cell in exactly one latitude band."""
    catalog, strata = _catalog_strata(spark, data_dir)
    cells = slice_cells(tables.grid_values(spark, data_dir), catalog, None, period_rule=None)
    return (assign_strata(cells, strata, half_open=True).groupBy("model", *KEY)
            .agg(F.count("*").alias("n_cells"), F.count_if(is_finite(F.col("value"))).alias("n_finite")))


def report_summary(spark: SparkSession, data_dir: str, date="2024-02-15") -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max of each numeric report column."""
    report = report_of_date(spark, data_dir, date)
    long = report.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value"))
        for c in REPORT_NUMERIC])).alias("_x")).select("_x.column", "_x.value")
    long = long.where(F.col("value").isNotNull() & ~F.isnan("value"))
    mom = long.groupBy("column").agg(F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean"),
                                     F.stddev_samp("value").alias("std"),
                                     F.min("value").alias("min"), F.max("value").alias("max"))
    q = exact_quantiles(long, ["column"], [0.25, 0.5, 0.75])
    qw = q.groupBy("column").agg(*[F.max(F.when(F.col("p") == p, F.col("value"))).alias(n)
                                   for p, n in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"))])
    every = spark.createDataFrame([(c,) for c in REPORT_NUMERIC], "column string")
    found = every.join(mom, "column", "left").join(qw, "column", "left").fillna(0, ["count"])
    return found.select("column", "count", "mean", "std", "min", "q25",
                                                 "q50", "q75", "max")


def exact_slice_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quantiles on the 29-point grid per slice and month (finite values)."""
    catalog, strata = _catalog_strata(spark, data_dir)
    cells = slice_cells(tables.grid_values(spark, data_dir), catalog, strata, period_rule="month")
    finite = cells.where(is_finite(F.col("value"))).withColumnRenamed("period", "month")
    return exact_quantiles(finite, ["model", "month"] + KEY, QUANTILE_GRID)


def late_files(spark: SparkSession, data_dir: str, hours: int = 48) -> DataFrame:
    """Manifest files modified more than ``hours`` after the start of their UTC file date."""
    m = tables.file_manifest(spark, data_dir)
    lag = (F.unix_micros("modified_at") - F.unix_date("file_date").cast("long")
           * F.lit(MICROS_PER_DAY))
    return (m.where(lag > F.lit(hours * 3_600_000_000))
            .select("path", "model", "file_date", "modified_at",
                    (lag / F.lit(3_600_000_000)).cast("long").alias("lag_hours")))
