"""Audits: recompute stored results another way and flag what disagrees."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridqc.functions.keys import KEY
from gridqc.functions.predicates import is_finite
from gridqc.functions.quantiles import QUANTILE_GRID, grid_literal, with_digest_quantiles
from gridqc.functions.time import REFERENCE_OFFSETS, add_months, as_date, first_of_month
from gridqc.operators.checks import baseline_fences
from gridqc.operators.sizing import join_on_keys, small_side
from gridqc.operators.stats import exact_quantiles
from gridqc.operators.tdigest import digest_values
from gridqc.plans.baselines import DAY_DIGEST_KEY, distinct_day_digests, month_of_days
from gridqc.plans.prepare import day_or_month_filter, slice_cells
from gridqc.plans.report import REPORT_SCHEMA, stored_report
from gridqc.sinks import log_rows, store_result
from gridqc.sources import tables

log = logging.getLogger("gridqc")


def audit_counts(report: DataFrame, grid: DataFrame, catalog: DataFrame, strata: DataFrame,
                 baselines: DataFrame, date) -> DataFrame:
    """Recompute a date's report one reference month at a time and compare with ``report``.

    Fences come straight from each month's baselines (no pivot) and counts
    from a join of the raw cells with them.  Returns one row per key seen on either side with
    ``fence_ok``, ``counts_ok`` and ``status`` ('match', 'mismatch',
    'missing_in_report', 'missing_in_audit').
    """
    d = as_date(date)
    m0 = first_of_month(d)
    cells = slice_cells(grid, catalog, strata, period_rule="cadence",
                        row_filter=day_or_month_filter(d))
    fences = baseline_fences(baselines).select(
        "model", *KEY, F.make_date("year", "month", F.lit(1)).alias("reference_month"),
        "fence_low", "fence_high").where(
        F.col("reference_month").isin(*[add_months(m0, -k) for k in REFERENCE_OFFSETS]))
    x = join_on_keys(cells, small_side(fences), ["model"] + KEY)
    v, fin = F.col("value"), is_finite(F.col("value"))
    audit = x.groupBy("model", "period", "reference_month", *KEY).agg(
        F.count_if(fin).alias("a_n_finite"),
        F.count_if(fin & ~F.isnan("fence_low") & (v < F.col("fence_low"))).alias("a_left"),
        F.count_if(fin & ~F.isnan("fence_high") & (v > F.col("fence_high"))).alias("a_right"),
        F.max("fence_low").alias("a_fence_low"), F.max("fence_high").alias("a_fence_high"))
    r = report.select("model", "period", "reference_month", *KEY, "id_string", "n_finite",
                      "no_of_violations_left", "no_of_violations_right",
                      "no_of_total_violations", "fence_low", "fence_high",
                      F.lit(True).alias("_in_report"))
    audit = audit.withColumn("_in_audit", F.lit(True))
    j = join_on_keys(r, audit, ["model", "period", "reference_month"] + KEY, "full_outer")
    key_cols = []
    for k in ["model", "period", "reference_month"] + KEY:
        key_cols.append(k)
    fence_ok = (F.col("fence_low").eqNullSafe(F.col("a_fence_low"))
                & F.col("fence_high").eqNullSafe(F.col("a_fence_high")))
    counts_ok = (F.col("n_finite").eqNullSafe(F.col("a_n_finite"))
                 & F.col("no_of_violations_left").eqNullSafe(F.col("a_left"))
                 & F.col("no_of_violations_right").eqNullSafe(F.col("a_right"))
                 & F.col("no_of_total_violations").eqNullSafe(F.col("a_left") + F.col("a_right")))
    status = (F.when(F.col("_in_report").isNull(), F.lit("missing_in_report"))
              .when(F.col("_in_audit").isNull(), F.lit("missing_in_audit"))
              .when(fence_ok & counts_ok, F.lit("match")).otherwise(F.lit("mismatch")))
    return j.select(*key_cols, "id_string", "n_finite", F.col("a_n_finite"),
                    "no_of_violations_left", F.col("a_left"), "no_of_violations_right",
                    F.col("a_right"), "fence_low", F.col("a_fence_low"), "fence_high",
                    F.col("a_fence_high"), fence_ok.alias("fence_ok"),
                    counts_ok.alias("counts_ok"), status.alias("status"))


def audit_report(spark: SparkSession, data_dir: str, date="2024-02-15") -> DataFrame:
    """Audit a date's stored report against raw data; it is built only if there is none."""
    d = as_date(date)
    stored = stored_report(spark, data_dir, d)
    return audit_counts(stored, tables.checked_values(spark, data_dir, d),
                        tables.model_catalog(spark, data_dir), tables.lat_strata(spark, data_dir),
                        tables.baselines(spark, data_dir), d)


def audit_baselines(spark: SparkSession, data_dir: str, model: str = "FCST9") -> DataFrame:
    """Merged-from-days against direct monthly digests, beside exact quantiles."""
    grid = tables.grid_values(spark, data_dir).where(F.col("model") == model)
    catalog = tables.model_catalog(spark, data_dir)
    strata = tables.lat_strata(spark, data_dir)
    keys = ["model", "period"] + KEY
    cells = slice_cells(grid, catalog, strata, period_rule="day").where(is_finite(F.col("value")))
    # Stored, as both digests and the exact quantiles are made from it.
    by_day = store_result(cells.select(*keys, "value"), data_dir, "audited_cells")
    by_month = by_day.withColumn("period", F.trunc("period", "month"))
    merged = month_of_days(digest_values(by_day, keys).withColumn("tile", F.lit(0).cast("long")))
    direct = digest_values(by_month, keys)
    exact = exact_quantiles(by_month, keys, QUANTILE_GRID)
    p = F.explode(grid_literal()).alias("p")
    a = with_digest_quantiles(merged.select(*keys, "centroids", "vmin", "vmax", p),
                              out="merged_value", p_col="p")
    b = with_digest_quantiles(direct.select(*keys, "centroids", "vmin", "vmax", p),
                              out="direct_value", p_col="p")
    out = join_on_keys(exact, a.select(*keys, "p", "merged_value"), keys + ["p"], "left")
    out = join_on_keys(out, b.select(*keys, "p", "direct_value"), keys + ["p"], "left")
    return out.select(F.col("period").alias("month"), *KEY, "p", "n",
                      F.col("value").alias("exact_value"), "merged_value", "direct_value")


DIGEST_CHECKS = ["null_centroids", "empty", "not_sorted", "bad_weight", "weight_sum",
                 "out_of_range", "bad_compression"]


def digest_problems(d: DataFrame) -> DataFrame:
    """Attach ``problems``: the consistency checks a stored digest fails, in order."""
    c = F.col("centroids")
    means = F.transform(c, lambda x: x.getField("mean"))
    weights = F.transform(c, lambda x: x.getField("weight"))
    n = F.size(c)
    unsorted = F.exists(F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
                        lambda i: (n > 1) & (F.get(means, i) < F.get(means, i - 1)))
    wsum = F.aggregate(weights, F.lit(0.0), lambda a, w: a + w)
    tw = F.col("total_weight")
    checks = [
        c.isNull(),
        c.isNotNull() & (n == 0),
        c.isNotNull() & unsorted,
        c.isNotNull() & F.exists(weights, lambda w: w <= 0),
        c.isNotNull() & (n > 0) & (F.abs(wsum - tw) > F.lit(1e-9) * F.abs(tw)),
        c.isNotNull() & F.exists(means, lambda m: (m < F.col("vmin")) | (m > F.col("vmax"))),
        F.coalesce(F.col("compression") <= 0, F.lit(True)),
    ]
    flags = [F.when(F.coalesce(chk, F.lit(False)), F.lit(name))
             for chk, name in zip(checks, DIGEST_CHECKS)]
    return d.withColumn("problems", F.filter(F.array(*flags), lambda x: x.isNotNull()))


def validate_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored daily digests failing a consistency check, written to a quarantine table.

    :func:`clean_digests` gives the rows that pass, for the merge.
    """
    d = digest_problems(distinct_day_digests(tables.day_digests(spark, data_dir)))
    bad = d.where(F.size("problems") > 0).select(
        "digest_path", "model", "period", "tile", *KEY, "problems")
    return store_result(bad, data_dir, "digest_quarantine")


def clean_digests(day_digests: DataFrame) -> DataFrame:
    """Daily digests that pass every consistency check."""
    d = digest_problems(distinct_day_digests(day_digests))
    return d.where(F.size("problems") == 0).drop("problems")


def salvage_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable digests per payload file, and which files must be skipped."""
    d = distinct_day_digests(tables.day_digests(spark, data_dir))
    c = F.col("centroids")
    out = d.groupBy("digest_path").agg(
        F.count(F.lit(1)).alias("n_digests"),
        F.count_if(c.isNull()).alias("n_unreadable"),
        F.count_if(c.isNotNull() & (F.size(c) == 0)).alias("n_empty"))
    out = out.withColumn("n_usable", F.col("n_digests") - F.col("n_unreadable") - F.col("n_empty"))
    status = (F.when(F.col("n_usable") == 0, F.lit("skip"))
              .when(F.col("n_usable") < F.col("n_digests"), F.lit("partial")).otherwise(F.lit("ok")))
    out = out.withColumn("status", status)
    skipped = out.where(F.col("status") == "skip").select("digest_path", "n_digests")
    log_rows(skipped.select(F.lit("skipping unusable digest payload"), "*"))
    return out
