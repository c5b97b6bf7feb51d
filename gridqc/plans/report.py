"""Violation reports: per slice, values outside fences of last year's baselines.

``violation_report`` checks one date against the same slice's baselines 13,
12 and 11 months earlier; ``check_period`` does it for every day of a month.
Both scan the period once for all three history months: the fences of the
three months are pivoted to one row per slice and broadcast, and only
partial counts are shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridqc.functions.keys import KEY, slice_id
from gridqc.functions.predicates import is_finite
from gridqc.functions.time import REFERENCE_OFFSETS, add_months, as_date, first_of_month, utc_month
from gridqc.operators.checks import (attach_quantiles, baselines_of_months, count_violations,
                                     fences_by_data_month, usable_baselines)
from gridqc.operators.sizing import join_on_keys, small_side
from gridqc.operators.stats import histogram, slice_moments
from gridqc.plans.baselines import baseline_store, merge_month_baselines
from gridqc.plans.prepare import day_or_month_filter, slice_cells
from gridqc.session import data_tag, table_path
from gridqc.sinks import VersionedTable, replace_in_scope
from gridqc.sources import tables

REPORT_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("period", T.DateType()),
    T.StructField("reference_month", T.DateType()),
    T.StructField("id_string", T.StringType()),
    T.StructField("collection", T.StringType()),
    T.StructField("variable", T.StringType()),
    T.StructField("level", T.DoubleType()),
    T.StructField("stratum", T.StringType()),
    T.StructField("n_finite", T.LongType()),
    T.StructField("no_of_violations_left", T.LongType()),
    T.StructField("no_of_violations_right", T.LongType()),
    T.StructField("no_of_total_violations", T.LongType()),
    T.StructField("fence_low", T.DoubleType()),
    T.StructField("fence_high", T.DoubleType()),
    T.StructField("quantile_values", T.ArrayType(T.DoubleType())),
    T.StructField("q_list", T.ArrayType(T.DoubleType())),
])
REPORT_COLUMNS = REPORT_SCHEMA.fieldNames()
REPORT_PARTITIONS = ["model", "period", "reference_month"]


def report_of_cells(cells: DataFrame, baselines: DataFrame, month, with_quantiles: bool = True) -> DataFrame:
    """Counts of ``cells`` (all of data month ``month``) against that month's three history months."""
    baselines = baselines_of_months(baselines, [add_months(month, -k) for k in REFERENCE_OFFSETS])
    fences = fences_by_data_month(baselines)
    counted = count_violations(cells, fences, ["model", "period", "data_month"] + KEY)
    counted = counted.withColumn("id_string", slice_id())
    if with_quantiles:
        counted = attach_quantiles(counted, baselines)
        return counted.select(*REPORT_COLUMNS)
    return counted.select(*[c for c in REPORT_COLUMNS if c not in ("quantile_values", "q_list")])


def violation_report_frame(grid: DataFrame, catalog: DataFrame, strata: DataFrame,
                           baselines: DataFrame, date, with_quantiles: bool = True) -> DataFrame:
    """The report for one date, as a DataFrame (not written).

    Day-cadence models use the rows of the date's UTC day, month-cadence
    models the whole month; every period meets the months 13, 12 and 11
    before it.  Limiting ``grid`` to these rows at the scan, as
    ``tables.checked_values`` does, lets Parquet skip the others.
    """
    d = as_date(date)
    m0 = first_of_month(d)
    cells = slice_cells(grid, catalog, strata, period_rule="cadence",
                        row_filter=day_or_month_filter(d),
                        extra={"data_month": F.lit(m0)})
    return report_of_cells(cells, baselines, m0, with_quantiles)


def check_period_frame(grid: DataFrame, catalog: DataFrame, strata: DataFrame,
                       baselines: DataFrame, month, with_quantiles: bool = True) -> DataFrame:
    """Reports for every day of a month (day cadence) or the month once (month cadence)."""
    m0 = first_of_month(as_date(month))
    cells = slice_cells(grid, catalog, strata, period_rule="cadence",
                        row_filter=utc_month(F.col("time")) == F.lit(m0),
                        extra={"data_month": F.lit(m0)})
    return report_of_cells(cells, baselines, m0, with_quantiles)


def _inputs(spark, data_dir):
    return (tables.model_catalog(spark, data_dir), tables.lat_strata(spark, data_dir),
            tables.baselines(spark, data_dir))


def report_scope(catalog: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Partitions of the reports from day ``first`` to ``last`` of a month.

    Each day for day-cadence models, the month for others, and each with its
    three history months.
    """
    month = first_of_month(first)
    history = F.array(*[F.lit(add_months(month, -k)) for k in REFERENCE_OFFSETS])
    days = F.sequence(F.lit(first), F.lit(last))
    return (catalog.select("model", F.explode(F.when(F.col("cadence") == "day", days)
                                              .otherwise(F.array(F.lit(month)))).alias("period"))
            .withColumn("reference_month", F.explode(history)))


def report_path(spark: SparkSession, data_dir: str, name: str = "violation_report") -> str:
    return table_path(spark, f"{name}/{data_tag(data_dir)}")


def violation_report(spark: SparkSession, data_dir: str, date="2024-02-15") -> DataFrame:
    """Build, store and return the violation report of one date.

    The stored copy is partitioned by model, period and reference month; a
    rerun replaces the date's partitions whole and no others.
    """
    d = as_date(date)
    catalog, strata, baselines = _inputs(spark, data_dir)
    report = violation_report_frame(tables.checked_values(spark, data_dir, d), catalog, strata,
                                    baselines, d)
    return replace_in_scope(spark, report, report_path(spark, data_dir), REPORT_SCHEMA,
                            REPORT_PARTITIONS, report_scope(catalog, d, d))


def stored_report(spark: SparkSession, data_dir: str, date="2024-02-15") -> DataFrame:
    """The stored violation report of one date, built first if there is none."""
    d = as_date(date)
    store = VersionedTable(spark, report_path(spark, data_dir), REPORT_SCHEMA, tuple(REPORT_PARTITIONS))
    scope = report_scope(tables.model_catalog(spark, data_dir), d, d)
    if not store.exists() or store.current_versions().join(scope, REPORT_PARTITIONS, "left_semi").isEmpty():
        return violation_report(spark, data_dir, d)
    return store.read().join(scope, REPORT_PARTITIONS, "left_semi")


def check_period(spark: SparkSession, data_dir: str, month="2024-03") -> DataFrame:
    """Build and store the reports of every period in a month; return them."""
    m0 = first_of_month(as_date(month))
    catalog, strata, baselines = _inputs(spark, data_dir)
    report = check_period_frame(tables.grid_values(spark, data_dir, m0, add_months(m0, 1)), catalog, strata,
                                baselines, m0)
    last = add_months(m0, 1) - dt.timedelta(days=1)
    stored = replace_in_scope(spark, report, report_path(spark, data_dir, "check_period"), REPORT_SCHEMA,
                              REPORT_PARTITIONS, report_scope(catalog, m0, last))
    return stored.drop("quantile_values", "q_list")


def report_of_date(spark: SparkSession, data_dir: str, date, with_quantiles=False,
                   baselines: DataFrame | None = None) -> DataFrame:
    """The report of one date, not stored, against the stored baselines or those given."""
    catalog, strata, stored = _inputs(spark, data_dir)
    return violation_report_frame(tables.checked_values(spark, data_dir, date), catalog, strata,
                                  stored if baselines is None else baselines, date,
                                  with_quantiles=with_quantiles)


def publish_and_check(spark: SparkSession, data_dir: str, model: str = "FCST9", month="2023-03",
                      date="2024-02-15", store: str = "published") -> DataFrame:
    """Merge a month's daily digests into the published baselines, then check a date against those.

    ``baseline_weight`` is the number of values behind the baseline of each report row.
    """
    merge_month_baselines(spark, data_dir, model, month, store)
    published = baseline_store(spark, data_dir, store).read()
    report = report_of_date(spark, data_dir, date, baselines=published)
    weights = usable_baselines(published).select(
        "model", *KEY, F.make_date("year", "month", F.lit(1)).alias("reference_month"),
        F.col("total_weight").alias("baseline_weight"))
    return join_on_keys(report, small_side(weights), ["model", "reference_month"] + KEY, "left").select(
        "model", "period", "reference_month", "id_string", *KEY, "baseline_weight", "n_finite",
        "no_of_violations_left", "no_of_violations_right", "no_of_total_violations", "fence_low", "fence_high")


# ---------------------------------------------------------------- summaries of a report

def totals(report: DataFrame) -> DataFrame:
    """Sums per model, collection and reference month; ``n_flagged`` counts rows with violations."""
    return (report.groupBy("model", "collection", "reference_month")
            .agg(F.count(F.lit(1)).alias("n_slices"),
                 F.sum("n_finite").alias("n_finite"),
                 F.sum("no_of_violations_left").alias("left"),
                 F.sum("no_of_violations_right").alias("right"),
                 F.sum("no_of_total_violations").alias("total"),
                 F.count_if(F.col("no_of_total_violations") > 0).alias("n_flagged")))


def rank_order():
    """Most violations first; ties by model, period, reference month and key."""
    return [F.desc("no_of_total_violations"), F.asc("model"), F.asc("period"),
            F.asc("reference_month"), F.asc("id_string")]


def top_violations(report: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows with most violations, ties broken by model, period, month and key."""
    top = report.orderBy(*rank_order()).limit(k)
    w = Window.orderBy(*rank_order())
    return top.withColumn("rank", F.row_number().over(w)).select(
        "rank", "model", "period", "reference_month", "id_string", "no_of_violations_left",
        "no_of_violations_right", "no_of_total_violations")


def violations_page(report: DataFrame, position: int = 3, size: int = 1) -> DataFrame:
    """Rows at 0-based ``position`` of the ranked report, for spot checks."""
    return report.orderBy(*rank_order()).offset(position).limit(size).select(
        "model", "period", "reference_month", "id_string", "no_of_total_violations",
        "fence_low", "fence_high")


def violation_totals(spark: SparkSession, data_dir: str, date="2024-02-15") -> DataFrame:
    """Totals of a date's violation report per model, collection and reference month."""
    return totals(report_of_date(spark, data_dir, date))


def top_violations_job(spark: SparkSession, data_dir: str, date="2024-02-15",
                       k: int = 10) -> DataFrame:
    """The ``k`` worst slices of a date's report by total violations."""
    return top_violations(report_of_date(spark, data_dir, date), k)


def diagnose_worst_slices(spark: SparkSession, data_dir: str, date="2024-02-15", k: int = 10) -> DataFrame:
    """Raw values behind the ``k`` worst rows of a date's report.

    Moments of each row's values and a histogram of 100 bins, with the values outside the fences
    counted in each bin.  The ``k`` rows are fetched first, so that the scan reads only their variables.
    """
    d = as_date(date)
    report = report_of_date(spark, data_dir, d)
    fields = ["model", "period", "reference_month", "id_string", *KEY, "fence_low", "fence_high"]
    worst = report.orderBy(*rank_order()).limit(k).select(*fields)
    ranked = [(i, *row) for i, row in enumerate(worst.collect(), 1)]
    schema = T.StructType([T.StructField("rank", T.IntegerType()), *worst.schema.fields])
    top = F.broadcast(spark.createDataFrame(ranked, schema))

    variables = sorted({row[1 + fields.index("variable")] for row in ranked})
    grid = tables.checked_values(spark, data_dir, d).where(
        F.col("variable").isin(variables) if variables else F.lit(False))
    cells = slice_cells(grid, tables.model_catalog(spark, data_dir), tables.lat_strata(spark, data_dir),
                        row_filter=day_or_month_filter(d)).where(is_finite(F.col("value")))
    values = join_on_keys(cells, top, ["model", "period"] + KEY).select("rank", "value", "fence_low", "fence_high")
    outside = ((F.col("value") < F.col("fence_low")) & ~F.isnan("fence_low")) | (
        (F.col("value") > F.col("fence_high")) & ~F.isnan("fence_high"))
    bins = histogram(values, ["rank"], also={"n_outside": outside}).drop("n")
    moments = slice_moments(values.withColumn("_finite", F.lit(True)), ["rank"])
    return top.join(moments, "rank").join(bins, "rank").select(
        "rank", "model", "period", "reference_month", "id_string", "n", "mean", "std", "vmin", "vmax",
        "fence_low", "fence_high", "bin", "bin_lo", "bin_hi", "count", "n_outside")


def violations_page_job(spark: SparkSession, data_dir: str, date="2024-02-15",
                        position: int = 3) -> DataFrame:
    """The report row at a given rank of a date's report."""
    return violations_page(report_of_date(spark, data_dir, date), position)


def violation_runs(reports: DataFrame) -> DataFrame:
    """Unbroken runs of days on which a slice breaks its fences, from daily reports.

    A day without violations, or without data, ends a run; a single day is a run too.
    """
    key = ["model", "reference_month", "id_string", *KEY]
    days = Window.partitionBy(*key).orderBy("period")
    total = F.col("no_of_total_violations")
    # Consecutive days less their position give the same date.
    return (reports.where(total > 0)
            .withColumn("_run", F.date_sub("period", F.row_number().over(days)))
            .groupBy(*key, "_run")
            .agg(F.min("period").alias("first_day"), F.max("period").alias("last_day"),
                 F.count("*").cast("int").alias("n_days"),
                 F.sum("no_of_violations_left").alias("left"), F.sum("no_of_violations_right").alias("right"),
                 F.sum(total).alias("total"),
                 F.max(F.struct(total, -F.unix_date("period"), "period"))["period"].alias("worst_day"))
            .drop("_run"))


def persistent_violations(spark: SparkSession, data_dir: str, month="2024-03") -> DataFrame:
    """Runs of days with violations in a month, for day-cadence models."""
    daily = tables.model_catalog(spark, data_dir).where("cadence = 'day'").select("model")
    return violation_runs(check_period(spark, data_dir, month).join(daily, "model", "left_semi"))
