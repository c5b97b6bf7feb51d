"""Digest and baseline jobs: raw values to daily digests to published monthly baselines.

* ``build_daily_digests``: one digest per slice and UTC day (day-cadence models).
* ``build_monthly_digests_direct``: one digest per slice and month, straight from raw values.
* ``merge_month_baselines``: stored daily digests of a month into monthly baselines.
* ``build_baselines``: both cadences from raw values to the baseline store.
* ``refresh_baselines``: rebuild the months covered by stored daily digests.

Baselines are upserted into a :class:`~gridqc.sinks.VersionedTable`, one
whole month at a time.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridqc.functions.keys import KEY, slice_id
from gridqc.functions.predicates import is_finite
from gridqc.functions.quantiles import grid_literal, with_digest_quantiles
from gridqc.functions.time import add_months, as_date, first_of_month
from gridqc.operators.tdigest import DEFAULT_COMPRESSION, digest_values, merge_digests
from gridqc.plans.prepare import slice_cells
from gridqc.schemas import BASELINE_SCHEMA, DIGEST_SCHEMA
from gridqc.session import data_tag, table_path
from gridqc.sinks import VersionedTable, log_rows, replace_in_scope
from gridqc.sources import tables
from gridqc.sources.files import exclude_invalid_axis

log = logging.getLogger("gridqc")

DIGEST_PARTITIONS = ["model", "period"]
BASELINE_KEY = ["model", "year", "month", "id_string"]
DAY_DIGEST_KEY = ["model", "period", "tile"] + KEY


# ------------------------------------------------------------------ frames

def slice_digests(grid: DataFrame, catalog: DataFrame, strata: DataFrame, grain: str,
                  cadence: str | None = None, compression: int = DEFAULT_COMPRESSION) -> DataFrame:
    """Digest of the finite values of every slice and period.

    ``grain`` is ``day``, ``month``, or ``cadence`` (each model's own: a day for
    day-cadence models, a month otherwise).
    """
    cells = slice_cells(grid, catalog, strata, period_rule=grain, cadence=cadence)
    finite = cells.where(is_finite(F.col("value")))
    d = digest_values(finite, ["model", "period"] + KEY, compression=compression)
    return d.select(*DIGEST_SCHEMA.fieldNames())


def to_baselines(digests: DataFrame, period_col: str = "period") -> DataFrame:
    """Monthly digests as baseline rows: year, month, printable key and quantile curve."""
    b = (digests.withColumn("year", F.year(period_col)).withColumn("month", F.month(period_col))
         .withColumn("id_string", slice_id()))
    b = with_digest_quantiles(b, out="quantiles").withColumn("quantile_list", grid_literal())
    return b.select(*BASELINE_SCHEMA.fieldNames())


def distinct_day_digests(day_digests: DataFrame) -> DataFrame:
    """Stored day digests with re-written copies collapsed (copies share their key)."""
    return day_digests.dropDuplicates(DAY_DIGEST_KEY)


def month_of_days(day_digests: DataFrame, compression: int = DEFAULT_COMPRESSION) -> DataFrame:
    """Merge stored daily digests (every day and tile) into one digest per slice and month."""
    d = distinct_day_digests(day_digests).withColumn("period", F.trunc("period", "month"))
    m = merge_digests(d, ["model", "period"] + KEY, compression)
    return m.select(*DIGEST_SCHEMA.fieldNames())


# ------------------------------------------------------------------ stores

def baseline_store(spark: SparkSession, data_dir: str, name: str) -> VersionedTable:
    """The versioned baseline store a job upserts into, filled from the stored baselines.

    Months of the stored baselines that are new or have changed since the store last saw them
    replace its own; what jobs have upserted for others stays.
    """
    root, month = table_path(spark, f"baseline_store/{name}/{data_tag(data_dir)}"), ["model", "year", "month"]
    store = VersionedTable(spark, root, BASELINE_SCHEMA)
    source = tables.baselines(spark, data_dir).dropDuplicates(BASELINE_KEY).select(
        *[F.col(f.name).cast(f.dataType) for f in BASELINE_SCHEMA])
    content = F.sum(F.xxhash64(*source.columns).cast("decimal(38,0)")).cast("string").alias("content")
    now = source.groupBy(*month).agg(content)
    seen = VersionedTable(spark, f"{root}/seen", now.schema)
    news = now.exceptAll(seen.read()).collect()  # one row for each new or changed month
    if news:
        changed = F.broadcast(spark.createDataFrame(news, now.schema))
        store.publish(source.join(changed, month, "left_semi"), changed.select(*month))
        seen.publish(changed, changed.select(*month))
    return store


def write_digests(spark: SparkSession, data_dir: str, digests: DataFrame, name: str,
                  scope: DataFrame | Column) -> DataFrame:
    """Store digests as all there is of the (model, period) pairs in ``scope``; return those."""
    return replace_in_scope(spark, digests, table_path(spark, f"{name}/{data_tag(data_dir)}"),
                            DIGEST_SCHEMA, DIGEST_PARTITIONS, scope)


# ------------------------------------------------------------------ jobs

def periods_between(start: dt.date | None, end: dt.date | None) -> Column:
    """Test of ``period`` for [start, end), open where a bound is None."""
    test = F.lit(True)
    if start is not None:
        test = test & (F.col("period") >= F.lit(start))
    return test if end is None else test & (F.col("period") < F.lit(end))


def whole_months(start, end) -> tuple[dt.date | None, dt.date | None]:
    """The months that hold a part of [start, end), as [first day, first day of the month after)."""
    last = None if end is None else as_date(end) - dt.timedelta(days=1)
    return (None if start is None else first_of_month(as_date(start)),
            None if last is None else add_months(last, 1))


def values_to_build(spark: SparkSession, data_dir: str, start: dt.date | None, end: dt.date | None,
                    manifest: DataFrame | None) -> DataFrame:
    """Landed cells of [start, end), without those of files whose latitude axis ``manifest`` shows invalid."""
    grid = tables.grid_values(spark, data_dir, start, end)
    return grid if manifest is None else exclude_invalid_axis(grid, manifest)


def build_daily_digests(spark: SparkSession, data_dir: str, start=None, end=None,
                        manifest: DataFrame | None = None) -> DataFrame:
    """Digest every slice of every UTC day of the day-cadence models and store them.

    ``start`` and ``end`` (exclusive) limit the build to some days; the stored digests of
    others stay as they are.
    """
    lo, hi = (None if d is None else as_date(d) for d in (start, end))
    d = slice_digests(values_to_build(spark, data_dir, lo, hi, manifest), tables.model_catalog(spark, data_dir),
                      tables.lat_strata(spark, data_dir), "day", cadence="day")
    return write_digests(spark, data_dir, d, "daily_digests", periods_between(lo, hi))


def build_monthly_digests_direct(spark: SparkSession, data_dir: str, start=None, end=None,
                                 manifest: DataFrame | None = None) -> DataFrame:
    """Digest every slice of every month of the month-cadence models, with no daily step.

    ``start`` and ``end`` (exclusive) limit the build to the months they touch.
    """
    lo, hi = whole_months(start, end)
    d = slice_digests(values_to_build(spark, data_dir, lo, hi, manifest), tables.model_catalog(spark, data_dir),
                      tables.lat_strata(spark, data_dir), "month", cadence="month")
    return write_digests(spark, data_dir, d, "monthly_digests", periods_between(lo, hi))


def missing_days(day_digests: DataFrame) -> DataFrame:
    """Calendar days with no stored digest, per model and tile, within each month it has any."""
    present = day_digests.select("model", "tile", "period").distinct()
    months = present.select("model", "tile", F.trunc("period", "month").alias("m")).distinct()
    calendar = months.select("model", "tile", F.explode(F.sequence(
        F.col("m"), F.last_day("m"))).alias("day"))
    return calendar.join(present.withColumnRenamed("period", "day"),
                         ["model", "tile", "day"], "left_anti")


def merge_month_baselines(spark: SparkSession, data_dir: str, model: str = "FCST9",
                          month="2023-03", store: str = "merge_month") -> DataFrame:
    """Merge one model-month of stored daily digests into baselines and upsert them.

    The log names the calendar days without digests, and the unreadable or empty
    payloads skipped.  A month with no usable digest raises ``FileNotFoundError``
    and changes nothing.  ``store`` names the published baselines that take the month.
    Returns the merged month as published.
    """
    m0 = first_of_month(as_date(month))
    dd = tables.day_digests(spark, data_dir).where(
        (F.col("model") == model) & (F.col("period") >= F.lit(m0))
        & (F.col("period") < F.lit(add_months(m0, 1))))
    gaps = [f"{r['day']} (tile {r['tile']})" for r in missing_days(dd).orderBy("day", "tile").collect()]
    usable = F.coalesce(F.size("centroids") > 0, F.lit(False))
    if dd.where(usable).isEmpty():
        raise FileNotFoundError(f"no stored digests of {model} in {m0:%Y-%m}")
    log.warning("merge %s %s: no digests on %s", model, m0, ", ".join(gaps) or "no day")
    log_rows(distinct_day_digests(dd).where(~usable).select(
        F.lit("skipping unusable digest"), "digest_path", slice_id()))
    scope = spark.createDataFrame([(model, m0)], "model string, period date")
    monthly = write_digests(spark, data_dir, month_of_days(dd), "merged_monthly_digests", scope)
    batch = to_baselines(monthly)
    baseline_store(spark, data_dir, store).upsert(batch, BASELINE_KEY)
    return batch


def refresh_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every month the stored daily digests cover and upsert it; return the whole store."""
    dd = tables.day_digests(spark, data_dir)
    batch = to_baselines(write_digests(spark, data_dir, month_of_days(dd), "refreshed_monthly_digests",
                                       F.lit(True)))
    store = baseline_store(spark, data_dir, "refresh")
    store.upsert(batch, BASELINE_KEY)
    return store.read()


def build_baselines(spark: SparkSession, data_dir: str, start=None, end=None,
                    manifest: DataFrame | None = None, store: str = "build") -> DataFrame:
    """Raw values to published monthly baselines for every model and month present.

    One pass over the raw values digests every slice at its model's own
    cadence (a day or a month) and stores the result once.  Day-cadence
    digests are then merged per month;
    month-cadence digests are already monthly.  The months are upserted
    into the baseline store and returned.  ``start`` and ``end`` (exclusive) limit the build to
    the months they touch, and ``store`` names the published baselines that take them.
    """
    lo, hi = whole_months(start, end)
    grid = values_to_build(spark, data_dir, lo, hi, manifest)
    catalog = tables.model_catalog(spark, data_dir)
    strata = tables.lat_strata(spark, data_dir)
    cadence = catalog.select("model", "cadence")
    covered = periods_between(lo, hi)
    stored = write_digests(spark, data_dir, slice_digests(grid, catalog, strata, "cadence"),
                           "period_digests", covered)
    by_cadence = stored.join(cadence, "model")
    daily = by_cadence.where(F.col("cadence") == "day").drop("cadence")
    from_days = month_of_days(daily.withColumn("tile", F.lit(0).cast("long")))
    direct = by_cadence.where(F.col("cadence") != "day").drop("cadence")
    monthly = write_digests(spark, data_dir, from_days.unionByName(direct), "baseline_monthly_digests",
                            covered)
    batch = to_baselines(monthly)
    baseline_store(spark, data_dir, store).upsert(batch, BASELINE_KEY)
    return batch


def missing_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar days without any stored daily digest, per model and tile."""
    return missing_days(tables.day_digests(spark, data_dir))
