"""Jobs on the archive's own files: digests and checks of one date, combined datasets, and a comparison with landed cells."""

from __future__ import annotations

import io
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridqc.functions.keys import KEY
from gridqc.functions.predicates import is_finite, is_missing
from gridqc.functions.time import as_date, first_of_month
from gridqc.operators.catalog import apply_catalog
from gridqc.operators.cells import CELL_KEY
from gridqc.operators.sizing import join_on_keys, small_side
from gridqc.operators.strata import assign_strata
from gridqc.operators.tdigest import digest_values
from gridqc.plans import report
from gridqc.plans.baselines import write_digests
from gridqc.schemas import DIGEST_SCHEMA
from gridqc.session import data_tag, table_path
from gridqc.sinks import log_rows, new_version, replace_in_scope
from gridqc.sources import files, tables

REFUSED_SCHEMA = "model string, period date, collection string, path string, reason string"
DATASET_SCHEMA = ("model string, collection string, period date, variable string, time timestamp, level double, "
                  "lat double, lon double, value double, n_files long")
CELL_PLACE = ["variable", "time", "level", "lat", "lon"]


def archive_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored archive files: ``path`` and ``content``."""
    return spark.read.parquet(tables.table_location(data_dir, "grid_files"))


def _whole_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(*(column.to_pylist() for column in batch.columns)):
            try:
                whole = zipfile.ZipFile(io.BytesIO(content or b"")).testzip() is None
            except (zipfile.BadZipFile, EOFError, OSError, ValueError, zlib.error):
                whole = False
            yield pa.record_batch([pa.array([path]), pa.array([whole])], names=["path", "whole"])


cloudpickle.register_pickle_by_value(__import__(__name__, fromlist=["_"]))


def sort_out_files(listed: DataFrame, stored: DataFrame) -> DataFrame:
    """``listed`` files with the ``reason`` why each can't be used, NULL for good ones.

    ``stored`` has the files' ``path`` and ``content``; every archive is checked to its last byte.
    """
    wanted = stored.join(small_side(listed.select("path").distinct()), "path", "left_semi")
    checked = wanted.select("path", "content").mapInArrow(_whole_archives, "path string, whole boolean")
    checked = checked.groupBy("path").agg(F.max("whole").alias("whole"))
    return listed.join(checked, "path", "left").withColumn(
        "reason", F.when(F.col("whole").isNull(), "no stored content").when(~F.col("whole"), "incomplete archive")
        .when(~files.usable_axis(F.col("lat_axis")), "invalid latitude axis")).drop("whole")


def usable_files(spark: SparkSession, data_dir: str, listed: DataFrame, scope: DataFrame, job: str) -> DataFrame:
    """``listed`` files that can be decoded; the others are named in the log and in ``refused_files`` of the job.

    ``scope`` has the (model, period) pairs whose refusals this run replaces.
    """
    states = f"{REFUSED_SCHEMA}, lat_name string, time_name string, lev_name string, n_vars int"
    checked = table_path(spark, f"checked_files/{data_tag(data_dir)}/{new_version()}")
    names = [part.split()[0] for part in states.split(", ")]
    sort_out_files(listed, archive_files(spark, data_dir)).select(*names).write.parquet(checked)
    sorted_out = spark.read.schema(states).parquet(checked)
    schema = spark.createDataFrame([], REFUSED_SCHEMA).schema
    log_rows(replace_in_scope(spark, sorted_out.where("reason IS NOT NULL").select(*schema.fieldNames()),
                              table_path(spark, f"refused_files/{job}/{data_tag(data_dir)}"), schema,
                              ["model", "period"], scope).select(F.lit("refused"), "path", "reason"))
    return sorted_out.where("reason IS NULL")


def decoded_cells(spark: SparkSession, data_dir: str, good: DataFrame) -> DataFrame:
    """Cells of ``good`` files with their ``model``, ``collection`` and ``period``, without excluded variables."""
    decoded = files.scan_grid(archive_files(spark, data_dir), good.dropDuplicates(["path"]))
    cells = decoded.join(small_side(good.select("path", "model", "collection", "period")), "path")
    return apply_catalog(cells, tables.model_catalog(spark, data_dir))


def archived_day(spark: SparkSession, data_dir: str, date, job: str) -> DataFrame:
    """Each cell of the archive's files of one date once, missing ones included, with its ``period``.

    Models that are not checked by the day take their files of the whole month.
    Of a cell in several files a finite copy counts, then that of the greatest path.
    """
    d = as_date(date)
    catalog, manifest = tables.model_catalog(spark, data_dir), tables.file_manifest(spark, data_dir)
    scope = archived_periods(catalog, d)
    claimed = files.claim_files(manifest, catalog, files.model_dirs(catalog, catalog.select("model", F.lit(d).alias("day"))))
    listed = claimed.dropDuplicates(["model", "collection", "path"]).join(small_side(scope), "model")
    cells = decoded_cells(spark, data_dir, usable_files(spark, data_dir, listed, scope, job))
    value = F.col("value")
    pick = F.max(F.struct(is_finite(value).alias("finite"), "path", "value"))["value"]
    return cells.groupBy(*CELL_KEY, "period").agg(pick.alias("value"))


def archived_periods(catalog: DataFrame, date) -> DataFrame:
    """The (model, period) pairs of a date: the day itself, or its month's first day for month-cadence models."""
    day, month = F.lit(as_date(date)), F.lit(first_of_month(as_date(date)))
    return catalog.select("model", F.when(F.col("cadence") == "day", day).otherwise(month).alias("period")).distinct()


def digest_archived_day(spark: SparkSession, data_dir: str, date="2024-02-15") -> DataFrame:
    """Digests of every slice from the archive's files of one date, stored by model and period."""
    finite = archived_day(spark, data_dir, date, "digests").where(is_finite(F.col("value")))
    digests = digest_values(assign_strata(finite, tables.lat_strata(spark, data_dir)), ["model", "period"] + KEY)
    return write_digests(spark, data_dir, digests.select(*DIGEST_SCHEMA.fieldNames()), "archived_digests",
                         archived_periods(tables.model_catalog(spark, data_dir), date))


def check_archived_day(spark: SparkSession, data_dir: str, date="2024-02-15") -> DataFrame:
    """The violation report of one date straight from the archive's files, before any of them has landed.

    All cells of the files count, whatever their time.  The stored copy is replaced by model, period and reference month.
    """
    d = as_date(date)
    cells = assign_strata(archived_day(spark, data_dir, d, "report"), tables.lat_strata(spark, data_dir))
    found = report.report_of_cells(cells.withColumn("data_month", F.lit(first_of_month(d))),
                                   tables.baselines(spark, data_dir), first_of_month(d))
    return replace_in_scope(spark, found, report.report_path(spark, data_dir, "archived_report"), report.REPORT_SCHEMA,
                            report.REPORT_PARTITIONS, report.report_scope(tables.model_catalog(spark, data_dir), d, d))


# ------------------------------------------------------------------ one dataset from many files

DATASET = ["model", "collection", "period"]


def combine_files(cells: DataFrame) -> DataFrame:
    """One row for each cell of a dataset, from all files that hold it.

    ``cells`` has ``path``, ``model``, ``collection``, ``period``, the cell's place and ``value``.  Files in which a
    cell is missing say nothing about it; ``least`` and ``greatest`` differ if the others contradict each other.
    Returns ``n_files`` too.
    """
    value = F.col("value")
    present = F.when(~is_missing(value), value)
    # A file counts once even if it holds a cell twice.
    in_file = cells.groupBy(*DATASET, *CELL_PLACE, "path").agg(F.min(present).alias("least"), F.max(present).alias("greatest"))
    return in_file.groupBy(*DATASET, *CELL_PLACE).agg(
        F.count("*").alias("n_files"), F.min("least").alias("least"), F.max("greatest").alias("greatest"))


def combined_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archived files of each collection and dated directory as one dataset, joined by their coordinates.

    A dataset whose files give a cell different values is refused as a whole, and named in the log with one such cell.
    """
    catalog, manifest = tables.model_catalog(spark, data_dir), tables.file_manifest(spark, data_dir)
    span = manifest.agg(F.min("file_date").alias("first"), F.max("file_date").alias("last"))
    first, last = span.first()
    if first is None:
        return spark.createDataFrame([], DATASET_SCHEMA)
    days = F.sequence(F.lit(first_of_month(first)), F.last_day(F.lit(last)))
    dated = catalog.select("model", "cadence", "dir_template", F.explode(days).alias("day")).select(
        "model", files.render_template(F.col("dir_template"), F.col("day")).alias("dir"),
        F.when(F.col("cadence") == "day", F.col("day")).otherwise(F.trunc("day", "month")).alias("period")).distinct()
    stored = archive_files(spark, data_dir).select("path")
    claimed = files.claim_files(manifest.join(stored, "path", "left_semi"), catalog, dated.select("model", "dir").distinct())
    listed = claimed.join(small_side(dated), ["model", "dir"])
    good = usable_files(spark, data_dir, listed, dated.select("model", "period").distinct(), "datasets")

    at = table_path(spark, f"combined_cells/{data_tag(data_dir)}/{new_version()}")
    combined = combine_files(decoded_cells(spark, data_dir, good))
    combined.write.parquet(at)
    combined = spark.read.schema(combined.schema).parquet(at)
    conflicts = combined.where("least <> greatest").groupBy(*DATASET).agg(
        F.min(F.struct(*CELL_PLACE, "least", "greatest")).alias("cell"))
    log_rows(conflicts.select(F.lit("files contradict each other:"), *DATASET, "cell"))
    return combined.join(small_side(conflicts.select(*DATASET)), DATASET, "left_anti").select(
        *DATASET, *CELL_PLACE, F.coalesce("least", F.lit(float("nan"))).alias("value"), "n_files")


def compare_landed(landed: DataFrame, cells: DataFrame) -> DataFrame:
    """Landed rows against the cells of the files they came from, counted per path and variable.

    Where a file holds a place twice, a landed value is right if it agrees with the least or the greatest.
    """
    place, value = ["path"] + CELL_PLACE, F.col("value")
    held = F.when(~is_missing(value), value)
    in_file = cells.groupBy(*place).agg(
        F.count("*").alias("copies"), F.min(held).alias("least"), F.max(held).alias("greatest"),
        F.max(is_missing(value)).alias("has_missing"), F.max("scale_factor").alias("step"))

    def agrees(other):
        tolerance = F.greatest("step", F.abs(other) * 1e-5)
        return (value == other) | ((F.abs(other) < float("inf")) & (F.abs(value - other) <= tolerance))

    rows = join_on_keys(landed.select(*place, "value"), in_file, place, "left")
    known, gone, empty = F.col("copies").isNotNull(), is_missing(value), F.col("least").isNull()
    found = rows.groupBy("path", "variable").agg(
        F.count("*").alias("n_landed"), F.count_if(~known).alias("n_unknown"),
        F.count_if(known & gone & ~F.col("has_missing")).alias("n_lost"),
        F.count_if(known & ~gone & empty).alias("n_invented"),
        F.count_if(known & ~gone & ~empty & ~agrees(F.col("least")) & ~agrees(F.col("greatest"))).alias("n_changed"))
    counts = ["n_cells", "n_landed", "n_unknown", "n_lost", "n_invented", "n_changed"]
    return cells.groupBy("path", "variable").agg(F.count("*").alias("n_cells")).join(
        found, ["path", "variable"], "full").select(
        "path", "variable", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts])


def audit_landed_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lost, invented, changed and unknown cells among the landed rows of each archived file.

    Exactly repeated landed rows count once.  The decoded cells are stored first, as both sides of the comparison read them.
    """
    decoded = table_path(spark, f"decoded_cells/{data_tag(data_dir)}/{new_version()}")
    files.archived_cells(spark, data_dir).write.parquet(decoded)
    cells = spark.read.schema(files.GRID_CELL_SCHEMA).parquet(decoded)
    paths = cells.select("path").distinct()
    landed = tables.grid_values(spark, data_dir).join(small_side(paths), "path", "left_semi").distinct()
    return compare_landed(landed, cells)
