"""The archive's file tree: discovery, coverage audits and header checks.

Discovery renders each model's dated directory template and claims a file
for collection C when it lies directly in that directory, its name matches
the glob ``*C.[0-9]*`` (the digit rules out ``.monthly.`` products) and it
ends in ``.nc`` or ``.nc4``.  Matching is case-sensitive.  Directory
matching is an equi-join on (model, parent directory); only the name test
runs per (file, collection) pair of the same directory.
"""

from __future__ import annotations

import datetime as dt
import io
import logging
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridqc.functions.time import add_months, as_date, first_of_month
from gridqc.operators.catalog import catalog_collections
from gridqc.operators.sizing import small_side
from gridqc.sources import gridfile, tables
from gridqc.sources.gridfile import LAT_ALIASES, LEVEL_ALIASES, TIME_ALIASES, GridFile, Slab, npz_slabs

log = logging.getLogger("gridqc")


def render_template(template: Column, day: Column) -> Column:
    """strftime-style rendering of %Y, %m and %d with a date column."""
    y = F.lpad(F.year(day).cast("string"), 4, "0")
    m = F.lpad(F.month(day).cast("string"), 2, "0")
    d = F.lpad(F.dayofmonth(day).cast("string"), 2, "0")
    out = F.replace(template, F.lit("%Y"), y)
    out = F.replace(out, F.lit("%m"), m)
    out = F.replace(out, F.lit("%d"), d)
    return F.regexp_replace(out, "/+$", "")


def parent_dir(path: Column) -> Column:
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def file_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def name_matches(name: Column, collection: Column) -> Column:
    """Glob ``*C.[0-9]*`` on the file name, plus a ``.nc`` or ``.nc4`` suffix."""
    pattern = F.concat(F.lit(r"^.*\Q"), collection, F.lit(r"\E\.[0-9].*$"))
    return F.regexp_like(name, pattern) & F.regexp_like(name, F.lit(r"\.nc4?$"))


def model_dirs(catalog: DataFrame, days: DataFrame) -> DataFrame:
    """Rendered directories per model for the given (model, day) rows."""
    x = days.join(catalog.select("model", "dir_template"), "model")
    return x.select("model", render_template(F.col("dir_template"), F.col("day")).alias("dir")) \
        .distinct()


def claim_files(manifest: DataFrame, catalog: DataFrame, dirs: DataFrame) -> DataFrame:
    """(model, collection, path, ...) for manifest files claimed in the given directories."""
    m = manifest.withColumn("dir", parent_dir(F.col("path")))
    in_dir = m.join(small_side(dirs), ["model", "dir"], "left_semi")
    pairs = in_dir.join(small_side(catalog_collections(catalog)), "model")
    return pairs.where(name_matches(file_name(F.col("path")), F.col("collection")))


def discover_files(spark: SparkSession, data_dir: str, date="2024-02-15") -> DataFrame:
    """Grid files of one date for every model and catalog collection."""
    d = as_date(date)
    catalog = tables.model_catalog(spark, data_dir)
    days = catalog.select("model", F.lit(d).alias("day"))
    files = claim_files(tables.file_manifest(spark, data_dir), catalog, model_dirs(catalog, days))
    return files.select("model", "collection", "path", "file_date", "size_bytes")


def discover_period_files(spark: SparkSession, data_dir: str, model: str = "FCST9",
                          collection: str = "inst_prf3d", month="2024-02") -> DataFrame:
    """Grid files of every day of a month for one model and collection, each once.

    Raises ``FileNotFoundError`` when nothing matches.
    """
    m0 = first_of_month(as_date(month))
    catalog = tables.model_catalog(spark, data_dir).where(F.col("model") == model)
    days = catalog.select("model", F.explode(F.sequence(
        F.lit(m0), F.lit(add_months(m0, 1) - dt.timedelta(days=1)))).alias("day"))
    files = claim_files(tables.file_manifest(spark, data_dir), catalog, model_dirs(catalog, days))
    out = files.where(F.col("collection") == collection).select(
        "model", "collection", "path", "file_date").dropDuplicates(["path"])
    if out.limit(1).count() == 0:
        raise FileNotFoundError(f"no files for {model} {collection} in {m0:%Y-%m}")
    return out


def collection_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claimed files per catalog collection ('ok' or 'empty') and unclaimed files per model."""
    catalog = tables.model_catalog(spark, data_dir)
    manifest = tables.file_manifest(spark, data_dir)
    days = manifest.select("model", F.col("file_date").alias("day")).distinct()
    claimed = claim_files(manifest, catalog, model_dirs(catalog, days))
    per = claimed.groupBy("model", "collection").agg(F.countDistinct("path").alias("n_files"))
    listed = catalog_collections(catalog)
    rows = listed.join(per, ["model", "collection"], "left").select(
        "model", "collection", F.coalesce("n_files", F.lit(0)).cast("long").alias("n_files"))
    rows = rows.withColumn("status", F.when(F.col("n_files") > 0, "ok").otherwise("empty"))
    models = catalog.select("model").distinct()
    unclaimed = (manifest.join(models, "model", "left_semi")
                 .join(claimed.select("path").distinct(), "path", "left_anti")
                 .groupBy("model").agg(F.count(F.lit(1)).alias("n_files")))
    unclaimed = models.join(unclaimed, "model", "left").select(
        "model", F.lit(None).cast("string").alias("collection"), F.lit("unclaimed").alias("status"),
        F.coalesce("n_files", F.lit(0)).cast("long").alias("n_files"))
    return rows.select("model", "collection", "status", "n_files").unionByName(unclaimed)


def _first_alias(name: Column, aliases: list[str]) -> Column:
    return F.when(name.isin(aliases), name)


def resolve_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each file's coordinate names resolved against the alias lists."""
    m = tables.file_manifest(spark, data_dir)
    lat = _first_alias(F.col("lat_name"), LAT_ALIASES)
    lev = _first_alias(F.col("lev_name"), LEVEL_ALIASES)
    tim = _first_alias(F.col("time_name"), TIME_ALIASES)
    return m.select("path", lat.alias("lat_source"), lev.alias("lev_source"),
                    tim.alias("time_source"), F.col("lev_name").isNotNull().alias("has_level"),
                    (lat.isNotNull() & tim.isNotNull()).alias("resolved"))


def describe_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header summary per file: variables, coordinate names, level and latitude axis."""
    m = tables.file_manifest(spark, data_dir)
    return m.select("path", "model", "n_vars", "lat_name", "lev_name", "time_name",
                    F.col("lev_name").isNotNull().alias("has_level"),
                    F.size("lat_axis").cast("int").alias("n_lat"),
                    F.get("lat_axis", 0).alias("lat_first"),
                    F.element_at("lat_axis", -1).alias("lat_last"),
                    (F.col("size_bytes") == 0).alias("truncated"))


def axis_order(axis: Column) -> tuple[Column, Column]:
    """('ascending' | 'descending' | 'invalid', pairs breaking the majority direction)."""
    n = F.size(axis)
    diffs = F.zip_with(F.slice(axis, 2, F.greatest(n - 1, F.lit(1))),
                       F.slice(axis, 1, F.greatest(n - 1, F.lit(1))), lambda a, b: a - b)
    diffs = F.when(n >= 2, diffs).otherwise(F.array().cast("array<double>"))
    up = F.size(F.filter(diffs, lambda x: x > 0))
    down = F.size(F.filter(diffs, lambda x: x < 0))
    flat = F.size(diffs) - up - down
    order = (F.when((n >= 2) & (up == F.size(diffs)), F.lit("ascending"))
             .when((n >= 2) & (down == F.size(diffs)), F.lit("descending"))
             .otherwise(F.lit("invalid")))
    return order, (F.least(up, down) + flat).cast("int")


def check_latitude_axis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every file's latitude axis as strictly ascending, strictly descending or invalid."""
    order, bad = axis_order(F.col("lat_axis"))
    return tables.file_manifest(spark, data_dir).select("path", order.alias("order"),
                                                        bad.alias("n_bad"))


def usable_axis(axis: Column) -> Column:
    """Whether an axis rises or falls strictly and has no missing element; never NULL."""
    order, _ = axis_order(axis)
    return F.coalesce((order != "invalid") & ~F.exists(axis, lambda x: x.isNull() | F.isnan(x)), F.lit(False))


def build_readiness(spark: SparkSession, data_dir: str, month="2024-02") -> DataFrame:
    """Days of a month for which a collection has no usable file, and its unusable files.

    One row per model, collection and longitude tile.  A file is unusable if it is empty or its latitude axis
    neither rises nor falls strictly.
    """
    m0 = first_of_month(as_date(month))
    last = add_months(m0, 1) - dt.timedelta(days=1)
    catalog, manifest = tables.model_catalog(spark, data_dir), tables.file_manifest(spark, data_dir)
    days = F.sequence(F.lit(m0), F.lit(last))
    claimed = claim_files(manifest.where(F.col("file_date").between(m0, last)), catalog,
                          model_dirs(catalog, catalog.select("model", F.explode(days).alias("day"))))
    sized, axis = F.coalesce(F.col("size_bytes") > 0, F.lit(False)), usable_axis(F.col("lat_axis"))
    files = claimed.dropDuplicates(["model", "collection", "path"]).groupBy("model", "collection", "tile").agg(
        F.count("*").alias("n_files"), F.count_if(~sized).alias("n_truncated"), F.count_if(~axis).alias("n_bad_axis"),
        F.collect_set(F.when(sized & axis, F.col("file_date"))).alias("found"))
    due = catalog_collections(catalog).join(manifest.select("model", "tile").distinct(), "model")
    none = F.lit(0).cast("long")
    return due.join(files, ["model", "collection", "tile"], "left").select(
        "model", "collection", "tile", *[F.coalesce(c, none).alias(c) for c in ("n_files", "n_truncated", "n_bad_axis")],
        F.array_except(days, F.coalesce("found", F.array().cast("array<date>"))).alias("missing_days"))


def exclude_invalid_axis(grid: DataFrame, manifest: DataFrame) -> DataFrame:
    """Drop grid rows decoded from files whose latitude axis is invalid."""
    bad = manifest.where(~usable_axis(F.col("lat_axis"))).select("path")
    return grid.join(small_side(bad), "path", "left_anti")


# ------------------------------------------------------------------ decoding grid files

GRID_CELL_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("variable", T.StringType()),
    T.StructField("time", T.TimestampType()), T.StructField("level", T.DoubleType()),
    T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType()),
    T.StructField("value", T.DoubleType()), T.StructField("scale_factor", T.DoubleType()),
])


def slab_batch(path: str, slab: Slab) -> pa.RecordBatch:
    """The cells of a slab as rows of ``GRID_CELL_SCHEMA``."""
    n = len(slab.value)
    same = lambda value, kind: pa.repeat(pa.scalar(value, kind), n)
    return pa.RecordBatch.from_arrays([
        same(path, pa.string()), same(slab.variable, pa.string()), pa.array(slab.time, pa.timestamp("us", tz="UTC")),
        pa.array(slab.level, mask=np.isnan(slab.level)), pa.array(slab.lat), pa.array(slab.lon), pa.array(slab.value),
        same(slab.scale_factor, pa.float64())], names=GRID_CELL_SCHEMA.fieldNames())


def _decode_files(variables: list[str] | None, decoder: Callable):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                path, content, lat, time, level = (column[i].as_py() for column in batch.columns)
                try:
                    names = {"lat": lat, "time": time, "level": level}
                    for slab in decoder(io.BytesIO(content or b""), names, variables):
                        yield slab_batch(path, slab)
                except gridfile.DAMAGE:
                    log.warning("cannot decode %s", path)
    return run


for _module in (__name__, gridfile.__name__):
    cloudpickle.register_pickle_by_value(__import__(_module, fromlist=["_"]))


def scan_grid(files: DataFrame, manifest: DataFrame, variables: list[str] | None = None,
              decoder: Callable[..., Iterator[Slab]] = npz_slabs) -> DataFrame:
    """Decode grid files into one row per cell, in parallel on the executors.

    ``files`` has ``path`` and ``content``, from a stored table or Spark's ``binaryFile`` source;
    ``manifest`` names each file's coordinates.  Cells leave a task in slabs of bounded size, whatever the size
    of the file.  With ``variables``, only the data of those is unpacked.  ``decoder`` reads another format: it gets
    an open file, the names of the coordinates and ``variables``, and yields slabs.

    Files without variables are no grid files and are passed over, and damaged ones
    are named in the log.  Level is NULL for 2-D variables and missing cells are NaN.
    ``scale_factor`` is the step of packed values, 0 for others.
    """
    named = manifest.where("n_vars > 0").select("path", "lat_name", "time_name", "lev_name")
    return files.select("path", "content").join(named, "path").mapInArrow(
        _decode_files(variables, decoder), GRID_CELL_SCHEMA)


def archived_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cell of the archived grid files."""
    files = spark.read.parquet(tables.table_location(data_dir, "grid_files"))
    return scan_grid(files, tables.file_manifest(spark, data_dir))


# ------------------------------------------------------------------ what files say about themselves

HEADER_SCHEMA = ("path string, variable string, readable boolean, n_vars int, level_name string, n_time int, n_level int, "
                 "n_lat int, n_lon int, packed boolean, lat_name string, lev_name string, time_name string, lat_axis array<double>")


def _read_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    columns = [part.split()[0] for part in HEADER_SCHEMA.split(", ")]
    kinds = {"path": pa.string(), "variable": pa.string(), "readable": pa.bool_(), "packed": pa.bool_(),
             "level_name": pa.string(), "lat_name": pa.string(), "lev_name": pa.string(), "time_name": pa.string(),
             "lat_axis": pa.list_(pa.float64())}
    schema = pa.schema([(c, kinds.get(c, pa.int32())) for c in columns])
    for batch in batches:
        for path, content in zip(*batch.columns):
            rows = []
            try:
                file = GridFile(io.BytesIO(content.as_py() or b""))
                if not file.is_whole():
                    raise ValueError("a member is damaged")
                names = file.names
                for variable in file.variables:
                    shape = file.shapes[variable]
                    levels = shape[1] if len(shape) == 4 else None
                    rows.append({
                        "path": path.as_py(), "variable": variable, "readable": True, "n_vars": len(file.variables),
                        "level_name": names["level"] if levels is not None else None, "n_time": shape[0],
                        "n_level": levels, "n_lat": shape[-2], "n_lon": shape[-1],
                        "packed": any(f"{variable}:{a}" in file.shapes for a in ("scale_factor", "add_offset")),
                        "lat_name": names["lat"], "lev_name": names["level"], "time_name": names["time"],
                        "lat_axis": file.array(names["lat"]).astype(float)})
            except (*gridfile.DAMAGE, IndexError):
                rows = [{"path": path.as_py(), "readable": False}]
            yield pa.RecordBatch.from_pylist(rows, schema=schema)


def file_headers(files: DataFrame) -> DataFrame:
    """Each variable of ``files`` (``path``, ``content``) with its dimensions, without decoding any data.

    A file without variables gives no row, and one that is no complete archive a row with ``readable`` false.
    """
    return files.select("path", "content").mapInArrow(_read_headers, HEADER_SCHEMA)


def listing_differences(headers: DataFrame, manifest: DataFrame) -> DataFrame:
    """``headers`` with ``differs``: what ``manifest`` states otherwise about the file, NULL if it does not list it."""
    facts = ["n_vars", "lat_name", "lev_name", "time_name", "lat_axis"]
    listed = manifest.select("path", F.lit(True).alias("_listed"), *[F.col(c).alias(f"_{c}") for c in facts])
    wrong = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_{c}")), F.lit(c)) for c in facts]))
    return headers.join(listed, "path", "left").withColumn(
        "differs", F.when(F.col("readable") & F.col("_listed"), wrong))


def describe_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every variable of the archived files with its dimensions, and where the file listing says otherwise."""
    stored = spark.read.parquet(tables.table_location(data_dir, "grid_files"))
    return listing_differences(file_headers(stored), tables.file_manifest(spark, data_dir)).select(
        "path", "variable", "readable", "n_vars", "level_name", "n_time", "n_level", "n_lat", "n_lon", "packed", "differs")
