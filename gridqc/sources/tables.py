"""Read the stored tables a gridqc deployment keeps under one data folder.

Every reader takes the folder as an argument.  Filters on ``time`` are
applied right at the scan so Parquet row-group statistics prune the read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridqc.functions.time import add_months, as_date, first_of_month, utc_bounds
from gridqc.sinks import VersionedTable

GRID_COLUMNS = ["path", "model", "collection", "variable", "units", "time", "level",
                "lat", "lon", "value", "ingested_at"]


def table_location(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_location(data_dir, name))


def grid_values(spark: SparkSession, data_dir: str, start: dt.date | None = None,
                end: dt.date | None = None, columns: list[str] | None = None) -> DataFrame:
    """Landed grid cells, optionally limited to valid times in [start, end)."""
    df = read_table(spark, data_dir, "grid_values")
    if start is not None or end is not None:
        lo, hi = utc_bounds(start or dt.date(1, 1, 1), end or dt.date(9999, 12, 31))
        if start is not None:
            df = df.where(F.col("time") >= F.lit(lo))
        if end is not None:
            df = df.where(F.col("time") < F.lit(hi))
    return df.select(*(columns or GRID_COLUMNS))


def model_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_catalog")


def checked_values(spark: SparkSession, data_dir: str, date) -> DataFrame:
    """Landed grid cells that a check of ``date`` reads.

    Those of its UTC day, and for models that are not checked by the day those of its whole
    month.  The catalog has one row per model; naming these models in the filter lets the Parquet
    reader skip the other days.
    """
    d = as_date(date)
    m0 = first_of_month(d)
    monthly = [r.model for r in model_catalog(spark, data_dir)
               .where("model IS NOT NULL AND NOT cadence <=> 'day'").select("model").distinct().collect()]
    lo, hi = utc_bounds(d, d + dt.timedelta(days=1))
    due = (F.col("time") >= F.lit(lo)) & (F.col("time") < F.lit(hi))
    return grid_values(spark, data_dir, m0, add_months(m0, 1)).where(
        due | F.col("model").isin(monthly) if monthly else due)


def lat_strata(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lat_strata")


def baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "baselines")


def day_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "day_digests")


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "file_manifest")


def legacy_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "legacy_centroids")


def var_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "var_constraints")


def read_digests(spark: SparkSession, path: str, schema, model: str | None = None,
                 start: dt.date | None = None, end: dt.date | None = None,
                 require: bool = True) -> DataFrame:
    """Stored digests of periods in [start, end), unusable entries dropped.

    ``path`` is a digest table partitioned by model and period (as the
    digest jobs write it); the model and period filters prune partitions at
    the scan.  Entries with NULL or empty centroids are dropped.  With
    ``require`` a range that holds no digest at all raises
    ``FileNotFoundError`` instead of returning nothing.
    """
    df = VersionedTable(spark, path, schema, ("model", "period")).read()
    if model is not None:
        df = df.where(F.col("model") == model)
    if start is not None:
        df = df.where(F.col("period") >= F.lit(start))
    if end is not None:
        df = df.where(F.col("period") < F.lit(end))
    if require and df.limit(1).count() == 0:
        raise FileNotFoundError(f"no stored digests for {model or 'any model'} in [{start}, {end})")
    return df.where(F.col("centroids").isNotNull() & (F.size("centroids") > 0))


def read_digest_files(spark: SparkSession, root: str, schema) -> DataFrame:
    """Digests of all Parquet files anywhere below the folder ``root``, read with ``schema``.

    A damaged file gives the rows in front of the damage, or none; :func:`digest_file_report` names it.
    """
    return (spark.read.schema(schema).option("recursiveFileLookup", True).option("ignoreCorruptFiles", True)
            .parquet(root))


def digest_file_report(spark: SparkSession, root: str, schema) -> DataFrame:
    """What can be read of each file below the folder ``root``.

    Returns ``file``, ``bytes``, ``n_rows`` (as the file itself counts them), ``n_read``, ``fingerprint`` (equal for
    files with equal rows) and ``status``: ``ok``, ``partial``, or ``unreadable`` for a file that gives no row.  An
    intact file without rows is ``unreadable`` too.
    """
    name = F.col("_metadata.file_path").alias("file")
    listed = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
              .select(name, F.col("_metadata.file_size").alias("bytes")))
    digests = read_digest_files(spark, root, schema)
    # Without columns, rows are counted from the files' footers.
    stated = digests.select(name).groupBy("file").agg(F.count("*").alias("n_rows"))
    read = digests.select(name, F.xxhash64(*digests.columns).alias("row")).groupBy("file").agg(
        F.count("*").alias("n_read"), F.bit_xor("row").alias("fingerprint"))
    found = listed.join(stated, "file", "left").join(read, "file", "left").fillna(0, ["n_rows", "n_read"])
    status = (F.when(F.col("n_read") == 0, "unreadable").when(F.col("n_read") < F.col("n_rows"), "partial").otherwise("ok"))
    return found.select("file", "bytes", "n_rows", "n_read", "fingerprint", status.alias("status"))
