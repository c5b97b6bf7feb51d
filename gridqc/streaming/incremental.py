"""Incremental maintenance of daily digests and daily violation counts.

Grid rows arrive as a file stream, in any batch sizes and with late rows.
Each micro-batch is landed under its batch id (so a replayed batch
overwrites itself), and then every (model, day) the batch touched is
recomputed from all rows landed for that day.  Copies of a cell resolve by
``ingested_at`` whenever they arrive, a day's result is always exact, and a
restart from the checkpoint resumes where the last committed batch ended.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridqc.functions.keys import KEY
from gridqc.functions.time import REFERENCE_OFFSETS, add_months, utc_date, utc_month
from gridqc.operators.checks import baselines_of_months, count_violations, fences_by_data_month
from gridqc.operators.sizing import small_side
from gridqc.plans.baselines import (BASELINE_KEY, DIGEST_PARTITIONS, baseline_store, month_of_days,
                                    slice_digests, to_baselines)
from gridqc.plans.prepare import slice_cells
from gridqc.schemas import DIGEST_SCHEMA
from gridqc.session import data_tag, table_path
from gridqc.sinks import VersionedTable, replace_in_scope, replace_partitions
from gridqc.sources import tables
from pyspark.sql import types as T

VIOLATION_DAY_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()), T.StructField("day", T.DateType()),
    T.StructField("reference_month", T.DateType()),
    T.StructField("collection", T.StringType()), T.StructField("variable", T.StringType()),
    T.StructField("level", T.DoubleType()), T.StructField("stratum", T.StringType()),
    T.StructField("n_finite", T.LongType()), T.StructField("no_of_violations_left", T.LongType()),
    T.StructField("no_of_violations_right", T.LongType()),
    T.StructField("fence_low", T.DoubleType()), T.StructField("fence_high", T.DoubleType()),
])


# Landed rows that a task sorts by day, on average.
LANDED_TASK_ROWS = 500_000


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def grid_stream(spark: SparkSession, source: str) -> DataFrame:
    """Stream of landed grid rows from a Parquet folder (or a single Parquet file)."""
    schema = spark.read.parquet(source).schema
    path = f"{source}*" if _is_file(spark, source) else source
    return spark.readStream.schema(schema).parquet(path)


def _state_root(spark: SparkSession, name: str, source: str) -> str:
    tag = data_tag(source)
    return table_path(spark, f"streams/{name}/{tag}")


def land(batch: DataFrame, batch_id: int, landing: str) -> DataFrame:
    """Land a micro-batch under (day, batch id); return the (model, day) pairs it touched.

    Each task sorts its rows by day, so rows are first counted and dealt out to as many tasks as
    their number asks for; by day and variable, so that a day becomes a few files.
    """
    rows = batch.withColumn("day", utc_date(F.col("time"))).withColumn("batch", F.lit(batch_id))
    tasks = batch.count() // LANDED_TASK_ROWS + 1
    replace_partitions(rows.repartition(tasks, "day", "variable"), landing, ["day", "batch"], gather=False)
    landed = batch.sparkSession.read.schema(rows.schema).parquet(landing)
    return landed.where(F.col("batch") == batch_id).select("model", "day").distinct()


def landed_rows(spark: SparkSession, landing: str, touched: DataFrame) -> DataFrame:
    """All landed rows of the touched (model, day) pairs, across every batch."""
    rows = spark.read.parquet(landing)
    return rows.join(small_side(touched), ["model", "day"], "left_semi").drop("day", "batch")


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool = True):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now \
        else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def streamed_digests(spark: SparkSession, root: str) -> DataFrame:
    """Daily digests that the stream with its state under ``root`` has stored."""
    return VersionedTable(spark, f"{root}/digests", DIGEST_SCHEMA, tuple(DIGEST_PARTITIONS)).read()


def streamed_violations(spark: SparkSession, root: str) -> DataFrame:
    """Daily violation counts that the stream with its state under ``root`` has stored."""
    return VersionedTable(spark, f"{root}/violations", VIOLATION_DAY_SCHEMA, ("model", "day")).read()


def stream_digests_to(spark: SparkSession, source: str, catalog: DataFrame, strata: DataFrame,
                      root: str, baselines: DataFrame | None = None, data_dir: str | None = None,
                      available_now: bool = True):
    """Run the digest stream from ``source`` with all state under ``root``.

    Keeps the table that :func:`streamed_digests` reads (day-cadence models, by model and day)
    and, with a ``data_dir`` whose baselines seed a store, republishes the months touched.
    """
    landing, out = f"{root}/landing", f"{root}/digests"

    def handle(batch: DataFrame, batch_id: int) -> None:
        touched = land(batch, batch_id, landing)
        rows = landed_rows(spark, landing, touched)
        digests = slice_digests(rows, catalog, strata, "day", cadence="day")
        replace_in_scope(spark, digests, out, DIGEST_SCHEMA, DIGEST_PARTITIONS,
                         touched.withColumnRenamed("day", "period"))
        if data_dir is not None:
            months = touched.select("model", F.trunc("day", "month").alias("period")).distinct()
            stored = streamed_digests(spark, root)
            month_rows = stored.withColumn("_m", F.trunc("period", "month")).join(
                small_side(months.withColumnRenamed("period", "_m")), ["model", "_m"], "left_semi")
            monthly = month_of_days(month_rows.drop("_m").withColumn("tile", F.lit(0).cast("long")))
            baseline_store(spark, data_dir, "stream").upsert(to_baselines(monthly), BASELINE_KEY)

    return _run(grid_stream(spark, source), handle, f"{root}/checkpoint", available_now)


def stream_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep daily digests current from a stream of grid rows; return the stored digests."""
    source = tables.table_location(data_dir, "grid_values")
    root = _state_root(spark, "digests", source)
    stream_digests_to(spark, source, tables.model_catalog(spark, data_dir),
                      tables.lat_strata(spark, data_dir), root, data_dir=data_dir)
    return streamed_digests(spark, root)


def daily_violations(rows: DataFrame, catalog: DataFrame, strata: DataFrame,
                     baselines: DataFrame) -> DataFrame:
    """Violation counts per model, UTC day, reference month and slice (any cadence)."""
    cells = slice_cells(rows, catalog, strata, period_rule="day",
                        extra={"data_month": utc_month(F.col("time"))})
    counted = count_violations(cells, fences_by_data_month(baselines),
                               ["model", "period", "data_month"] + KEY)
    return counted.select(F.col("model"), F.col("period").alias("day"), "reference_month", *KEY,
                          "n_finite", "no_of_violations_left", "no_of_violations_right",
                          "fence_low", "fence_high")


def stream_violations_to(spark: SparkSession, source: str, catalog: DataFrame,
                         strata: DataFrame, baselines: DataFrame, root: str,
                         available_now: bool = True):
    landing, out = f"{root}/landing", f"{root}/violations"

    def handle(batch: DataFrame, batch_id: int) -> None:
        touched = land(batch, batch_id, landing)
        rows = landed_rows(spark, landing, touched)
        months = [r.m for r in touched.select(F.trunc("day", "month").alias("m")).distinct().collect()]
        history = baselines_of_months(baselines, {add_months(m, -k) for m in months if m for k in REFERENCE_OFFSETS})
        replace_in_scope(spark, daily_violations(rows, catalog, strata, history), out, VIOLATION_DAY_SCHEMA,
                         ["model", "day"], touched)

    return _run(grid_stream(spark, source), handle, f"{root}/checkpoint", available_now)


def stream_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily violation counts kept current from a stream of grid rows; return them."""
    source = tables.table_location(data_dir, "grid_values")
    root = _state_root(spark, "violations", source)
    stream_violations_to(spark, source, tables.model_catalog(spark, data_dir),
                         tables.lat_strata(spark, data_dir), tables.baselines(spark, data_dir),
                         root)
    return streamed_violations(spark, root)
