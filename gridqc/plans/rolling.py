"""Digests of any run of days from a stored tree, and checks of each day against the days before it.

The tree holds digests of 1, 2, 4, ... days, each starting at a multiple of its length.  Any run of days is the
union of a few of them, and a day that changes touches only one digest of each length.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridqc.functions.keys import KEY, slice_id
from gridqc.functions.predicates import is_finite
from gridqc.functions.quantiles import fence_columns, grid_literal, with_digest_quantiles
from gridqc.operators.sizing import join_on_keys, small_side
from gridqc.operators.tdigest import CENTROIDS, digest_values, merge_digests
from gridqc.plans.prepare import slice_cells
from gridqc.session import data_tag, table_path
from gridqc.sinks import VersionedTable, replace_in_scope, store_result
from gridqc.sources import tables

SLICE = ["model", *KEY]
HISTORY_DAYS = 30
LONGEST_NODE = 16
# Centroids of a stored digest: more than in a final one, as several are merged again for each run of days.
NODE_CENTROIDS = 2000

NODE_SCHEMA = T.StructType([
    *[T.StructField(c, T.DoubleType() if c == "level" else T.StringType()) for c in SLICE],
    T.StructField("n_days", T.IntegerType()), T.StructField("first_day", T.DateType()),
    T.StructField("compression", T.IntegerType()),
    *[T.StructField(c, T.DoubleType()) for c in ("total_weight", "vmin", "vmax")], T.StructField("centroids", CENTROIDS)])

RECENT_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()), T.StructField("period", T.DateType()), T.StructField("id_string", T.StringType()),
    *[T.StructField(c, T.DoubleType() if c == "level" else T.StringType()) for c in KEY],
    T.StructField("n_days", T.IntegerType()), T.StructField("history_weight", T.DoubleType()),
    *[T.StructField(c, T.LongType()) for c in ("n_finite", "no_of_violations_left", "no_of_violations_right",
                                               "no_of_total_violations")],
    T.StructField("fence_low", T.DoubleType()), T.StructField("fence_high", T.DoubleType()),
    T.StructField("quantiles", T.ArrayType(T.DoubleType()))])


def digest_tree(spark: SparkSession, path: str) -> VersionedTable:
    """The stored tree at ``path``, one partition for each run of days."""
    return VersionedTable(spark, path, NODE_SCHEMA, ("n_days", "first_day"))


def _node_start(day: str, length: int) -> str:
    return f"date_from_unix_date(CAST(floor(unix_date({day}) / {length}) * {length} AS INT))"


def update_tree(tree: VersionedTable, cells: DataFrame, longest: int = LONGEST_NODE) -> None:
    """Digest ``cells`` by day and renew what the tree holds of these days, and of runs with one of them.

    ``cells`` has the slice columns, ``period`` (a date) and ``value``, with all cells of each day it has any of.
    A day without finite values loses its digest.
    """
    days = cells.select(F.lit(1).alias("n_days"), F.col("period").alias("first_day")).distinct().collect()
    touched = cells.sparkSession.createDataFrame(days, "n_days int, first_day date")  # one row for each day
    digests = digest_values(cells.where(is_finite(F.col("value"))), [*SLICE, "period"], compression=NODE_CENTROIDS)
    # Gathered by day, so that each run of days becomes one file.
    tree.publish(digests.withColumnRenamed("period", "first_day").withColumn("n_days", F.lit(1)).repartition("first_day"),
                 touched)
    length = 2
    while length <= longest:
        start = F.expr(_node_start("first_day", length)).alias("first_day")
        touched = touched.select(F.lit(length).alias("n_days"), start).distinct()
        halves = tree.read().where(F.col("n_days") == length // 2).withColumn("first_day", start).drop("n_days")
        halves = halves.join(F.broadcast(touched), "first_day", "left_semi")
        merged = merge_digests(halves, [*SLICE, "first_day"], NODE_CENTROIDS)
        tree.publish(merged.withColumn("n_days", F.lit(length)).repartition("first_day"), touched)
        length *= 2


def nodes_of_range(first: dt.date, last: dt.date, longest: int = LONGEST_NODE) -> list[tuple[int, dt.date]]:
    """(length, first day) of the tree's runs that make up the days from ``first`` up to ``last``, itself excluded."""
    epoch = dt.date(1970, 1, 1)
    at, end, found = (first - epoch).days, (last - epoch).days, []
    while at < end:
        length = longest
        while at % length or at + length > end:
            length //= 2
        found.append((length, epoch + dt.timedelta(days=at)))
        at += length
    return found


def digests_before(tree: VersionedTable, periods: list[dt.date], days: int = HISTORY_DAYS,
                   longest: int = LONGEST_NODE) -> DataFrame:
    """For each of ``periods``, one digest for each slice over the ``days`` days before it."""
    runs = [(p, *node) for p in periods for node in nodes_of_range(p - dt.timedelta(days=days), p, longest)]
    wanted = F.broadcast(tree.spark.createDataFrame(runs, "period date, n_days int, first_day date"))
    return merge_digests(tree.read().join(wanted, ["n_days", "first_day"]), [*SLICE, "period"])


def check_recent_history(spark: SparkSession, data_dir: str, days: int = HISTORY_DAYS) -> DataFrame:
    """Check every day of the day-cadence models against the ``days`` calendar days before it.

    Models without baselines of last year can be checked this way.  A slice is reported on each day on which it has
    cells, missing ones included, if any of the days before has a finite value.  The report is stored by model and day.
    """
    cells = slice_cells(tables.grid_values(spark, data_dir), tables.model_catalog(spark, data_dir),
                        tables.lat_strata(spark, data_dir), period_rule="day", cadence="day")
    # Stored, as the days, their digests and the counts are all read from it.
    cells = store_result(cells.select(*SLICE, "period", "value"), data_dir, "recent_cells")
    tree = digest_tree(spark, table_path(spark, f"digest_tree/{data_tag(data_dir)}"))
    update_tree(tree, cells)

    periods = [row["period"] for row in cells.select("period").distinct().collect()]  # one row for each day
    # Stored, as the fences and the report both read it.
    history = store_result(with_digest_quantiles(digests_before(tree, periods, days), out="quantiles").select(
        *SLICE, "period", "quantiles"), data_dir, "recent_quantiles")
    low, high = fence_columns(F.col("quantiles"), grid_literal())
    fences = history.select(*SLICE, "period", low.alias("fence_low"), high.alias("fence_high"), "quantiles")

    value, key = F.col("value"), [*SLICE, "period"]
    finite = is_finite(value)
    judged = join_on_keys(cells, small_side(fences.drop("quantiles")), key, "left")
    counted = judged.groupBy(*key).agg(
        F.count_if(finite).alias("n_finite"),
        F.count_if(finite & (value < F.col("fence_low"))).alias("no_of_violations_left"),
        F.count_if(finite & (value > F.col("fence_high"))).alias("no_of_violations_right"))
    before = Window.partitionBy(*SLICE).orderBy(F.unix_date("period")).rangeBetween(-days, -1)
    counted = counted.withColumns({
        "n_days": F.count_if(F.col("n_finite") > 0).over(before).cast("int"),
        "history_weight": F.sum("n_finite").over(before).cast("double"),
        "no_of_total_violations": F.col("no_of_violations_left") + F.col("no_of_violations_right"),
        "id_string": slice_id()})
    report = join_on_keys(counted.where("n_days > 0"), fences, key).select(*RECENT_SCHEMA.fieldNames())
    scope = tables.model_catalog(spark, data_dir).where("cadence = 'day'").select(
        "model", F.explode(F.array(*[F.lit(p) for p in periods]).cast("array<date>")).alias("period"))
    return replace_in_scope(spark, report, table_path(spark, f"recent_history/{data_tag(data_dir)}"), RECENT_SCHEMA,
                            ["model", "period"], scope)
