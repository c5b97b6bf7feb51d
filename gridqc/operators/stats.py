"""Exact statistics per slice: moments, histograms and exact quantiles."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridqc.operators.sizing import join_on_keys, small_side
from gridqc.session import table_path
from gridqc.sinks import delete_own_path

# Groups (or narrowed value ranges) with at most this many values are ranked
# directly with a window; larger ones are narrowed by histogram passes first.
EXACT_RANK_ROWS = 200_000
HISTOGRAM_BINS = 4096


def slice_moments(df: DataFrame, keys: list[str], value: str = "value",
                  finite: str = "_finite") -> DataFrame:
    """Count, mean, population standard deviation, min and max of finite values."""
    v = F.when(F.col(finite), F.col(value))
    return df.groupBy(*keys).agg(
        F.count(v).alias("n"), F.avg(v).alias("mean"), F.stddev_pop(v).alias("std"),
        F.min(v).alias("vmin"), F.max(v).alias("vmax"))


def histogram(df: DataFrame, keys: list[str], bins: int = 100, value: str = "value",
              also: dict[str, Column] | None = None) -> DataFrame:
    """Counts in ``bins`` equal-width bins from each group's min to max.

    Follows NumPy: the last bin is closed at the maximum, and a constant
    group's range is widened by 0.5 each way.  Empty bins are listed with a
    zero count.  ``df`` holds finite values only.  ``also`` names conditions on
    its rows whose matches are counted per bin too.
    """
    also = also or {}
    bounds = (df.groupBy(*keys).agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"),
                                    F.count(F.lit(1)).alias("n"))
              .withColumn("lo", F.when(F.col("_lo") == F.col("_hi"), F.col("_lo") - 0.5)
                          .otherwise(F.col("_lo")))
              .withColumn("hi", F.when(F.col("_lo") == F.col("_hi"), F.col("_hi") + 0.5)
                          .otherwise(F.col("_hi")))
              .drop("_lo", "_hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(bins)
    guess = F.least(F.floor((F.col(value) - F.col("lo")) / width).cast("int") + 1, F.lit(bins))
    # Division may round across an edge; the edges themselves decide.
    below = F.col(value) < F.col("lo") + (F.col("bin") - 1) * width
    above = (F.col("bin") < bins) & (F.col(value) >= F.col("lo") + F.col("bin") * width)
    with_b = (join_on_keys(df, small_side(bounds), keys, "inner").withColumn("bin", guess)
              .withColumn("bin", F.col("bin") - below.cast("int") + above.cast("int")))
    counts = with_b.groupBy(*keys, "bin").agg(
        F.count(F.lit(1)).alias("count"), *[F.count_if(test).alias(name) for name, test in also.items()])
    all_bins = bounds.select(*keys, "lo", "hi", "n",
                             F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = join_on_keys(all_bins, counts, keys + ["bin"], "left")
    w = (F.col("hi") - F.col("lo")) / F.lit(bins)
    return out.select(*keys, "bin",
                      (F.col("lo") + (F.col("bin") - 1) * w).alias("bin_lo"),
                      F.when(F.col("bin") == bins, F.col("hi"))
                      .otherwise(F.col("lo") + F.col("bin") * w).alias("bin_hi"),
                      *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("count", *also)],
                      "n")


def exact_quantiles(df: DataFrame, keys: list[str], probs, value: str = "value",
                    max_rank_rows: int = EXACT_RANK_ROWS, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Exact quantiles per group: linear between order statistics at rank (n-1)p.

    ``probs`` is a list of probabilities, or a DataFrame of (keys, p) rows
    giving each group its own probabilities.  Distributed selection: each needed order statistic
    starts with the group's [min, max] range; while a range holds more than
    ``max_rank_rows`` values it is narrowed by a histogram pass (one scan,
    counts per bin only), and the final small ranges are ranked with a
    window.  No task ever holds a whole large group.  ``df`` holds finite
    values only.  Returns keys, p, n, value.
    """
    vals = df.select(*keys, F.col(value).alias("_v")).persist(StorageLevel.MEMORY_AND_DISK)
    stats = vals.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.min("_v").alias("_mn"),
                                    F.max("_v").alias("_mx"))
    if isinstance(probs, DataFrame):
        # Per-group probabilities: a (keys, p) table.
        per_group = join_on_keys(stats, probs.select(*keys, "p").distinct(), keys)
    else:
        p_arr = F.array(*[F.lit(float(p)) for p in probs])
        per_group = stats.select(*keys, "n", "_mn", "_mx", F.explode(p_arr).alias("p"))
    targets = (per_group.select(*keys, "n", "_mn", "_mx", "p")
               .withColumn("_pos", (F.col("n") - 1) * F.col("p"))
               .withColumn("_r0", F.floor("_pos").cast("long"))
               .withColumn("_r1", F.least(F.col("_r0") + 1, F.col("n") - 1))
               .withColumn("_frac", F.col("_pos") - F.col("_r0")))
    need = (targets.select(*keys, "n", "_mn", "_mx", F.explode(F.array("_r0", "_r1")).alias("rank"))
            .distinct()
            .select(*keys, "rank", F.col("_mn").alias("lo"), F.col("_mx").alias("hi"),
                    F.lit(0).cast("long").alias("below"), F.col("n").alias("inside")))
    # Each pass starts from a written table, so plans stay short and a lost executor costs one pass.
    spark, root, step = df.sparkSession, table_path(df.sparkSession, f"selection/{uuid.uuid4().hex}"), 0

    def written(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{root}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{root}/{name}")

    state = written(need, "0")
    while True:
        wide = state.where((F.col("inside") > max_rank_rows) & (F.col("lo") < F.col("hi")))
        if wide.limit(1).count() == 0:
            break
        settled = state.where(~((F.col("inside") > max_rank_rows) & (F.col("lo") < F.col("hi"))))
        ranges = wide.select(*keys, "lo", "hi").distinct()
        inr = join_on_keys(vals, small_side(ranges), keys, "inner").where(
            F.col("_v").between(F.col("lo"), F.col("hi")))
        width = (F.col("hi") - F.col("lo")) / F.lit(bins)
        hist = (inr.withColumn("_bin", F.least(F.floor((F.col("_v") - F.col("lo")) / width)
                                               .cast("int"), F.lit(bins - 1)))
                .groupBy(*keys, "lo", "hi", "_bin")
                .agg(F.count(F.lit(1)).alias("_c"), F.min("_v").alias("_bmin"),
                     F.max("_v").alias("_bmax")))
        wcum = Window.partitionBy(*keys, "lo", "hi").orderBy("_bin").rowsBetween(
            Window.unboundedPreceding, -1)
        hist = hist.withColumn("_before", F.coalesce(F.sum("_c").over(wcum), F.lit(0)))
        moved = join_on_keys(wide, hist, keys + ["lo", "hi"], "inner", null_safe=("level",)).where(
            (F.col("rank") >= F.col("below") + F.col("_before"))
            & (F.col("rank") < F.col("below") + F.col("_before") + F.col("_c")))
        moved = moved.select(*keys, "rank", F.col("_bmin").alias("lo"), F.col("_bmax").alias("hi"),
                             (F.col("below") + F.col("_before")).alias("below"),
                             F.col("_c").alias("inside"))
        step += 1
        state = written(settled.unionByName(moved), str(step))
    # Ranges that collapsed to one value need no ranking.
    const = state.where(F.col("lo") == F.col("hi")).select(*keys, "rank", F.col("lo").alias("_x"))
    open_ = state.where(F.col("lo") < F.col("hi"))
    ranges = open_.select(*keys, "lo", "hi", "below").distinct()
    gathered = join_on_keys(vals, small_side(ranges), keys, "inner").where(
        F.col("_v").between(F.col("lo"), F.col("hi")))
    wr = Window.partitionBy(*keys, "lo", "hi", "below").orderBy("_v")
    ranked = gathered.withColumn("_local", F.row_number().over(wr) - 1 + F.col("below"))
    picked = join_on_keys(ranked, open_.select(*keys, "lo", "hi", "below", "rank"),
                          keys + ["lo", "hi", "below"], "inner").where(
        F.col("_local") == F.col("rank")).select(*keys, "rank", F.col("_v").alias("_x"))
    order_stats = picked.unionByName(const)
    t = targets.select(*keys, "n", "p", "_r0", "_r1", "_frac")
    x0 = order_stats.withColumnRenamed("rank", "_r0").withColumnRenamed("_x", "_x0")
    x1 = order_stats.withColumnRenamed("rank", "_r1").withColumnRenamed("_x", "_x1")
    out = join_on_keys(join_on_keys(t, x0, keys + ["_r0"], "left"), x1, keys + ["_r1"], "left")
    val = F.when(F.col("_x0") == F.col("_x1"), F.col("_x0")).otherwise(
        F.col("_x0") + (F.col("_x1") - F.col("_x0")) * F.col("_frac"))
    # The result (groups x probabilities) is small; once it is written, the cached
    # values and search state, which grow with the data, can be released.
    result = written(out.select(*keys, "p", "n", val.alias("value")), "result")
    for i in range(step + 1):
        delete_own_path(spark, f"{root}/{i}")
    vals.unpersist()
    return result
