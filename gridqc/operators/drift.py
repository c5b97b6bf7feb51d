"""Distribution drift of current values against a stored baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridqc.functions.quantiles import nearest_quantile
from gridqc.operators.sizing import join_on_keys, small_side
from gridqc.operators.stats import exact_quantiles

DECILES = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]
SHARE_FLOOR = 1e-6


def centroid_std(centroids) -> "F.Column":
    """Population standard deviation of centroids taken as weighted points."""
    w = F.aggregate(centroids, F.lit(0.0), lambda a, c: a + c.getField("weight"))
    mw = F.aggregate(centroids, F.lit(0.0), lambda a, c: a + c.getField("weight") * c.getField("mean"))
    mu = F.try_divide(mw, w)
    ss = F.aggregate(centroids, F.lit(0.0),
                     lambda a, c: a + c.getField("weight") * (c.getField("mean") - mu)
                     * (c.getField("mean") - mu))
    return F.sqrt(F.try_divide(ss, w))


def wasserstein(current: DataFrame, baseline: DataFrame, keys: list[str]) -> DataFrame:
    """Area between the exact current quantile curve and the baseline's stored curve.

    ``current`` holds finite values per key; ``baseline`` one row per key
    with ``quantiles``, ``quantile_list`` and ``centroids``.  The exact
    quantiles are taken at the baseline's own probabilities, absolute
    differences are integrated with the trapezoid rule over the uneven grid,
    and the distance is also divided by the baseline's spread.
    """
    pts = baseline.select(*keys, F.inline(F.arrays_zip(F.col("quantile_list").alias("p"),
                                                       F.col("quantiles").alias("b"))))
    pts = pts.where(F.col("p").isNotNull())
    cur = exact_quantiles(current, keys, pts.select(*keys, "p"))
    j = join_on_keys(cur, pts, keys + ["p"]).withColumn("_d", F.abs(F.col("value") - F.col("b")))
    w = Window.partitionBy(*keys).orderBy("p")
    seg = (F.lead("p").over(w) - F.col("p")) * (F.lead("_d").over(w) + F.col("_d")) / 2
    dist = j.withColumn("_seg", seg).groupBy(*keys).agg(
        F.max("n").alias("n"), F.sum("_seg").alias("distance"))
    std = baseline.select(*keys, centroid_std(F.col("centroids")).alias("baseline_std"))
    out = join_on_keys(dist, std, keys)
    return out.select(*keys, "n", F.coalesce("distance", F.lit(0.0)).alias("distance"),
                      "baseline_std",
                      F.when(F.col("baseline_std") != 0,
                             F.col("distance") / F.col("baseline_std")).alias("scaled"))


def psi(current: DataFrame, baseline: DataFrame, keys: list[str], threshold: float = 1.5,
        probs=DECILES) -> DataFrame:
    """Population stability index of current values over the baseline's decile bins.

    Edges are the distinct stored values at the decile probabilities (nearest
    stored probability, the smallest probability for a repeated value).  A
    value's bin is the number of edges strictly below it.  Shares are floored
    at 1e-6; ``psi = sum((a - e) * ln(a / e))`` and ``drifted = psi > threshold``.
    """
    q = baseline.select(*keys, F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("p"),
                        "quantiles", "quantile_list")
    q = q.select(*keys, "p", nearest_quantile(F.col("quantiles"), F.col("quantile_list"),
                                              F.col("p")).alias("v"))
    edges = q.where(F.col("v").isNotNull()).groupBy(*keys, "v").agg(F.min("p").alias("p"))
    edges = edges.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("v", "p"))).alias("_e"))
    edges = edges.select(*keys, F.transform("_e", lambda e: e.getField("v")).alias("_ev"),
                         F.transform("_e", lambda e: e.getField("p")).alias("_ep"))
    x = join_on_keys(current, small_side(edges), keys)
    x = x.withColumn("bin", F.size(F.filter("_ev", lambda e: e < F.col("value"))))
    counts = x.groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("_c"))
    n = current.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    m = F.size("_ev")
    bins = join_on_keys(edges, n, keys).select(
        *keys, "_ep", "_n", (m + 1).alias("n_bins"), F.explode(F.sequence(F.lit(0), m)).alias("bin"))
    hi = F.when(F.col("bin") == F.col("n_bins") - 1, F.lit(1.0)).otherwise(F.get("_ep", F.col("bin")))
    lo = F.when(F.col("bin") == 0, F.lit(0.0)).otherwise(F.get("_ep", F.col("bin") - 1))
    b = join_on_keys(bins, counts, keys + ["bin"], "left")
    a = F.greatest(F.coalesce(F.col("_c"), F.lit(0)) / F.col("_n"), F.lit(SHARE_FLOOR))
    e = F.greatest(hi - lo, F.lit(SHARE_FLOOR))
    out = b.groupBy(*keys).agg(F.max("n_bins").cast("int").alias("n_bins"),
                               F.sum((a - e) * F.ln(a / e)).alias("psi"))
    return out.withColumn("drifted", F.col("psi") > F.lit(threshold))
