"""Properties over many random groups at once, and reruns that change nothing."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from gridqc.functions.quantiles import QUANTILE_GRID, fence_columns, with_digest_quantiles
from gridqc.operators.tdigest import digest_values, merge_digests
from gridqc.plans.baselines import build_daily_digests


def _random_groups(seed: int, n_groups: int = 60):
    """Rows (group, half, value) from varied shapes: heavy tails, ties, constants, tiny groups."""
    rng = np.random.default_rng(seed)
    rows = []
    for g in range(n_groups):
        kind = g % 6
        n = int(rng.integers(1, 4000))
        if kind == 0:
            v = rng.lognormal(0, 2, n)
        elif kind == 1:
            v = np.where(rng.random(n) < 0.8, 0.0, rng.exponential(1e-3, n))
        elif kind == 2:
            v = np.full(n, 7.0)
        elif kind == 3:
            v = rng.integers(0, 5, n).astype(float)
        elif kind == 4:
            v = rng.normal(0, 1e-20, n)
        else:
            v = rng.standard_cauchy(n)
        rows += [(g, int(i % 2), float(x)) for i, x in enumerate(v)]
    return rows


def test_digests_stay_small_monotone_and_merge_losslessly(spark):
    df = spark.createDataFrame(_random_groups(11), "g int, half int, value double").repartition(7)
    halves = digest_values(df, ["g", "half"])
    whole = merge_digests(halves, ["g"])
    facts = df.groupBy("g").agg(F.count("value").alias("n"), F.min("value").alias("lo"),
                                F.max("value").alias("hi"))
    out = with_digest_quantiles(whole, out="q").join(facts, "g").collect()
    assert len(out) == 60
    for r in out:
        assert r.total_weight == r.n and r.vmin == r.lo and r.vmax == r.hi
        assert 1 <= len(r.centroids) <= 300
        assert sum(c["weight"] for c in r.centroids) == r.n
        assert all(a <= b for a, b in zip(r.q, r.q[1:]))
        assert r.lo <= r.q[0] and r.q[-1] <= r.hi


def test_fence_contains_the_outer_quantiles(spark):
    rng = np.random.default_rng(5)
    curves = []
    for _ in range(500):
        q = np.sort(rng.normal(0, rng.choice([1e-20, 1.0, 1e6]), len(QUANTILE_GRID)))
        if rng.random() < 0.1:
            q[:] = q[0]
        curves.append(([float(x) for x in q], [float(p) for p in QUANTILE_GRID]))
    df = spark.createDataFrame(curves, "q array<double>, p array<double>")
    low, high = fence_columns(F.col("q"), F.col("p"))
    bad = df.select(low.alias("lo"), high.alias("hi"), F.col("q")[0].alias("q0"),
                    F.element_at("q", -1).alias("q1")).where(
        (F.col("lo") > F.col("q0")) | (F.col("hi") < F.col("q1"))).count()
    assert bad == 0


def test_rebuilding_daily_digests_changes_nothing(spark, small_dir):
    keys = ["model", "period", "collection", "variable", "level", "stratum"]

    def snapshot():
        return sorted((tuple(r[k] for k in keys), r.total_weight, r.vmin, r.vmax)
                      for r in build_daily_digests(spark, small_dir).collect())
    first = snapshot()
    assert first == snapshot()
