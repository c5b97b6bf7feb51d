"""Quantile grids, nearest-probability lookup, fences, digest interpolation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 probabilities every stored summary carries: 1e-7 to 1e-2 by decade,
# 0.10 to 0.90 by 0.05, and 0.99 to 0.9999999 by decade.
QUANTILE_GRID = [
    1e-07, 1e-06, 1e-05, 0.0001, 0.001, 0.01,
    0.1, 0.15, 0.2, 0.25, 0.3, 0.35, 0.4, 0.45, 0.5, 0.55, 0.6, 0.65, 0.7, 0.75, 0.8, 0.85, 0.9,
    0.99, 0.999, 0.9999, 0.99999, 0.999999, 0.9999999,
]

# Fence settings: inner and outer tail probabilities, tail multiplier, median divisor.
INNER_Q = 1e-4
OUTER_Q = 1e-7
TAIL_SCALAR = 1.5
MEDIAN_SCALAR = 6.0

# Probabilities a fence reads from a stored curve.
FENCE_PROBABILITIES = [OUTER_Q, INNER_Q, 0.5, 1 - INNER_Q, 1 - OUTER_Q]


def grid_literal(grid=None) -> Column:
    return F.array(*[F.lit(float(p)) for p in (grid or QUANTILE_GRID)])


def nearest_quantile(quantiles: Column, quantile_list: Column, q: float | Column) -> Column:
    """Stored value at the probability nearest ``q``; first position on ties.

    No interpolation.  A NULL probability never wins, because its distance is
    treated as infinite.
    """
    qc = q if isinstance(q, Column) else F.lit(float(q))
    candidates = F.transform(
        quantile_list,
        lambda p, i: F.struct(
            F.coalesce(F.abs(p - qc), F.lit(float("inf"))).alias("d"),
            i.alias("i"),
            F.get(quantiles, i).alias("v")))
    return F.array_min(candidates).getField("v")


def fence_columns(quantiles: Column, quantile_list: Column, inner: float = INNER_Q,
                  outer: float = OUTER_Q, tail: float = TAIL_SCALAR,
                  med: float = MEDIAN_SCALAR) -> tuple[Column, Column]:
    """(fence_low, fence_high) of a stored quantile curve.

    high = Q(1-o) + tail*(Q(1-o) - Q(1-i)) + (Q(1-o) - Q(0.5)) / med
    low  = Q(o)   - tail*(Q(i)   - Q(o))   - (Q(0.5) - Q(o))   / med
    """
    def q(p):
        return nearest_quantile(quantiles, quantile_list, p)
    o_hi, i_hi, mid = q(1 - outer), q(1 - inner), q(0.5)
    o_lo, i_lo = q(outer), q(inner)
    high = o_hi + (o_hi - i_hi) * F.lit(tail) + (o_hi - mid) / F.lit(med)
    low = o_lo - (i_lo - o_lo) * F.lit(tail) - (mid - o_lo) / F.lit(med)
    return low, high


def centroid_cumulative(centroids: Column) -> Column:
    """Running weight sums ``[0, w1, w1+w2, ...]`` of a centroid array."""
    return F.aggregate(
        centroids, F.array(F.lit(0.0)),
        lambda acc, c: F.concat(acc, F.array(F.element_at(acc, -1) + c.getField("weight"))))


def with_digest_knots(df, centroids: str = "centroids", vmin: str = "vmin",
                     vmax: str = "vmax", prefix: str = "_k") -> "DataFrame":
    """Add knot arrays ``{prefix}_ranks`` and ``{prefix}_values`` to ``df``.

    Knots are (0, vmin), each centroid at its mid-rank (running weight minus
    half its own), and (n, vmax).  They are staged as columns so later array
    expressions reference them instead of recomputing them per element.
    """
    cum = f"{prefix}_cum"
    staged = df.withColumn(cum, centroid_cumulative(F.col(centroids)))
    mids = F.transform(F.col(centroids),
                       lambda c, i: F.get(F.col(cum), i + 1) - c.getField("weight") / 2)
    ranks = F.concat(F.array(F.lit(0.0)), mids, F.array(F.element_at(F.col(cum), -1)))
    values = F.concat(F.array(F.col(vmin)), F.transform(F.col(centroids), lambda c: c.getField("mean")),
                      F.array(F.col(vmax)))
    return (staged.withColumn(f"{prefix}_ranks", ranks)
            .withColumn(f"{prefix}_values", values).drop(cum))


def interpolate_knots(ranks: Column, values: Column, rank: Column,
                      vmin: Column, vmax: Column) -> Column:
    """Linear interpolation of ``values`` over ascending ``ranks`` at ``rank``."""
    def between(place: Column) -> Column:
        j, rank = place["knots"], place["rank"]
        r0, r1 = F.get(ranks, j - 1), F.get(ranks, j)
        v0, v1 = F.get(values, j - 1), F.get(values, j)
        frac = F.try_divide(rank - r0, r1 - r0)
        inner = v0 + (v1 - v0) * F.coalesce(frac, F.lit(0.0))
        return F.when(j >= F.size(ranks), F.element_at(values, -1)).when(j <= 0, F.get(values, 0)).otherwise(inner)

    # The knots at or below the rank are counted once, not at every mention of their number.
    place = F.struct(F.size(F.filter(ranks, lambda r: r <= rank)).alias("knots"), rank.alias("rank"))
    val = F.get(F.transform(F.array(place), between), F.lit(0))
    return F.least(F.greatest(val, vmin), vmax)


def with_digest_quantiles(df, out: str = "quantiles", grid=None, centroids: str = "centroids",
                          vmin: str = "vmin", vmax: str = "vmax", p_col: str | None = None):
    """Add the digest's interpolated quantiles.

    With ``p_col`` the result is the value at that row's probability; else an
    array over the grid.  The value at p interpolates linearly at rank p*n
    over the knots and is clamped to [vmin, vmax].  Runs as JVM array
    expressions, one pass per row.
    """
    staged = with_digest_knots(df, centroids, vmin, vmax, prefix="_dq")
    ranks, values = F.col("_dq_ranks"), F.col("_dq_values")
    n = F.element_at(ranks, -1)
    lo, hi = F.col(vmin), F.col(vmax)
    if p_col is not None:
        expr = interpolate_knots(ranks, values, F.col(p_col) * n, lo, hi)
    else:
        expr = F.transform(grid_literal(grid), lambda p: interpolate_knots(ranks, values, p * n, lo, hi))
    return staged.withColumn(out, expr).drop("_dq_ranks", "_dq_values")
