"""Checks that a digest row honours its accuracy bound against exact values.

For each grid probability p the digest is interpolated at rank p*n over the
knots (0, vmin), every centroid at its mid-rank, and (n, vmax).  The value
must lie between the exact order statistics of ranks (p-e)n and (p+e)n,
with e = 0.02*min(p, 1-p) + 1/n.  For weighted points the order statistics
are weighted quantiles and 1/n becomes w_max / total weight.
"""

from __future__ import annotations

import bisect
import math

from gridqc.functions.quantiles import QUANTILE_GRID


def interpolate(centroids, vmin, vmax, p):
    n = sum(c[1] for c in centroids)
    ranks, values, cum = [0.0], [vmin], 0.0
    for mean, weight in centroids:
        cum += weight
        ranks.append(cum - weight / 2)
        values.append(mean)
    ranks.append(n)
    values.append(vmax)
    r = p * n
    j = sum(1 for x in ranks if x <= r)
    if j >= len(ranks):
        v = values[-1]
    elif j <= 0:
        v = values[0]
    else:
        r0, r1 = ranks[j - 1], ranks[j]
        v = values[j - 1] + (values[j] - values[j - 1]) * ((r - r0) / (r1 - r0) if r1 != r0 else 0.0)
    return min(max(v, vmin), vmax)


def weighted_order_stat(points, cum, total, rank):
    """Smallest value whose cumulative weight reaches ``rank`` (clamped to the data)."""
    rank = min(max(rank, cum[0]), total)
    i = bisect.bisect_left(cum, rank - 1e-9 * max(total, 1.0))
    return points[min(i, len(points) - 1)][0]


def check_digest(centroids, vmin, vmax, points, grid=QUANTILE_GRID, max_centroids=300):
    """Problems of one digest against its exact (value, weight) points; empty when fine."""
    problems = []
    pts = sorted(points)
    total = sum(w for _, w in pts)
    wmax = max(w for _, w in pts)
    if len(centroids) > max_centroids:
        problems.append(f"{len(centroids)} centroids")
    if any(w <= 0 for _, w in centroids):
        problems.append("non-positive weight")
    if [m for m, _ in centroids] != sorted(m for m, _ in centroids):
        problems.append("centroids not sorted")
    if not math.isclose(sum(w for _, w in centroids), total, rel_tol=1e-9):
        problems.append(f"weights sum {sum(w for _, w in centroids)} != {total}")
    if vmin != pts[0][0] or vmax != pts[-1][0]:
        problems.append(f"extremes {vmin, vmax} != {pts[0][0], pts[-1][0]}")
    cum, acc = [], 0.0
    for _, w in pts:
        acc += w
        cum.append(acc)
    for p in grid:
        v = interpolate(centroids, vmin, vmax, p)
        e = 0.02 * min(p, 1 - p) + wmax / total
        lo = weighted_order_stat(pts, cum, total, (p - e) * total)
        hi = weighted_order_stat(pts, cum, total, (p + e) * total)
        tol = 1e-9 * max(abs(lo), abs(hi), 1e-300)
        if not (lo - tol <= v <= hi + tol):
            problems.append(f"p={p}: {v} outside [{lo}, {hi}]")
    return problems
