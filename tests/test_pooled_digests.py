"""Weighted, refreshed and audited digests against exact values computed in DuckDB."""

from __future__ import annotations

import math

import pytest

from compare import duck
from gridqc.plans import audits, baselines
from test_digests import CELLS_SQL


def test_refresh_keeps_rows_outside_the_batch(spark, odd_dir):
    out = baselines.refresh_baselines(spark, odd_dir).collect()
    keys = [(r.model, r.year, r.month, r.id_string) for r in out]
    assert len(keys) == len(set(keys))
    con = duck(odd_dir)
    batch_months = {(m, y, mo) for m, y, mo in con.sql(
        "SELECT DISTINCT model, year(period), month(period) FROM day_digests "
        "WHERE centroids IS NOT NULL AND len(centroids) > 0").fetchall()}
    stored = {(r[0], r[1], r[2], r[3]): r for r in con.sql(
        "SELECT DISTINCT model, year, month, id_string, total_weight, quantiles FROM baselines").fetchall()}
    by_key = {(r.model, r.year, r.month, r.id_string): r for r in out}
    merged_keys = {tuple(x) for x in con.sql("""
        SELECT DISTINCT model, year(period), month(period),
               collection || '|' || variable || '|' || coalesce(CAST(level AS VARCHAR), 'None')
               || '|' || stratum
        FROM day_digests WHERE centroids IS NOT NULL AND len(centroids) > 0""").fetchall()}
    assert merged_keys <= set(by_key)
    for k, s in stored.items():
        assert k in by_key
        if k not in merged_keys:
            assert by_key[k].total_weight == s[4] and by_key[k].quantiles == s[5]
    for k in merged_keys:
        assert (k[0], k[1], k[2]) in batch_months
        assert by_key[k].compression == 300 and len(by_key[k].quantile_list) == 29


def test_audit_baselines_exact_and_bounded(spark, small_dir):
    out = audits.audit_baselines(spark, small_dir).collect()
    con = duck(small_dir)
    exact = {}
    for r in con.sql(f"""
        SELECT month, collection, variable, level, stratum, list(value ORDER BY value)
        FROM ({CELLS_SQL}) WHERE model = 'FCST9' GROUP BY ALL""").fetchall():
        exact[tuple(r[:5])] = r[5]
    assert {(r.month, r.collection, r.variable, r.level, r.stratum) for r in out} == set(exact)
    for r in out:
        xs = exact[(r.month, r.collection, r.variable, r.level, r.stratum)]
        n = len(xs)
        assert r.n == n
        pos = (n - 1) * r.p
        i = math.floor(pos)
        j = min(i + 1, n - 1)
        assert r.exact_value == pytest.approx(xs[i] + (xs[j] - xs[i]) * (pos - i), rel=1e-12, abs=1e-300)
        e = 0.02 * min(r.p, 1 - r.p) + 1 / n
        lo = xs[min(max(math.floor((r.p - e) * n), 1), n) - 1]
        hi = xs[min(max(math.ceil((r.p + e) * n), 1), n) - 1]
        for v in (r.merged_value, r.direct_value):
            assert lo - 1e-9 * abs(lo) <= v <= hi + 1e-9 * abs(hi)
