"""Name-based identities: field identities and legacy UUIDs match Python's uuid3."""

from __future__ import annotations

import uuid
from collections import Counter

from compare import duck
from gridqc.plans import diagnostics


def _num(x: float) -> str:
    return "0" if x == 0 else repr(round(x, 6))


def test_field_identity_matches_python(spark, small_dir):
    got = {(r.model, r.collection, r.variable, r.level, r.stratum): (r.identity, r.uuid)
           for r in diagnostics.field_identity(spark, small_dir).collect()}
    con = duck(small_dir)
    rows = con.sql("""
        WITH kept AS (
            SELECT g.* FROM grid_values g JOIN model_catalog c ON g.model = c.model
            WHERE list_contains(c.collections, g.collection)
              AND NOT list_contains(c.excluded, g.variable)
        )
        SELECT k.model, k.collection, k.variable, k.level, s.stratum, min(k.lat), max(k.lat),
               min(k.lon), max(k.lon), list(trim(k.units)) FILTER (WHERE k.units IS NOT NULL)
        FROM kept k JOIN lat_strata s ON k.lat BETWEEN s.lat_min AND s.lat_max
        GROUP BY ALL""").fetchall()
    nlev = dict(((r[0], r[1], r[2]), r[3]) for r in con.sql("""
        SELECT g.model, g.collection, g.variable, count(DISTINCT g.level)
        FROM grid_values g JOIN model_catalog c ON g.model = c.model
        WHERE list_contains(c.collections, g.collection) AND NOT list_contains(c.excluded, g.variable)
        GROUP BY ALL""").fetchall())
    assert len(rows) == len(got)
    for model, coll, var, lev, strat, la0, la1, lo0, lo1, units in rows:
        counts = Counter(units or [])
        unit = min(counts, key=lambda u: (-counts[u], u)) if counts else ""
        n = nlev[(model, coll, var)]
        vartype = "0" if lev is None else "1" if n < 72 else "2" if n < 180 else "3"
        level = "-1" if lev is None else repr(round(lev, 6))
        identity = "|".join([model, coll, var, vartype, unit.replace("/", ":"), level,
                             _num(la0), _num(la1), _num(lo0), _num(lo1)])
        want = (identity, str(uuid.uuid3(uuid.NAMESPACE_DNS, identity)))
        assert got[(model, coll, var, lev, strat)] == want
