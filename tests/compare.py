"""Compare a Spark result with a DuckDB result as multisets of rows.

Doubles match within a relative tolerance, NaN matches NaN, timestamps are
compared in UTC, and nested lists and structs are compared element-wise.
"""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb

TABLES = ["grid_values", "file_manifest", "day_digests", "baselines", "legacy_centroids",
          "model_catalog", "lat_strata", "var_constraints"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``data_dir`` as a view, in UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(data_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return v
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, f"{v:.6g}")
    if isinstance(v, tuple):
        return (3, tuple(_sort_key(x) for x in v))
    return (4, str(v))


def _close(a, b, rel, abs_tol) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if not isinstance(a, (int, float)) or not isinstance(b, (int, float)):
            return False
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]


def diff(left, right, rel=1e-9, abs_tol=1e-12, show=5):
    """Messages describing how two row lists differ; empty when they match."""
    if len(left) != len(right):
        msgs = [f"row counts differ: {len(left)} vs {len(right)}"]
    else:
        msgs = []
    a = sorted(left, key=_sort_key)
    b = sorted(right, key=_sort_key)
    if not msgs:
        bad = [(x, y) for x, y in zip(a, b) if not _close(x, y, rel, abs_tol)]
        for x, y in bad[:show]:
            msgs.append(f"spark {x}\n  sql {y}")
        if bad:
            msgs.insert(0, f"{len(bad)} rows differ")
    else:
        sa = {repr(_sort_key(x)) for x in a}
        sb = {repr(_sort_key(y)) for y in b}
        msgs += [f"only spark: {x}" for x in a if repr(_sort_key(x)) not in sb][:show]
        msgs += [f"only sql: {y}" for y in b if repr(_sort_key(y)) not in sa][:show]
    return msgs
