"""Digest builds and merges: structure, extremes and quantile accuracy bounds."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from compare import duck
from digest_bounds import check_digest, interpolate
from gridqc.functions.quantiles import with_digest_quantiles
from gridqc.operators.tdigest import KEY_HASH, _compress_stream, compress, digest_values, merge_digests
from gridqc.plans import baselines

KEYS = ["model", "collection", "variable", "level", "stratum"]

# Finite, de-duplicated cells of catalog collections joined to their strata, in DuckDB.
CELLS_SQL = """
WITH kept AS (
    SELECT g.*, c.cadence FROM grid_values g JOIN model_catalog c ON g.model = c.model
    WHERE list_contains(c.collections, g.collection) AND NOT list_contains(c.excluded, g.variable)
), cells AS (
    SELECT * FROM kept
    QUALIFY row_number() OVER (
        PARTITION BY model, collection, variable, time, level, lat, lon
        ORDER BY ingested_at DESC, CASE WHEN value IS NULL OR isnan(value) THEN 1 ELSE 0 END,
                 CASE WHEN value IS NULL OR isnan(value) THEN 0 ELSE value END DESC) = 1
)
SELECT x.model, x.cadence, CAST(timezone('UTC', x.time) AS DATE) AS day,
       CAST(date_trunc('month', timezone('UTC', x.time)) AS DATE) AS month,
       x.collection, x.variable, x.level, s.stratum, x.value
FROM cells x JOIN lat_strata s ON x.lat BETWEEN s.lat_min AND s.lat_max
WHERE isfinite(x.value)
"""


def exact_groups(data_dir, period):
    con = duck(data_dir)
    rows = con.sql(f"""
        SELECT model, {period} AS period, collection, variable, level, stratum,
               list(value ORDER BY value) AS vals, any_value(cadence) AS cadence
        FROM ({CELLS_SQL}) GROUP BY ALL""").fetchall()
    return {(r[0], r[1], r[2], r[3], r[4], r[5]): (r[6], r[7]) for r in rows}


def centroid_list(row):
    return [(c["mean"], c["weight"]) for c in row["centroids"]]


def assert_bounded(rows, exact, period_field="period"):
    problems = []
    for r in rows:
        key = (r.model, r[period_field], r.collection, r.variable, r.level, r.stratum)
        vals = exact[key][0]
        assert r.total_weight == len(vals), key
        problems += [f"{key}: {p}" for p in check_digest(
            centroid_list(r), r.vmin, r.vmax, [(v, 1.0) for v in vals])]
    assert not problems, "\n".join(problems[:10])


def test_ties_keep_the_median_at_zero(spark):
    vals = [0.0] * 900 + [float(x) for x in range(1, 101)]
    df = spark.createDataFrame([("a", v) for v in vals], "k string, value double").repartition(4)
    r = with_digest_quantiles(digest_values(df, ["k"]), out="q").first()
    assert r.total_weight == 1000
    assert r.q[14] == 0.0  # the grid's 0.5


@pytest.mark.parametrize("name", ["2", "10", "25", "100", "zeros", "smooth", "tails"])
def test_bounds_hold_built_and_merged(spark, name):
    """Repeated and smooth values, digested whole and merged from ten uneven days."""
    rng = np.random.default_rng(11)
    n = 200_000
    if name.isdecimal():
        vals = rng.integers(0, int(name), n).astype(float)
    else:
        vals = {"zeros": np.where(rng.random(n) < 0.9, 0.0, rng.gamma(2.0, size=n)),
                "smooth": rng.normal(size=n), "tails": rng.standard_cauchy(n)}[name]
    days = rng.choice(10, n, p=np.arange(1, 11) / 55)
    df = spark.createDataFrame(pd.DataFrame({"day": days, "value": vals})).withColumn("k", F.lit("a")).repartition(40)
    exact = [(float(v), 1.0) for v in vals]
    whole = digest_values(df, ["k"]).first()
    assert check_digest(centroid_list(whole), whole.vmin, whole.vmax, exact) == []
    merged = merge_digests(digest_values(df, ["k", "day"]), ["k"]).first()
    assert check_digest(centroid_list(merged), merged.vmin, merged.vmax, exact) == []


def test_tail_accuracy_on_skewed_data(spark):
    rng = np.random.default_rng(7)
    vals = rng.lognormal(0.0, 1.5, 200_000)
    df = spark.createDataFrame([(float(v),) for v in vals], "value double") \
        .repartition(16).withColumn("k", F.lit("a"))
    r = digest_values(df, ["k"]).first()
    assert check_digest(centroid_list(r), r.vmin, r.vmax, [(float(v), 1.0) for v in vals]) == []


def test_merge_keeps_weight_and_extremes(spark):
    rng = np.random.default_rng(3)
    parts = [rng.normal(i, 1.0, 5000) for i in range(5)]
    df = spark.createDataFrame([(str(i), float(v)) for i, p in enumerate(parts) for v in p],
                               "day string, value double").withColumn("k", F.lit("a"))
    per_day = digest_values(df, ["k", "day"])
    merged = merge_digests(per_day, ["k"]).first()
    pooled = [(m, w) for r in per_day.collect() for m, w in centroid_list(r)]
    all_vals = np.concatenate(parts)
    assert merged.total_weight == len(all_vals)
    assert merged.vmin == all_vals.min() and merged.vmax == all_vals.max()
    assert check_digest(centroid_list(merged), merged.vmin, merged.vmax, pooled) == []


def test_more_values_than_a_task_buffers(spark):
    rows = spark.range(0, 900_000, 1, 4)
    day = F.when(F.col("id") % 3 > 0, F.lit(-1)).otherwise((F.col("id") / 3).cast("long") % 2000)
    found = {r.day: r for r in digest_values(rows.select(day.alias("day"), F.col("id").alias("value")), ["day"]).collect()}
    assert len(found) == 2001 and all(r.total_weight == 150 for k, r in found.items() if k >= 0)
    common = [(float(i), 1.0) for i in range(900_000) if i % 3]
    assert not check_digest(centroid_list(found[-1]), found[-1].vmin, found[-1].vmax, common)


def test_digests_are_returned_before_all_rows_are_read():
    read = []

    def batches():
        for day in range(100):
            read.append(day)
            points = np.arange(50.0)
            columns = {"day": np.full(50, day), "mean": points, "weight": np.ones(50), "cmin": points, "cmax": points,
                       KEY_HASH: np.full(50, day * 7)}
            yield pa.RecordBatch.from_pydict(columns)

    stream = _compress_stream(["day"], 300, lists=True, flush_rows=400)(batches())
    first = next(stream)
    assert len(read) < 12
    days = first["day"].to_pylist() + [d for batch in stream for d in batch["day"].to_pylist()]
    assert days == list(range(100))


def test_merging_shuffles_one_row_for_each_digest(spark):
    stored = spark.createDataFrame([("a", 2.0, 1.0, 2.0, [(1.0, 1.0), (2.0, 1.0)])] * 2,
                                   "k string, total_weight double, vmin double, vmax double, "
                                   "centroids array<struct<mean: double, weight: double>>")
    merged = merge_digests(stored, ["k"])
    plan = merged._jdf.queryExecution().optimizedPlan().toString()  # later steps stand first
    assert 0 < plan.index("Generate inline") < plan.index("RepartitionByExpression")
    assert merged.first().total_weight == 4 and len(merged.first().centroids) >= 2


def test_daily_digests_meet_their_bound(spark, small_dir):
    rows = baselines.build_daily_digests(spark, small_dir).collect()
    exact = exact_groups(small_dir, "day")
    assert {k for k, (_, cad) in exact.items() if cad == "day"} == {
        (r.model, r.period, r.collection, r.variable, r.level, r.stratum) for r in rows}
    assert_bounded(rows, exact)


def test_monthly_direct_digests_meet_their_bound(spark, odd_dir):
    rows = baselines.build_monthly_digests_direct(spark, odd_dir).collect()
    exact = exact_groups(odd_dir, "month")
    assert {k for k, (_, cad) in exact.items() if cad == "month"} == {
        (r.model, r.period, r.collection, r.variable, r.level, r.stratum) for r in rows}
    assert_bounded(rows, exact)


def test_build_baselines_meet_their_bound(spark, small_dir):
    out = baselines.build_baselines(spark, small_dir).withColumn(
        "period", F.make_date("year", "month", F.lit(1))).collect()
    exact = exact_groups(small_dir, "month")
    assert set(exact) == {(r.model, r.period, r.collection, r.variable, r.level, r.stratum)
                          for r in out}
    assert_bounded(out, exact)
    for r in out:
        assert r.quantiles == pytest.approx(
            [interpolate(centroid_list(r), r.vmin, r.vmax, p) for p in r.quantile_list])


def test_merged_month_meets_its_bound(spark, odd_dir):
    out = baselines.merge_month_baselines(spark, odd_dir).collect()
    con = duck(odd_dir)
    inputs = con.sql("""
        SELECT collection, variable, level, stratum, list(c) AS cs FROM (
            SELECT DISTINCT * FROM day_digests
            WHERE model = 'FCST9' AND period >= DATE '2023-03-01' AND period < DATE '2023-04-01'
              AND centroids IS NOT NULL AND len(centroids) > 0)
        , unnest(centroids) AS t(c)
        GROUP BY ALL""").fetchall()
    pooled = {(r[0], r[1], r[2], r[3]): [(c["mean"], c["weight"]) for c in r[4]] for r in inputs}
    assert set(pooled) == {(r.collection, r.variable, r.level, r.stratum) for r in out}
    problems = []
    for r in out:
        key = (r.collection, r.variable, r.level, r.stratum)
        problems += [f"{key}: {p}" for p in check_digest(centroid_list(r), r.vmin, r.vmax,
                                                            pooled[key])
                     if not p.startswith("extremes")]
    assert not problems, "\n".join(problems[:10])


@pytest.mark.parametrize("seed", range(20))
@pytest.mark.parametrize("spread, places", [(100, 0), (15, 1)])
def test_rounded_values_keep_the_bound_for_any_weight(seed, spread, places):
    """A month of made-up rounded values, digested whole and merged from 31 days, and weighted points."""
    pick = np.random.default_rng(seed)
    days = np.round(pick.normal(280, spread, (31, 3000)), places)

    def digest(values, weights, limit=300):
        rows = np.column_stack([values, weights, values, values])
        return compress(rows[np.lexsort((weights, values))], limit)

    def problems(found, values, weights):
        return check_digest(found[:, :2].tolist(), found[:, 2].min(), found[:, 3].max(),
                            list(zip(values.tolist(), weights.tolist())))

    whole, ones = days.ravel(), np.ones(days.size)
    assert not problems(digest(whole, ones), whole, ones)
    merged = np.concatenate([digest(day, np.ones(len(day))) for day in days])
    assert not problems(compress(merged[np.argsort(merged[:, 0], kind="stable")], 300), whole, ones)
    weights = np.cos(pick.uniform(-1.4, 1.4, 3000))
    for scale in (0.001, 1, 1000):
        assert not problems(digest(days[0], weights * scale), days[0], weights * scale)
