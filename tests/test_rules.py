"""Hand-computed cases for the rules every job relies on.

Inputs are tiny frames built here; expected values were worked out by hand.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from gridqc.functions.keys import slice_id
from gridqc.functions.quantiles import QUANTILE_GRID, fence_columns, nearest_quantile
from gridqc.functions.time import reference_month
from gridqc.operators.stats import histogram, slice_moments
from gridqc.operators.strata import assign_strata
from gridqc.plans.report import violation_report_frame
from gridqc.sinks import VersionedTable
from gridqc.sources.files import axis_order, name_matches

EDGES = [-90.0, -70.0, -45.0, -20.0, 0.0, 20.0, 45.0, 70.0, 90.0]
GRID_SCHEMA = ("path string, model string, collection string, variable string, units string, "
               "time timestamp, level double, lat double, lon double, value double, "
               "ingested_at timestamp")


def strata_df(spark):
    rows = [(f"Strat{i + 1}", EDGES[i], EDGES[i + 1]) for i in range(8)]
    return spark.createDataFrame(rows, "stratum string, lat_min double, lat_max double")


def catalog_df(spark):
    return spark.createDataFrame(
        [("M", "day", "/x/%Y/%m/%d", ["c1"], ["skip"])],
        "model string, cadence string, dir_template string, collections array<string>, "
        "excluded array<string>")


def test_fence_from_five_quantiles(spark):
    ps = [1e-7, 1e-4, 0.5, 0.9999, 0.9999999]
    df = spark.createDataFrame([([0.0, 2.0, 12.0, 20.0, 24.0], ps)],
                               "q array<double>, p array<double>")
    low, high = fence_columns(F.col("q"), F.col("p"))
    r = df.select(low.alias("lo"), high.alias("hi")).first()
    assert r.lo == pytest.approx(-5.0) and r.hi == pytest.approx(32.0)


def test_nearest_quantile_takes_first_on_ties(spark):
    df = spark.createDataFrame([([1.0, 3.0], [0.25, 0.75])], "q array<double>, p array<double>")
    assert df.select(nearest_quantile(F.col("q"), F.col("p"), 0.5)).first()[0] == 1.0


def test_counts_strict_and_finite_only(spark):
    # Baseline quantiles giving the fence (-5, 32); values straddle both fences.
    t0 = dt.datetime(2024, 2, 15, 6)
    values = [-6.0, -5.0, 0.0, 32.0, 33.0, 40.0, float("nan"), None, math.inf, -math.inf]
    grid = spark.createDataFrame(
        [("f", "M", "c1", "v", None, t0, None, -80.0, float(i), v, t0) for i, v in enumerate(values)],
        GRID_SCHEMA)
    quantiles = [0.0, 2.0, 12.0, 20.0, 24.0]
    ps = [1e-7, 1e-4, 0.5, 0.9999, 0.9999999]
    base = spark.createDataFrame(
        [("M", 2023, 2, "c1|v|None|Strat1", "c1", "v", None, "Strat1", quantiles, ps)],
        "model string, year int, month int, id_string string, collection string, "
        "variable string, level double, stratum string, quantiles array<double>, "
        "quantile_list array<double>")
    rep = violation_report_frame(grid, catalog_df(spark), strata_df(spark), base, "2024-02-15")
    r = rep.collect()
    assert len(r) == 1
    row = r[0]
    assert row.reference_month == dt.date(2023, 2, 1)
    assert (row.n_finite, row.no_of_violations_left, row.no_of_violations_right,
            row.no_of_total_violations) == (6, 1, 2, 3)
    assert row.id_string == "c1|v|None|Strat1"


def test_all_nan_slice_with_baseline_reports_zeros(spark):
    t0 = dt.datetime(2024, 2, 15, 6)
    grid = spark.createDataFrame(
        [("f", "M", "c1", "v", None, t0, None, -80.0, float(i), float("nan"), t0) for i in range(3)],
        GRID_SCHEMA)
    base = spark.createDataFrame(
        [("M", 2023, 1, "c1|v|None|Strat1", "c1", "v", None, "Strat1", [0.0] * 5,
          [1e-7, 1e-4, 0.5, 0.9999, 0.9999999])],
        "model string, year int, month int, id_string string, collection string, "
        "variable string, level double, stratum string, quantiles array<double>, "
        "quantile_list array<double>")
    rows = violation_report_frame(grid, catalog_df(spark), strata_df(spark), base,
                                  "2024-02-15").collect()
    assert [(r.n_finite, r.no_of_total_violations, r.fence_low, r.fence_high) for r in rows] \
        == [(0, 0, 0.0, 0.0)]


def test_edges_count_in_both_strata(spark):
    df = spark.createDataFrame([(x,) for x in [-90.0, -70.0, 0.0, 90.0, 91.0]], "lat double")
    got = {}
    for r in assign_strata(df, strata_df(spark)).collect():
        got.setdefault(r.lat, set()).add(r.stratum)
    assert got == {-90.0: {"Strat1"}, -70.0: {"Strat1", "Strat2"}, 0.0: {"Strat4", "Strat5"},
                   90.0: {"Strat8"}}


def test_half_open_strata_keep_the_top_edge(spark):
    df = spark.createDataFrame([(x,) for x in [-70.0, 0.0, 90.0]], "lat double")
    got = {r.lat: r.stratum for r in assign_strata(df, strata_df(spark), half_open=True).collect()}
    assert got == {-70.0: "Strat2", 0.0: "Strat5", 90.0: "Strat8"}


def test_reference_months(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 31),), (dt.date(2024, 12, 15),)], "d date")
    out = df.select("d", *[reference_month(F.col("d"), k).alias(f"k{k}") for k in (13, 12, 11)])
    got = {r.d: (r.k13, r.k12, r.k11) for r in out.collect()}
    assert got[dt.date(2024, 3, 31)] == (dt.date(2023, 2, 1), dt.date(2023, 3, 1), dt.date(2023, 4, 1))
    assert got[dt.date(2024, 12, 15)] == (dt.date(2023, 11, 1), dt.date(2023, 12, 1), dt.date(2024, 1, 1))


def test_histogram_closes_last_bin_and_widens_constant(spark):
    df = spark.createDataFrame([("a", float(x)) for x in range(5)] + [("b", 1.0), ("b", 1.0)],
                               "k string, value double")
    h = {(r.k, r.bin): r for r in histogram(df, ["k"], bins=4).collect()}
    assert [h[("a", b)]["count"] for b in range(1, 5)] == [1, 1, 1, 2]
    assert [h[("b", b)]["count"] for b in range(1, 5)] == [0, 0, 2, 0]
    assert h[("b", 1)].bin_lo == 0.5 and h[("b", 4)].bin_hi == 1.5


def test_population_moments(spark):
    df = spark.createDataFrame([("a", float(x), True) for x in [2, 4, 4, 4, 5, 5, 7, 9]]
                               + [("a", float("nan"), False)], "k string, value double, _finite boolean")
    r = slice_moments(df, ["k"]).first()
    assert (r.n, r.mean, r.vmin, r.vmax) == (8, 5.0, 2.0, 9.0)
    assert r.std == pytest.approx(2.0, rel=1e-12)


def test_latitude_axis_order(spark):
    df = spark.createDataFrame([([0.0, 1.0, 2.0],), ([2.0, 1.0, 0.0],), ([0.0, 1.0, 1.0],),
                                ([5.0],)], "a array<double>")
    order, bad = axis_order(F.col("a"))
    assert [(r.o, r.b) for r in df.select(order.alias("o"), bad.alias("b")).collect()] == [
        ("ascending", 0), ("descending", 0), ("invalid", 1), ("invalid", 0)]


def test_file_name_rule(spark):
    names = ["m.c1.20240201.nc4", "m.c1.20240201.nc", "m.c1.monthly.202402.nc4",
             "m.c12.20240201.nc4", "m.c1.20240201.txt"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r.n for r in df.where(name_matches(F.col("n"), F.lit("c1"))).collect()]
    assert got == ["m.c1.20240201.nc4", "m.c1.20240201.nc"]


def test_slice_keys_print_like_python(spark):
    df = spark.createDataFrame([("c2", "temp", None, "Strat1"), ("c3", "wind", 19.0, "Strat3"),
                                ("c4", "x", 0.5, "Strat2"), ("c5", "y", 1e-5, "Strat2"),
                                ("c6", "z", 1e17, "Strat2")],
                               "collection string, variable string, level double, stratum string")
    got = [r[0] for r in df.select(slice_id()).collect()]
    assert got == ["c2|temp|None|Strat1", "c3|wind|19.0|Strat3", "c4|x|0.5|Strat2",
                   f"c5|y|{1e-5!r}|Strat2", f"c6|z|{1e17!r}|Strat2"]


def test_versioned_upsert_keeps_absent_keys(spark, tmp_path):
    schema = "model string, year int, month int, id_string string, v int"
    from pyspark.sql import types as T
    st = T._parse_datatype_string(schema)
    table = VersionedTable(spark, str(tmp_path / "store"), st)
    table.publish(spark.createDataFrame([("M", 2023, 1, "a", 1), ("M", 2023, 1, "b", 2)], schema))
    table.upsert(spark.createDataFrame([("M", 2023, 1, "b", 3), ("M", 2023, 1, "c", 4)], schema),
                 ["model", "year", "month", "id_string"])
    assert sorted((r.id_string, r.v) for r in table.read().collect()) == [("a", 1), ("b", 3), ("c", 4)]
    with pytest.raises(ValueError):
        table.upsert(spark.createDataFrame([("M", 2023, 1, "d", 5), ("M", 2023, 1, "d", 6)], schema),
                     ["model", "year", "month", "id_string"])
    assert sorted((r.id_string, r.v) for r in table.read().collect()) == [("a", 1), ("b", 3), ("c", 4)]


def test_grid_has_29_points():
    assert len(QUANTILE_GRID) == 29 and QUANTILE_GRID == sorted(QUANTILE_GRID)


def test_compaction_verifies_then_drops_its_own_folder(spark, tmp_path):
    from gridqc.plans.maintenance import compact
    from gridqc.sinks import path_exists
    rows = [(f"p{i % 7}", i % 3, float(i)) for i in range(500)] + [("p0", 0, 0.0)] * 3
    small = str(tmp_path / "small")
    spark.createDataFrame(rows, "path string, k int, v double").repartition(25).write.parquet(small)
    source = spark.read.parquet(small)
    copy = compact(spark, source, str(tmp_path / "big"), sort_cols=("path", "k"),
                   rows_per_file=200, drop_source_path=small)
    assert sorted(tuple(r) for r in copy.collect()) == sorted(rows)
    assert len(list((tmp_path / "big").glob("*.parquet"))) <= 3
    assert not path_exists(spark, small)
