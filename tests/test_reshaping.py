"""Observations from wide and array-shaped grids, incomplete rows, stored digest reads."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from gridqc.operators.cells import combine_by_coords
from gridqc.operators.checks import incomplete_rows
from gridqc.operators.observations import array_rows_to_observations, wide_to_observations
from gridqc.plans.baselines import build_daily_digests
from gridqc.schemas import DIGEST_SCHEMA
from gridqc.session import data_tag, table_path
from gridqc.sources.tables import read_digests


def test_wide_table_unpivots_to_one_row_per_cell_and_variable(spark):
    t = dt.datetime(2024, 2, 15)
    wide = spark.createDataFrame(
        [("M", "c", t, None, -90.0, 0.0, 1, 2.5), ("M", "c", t, None, 0.0, 0.0, None, float("nan"))],
        "model string, collection string, time timestamp, level double, lat double, lon double, "
        "t2m int, ps double")
    rows = sorted((r.lat, r.variable, r.value) for r in
                  wide_to_observations(wide, ["t2m", "ps"]).collect())
    assert rows[0] == (-90.0, "ps", 2.5) and rows[1] == (-90.0, "t2m", 1.0)
    assert rows[2][:2] == (0.0, "ps") and math.isnan(rows[2][2])
    assert rows[3] == (0.0, "t2m", None)


def test_array_rows_flatten_in_order(spark):
    rows = spark.createDataFrame([("v", 1, [10.0, 10.0], [0.0, 0.5], [1.0, None])],
                                 "variable string, frame int, lats array<double>, "
                                 "lons array<double>, values array<double>")
    out = [(r.variable, r.frame, r.lat, r.lon, r.value)
           for r in array_rows_to_observations(rows, ["variable", "frame"]).collect()]
    assert out == [("v", 1, 10.0, 0.0, 1.0), ("v", 1, 10.0, 0.5, None)]


def test_incomplete_rows_catch_null_and_nan(spark):
    df = spark.createDataFrame([("a", 1.0, 1, None), ("b", float("nan"), 1, 850.0),
                                ("c", 1.0, None, 850.0), (None, 1.0, 1, 500.0),
                                ("d", 1.0, 1, float("nan"))],
                               "k string, x double, n int, level double")
    assert sorted(str(r.k) for r in incomplete_rows(df).collect()) == ["None", "b", "c", "d"]


def test_combined_cells_compare_only_rows_that_may_share_a_cell(spark):
    t = dt.datetime(2024, 2, 15)
    rows = [("a", None, 0.0, 1.0), ("b", None, -0.0, 2.0), ("b", None, 0.0, None), ("a", 500.0, 0.0, 3.0),
            ("a", 850.0, 0.0, 4.0), ("a", 850.0, 0.0, 4.0), ("a", None, 1.0, float("nan"))]
    grid = spark.createDataFrame([("M", "c", "v", t, level, lat, 0.0, path, value) for path, level, lat, value in rows],
                                 "model string, collection string, variable string, time timestamp, level double, "
                                 "lat double, lon double, path string, value double")
    found = combine_by_coords(grid)
    assert sorted((r.n_rows, r.n_paths, r.n_values, r.min_value, r.max_value, r.conflict) for r in found.collect()) == [
        (2, 1, 1, 4.0, 4.0, False), (3, 2, 2, 1.0, 2.0, True)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.index("Expand") < plan.index("LeftSemi")


def test_read_digests_prunes_and_requires(spark, small_dir):
    build_daily_digests(spark, small_dir)
    path = table_path(spark, f"daily_digests/{data_tag(small_dir)}")
    feb = read_digests(spark, path, DIGEST_SCHEMA, "FCST9", dt.date(2024, 2, 1), dt.date(2024, 3, 1))
    periods = {r.period for r in feb.select("period").distinct().collect()}
    assert periods and all(dt.date(2024, 2, 1) <= p < dt.date(2024, 3, 1) for p in periods)
    with pytest.raises(FileNotFoundError):
        read_digests(spark, path, DIGEST_SCHEMA, "FCST9", dt.date(1990, 1, 1), dt.date(1990, 2, 1))
