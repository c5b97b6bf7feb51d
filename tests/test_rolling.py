"""Digests of runs of days, and checks against the days before."""

from __future__ import annotations

import datetime as dt

import numpy as np
from digest_bounds import check_digest

from gridqc.functions.quantiles import QUANTILE_GRID
from gridqc.plans import rolling
from gridqc.plans.prepare import slice_cells
from gridqc.sources import tables

CELLS = "model string, collection string, variable string, level double, stratum string, period date, value double"


def day(n: int) -> dt.date:
    return dt.date(2024, 1, 1) + dt.timedelta(days=n)


def test_runs_of_days_are_made_of_few_nodes():
    for first in range(40):
        for length in (1, 7, 30, 64):
            nodes = rolling.nodes_of_range(day(first), day(first + length), 16)
            covered = [start + dt.timedelta(days=i) for n, start in nodes for i in range(n)]
            assert covered == [day(first + i) for i in range(length)]
            assert len(nodes) <= 8 + length // 16


def test_any_range_keeps_its_bound_and_a_late_day_renews_its_own_runs(spark, tmp_path):
    pick = np.random.default_rng(4)
    values = {n: np.round(pick.normal(280 + n, 9, 700), 1) for n in range(21)}
    frame = lambda some: spark.createDataFrame(
        [("m", "c", "v", None, "S", day(n), float(x)) for n in some for x in values[n]], CELLS)
    tree = rolling.digest_tree(spark, str(tmp_path / "tree"))
    rolling.update_tree(tree, frame([n for n in values if n != 5]), 8)
    versions = {(r.n_days, r.first_day): r.version for r in tree.current_versions().collect()}
    rolling.update_tree(tree, frame([5]), 8)
    renewed = {(r.n_days, r.first_day) for r in tree.current_versions().collect()
               if versions.get((r.n_days, r.first_day)) != r.version}
    assert len(renewed) == 4 and all(start <= day(5) < start + dt.timedelta(days=n) for n, start in renewed)

    for row in rolling.digests_before(tree, [day(7), day(20), day(21)], 11, 8).collect():
        last = (row.period - day(0)).days
        points = np.concatenate([values[n] for n in range(max(0, last - 11), last)])
        assert row.total_weight == len(points)
        assert not check_digest([tuple(c) for c in row.centroids], row.vmin, row.vmax, [(x, 1.0) for x in points.tolist()])


def test_recent_history_equals_counting_each_day(spark, small_dir):
    got = rolling.check_recent_history(spark, small_dir).toPandas()
    cells = slice_cells(tables.grid_values(spark, small_dir), tables.model_catalog(spark, small_dir),
                        tables.lat_strata(spark, small_dir), period_rule="day", cadence="day").toPandas()
    cells["level"] = cells["level"].fillna(-1)
    groups = {k: g["value"].to_numpy(float) for k, g in cells.groupby(["model", "collection", "variable", "level", "stratum", "period"])}
    finite = {k: v[np.isfinite(v)] for k, v in groups.items()}
    want = {}
    for key in groups:
        past = [finite.get((*key[:-1], key[-1] - dt.timedelta(days=i)), []) for i in range(1, 31)]
        if any(len(p) for p in past):
            want[key] = np.concatenate([p for p in past if len(p)]), sum(len(p) > 0 for p in past)
    got["level"] = got["level"].fillna(-1)
    assert len(got) == len(want) > 0
    for row in got.sample(min(len(got), 400), random_state=1).itertuples():
        key = (row.model, row.collection, row.variable, row.level, row.stratum, row.period)
        history, n_days = want[key]
        assert (row.n_days, row.history_weight, row.n_finite) == (n_days, len(history), len(finite[key]))
        assert row.no_of_violations_left == (finite[key] < row.fence_low).sum()
        assert row.no_of_violations_right == (finite[key] > row.fence_high).sum()
        assert len(row.quantiles) == len(QUANTILE_GRID) and min(history) <= min(row.quantiles) <= max(row.quantiles) <= max(history)
