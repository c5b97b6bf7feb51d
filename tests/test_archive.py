"""Jobs on archive files, builds of single days, and checks against published baselines."""

from __future__ import annotations

import datetime as dt
import fnmatch
import io
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridqc.plans import archive, baselines, report
from gridqc.plans.baselines import BASELINE_KEY, DIGEST_PARTITIONS
from gridqc.session import data_tag, table_path
from gridqc.sinks import VersionedTable
from gridqc.sources import tables
from gridqc.schemas import DIGEST_SCHEMA

FACTS = ["model", "period", "collection", "variable", "level", "stratum", "total_weight", "vmin", "vmax"]


def facts(df):
    return sorted(map(str, df.select(*FACTS).collect()))


def test_landed_rows_fall_in_one_group(spark):
    noon = dt.datetime(2024, 2, 15, 12)
    place = "path string, variable string, time timestamp, level double, lat double, lon double, value double"
    inf, nan = math.inf, math.nan
    held = {0.0: 10.0, 1.0: nan, 2.0: inf, 3.0: 10.0, 4.0: -inf, 5.0: 10.0, 6.0: 10.0}
    cells = spark.createDataFrame([("a", "v", noon, None, lat, 0.0, v, 0.5) for lat, v in held.items()]
                                  + [("b", "w", noon, 850.0, 0.0, 0.0, 1.0, 0.0)], place + ", scale_factor double")
    rows = {0.0: 10.4, 1.0: 3.0, 2.0: inf, 3.0: None, 4.0: 7.0, 5.0: 10.6, 6.0: inf, 9.0: 1.0}
    landed = spark.createDataFrame([("a", "v", noon, None, lat, 0.0, v) for lat, v in rows.items()]
                                   + [("a", "x", noon, None, 0.0, 0.0, 1.0)], place)
    got = {tuple(r) for r in archive.compare_landed(landed, cells).collect()}
    assert got == {("a", "v", 7, 8, 1, 1, 1, 3), ("b", "w", 1, 0, 0, 0, 0, 0), ("a", "x", 0, 1, 1, 0, 0, 0)}


def test_refused_files_have_a_reason(spark):
    """A whole archive, one cut short on purpose, and one with a turn in its axis."""
    buffer = io.BytesIO()
    np.savez(buffer, v=np.arange(9.0))
    whole, up = buffer.getvalue(), [0.0, 0.5, 1.0]
    stored = spark.createDataFrame([("good", whole), ("cut", whole[:-30]), ("empty", b""), ("null", None),
                                    ("turn", whole), ("gap", whole)], "path string, content binary")
    axes = {"turn": [0.0, 1.0, 0.5], "gap": [0.0, math.nan, 1.0]}
    listed = spark.createDataFrame([(p, axes.get(p, up)) for p in ("good", "cut", "empty", "null", "turn", "gap", "away")],
                                   "path string, lat_axis array<double>")
    got = {r.path: r.reason for r in archive.sort_out_files(listed, stored).collect()}
    assert got == {"good": None, "cut": "incomplete archive", "empty": "incomplete archive", "null": "incomplete archive",
                   "turn": "invalid latitude axis", "gap": "invalid latitude axis", "away": "no stored content"}


def test_archived_day_digests_count_each_decoded_cell_once(spark, small_dir):
    got = archive.digest_archived_day(spark, small_dir, "2024-02-15")
    assert {r.period for r in got.select("period").distinct().collect()} <= {dt.date(2024, 2, 15), dt.date(2024, 2, 1)}
    claimed = archive.files.discover_files(spark, small_dir, "2024-02-15").toPandas().set_index("path")
    axes = tables.file_manifest(spark, small_dir).where(archive.files.usable_axis(F.col("lat_axis"))).select("path")
    cells = archive.files.archived_cells(spark, small_dir).join(axes, "path").toPandas()
    cells = cells[cells["path"].isin(claimed.index) & np.isfinite(cells["value"])]
    cells = cells.join(claimed[["model", "collection"]], on="path")
    once = cells.drop_duplicates(["model", "collection", "variable", "time", "level", "lat", "lon"])
    edges = once["lat"].isin([-70, -45, -20, 0, 20, 45, 70]).sum()
    excluded = once["variable"].eq("dpres")
    assert not excluded.any() or "dpres" not in {r.variable for r in got.select("variable").distinct().collect()}
    if not excluded.any():
        assert got.agg(F.sum("total_weight")).first()[0] == len(once) + edges


def test_archived_day_check_equals_the_check_of_its_cells(spark, small_dir):
    got = archive.check_archived_day(spark, small_dir, "2024-02-15").toPandas()
    cells = archive.archived_day(spark, small_dir, "2024-02-15", "test").toPandas()
    strata = tables.lat_strata(spark, small_dir).toPandas()
    assert len(got) and not got.duplicated(["model", "reference_month", "id_string"]).any()
    for row in got.itertuples():
        band = strata[strata["stratum"] == row.stratum].iloc[0]
        same = cells[(cells["model"] == row.model) & (cells["collection"] == row.collection)
                     & (cells["variable"] == row.variable) & cells["lat"].between(band["lat_min"], band["lat_max"])
                     & (cells["level"].isna() if math.isnan(row.level) else cells["level"] == row.level)]
        finite = same["value"][np.isfinite(same["value"])]
        assert (row.n_finite, row.no_of_violations_left, row.no_of_violations_right) == (
            len(finite), (finite < row.fence_low).sum(), (finite > row.fence_high).sum())


def test_files_combine_by_their_coordinates(spark):
    day, nan = dt.datetime(2024, 2, 15), math.nan
    rows = [("a", "v", 0.0, 1.0), ("b", "v", 0.0, 1.0), ("b", "v", 0.0, 1.0), ("a", "v", 1.0, nan), ("b", "v", 1.0, 5.0),
            ("a", "v", 2.0, nan), ("c", "v", 3.0, math.inf), ("a", "w", 0.0, 1.0), ("b", "w", 0.0, 1.0000001)]
    cells = spark.createDataFrame([(p, "m", "c", day.date(), v, day, None, lat, 0.0, x) for p, v, lat, x in rows],
                                  "path string, model string, collection string, period date, variable string, "
                                  "time timestamp, level double, lat double, lon double, value double")
    got = {(r.variable, r.lat): (r.n_files, r.least, r.greatest) for r in archive.combine_files(cells).collect()}
    assert got == {("v", 0.0): (2, 1.0, 1.0), ("v", 1.0): (2, 5.0, 5.0), ("v", 2.0): (1, None, None),
                   ("v", 3.0): (1, math.inf, math.inf), ("w", 0.0): (2, 1.0, 1.0000001)}


def test_a_dataset_in_conflict_gives_no_rows(spark, small_dir):
    """Against the same rule in pandas, with files found by their names."""
    axes = tables.file_manifest(spark, small_dir).where(archive.files.usable_axis(F.col("lat_axis"))).select("path", "model")
    cells = archive.files.archived_cells(spark, small_dir).join(axes, "path").toPandas()
    want, refused = {}, 0
    for model in tables.model_catalog(spark, small_dir).collect():
        for collection in model.collections:
            of_model = cells[(cells["model"] == model.model) & ~cells["variable"].isin(model.excluded)]
            named = [p for p in of_model["path"].unique() if fnmatch.fnmatchcase(p, f"*/*{collection}.[0-9]*.nc*") and "retry" not in p]
            for folder in {p.rsplit("/", 1)[0] for p in named}:
                own = of_model[of_model["path"].isin([p for p in named if p.rsplit("/", 1)[0] == folder])]
                values = own.groupby(["variable", "time", "level", "lat", "lon"], dropna=False)["value"].agg(["nunique", "max"])
                if (values["nunique"] > 1).any():
                    refused += 1
                else:
                    want |= {(model.model, collection, folder, *map(str, k)): v for k, v in values["max"].items()}
    got = archive.combined_dataset(spark, small_dir)
    assert len(want) == got.count() == got.select(*archive.DATASET, *archive.CELL_PLACE).distinct().count() > 0
    assert sum(not math.isnan(v) for v in want.values()) == got.where("NOT isnan(value)").count()
    assert got.select("model", "collection", "period").distinct().count() == len({k[:3] for k in want})


def test_one_day_is_built_alone(spark, small_dir):
    whole = facts(baselines.build_daily_digests(spark, small_dir))
    one = baselines.build_daily_digests(spark, small_dir, "2024-02-10", "2024-02-11")
    assert 0 < one.count() < len(whole)
    assert {r.period for r in one.select("period").collect()} == {dt.date(2024, 2, 10)}
    stored = VersionedTable(spark, table_path(spark, f"daily_digests/{data_tag(small_dir)}"), DIGEST_SCHEMA,
                            tuple(DIGEST_PARTITIONS)).read()
    assert facts(stored) == whole


def test_builds_leave_out_files_with_an_invalid_axis(spark, small_dir):
    path = tables.grid_values(spark, small_dir).where("model = 'FCST9'").groupBy("path").count().orderBy(
        F.desc("count"), "path").first().path
    manifest = spark.createDataFrame([(path, [1.0, 1.0])], "path string, lat_axis array<double>")
    kept = baselines.values_to_build(spark, small_dir, None, None, manifest)
    everything = tables.grid_values(spark, small_dir)
    assert kept.where(F.col("path") == path).isEmpty()
    assert kept.count() == everything.where(F.col("path") != path).count()


def test_a_month_without_digests_is_refused(spark, small_dir):
    with pytest.raises(FileNotFoundError):
        baselines.merge_month_baselines(spark, small_dir, month="2021-03")


def test_check_reads_the_published_month(spark, small_dir):
    got = report.publish_and_check(spark, small_dir).toPandas()
    merged = {r.id_string: r.total_weight for r in baselines.merge_month_baselines(spark, small_dir).collect()}
    new = got["reference_month"].eq(dt.date(2023, 3, 1)) & got["model"].eq("FCST9") & got["id_string"].isin(merged)
    assert new.any() and (got[new]["baseline_weight"] == got[new]["id_string"].map(merged)).all()
    plain = report.report_of_date(spark, small_dir, "2024-02-15").toPandas()
    both = got[~new].merge(plain, on=["model", "reference_month", "id_string"], suffixes=("", "_plain"))
    assert len(both) == (~new).sum()
    for name in ("fence_low", "fence_high", "n_finite", "no_of_total_violations"):
        assert both[name].equals(both[f"{name}_plain"].rename(name)), name


def test_built_months_serve_later_checks(spark, small_dir):
    built = baselines.build_baselines(spark, small_dir, "2024-02-01", "2024-03-01", store="served")
    assert {(r.year, r.month) for r in built.select("year", "month").distinct().collect()} == {(2024, 2)}
    assert built.groupBy(*BASELINE_KEY).count().where("count > 1").isEmpty()
    # The same values a year later meet the baselines just built.
    later = tables.grid_values(spark, small_dir, dt.date(2024, 2, 1), dt.date(2024, 3, 1)).withColumn(
        "time", F.col("time") + F.expr("interval 366 days"))
    checked = report.check_period_frame(later, tables.model_catalog(spark, small_dir), tables.lat_strata(spark, small_dir),
                                        baselines.baseline_store(spark, small_dir, "served").read(), "2025-02")
    assert {r.reference_month for r in checked.select("reference_month").distinct().collect()} == {dt.date(2024, 2, 1)}


def test_worst_slices_add_up_to_the_report(spark, small_dir):
    bins = report.diagnose_worst_slices(spark, small_dir)
    worst = {r["rank"]: r.no_of_total_violations for r in report.top_violations_job(spark, small_dir).collect()}
    sums = bins.groupBy("rank").agg(F.sum("count").alias("all"), F.first("n").alias("n"), F.sum("n_outside").alias("out"),
                                    F.count("*").alias("bins")).collect()
    assert sums and all(r["all"] == r.n and r.out == worst[r["rank"]] and r.bins == 100 for r in sums)
