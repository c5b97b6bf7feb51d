"""Grid-file decoding, and streams that restart and still equal the batch result."""

from __future__ import annotations

import datetime as dt
import io

import numpy as np
from pyspark.sql import functions as F

from gridqc.functions.keys import KEY
from gridqc.plans.baselines import slice_digests
from gridqc.sources import tables
from gridqc.sources.files import archived_cells, scan_grid
from gridqc.streaming import incremental
from gridqc.streaming.incremental import land, stream_digests_to, streamed_digests


def test_scan_grid_applies_fill_and_scale(spark):
    """One whole file, one cut short on purpose, and one that is no grid file."""
    buffer = io.BytesIO()
    np.savez(buffer, **{
        "valid_time": np.array([1_706_745_600]), "y": np.array([0.0, 0.5]), "x": np.array([10.0]),
        "pressure": np.array([850.0, 500.0]), "flat": np.array([[[3], [-99]]], np.int16),
        "flat:_FillValue": np.int16(-99), "flat:scale_factor": np.float64(0.5), "flat:add_offset": np.float64(1.0),
        "deep": np.arange(4, dtype=np.float32).reshape(1, 2, 2, 1)})
    whole = buffer.getvalue()
    files = spark.createDataFrame([("a", whole), ("b", whole[:300]), ("c", b"text")], "path string, content binary")
    manifest = spark.createDataFrame([(p, n, "y", "valid_time", "pressure") for p, n in (("a", 2), ("b", 2), ("c", 0))],
                                     "path string, n_vars int, lat_name string, time_name string, lev_name string")
    got = {(r.variable, r.level, r.lat): (r.value, r.time.timestamp()) for r in scan_grid(files, manifest).collect()}
    assert {v[1] for v in got.values()} == {1_706_745_600}
    assert np.isnan(got.pop(("flat", None, 0.5))[0])
    assert {k: v[0] for k, v in got.items()} == {
        ("flat", None, 0.0): 2.5, ("deep", 850.0, 0.0): 0.0, ("deep", 850.0, 0.5): 1.0,
        ("deep", 500.0, 0.0): 2.0, ("deep", 500.0, 0.5): 3.0}


def test_archived_cells_hold_the_landed_values(spark, small_dir):
    where = ["path", "variable", "time", "level", "lat", "lon"]
    cells = archived_cells(spark, small_dir)
    landed = (spark.read.parquet(f"{small_dir}/grid_values.parquet").where("value = value AND abs(value) < 1e30")
              .join(cells.select("path").distinct(), "path").toPandas())
    both = landed.merge(cells.toPandas(), on=where)
    assert len(landed) > 0 and set(landed["path"] + landed["variable"]) == set(both["path"] + both["variable"])
    off = (both["value_x"] - both["value_y"]).abs() / both["value_x"].abs().clip(lower=1e-30)
    assert off.median() < 1e-3


def test_stream_restart_equals_batch(spark, small_dir, tmp_path):
    grid = tables.grid_values(spark, small_dir)
    catalog = tables.model_catalog(spark, small_dir)
    strata = tables.lat_strata(spark, small_dir)
    # Land the rows as three files in ingestion order; the stream sees two, stops, then the third.
    cut = grid.select(F.percentile_approx(F.unix_micros("ingested_at"), [0.4, 0.8]).alias("c")).first().c
    source = tmp_path / "landing"
    parts = [grid.where(F.unix_micros("ingested_at") <= cut[0]),
             grid.where((F.unix_micros("ingested_at") > cut[0])
                        & (F.unix_micros("ingested_at") <= cut[1])),
             grid.where(F.unix_micros("ingested_at") > cut[1])]
    for i, part in enumerate(parts[:2]):
        part.coalesce(1).write.parquet(str(source / f"part{i}"))
    root = str(tmp_path / "state")
    src = str(source) + "/*"
    stream_digests_to(spark, src, catalog, strata, root)
    parts[2].coalesce(1).write.parquet(str(source / "part2"))
    stream_digests_to(spark, src, catalog, strata, root)
    got = streamed_digests(spark, root)
    want = slice_digests(grid, catalog, strata, "day", cadence="day")
    keys = ["model", "period"] + KEY

    def facts(df):
        return {tuple(r[k] for k in keys): (r.total_weight, r.vmin, r.vmax)
                for r in df.select(*keys, "total_weight", "vmin", "vmax").collect()}
    assert facts(got) == facts(want)


def test_landing_deals_rows_out_by_their_number(spark, tmp_path, monkeypatch):
    """Rows that come in one partition are sorted by several tasks, and all of them land."""
    monkeypatch.setattr(incremental, "LANDED_TASK_ROWS", 100)
    batch = spark.range(0, 1000, numPartitions=1).select(
        F.lit("m").alias("model"), F.concat(F.lit("v"), F.col("id") % 50).alias("variable"),
        F.timestamp_seconds(F.lit(1_706_745_600) + F.col("id") % 2 * 86_400).alias("time"), "id")
    landing = str(tmp_path / "landing")
    touched = {(r.model, r.day) for r in land(batch, 7, landing).collect()}
    assert touched == {("m", dt.date(2024, 2, 1)), ("m", dt.date(2024, 2, 2))}
    landed = spark.read.parquet(landing)
    assert sorted(r.id for r in landed.select("id").collect()) == list(range(1000))
    in_file = landed.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]
    assert in_file < 250
