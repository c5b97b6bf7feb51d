"""Grid files read in slabs and by their headers."""

from __future__ import annotations

import io
import subprocess
import sys
import textwrap
import zipfile

import numpy as np
import pytest

from gridqc.sources import files


def grid_file(save=np.savez_compressed, **more) -> bytes:
    """A made-up file with a packed variable on two levels and a plain one without levels."""
    buffer = io.BytesIO()
    packed = np.arange(2 * 2 * 3 * 4, dtype=np.int16).reshape(2, 2, 3, 4)
    save(buffer, **{
        "valid_time": np.array([0, 3600]), "level": np.array([850.0, 500.0]), "y": np.array([5.0, 0.0, -5.0]),
        "x": np.arange(4.0), "t": packed, "t:scale_factor": np.float64(0.5), "t:add_offset": np.float64(10),
        "t:_FillValue": np.int16(7), "p": np.arange(24.0).reshape(2, 3, 4)} | more)
    return buffer.getvalue()


def test_a_large_file_is_read_in_little_memory():
    """Five million cells take less memory than their decoded columns would."""
    script = textwrap.dedent("""
        import io, resource
        import numpy as np
        from gridqc.sources.files import slab_batch
        from gridqc.sources.gridfile import npz_slabs
        buffer = io.BytesIO()
        np.savez_compressed(buffer, time=np.arange(10), lat=np.linspace(-90, 90, 500), lon=np.arange(1000.0),
                            v=np.zeros((10, 500, 1000), np.int16))
        before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
        assert sum(slab_batch("a", s).num_rows for s in npz_slabs(buffer)) == 5_000_000
        print((resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before) // 1024)
    """)
    done = subprocess.run([sys.executable, "-c", script], capture_output=True, text=True, cwd=files.__file__.rsplit("/", 3)[0])
    assert done.returncode == 0, done.stderr
    assert int(done.stdout) < 120


def test_headers_and_what_the_listing_says_otherwise(spark):
    only_axes = io.BytesIO()
    np.savez(only_axes, lat=np.arange(3.0))
    stored = spark.createDataFrame([("a", grid_file()), ("b", grid_file()), ("new", grid_file()), ("cut", grid_file()[:-40]),
                                    ("text", b"notes"), ("axes", only_axes.getvalue())], "path string, content binary")
    axis = [5.0, 0.0, -5.0]
    listed = spark.createDataFrame([("a", 2, "y", "level", "valid_time", axis), ("b", 3, "y", None, "time", axis[::-1]),
                                    ("cut", 2, "y", "level", "valid_time", axis)],
                                   "path string, n_vars int, lat_name string, lev_name string, time_name string, lat_axis array<double>")
    rows = files.listing_differences(files.file_headers(stored), listed).collect()
    about = {(r.path, r.variable): (r.level_name, r.n_time, r.n_level, r.n_lat, r.n_lon, r.packed) for r in rows if r.readable}
    assert about == {(p, v): own for p in ("a", "b", "new") for v, own in {
        "t": ("level", 2, 2, 3, 4, True), "p": (None, 2, None, 3, 4, False)}.items()}
    assert {r.path for r in rows if not r.readable} == {"cut", "text"}
    assert {r.path: r.differs for r in rows} == {
        "a": [], "b": ["n_vars", "lev_name", "time_name", "lat_axis"], "new": None, "cut": None, "text": None}
