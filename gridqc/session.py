"""Session helpers: a tuned SparkSession and the shared output locations."""

from __future__ import annotations

import hashlib
import os
import re
import tempfile

from pyspark.sql import SparkSession

# Settings every gridqc job relies on.  Timestamps are read and written in UTC,
# adaptive execution coalesces small shuffles and splits skewed join partitions.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

WAREHOUSE_CONF = "gridqc.warehouse"


def get_session(app_name: str = "gridqc", master: str | None = None,
                conf: dict[str, str] | None = None) -> SparkSession:
    """Return a SparkSession with the gridqc defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, or None."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    return spark.sparkContext.getCheckpointDir()


def warehouse_root(spark: SparkSession) -> str:
    """Root folder for tables that gridqc jobs write.

    Taken from ``gridqc.warehouse`` when set, else a ``gridqc`` folder inside
    the shared checkpoint folder.  Raises when neither is configured, because
    a machine-local default would silently lose data on a cluster.
    """
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if root:
        return root.rstrip("/")
    ckpt = checkpoint_dir(spark)
    if not ckpt:
        if not re.match(r"local($|\[)", spark.sparkContext.master):
            raise RuntimeError(
                "No output location: set gridqc.warehouse or spark.checkpoint.dir")
        root = tempfile.mkdtemp(prefix="gridqc-")
        spark.conf.set(WAREHOUSE_CONF, root)
        return root
    return os.path.join(ckpt.rstrip("/"), "gridqc")


def data_tag(data_dir: str) -> str:
    """Short fixed name of a data folder, so that tables made from different folders stay apart."""
    where = data_dir if "://" in data_dir else os.path.abspath(data_dir)
    return hashlib.md5(where.rstrip("/").encode()).hexdigest()[:12]


def table_path(spark: SparkSession, name: str) -> str:
    """Location of a named gridqc table under the warehouse root."""
    return f"{warehouse_root(spark)}/{name}"
