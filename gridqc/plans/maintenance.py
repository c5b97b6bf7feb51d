"""Table maintenance: compaction of many small digest files."""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridqc.session import data_tag, table_path
from gridqc.sinks import delete_own_path, new_version
from gridqc.sources import tables

log = logging.getLogger("gridqc")


# Rows per compacted file: large enough to cut the file count by orders of
# magnitude, small enough that one file is a comfortable task.
ROWS_PER_FILE = 1_000_000
DIGEST_ORDER = ("model", "period", "tile", "collection", "variable", "level", "stratum")


def compact(spark: SparkSession, source: DataFrame, target: str, files: int | None = None,
            sort_cols: tuple[str, ...] = DIGEST_ORDER, rows_per_file: int = ROWS_PER_FILE,
            drop_source_path: str | None = None) -> DataFrame:
    """Rewrite ``source`` into few large files at ``target`` and verify the copy.

    The file count follows the row count (``rows_per_file``) unless
    ``files`` is given.  Rows are range-partitioned on ``sort_cols`` and
    sorted within each file, so a period holding a large share of all rows
    spreads over several files, and ``maxRecordsPerFile`` caps every file.
    The copy must equal the source as a multiset of rows in both directions
    (``exceptAll``); only then is ``drop_source_path`` removed, and only when
    the caller passes a folder it created itself.  Raises on any difference.
    """
    n_rows = source.count()
    n_files = files or max(1, math.ceil(n_rows / rows_per_file))
    (source.repartitionByRange(n_files, *sort_cols).sortWithinPartitions(*sort_cols)
     .write.mode("overwrite").option("maxRecordsPerFile", rows_per_file).parquet(target))
    copy = spark.read.parquet(target).select(*source.columns)
    extra = copy.exceptAll(source).limit(1).count()
    lost = source.exceptAll(copy).limit(1).count()
    if extra or lost:
        raise RuntimeError(f"compacted copy at {target} differs from its source")
    if drop_source_path:
        delete_own_path(spark, drop_source_path)
    log.info("compacted %d rows into %d files at %s", n_rows, n_files, target)
    return copy


def compact_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the stored daily digests into a few large files, verified both ways.

    The source table here belongs to the caller, so it is kept; pass
    ``drop_source_path`` to :func:`compact` for folders this job wrote.
    """
    src = tables.day_digests(spark, data_dir)
    return compact(spark, src, table_path(
        spark, f"compacted_day_digests/{data_tag(data_dir)}/{new_version()}"))
