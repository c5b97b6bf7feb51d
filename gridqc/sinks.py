"""Writing gridqc tables: partition-replacing writes and a versioned upsert store."""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridqc.operators.sizing import join_on_keys, small_side
from gridqc.session import data_tag, table_path

log = logging.getLogger("gridqc")


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def delete_own_path(spark: SparkSession, path: str) -> None:
    """Remove a folder this run created itself (never a caller's path)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def replace_partitions(df: DataFrame, path: str, partition_cols: list[str],
                       gather: bool = True) -> None:
    """Write ``df`` partitioned by ``partition_cols``, replacing only the partitions it holds.

    Dynamic partition overwrite makes a rerun of the same period idempotent
    while leaving every other period untouched.  With ``gather`` (for
    summaries, whose rows per partition are bounded by the number of slices)
    rows are first gathered by partition value, so each partition folder
    gets one file instead of one from every task.  Raw rows, where one
    partition value may hold a large share of all rows, are written with
    ``gather=False`` so no single task receives a whole partition.
    """
    out = df.repartition(*partition_cols) if gather else df
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned table back with its declared column types."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def store_result(df: DataFrame, data_dir: str, name: str, partition_cols: tuple[str, ...] = ()) -> DataFrame:
    """Write a job's result into a folder of its own and return what was written.

    Results of other runs and other data folders stay readable.
    """
    spark = df.sparkSession
    path = table_path(spark, f"{name}/{data_tag(data_dir)}/{new_version()}")
    df.write.partitionBy(*partition_cols).parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def log_rows(df: DataFrame) -> None:
    """Log each row from the executors, so that a long list never passes through the driver."""

    # A local function is shipped by value, so workers need no gridqc install.
    def write(rows) -> None:
        import logging as worker_logging
        logger = worker_logging.getLogger("gridqc")
        for row in rows:
            logger.warning(" ".join(map(str, row)))

    df.foreachPartition(write)


def new_version() -> str:
    """Sortable unique version id: UTC time to the microsecond, then a random tag."""
    now = dt.datetime.now(dt.timezone.utc)
    return f"{now:%Y%m%d%H%M%S%f}-{uuid.uuid4().hex[:8]}"


class VersionedTable:
    """A table published in whole-partition versions.

    Data files live under ``root/data/version=<id>/<partition columns>``; a
    small ``root/versions`` table lists committed (partition, version) pairs.
    Writers add a new version of each partition they change and only then
    append its entry, so a failed write changes nothing and readers keep
    seeing the previous version until the new one is published.  One writer
    at a time.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType,
                 partition_cols: tuple[str, ...] = ("model", "year", "month")):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.partition_cols = list(partition_cols)
        self.data_path = f"{self.root}/data"
        self.manifest_path = f"{self.root}/versions"

    def exists(self) -> bool:
        return path_exists(self.spark, self.manifest_path)

    def _manifest_schema(self) -> T.StructType:
        fields = [self.schema[c] for c in self.partition_cols]
        return T.StructType(fields + [T.StructField("version", T.StringType(), False)])

    def current_versions(self) -> DataFrame:
        m = self.spark.read.schema(self._manifest_schema()).parquet(self.manifest_path)
        if not self.partition_cols:
            # A snapshot table: the newest version replaces the whole table.
            return m.agg(F.max("version").alias("version"))
        return m.groupBy(*self.partition_cols).agg(F.max("version").alias("version"))

    def read(self) -> DataFrame:
        """The newest published version of every partition; only folders of current versions are read."""
        if not self.exists():
            return self.spark.createDataFrame([], self.schema)
        current = self.current_versions()
        versions = [row["version"] for row in current.select("version").distinct().collect()]  # one for each run
        return (self._data(versions).join(small_side(current), self.partition_cols + ["version"], "left_semi")
                .select(*self.schema.fieldNames()))

    def read_version(self, version: str) -> DataFrame:
        """What one run has published."""
        return self._data([version]).select(*self.schema.fieldNames())

    def _data(self, versions: list[str]) -> DataFrame:
        schema = T.StructType([*self.schema.fields, T.StructField("version", T.StringType())])
        folders = [f"{self.data_path}/version={version}" for version in versions]
        folders = [folder for folder in folders if path_exists(self.spark, folder)]  # an empty result has none
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", self.data_path).parquet(*folders)

    def publish(self, df: DataFrame, partitions: DataFrame | Column | None = None) -> str:
        """Write ``df`` as a new version of every partition it touches.

        ``partitions`` lists those partitions when the caller knows them;
        otherwise they are read back from the written files.  A condition on
        the partition columns adds the stored partitions that meet it, so
        those that ``df`` no longer fills become empty.
        """
        version = new_version()
        stale = None
        if isinstance(partitions, Column):
            if self.exists():
                stale = self.current_versions().where(partitions).select(*self.partition_cols)
            partitions = None
        (df.select(*self.schema.fieldNames()).withColumn("version", F.lit(version))
         .write.mode("append").partitionBy("version", *self.partition_cols)
         .parquet(self.data_path))
        if not self.partition_cols:
            written = self.spark.createDataFrame([(version,)], self._manifest_schema())
        else:
            if partitions is None:
                partitions = self.read_version(version).select(*self.partition_cols)
            if stale is not None:
                partitions = partitions.unionByName(stale)
            written = (partitions.select(*[F.col(c).cast(self.schema[c].dataType)
                                           for c in self.partition_cols])
                       .distinct().withColumn("version", F.lit(version)))
        written.coalesce(1).write.mode("append").parquet(self.manifest_path)
        return version

    def upsert(self, batch: DataFrame, key: list[str]) -> str:
        """Insert or replace rows by ``key``; whole partitions are republished.

        Keys of the touched partitions that the batch lacks survive unchanged.
        The batch is computed once, into a staging folder this call creates
        (and removes); a batch holding a key twice is rejected there, before
        anything becomes visible.
        """
        staging = f"{self.root}/staging/{new_version()}"
        batch.select(*self.schema.fieldNames()).write.parquet(staging)
        try:
            staged = self.spark.read.schema(self.schema).parquet(staging)
            dupes = staged.groupBy(*key).count().where(F.col("count") > 1).limit(1).count()
            if dupes:
                raise ValueError(f"batch holds duplicate keys on {key}")
            touched = staged.select(*self.partition_cols).distinct()
            current = self.read().join(small_side(touched), self.partition_cols, "left_semi")
            kept = join_on_keys(current, staged.select(*key), key, "left_anti")
            merged = kept.unionByName(staged)
            return self.publish(merged, touched if self.partition_cols else None)
        finally:
            delete_own_path(self.spark, staging)


def replace_in_scope(spark: SparkSession, df: DataFrame, path: str, schema: T.StructType,
                     partition_cols: list[str], scope: DataFrame | Column) -> DataFrame:
    """Publish ``df`` as the whole content of the partitions in ``scope``, and return them.

    ``scope`` lists every partition that the run covered, or is a condition that
    they meet.  One without rows becomes empty, so results that no longer hold do
    not outlive a rerun.
    """
    store = VersionedTable(spark, path, schema, tuple(partition_cols))
    if not isinstance(scope, Column):
        scope = scope.select(*partition_cols).distinct()
    return store.read_version(store.publish(df.hint("rebalance", *partition_cols), scope))
