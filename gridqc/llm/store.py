"""Tables that one run of a job writes into the cluster's shared folder.

Writing and rereading a table cuts the lineage: a lost executor costs only the
tasks of the current step.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from gridqc.session import warehouse_root
from gridqc.sinks import delete_own_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


class RunTables:
    """Parquet tables of one run, in a new folder under the shared output root.

    Tables that later steps no longer need are dropped with ``drop``; the rest
    back the returned DataFrame and go when the application ends.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = f"{warehouse_root(spark)}/runs/{job}-{uuid.uuid4().hex}"
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.root)
        files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        files.mkdirs(path)
        files.deleteOnExit(path)

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def keep(self, df: DataFrame, table: str) -> DataFrame:
        """Write ``df`` and return the written table.

        Such tables grow with the corpus, and their compressed files say little about
        their size in memory.  So Spark is told to join them by sort and merge at every size.
        """
        df.write.parquet(self.path(table))
        return self.spark.read.schema(df.schema).parquet(self.path(table)).hint("merge")

    def drop(self, *tables: str) -> None:
        for table in tables:
            delete_own_path(self.spark, self.path(table))
