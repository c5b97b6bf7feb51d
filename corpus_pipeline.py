"""From raw documents to training shards, one written table after another.

Each stage takes all documents that the one before kept, and its decisions hold for
all later ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridqc.llm.decontamination import without_leaks
from gridqc.llm.language import in_known_language
from gridqc.llm.mixing import apply_mix
from gridqc.llm.near_duplicates import keep_one_of_each
from gridqc.llm.sharding import put_in_shards
from gridqc.llm.store import RunTables, read_table


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their language as classified; texts that are NULL or have no letter go."""
    return in_known_language(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no item of the ``benchmark`` table."""
    return without_leaks(docs, read_table(spark, data_dir, "benchmark"))


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the tempered share of their source takes them."""
    return apply_mix(docs)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents with their ``shard`` and their ``slot`` in it."""
    return put_in_shards(docs)


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_by_source),
    ("sharding", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the sharded corpus."""
    tables = RunTables(spark, "corpus")
    docs, last = read_table(spark, data_dir, "documents"), None
    for name, stage in STAGES:
        docs = tables.keep(stage(spark, docs, data_dir), name)
        if last:
            tables.drop(last)
        last = name
    return docs
