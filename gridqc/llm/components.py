"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridqc.llm.store import RunTables


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has an edge.

    ``edges`` has two long columns, ``a`` and ``b``; loops, repeated and
    reversed edges do no harm.  Each round first links every node's larger
    neighbours to its smallest one, then its smaller neighbours, until every
    component is a star around its smallest node.  Each round's edges are a
    written table, and only their count and checksum reach the driver.

    Returns ``node`` and ``component``; nodes without edges are absent.
    """
    tables = RunTables(edges.sparkSession, "components")
    edges = tables.keep(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct(), "edges_0")
    before, step = None, 0
    while True:
        summary = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(summary) == before:
            break
        before, step = tuple(summary), step + 1

        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        lowest = tables.keep(lowest.select("a", F.least("a", "low").alias("low")), f"low_{step}")
        larger = (edges.select(F.col("b").alias("a"), F.col("a").alias("b")).join(lowest, "a")
                  .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        larger = tables.keep(larger, f"larger_{step}")

        lowest = tables.keep(larger.groupBy("a").agg(F.min("b").alias("low")), f"small_{step}")
        smaller = (larger.join(lowest, "a").where("b <> low")
                   .select(F.col("b").alias("a"), F.col("low").alias("b")))
        stars = smaller.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct()
        edges = tables.keep(stars, f"edges_{step}")
        tables.drop(f"low_{step}", f"larger_{step}", f"small_{step}", f"edges_{step - 1}")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
