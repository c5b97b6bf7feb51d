"""Exact top-k search by inner product with two cover trees.

Queries and data are each indexed by a tree of balls.  A pair of balls is skipped if
even its best possible score is below the worst k-th score of the queries in it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridqc.llm.store import RunTables, read_table

TOP = 20
LEAF_POINTS = 512
MOST_CHILDREN = 16
# Vectors on either side of one task.
DATA_BLOCK, QUERY_BLOCK = 8192, 4096


@dataclass
class Ball:
    """A node of a cover tree: all its points lie within ``radius`` of ``centre``."""

    points: np.ndarray
    centre: np.ndarray
    radius: float
    length: float  # of the centre
    children: list[Ball] = field(default_factory=list)


def cover_tree(vectors: np.ndarray, points: np.ndarray, centre: int) -> Ball:
    """Tree over the rows ``points`` of ``vectors``, around one of them.

    Centres of children are picked farthest first, so they keep apart by at
    least the radius that covers what is left.
    """
    near = np.linalg.norm(vectors[points] - vectors[centre], axis=1)
    ball = Ball(points, vectors[centre], float(near.max()), float(np.linalg.norm(vectors[centre])))
    if len(points) <= LEAF_POINTS or ball.radius == 0:
        return ball
    centres, owner = [centre], np.zeros(len(points), np.int64)
    while len(centres) < MOST_CHILDREN and near.max() > ball.radius / 2:
        centres.append(points[near.argmax()])
        gap = np.linalg.norm(vectors[points] - vectors[centres[-1]], axis=1)
        owner[gap < near] = len(centres) - 1
        near = np.minimum(near, gap)
    ball.children = [cover_tree(vectors, points[owner == i], c) for i, c in enumerate(centres)]
    return ball


def _best_score(a: Ball, b: Ball) -> float:
    """No point of ``a`` has a higher inner product with a point of ``b``."""
    bound = a.centre @ b.centre + a.radius * b.length + b.radius * a.length + a.radius * b.radius
    return bound + 1e-9 * (1 + (a.length + a.radius) * (b.length + b.radius))


def search(queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, data_ids: np.ndarray,
           top: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of the ``top`` best data vectors of each query, best first, ties by smaller id."""
    scores = np.full((len(queries), top), -np.inf)
    ids = np.full((len(queries), top), np.iinfo(np.int64).max)
    pairs = [(cover_tree(queries, np.arange(len(queries)), 0), cover_tree(data, np.arange(len(data)), 0))]
    while pairs:
        ask, hold = pairs.pop()
        if _best_score(ask, hold) < scores[ask.points, -1].min():
            continue
        if ask.children and (not hold.children or ask.radius > hold.radius):
            pairs += [(child, hold) for child in ask.children]
        elif hold.children:
            # The most promising pair comes last and is taken next.
            pairs += sorted([(ask, child) for child in hold.children], key=lambda pair: _best_score(*pair))
        else:
            new = queries[ask.points] @ data[hold.points].T
            new[query_ids[ask.points][:, None] == data_ids[hold.points]] = -np.inf
            better = (new >= scores[ask.points, -1:]).any(axis=1)
            who, new = ask.points[better], new[better]
            new = np.concatenate([scores[who], new], axis=1)
            names = np.concatenate([ids[who], np.broadcast_to(
                data_ids[hold.points], (len(who), len(hold.points)))], axis=1)
            order = np.lexsort((names, -new), axis=-1)[:, :top]
            scores[who] = np.take_along_axis(new, order, axis=1)
            ids[who] = np.take_along_axis(names, order, axis=1)
    return scores, ids


def _search_block(top: int):
    def run(block: pd.DataFrame) -> pd.DataFrame:
        asks = block["asks"].to_numpy(bool)
        columns = ["query_id", "vec_id", "score"]
        if asks.all() or not asks.any():
            return pd.DataFrame([], columns=columns).astype("int64")
        vectors, ids = np.stack(block["vector"].to_list()), block["vec_id"].to_numpy()
        scores, found = search(vectors[asks], ids[asks], vectors[~asks], ids[~asks], top)
        real = np.isfinite(scores)
        return pd.DataFrame({"query_id": np.repeat(ids[asks], real.sum(axis=1)), "vec_id": found[real],
                             "score": scores[real].astype(np.int64)})
    return run


def top_matches(vectors: DataFrame, is_query: str, top: int = TOP) -> DataFrame:
    """The ``top`` highest inner products of each query vector with all other vectors.

    ``vectors`` has ``vec_id`` (long) and ``vector`` (array of whole numbers as
    double); ``is_query`` is a condition on ``vec_id``.  Rows with a NULL ``vec_id``, a
    NULL or empty vector, or a component that is NULL or not finite take no part.
    Vectors are compared only with those of equal length.  Ties go to the smaller ``vec_id``.

    Every block of queries meets every block of data in a task of its own, and the best of
    all blocks are ranked at the end.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.
    """
    tables = RunTables(vectors.sparkSession, "top_matches")
    whole = "forall(vector, x -> coalesce(x = x AND abs(x) < double('infinity'), false))"
    usable = tables.keep(vectors.where(f"vec_id IS NOT NULL AND size(vector) > 0 AND {whole}")
                         .select(F.col("vec_id").cast("long"), "vector"), "usable")
    asked = usable.where(is_query)
    data_blocks, query_blocks = (max(1, -(-n // size)) for n, size in (
        (usable.count(), DATA_BLOCK), (asked.count(), QUERY_BLOCK)))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    data = usable.select("*", F.lit(False).alias("asks"), own(data_blocks).alias("data_block"),
                         each(query_blocks).alias("query_block"))
    queries = asked.select("*", F.lit(True).alias("asks"), each(data_blocks).alias("data_block"),
                           own(query_blocks).alias("query_block"))
    found = (data.unionByName(queries).groupBy("data_block", "query_block", F.size("vector").alias("n"))
             .applyInPandas(_search_block(top), "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("query_id", "rank", "vec_id", "score"))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector of ``embeddings``, on components in 64ths."""
    grid = "transform(embedding, x -> double(floor(64 * double(x))))"
    finite = "forall(embedding, x -> coalesce(x = x AND abs(x) < float('infinity'), false))"
    vectors = read_table(spark, data_dir, "embeddings").where(finite)
    return top_matches(vectors.select("vec_id", F.expr(grid).alias("vector")), "pmod(vec_id, 20) = 0")
