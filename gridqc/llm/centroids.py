"""Clusters of vectors around moving centroids, each vector placed by a threshold search.

In every dimension the centroids are sorted by their value there.  A vector walks outwards
from its own value in all these lists at once, and works out the distance to each
centroid it meets.  One that it has not met yet is at least as far off in every dimension as
the walk has come, so the search ends once these gaps add up to more than the best distance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridqc.llm.store import RunTables, read_table

CLUSTERS, ROUNDS, DIMENSIONS = 40, 5, 64
# Grid steps in one unit of an embedding.
STEPS = 256
# Components up to this size keep squared distances within 64 bits in up to 128 dimensions.
LARGEST = 1 << 27
# Vectors that walk together.
ROWS_AT_ONCE = 1024


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each vector (the smaller one on ties), and its squared distance."""
    n, dims = vectors.shape
    order = np.argsort(centroids, axis=0, kind="stable")
    # Both ends of each list are closed by values that are never the nearer ones.
    values = np.take_along_axis(centroids, order, axis=0)
    ends = np.full((1, dims), 8 * LARGEST)
    values = np.concatenate([-ends, values, ends])
    right = 1 + np.stack([np.searchsorted(values[1:-1, d], vectors[:, d]) for d in range(dims)], axis=1)
    left = right - 1

    best = np.full(n, np.iinfo(np.int64).max)
    cluster = np.zeros(n, np.int64)
    met = np.zeros((n, len(centroids)), bool)
    active, every = np.arange(n), np.arange(dims)
    while len(active):
        here, lo, hi = vectors[active], left[active], right[active]
        below, above = here - values[lo, every], values[hi, every] - here
        down = below <= above
        reached = order[np.where(down, lo, hi) - 1, every]
        left[active], right[active] = lo - down, hi + ~down

        new = np.zeros((len(active), len(centroids)), bool)
        new[np.arange(len(active))[:, None], reached] = True
        who, which = np.nonzero(new & ~met[active])
        met[active] |= new
        distance = np.full(new.shape, np.iinfo(np.int64).max)
        distance[who, which] = ((here[who] - centroids[which]) ** 2).sum(axis=1)
        first = distance.argmin(axis=1)
        found = distance[np.arange(len(active)), first]
        better = (found < best[active]) | ((found == best[active]) & (first < cluster[active]))
        best[active[better]], cluster[active[better]] = found[better], first[better]

        frontier = (np.minimum(below, above) ** 2).sum(axis=1)
        active = active[(frontier <= best[active]) & ~met[active].all(axis=1)]
    return cluster, best


def _placed(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple]:
    """(ids, vectors, clusters, distances) of a few rows at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(at, ROWS_AT_ONCE)
            vectors = part.column(1).flatten().to_numpy().reshape(part.num_rows, -1)
            yield part.column(0), vectors, *nearest(vectors, centroids)


def _sums(centroids: np.ndarray) -> Callable:
    """Each task's vectors added up by cluster: one row for each cluster that it met."""
    schema = pa.schema([("cluster", pa.int32()), ("n", pa.int64()), ("sums", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for _, vectors, cluster, _ in _placed(batches, centroids):
            n += np.bincount(cluster, minlength=len(n))
            np.add.at(sums, cluster, vectors)
        some = np.flatnonzero(n)
        yield pa.record_batch([pa.array(some, pa.int32()), pa.array(n[some]),
                               pa.array(list(sums[some]), pa.list_(pa.int64()))], schema=schema)
    return run


def _assignments(centroids: np.ndarray) -> Callable:
    names = ["vec_id", "cluster", "distance"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, cluster, distance in _placed(batches, centroids):
            yield pa.record_batch([ids, pa.array(cluster, pa.int32()), pa.array(distance)], names=names)
    return run


def _moved(usable: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids after one round: the mean of their vectors, rounded down; empty ones stay."""
    parts = usable.mapInArrow(_sums(centroids), "cluster int, n long, sums array<long>")
    means = (parts.select("cluster", "n", F.posexplode("sums").alias("dimension", "part"))
             .groupBy("cluster", "dimension")
             .agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")))
    moved = centroids.copy()
    for row in means.collect():  # one number for each dimension of a centroid
        moved[row["cluster"], row["dimension"]] = int(row["total"]) // row["n"]
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS,
                    dimensions: int = DIMENSIONS, seed: int = 2) -> DataFrame:
    """Put each vector into the cluster of its nearest centroid, after ``rounds`` moves of all centroids.

    ``vectors`` has ``vec_id`` (long) and ``vector`` (array of long); other columns are ignored.
    Rows with a NULL ``vec_id``, a NULL component, or other than ``dimensions`` components take no part; a component beyond 2^27 is an error, as distances would not fit 64 bits.  Repeated
    rows count as often as they come.  The first centroids are the vectors whose
    ``seed:vec_id`` has the smallest SHA-256; fewer vectors than ``clusters`` give as many clusters as
    there are vectors.  Ties go to the centroid with the smaller number.

    Each round is one pass over the vectors, which returns no more than one sum for each cluster and task.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and ``inertia`` (distances
    added up over the cluster and over all), and ``centroid_sha256``, a hash of the centroid's components.
    """
    spark = vectors.sparkSession
    tables = RunTables(spark, "centroids")
    usable = tables.keep(
        vectors.where(f"vec_id IS NOT NULL AND size(vector) = {dimensions}")
        .where("forall(vector, x -> x IS NOT NULL)")
        .select(F.col("vec_id").cast("long"), F.expr(
            f"transform(vector, x -> IF(abs(x) <= {LARGEST}, x, "
            "bigint(raise_error('vector component beyond 2^27'))))").alias("vector")), "usable")
    first = (usable.select("vector", F.sha2(F.concat_ws(":", F.lit(seed), "vec_id"), 256).alias("draw"))
             .orderBy("draw", "vector").limit(clusters).collect())
    result = ("vec_id long, cluster int, distance long, cluster_inertia long, inertia long, "
              "centroid_sha256 string")
    if not first:
        return spark.createDataFrame([], result)
    centroids = np.array([row["vector"] for row in first], np.int64)
    for _ in range(rounds):
        centroids = _moved(usable, centroids)

    placed = tables.keep(usable.mapInArrow(_assignments(centroids), "vec_id long, cluster int, distance long"),
                         "placed")
    inertia = {row["cluster"]: row["inertia"] for row in
               placed.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    totals = [(i, own, sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[i])).encode()).hexdigest())
              for i, own in inertia.items()]  # one row for each cluster
    about = spark.createDataFrame(
        totals, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return placed.join(F.broadcast(about), "cluster").select(*[part.split()[0] for part in result.split(", ")])


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of the vectors of ``embeddings`` that have 64 finite components, in 256ths."""
    finite = "forall(embedding, x -> coalesce(x = x AND abs(x) < float('infinity'), false))"
    grid = f"transform(embedding, x -> floor({STEPS} * double(x)))"
    vectors = read_table(spark, data_dir, "embeddings").where(finite)
    return cluster_vectors(vectors.select("vec_id", F.expr(grid).alias("vector")))
