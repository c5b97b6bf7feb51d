"""Mergeable digests of value distributions, built and merged as Spark jobs.

A digest is a list of (mean, weight) centroids in ascending mean plus the
exact minimum, maximum and total weight.  It follows the t-digest of Dunning
and Ertl (2019): centroids are narrow in both tails and wide in the middle,
evenly spaced on a logit scale.  Two things are added to where one centroid
ends and the next begins:

* Each probability of the quantile grid lies in the middle of a centroid of its
  own, no wider than half the allowed error.  So the digest's value there is a
  mean of values that near, whatever the distribution.
* A value that holds a large share of the weight never shares a centroid with
  others, so digests of repeated values merge without loss.

A heavy point may be split over several centroids of the same mean.

Tasks first compress what they hold to a finer digest with ``PARTIAL_LIMIT``
centroids, and only those are shuffled, by slice and as one row for each digest.
Tasks read the centroids of one slice after another and compress on the way, so
their memory stays bounded for any number of slices and any size of one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridqc.functions.quantiles import QUANTILE_GRID
from gridqc.operators.sizing import join_on_keys

DEFAULT_COMPRESSION = 300
# Centroids of a digest that is still to be merged.  At 2000, 3 of 24 months merged from days of
# normal or log-normal values broke the allowed error at some probability; at 10000, none did.
PARTIAL_LIMIT = 10_000
CENTROID = T.StructType([T.StructField("mean", T.DoubleType()),
                         T.StructField("weight", T.DoubleType())])
CENTROIDS = T.ArrayType(CENTROID)
ROW_FIELDS = ["mean", "weight", "cmin", "cmax"]
# Hash of a row's keys, by which tasks read their rows in order.
KEY_HASH = "key_hash"
PARTIAL_FLUSH_ROWS = 500_000


def _window_edges(total: float) -> np.ndarray:
    """Ranks around each grid probability: half the allowed error to either side."""
    p = np.asarray(QUANTILE_GRID)
    half = 0.01 * np.minimum(p, 1 - p) * total
    # In steps of a power of two, so that the weights of split points add up exactly.
    step = 2.0 ** (np.floor(np.log2(total)) - 50)
    edges = np.round(np.concatenate([p * total - half, p * total + half]) / step) * step
    return np.unique(edges[(edges > 0) & (edges < total)])


def _spaced_ends(ends: np.ndarray, least: float, taken: np.ndarray, room: int) -> np.ndarray:
    """Up to ``room`` ends of points, evenly spaced on a logit scale, beside those already ``taken``.

    In the tails many places fall on the same point, so more are tried until the room is used.
    """
    total = ends[-1]
    reach = np.log(2 * max(total / least, 1.0))
    found, fewest, most = ends[-1:], room, 20 * room
    places = fewest
    for _ in range(8):
        ranks = total / (1 + np.exp(-np.linspace(-reach, reach, int(places))))
        at = np.minimum(np.searchsorted(ends, ranks), len(ends) - 1)
        more = ends[at[np.flatnonzero(np.diff(at, prepend=-1))]]
        known = taken[np.minimum(np.searchsorted(taken, more), len(taken) - 1)] == more
        if np.count_nonzero(~known) <= room:
            found, fewest = more, places
        else:
            most = places
        places = np.sqrt(fewest * most)
    return found


def compress(points: np.ndarray, limit: int) -> np.ndarray:
    """Compress points (columns mean, weight, cmin, cmax; ascending mean) to at most ``limit`` rows."""
    first = np.flatnonzero(np.r_[True, points[1:, 0] != points[:-1, 0]])
    mean, weight = points[first, 0], np.add.reduceat(points[:, 1], first)
    low, high = np.minimum.reduceat(points[:, 2], first), np.maximum.reduceat(points[:, 3], first)
    if len(mean) <= limit - 1 - 2 * len(QUANTILE_GRID) and weight.min() == weight.max() == 1:
        return np.column_stack([mean, weight, low, high])

    ends = np.cumsum(weight)
    total = ends[-1]
    starts = np.r_[0.0, ends[:-1]]
    cuts = _window_edges(total)
    room = limit - 1 - len(cuts)
    if len(mean) <= room:
        cuts = np.r_[cuts, ends]
    else:
        heavy = np.argsort(-weight, kind="stable")[:room // 3]
        heavy = heavy[weight[heavy] > total / (2 * limit)]
        cuts = np.union1d(cuts, np.r_[starts[heavy], ends[heavy]])
        cuts = np.r_[cuts, _spaced_ends(ends, weight.min(), cuts, limit - 1 - len(cuts)), total]
    cuts = np.unique(cuts[cuts > 0])

    edges = np.union1d(ends, cuts)
    width = np.diff(edges, prepend=0.0)
    middle = edges - width / 2
    row = np.minimum(np.searchsorted(ends, middle), len(ends) - 1)
    part = np.flatnonzero(np.diff(np.searchsorted(cuts, middle), prepend=-1))
    sums = np.add.reduceat(width, part)
    least, most = mean[row[part]], mean[row[np.r_[part[1:], len(row)] - 1]]
    average = np.where(least == most, least,
                       np.clip(np.add.reduceat(width * mean[row], part) / sums, least, most))
    return np.column_stack([average, sums, np.minimum.reduceat(low[row], part),
                            np.maximum.reduceat(high[row], part)])


def _group_codes(table: pa.Table, keys: list[str]) -> np.ndarray:
    """Integer code per distinct key tuple of an Arrow table (NULL is a value)."""
    code, most = np.zeros(table.num_rows, dtype=np.int64), 1
    for k in keys:
        enc = pc.dictionary_encode(table[k].combine_chunks())
        size = len(enc.dictionary)
        if most * (size + 1) >= 2 ** 63:
            code = np.unique(code, return_inverse=True)[1].astype(np.int64)
            most = table.num_rows
        code = code * (size + 1) + pc.fill_null(enc.indices, size).to_numpy(zero_copy_only=False)
        most *= size + 1
    return code


def _compress_groups(table: pa.Table, keys: list[str], limit: int) -> tuple[pa.Table, list[np.ndarray]]:
    """One row of ``keys`` and one array of centroids for each key tuple of ``table``."""
    codes = _group_codes(table, keys)
    points = np.column_stack([table[c].to_numpy() for c in ROW_FIELDS])
    order = np.lexsort((points[:, 1], points[:, 0], codes))
    first = np.flatnonzero(np.r_[True, np.diff(codes[order]) != 0])
    groups = np.split(points[order], first[1:])
    return table.select(keys).take(pa.array(order[first])), [compress(g, limit) for g in groups]


def _as_rows(keys: pa.Table, digests: list[np.ndarray]) -> pa.Table:
    """Centroids as one row each."""
    rows = keys.take(pa.array(np.repeat(np.arange(len(digests)), [len(d) for d in digests])))
    for name, column in zip(ROW_FIELDS, np.concatenate(digests).T):
        rows = rows.append_column(name, pa.array(column))
    return rows


def _as_lists(keys: pa.Table, digests: list[np.ndarray]) -> pa.Table:
    """One row per key tuple, with its centroids as a list."""
    every = np.concatenate(digests)
    items = pa.StructArray.from_arrays([pa.array(every[:, 0]), pa.array(every[:, 1])], ["mean", "weight"])
    offsets = np.cumsum([0, *map(len, digests)]).astype(np.int32)
    summary = {"total_weight": [d[:, 1].sum() for d in digests], "vmin": [d[:, 2].min() for d in digests],
               "vmax": [d[:, 3].max() for d in digests]}
    for name, column in summary.items():
        keys = keys.append_column(name, pa.array(column, pa.float64()))
    return keys.append_column("centroids", pa.ListArray.from_arrays(pa.array(offsets), items))


def _compress_stream(keys: list[str], limit: int, lists: bool = True, flush_rows: int = PARTIAL_FLUSH_ROWS):
    """Compressor of centroid rows for ``mapInArrow``, which come in the order of their ``KEY_HASH``.

    Whenever the buffered rows pass ``flush_rows``, all key tuples but the last are complete: they are
    compressed to ``limit`` centroids and returned.  What has come of the last becomes a partial digest.
    """
    columns = [*keys, *ROW_FIELDS, KEY_HASH]

    def finished(table):
        done = _compress_groups(table, keys, limit)
        return (_as_lists(*done) if lists else _as_rows(*done)).to_batches()

    def run(batches):
        buffer, rows = [], 0
        for batch in batches:
            if batch.num_rows:
                # Spark marks some columns as never null, those of partial digests are not.
                buffer.append(pa.Table.from_arrays([batch[c] for c in columns], columns))
                rows += batch.num_rows
            if rows > flush_rows:
                table = pa.concat_tables(buffer)
                place = table[KEY_HASH].to_numpy()
                start = int(np.argmax(place == place[-1]))
                if start:
                    yield from finished(table.slice(0, start))
                last = _as_rows(*_compress_groups(table.slice(start), keys, PARTIAL_LIMIT))
                buffer = [last.append_column(KEY_HASH, pa.array(np.full(last.num_rows, place[-1])))]
                rows = last.num_rows
        if buffer:
            yield from finished(pa.concat_tables(buffer))
    return run


cloudpickle.register_pickle_by_value(__import__(__name__, fromlist=["_"]))


def _by_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of a partition in an order that keeps those of each key tuple together."""
    return rows.withColumn(KEY_HASH, F.xxhash64(*keys)).sortWithinPartitions(KEY_HASH)


def _compressed(rows: DataFrame, keys: list[str], limit: int) -> DataFrame:
    """One digest per partition and key tuple from centroid rows in the order of their ``KEY_HASH``."""
    schema = T.StructType([rows.schema[k] for k in keys]
                          + [T.StructField(c, T.DoubleType()) for c in ("total_weight", "vmin", "vmax")]
                          + [T.StructField("centroids", CENTROIDS)])
    return rows.mapInArrow(_compress_stream(keys, limit), schema)


def _merged(digests: DataFrame, keys: list[str], compression: int) -> DataFrame:
    """One digest per key tuple from its digests, wherever they are.

    Whole digests are shuffled and sorted.  Their centroids become rows after that, in the same order.
    """
    together = _by_key(digests.select(*keys, "vmin", "vmax", "centroids").repartition(*keys), keys)
    rows = together.select(*keys, KEY_HASH, F.col("vmin").alias("cmin"), F.col("vmax").alias("cmax"), F.inline("centroids"))
    return _compressed(rows.where("weight > 0"), keys, compression)


def digest_values(df: DataFrame, keys: list[str], value_col: str = "value",
                  weight_col: str | None = None, compression: int = DEFAULT_COMPRESSION) -> DataFrame:
    """One digest per key tuple of the given (already finite) values.

    Returns keys, compression, total_weight, vmin, vmax and centroids.
    Rows with non-positive weight are ignored.

    Values of a key are brought together before they are compressed: scattered over
    thousands of tasks, each would hold too few to make a digest smaller than its values.
    Adaptive execution splits large keys, whose parts then meet as a few hundred centroids each.
    """
    value = F.col(value_col).cast("double")
    weight = F.col(weight_col).cast("double") if weight_col else F.lit(1.0)
    together = df.select(*keys, value.alias("mean"), weight.alias("weight")).where("weight > 0").hint("rebalance", *keys)
    points = _by_key(together, keys).select("*", F.col("mean").alias("cmin"), F.col("mean").alias("cmax"))
    return _merged(_compressed(points, keys, PARTIAL_LIMIT), keys, compression).select(
        *keys, F.lit(compression).cast("int").alias("compression"), "total_weight", "vmin", "vmax",
        "centroids")


def centroid_rows(digests: DataFrame, keys: list[str]) -> DataFrame:
    """Inline stored centroids as (keys, mean, weight, cmin, cmax) rows."""
    return (digests.select(*keys, F.inline("centroids"))
            .where(F.col("weight") > 0)
            .select(*keys, "mean", "weight", F.col("mean").alias("cmin"),
                    F.col("mean").alias("cmax")))


def usable_digests(digests: DataFrame) -> DataFrame:
    """Stored digests with a readable, non-empty centroid list."""
    return digests.where(F.col("centroids").isNotNull() & (F.size("centroids") > 0))


def merge_digests(digests: DataFrame, keys: list[str], compression: int = DEFAULT_COMPRESSION,
                  count_col: str | None = None) -> DataFrame:
    """Merge stored digests per key tuple by adding their centroids as weighted points.

    Total weight, minimum and maximum come from the inputs' own columns;
    ``count_col`` names a column counting merged inputs.
    """
    d = usable_digests(digests)
    aggs = [F.sum("total_weight").alias("total_weight"), F.min("vmin").alias("vmin"),
            F.max("vmax").alias("vmax")]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    stats = d.groupBy(*keys).agg(*aggs)
    merged = _merged(d, keys, compression).select(*keys, "centroids")
    out = join_on_keys(stats, merged, keys, "inner", null_safe=tuple(k for k in keys if k == "level"))
    extra = [count_col] if count_col else []
    return out.select(*keys, *extra, F.lit(compression).cast("int").alias("compression"),
                      "total_weight", "vmin", "vmax", "centroids")
