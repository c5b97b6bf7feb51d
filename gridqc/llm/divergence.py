"""How the sources of each language differ in their use of terms.

A term is a run of letters: A to Z, in either case, and everything beyond ASCII.
The terms that a source overuses most are found without looking at all shares: a term with a
higher count in the source, a lower one in the language and an earlier spelling always ranks before another.
So each part of the terms only passes on those that fewer than k others dominate in this way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridqc.llm.store import RunTables, read_table
from gridqc.llm.words import row_chunks, text_bytes
from gridqc.operators.sizing import small_side

LEAST_DOCS = 30
TOP_TERMS = 50
# Added to every count, so that no share is zero.
SMOOTHING = 5
SHARE_SCALE = 1_000_000_000
# Text counted together, and counts that one task compares.
COUNT_BYTES = 1 << 24
BLOCK_ROWS = 100_000
# Cells of a source-by-term matrix held at once.
MATRIX_CELLS = 1 << 21

_TERM_BYTE = np.zeros(256, np.uint8)
_TERM_BYTE[65:91] = np.arange(97, 123)
_TERM_BYTE[97:123] = np.arange(97, 123)
_TERM_BYTE[128:] = np.arange(128, 256)

_COUNTS = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()),
                     ("n", pa.int64()), ("docs", pa.int64())])


def _terms(data: np.ndarray, edges: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All terms of some texts in order, and the row of each; ``edges`` bound the rows in ``data``."""
    letters = _TERM_BYTE[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = letters > 0
    cut = np.zeros(len(data) + 1, bool)
    cut[edges] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    terms = pa.Array.from_buffers(pa.large_string(), len(starts), [
        None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(letters[letters > 0])])
    return terms.dictionary_encode(), np.searchsorted(edges, starts, "right") - 1


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source, added up over some texts at a time."""
    for batch in batches:
        data, bounds = text_bytes(batch.column(2))
        lang, source = (pc.dictionary_encode(batch.column(i)) for i in (0, 1))
        group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
        for first, last in row_chunks(bounds, COUNT_BYTES):
            terms, row = _terms(data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first])
            size = max(1, len(terms.dictionary))
            in_doc, n = np.unique(row * size + terms.indices.to_numpy(), return_counts=True)
            keys, place = np.unique(group[first + in_doc // size] * size + in_doc % size, return_inverse=True)
            groups = keys // size
            yield pa.record_batch([
                lang.dictionary.take(pa.array(groups // max(1, len(source.dictionary)))),
                source.dictionary.take(pa.array(groups % max(1, len(source.dictionary)))),
                terms.dictionary.take(pa.array(keys % size)).cast(pa.string()),
                pa.array(np.bincount(place, n, len(keys)).astype(np.int64)),
                pa.array(np.bincount(place, minlength=len(keys)))], schema=_COUNTS)


def skyband(high: np.ndarray, low: np.ndarray, name: np.ndarray, k: int) -> np.ndarray:
    """Positions of the points that fewer than ``k`` others dominate.

    A point dominates another with no higher ``high``, no lower ``low`` and a later ``name``.
    Dominating points come first in the order used here, and a point that ``k`` others
    dominate has ``k`` dominating points within the band, so only the band is looked at.
    """
    order = np.lexsort((name, low, -high))
    band = np.zeros(len(order), np.int64)
    lows, names, size = np.zeros(len(order), low.dtype), np.zeros(len(order), name.dtype), 0
    for at in order:
        if np.count_nonzero((lows[:size] <= low[at]) & (names[:size] < name[at])) < k:
            band[size], lows[size], names[size] = at, low[at], name[at]
            size += 1
    return band[:size]


def _band_of_part(k: int):
    def run(part: pd.DataFrame) -> pd.DataFrame:
        name = np.argsort(np.argsort(part["term"].str.encode("utf-8").to_numpy(), kind="stable"))
        return part.iloc[skyband(part["n"].to_numpy(), part["lang_n"].to_numpy(), name, k)]
    return run


def _gaps(block: pd.DataFrame) -> pd.DataFrame:
    """Differences between the shares of each two sources, added up over the terms of one block.

    A row without a term gives the share of all terms that its source lacks.
    """
    bases, used = block[block["term"].isna()], block[block["term"].notna()]
    sources, base = bases["source"].to_numpy(), bases["share"].to_numpy()
    row = pd.Series(np.arange(len(bases)), sources).loc[used["source"]].to_numpy()
    column, terms = pd.factorize(used["term"])
    total = np.zeros((len(bases), len(bases)), np.int64)
    width = max(1, MATRIX_CELLS // len(bases))
    for at in range(0, len(terms), width):
        here = (column >= at) & (column < at + width)
        shares = np.repeat(base[:, None], min(width, len(terms) - at), axis=1)
        shares[row[here], column[here] - at] = used["share"].to_numpy()[here]
        for i, own in enumerate(shares):
            total[i] += np.abs(shares - own).sum(axis=1)
    one, other = np.nonzero(~np.eye(len(bases), dtype=bool))
    return pd.DataFrame({"lang": block["lang"].iloc[0], "source": sources[one], "item": sources[other],
                         "value": total[one, other]})


def _share(n: str, total: str) -> str:
    """Smoothed share of a count in billionths, in exact whole numbers."""
    return (f"1 + ({SHARE_SCALE} * CAST({n} + {SMOOTHING} AS DECIMAL(28,0))) "
            f"div greatest({total} + {SMOOTHING} * n_terms, 1)")


def source_divergence(docs: DataFrame, least_docs: int = LEAST_DOCS, top: int = TOP_TERMS) -> DataFrame:
    """Distance of each source to the others of its language, and the terms it overuses.

    ``docs`` needs ``text``, ``lang`` and ``source``; NULLs count as empty strings, other columns
    are ignored, and repeated rows count as often as they come.  A language keeps the terms that
    at least ``least_docs`` of its documents hold.  Shares are smoothed, in billionths of
    the kept terms of a source or of a whole language.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (from 1, ties by ``item``).  In part
    ``pair``, ``item`` is another source of the language and ``value`` the sum of all differences
    between their shares.  In part ``term`` it is a term, and ``value`` the surplus of its share over the
    language's; only the ``top`` highest are returned.
    """
    tables = RunTables(docs.sparkSession, "divergence")
    named = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")],
                        F.col("text").cast("string").alias("text"))
    counts = tables.keep(named.mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
                         .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")),
                         "counts")
    kept = tables.keep(counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
                       .where(F.col("docs") >= least_docs).drop("docs"), "kept")
    used = tables.keep(counts.drop("docs").join(kept, ["lang", "term"]), "used")
    tables.drop("counts")

    langs = kept.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("lang_n").alias("lang_total"))
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = tables.keep(named.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
                         .join(langs, "lang", "left").na.fill(0), "groups")
    shares = (used.join(small_side(groups), ["lang", "source"])
              .withColumn("share", F.expr(_share("n", "total")))
              .withColumn("surplus", F.expr(f"share - ({_share('lang_n', 'lang_total')})")))
    parts = 1 + used.count() // BLOCK_ROWS

    part = F.pmod(F.xxhash64("term"), F.lit(parts)).cast("int").alias("part")
    blocks = shares.select("lang", "source", "term", "share", part).unionByName(groups.select(
        "lang", "source", F.lit(None).cast("string").alias("term"), F.expr(_share("0", "total")).alias("share"),
        F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")))
    pairs = (blocks.groupBy("lang", "part")
             .applyInPandas(_gaps, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))

    columns = ["lang", "source", "term", "n", "lang_n", "surplus"]
    band = (shares.select(*columns, part).groupBy("lang", "source", "part")
            .applyInPandas(_band_of_part(top), shares.select(*columns, part).schema))
    terms = band.where("surplus > 0").select("lang", "source", F.col("term").alias("item"), F.col("surplus").alias("value"))

    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda df, name: df.select("lang", "source", F.lit(name).alias("part"), "item", "value",
                                        F.row_number().over(best).alias("rank"))
    return ranked(pairs, "pair").unionByName(ranked(terms, "term").where(F.col("rank") <= top))


def document_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distances between the sources of ``documents``, and the terms that each overuses."""
    return source_divergence(read_table(spark, data_dir, "documents"))
