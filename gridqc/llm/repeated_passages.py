"""Passages that repeat across documents, by a sparse suffix array.

Only suffixes that start at a minimiser are looked up at first: the word group with the
smallest hash of its surroundings.  Equal passages have equal minimisers, so a repeated
passage always keeps a suffix in each of its places.  Where another document shares such a
suffix, it is extended to the left by every number of words that a passage may
have before its minimiser.  The extended suffixes are sorted, so that equal
passages become neighbours, however many documents share only a part of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridqc.llm.store import RunTables, read_table
from gridqc.llm.words import shingles, words_by_row

LEAST_WORDS = 50
GROUP_WORDS = 4
WINDOW_GROUPS = 24
# A repeated passage has a minimiser among its first WINDOW_GROUPS words, and so many words from there.
HEAD_WORDS = LEAST_WORDS - WINDOW_GROUPS + 1
# Suffixes are ordered by the hashes of their first and second half of LEAST_WORDS words.
HALF_WORDS = LEAST_WORDS // 2


def minimisers(words: np.ndarray) -> np.ndarray:
    """Position of the minimiser of each run of ``LEAST_WORDS`` words."""
    if len(words) < LEAST_WORDS:
        return np.zeros(0, np.int64)
    groups = np.lib.stride_tricks.sliding_window_view(shingles(words, GROUP_WORDS), WINDOW_GROUPS)
    runs = len(words) - LEAST_WORDS + 1
    return groups[:runs].argmin(axis=1) + np.arange(runs)


def _heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        rows, places, heads = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for row, words, _, _ in words_by_row(batch.column(1)):
            kept = np.unique(minimisers(words))
            if len(kept):
                rows.append(np.full(len(kept), ids[row], np.int64))
                places.append(kept)
                heads.append(shingles(words, HEAD_WORDS)[kept])
        yield pa.record_batch([pa.array(np.concatenate(heads).view(np.int64)),
                               pa.array(np.concatenate(rows)),
                               pa.array(np.concatenate(places).astype(np.int32))],
                              names=["head", "doc_id", "place"])


def _extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each run of ``LEAST_WORDS`` words whose minimiser is among the wanted places."""
    for batch in batches:
        ids, wanted = batch.column(0), batch.column(2)
        for row, words, _, _ in words_by_row(batch.column(1)):
            start = np.flatnonzero(np.isin(minimisers(words), wanted[row].values.to_numpy()))
            if len(start):
                halves = shingles(words, HALF_WORDS).view(np.int64)
                yield pa.record_batch(
                    [pa.array(halves[start]), pa.array(halves[start + HALF_WORDS]),
                     pa.array(np.full(len(start), ids[row].as_py(), np.int64)),
                     pa.array(start.astype(np.int32))], names=["first_half", "second_half", "doc_id", "start_word"])


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted runs of words that occur in more than one document.

    Equal runs at either end of the partition may go on in the next one.  Those
    without another document so far, and the outermost ones of the others, are also
    returned with their hashes, for a comparison across partitions.
    """
    parts = [*batches]
    if not sum(part.num_rows for part in parts):
        return
    first_half, second_half, docs, start = (
        np.concatenate([part.column(i).to_numpy() for part in parts]) for i in range(4))
    new = (first_half[1:] != first_half[:-1]) | (second_half[1:] != second_half[:-1])
    first = np.flatnonzero(np.concatenate([[True], new]))
    last = np.append(first[1:], len(docs)) - 1
    group = np.repeat(np.arange(len(first)), last - first + 1)
    repeats = (docs[first] != docs[last])[group]
    outermost = np.zeros(len(docs), bool)
    outermost[first] = outermost[last] = True
    edge = ((group == 0) | (group == group[-1])) & (outermost | ~repeats)
    keep = np.flatnonzero(repeats | edge)
    yield pa.record_batch([pa.array(first_half[keep], mask=~edge[keep]), pa.array(second_half[keep], mask=~edge[keep]),
                           pa.array(docs[keep]), pa.array(start[keep]), pa.array(repeats[keep])],
                          names=["first_half", "second_half", "doc_id", "start_word", "repeats"])


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Parts of documents that repeat in another document, in runs of at least 50 words.

    ``docs`` needs ``doc_id`` (long) and ``text``.  Case of A to Z and the kind of
    white space do not matter.  Rows with a NULL ``doc_id`` or text are left
    out, as are texts of fewer than 50 words.  Rows that repeat a ``doc_id`` count as one
    document, so a passage found in nothing but them does not repeat.

    Suffixes that nothing shares are dropped first, by the hash of their first 27 words.
    The sort splits by passage and document, so a passage of very many
    documents is spread over as many tasks as it needs.

    Returns ``doc_id``, ``start_word`` and ``end_word`` (exclusive) of each part,
    overlapping ones joined, and ``n_words``.
    """
    tables = RunTables(docs.sparkSession, "repeated_passages")
    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"))
    heads = tables.keep(texts.mapInArrow(_heads, "head long, doc_id long, place int"), "heads")
    shared = tables.keep(heads.groupBy("head").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"))
                         .where("a < b").select("head"), "shared")
    places = tables.keep(heads.join(shared, "head").groupBy("doc_id")
                         .agg(F.collect_set("place").alias("places")), "places")
    tables.drop("heads", "shared")

    suffixes = tables.keep(
        texts.dropDuplicates(["doc_id"]).join(places, "doc_id")
        .mapInArrow(_extended, "first_half long, second_half long, doc_id long, start_word int"), "suffixes")
    order = ["first_half", "second_half", "doc_id", "start_word"]
    found = "first_half long, second_half long, doc_id long, start_word int, repeats boolean"
    compared = tables.keep(suffixes.repartitionByRange(*order).sortWithinPartitions(*order)
                           .mapInArrow(_compare_neighbours, found), "compared")
    tables.drop("places", "suffixes")
    # A few rows from the edges of each partition.
    edges = compared.where("first_half IS NOT NULL").select(*order).coalesce(1).sortWithinPartitions(*order)
    starts = (compared.unionByName(edges.mapInArrow(_compare_neighbours, found)).where("repeats")
              .select("doc_id", "start_word"))

    earlier = Window.partitionBy("doc_id").orderBy("start_word")
    apart = F.col("start_word") - F.lag("start_word").over(earlier) > LEAST_WORDS
    return (starts.withColumn("new", F.coalesce(apart, F.lit(True)).cast("int"))
            .withColumn("part", F.sum("new").over(earlier)).groupBy("doc_id", "part")
            .agg(F.min("start_word").alias("start_word"),
                 (F.max("start_word") + LEAST_WORDS).alias("end_word"))
            .select("doc_id", "start_word", "end_word",
                    (F.col("end_word") - F.col("start_word")).alias("n_words")))


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of ``documents`` that repeat across them."""
    return repeated_passages(read_table(spark, data_dir, "documents"))
