"""Near-duplicate documents by fast similarity sketching, banding and exact verification.

A document is the set of its distinct word shingles.  Its sketch throws all
shingles into the sketch's bins again and again, each round with new hashes, and
every bin keeps its smallest value of the earliest round that reached it; after
as many rounds as bins, round i aims all shingles at bin i, so no bin stays
empty.  Two sketches agree in each bin with a probability equal to the Jaccard
similarity of the sets, and the shared rounds concentrate the number of agreeing
bins around it.

Documents whose sketches agree in a whole band of bins are candidates.  Links are
then confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridqc.llm.components import connected_components
from gridqc.llm.store import RunTables, read_table
from gridqc.llm.words import mix, shingles, words_by_row

SHINGLE_WORDS = 5
PERCENT = 80
# A pair at 80 % similarity shares no band of 5 bins with probability 1.2e-7.
BANDS, BAND_BINS = 40, 5
BINS = BANDS * BAND_BINS
_ROUND_SEEDS = np.random.default_rng(7).integers(0, 2**63, 2 * BINS, dtype=np.uint64)
_BAND_CODES = np.random.default_rng(8).integers(1, 2**63, BAND_BINS, dtype=np.uint64) | np.uint64(1)
# Hashes looked at together: several rounds of a small set, or one round of a large one.
_AT_ONCE = 2048
# Documents on either side of one task of the pairwise confirmation.
BLOCK_DOCS = 1024
# Documents whose sets leave a task together.
SETS_AT_ONCE = 500


def sketch(items: np.ndarray, bins: int = BINS) -> np.ndarray:
    """Bins of a non-empty set of 64-bit hashes; each bin holds round and hash in one number."""
    filled = np.full(bins, np.iinfo(np.uint64).max, np.uint64)
    step = 0
    while step < 2 * bins and filled.max() == np.iinfo(np.uint64).max:
        rounds = np.arange(step, min(2 * bins, step + max(1, _AT_ONCE // len(items))))
        hashes = mix(items[None, :] ^ _ROUND_SEEDS[rounds][:, None])
        target = np.where(rounds[:, None] < bins, hashes % np.uint64(bins),
                          (rounds[:, None] - bins).astype(np.uint64)).astype(np.int64)
        values = (rounds.astype(np.uint64)[:, None] << np.uint64(50)) | (hashes >> np.uint64(14))
        np.minimum.at(filled, target.ravel(), values.ravel())
        step = int(rounds[-1]) + 1
    return filled


def _signatures(size: int):
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_a", pa.int64()),
                        ("set_b", pa.int64()), ("bands", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, bands = [], [], []
            for _, words, _, _ in words_by_row(batch.column(1)):
                items = np.unique(shingles(words, size))
                counts.append(len(items))
                digests.append((mix(items).sum(dtype=np.uint64),
                                mix(~items).sum(dtype=np.uint64)))
                keys = np.zeros(0, np.uint64)
                if len(items):
                    keys = mix((sketch(items).reshape(BANDS, BAND_BINS) * _BAND_CODES)
                               .sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
                bands.append(keys.view(np.int64))
            digests = np.array(digests, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.record_batch([batch.column(0), pa.array(counts, pa.int64()),
                                   pa.array(digests[:, 0]), pa.array(digests[:, 1]),
                                   pa.array(bands, pa.list_(pa.int64()))], schema=schema)
    return run


def _shingle_sets(size: int):
    schema = pa.schema([("id", pa.int64()), ("items", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (batch.slice(i, SETS_AT_ONCE) for batch in batches
                     for i in range(0, batch.num_rows, SETS_AT_ONCE)):
            sets = [np.unique(shingles(words, size)).view(np.int64)
                    for _, words, _, _ in words_by_row(part.column(1))]
            yield pa.record_batch([part.column(0), pa.array(sets, pa.list_(pa.int64()))],
                                  schema=schema)
    return run


def _similar(common: str, left: str, right: str, percent: int) -> str:
    return f"100L * {common} >= {percent}L * ({left} + {right} - {common})"


def _confirm_block(percent: int):
    """Links between unlinked documents and all others of one block, on full sets."""
    def run(block: pd.DataFrame) -> pd.DataFrame:
        left = block[block["asks"]].drop_duplicates("id")
        right = block[~block["asks"]].drop_duplicates("id")
        found = []
        if len(left) and len(right):
            sizes = right["items"].map(len).to_numpy()
            values = np.concatenate(right["items"].to_list())
            owners = np.repeat(np.arange(len(right)), sizes)
            order = np.argsort(values, kind="stable")
            values, owners = values[order], owners[order]
            ids, groups = right["id"].to_numpy(), right["component"].to_numpy()
            for one in left.itertuples():
                items = np.asarray(one.items)
                a = np.searchsorted(values, items, "left")
                n = np.searchsorted(values, items, "right") - a
                at = np.repeat(a - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())
                common = np.bincount(owners[at], minlength=len(right))
                linked = (100 * common >= percent * (len(items) + sizes - common)) \
                    & (groups != one.component)
                found += [(one.id, other) for other in ids[linked]]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")
    return run


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    percent: int = PERCENT) -> DataFrame:
    """Components of documents linked by a Jaccard similarity of at least ``percent``.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    A text with fewer words than a shingle is one shingle; texts that are NULL
    or hold no word have no shingle and are linked with nothing.  Rows with a
    NULL ``doc_id`` are left out, and repeated rows are returned as often as
    they came.

    Equal sets form one class, and only its smallest document goes on.  In each
    bucket (band and key) all classes are checked against one hub, the class
    with the most copies.  Classes that this leaves outside their hub's
    component are checked against all others that share the hub, in blocks of
    bounded size.  So no link is lost, and no list of pairs within a group arises.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest reachable
    ``doc_id``, itself included) and ``kept`` (whether it is that smallest one).
    """
    tables = RunTables(docs.sparkSession, "near_duplicates")
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"),
                                                    F.col("text").cast("string"))
    signed = tables.keep(texts.mapInArrow(
        _signatures(shingle_words),
        "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"), "signed")

    same = ["n_shingles", "set_a", "set_b"]
    classes = tables.keep(signed.where("n_shingles > 0").groupBy(*same)
                          .agg(F.min("doc_id").alias("id"), F.count("*").alias("copies"),
                               F.first("bands").alias("bands")), "classes")
    buckets = tables.keep(classes.select("id", "copies", F.explode("bands").alias("bucket")), "buckets")
    hubs = tables.keep(buckets.groupBy("bucket")
                       .agg(F.count("*").alias("n"), F.max(F.struct("copies", -F.col("id"))).alias("top"))
                       .where("n > 1").select("bucket", (-F.col("top")["col2"]).alias("hub")), "hubs")
    stars = tables.keep(buckets.join(hubs, "bucket").where("id <> hub").select("hub", "id").distinct(),
                        "stars")
    tables.drop("buckets", "hubs")

    asked = tables.keep(stars.select("id").unionByName(stars.select(F.col("hub").alias("id"))).distinct(),
                        "asked")
    sets = tables.keep(texts.withColumnRenamed("doc_id", "id").join(asked, "id", "left_semi")
                       .dropDuplicates(["id"]).mapInArrow(_shingle_sets(shingle_words),
                                                          "id long, items array<long>"), "sets")
    members = tables.keep(
        stars.join(sets, "id")
        .join(sets.select(F.col("id").alias("hub"), F.col("items").alias("hub_items")), "hub")
        .withColumn("common", F.size(F.array_intersect("items", "hub_items")))
        .select("hub", "id", F.expr(_similar("common", "size(items)", "size(hub_items)", percent))
                .alias("linked")), "members")
    links = members.where("linked").select(F.col("hub").alias("a"), F.col("id").alias("b"))
    found = tables.keep(connected_components(links), "first_components")

    def labelled(df: DataFrame, node: str, label: str) -> DataFrame:
        """``df`` with the component so far of column ``node``."""
        known = found.select(F.col("node").alias(node), F.col("component").alias(label))
        return df.join(known, node, "left").withColumn(label, F.coalesce(label, node))

    placed = labelled(labelled(members, "id", "component"), "hub", "hub_component")
    placed = tables.keep(placed.withColumn("asks", F.expr("component <> hub_component")), "placed")
    open_hubs = (placed.groupBy("hub").agg(F.count("*").alias("n"),
                                           F.count_if("asks").alias("n_asks"))
                 .where("n_asks > 0 AND n > 1"))
    block = lambda n: F.ceil(F.col(n) / BLOCK_DOCS).cast("int")
    spread = (placed.join(open_hubs, "hub").join(sets, "id")
              .withColumn("left_block", F.pmod(F.xxhash64("id"), block("n_asks")).cast("int"))
              .withColumn("right_block", F.pmod(F.xxhash64("id"), block("n")).cast("int")))
    columns = ["hub", "id", "component", "items"]
    asking = spread.where("asks").select(
        *columns, F.lit(True).alias("asks"), "left_block",
        F.explode(F.sequence(F.lit(0), block("n") - 1)).alias("right_block"))
    answering = spread.select(
        *columns, F.lit(False).alias("asks"),
        F.explode(F.sequence(F.lit(0), block("n_asks") - 1)).alias("left_block"), "right_block")
    more = (asking.unionByName(answering).groupBy("hub", "left_block", "right_block")
            .applyInPandas(_confirm_block(percent), "a long, b long"))
    late = tables.keep(more.distinct(), "late_links")
    stars = found.select(F.col("node").alias("a"), F.col("component").alias("b"))
    found = tables.keep(connected_components(stars.unionByName(late)), "components")

    by_class = (classes.join(found, F.col("id") == F.col("node"), "left")
                .select(*same, F.coalesce("component", "id").alias("component_id")))
    by_class = tables.keep(by_class, "class_components")
    tables.drop("classes", "asked", "sets", "members", "stars", "placed", "first_components", "late_links")
    return (signed.select("doc_id", *same).join(by_class, same, "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .select("doc_id", "n_shingles", "component_id",
                    (F.col("doc_id") == F.col("component_id")).alias("kept")))


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of ``documents`` on two-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=2)


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` without the near-duplicates of an earlier document.

    The document with the smallest ``doc_id`` of each component stays, once if its row is repeated.  Rows are told
    apart by a 64-bit hash of ``doc_id`` and text, so different texts under one ``doc_id`` are compared like any
    others, and so are rows with a NULL ``doc_id``, which come last.
    """
    row = F.xxhash64(F.col("doc_id"), F.col("text"))
    groups = near_duplicates(docs.select(row.alias("doc_id"), "text")).select(F.col("doc_id").alias("row"), "component_id")
    named = docs.select(row.alias("row"), F.col("doc_id")).distinct()
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))
    kept = (named.join(groups.distinct(), "row").groupBy("component_id").agg(first.alias("first"))
            .select(F.col("first.row").alias("row")))
    return (docs.select(F.struct("*").alias("document"), row.alias("row")).join(kept, "row", "left_semi")
            .dropDuplicates(["row"]).select("document.*"))
