"""Exact Jaccard join of documents on word shingles, by an inverted index that skips what sets settle together.

Shingles are ordered from rare to common, and only the first few of each set are
indexed: two sets that are similar enough share one of them.  Two relations between sets save work.

- In the index, a set's place in a list limits the size of the sets it can still be similar to.  Lists are
  cut into blocks by size, and blocks beyond that limit are skipped.
- Each list has a leader, whose common shingles with the other sets are counted first.  What a set can
  have in common with a third one follows from what both share with the leader, so most pairs
  are taken or ruled out without a look at the sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridqc.llm.components import connected_components
from gridqc.llm.store import RunTables, read_table
from gridqc.llm.words import mix, shingles, words_by_row

SHINGLE_WORDS = 5
PERCENT = 80
# Documents without partners are found by counting: of so many shingles, one more is looked at.
SHINGLES_PER_CHECK = 20
# Sizes in one block of an index list differ by up to this factor.
BLOCK_RATIO = 1.1
# Sets that one copy of a leader's set is compared with.
LEADER_ROWS = 1000
# Documents whose sets leave a task together.
SETS_AT_ONCE = 500


def least_common(n: int, percent: int) -> int:
    """Shingles that a set of ``n`` has in common with any set similar to it, at least."""
    return -(-percent * n // 100)


def _outlines(size: int, percent: int):
    """Each document's set size, two digests of its set, and the shingles with the smallest hashes."""
    schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("set_a", pa.int64()),
                        ("set_b", pa.int64()), ("first", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (batch.slice(i, SETS_AT_ONCE) for batch in batches
                     for i in range(0, batch.num_rows, SETS_AT_ONCE)):
            counts, digests, firsts = [], [], []
            for _, words, _, _ in words_by_row(part.column(1)):
                items = np.unique(shingles(words, size))
                n = len(items)
                checked = n - least_common(n, percent) + n // SHINGLES_PER_CHECK + 1
                counts.append(n)
                digests.append((mix(items).sum(dtype=np.uint64), mix(~items).sum(dtype=np.uint64)))
                firsts.append(items[:checked].view(np.int64))
            digests = np.array(digests, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.record_batch([part.column(0), pa.array(counts, pa.int64()), pa.array(digests[:, 0]),
                                   pa.array(digests[:, 1]), pa.array(firsts, pa.list_(pa.int64()))], schema=schema)
    return run


def _sets(size: int):
    schema = pa.schema([("id", pa.int64()), ("items", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (batch.slice(i, SETS_AT_ONCE) for batch in batches
                     for i in range(0, batch.num_rows, SETS_AT_ONCE)):
            found = [np.unique(shingles(words, size)).view(np.int64)
                     for _, words, _, _ in words_by_row(part.column(1))]
            yield pa.record_batch([part.column(0), pa.array(found, pa.list_(pa.int64()))], schema=schema)
    return run


def _with_partners(classes: DataFrame, percent: int) -> DataFrame:
    """``id`` of the sets that share enough of their first shingles with others to be similar to one.

    Two similar sets have c shingles in common, at least.  The first k of these are among
    the first n - c + k shingles of each, in any order that holds for all sets.
    """
    firsts = classes.select("id", "n", F.explode("first").alias("item"))
    shared = firsts.groupBy("item").agg(F.count("*").alias("sets")).where("sets > 1").select("item")
    enough = f"shared >= ceil({percent} * n / 100) div {SHINGLES_PER_CHECK} + 1"
    return (firsts.join(shared, "item", "left_semi").groupBy("id", "n").agg(F.count("*").alias("shared"))
            .where(enough).select("id"))


def _index(sets: DataFrame, percent: int) -> DataFrame:
    """Index entries: ``item``, ``id``, set size ``n``, and ``reach``, the largest size of a similar set.

    Shingles that no other set has come first in the order and need no entry.
    At place p of a set, at most n - p shingles are still to be shared.
    """
    items = sets.select("id", F.size("items").alias("n"), F.explode("items").alias("item"))
    shared = items.groupBy("item").agg(F.count("*").alias("sets")).where("sets > 1")
    ordered = (items.join(shared, "item").groupBy("id", "n")
               .agg(F.array_sort(F.collect_list(F.struct("sets", "item"))).alias("shared"))
               .withColumn("alone", F.col("n") - F.size("shared"))
               .withColumn("indexed", F.expr(f"n - CAST(ceil({percent} * n / 100) AS INT) + 1 - alone")))
    return (ordered.where("indexed > 0")
            .select("id", "n", "alone", F.posexplode(F.expr("slice(shared, 1, indexed)")).alias("place", "entry"))
            .select("entry.item", "id", F.col("n").cast("long").alias("n"),
                    F.expr(f"({100 + percent}L * (n - alone - place)) div {percent} - n").alias("reach")))


def _enough(common: str, a: str, b: str, percent: int) -> str:
    """Whether two sets of sizes ``a`` and ``b`` with so many ``common`` shingles are similar."""
    return f"{100 + percent}L * ({common}) >= {percent}L * ({a} + {b})"


def _block(n: str) -> Column:
    return F.floor(F.log(F.expr(n).cast("double")) / float(np.log(BLOCK_RATIO))).cast("int")


def _counted(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` of ``a`` and ``b`` with the sizes of both sets and their number of ``common`` shingles.

    The set of an ``a`` with many pairs is copied, so that they are spread over tasks.
    """
    copies = (pairs.groupBy("a").agg(F.count("*").alias("rows"))
              .select("a", F.expr(f"CAST(rows div {LEADER_ROWS} + 1 AS INT)").alias("copies")))
    left = (copies.join(sets.withColumnsRenamed({"id": "a", "items": "a_items"}), "a")
            .withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))))
    right = (pairs.join(copies, "a").join(sets.withColumnsRenamed({"id": "b", "items": "b_items"}), "b")
             .withColumn("copy", F.pmod(F.xxhash64("b"), "copies").cast("int")).drop("copies"))
    return right.join(left, ["a", "copy"]).select(
        "a", "b", F.size("a_items").alias("a_n"), F.size("b_items").alias("b_n"),
        F.size(F.array_intersect("a_items", "b_items")).alias("common"))


def _pairs_between(entries: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets of one list that may be similar but lie in different components so far.

    ``entries`` has an ``item``, ``id``, ``n``, ``reach``, ``component``, the leader's size ``lead_n`` and
    ``common``, the shingles shared with the leader (NULL if not counted).  Sets outside the list's
    main component ask all blocks of sizes within their reach.

    Returns ``a``, ``b`` and ``sure``, which is true if what both share with the leader proves them similar.
    """
    main = (entries.groupBy("item", "component").agg(F.count("*").alias("sets"))
            .groupBy("item").agg(F.max(F.struct("sets", "component")).alias("top"), F.count("*").alias("components"))
            .where("components > 1").select("item", F.col("top.component").alias("main")))
    open_lists = entries.join(main, "item")
    largest = F.expr(f"least(reach, 100 * n div {percent})").alias("largest")
    asks = (open_lists.where("component <> main").select("*", largest).where("largest >= 1")
            .withColumn("from", _block(f"ceil({percent} * n / 100)")).withColumn("to", _block("largest"))
            .where("from <= to").withColumn("block", F.explode(F.sequence("from", "to"))))
    columns = ["id", "n", "reach", "component", "common"]
    x = asks.select("item", "block", "lead_n", *[F.col(c).alias(f"x_{c}") for c in columns])
    y = open_lists.select("item", _block("n").alias("block"), *[F.col(c).alias(f"y_{c}") for c in columns])
    most = ("coalesce(least(x_common, y_common) + least(x_n - x_common, y_n - y_common), least(x_n, y_n))")
    return (x.join(y, ["item", "block"])
            .where("x_component <> y_component AND x_n <= y_reach AND y_n <= x_reach")
            .where(_enough(most, "x_n", "y_n", percent))
            .select(F.least("x_id", "y_id").alias("a"), F.greatest("x_id", "y_id").alias("b"),
                    F.expr(f"coalesce({_enough('x_common + y_common - lead_n', 'x_n', 'y_n', percent)}, false)")
                    .alias("sure"))
            .groupBy("a", "b").agg(F.max("sure").alias("sure")))


def join_similar(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Groups of documents that hang together by a Jaccard similarity of at least ``percent``.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    A text with fewer words than a shingle is one shingle; texts that are NULL
    or hold no word have no shingle and are linked with nothing.  Rows with a
    NULL ``doc_id`` are left out, and repeated rows are returned as often as
    they came.

    Equal sets count as one from the start.  All links between different sets are found or follow from others: only
    pairs whose sets already hang together are not looked at.

    Returns ``doc_id``, ``n_shingles`` (size of the set) and ``component_id`` (the smallest
    ``doc_id`` that links lead to, itself included).
    """
    tables = RunTables(docs.sparkSession, "similarity_join")
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    outlines = tables.keep(texts.mapInArrow(
        _outlines(shingle_words, percent), "doc_id long, n long, set_a long, set_b long, first array<long>"), "outlines")
    same = ["n", "set_a", "set_b"]
    classes = tables.keep(outlines.where("n > 0").groupBy(*same).agg(
        F.min("doc_id").alias("id"), F.first("first").alias("first")), "classes")
    signed = tables.keep(outlines.drop("first"), "signed")
    tables.drop("outlines")

    alive = tables.keep(_with_partners(classes, percent), "alive")
    names = tables.keep(classes.drop("first"), "names")
    tables.drop("classes")
    sets = tables.keep(texts.withColumnRenamed("doc_id", "id").join(alive, "id", "left_semi").dropDuplicates(["id"])
                       .mapInArrow(_sets(shingle_words), "id long, items array<long>"), "sets")
    entries = tables.keep(_index(sets, percent), "entries")

    leaders = (entries.groupBy("item").agg(F.min(F.struct("id", "n", "reach")).alias("lead"), F.count("*").alias("sets"))
               .where("sets > 1").select("item", *[F.col(f"lead.{c}").alias(f"lead_{c}") for c in ("id", "n", "reach")]))
    led = tables.keep(entries.join(leaders, "item"), "led")
    pairs = (led.where("id <> lead_id AND n <= lead_reach AND lead_n <= reach")
             .select(F.col("lead_id").alias("a"), F.col("id").alias("b")).distinct())
    counted = tables.keep(_counted(tables.keep(pairs, "pairs"), sets), "counted")
    links = counted.where(_enough("common", "a_n", "b_n", percent)).select("a", "b")
    found = tables.keep(connected_components(links), "found")

    known = (led.join(counted.select(F.col("a").alias("lead_id"), F.col("b").alias("id"), "common"), ["lead_id", "id"], "left")
             .join(found.withColumnRenamed("node", "id"), "id", "left")
             .select("item", "id", "n", "reach", "lead_n", F.coalesce("component", "id").alias("component"),
                     F.expr("CASE WHEN id = lead_id THEN n ELSE common END").alias("common")))
    between = tables.keep(_pairs_between(tables.keep(known, "known"), percent), "between")
    late = (_counted(between.where("NOT sure").select("a", "b"), sets)
            .where(_enough("common", "a_n", "b_n", percent)).select("a", "b"))
    links = (found.select(F.col("node").alias("a"), F.col("component").alias("b"))
             .unionByName(between.where("sure").select("a", "b")).unionByName(late))
    found = tables.keep(connected_components(links), "components")

    placed = tables.keep(names.join(found, F.col("id") == F.col("node"), "left")
                         .select(*same, F.coalesce("component", "id").alias("component_id")), "placed")
    tables.drop("alive", "names", "sets", "entries", "led", "pairs", "counted", "found", "known", "between")
    return (signed.join(placed, same, "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")))


def joined_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of ``documents`` that are at least 80 % alike on five-word shingles."""
    return join_similar(read_table(spark, data_dir, "documents"))
