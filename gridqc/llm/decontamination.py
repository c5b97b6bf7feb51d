"""Finding benchmark items inside documents, a few edits apart, by pieces and bit-parallel distance.

An item that may differ by k edits is cut into k + 1 pieces.  Edits can spoil at
most k of them, so one piece must occur in the document as it is.  All pieces
are looked up at once, and the text around each hit is then compared with the whole item.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridqc.llm.store import read_table

# One edit is allowed for so many characters of an item.
CHARS_PER_EDIT = 20
# Shorter items must occur as they are, between word borders.
LEAST_CHARS = 30
# Characters of items that one pass over the documents looks for.
PASS_CHARS = 8_000_000


def plain_text(text: Column) -> Column:
    """Lower-case letters and digits, with one space for anything between them."""
    return F.trim(F.regexp_replace(F.lower(text.cast("string")), r"[^\p{L}\p{M}\p{N}]+", " "))


def closest(masks: dict[str, int], length: int, text: str) -> tuple[int, int]:
    """Smallest edit distance between a pattern and any part of ``text``, and where that part ends.

    ``masks`` has a bit for each position of a character in the pattern.  The
    differences down one column of the distance table are kept as two bit
    vectors, and each character of ``text`` updates all of them at once.
    """
    full, last = (1 << length) - 1, 1 << (length - 1)
    up, down, score = full, 0, length
    best, end = length, 0
    for i, char in enumerate(text, 1):
        equal = masks.get(char, 0)
        across = (((equal & up) + up) ^ up) | equal
        rises, falls = down | (full & ~(across | up)), up & across
        score += bool(rises & last) - bool(falls & last)
        rises, falls = rises << 1, falls << 1
        vertical = equal | down
        up = (falls | ~(vertical | rises)) & full
        down = rises & vertical & full
        if score < best:
            best, end = score, i
    return best, end


def char_masks(pattern: str) -> dict[str, int]:
    masks: dict[str, int] = {}
    for i, char in enumerate(pattern):
        masks[char] = masks.get(char, 0) | 1 << i
    return masks


def allowed_edits(item: str, chars_per_edit: int) -> int:
    return len(item) // chars_per_edit if len(item) >= LEAST_CHARS else 0


def pieces(item: str, edits: int) -> list[tuple[int, str]]:
    """(offset, text) of ``edits`` + 1 pieces of about equal length."""
    cuts = [len(item) * i // (edits + 1) for i in range(edits + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def _search(items: list[tuple[int, str]], chars_per_edit: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        finder, masks = ahocorasick.Automaton(), [char_masks(text) for _, text in items]
        for i, (_, text) in enumerate(items):
            for offset, piece in pieces(text, allowed_edits(text, chars_per_edit)):
                finder.add_word(piece, (*finder.get(piece, ()), (i, offset + len(piece))))
        finder.make_automaton()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["plain"]):
                found: dict[int, tuple[int, int]] = {}
                looked: set[tuple[int, int]] = set()
                for at, hits in finder.iter(text):
                    for i, reach in hits:
                        size = len(items[i][1])
                        edits = allowed_edits(items[i][1], chars_per_edit)
                        start = at + 1 - reach  # where the item starts if nothing was inserted
                        if found.get(i, (1,))[0] == 0 or (i, start) in looked:
                            continue
                        looked.add((i, start))
                        if size < LEAST_CHARS and f" {text} "[start:start + size + 2:size + 1] != "  ":
                            continue
                        first = max(0, start - edits)
                        distance, end = closest(masks[i], size, text[first:start + size + edits])
                        if distance <= min(edits, found.get(i, (edits,))[0]):
                            found[i] = (distance, first + end)
                rows += [(doc_id, items[i][0], distance, allowed_edits(items[i][1], chars_per_edit), end)
                         for i, (distance, end) in found.items()]
            yield pd.DataFrame(rows, columns=["doc_id", "item_id", "distance", "allowed", "ends_at"])
    return run


def find_leaks(docs: DataFrame, benchmark: DataFrame,
               chars_per_edit: int = CHARS_PER_EDIT) -> DataFrame:
    """Documents that hold a benchmark item, give or take one edit for each ``chars_per_edit`` characters.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and
    ``text``.  Both texts are compared as ``plain_text``.  Items that have fewer than
    30 characters then are found only as they are, as whole words; those without letters or digits, or with a
    NULL text, match nothing.  Repeated rows give repeated results.

    The items go to all tasks, at most 8 million characters of them at a time;
    a larger benchmark takes several passes over the documents.

    Returns ``doc_id``, ``item_id``, ``distance`` in edits, ``allowed`` edits,
    and ``ends_at``, the character of the document's plain text where the best match ends.
    """
    items = (benchmark.select("item_id", plain_text(F.col("text")).alias("plain"))
             .where("plain <> ''").distinct())
    chars = items.agg(F.coalesce(F.sum(F.length("plain")), F.lit(0))).first()[0]
    texts = docs.select("doc_id", plain_text(F.col("text")).alias("plain")).where("plain <> ''")
    parts = max(1, -(-2 * chars // PASS_CHARS) if chars > PASS_CHARS else 1)
    schema = "doc_id long, item_id long, distance int, allowed int, ends_at long"
    found = docs.sparkSession.createDataFrame([], schema)
    for part in range(parts):
        chosen = items.where(F.pmod(F.xxhash64("item_id", "plain"), F.lit(parts)) == part).collect()
        if chosen:
            found = found.unionByName(texts.mapInPandas(
                _search([(r["item_id"], r["plain"]) for r in chosen], chars_per_edit), schema))
    return found


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items of ``benchmark`` found in ``documents``."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows whose document holds a benchmark item; rows without a ``doc_id`` go by their text."""
    name = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(F.col("text").cast("string")))
    named = docs.withColumn("_name", name)
    leaked = find_leaks(named.select(F.col("_name").alias("doc_id"), "text"), benchmark)
    return named.join(leaked.select(F.col("doc_id").alias("_name")).distinct(), "_name", "left_anti").select(*docs.columns)
