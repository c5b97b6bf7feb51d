"""Shards of equal row counts that keep linked documents together, by balanced label propagation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridqc.llm.rows import ROW_KEY, block_count, join_by_row, with_row_key, with_total_before
from gridqc.llm.store import RunTables, read_table

SHARDS = 40
ROUNDS = 8
# Share of the documents asking to leave a shard whose places are given away in the same round.
EXCHANGED = 0.75


def _chance(columns: list[str], step: int):
    """A number from 0 to 1 for each value of ``columns``, drawn anew in each step."""
    return F.pmod(F.xxhash64(*columns, F.lit(step)), F.lit(1_000_003)) / 1_000_003


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Assign every row of ``docs`` (``doc_id``, ``text``) to a shard; row counts differ by one at most.

    Documents with equal texts are linked.  They start in random shards; in
    each round every linked document asks for the shard that holds most of its
    neighbours, and each shard admits what its quota has room for.  Documents
    without neighbours fill the rest up at the end, along with those of groups
    that outgrow a shard, so few links are cut and the counts come out even.

    Texts that are NULL are linked with nothing.  Every row gets a place of its
    own, repeated rows and rows without ``doc_id`` included.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 16),
    ``text_crc32``, ``law`` (always ``rows``), ``shard``, ``slot`` (0, 1, ... in
    each shard), ``grown_shard`` (NULL: this law has no stable keys), and the
    row key of ``rows``.
    """
    tables = RunTables(docs.sparkSession, "sharding")
    text = F.col("text").cast("string")
    measured = docs.select("doc_id", text.alias("text"),
                           (F.coalesce(F.octet_length(text), F.lit(0)) + 16).cast("long").alias("size"),
                           F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash"))
    rows = tables.keep(with_row_key(measured).drop("text")
                       .withColumn("linkable", F.col("text_crc32").isNotNull()), "rows")
    total = rows.count()
    quota = F.expr(f"{total // shards} + int(shard < {total % shards})")
    groups = tables.keep(rows.where("linkable").groupBy("text_hash").agg(F.count("*").alias("copies"))
                         .where("copies > 1"), "groups")
    linked = tables.keep(
        rows.join(groups, "text_hash")
        .withColumn("shard", F.floor(_chance(ROW_KEY, 0) * shards).cast("int")), "linked_0")

    for step in range(1, ROUNDS + 1):
        held = tables.keep(linked.groupBy("text_hash", "shard").agg(F.count("*").alias("n")),
                           f"held_{step}")
        tie = F.xxhash64("text_hash", "shard").alias("tie")  # else all groups would favour one shard
        wanted = held.groupBy("text_hash").agg(F.max(F.struct("n", tie, "shard")).alias("most"))
        moves = (held.join(wanted, "text_hash").where("shard <> most.shard")
                 .select("text_hash", F.col("shard").alias("from"), "n",
                         F.col("most.shard").alias("shard")))
        # One row for each shard: what it holds, and what asks to come in.
        room = (F.broadcast(docs.sparkSession.range(shards).select(F.col("id").cast("int").alias("shard")))
                .join(held.groupBy("shard").agg(F.sum("n").alias("load")), "shard", "left")
                .join(moves.groupBy("shard").agg(F.sum("n").alias("asking")), "shard", "left")
                .join(moves.groupBy(F.col("from").alias("shard")).agg(F.sum("n").alias("leaving")), "shard", "left")
                .select(F.col("shard").alias("target"),
                        ((quota - F.coalesce("load", F.lit(0)) + F.coalesce("leaving", F.lit(0)) * EXCHANGED)
                         / F.col("asking")).alias("admitted")).where("admitted > 0"))
        admitted = tables.keep(
            moves.join(F.broadcast(room), F.col("shard") == F.col("target"))
            .select("text_hash", F.col("from").alias("shard"), "target", "admitted"), f"moves_{step}")
        if admitted.isEmpty():
            break
        # A small group moves as a whole; of a large one each document has its own chance.
        chance = F.when(F.col("copies") * 4 * shards < total, _chance(["text_hash"], step)) \
            .otherwise(_chance(ROW_KEY, step))
        moved = (linked.join(admitted, ["text_hash", "shard"], "left")
                 .withColumn("shard", F.when(chance < F.col("admitted"), F.col("target"))
                             .otherwise(F.col("shard"))).select(*linked.columns))
        linked = tables.keep(moved, f"linked_{step}")
        tables.drop(f"linked_{step - 1}", f"held_{step}", f"moves_{step}")

    blocks = block_count(total)
    spread = F.pmod(F.xxhash64(*ROW_KEY), F.lit(blocks))
    # The largest groups come last, so that they are the ones a full shard gives away.
    ranked = with_total_before(
        linked.withColumn("block", F.floor(F.log2("copies")) * blocks + spread),
        ["shard"], "block", ["text_hash", *ROW_KEY], F.lit(1), "slot")
    ranked = tables.keep(ranked.withColumn("stays", F.col("slot") < quota), "ranked")
    settled = ranked.where("stays")
    loose = (rows.join(groups, "text_hash", "left_anti").withColumn("block", spread + 64 * blocks)
             .unionByName(ranked.where("NOT stays").select(*rows.columns, "block")))
    loose = with_total_before(loose, [], "block", ["text_hash", *ROW_KEY], F.lit(1), "rank")

    taken = {r["shard"]: r["n"] for r in settled.groupBy("shard").agg(F.count("*").alias("n")).collect()}
    gaps, start = [], 0
    for shard in range(shards):
        free = total // shards + (shard < total % shards) - taken.get(shard, 0)
        gaps.append((shard, start, start + free, taken.get(shard, 0)))
        start += free
    gaps = docs.sparkSession.createDataFrame(gaps, "shard int, first long, end long, taken long")
    filled = (loose.join(F.broadcast(gaps), F.expr("rank >= first AND rank < end"))
              .withColumn("slot", F.expr("taken + rank - first")))

    columns = ["doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
               F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
               "text_hash", "repeat"]
    return settled.select(*columns).unionByName(filled.select(*columns))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard, slot and size of every row of ``documents``."""
    return assign_shards(read_table(spark, data_dir, "documents"))


def put_in_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``docs`` with the columns ``shard`` and ``slot``."""
    return join_by_row(docs, assign_shards(docs, shards), ["shard", "slot"])
