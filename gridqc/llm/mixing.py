"""Mixing sources by temperature: flatter source shares, realised as passes over shuffled blocks."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridqc.llm.rows import ROW_KEY, block_count, join_by_row, with_row_key, with_total_before
from gridqc.llm.store import RunTables, read_table

# Share of the highest possible entropy (all sources equal) that the mix may reach.
ENTROPY = 0.95
# Times that a document may come up when the budget is the size of the corpus.
REPEATS = 4.0
# Exponents tried in one pass: five halvings of the interval at once.
_TRIES = 32
_PASSES = 6


def _tokens():
    words = F.split(F.trim(F.regexp_replace(F.col("text").cast("string"), r"\s+", " ")), " ")
    return F.when(F.trim(F.col("text").cast("string")).rlike(r"\S"), F.size(words)).otherwise(0) \
        .cast("long")


def temperature(sources: DataFrame, budget: float, entropy: float = ENTROPY,
                repeats: float = REPEATS) -> float:
    """The smallest exponent from 0 to 1 that keeps the mix within both limits.

    ``sources`` has one row with ``tokens`` > 0 for each source.  Source shares
    p give the weights p^x / sum(p^x).  A smaller x brings them closer together,
    which raises both their entropy and the number of times that small sources
    must repeat to fill ``budget``.  Shares beyond the limits as they are keep x = 1.
    """
    total, n = sources.agg(F.sum("tokens"), F.count("*")).first()
    if n < 2:
        return 1.0
    low, high = -1.0 / _TRIES, 1.0
    shares = sources.select((F.col("tokens") / total).alias("p"))
    for _ in range(_PASSES):
        width = (high - low) / _TRIES
        tried = (shares.select("p", F.explode(F.sequence(F.lit(1), F.lit(_TRIES - 1))).alias("i"))
                 .withColumn("x", F.lit(low) + F.col("i") * width).groupBy("i")
                 .agg(F.sum(F.pow("p", "x")).alias("z"),
                      F.sum(F.pow("p", "x") * F.log("p") * F.col("x")).alias("s"),
                      F.max(F.pow("p", F.col("x") - 1)).alias("m")).collect())
        fits = [r["i"] for r in tried if low + r["i"] * width >= 0
                and math.log(r["z"]) - r["s"] / r["z"] <= entropy * math.log(n)
                and r["m"] / r["z"] * budget / total <= repeats]
        first = min(fits, default=_TRIES)
        low, high = low + (first - 1) * width, low + first * width
    return max(0.0, high)


def mix_sources(docs: DataFrame, budget: int | None = None, entropy: float = ENTROPY,
                repeats: float = REPEATS) -> DataFrame:
    """Choose documents so that each source gets its tempered share of ``budget`` tokens.

    ``docs`` needs ``doc_id``, ``text`` and ``source``.  ``budget`` is a number
    of words; by default all words of ``docs``.  A source whose share exceeds its size is
    passed over several times.  Each pass shuffles its documents in blocks anew, and
    the last pass ends where the next document would exceed the share.  Documents longer than
    all that the last pass may take are passed over in it, and the others fill it.

    NULL is a source like any other.  A text without words, or NULL, has 0
    tokens and comes up once; a source with nothing else is left out, as it can
    fill no share.

    Returns one row for each time a document comes up: ``doc_id``, ``source``,
    ``n_tokens``, ``weight`` of the source, ``pass`` (from 0), ``tokens_before``
    (of the source in this pass), and the row key of ``rows``.
    """
    tables = RunTables(docs.sparkSession, "mixing")
    rows = tables.keep(with_row_key(docs.select("doc_id", "source", "text", _tokens().alias("n_tokens")))
                       .drop("text"), "rows")
    sources = tables.keep(rows.groupBy("source").agg(F.sum("n_tokens").alias("tokens"))
                          .where("tokens > 0"), "sources")
    total, n_rows = rows.agg(F.coalesce(F.sum("n_tokens"), F.lit(0)), F.count("*")).first()
    budget = total if budget is None else budget
    power = temperature(sources, budget, entropy, repeats) if total else 1.0
    norm = sources.agg(F.sum(F.pow(F.col("tokens") / max(total, 1), F.lit(power)))).first()[0] or 1.0
    shares = (sources.withColumn("weight", F.pow(F.col("tokens") / max(total, 1), F.lit(power)) / norm)
              .withColumn("share", F.round(F.col("weight") * budget).cast("long"))
              .select(F.col("source").alias("_source"), "weight", "share", "tokens"))

    passes = (rows.join(shares, rows["source"].eqNullSafe(shares["_source"])).drop("_source")
              .withColumn("pass", F.explode(F.expr("sequence(0, int(share DIV tokens))"))))
    whole = F.expr("pass < share DIV tokens")
    counted = F.when(whole | F.expr("n_tokens <= share % tokens"), F.col("n_tokens")).otherwise(0)
    order = F.xxhash64(*ROW_KEY, "pass")
    blocked = passes.withColumn("block", F.pmod(order, F.lit(block_count(n_rows))))
    placed = with_total_before(blocked.withColumn("order", order), ["source", "pass"], "block",
                               ["order", *ROW_KEY], counted, "tokens_before")
    fits = F.expr("n_tokens > 0 AND tokens_before + n_tokens <= share % tokens")
    return (placed.where(whole | fits | F.expr("n_tokens = 0 AND pass = 0"))
            .select("doc_id", "source", "n_tokens", "weight", "pass", "tokens_before",
                    "text_hash", "repeat"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of ``documents`` by source, with a budget of as many words as they have."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def apply_mix(docs: DataFrame) -> DataFrame:
    """Rows of ``docs`` as often as the mix takes them."""
    return join_by_row(docs, mix_sources(docs), []).select(*docs.columns)
