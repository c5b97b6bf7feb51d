"""Credentials in files: a random forest tells them from harmless strings that look alike."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridqc.llm.store import RunTables

# An equals sign belongs to a string only as padding at its end; elsewhere it parts a name from its value.
_PADDING = r"""(?:={1,2}(?!["'`]?[A-Za-z0-9+/_=-]))?+"""
_CANDIDATE = "|".join([
    # Assigned values of any characters: in quotes, or up to the next separator, such as an ampersand before a name.
    # An address is no value.
    r"""(?<=[=:]")[^\s"]{6,}+(?=")""", r"(?<=[=:]')[^\s']{6,}+(?=')", r"(?<=[=:]`)[^\s`]{6,}+(?=`)",
    r"""(?<=[=:])(?!//|&)[^\s"'`,;&=:]++(?:&(?!\w+=)[^\s"'`,;&=:]*+){0,9}+""" + _PADDING,
    # Long runs anywhere, but for the names of such values.
    r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+" + _PADDING + r"""(?!["'`]?[=:]["'`]?[^\s"'`])""",
])
_LIKELY_LINE = r"[=:]\s*\S{6}|[A-Za-z0-9+/_-]{16}"
# Files that a word occurs in before it counts as part of the dictionary.
DICTIONARY_FILES = 10
# Labelled findings that the forest is fitted on, at most about so many of them.
SAMPLE_FINDINGS = 20_000
CONTEXT_FEATURES = 128
_PLACE = ["doc_id", "path", "line", "word", "part"]


def candidates(files: DataFrame) -> DataFrame:
    """Strings that could be credentials, with the two words before and the one after.

    These are assigned values of 6 characters or more, whatever they consist of, and all other runs of 16 or
    more letters, digits and ``+/_-``.  A word without white space can hold several of them, such
    as a line of minified JSON.
    """
    lines = (files.select("doc_id", "path", F.posexplode(F.split("text", "\n")).alias("line", "content"))
             .where(F.col("content").rlike(_LIKELY_LINE)))
    words = lines.withColumn("words", F.split("content", r"\s+"))
    # A sign at the end of a word assigns the next one.
    assigned = F.expr("transform(words, (w, i) -> concat(IF(i > 0, regexp_extract(words[i - 1], '[=:]$', 0), ''), w))")
    at = words.select("doc_id", "path", "line", "words", F.posexplode(assigned).alias("word", "one"))
    found = at.select("*", F.posexplode(F.regexp_extract_all("one", F.lit(_CANDIDATE), F.lit(0)))
                      .alias("part", "value"))
    return (found.where(F.length("value") >= 6)
            .select(*_PLACE, "value",
                    F.expr("slice(words, greatest(word - 1, 1), least(word, 2))").alias("before"),
                    F.expr("slice(words, word + 2, 1)").alias("after")))


def _class_changes(value: Column) -> Column:
    """Share of neighbouring characters that are of different kinds: lower, upper, digit or other."""
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(F.regexp_replace(
        value, "[^A-Za-z0-9]", "-"), "[0-9]", "0"), "[a-z]", "a"), "[A-Z]", "A")
    return (F.length(F.regexp_replace(kinds, r"(.)\1+", "$1")) - 1) / (F.length(value) - 1)


def dictionary(files: DataFrame, least_files: int = DICTIONARY_FILES) -> DataFrame:
    """Words of three letters or more that occur in many files."""
    words = F.array_distinct(F.split(F.lower("text"), "[^a-z]+"))
    return (files.select(F.explode(words).alias("part")).where("length(part) >= 3").groupBy("part")
            .agg(F.count("*").alias("n")).where(F.col("n") >= least_files).select("part"))


def describe(found: DataFrame, known_words: DataFrame) -> DataFrame:
    """``found`` with ``features``: length, transitions, variety, dictionary coverage and context."""
    # Each place once, so that a repeated row does not count its words twice.
    place = [*_PLACE, "value"]
    parts = found.select(*place).distinct().select("*", F.explode(
        F.regexp_extract_all(F.lower("value"), F.lit("[a-z]{3,}"), F.lit(0))).alias("known"))
    covered = (parts.join(known_words.withColumnRenamed("part", "known"), "known")
               .groupBy(*place).agg(F.sum(F.length("known")).alias("covered"))
               .select(*[F.col(c).alias(f"_{c}") for c in place], "covered"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in place]
    marked = lambda column, mark: F.transform(column, lambda w: F.concat(
        F.lit(mark), F.regexp_replace(F.lower(w), "[^a-z]", "")))
    context = F.concat(marked(F.col("before"), "before "), marked(F.col("after"), "after "),
                       marked(F.split(F.coalesce("path", F.lit("")), "[/.]"), "path "))
    measured = found.join(covered, same, "left").select(
        *found.columns, F.length("value").cast("double").alias("length"),
        _class_changes(F.col("value")).alias("changes"),
        (F.size(F.array_distinct(F.split("value", ""))) / F.length("value")).alias("variety"),
        (F.coalesce("covered", F.lit(0)) / F.length("value")).alias("coverage"), context.alias("context"))
    hashed = HashingTF(numFeatures=CONTEXT_FEATURES, inputCol="context", outputCol="around").transform(measured)
    joined = VectorAssembler(inputCols=["length", "changes", "variety", "coverage", "around"],
                             outputCol="features").transform(hashed)
    return joined.select(*found.columns, "features")


def scan_secrets(files: DataFrame, labelled: DataFrame, least_files: int = DICTIONARY_FILES,
                 sample_findings: int = SAMPLE_FINDINGS) -> DataFrame:
    """Candidates in ``files`` (``doc_id``, ``path``, ``text``) with their chance to be a credential.

    ``labelled`` has earlier findings: ``path``, ``value`` and ``secret`` (1, or 0 for a false
    positive; NULL is ignored).  Labels of a single kind, or none, teach nothing: then
    every candidate has that kind's chance, or 1.  Texts that are NULL have no candidate; a
    repeated row repeats its candidates.

    Returns ``doc_id``, ``path``, ``line``, ``word`` and ``part`` of the word (from 0), ``value``,
    ``chance`` and ``secret`` (whether the chance is at least one half).
    """
    tables = RunTables(files.sparkSession, "secrets")
    found = tables.keep(candidates(files), "candidates")
    described = tables.keep(describe(found, dictionary(files, least_files)), "described")
    answers = labelled.where("secret IS NOT NULL").groupBy("path", "value").agg(F.max("secret").alias("label"))
    lessons = tables.keep(described.join(answers, ["path", "value"])
                          .select("features", F.col("label").cast("double").alias("label")), "lessons")
    kinds = {r["label"]: r["count"] for r in lessons.groupBy("label").count().collect()}
    if len(kinds) < 2:
        scored = described.withColumn("chance", F.lit(float(next(iter(kinds), 1.0))))
    else:
        share = min(1.0, sample_findings / sum(kinds.values()))
        forest = RandomForestClassifier(numTrees=40, maxDepth=8, seed=9, featureSubsetStrategy="onethird")
        scored = (forest.fit(lessons.sample(share, seed=9) if share < 1 else lessons).transform(described)
                  .withColumn("chance", vector_to_array("probability")[1]))
    return scored.select(*_PLACE, "value", "chance", (F.col("chance") >= 0.5).alias("secret"))
