"""Language of whole texts: the family first, then pairwise linear classifiers inside it.

A text is the profile of its letter trigrams.  Linear support vector machines tell
families apart, and further ones, one for each pair of languages, decide between
the related languages of the family that won.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridqc.llm.store import read_table
from gridqc.llm.words import row_chunks, text_bytes

# Branches of the languages that web corpora hold most of.  Others count as a family of their own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "oc", "pt", "ro"],
    "slavic": ["bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "uralic": ["et", "fi", "hu"],
    "turkic": ["az", "kk", "tr", "uz"],
    "indo-aryan": ["bn", "hi", "mr", "ne", "pa", "ur"],
    "semitic": ["ar", "he", "mt"],
}
UNKNOWN = "und"
FEATURES = 1 << 10
# Labelled texts of each language that the classifiers are fitted on.
SAMPLE_TEXTS = 1000
_SPACE = np.zeros(256, bool)
_SPACE[[*range(0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = True


def profiles(texts: pa.Array) -> Iterator[np.ndarray]:
    """Unit vector of hashed trigrams of each lower-case text; one space stands for all between words."""
    data, bounds = text_bytes(texts)
    for first, last in row_chunks(bounds):
        part = np.where(_SPACE[data[bounds[first]:bounds[last]]], 32, data[bounds[first]:bounds[last]])
        for i in range(first, last):
            text = part[bounds[i] - bounds[first]:bounds[i + 1] - bounds[first]].astype(np.uint32)
            text = np.concatenate([[32], text, [32]]).astype(np.uint32)
            text = text[np.concatenate([[True], (text[1:] != 32) | (text[:-1] != 32)])]
            grams = (text[:-2] << 16 | text[1:-1] << 8 | text[2:]) * np.uint32(2654435761)
            counts = np.sqrt(np.bincount(grams >> np.uint32(33 - FEATURES.bit_length()), minlength=FEATURES))
            yield counts / max(np.linalg.norm(counts), 1e-9)


def fit_separator(vectors: np.ndarray, positive: np.ndarray, cost: float = 10.0,
                  passes: int = 15) -> np.ndarray:
    """Weights of a linear support vector machine, by dual coordinate descent on the hinge loss."""
    signs, weights = np.where(positive, 1.0, -1.0), np.zeros(vectors.shape[1], np.float32)
    share, squares = np.zeros(len(vectors)), np.einsum("ij,ij->i", vectors, vectors)
    random = np.random.default_rng(5)
    for _ in range(passes):
        for i in random.permutation(len(vectors)):
            slope = signs[i] * (vectors[i] @ weights) - 1
            new = min(max(share[i] - slope / max(squares[i], 1e-9), 0.0), cost)
            weights += (new - share[i]) * signs[i] * vectors[i]
            share[i] = new
    return weights


class Vote(NamedTuple):
    """One-versus-one classifiers of some classes: a row of weights for each pair."""

    classes: list[str]
    pairs: list[tuple[int, int]]
    weights: np.ndarray

    @staticmethod
    def fit(vectors: np.ndarray, labels: np.ndarray) -> Vote:
        classes = sorted(set(labels))
        pairs = list(combinations(range(len(classes)), 2))
        weights = []
        for a, b in pairs:
            rows = (labels == classes[a]) | (labels == classes[b])
            weights.append(fit_separator(vectors[rows], labels[rows] == classes[a]))
        return Vote(classes, pairs, np.array(weights).reshape(len(pairs), vectors.shape[1]))

    def decide(self, vector: np.ndarray) -> tuple[str, float]:
        """The class with most wins, then the widest margins, and a score from its closest win."""
        if not self.pairs:
            return self.classes[0], 1.0
        margins = self.weights @ vector
        wins, total = np.zeros(len(self.classes)), np.zeros(len(self.classes))
        closest = np.full(len(self.classes), np.inf)
        for (a, b), margin in zip(self.pairs, margins):
            wins[a if margin >= 0 else b] += 1
            for one, own in ((a, margin), (b, -margin)):
                total[one] += own
                closest[one] = min(closest[one], own)
        best = np.lexsort((total, wins))[-1]
        return self.classes[best], float(1 / (1 + np.exp(-3 * np.clip(closest[best], -10, 10))))


def fit_languages(labelled: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> tuple[Vote, dict[str, Vote]] | None:
    """Classifiers of families, and of the languages of each family.

    ``labelled`` has ``text`` and ``lang``.  They are fitted on about ``sample_texts``
    texts of each language, drawn from all of them; rows without letters or language are left out.
    Without any row there is nothing to learn, and the result is None.
    """
    usable = labelled.where("lang IS NOT NULL").where(has_letters("text"))
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not counts:
        return None
    drawn = usable.sampleBy("lang", {k: min(1.0, sample_texts / n) for k, n in counts.items()}, seed=3)
    # A small language is taken whole, so that none is missing from the sample.
    packed = F.arrow_udf(_packed_profiles, "binary")
    rows = drawn.select("lang", packed(F.lower("text")).alias("profile")).collect()
    languages = np.array([r["lang"] for r in rows], object)
    vectors = np.array([np.frombuffer(r["profile"], np.float32) for r in rows])
    family_of = {lang: family for family, members in FAMILIES.items() for lang in members}
    families = np.array([family_of.get(lang, lang) for lang in languages], object)
    return Vote.fit(vectors, families), {
        family: Vote.fit(vectors[families == family], languages[families == family])
        for family in sorted(set(families))}


def has_letters(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string").rlike(r"\p{L}"), F.lit(False))


def _packed_profiles(texts: pa.Array) -> pa.Array:
    return pa.array([p.astype(np.float32).tobytes() for p in profiles(texts)], pa.binary())


def _predictor(model: tuple[Vote, dict[str, Vote]]) -> Callable[[Column], Column]:
    families, languages = model

    def predict(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for profile in profiles(texts):
            family, sure = families.decide(profile)
            lang, own = languages[family].decide(profile)
            names.append(lang)
            scores.append(min(sure, own))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                          names=["lang", "score"])
    return F.arrow_udf(predict, "struct<lang: string, score: double>")


def identify(docs: DataFrame, labelled: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> DataFrame:
    """``docs`` with the language of each whole ``text`` in ``lang_pred`` and a ``score`` from 0 to 1.

    ``labelled`` (``text``, ``lang``) is what the classifiers learn from.  Texts that are
    NULL or have no letter are ``und`` with score 0, and so are all if there is
    nothing to learn from.  Columns called ``lang_pred`` or ``score`` are replaced.
    """
    model = fit_languages(labelled, sample_texts)
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    lettered = F.when(has_letters("text"), F.lower(F.col("text").cast("string"))).otherwise("")
    guess = docs.withColumn("_guess", _predictor(model)(lettered))
    known = has_letters("text")
    return guess.withColumns({
        "lang_pred": F.when(known, F.col("_guess.lang")).otherwise(UNKNOWN),
        "score": F.when(known, F.col("_guess.score")).otherwise(0.0)}).drop("_guess")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a quarter of them, by a checksum of the id, is held out from learning."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)))
    return identify(docs, docs.where("NOT held_out")).select("doc_id", "held_out", "lang_pred", "score")


def in_known_language(docs: DataFrame, languages: list[str] | None = None) -> DataFrame:
    """``docs`` that the classifiers place in one of ``languages``, with that language as their ``lang``.

    By default every language stays that ``docs`` has a label of.  Texts that are NULL or have no
    letter go.  If no row has a label there is nothing to learn from, and all others stay as they are.  The
    score rejects nothing, as clean texts between related languages have low ones too.
    """
    lettered = docs.where(has_letters("text"))
    model = fit_languages(docs)
    if model is None:
        return lettered
    guess = lettered.withColumn("_guess", _predictor(model)(F.lower(F.col("text").cast("string"))))
    if languages is not None:
        guess = guess.where(F.col("_guess.lang").isin(languages))
    return guess.withColumn("lang", F.col("_guess.lang")).select(*docs.columns)
