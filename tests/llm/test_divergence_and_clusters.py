from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from texts import SCHEMA, corpus, prose

from gridqc.llm import centroids as ce
from gridqc.llm import divergence as dv


def plain_divergence(rows, least_docs, top):
    """The same result from all shares of all terms."""
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        found = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", text or "")
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), term) for term in found]
        counts[lang or "", source or ""].update(found)
        docs[lang or ""].update(set(found))
    out = set()
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= least_docs]
        groups = {s: c for (where, s), c in counts.items() if where == lang}
        groups = {s: {t: c[t] for t in kept} for s, c in groups.items()}

        def shares(c):
            total = sum(c.values()) + 5 * len(kept)
            return {t: 1 + 10**9 * (n + 5) // total for t, n in c.items()}

        q = shares({t: sum(c[t] for c in groups.values()) for t in kept})
        p = {s: shares(c) for s, c in groups.items()}
        for s in groups:
            pairs = [(o, sum(abs(p[s][t] - p[o][t]) for t in kept)) for o in groups if o != s]
            terms = [(t, p[s][t] - q[t]) for t in kept if groups[s][t] and p[s][t] > q[t]]
            for part, items, limit in (("pair", pairs, None), ("term", terms, top)):
                items.sort(key=lambda item: (-item[1], item[0].encode()))
                out |= {(lang, s, part, *item, i) for i, item in enumerate(items[:limit], 1)}
    return out


@pytest.mark.parametrize("least_docs, top", [(1, 3), (2, 50), (1000, 5)])
def test_divergence_equals_all_shares(spark, monkeypatch, least_docs, top):
    monkeypatch.setattr(dv, "BLOCK_ROWS", 300)
    monkeypatch.setattr(dv, "MATRIX_CELLS", 100)
    rows = [*corpus(), (500, "Été été ÉTÉ 水水 a1b", "fr", "a", None, 0), (501, "!?", "xx", "c", None, 0),
            (502, "été", "fr", "new", None, 0), *[(600 + i, prose(i, 40), "en", f"s{i % 5}", None, 0) for i in range(25)]]
    got = dv.source_divergence(spark.createDataFrame(rows, SCHEMA), least_docs, top).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == plain_divergence(rows, least_docs, top)


def test_divergence_of_nothing(spark):
    assert dv.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0


def test_skyband_keeps_points_with_few_dominators():
    pick = np.random.default_rng(3)
    high, low, name = pick.integers(0, 9, 300), pick.integers(0, 9, 300), pick.permutation(300)
    dominated = ((high >= high[:, None]) & (low <= low[:, None]) & (name < name[:, None])).sum(axis=1)
    for k in (1, 4, 50):
        assert sorted(dv.skyband(high, low, name, k)) == list(np.flatnonzero(dominated < k))


def plain_clusters(vectors, k, rounds):
    """The same clusters from all distances, in Python's own whole numbers."""
    start = sorted(vectors, key=lambda v: (hashlib.sha256(f"2:{v[0]}".encode()).hexdigest(), v[1]))
    centroids = [list(v) for _, v in start[:k]]

    def place():
        found = [[sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids] for _, v in vectors]
        return [(d.index(min(d)), min(d)) for d in found]

    for _ in range(rounds):
        where = [c for c, _ in place()]
        for c in set(where):
            own = [v for (_, v), at in zip(vectors, where) if at == c]
            centroids[c] = [sum(x) // len(own) for x in zip(*own)]
    where = place()
    inertia = Counter()
    for c, d in where:
        inertia[c] += d
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return Counter((i, c, d, inertia[c], sum(inertia.values()), names[c]) for (i, _), (c, d) in zip(vectors, where))


@pytest.mark.parametrize("spread", [1, 40, ce.LARGEST])
def test_clusters_equal_all_distances(spark, spread):
    pick = random.Random(spread)
    vectors = [(i, [pick.randint(-spread, spread) for _ in range(6)]) for i in range(150)]
    vectors += [vectors[0], vectors[7], (900, vectors[3][1])]
    odd = [(901, None), (902, [1, None, 3, 4, 5, 6]), (903, [1, 2]), (None, [1] * 6), (904, [])]
    df = spark.createDataFrame([(*v, "clash") for v in vectors + odd], "vec_id long, vector array<long>, cluster string")
    got = Counter(tuple(r) for r in ce.cluster_vectors(df, clusters=12, rounds=3, dimensions=6).collect())
    assert got == plain_clusters(vectors, 12, 3)


def test_few_and_no_vectors(spark):
    schema = "vec_id long, vector array<long>"
    few = spark.createDataFrame([(1, [0, 0]), (2, [5, 5])], schema)
    assert {(r.vec_id, r.distance) for r in ce.cluster_vectors(few, dimensions=2).collect()} == {(1, 0), (2, 0)}
    assert ce.cluster_vectors(spark.createDataFrame([], schema)).count() == 0


def test_nearest_centroid_with_ties():
    centroids = np.array([[0, 0], [9, 9], [10**6, 10**6], [0, 0]])
    cluster, distance = ce.nearest(np.array([[1, 1], [8, 9], [5, 4]]), centroids)
    assert list(cluster) == [0, 1, 0] and list(distance) == [2, 1, 41]
