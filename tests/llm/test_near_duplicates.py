from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import pytest
from texts import SCHEMA, corpus, edited, prose

from gridqc.llm import near_duplicates as nd
from gridqc.llm.components import connected_components


def brute_force(rows, size, percent=80):
    """Smallest reachable document of each one, by comparing all pairs."""
    sets = {}
    for doc_id, text, *_ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = [w for w in re.split("[\x20\x09-\x0d]+", lower) if w]
        n = min(size, len(words))
        sets[doc_id] = {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if words else set()
    low = {i: i for i in sets}
    links = [(a, b) for a, b in combinations(sets, 2)
             if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0]
    for _ in sets:
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    return {i: (len(sets[i]), low[i], low[i] == i) for i in sets}


@pytest.mark.parametrize("size", [2, 5])
def test_equals_comparing_all_pairs(spark, size):
    rows = corpus()
    got = nd.near_duplicates(spark.createDataFrame(rows, SCHEMA), size).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: tuple(r)[1:] for r in got} == brute_force(rows, size)


def test_links_that_no_hub_has(spark, monkeypatch):
    """A chain of ever more edited texts hangs together by links between its neighbours only."""
    monkeypatch.setattr(nd, "BLOCK_DOCS", 3)
    rows, text = [], prose(5, 300)
    for i in range(12):
        rows += [(i * 10 + j, edited(text, 50 + i * 7 + j, 12)) for j in range(3)]
        text = edited(text, i, 14)
        rows.append((i * 10 + 9, text))
    got = nd.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 2).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == brute_force(rows, 2)


def test_sketch_fills_every_bin_and_estimates_similarity():
    random = np.random.default_rng(1)
    for size in (1, 3, 50, 5000):
        assert nd.sketch(random.integers(0, 2**63, size, dtype=np.uint64)).max() < 2**60
    shared = random.integers(0, 2**63, 800, dtype=np.uint64)
    agree = [np.mean(nd.sketch(np.append(shared ^ np.uint64(i), own[:100]))
                     == nd.sketch(np.append(shared ^ np.uint64(i), own[100:])))
             for i in range(20) for own in [random.integers(0, 2**63, 200, dtype=np.uint64)]]
    assert abs(np.mean(agree) - 0.8) < 0.03


def test_components_of_chains_and_loops(spark):
    edges = [(i, i + 1) for i in range(50)] + [(90, 70), (80, 70), (80, 90), (5, 5)]
    got = {r.node: r.component for r in connected_components(
        spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(51)}, 90: 70, 80: 70, 70: 70} or got == {
        **{i: 0 for i in range(1, 51)}, 90: 70, 80: 70}


def test_one_of_each_group_stays(spark):
    rows = [*corpus(), (None, "no id", None, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = nd.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    want = sorted(i for i, (_, _, own) in brute_force(corpus(), 5).items() if own)
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == want
    assert kept.where("doc_id IS NULL").count() == 1


def test_rows_without_an_id_of_their_own_are_compared(spark):
    text, other = prose(1, 100), prose(2, 100)
    rows = [(7, text), (7, other), (None, other), (None, edited(text, 1, 2)), (None, prose(3, 50)), (3, text), (None, None)]
    kept = nd.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {tuple(r) for r in kept} == {(3, text), (7, other), (None, prose(3, 50)), (None, None)} and len(kept) == 4


def test_no_documents(spark):
    assert nd.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
