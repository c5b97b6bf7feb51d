from __future__ import annotations

import pytest
from test_near_duplicates import brute_force
from texts import SCHEMA, corpus, edited, prose

from gridqc.llm import similarity_join as sj


def components(spark, rows, schema, *options):
    got = sj.join_similar(spark.createDataFrame(rows, schema), *options).collect()
    assert len(got) == len(rows)
    return {r.doc_id: (r.n_shingles, r.component_id) for r in got}


@pytest.mark.parametrize("size, percent", [(5, 80), (1, 60), (2, 95)])
def test_equals_comparing_all_pairs(spark, size, percent):
    rows = corpus()
    want = {i: own[:2] for i, own in brute_force(rows, size, percent).items()}
    assert components(spark, rows, SCHEMA, size, percent) == want


def test_links_that_no_leader_has(spark, monkeypatch):
    """A chain of ever more edited texts, all with one passage in common, hangs together between neighbours only."""
    monkeypatch.setattr(sj, "LEADER_ROWS", 2)
    rows, text, notice = [], prose(5, 300), prose(6, 60)
    for i in range(14):
        rows += [(i * 10 + j, f"{edited(text, 50 + i * 7 + j, 9)} {notice}") for j in range(3)]
        text = edited(text, i, 10)
        rows.append((i * 10 + 9, f"{notice} {text}"))
    rows += [(500 + i, f"{notice} {prose(100 + i, 12)}") for i in range(20)]
    want = {i: own[:2] for i, own in brute_force(rows, 5).items()}
    assert components(spark, rows, "doc_id long, text string") == want
    assert 1 < len({low for _, low in want.values()}) < len(rows)


def test_no_documents(spark):
    assert sj.join_similar(spark.createDataFrame([], SCHEMA)).count() == 0
