from __future__ import annotations

import numpy as np
from texts import SCHEMA, corpus, prose

from gridqc.llm import nearest_vectors as nv
from gridqc.llm.language import identify, in_known_language


def test_top_matches_equal_scoring_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(nv, "DATA_BLOCK", 90)
    monkeypatch.setattr(nv, "QUERY_BLOCK", 20)
    random = np.random.default_rng(4)
    vectors = random.integers(-9, 9, (300, 6)).astype(float)
    vectors[40:90] = vectors[40]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1005, []), (1010, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (1015, [float("nan")] * 6),
           (1020, [float("inf")] * 6), (None, [1.0] * 6), (1025, [2.0, 3.0])]
    got = nv.top_matches(spark.createDataFrame(rows + odd, "vec_id long, vector array<double>"),
                         "vec_id % 5 = 0", 7).collect()
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in got}
    assert len(found) == len(got) == 60 * 7
    for q in range(0, 300, 5):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:7]
        assert [found[q, k + 1] for k in range(7)] == [(i, scores[i]) for i in best]


def test_tree_covers_its_points(monkeypatch):
    monkeypatch.setattr(nv, "LEAF_POINTS", 8)
    vectors = np.random.default_rng(2).normal(size=(500, 3))
    balls = [nv.cover_tree(vectors, np.arange(500), 0)]
    leaves = 0
    while balls:
        ball = balls.pop()
        assert np.linalg.norm(vectors[ball.points] - ball.centre, axis=1).max() <= ball.radius + 1e-9
        if ball.children:
            assert sorted(np.concatenate([c.points for c in ball.children])) == sorted(ball.points)
        leaves += len(ball.points) if not ball.children else 0
        balls += ball.children
    assert leaves == 500


def test_languages_of_held_out_texts(spark):
    rows = [(i, prose(i, 40, lang), lang) for i, lang in enumerate(["en", "de", "fr"] * 80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = identify(docs.where("doc_id % 4 = 2"), docs.where("doc_id % 4 <> 2")).collect()
    assert np.mean([r.lang == r.lang_pred for r in got]) > 0.95
    assert all(0 <= r.score <= 1 for r in got)


def test_texts_without_letters_have_no_language(spark):
    docs = spark.createDataFrame(corpus(), SCHEMA)
    got = identify(docs, docs).collect()
    assert len(got) == docs.count()
    for r in got:
        assert (r.lang_pred == "und") == (not any(c.isalpha() for c in r.text or ""))
    kept = in_known_language(docs)
    assert kept.columns == docs.columns and kept.count() == sum(r.lang_pred != "und" for r in got)
    assert {(r.doc_id, r.lang) for r in kept.collect()} == {
        (r.doc_id, r.lang_pred) for r in got if r.lang_pred != "und"}
    assert {r.lang_pred for r in identify(docs, docs.where("lang IS NULL")).collect()} == {"und"}
    assert identify(docs.limit(0), docs).count() == 0


def test_texts_with_letters_stay_without_any_label(spark):
    docs = spark.createDataFrame([(1, "a river", None), (2, None, None), (3, "12 !", None), (4, "да", None)],
                                 "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in in_known_language(docs).collect()) == [1, 4]


def test_classifiers_decide_what_stays(spark):
    """Labels are missing or wrong in some rows, so only the texts can tell the languages apart."""
    rows = [(i, prose(i, 60, lang), None if i % 5 == 0 else lang) for i, lang in enumerate(["en", "de", "fr"] * 40)]
    rows += [(200, prose(200, 60, "de"), "en"), (201, prose(201, 60, "fr"), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id: r.lang for r in in_known_language(docs, ["de", "en"]).collect()}
    assert kept == {**{i: ["en", "de"][i % 3] for i in range(120) if i % 3 < 2}, 200: "de"}
