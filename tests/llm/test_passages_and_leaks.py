from __future__ import annotations

import random
import re
from collections import defaultdict

from texts import SCHEMA, corpus, edited, prose

from gridqc.llm import decontamination as dc
from gridqc.llm.repeated_passages import repeated_passages


def edit_distance_within(pattern, text):
    row = [0] * (len(text) + 1)
    for i, c in enumerate(pattern, 1):
        new = [i]
        for j, d in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (c != d)))
        row = new
    return min(row)


def test_bit_parallel_distance_equals_the_full_table():
    pick = random.Random(1)
    for _ in range(800):
        pattern = "".join(pick.choices("abc", k=pick.randint(1, 90)))
        text = "".join(pick.choices("abc", k=pick.randint(0, 40)))
        assert dc.closest(dc.char_masks(pattern), len(pattern), text)[0] == edit_distance_within(pattern, text)


def test_leaks_with_a_few_edits_are_found(spark, monkeypatch):
    item = prose(7, 30)
    chars = list(item)
    for at in range(5, len(chars), 45):
        chars[at] = "#" if chars[at] == " " else "q"
    rows = [(1, prose(8, 90) + "\n" + item.upper() + "!\n" + prose(9, 50)), (2, "".join(chars)), (3, prose(8, 90)),
            (4, None), (5, ""), (6, edited(item, 1, 12)), (7, item), (7, item)]
    items = [(1, item), (2, None), (3, "the of"), (4, prose(10, 25)), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = sorted((r.doc_id, r.item_id, r.distance <= r.allowed) for r in dc.find_leaks(docs, bench).collect())
    assert got == [(1, 1, True), (2, 1, True), (7, 1, True), (7, 1, True)]
    monkeypatch.setattr(dc, "PASS_CHARS", 40)
    assert sorted((r.doc_id, r.item_id, True) for r in dc.find_leaks(docs, bench).collect()) == got
    assert sorted(r.doc_id for r in dc.without_leaks(docs, bench).collect()) == [3, 4, 5, 6]
    assert dc.find_leaks(docs, bench.limit(0)).count() == 0 == dc.find_leaks(docs.limit(0), bench).count()


def test_short_items_are_found_as_whole_words(spark):
    docs = spark.createDataFrame([
        (1, "He asked: what is the capital of France? Nobody knew."), (2, "what is the capital of Francetown"),
        (3, "somewhat is the capital of france"), (4, "What is the  CAPITAL of -- France"), (None, "Say: capital of France!"),
        (None, "nothing")], "doc_id long, text string")
    bench = spark.createDataFrame([(7, "What is the capital of France?"), (8, "?!"), (9, "say capital")],
                                  "item_id long, text string")
    assert {tuple(r) for r in dc.find_leaks(docs, bench).select("doc_id", "item_id", "distance").collect()} == {
        (1, 7, 0), (4, 7, 0), (None, 9, 0)}
    assert [tuple(r) for r in dc.without_leaks(docs, bench).orderBy("doc_id").collect()] == [
        (None, "nothing"), (2, "what is the capital of Francetown"), (3, "somewhat is the capital of france")]


def test_passages_equal_looking_up_every_window(spark):
    shared, short = prose(20, 70), prose(21, 45)
    rows = [(i, f"{prose(30 + i, 40 + i)} {shared if i % 2 else short}\n{prose(60 + i, 30)}") for i in range(12)]
    rows += [(r[0] + 1000, r[1]) for r in corpus()] + [(50, f"{prose(1, 80)} {prose(1, 80)}"), (None, shared)]
    got = defaultdict(set)
    for r in repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        assert r.n_words == r.end_word - r.start_word >= 50
        got[r.doc_id] |= set(range(r.start_word, r.end_word))
    words = {i: re.split("[\x20\x09-\x0d]+", t.lower().strip()) for i, t in rows if t and i is not None}
    places = defaultdict(set)
    for i, w in words.items():
        for a in range(len(w) - 49):
            places[tuple(w[a:a + 50])].add(i)
    want = defaultdict(set)
    for i, w in words.items():
        for a in range(len(w) - 49):
            if len(places[tuple(w[a:a + 50])]) > 1:
                want[i] |= set(range(a, a + 50))
    assert got == want


def test_passages_that_end_in_a_common_notice(spark):
    """Made-up documents share a 44-word notice, and every three of them also the 8 words before it."""
    notice = prose(5, 44)
    rows = [(i, f"{prose(1000 + i, 30)} {prose(5000 + i // 3, 8)} {notice} {prose(9000 + i, 30)}") for i in range(150)]
    got = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.doc_id for r in got) == [*range(150)]
    assert all(r.start_word <= 30 and r.end_word >= 82 for r in got)


def test_no_passages_without_documents(spark):
    assert repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
