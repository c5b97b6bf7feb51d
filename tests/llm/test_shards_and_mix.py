from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict

import pytest
from texts import SCHEMA, corpus, prose

from gridqc.llm import mixing, sharding


def test_shards_are_even_and_keep_copies_together(spark):
    rows = corpus() + [(1000 + i, f"copy {i // 4}", "en", "a", None, None) for i in range(200)]
    rows += [(5000 + i, "a text with very many copies", "en", "a", None, None) for i in range(120)]
    rows += [(9000 + i, f"single {i}", "en", "a", None, None) for i in range(300)]
    rows += [(None, None, None, None, None, None)] * 3
    got = sharding.assign_shards(spark.createDataFrame(rows, SCHEMA), 7).collect()
    assert len(got) == len(rows)
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(7))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [len(s) for s in slots.values()]
    assert max(sizes) - min(sizes) <= 1
    texts = {r[0]: r[1] for r in rows}
    for r in got:
        text = texts[r.doc_id]
        assert r["size"] == len((text or "").encode()) + 16
        assert r.text_crc32 == (None if text is None else zlib.crc32(text.encode()))
    together = defaultdict(set)
    for r in got:
        if 1000 <= (r.doc_id or 0) < 2000:
            together[texts[r.doc_id]].add(r.shard)
    assert sum(len(s) > 1 for s in together.values()) <= 5


def test_shards_keep_all_columns(spark):
    docs = spark.createDataFrame(corpus(), SCHEMA)
    out = sharding.put_in_shards(docs, 4)
    assert sorted(out.columns) == sorted([*docs.columns, "slot"]) and out.count() == docs.count()
    assert dict(out.dtypes)["shard"] == "int"
    assert sharding.assign_shards(docs.limit(0), 4).count() == 0


@pytest.mark.parametrize("limits", [(0.9, 100.0), (1.0, 2.0), (1.0, 1000.0), (0.1, 3.0)])
def test_exponent_meets_the_nearer_limit(spark, limits):
    tokens = [5000, 900, 300, 40, 10]
    found = mixing.temperature(spark.createDataFrame([(t,) for t in tokens], "tokens long"), sum(tokens), *limits)

    def fits(x):
        weights = [(t / sum(tokens)) ** x for t in tokens]
        weights = [w / sum(weights) for w in weights]
        entropy = -sum(w * math.log(w) for w in weights)
        return (entropy <= limits[0] * math.log(5) + 1e-7
                and max(w * sum(tokens) / t for w, t in zip(weights, tokens)) <= limits[1] + 1e-7)
    assert found == 1.0 or fits(found)
    assert found < 1e-5 or not fits(found - 1e-5)


def test_mix_fills_each_share(spark):
    rows = [(i, prose(i, 20 + i % 9), "en", "big" if i % 10 else "small") for i in range(600)]
    rows += [(900 + i, t, "en", None) for i, t in enumerate([prose(1, 50), None, "", "  "])] + [(7, None, None, "empty")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = mixing.mix_sources(docs).collect()
    total = sum(len((r[1] or "").split()) for r in rows)
    tokens, longest = Counter(), 30
    for r in got:
        tokens[r.source] += r.n_tokens
    shares = {r.source: r.weight * total for r in got}
    for source in ("big", "small"):
        assert shares[source] - longest <= tokens[source] <= shares[source] + 1
    assert shares["small"] > 1.5 * sum(len(r[1].split()) for r in rows if r[3] == "small")
    passes = Counter((r.doc_id, r["pass"]) for r in got)
    assert max(passes.values()) == 1 and "empty" not in shares and None in shares
    assert mixing.apply_mix(docs).columns == docs.columns
    assert mixing.apply_mix(docs).count() == len(got)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_a_document_too_long_for_its_share_shuts_out_no_other(spark):
    rows = [(100 * s + i, prose(100 * s + i, 50), f"s{s}") for s in range(8) for i in range(30)]
    rows += [(5000 + s, prose(5000 + s, 30_000), f"s{s}") for s in range(4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id for r in mixing.mix_sources(docs, budget=60_000).collect()}
    assert {r[0] for r in rows if r[0] < 400} <= got and not got & {5000, 5001, 5002, 5003}
