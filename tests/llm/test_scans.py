from __future__ import annotations

import hashlib

from texts import prose

from gridqc.llm.licenses import scan_licenses
from gridqc.llm.secret_scan import candidates, describe, scan_secrets


def test_own_notice_then_nearest_folder(spark):
    files = [("a/LICENSE", "Released under the MIT License.\n"), ("a/b/x.py", prose(1, 80)),
             ("a/b/y.py", prose(2, 30) + "\n# Licensed under the Apache License, Version 2.0.\n" + prose(3, 30)),
             ("a/b/c/COPYING.txt", "Licensed under CC BY-NC 4.0."), ("a/b/c/d/e/z", None), ("q/x", "licensed"),
             ("top", ""), ("a/b/c/d/e/z", None), (None, "Released under the MIT License.")]
    rows = [(p, t, i, "own") for i, (p, t) in enumerate(files)]
    got = {r.n: (r.license, r.found_in) for r in scan_licenses(
        spark.createDataFrame(rows, "path string, text string, n int, folder_kind string")).collect()}
    cc = ("CC-BY-NC-4.0", "a/b/c/COPYING.txt")
    assert got == {0: ("MIT", "a/LICENSE"), 1: ("MIT", "a/LICENSE"), 2: ("Apache-2.0", "a/b/y.py"), 3: cc, 4: cc,
                   5: (None, None), 6: (None, None), 7: cc, 8: (None, None)}


def test_common_words_beside_a_notice_weigh_little(spark):
    header, lines = "Released under the MIT License, see below.", "\n".join(["see under the line below"] * 1000)
    rows = [(f"h{i}", header) for i in range(200)] + [(f"t{i}", lines) for i in range(20)]
    got = scan_licenses(spark.createDataFrame(rows, "path string, text string")).where("license = 'MIT'")
    assert sorted(r.path for r in got.collect()) == sorted(f"h{i}" for i in range(200))


def test_usual_headers_and_licence_texts(spark):
    gnu = ("#\n# {0} is free software: you can redistribute it and/or modify\n# it under the terms of the GNU {1} as published by\n"
           "# the Free Software Foundation, either version {2} of the License, or\n# (at your option) any later version.\n#\nimport os\n")
    want = {
        "GPL-3.0": gnu.format("This program", "General Public License", 3),
        "GPL-2.0": "                    GNU GENERAL PUBLIC LICENSE\n                       Version 2, June 1991\n\n Copyright (C)",
        "LGPL-3.0": gnu.format("This program", "Lesser General Public License", 3),
        "AGPL-3.0": gnu.format("This program", "Affero General Public License", 3),
        "BSD-3-Clause": "// SPDX-License-Identifier: BSD-3-Clause\nint main;",
        "ISC": "/*\n * Permission to use, copy, modify, and distribute this software for any\n * purpose with or without fee is hereby "
               "granted, provided that the above\n * copyright notice and this permission notice appear in all copies.\n */\nint x;",
        "Apache-2.0": '# Licensed under the Apache License, Version 2.0 (the "License");\n# you may not use this file except in compliance '
                      "with the License.\n",
        None: "// SPDX-License-Identifier: Zlib\nint main;"}
    rows = [(f"src{i}/f.c", text, "clash", "clash", name) for i, (name, text) in enumerate(want.items())]
    rows += [(f"other{i}/x", prose(i, 200).replace(" the ", "\n"), "clash", "clash", None) for i in range(40)]
    got = scan_licenses(spark.createDataFrame(rows, "path string, text string, folder string, near_license string, expected string"))
    assert got.columns == ["path", "folder", "near_license", "expected", "license", "likeness", "found_in"]
    found = got.collect()
    assert [(r.path, r.license) for r in found if r.license != r.expected] == []
    assert all(r.folder == "clash" for r in found)


def made_up(i: int) -> str:
    return hashlib.sha1(str(i).encode()).hexdigest()


def test_forest_tells_credentials_from_lookalikes(spark):
    """All credentials here are made up."""
    rows = [(i, f"src/f{i}", prose(i, 20) + "\n" + (f'api_key = "{made_up(i)}"' if i % 2 else f"commit {made_up(i)} by"))
            for i in range(200)] + [(900, None, None), (901, "x", "")]
    files = spark.createDataFrame(rows, "doc_id long, path string, text string")
    labels = spark.createDataFrame([(f"src/f{i}", made_up(i), i % 2) for i in range(100)] + [("src/f1", made_up(1), None)],
                                   "path string, value string, secret int")
    got = scan_secrets(files, labels, least_files=5).collect()
    assert len(got) == 200
    held_out = [r.secret == bool(r.doc_id % 2) for r in got if r.doc_id >= 100]
    assert sum(held_out) >= 95
    assert all(r.secret for r in scan_secrets(files, labels.limit(0)).collect())
    assert not any(r.secret for r in scan_secrets(files, labels.where("secret = 0")).collect())
    assert scan_secrets(files.limit(0), labels).count() == 0


def test_every_credential_of_a_word_is_a_candidate(spark):
    """All credentials here are made up."""
    a, b, padded = made_up(1), made_up(2), "QUJDREVGR0hJSktMTU5PUDEyMw=="
    text = "\n".join([f'{{"aws_secret_access_key":"{a}","other_access_token":"{b}"}}', f"secret_access_key={a} # live",
                      f'aws_secret_access_key="{padded}"', f"secret_access_key={padded}"])
    files = spark.createDataFrame([(1, "x", text)], "doc_id long, path string, text string")
    got = sorted((r.line, r.part, r.value) for r in candidates(files).collect())
    assert [(line, value) for line, _, value in got] == [(0, a), (0, b), (1, a), (2, padded), (3, padded)]


def test_assigned_values_of_any_characters_are_candidates(spark):
    """All credentials here are made up."""
    text = "\n".join(["password: tr0ub4dor&3.x", 'pass = "correct.horse!battery@staple$"', "token=abcdefghijklmnopqrstuvwxyz",
                      "key CorrectHorseBatteryStaple here", "see https://example.com/a for: more", "pin='12 34'", ":", "= ",
                      "get /a?token=Ab3.x-9/q&user=me"])
    files = spark.createDataFrame([(None, None, text)] * 2, "doc_id long, path string, text string")
    found = candidates(files)
    assert sorted((r.line, r.value) for r in found.distinct().collect()) == [
        (0, "tr0ub4dor&3.x"), (1, "correct.horse!battery@staple$"), (2, "abcdefghijklmnopqrstuvwxyz"),
        (3, "CorrectHorseBatteryStaple"), (8, "Ab3.x-9/q")]
    known = spark.createDataFrame([("correct",), ("horse",), ("battery",), ("staple",)], "part string")
    coverage = {r.value: float(r.features[3]) for r in describe(found, known).collect()}
    assert coverage["correct.horse!battery@staple$"] == 25 / 29 and coverage["tr0ub4dor&3.x"] == 0
