"""Licences of files: by the likeness of their lines to known notices, else by their folder.

Lines, paragraphs and notices are compared as sparse TF-IDF vectors.  A file without a notice
of its own takes the licence of the nearest folder above it that has a licence file.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridqc.llm.store import RunTables

# Least cosine of a line and a notice.
LIKENESS = 0.7
LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)([.-][^/]*)?$"
# A paragraph ends at a line without letters and digits, such as an empty line of a comment.
_PARAGRAPH_END = r"\n[^\p{L}\p{N}\n]*(?=\n)"
# Copies of each folder's licence that its subfolders are shared out among.
FOLDER_PARTS = 16
# Notices as they stand in file headers, and telling paragraphs of licence texts.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
            "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
            "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    *[(name, f"{work} is free software{mark} you can redistribute it and/or modify it under the terms of the GNU {kind} as "
             f"published by the Free Software Foundation{comma} either version {version} of the License, or (at your option) "
             "any later version.")
      for name, work, mark, kind, comma, version in [
          ("GPL-2.0", "This program", ";", "General Public License", ";", "2"),
          ("GPL-3.0", "This program", ":", "General Public License", ",", "3"),
          ("LGPL-2.1", "This library", ";", "Lesser General Public License", ";", "2.1"),
          ("LGPL-3.0", "This program", ":", "Lesser General Public License", ",", "3"),
          ("AGPL-3.0", "This program", ":", "Affero General Public License", ",", "3")]],
    *[(name.removesuffix("-only").removesuffix("-or-later"), f"SPDX-License-Identifier: {name}") for name in [
        "MIT", "ISC", "Apache-2.0", "MPL-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC-BY-4.0", "CC-BY-SA-4.0", "CC-BY-NC-4.0",
        *[gnu + end for gnu in ("GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0") for end in ("", "-only", "-or-later")]]],
]


def _terms(text: Column) -> Column:
    """Words in lower case; an SPDX identifier is one term together with its label."""
    tagged = F.regexp_replace(F.lower(text), r"spdx-license-identifier:\s*", "spdx:")
    return F.regexp_extract_all(tagged, F.lit(r"spdx:[a-z0-9.+-]+|[a-z0-9]+"), F.lit(0))


def _folder(path: Column) -> Column:
    return F.regexp_replace(path, "/?[^/]*$", "")


def _could_match(terms: Column, weights: DataFrame, likeness: float) -> Column:
    """Whether ``terms`` hold enough of any notice for a cosine of ``likeness``.

    No cosine is above the length of the part of the notice's unit vector that both share.  The number of
    shared terms is tested first, as it is cheaper.  ``weights`` has a row for each term of each notice.
    """
    notices: dict[str, dict[str, float]] = {}
    for row in weights.select("notice", "term", "weight").collect():
        notices.setdefault(row["notice"], {})[row["term"]] = row["weight"] ** 2
    least, enough, telling = likeness ** 2 - 1e-9, F.lit(False), set()
    for squares in notices.values():
        total, held = sum(squares.values()), 0.0
        # The lightest terms alone are not enough, so one of the others has to be there.
        for term in sorted(squares, key=squares.get):
            held += squares[term]
            if held / total >= least:
                telling.add(term)
    single = [term for squares in notices.values() if len(squares) == 1 for term in squares]
    if single:
        enough = F.arrays_overlap(terms, F.array(*map(F.lit, single)))
    for squares in (s for s in notices.values() if len(s) > 1):
        total = sum(squares.values())
        heaviest = accumulate(sorted(squares.values(), reverse=True))
        fewest = 1 + sum(reached / total < least for reached in heaviest)
        shared = F.array_intersect(terms, F.array(*map(F.lit, squares)))
        parts = F.create_map(*[F.lit(x) for term, square in squares.items() for x in (term, square / total)])
        enough = enough | ((F.size(shared) >= fewest) & (
            F.aggregate(shared, F.lit(0.0), lambda held, term: held + F.element_at(parts, term)) >= least))
    return F.arrays_overlap(terms, F.array(*map(F.lit, sorted(telling)))) & enough


def notice_matches(files: DataFrame, notices: DataFrame, likeness: float = LIKENESS) -> DataFrame:
    """Best notice of each file (``path``, ``text``) by the cosine of TF-IDF vectors.

    Every line and every paragraph is compared, and of licence files also the whole text.  Document
    frequencies of all words are counted over all lines.

    Returns ``path``, ``license`` and ``likeness``; files below ``likeness`` are absent.
    """
    lines = F.split("text", "\n")
    paragraphs = F.filter(F.split("text", _PARAGRAPH_END), lambda p: F.trim(p, F.lit("\n")).contains("\n"))
    whole_text = F.when(F.col("path").rlike(LICENSE_FILE), F.array("text")).otherwise(F.array())
    pieces = (files.where("path IS NOT NULL AND text IS NOT NULL")
              .select("path", F.size(lines).alias("n_lines"),
                      F.posexplode(F.concat(lines, paragraphs, whole_text)).alias("piece", "content"))
              .select("path", "piece", (F.col("piece") < F.col("n_lines")).alias("is_line"),
                      _terms(F.col("content")).alias("terms")))
    terms = notices.select("license", "notice", F.explode(_terms(F.col("notice"))).alias("term"))

    # The empty term stands for the lines themselves.
    counted = pieces.where("is_line").select(
        F.explode(F.concat(F.array_distinct("terms"), F.array(F.lit("")))).alias("term"))
    frequency = RunTables(files.sparkSession, "line_terms").keep(
        counted.groupBy("term").agg(F.count("*").alias("n")), "frequency")
    n = frequency.where("term = ''").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    rarity = F.log((1.0 + n) / (1 + F.coalesce("n", F.lit(0)))) + 1
    of_notices = F.broadcast(frequency.join(F.broadcast(terms.select("term").distinct()), "term", "left_semi"))
    weights = (terms.groupBy("license", "notice", "term").agg(F.count("*").alias("tf"))
               .join(of_notices, "term", "left").withColumn("weight", F.col("tf") * rarity))

    likely = (pieces.where(_could_match(F.col("terms"), weights, likeness))
              .select("path", "piece", F.explode("terms").alias("term"))
              .groupBy("path", "piece", "term").agg(F.count("*").alias("tf"))
              .join(frequency, "term", "left").withColumn("own", F.col("tf") * rarity))
    norms = weights.groupBy("notice").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    unit = F.broadcast(weights.join(norms, "notice").select("license", "notice", "term",
                                                             (F.col("weight") / F.col("norm")).alias("unit")))
    lengths = Window.partitionBy("path", "piece")
    scored = (likely.withColumn("length", F.sqrt(F.sum(F.col("own") ** 2).over(lengths)))
              .join(unit, "term").groupBy("path", "piece", "license", "notice")
              .agg((F.sum(F.col("own") * F.col("unit")) / F.max("length")).alias("likeness")))
    return (scored.where(F.col("likeness") >= likeness).groupBy("path")
            .agg(F.max(F.struct("likeness", "license")).alias("best"))
            .select("path", "best.license", "best.likeness"))


def scan_licenses(files: DataFrame, notices: list[tuple[str, str]] | None = None,
                  likeness: float = LIKENESS) -> DataFrame:
    """Licence of each row of ``files`` (``path``, ``text``, and others, which are kept).

    ``found_in`` says where it comes from: the file's own path, or that of the licence file
    in the nearest folder above.  Both are NULL if neither exists.  Of several
    licence files in one folder the clearest match counts.  A NULL path has no folder
    and no licence; rows that repeat a path share its best notice.

    Returns all columns of ``files`` but ``text``, and ``license``, ``likeness`` and ``found_in``.
    """
    tables = RunTables(files.sparkSession, "licenses")
    known = files.sparkSession.createDataFrame(notices or NOTICES, "license string, notice string")
    own = tables.keep(notice_matches(files.select("path", "text"), known, likeness), "own")
    licensed = (own.where(F.col("path").rlike(LICENSE_FILE)).groupBy(_folder(F.col("path")).alias("above"))
                .agg(F.max(F.struct("likeness", "license", "path")).alias("best")))

    parts = F.split("folder", "/")
    depth = F.when(F.col("folder") == "", 0).otherwise(F.size(parts))
    folders = (files.where("path IS NOT NULL").select(_folder(F.col("path")).alias("folder")).distinct()
               .withColumn("share", F.pmod(F.xxhash64("folder"), F.lit(FOLDER_PARTS)).cast("int"))
               .select("folder", "share", F.explode(F.sequence(F.lit(0), depth)).alias("depth"))
               .withColumn("above", F.array_join(F.slice(parts, F.lit(1), F.col("depth")), "/")))
    shared = licensed.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(FOLDER_PARTS - 1))))
    nearest = tables.keep(folders.join(shared, ["above", "share"]).groupBy("folder")
                          .agg(F.max(F.struct("depth", "best")).alias("near")).select("folder", "near.best"), "nearest")
    own = own.select(F.col("path").alias("own_path"), F.struct("likeness", "license", "path").alias("own"))
    # The caller's columns travel in one of their own, so that no name can clash.
    kept = [c for c in files.columns if c not in ("text", "license", "likeness", "found_in")]
    found = (files.select(F.struct(*kept).alias("kept"))
             .join(own, F.col("kept.path") == F.col("own_path"), "left")
             .join(nearest, _folder(F.col("kept.path")) == F.col("folder"), "left")
             .withColumn("found", F.coalesce("own", "best")))
    return found.select("kept.*", "found.license", "found.likeness", F.col("found.path").alias("found_in"))
