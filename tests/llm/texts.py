"""Made-up documents for the tests of this folder, odd rows included."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, shard string, score int"
WORDS = {"en": "the of and river stone light house water under green walking thought which through".split(),
         "de": "der die und fluss stein licht haus wasser unter gruen gehend gedacht welche durch schon".split(),
         "fr": "le la et riviere pierre lumiere maison eau sous vert marchant pensee quelle travers".split()}


def prose(seed: int, words: int, lang: str = "en") -> str:
    """Made-up prose; numbers keep texts of different seeds apart."""
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS[lang]) + pick.choice(["", "", "ly", "ing", str(pick.randrange(999))])
                    for _ in range(words))


def edited(text: str, seed: int, edits: int) -> str:
    words, pick = text.split(" "), random.Random(seed)
    for at in pick.sample(range(len(words)), edits):
        words[at] = f"new{pick.randrange(10**6)}"
    return " ".join(words)


def corpus() -> list[tuple]:
    """Copies, near copies, a repeated row, and texts that are NULL, empty, blank, short and very long."""
    base, other = prose(1, 200), prose(2, 150, "de")
    texts = [base, base.upper(), *[edited(base, i, 1 + i * 3) for i in range(12)],
             other, other, edited(other, 3, 4), prose(3, 120, "fr"), None, None, "", " \n\t ", "one", "one",
             "two words", prose(4, 20_000), "!!! ... ???", *[prose(i, 60) for i in range(10, 30)]]
    rows = [(100 - i, text, ["en", "de", "fr", None][i % 4], ["a", "b", None][i % 3], "clash", i)
            for i, text in enumerate(texts)]
    return [*rows, rows[0]]
