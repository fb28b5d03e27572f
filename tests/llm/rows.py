"""Small documents made up for the tests, with the odd cases every operator must take."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, host string"

WORDS = "the of and river stone light paper green walks under never seven house small garden over été größe niño 水".split()


def prose(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", ".", ",", "\n"]) for _ in range(n_words))


def documents() -> list[tuple]:
    """Texts of all sizes, copies, nulls, blanks, ties, and columns named like results."""
    texts = [prose(i, 5 + 13 * i) for i in range(20)]
    texts += [texts[3], texts[3], texts[3].upper(), texts[7] + " end", None, "", " \t\n ", "one", "A  b\x0bc\x1cd",
              "x" * 3000, " " * 700, "ab\n" * 300, "水" * 500, "é" * 40 + " " + "🙂 " * 30, prose(99, 6000)]
    rows = [(i, t, ["en", None, "de"][i % 3], [None, "a", "b", "c"][i % 4], None, "clash", "clash")
            for i, t in enumerate(texts)]
    return rows + [rows[5]]


def frame(spark, rows=None):
    return spark.createDataFrame(documents() if rows is None else rows, SCHEMA)
