"""The draw against one computed row by row."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

from rows import documents, frame, prose

from wearline.llm import resampling


def by_hand(rows: list[tuple], target: list[str], share: int, min_words: int) -> list[tuple]:
    """(id, features, weight, score, rank) of each row, sorted."""
    def features(text: str | None) -> tuple[int, list[int]]:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        runs = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
        return len(words), [zlib.crc32(r.encode()) % 10000 for r in runs]

    of_docs = [(i, *features(t)) for i, t, *_ in rows]
    s, t = Counter(b for *_, f in of_docs for b in f), Counter(b for x in target for b in features(x)[1])
    n_s, n_t = s.total() + 10000, t.total() + 10000
    out = []
    for i, n_words, found in of_docs:
        gains = [math.floor(1000 * math.log((t[b] + 1) * n_s / ((s[b] + 1) * n_t))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out.append([i, len(found), weight, score, None, n_words])
    drawn = sorted((r for r in out if r[5] >= min_words), key=lambda r: (-r[3], r[0] is None, r[0]))
    for rank, r in enumerate(drawn[:share * len(drawn) // 100], 1):
        r[4] = rank
    return sorted((tuple(r[:5]) for r in out), key=repr)


def test_draw(spark):
    rows = documents() + [(1000 + i, prose(i, 15 + i % 30), *[None] * 5) for i in range(300)] + [(None, prose(1, 40), *[None] * 5)]
    target = [prose(5000 + i, 30).replace("stone", "benchmark") for i in range(10)] + [None, ""]
    targets = frame(spark, [(i, t, *[None] * 5) for i, t in enumerate(target)])
    for share, min_words in ((25, 20), (100, 1), (1, 20), (0, 20)):
        out = resampling.draw_like_target(frame(spark, rows), targets, share=share, min_words=min_words)
        assert out.columns == ["doc_id", "n_features", "weight", "score", "rank"]
        assert sorted((tuple(r) for r in out.collect()), key=repr) == by_hand(rows, target, share, min_words)
    assert resampling.draw_like_target(frame(spark, []), targets).count() == 0
    assert resampling.draw_like_target(frame(spark, rows), frame(spark, [])).count() == len(rows)


def test_bracket_widens_until_it_holds_the_cutoff(spark, monkeypatch):
    """Also when the sketch is coarse and most scores are equal."""
    monkeypatch.setattr(resampling, "ACCURACY", 2)
    monkeypatch.setattr(resampling, "BRACKET", 1e-6)
    scores = [5] * 800 + list(range(200))
    scored = spark.createDataFrame([(s,) for s in scores], "score long")
    for n_drawn in (1, 150, 194, 195, 500, 994, 1000):
        low, high, above = resampling._bracket(scored, len(scores), n_drawn)
        assert low <= sorted(scores, reverse=True)[n_drawn - 1] <= high and above == sum(s > high for s in scores)
