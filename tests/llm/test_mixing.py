"""Targets follow the sharing rule, and what is taken comes near them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from rows import documents, frame, prose

from wearline.llm.mixing import MAX_COPIES, mix_documents, source_targets


def shared(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Shares by weight, again and again, until no source is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    total, full = sum(sizes.values()), {}
    while True:
        free = [s for s in names if s not in full]
        rest = total - sum(full.values())
        got = {s: rest * weight[s] / sum(weight[x] for x in free) for s in free}
        above = [s for s in free if got[s] > 3 * sizes[s]]
        if not above:
            return full | got
        full |= {s: 3 * sizes[s] for s in above}


@pytest.mark.parametrize("sizes", [
    {"a": 10, "b": 1000, "c": 500, None: 3}, {"a": 1, "b": 1, "c": 1, "d": 1, "é": 10_000}, {"only": 7}, {"a": 0, "b": 9}])
def test_targets(spark, sizes):
    got = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    want = shared(sizes)
    assert {r["source"]: pytest.approx(r["target"]) for r in got} == want


def check(rows, slack):
    by_source = {}
    for r in rows:
        assert 0 <= r["copies"] <= MAX_COPIES
        by_source.setdefault(r["source"], []).append(r)
    for group in by_source.values():
        taken = sum(r["copies"] * r["size"] for r in group)
        assert group[0]["source_size"] == sum(r["size"] for r in group)
        assert abs(taken - group[0]["target"]) <= slack * max(r["size"] for r in group) + group[0]["target"] / 1000


def test_taken_words_meet_the_targets(spark):
    rows = [(i, prose(i, 5 + i * 7 % 90), None, ["a", "b", "c", None][i // 2 % 4], None, None, None) for i in range(1500)]
    first = mix_documents(frame(spark, rows)).collect()
    check(first, 1)
    again = mix_documents(frame(spark, rows[::-1]).repartition(7)).collect()
    assert sorted((r["doc_id"], r["copies"]) for r in first) == sorted((r["doc_id"], r["copies"]) for r in again)
    liked = mix_documents(frame(spark, rows), preference=F.col("doc_id") % 2 + 1).collect()
    check(liked, 1)
    odd = sum(r["copies"] * r["size"] for r in liked if r["doc_id"] % 2)
    assert odd > 1.2 * sum(r["copies"] * r["size"] for r in liked if r["doc_id"] % 2 == 0)


def test_one_document_with_half_of_the_words(spark):
    """The long document is taken or not as the rest allows, and the target is met either way."""
    rows = [(i, " ".join(["word"] * (2000 if i == 0 else 20)), None, source, None, None, None)
            for source in "abcdefghi" for i in range(101)]
    for seed in range(3):
        taken = {}
        for r in mix_documents(frame(spark, rows), seed=seed).collect():
            total, _ = taken.get(r["source"], (0, 0))
            taken[r["source"]] = total + r["copies"] * r["size"], r["target"]
        assert all(abs(total - target) <= 20 for total, target in taken.values()), taken


def test_odd_rows(spark):
    out = mix_documents(frame(spark))
    assert out.count() == len(documents()) and out.columns.count("size") == 1
    assert mix_documents(frame(spark, [])).count() == 0
    assert {r["copies"] for r in mix_documents(frame(spark, [(1, None, None, None, None, None, None)])).collect()} == {0}
