"""Repairs of conversations made up for the test, against a search over all edits."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from wearline.llm.turn_repair import repair_conversations, summarize_repairs

SCHEMA = "conv_id int, turn int, role string, text string, place string, conv string"
SPACE = " \t\n\x0b\f\r"


def cheapest(turns: list[tuple]) -> tuple[list, int, str, list]:
    """Faults, cost, edits and result of the best repair of (role, text) turns, by best-first search."""
    faults = []
    for i, (role, text) in enumerate(turns):
        body = text.strip(SPACE)
        faults.append("blank" if not body else "duplicate" if (role, text) in turns[:i]
                      else "truncated" if body[-1] not in ".!?" else None)
    heap, done = [(0, "", 0, ())], set()
    while heap:
        cost, edits, i, out = heapq.heappop(heap)
        initials = "".join(role[:1] for role, _ in out)
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return faults, cost, edits, list(out)
        if (i, initials[-2:]) in done:
            continue
        done.add((i, initials[-2:]))
        ways = [(2, "I", 0, (r, "")) for r in ("user", "assistant")]
        if i < len(turns):
            ways.append((3, "D", 1, None))
            if faults[i] not in ("blank", "duplicate"):
                cut = faults[i] == "truncated"
                ways += [(cut, "K", 1, turns[i])] + [(2 + cut, "R", 1, (r, turns[i][1])) for r in ("user", "assistant")]
        for more, edit, read, turn in ways:
            new = (*out, turn) if turn else out
            if re.fullmatch("s?(ua)*u?", "".join(role[:1] or "-" for role, _ in new)):
                heapq.heappush(heap, (cost + more, edits + edit, i + read, new))
    raise AssertionError


@pytest.mark.parametrize("block_rows", [1 << 17, 40])
def test_repairs_are_the_cheapest(spark, block_rows):
    """Conversations of one block and of many, with null, repeated and missing turn numbers."""
    rng, rows = random.Random(3), []
    for c in range(120):
        rows += [(None if c == 7 else c, rng.choice([None, *range(8)]), rng.choice(["user", "assistant", "system", "tool", "", None]),
                  rng.choice(["a.", "b", " \n", None, "c!", "d? ", "e.", "f."]), "x", "x") for _ in range(rng.randint(1, 9))]
    rows += [(500, t, rng.choice(["user", "assistant"]), f"text {rng.randint(0, 90)}" + rng.choice([".", ""]), "x", "x")
             for t in range(150)]
    rows += [(501, 1, "user", "Same.", "x", "x")] * 70
    log = repair_conversations(spark.createDataFrame(rows, SCHEMA), block_rows=block_rows)
    found = {r["conv"]: r for r in summarize_repairs(log).collect()}
    assert len(found) == 122
    for name in found:
        own = sorted(((t, r or " " if r is None else r, x or " ") for c, t, r, x, *_ in rows if c == name),
                     key=lambda x: (x[0] is not None, x[0] or 0, *x[1:]))
        faults, cost, edits, result = cheapest([turn[1:] for turn in own])
        got, numbers = found[name], {t for t, *_ in own if t is not None}
        assert (got["cost"], got["audit"]) == (cost, edits), name
        assert got["repaired_sha256"] == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in result).encode()).hexdigest()
        assert [got[f] for f in ("blank", "duplicate", "truncated")] == [
            faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert got["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        starts = [r[:1] for _, r, _ in own]
        assert got["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in zip(starts, starts[1:]))


def test_repaired_turns(spark):
    rows = [(1, 0, "user", "Hello", "x", "x"), (1, 1, "user", "Hi there.", "x", "x"), (1, 3, "user", "Thanks.", "x", "x")]
    log = repair_conversations(spark.createDataFrame(rows, SCHEMA)).orderBy("place").collect()
    assert [(r["edit"], r["role"], r["text"], r["old_role"], r["fault"]) for r in log] == [
        ("D", None, None, "user", "truncated"), ("K", "user", "Hi there.", "user", None),
        ("R", "assistant", "Thanks.", "user", None)]
    empty = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert empty.count() == 0 and summarize_repairs(empty).count() == 0
