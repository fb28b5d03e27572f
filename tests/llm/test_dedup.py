"""Exact copies, repeated site lines and near-duplicate groups against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F
from rows import documents, frame, prose

from wearline.llm.components import connected_components
from wearline.llm.exact_dedup import fold_ascii_case, mark_copies
from wearline.llm.line_dedup import drop_boilerplate_lines
from wearline.llm.simhash import (group_bits, keep_one_per_group, link_fingerprints, near_duplicate_groups,
                                  plan_search)


def ascii_lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


@pytest.mark.parametrize("weak", [False, True])
def test_exact_copies(spark, weak):
    """Also with a hash under which most texts collide."""
    content_hash = (lambda c: F.substring(F.md5(c), 1, 2)) if weak else F.md5
    found = mark_copies(frame(spark), keep="largest", normalise=fold_ascii_case, content_hash=content_hash)
    groups = defaultdict(list)
    for i, text, *_ in documents():
        groups[ascii_lower(text or "")].append(i)
    want = sorted((i, max(ids), len(ids), i == max(ids), hashlib.sha256(t.encode()).hexdigest())
                  for t, ids in groups.items() for i in ids)
    assert sorted(map(tuple, found.collect())) == want
    assert mark_copies(frame(spark, [])).count() == 0


def test_rows_without_id(spark):
    rows = [(None, "a", *[None] * 5), (4, "a", *[None] * 5), (None, "b", *[None] * 5)]
    got = {(r["doc_id"], r["text_sha256"][:4]): (r["keep_id"], r["kept"]) for r in mark_copies(frame(spark, rows)).collect()}
    assert sorted(got.values(), key=str) == [(4, False), (4, True), (None, True)]


def test_lines_of_many_pages_go(spark):
    rows = [(i, f"Menu\n{prose(i, 12)}\n\nShared by three" if i < 3 else f"Menu\n{prose(i, 12)}\n", None, site, None, None, None)
            for site in ("a", None) for i in range(40)]
    rows += [(100 + i, "A copied page\nwith its own lines", None, "a", None, None, None) for i in range(30)]
    rows += [(200, None, None, "a", None, None, None), (201, "Menu\nalone", None, "tiny", None, None, None)]
    out = {(r["doc_id"], r["source"]): r for r in drop_boilerplate_lines(frame(spark, rows)).collect()}
    assert len(out) == len(rows)
    for i, text, _, site, *_ in rows:
        r = out[i, site]
        menu = i < 100
        assert r["text"] == (text.removeprefix("Menu\n") if menu else text)
        assert r["n_dropped_lines"] == int(menu)


def test_footer_of_few_pages_in_a_large_source_goes(spark):
    """A footer on 2 % of the pages, beside an ordinary line that 0.6 % of them share."""
    def text(i):
        return prose(i, 12).replace("\n", " ") + f"\npage {i}" + "\nAll rights reserved" * (i % 50 == 0) + "\nThat was all." * (i % 160 == 1)

    rows = [(i, text(i), None, "large", None, None, None) for i in range(1100)]
    for r in drop_boilerplate_lines(frame(spark, rows)).collect():
        assert r["text"] == text(r["doc_id"]).replace("\nAll rights reserved", "")
        assert r["n_dropped_lines"] == int(r["doc_id"] % 50 == 0)


def test_common_lines_inside_pages_stay(spark):
    """Small functions between a licence line and a footer."""
    body = "def f{0}(x):\n    if x > {0}:\n        return x\n    else:\n        return None"
    own = {i: body.format(i) for i in range(400)}
    rows = [(i, f"# Free to use\n\n{text}\n\n# end", None, "code", None, None, None) for i, text in own.items()]
    rows.append((400, "# Free to use\n# end", None, "code", None, None, None))
    for r in drop_boilerplate_lines(frame(spark, rows)).collect():
        assert r["text"].strip("\n") == own.get(r["doc_id"], "") and r["n_dropped_lines"] == 2


def test_common_lines_between_own_ones_go(spark):
    """A notice inside every page goes; lines that open or close an indented block stay."""
    own = {i: f"First {i}\n{{0}}try:\n    run({i})\n}}}}\n\n{{0}}Last {i}" for i in range(40)}
    rows = [(i, text.format("Share this page\n"), None, "a", None, None, None) for i, text in own.items()]
    for r in drop_boilerplate_lines(frame(spark, rows)).collect():
        assert r["text"] == own[r["doc_id"]].format("") and r["n_dropped_lines"] == 2


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(nodes: list[int], near) -> dict[int, int]:
    parent = {n: n for n in nodes}

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, a in enumerate(nodes):
        for b in nodes[:i]:
            if near(a, b):
                x, y = sorted((top(a), top(b)))
                parent[y] = x
    return {n: top(n) for n in nodes}


def test_near_duplicate_groups(spark):
    long = prose(7, 700)
    edits = [long.replace("river", "rivers", k) for k in range(1, 30)]
    rows = documents() + [(300 + i, t, *[None] * 5) for i, t in enumerate(edits)]
    prints = {i: plain_fingerprint(t) for i, t, *_ in rows}
    want = plain_components(sorted(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert len(set(want.values())) < len(want) - 5
    got = near_duplicate_groups(frame(spark, rows)).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r["fingerprint"] % (1 << 64) == prints[r["doc_id"]]
        assert r["component_id"] == want[r["doc_id"]]
    kept = keep_one_per_group(frame(spark, rows))
    assert {r["doc_id"] for r in kept.collect()} == set(want.values()) and kept.columns == frame(spark, []).columns
    assert near_duplicate_groups(frame(spark, [])).count() == 0


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
@pytest.mark.parametrize("crowd", [2, 1000])
def test_links_connect_what_is_near(spark, distance, crowd):
    """Fingerprints in clusters and with biased bits, in quiet and in crowded parts."""
    rng = random.Random(distance)
    values = set()
    for _ in range(12):
        centre = rng.getrandbits(64) & ((1 << 40) - 1)
        for _ in range(12):
            values.add(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))))
    signed = {v - (1 << 64) if v >> 63 else v for v in values}
    want = plain_components(sorted(signed), lambda a, b: ((a ^ b) % (1 << 64)).bit_count() <= distance)
    links = link_fingerprints(spark.createDataFrame([(v,) for v in signed], "f long"), distance, crowd)
    got = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert {v: got.get(v, v) for v in signed} == want


def test_thresholds_follow_the_pigeonhole_rule():
    import numpy as np

    together = np.full((64, 64), 250.0) + np.diag(np.full(64, 250.0))
    for n in (1000, 10**10):
        scaled = together * n / 1000
        for distance in range(5):
            parts = plan_search(n, scaled, distance)
            searched = sum(t + 1 for _, t in parts)
            assert searched == distance + 1 and all(t >= 0 for _, t in parts)
    assert sorted(b for part in group_bits(1000, together, 3) for b in part) == list(range(64))


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 400), (7, 7)], "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(201)}, 400: 400, 500: 400}
