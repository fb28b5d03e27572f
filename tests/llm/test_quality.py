"""Quality measures against a plain count of the same things."""

from __future__ import annotations

import re
from collections import Counter

from rows import documents, frame, prose

from wearline.llm.quality import keep_good_documents, score_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_hand(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered), len(words) < 20 or 100 * len(covered) > 30 * len(words))


def test_measures_equal_a_plain_count(spark):
    block = prose(1, 9)
    more = [block + " " + prose(2, 30) + " " + block, (block + " ") * 4, "# a | b\n# a | b\n", " ".join("abcdefgh" * 2)]
    rows = documents() + [(500 + i, t, None, None, None, None, None) for i, t in enumerate(more)]
    for r in score_quality(frame(spark, rows)).collect():
        got = tuple(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"))
        assert got == by_hand(r["text"]), r["doc_id"]
        assert not (r["base_failed"] and r["kept"])


def test_rules_reject_junk_and_keep_prose(spark):
    clean = ("The boat came in from the lake and it was late.\nWe sat by the fire with bread and soup, "
             "and nobody was in a hurry to leave for the village that night.")
    junk = ["go%%% to*** " * 30, " ".join(f"word{i // 9}" for i in range(90)), " ".join(f"c{i} |" for i in range(40))]
    rows = [(i, t, None, None, None, "clash", None) for i, t in enumerate([clean, *junk, None])]
    kept = keep_good_documents(frame(spark, rows))
    assert kept.columns == frame(spark, []).columns
    assert [(r["doc_id"], r["size"]) for r in kept.collect()] == [(0, "clash")]


def test_clean_texts_of_other_languages_stay(spark):
    texts = ["Лодка пришла с озера поздно вечером, и мы сели у огня с хлебом и супом. Никто не спешил уходить в деревню этой ночью.",
             "Η βάρκα ήρθε από τη λίμνη αργά το βράδυ και καθίσαμε δίπλα στη φωτιά με ψωμί και σούπα, κανείς δεν βιαζόταν να φύγει.",
             "Łódka przypłynęła z jeziora późnym wieczorem, usiedliśmy przy ogniu z chlebem i zupą, nikt nie spieszył się, żeby wracać już do wsi.",
             "Vene tuli järveltä myöhään illalla ja me istuimme tulen ääressä, mutta kukaan ei halunnut lähteä kylään, kun yö oli niin lämmin ja tyyni."]
    # Japanese, Chinese and Thai put blanks between sentences at most.
    texts += [" ".join(f"今日は湖から船が{n}時に戻ってきました。" for n in range(25)), " ".join(f"第{n}天晚上我们坐在火边喝汤吃面包。" for n in range(25)),
              " ".join(f"เรือกลับมาจากทะเลสาบตอน{n}ทุ่ม" for n in range(25))]
    listed = " ".join(f"item{i}" for i in range(40))
    rows = [(i, t, None, None, None, None, None) for i, t in enumerate([*texts, listed])]
    assert {r["doc_id"] for r in keep_good_documents(frame(spark, rows)).collect()} == set(range(len(texts)))


def test_no_shuffle_and_no_python(spark):
    plan = score_quality(frame(spark))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan
