"""Language labels on held-out sentences, mixed texts and other scripts."""

from __future__ import annotations

import itertools
import random

import numpy as np
from rows import documents, frame

from wearline.llm.language_id import LanguageModel, fit_language_model, label_languages

SYLLABLES = {"en": "th ing the and wh sh ly ow".split(), "de": "sch ung der ein ich ge zu ß".split(),
             "ru": "ов ая при не ст ко".split()}


def invented(lang: str, seed: int, n: int) -> str:
    rng = random.Random(f"{lang}{seed}")
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(n))


def model_of(spark) -> LanguageModel:
    rows = [(i, invented(lang, i, 60), lang, *[None] * 4) for lang in SYLLABLES for i in range(60)]
    return fit_language_model(frame(spark, [*rows, (1, "x", None, *[None] * 4), (2, None, "en", *[None] * 4)]))


def test_copies_of_a_text_teach_once(spark):
    rows = [(i, invented(lang, i, 60), lang, *[None] * 4) for lang in SYLLABLES for i in range(60)]
    copies = [(1000 + i, rows[k][1], "de", *[None] * 4) for k in range(60, 120, 3) for i in range(40)]
    alone, copied = (fit_language_model(frame(spark, r), sample_per_language=40) for r in (rows, rows + copies))
    assert np.array_equal(alone.log_share, copied.log_share)


def test_held_out_and_mixed_texts(spark):
    model = model_of(spark)
    assert model.languages == ["de", "en", "ru"]
    rows = [(i, invented(lang, 1000 + i, 12), lang, *[None] * 4) for lang in SYLLABLES for i in range(50)]
    got = label_languages(frame(spark, rows), model).collect()
    assert np.mean([r["lang_pred"] == r["lang"] for r in got]) > 0.97
    parts = [invented("en", 1, 60), invented("de", 2, 40), invented("en", 3, 50)]
    text = " ".join(parts)
    (mixed,) = label_languages(frame(spark, [(1, text, *[None] * 5)]), model).collect()
    assert [s["lang"] for s in mixed["lang_spans"]] == ["en", "de", "en"] and mixed["lang_pred"] == "en"
    assert abs(mixed["lang_spans"][1]["start"] - len(parts[0]) - 1) < 25
    assert model.spans("12 , не 🙂")[0] == "ru"


def test_odd_rows(spark):
    out = label_languages(frame(spark), model_of(spark)).collect()
    assert len(out) == len(documents())
    for r in out:
        blank = not any(c.isalpha() for c in r["text"] or "")
        assert (r["lang_pred"] == "und") == blank and 0 <= r["score"] <= 1 and (r["score"] == 0) == blank
    nothing = fit_language_model(frame(spark, []))
    assert nothing.spans("word") == ("und", 1.0, [{"start": 0, "end": 4, "lang": "und"}])


def test_labels_have_the_highest_sum():
    rng = np.random.default_rng(3)
    model = LanguageModel(["a", "b", "c"], np.zeros((1, 3)), np.ones((1, 3), bool), switch_penalty=2.0)
    for _ in range(60):
        scores = rng.normal(size=(6, 3)) * 2

        def value(path, scores=scores):
            return sum(scores[i, k] for i, k in enumerate(path)) - 2.0 * sum(a != b for a, b in itertools.pairwise(path))

        best = max(map(value, itertools.product(range(3), repeat=6)))
        assert np.isclose(value(model.label(scores)), best) and np.isclose(value(model._viterbi(scores)), best)
