"""Quality rules: a table of thresholds compiled into one projection of built-in functions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearline.llm.tables import SPACE_CLASS, quoted, unused_name, words_of

WINDOW_WORDS = 8

# Frequent function words of English, German, French and Spanish, then of Dutch, Italian, Portuguese, Swedish, Danish,
# Finnish, Hungarian, Indonesian and Swahili, which are written with (nearly) the same letters.
STOP_WORDS = """
the of and to in is that for it with as was be by this are or from an at not have has but
der die das und ist den von zu mit ein eine im auf nicht des dem sich auch als
le la les de du un une et est en que qui dans pour par sur au avec il ne pas plus
el los las y es del con para se su no lo al como
het een van dat te met voor niet zijn op aan di che il non una della sono não uma os com do da em
och att det som på för av är med till og til af ja ei että oli hän mutta kun ovat az és hogy nem egy
yang dan dengan untuk ini itu dari pada tidak akan ya wa na kwa ni za katika
""".split()
# Letters of the languages whose function words are listed first; texts with many others are in further languages.
KNOWN_LETTERS = "a-zA-ZäöüßÄÖÜàâæçéèêëîïôœùûÿÀÂÆÇÉÈÊËÎÏÔŒÙÛŸñáíóúÑÁÍÓÚªº"


@dataclass(frozen=True)
class Rule:
    """Bounds for ``part`` per 100 of ``whole``, or for ``part`` itself without a ``whole``.

    With ``max_other_letters``, only for texts with at most so many letters per 100
    characters that are not among ``KNOWN_LETTERS``.
    """

    name: str
    part: str
    whole: str | None = None
    low: float | None = None
    high: float | None = None
    max_other_letters: float | None = None

    def broken(self, measures: Column) -> Column:
        part, whole = measures[self.part], F.lit(1)
        if self.whole:
            part, whole = part * 100, measures[self.whole]
        tests = [part < whole * self.low] if self.low is not None else []
        tests += [part > whole * self.high] if self.high is not None else []
        broken = reduce(or_, tests)
        if self.max_other_letters is not None:
            broken &= measures["n_other_letters"] * 100 <= measures["word_chars"] * self.max_other_letters
        return broken


#: What every document must pass, whatever its style.
BASE_RULES = (
    Rule("too_few_words", "n_words", low=20),
    Rule("repeated_windows", "n_repeat_words", "n_words", high=30),
)

#: Ratios of running text.
STYLE_RULES = (
    # Scripts without blanks between words have no word length.
    Rule("word_length", "word_chars", "n_words", low=200, high=1200, max_other_letters=50),
    Rule("symbols", "n_symbols", "n_words", high=10),
    Rule("stop_words", "n_stop_words", "n_words", low=5, max_other_letters=1),
    Rule("echoed_words", "n_echoes", "n_words", high=20),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", high=50),
)

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
            "n_stop_words", "n_echoes", "n_other_letters")


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _repeated_window_words(words: Column) -> Column:
    """Words covered by ``WINDOW_WORDS``-word windows that occur twice or more in ``words``.

    Window hashes grow from single words by doubling: 1, 2, 4, then 8 words.
    Only a text whose hashes repeat sorts them, finds equal neighbours and adds
    up the stretches that they cover.
    """

    def doubled(hashes: Column, step: int) -> Column:
        return _let(hashes, lambda h: F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + step))))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    step = 1
    while step < WINDOW_WORDS:
        hashes = doubled(hashes, step)
        step *= 2
    hashes = F.slice(hashes, F.lit(1), F.greatest(F.size(words) - WINDOW_WORDS + 1, F.lit(0)))

    def covered(h: Column) -> Column:
        placed = F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
        repeats = _let(placed, lambda s: F.filter(s, lambda x, i: (
            (x["hash"] == F.get(s, i - 1)["hash"]) | (x["hash"] == F.get(s, i + 1)["hash"]))))
        starts = F.array_sort(F.transform(repeats, lambda x: x["at"]))
        gains = _let(starts, lambda s: F.transform(s, lambda at, i: F.least(
            F.lit(WINDOW_WORDS), F.coalesce(F.get(s, i + 1) - at, F.lit(WINDOW_WORDS)))))
        return F.aggregate(gains, F.lit(0), lambda total, x: total + x)

    return _let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))


def _measures(text: Column, words: Column, lines: Column) -> Column:
    bare = F.transform(words, lambda w: F.rtrim(F.lower(w), F.lit(".,;:")))
    values = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _repeated_window_words(words),
        "n_stop_words": F.size(F.filter(bare, lambda w: w.isin(*STOP_WORDS))),
        "n_echoes": _let(words, lambda ws: F.size(F.filter(ws, lambda w, i: w == F.get(ws, i - 1)))),
        "n_other_letters": F.length(F.regexp_replace(text, rf"[\P{{L}}{KNOWN_LETTERS}]+", "")),
    }
    return F.struct(*[values[m].cast("long").alias(m) for m in MEASURES])


def score_quality(docs: DataFrame, text_col: str = "text", rules: Sequence[Rule] = STYLE_RULES) -> DataFrame:
    """Adds the measures, ``broken_rules``, ``base_failed`` and ``kept`` to every row of ``docs``.

    Everything is computed from the row's own whole text, without a shuffle. A
    null text counts as empty and fails for its length; repeated rows get equal
    verdicts; an input column named like an added one is replaced.
    """
    words, lines, found = (unused_name(docs, n) for n in ("_words", "_lines", "_measures"))
    text = F.coalesce(F.col(text_col), F.lit(""))
    # Exploded as a list of one, the measures are computed once however many rules read them.
    measured = (docs.withColumns({
        words: words_of(F.col(text_col)),
        lines: F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE_CLASS}]")),
    }).select("*", F.explode(F.array(_measures(text, F.col(words), F.col(lines)))).alias(found)))

    def names(table: Sequence[Rule]) -> Column:
        return F.array_compact(F.array(*[F.when(r.broken(F.col(found)), F.lit(r.name)) for r in table]))

    verdicts = {"base_failed": F.size(names(BASE_RULES)) > 0,
                "broken_rules": F.concat(names(BASE_RULES), names(rules))}
    added = {m: F.col(found)[m] for m in MEASURES} | verdicts
    return (measured.withColumns(added).withColumn("kept", F.size("broken_rules") == 0)
            .drop(words, lines, found))


def keep_good_documents(docs: DataFrame, text_col: str = "text", rules: Sequence[Rule] = STYLE_RULES) -> DataFrame:
    """The rows of ``docs`` that break no rule, with their columns unchanged."""
    row = unused_name(docs, "_row")
    whole = docs.select(F.struct(*map(quoted, docs.columns)).alias(row), F.col(text_col).alias("text"))
    return score_quality(whole, "text", rules).where("kept").select(f"{row}.*")
