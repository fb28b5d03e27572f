"""Language identification with spans for mixed-language text.

Each word gets a score per language from its letter trigrams. The script of a
word narrows the candidates to the languages that are written in it. A Viterbi
pass with a penalty for switching then labels the words, so a stray foreign word
does not split a text but a foreign sentence does.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.session import ship_package

BUCKETS = 1 << 16
SAMPLE_PER_LANGUAGE = 4000
SWITCH_PENALTY = 20.0
UNKNOWN = "und"
# A language uses a script if at least this share of its letters is in it.
SCRIPT_SHARE = 0.02
OUT_OF_SCRIPT = -50.0

# First code points of the ranges in which one script dominates.
SCRIPT_STARTS = [(0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
                 (0x0600, "arabic"), (0x0900, "indic"), (0x0E00, "thai"), (0x0E80, "other"), (0x10A0, "georgian"),
                 (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"),
                 (0x3040, "kana"), (0x3100, "han"), (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"),
                 (0xFB00, "latin"), (0xFB1D, "hebrew"), (0xFB50, "arabic"), (0xFF00, "latin"), (0xFF66, "kana"),
                 (0xFFA0, "hangul"), (0x10000, "other"), (0x20000, "han")]
SCRIPTS = sorted({name for _, name in SCRIPT_STARTS})


@lru_cache(maxsize=1)
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """For every code point: its lower case (0 if it is no letter), and its script's number."""
    lower = np.zeros(0x110000, dtype=np.uint32)
    for at in range(0x110000):
        char = chr(at)
        if char.isalpha():
            small = char.lower()
            lower[at] = ord(small) if len(small) == 1 else at
    starts = np.array([s for s, _ in SCRIPT_STARTS])
    numbers = np.array([SCRIPTS.index(name) for _, name in SCRIPT_STARTS], dtype=np.uint8)
    return lower, numbers[np.searchsorted(starts, np.arange(0x110000), side="right") - 1]


@dataclass
class Words:
    """The words of a text: where each starts and ends, and per letter its trigram and script."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    trigrams: np.ndarray
    scripts: np.ndarray


def read_words(text: str) -> Words | None:
    """Runs of letters in ``text``; None if it has no letter."""
    lower, script = _characters()
    points = np.frombuffer(text.encode("utf-32-le"), dtype="<u4")
    padded = np.zeros(len(points) + 2, dtype=np.uint32)
    padded[1:-1] = lower[points]
    at = np.flatnonzero(padded)
    if not len(at):
        return None
    mixed = (padded[at - 1] * np.uint32(0x9E3779B1) ^ padded[at] * np.uint32(0x85EBCA77)
             ^ padded[at + 1] * np.uint32(0xC2B2AE3D))
    trigrams = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(16)
    first = np.flatnonzero(padded[at - 1] == 0)
    last = np.flatnonzero(padded[at + 1] == 0)
    return Words(at[first] - 1, at[last], first, trigrams, script[points[at - 1]])


@dataclass
class LanguageModel:
    """Log probability of each trigram per language, and the scripts each language uses."""

    languages: list[str]
    log_share: np.ndarray
    uses: np.ndarray
    switch_penalty: float = SWITCH_PENALTY

    def word_scores(self, words: Words) -> np.ndarray:
        scores = np.add.reduceat(self.log_share[words.trigrams], words.first, axis=0).astype(np.float64)
        scripts = words.scripts[words.first]
        foreign = ~self.uses[scripts] & self.uses[scripts].any(axis=1, keepdims=True)
        return scores + foreign * OUT_OF_SCRIPT

    def label(self, scores: np.ndarray) -> np.ndarray:
        """The labels with the highest sum of scores less ``switch_penalty`` for each switch."""
        best = int(scores.sum(axis=0).argmax())
        gain = np.cumsum(np.vstack([np.zeros(scores.shape[1]), scores - scores[:, [best]]]), axis=0)
        if (gain - np.minimum.accumulate(gain, axis=0)).max() <= self.switch_penalty / 2:
            return np.full(len(scores), best)  # no stretch gains enough elsewhere to pay for a switch
        return self._viterbi(scores)

    def _viterbi(self, scores: np.ndarray) -> np.ndarray:
        k, penalty = scores.shape[1], self.switch_penalty
        total, came = scores[0].tolist(), []
        for row in scores[1:].tolist():
            top = max(total)
            leader, floor = total.index(top), top - penalty
            came.append([leader if t < floor else j for j, t in enumerate(total)])
            total = [(floor if t < floor else t) + s for t, s in zip(total, row)]
        labels = np.empty(len(scores), dtype=np.int64)
        now = max(range(k), key=total.__getitem__)
        for i in range(len(scores) - 1, 0, -1):
            labels[i] = now
            now = came[i - 1][now]
        labels[0] = now
        return labels

    def spans(self, text: str) -> tuple[str, float, list[dict]]:
        """Main language, its share of the letters, and the labelled spans of ``text``."""
        words = read_words(text)
        if words is None:
            return UNKNOWN, 0.0, []
        labels = self.label(self.word_scores(words))
        letters = np.bincount(labels, weights=words.ends - words.starts, minlength=len(self.languages))
        main = int(letters.argmax())
        turns = np.flatnonzero(np.diff(labels)) + 1
        spans = [{"start": int(words.starts[a]), "end": int(words.ends[b - 1]), "lang": self.languages[labels[a]]}
                 for a, b in zip([0, *turns], [*turns, len(labels)])]
        return self.languages[main], float(letters[main] / letters.sum()), spans


def fit_language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                       sample_per_language: int = SAMPLE_PER_LANGUAGE,
                       switch_penalty: float = SWITCH_PENALTY) -> LanguageModel:
    """Learns trigram and script shares from whole texts of ``labelled``.

    Of each language about ``sample_per_language`` different texts are read, chosen
    by a hash of the text, all of them if there are fewer; copies of a text teach
    once. Rows without a language or text teach nothing. The counts (``BUCKETS`` a language) are summed in Spark.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    sizes = {r["lang"]: r["n"] for r in rows.select("lang", F.xxhash64("text").alias("text")).distinct()
             .groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([UNKNOWN], np.zeros((BUCKETS, 1), np.float32), np.ones((len(SCRIPTS), 1), bool))
    share = F.element_at(F.create_map(*[x for lang in languages for x in (
        F.lit(lang), F.lit(min(1.0, sample_per_language / sizes[lang])))]), F.col("lang"))
    drawn = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000).distinct()

    def count(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = read_words(text)
                if words is not None:
                    found = sums.setdefault(lang, np.zeros(BUCKETS + len(SCRIPTS), np.int64))
                    found[:BUCKETS] += np.bincount(words.trigrams, minlength=BUCKETS)
                    found[BUCKETS:] += np.bincount(words.scripts, minlength=len(SCRIPTS))
        for lang, found in sums.items():
            at = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(at), pa.string()), pa.array(at, pa.int32()), pa.array(found[at], pa.int64())],
                names=["lang", "at", "n"])

    counted = drawn.mapInArrow(count, "lang string, at int, n long").groupBy("lang", "at").agg(F.sum("n").alias("n"))
    table, number = np.zeros((BUCKETS + len(SCRIPTS), len(languages))), {x: i for i, x in enumerate(languages)}
    found = counted.toArrow()
    columns = [number[x] for x in found.column("lang").to_pylist()]
    table[found.column("at").to_numpy(), columns] = found.column("n").to_numpy()
    trigrams, scripts = table[:BUCKETS] + 0.5, table[BUCKETS:]
    return LanguageModel(languages, np.log(trigrams / trigrams.sum(axis=0)).astype(np.float32),
                         scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(axis=0), 1), switch_penalty)


def label_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Adds ``lang_pred``, ``score`` and ``lang_spans`` to ``docs``.

    ``lang_pred`` is the language of most letters of the whole text, ``score`` its
    share of them, and ``lang_spans`` the labelled stretches in code points. A null
    text or one without a letter gets ``und``, score 0 and no span. Input columns
    named like an added one are replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    sent = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang:string,score:double,spans:array<struct<start:int,end:int,lang:string>>>")
    def label(texts: pa.Array) -> pa.Array:
        rows = [sent.value.spans(t.as_py() or "") for t in texts]
        span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())])
        return pa.StructArray.from_arrays(
            [pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.float64()),
             pa.array([r[2] for r in rows], pa.list_(span))], names=["lang", "score", "spans"])

    found = label(F.col(text_col))
    return docs.withColumns({"lang_pred": found["lang"], "score": found["score"], "lang_spans": found["spans"]})
