"""Token counts of whole texts, huge ones by overlapping chunks.

A huge text is encoded in chunks that overlap. Token offsets of both encodings
are compared in the overlap, and the counts are spliced at a boundary that both
have and that no vocabulary piece can cross. If there is none, the overlap widens.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.session import ship_package

CHUNK_CHARS = 1 << 15
OVERLAP_CHARS = 256
MARK = "▁"  # stands for a blank inside vocabulary pieces


class PieceCounter:
    """Counts the tokens of one SentencePiece BPE model (its serialised file)."""

    def __init__(self, model: bytes, chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS):
        import sentencepiece

        self._encode = sentencepiece.SentencePieceProcessor(model_proto=model).encode
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
        #: Whether a token always starts where a blank follows another character.
        self.splits_at_blanks = not any(MARK in name.lstrip(MARK) for name in names)
        self._n_bytes = np.array([1 if pieces.is_byte(i) else len(name.replace(MARK, " ").encode())
                                  for i, name in enumerate(names)])
        self.chunk_chars, self.overlap_chars = max(2, chunk_chars), max(1, overlap_chars)

    def _offsets(self, chunk: str) -> np.ndarray | None:
        """Byte offset at which each token of ``chunk`` starts; None if the model rewrites the text.

        The model puts a blank before the chunk, so the first token starts at -1.
        """
        ends = np.cumsum(self._n_bytes[self._encode(chunk)]) - 1
        if ends[-1] != len(chunk.encode()):
            return None
        return np.concatenate([[-1], ends[:-1]])

    def count(self, text: str) -> int:
        if len(text) <= self.chunk_chars or not self.splits_at_blanks:
            return len(self._encode(text))
        text = text.replace(MARK, " ")  # the model does not tell them apart
        low, high, counted_to, total = 0, self.chunk_chars, 0, 0
        here = self._offsets(text[low:high])
        while here is not None:
            first = int(np.searchsorted(here, _place(text, low, counted_to)))
            if high >= len(text):
                return total + len(here) - first
            splice, overlap = None, self.overlap_chars
            while splice is None and high - overlap > counted_to:
                next_low = high - overlap
                splice = _last_boundary(text, next_low, high)
                overlap *= 2
            if splice is None:  # one word from the last splice on: take a longer chunk
                high += high - low
                here = self._offsets(text[low:high])
                continue
            next_high = next_low + self.chunk_chars + overlap
            after = self._offsets(text[next_low:next_high])
            if after is None or _place(text, next_low, splice) not in after or _place(text, low, splice) not in here:
                break
            total += int(np.searchsorted(here, _place(text, low, splice))) - first
            low, high, counted_to, here = next_low, next_high, splice, after
        return len(self._encode(text))


def _place(text: str, low: int, at: int) -> int:
    """Offset of character ``at`` in the bytes of the chunk from ``low``; -1 for the text's start."""
    return len(text[low:at].encode()) if at else -1


def _last_boundary(text: str, low: int, high: int) -> int | None:
    """The last place in (low, high) where a blank follows another character."""
    at = text.rfind(" ", low + 1, high)
    while at > low and text[at - 1] == " ":
        at = text.rfind(" ", low + 1, at)
    return at if at > low else None


@lru_cache(maxsize=4)
def _counter(model: bytes) -> PieceCounter:
    return PieceCounter(model)


def count_tokens(docs: DataFrame, model_path: str, text_col: str = "text", limit: int = 4096) -> DataFrame:
    """Adds ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) to ``docs``.

    Whole texts are counted, without begin or end tokens. Null counts as empty
    and has no tokens. Input columns named like an added one are replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(model_path, "rb") as f:
        model = spark.sparkContext.broadcast(f.read())

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        counter = _counter(model.value)
        return pa.array([counter.count(t.as_py() or "") for t in texts], pa.int64())

    text = F.col(text_col)
    return (docs.withColumns({"n_bytes": F.octet_length(F.coalesce(text, F.lit(""))).cast("long"),
                              "n_tokens": count(text)})
            .withColumn("over_limit", F.col("n_tokens") > limit))
