"""Byte-level BPE encoding and decoding as a tree reduction.

A text is halved until its parts are short; each part is encoded by itself and
neighbours are joined. Only tokens near the cut can change in a join, so a
window around the cut is encoded again, and it grows until both of its ends are
places where no token of any context can cross. Decoding concatenates up the
same kind of tree.
"""

from __future__ import annotations

import base64
import hashlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.session import ship_package

# The pattern that splits a text into pieces before merging, as published with the vocabulary.
PIECE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

LEAF_CHARS = 1 << 15
FIRST_WINDOW = 64
# Characters that always start a new piece after a letter or digit.
BREAKS = frozenset(" \n.,;:!?()、。，；：！？「」")


class ByteBpe:
    """Encoder and decoder for one table of ranks (lines of base64 token and rank)."""

    def __init__(self, ranks: bytes, leaf_chars: int = LEAF_CHARS):
        import tiktoken

        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self._flat = tiktoken.Encoding(hashlib.sha256(ranks).hexdigest(), pat_str=PIECE_PATTERN,
                                       mergeable_ranks=table, special_tokens={})
        self.leaf_chars = max(2, leaf_chars)

    def encode(self, text: str) -> np.ndarray:
        """Token ids of ``text`` (unsigned 32-bit)."""
        return self._encode(text, 0, len(text))

    def _leaf(self, part: str) -> np.ndarray:
        return np.array(self._flat.encode_ordinary(part), dtype="<u4")

    def _encode(self, text: str, start: int, end: int) -> np.ndarray:
        if end - start <= self.leaf_chars:
            return self._leaf(text[start:end])
        cut = (start + end) // 2
        left, right = self._encode(text, start, cut), self._encode(text, cut, end)
        a, b = _last_break(text, start, cut), _first_break(text, cut, end)
        stale = len(self._leaf(text[a:cut])), len(self._leaf(text[cut:b]))
        return np.concatenate([left[:len(left) - stale[0]], self._leaf(text[a:b]), right[stale[1]:]])

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ``ids`` stand for."""
        if len(ids) <= self.leaf_chars:
            return self._flat.decode_bytes(ids.tolist())
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


def _is_break(text: str, at: int) -> bool:
    """Whether a piece ends before ``at`` in every context.

    A piece that holds a letter or digit holds nothing else after it, so it ends
    before white space and before punctuation. The latter matters for scripts
    that put no blanks between words.
    """
    return text[at] in BREAKS and text[at - 1].isalnum()


def _last_break(text: str, start: int, cut: int) -> int:
    """The last certain break in (start, cut), or ``start``, sought in a growing window."""
    width, done = FIRST_WINDOW, cut
    while done > start + 1:
        low = max(start + 1, cut - width)
        found = next((i for i in range(done - 1, low - 1, -1) if _is_break(text, i)), None)
        if found is not None:
            return found
        width, done = width * 2, low
    return start


def _first_break(text: str, cut: int, end: int) -> int:
    """The first certain break in (cut, end), or ``end``."""
    return next((i for i in range(cut + 1, end) if _is_break(text, i)), end)


@lru_cache(maxsize=4)
def _codec(ranks: bytes) -> ByteBpe:
    return ByteBpe(ranks)


def encode_documents(docs: DataFrame, ranks_path: str, text_col: str = "text") -> DataFrame:
    """Adds ``token_ids`` (little-endian unsigned 32-bit, packed) and ``n_tokens`` to ``docs``.

    Texts are encoded whole, without special tokens; null counts as empty, and
    an empty text has no tokens. The vocabulary file is read on the driver and
    sent to the executors once. Input columns named like an added one are replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(ranks_path, "rb") as f:
        ranks = spark.sparkContext.broadcast(f.read())

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        codec = _codec(ranks.value)
        return pa.array([codec.encode(t.as_py() or "").tobytes() for t in texts], pa.binary())

    return (docs.withColumn("token_ids", encode(F.col(text_col)))
            .withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long")))


def decode_documents(docs: DataFrame, ranks_path: str, ids_col: str = "token_ids") -> DataFrame:
    """Adds ``decoded`` (the bytes that the packed ids stand for; null counts as no ids) to ``docs``."""
    spark = docs.sparkSession
    ship_package(spark)
    with open(ranks_path, "rb") as f:
        ranks = spark.sparkContext.broadcast(f.read())

    @F.arrow_udf("binary")
    def decode(packed: pa.Array) -> pa.Array:
        codec = _codec(ranks.value)
        return pa.array([codec.decode(np.frombuffer(p.as_py() or b"", "<u4")) for p in packed], pa.binary())

    return docs.withColumn("decoded", decode(F.col(ids_col)))
