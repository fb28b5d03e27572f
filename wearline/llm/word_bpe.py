"""BPE with word ends: the distinct words of a batch are encoded together, along the trie they form.

The encoding of a prefix is that of a shorter prefix and one more token, its last
one, so a prefix is described by its last token alone. Going through the trie
depth first, each node's last token follows from those of its ancestors, and
prefixes that words share are encoded once.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.session import ship_package

WORD_END = "</w>"
# When more encodings than this are remembered, only those that the next batch needs are kept.
REMEMBERED = 1 << 18
# Texts are encoded together up to about this size.
BATCH_BYTES = 1 << 23
# Ids are decoded together up to about this number.
BATCH_IDS = 1 << 22
# Control characters that str.split takes for white space, but vocabulary files do not.
SEPARATORS = re.compile(r"[\x1c-\x1f]")
CHUNK = re.compile(r"(?:\S|[\x1c-\x1f])+")


def byte_letters() -> list[str]:
    """The letter that stands for each byte in vocabularies: itself if it is visible, else one from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(others)) for b in range(256)]


BYTES = {letter: b for b, letter in enumerate(byte_letters())}


def _packed(token_id: int) -> bytes:
    return token_id.to_bytes(4, "little")


def _ends(counts: np.ndarray) -> np.ndarray:
    """Bounds of consecutive stretches of the given lengths."""
    return np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)


class WordBpe:
    """Encoder and decoder for one vocabulary file of the tokenizers library.

    The file prepares texts by its own rules, which must drop white space; words
    must end with ``</w>``. Another kind of file raises ValueError.
    """

    def __init__(self, file: bytes):
        from tokenizers import Tokenizer

        prepare = Tokenizer.from_buffer(file)
        self._normalize, self._words = prepare.normalizer.normalize_str, prepare.pre_tokenizer.pre_tokenize_str
        spec = json.loads(file)
        vocabulary: dict[str, int] = spec["model"]["vocab"]
        if spec["model"]["end_of_word_suffix"] != WORD_END or spec["decoder"] or self._words("a \t\nb") != self._words(
                "a\n \nb"):
            raise ValueError("the vocabulary file must mark word ends and drop white space")
        self._pieces = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self._special: dict[str, int] = {t["content"]: t["id"] for t in spec["added_tokens"]}
        #: Finds texts that white space alone does not cut into chunks.
        self._unusual = "|".join([SEPARATORS.pattern, *map(re.escape, self._special)])
        self._split_special = re.compile("|".join(f"({re.escape(t)})" for t in self._special)).split
        names = {i: t for t, i in (vocabulary | self._special).items()}
        self._names = pa.array(map(names.get, range(max(names) + 1)), pa.string())
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in spec["model"]["merges"]]
        parts = {a + b: (a, b) for a, b in merges}
        #: Tokens in the order in which they came about, letters first; a token's place in it is its number.
        tokens = [*(t for t in vocabulary if t not in parts), *parts]
        number = {t: n for n, t in enumerate(tokens)}
        self._letters = len(tokens) - len(parts)
        if len(parts) < len(merges) or any(number[p] >= number[t] for t, pair in parts.items() for p in pair):
            raise ValueError("every token must come from one merge, learned after those of its parts")
        #: How each token came about: its two parts. Single letters have none.
        self._parts = [*[(n, n) for n in range(self._letters)], *[(number[a], number[b]) for a, b in parts.values()]]
        self._merged = {a << 32 | b: n for n, (a, b) in enumerate(self._parts) if n >= self._letters}
        self._apart: dict[int, bool] = {}
        self._ids = [_packed(vocabulary[t]) for t in tokens]
        #: Ids of the tokens that their own letters end up as, parts first.
        self._whole: dict[str, int] = {}
        for n, (token, pair) in enumerate(zip(tokens, self._parts)):
            if n < self._letters or all(tokens[p] in self._whole for p in pair) and self._stay_apart(*pair, n):
                self._whole[token] = vocabulary[token]
        self._link({t: number[t] for t in self._whole})
        #: Ids of words and chunks, four bytes each.
        self._known_words: dict[bytes, bytes] = {b"": b""}
        self._known_chunks: dict[str, bytes] = {}

    def _link(self, whole: dict[str, int]) -> None:
        """Prepares the search for the tokens that a prefix can end with, from the longest on (Aho and Corasick, 1975).

        A state stands for the longest end of a prefix that some token begins with.
        """
        inner, closing = {}, {}  # tokens within words and at their ends, by their bytes
        for token, n in whole.items():
            letters = token.removesuffix(WORD_END)
            (inner if letters == token else closing)[bytes(map(BYTES.__getitem__, letters))] = n
        states = sorted({t[:n] for t in chain(inner, closing) for n in range(len(t) + 1)}, key=len)
        place = {s: n for n, s in enumerate(states)}
        follow: list[list[int]] = [[] for _ in states]
        for n, s in enumerate(states[1:], 1):
            follow[place[s[:-1]]].append(n)
        steps = np.zeros((len(states), 256), np.min_scalar_type(len(states)))
        back = [0] * len(states)
        #: The longest token at the end of each state, within a word and at its end.
        self._inner, self._closing = [-1] * len(states), [-1] * len(states)
        #: The next shorter token that each token ends with, and its number of letters.
        self._shorter, self._size = [-1] * len(self._ids), [0] * len(self._ids)
        for n, s in enumerate(states):
            shorter = back[n]
            if n:
                steps[n] = steps[shorter]
            for found, longest in (inner, self._inner), (closing, self._closing):
                longest[n] = found.get(s, longest[shorter])
                if s in found:
                    self._shorter[found[s]], self._size[found[s]] = longest[shorter], len(s)
            for m in follow[n]:
                letter = states[m][-1]
                back[m] = int(steps[shorter, letter]) if n else 0
                steps[n, letter] = m
        self._steps = memoryview(steps.reshape(-1))

    def _stay_apart(self, left: int, right: int, before: int) -> bool:
        """Whether no merge across the border between two neighbours comes before the token ``before``.

        Merges happen in the order of their ranks, and of equal ones the leftmost first.
        """
        while self._merged.get(left << 32 | right, before) >= before:
            if left > right:
                before, left = left, self._parts[left][1]
            elif right >= self._letters:
                before, right = right + 1, self._parts[right][0]
            else:
                return True
            if before < self._letters:
                return True
        return False

    def _last_token(self, token: int, end: int, last: list[int]) -> int:
        """The token that the first ``end`` letters end with: ``token`` or the longest shorter one that fits."""
        apart, size = self._apart, self._size
        while start := end - size[token]:
            pair = last[start] << 32 | token
            fits = apart.get(pair)
            if fits is None:
                fits = apart[pair] = self._stay_apart(last[start], token, len(size))
            if fits:
                break
            token = self._shorter[token]
        return token

    def encode_words(self, words: Iterable[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """Each distinct word with its token ids, four bytes each.

        In sorted order words follow each other as in a depth-first walk of their
        trie. ``last`` and ``states`` describe the path from the root to the current
        node, and a word starts where its path leaves the one before: the last token
        of each prefix, and what a longer token may go on from.
        """
        steps, inner, closing, size, ids = self._steps, self._inner, self._closing, self._size, self._ids
        apart, last_token = self._apart.get, self._last_token
        path, last, states = b"", [-1], [0]
        for word in sorted(set(words)):
            shared, most = 0, min(len(last), len(word)) - 1
            while shared < most and path[shared] == word[shared]:
                shared += 1
            del last[shared + 1:], states[shared + 1:]
            state = states[shared]
            for end, letter in enumerate(word[shared:-1], shared + 1):
                state = steps[state << 8 | letter]
                token = inner[state]
                start = end - size[token]
                if start and not apart(last[start] << 32 | token):
                    token = last_token(token, end, last)
                states.append(state)
                last.append(token)
            end, path = len(word), word
            token = last_token(closing[steps[state << 8 | word[-1]]], end, last)
            found = [ids[token]]
            while end := end - size[token]:
                token = last[end]
                found.append(ids[token])
            yield word, b"".join(found[::-1])

    def _chunks(self, text: str) -> list[str]:
        """What stands between white space in ``text``; a special token is a chunk of its own."""
        split = str.split if not SEPARATORS.search(text) else CHUNK.findall
        if not any(map(text.__contains__, self._special)):
            return split(text)
        return list(chain.from_iterable([p] if p in self._special else split(p) for p in self._split_special(text) if p))

    def _prepare(self, chunk: str) -> bytes:
        """The words of a chunk with a blank between each two.

        The library does it, except for letters whose properties all versions of Unicode agree on.
        """
        if not chunk.isascii() and max(chunk) >= "\u0250":
            return b" ".join([bytes(map(BYTES.__getitem__, w)) for w, _ in self._words(self._normalize(chunk))])
        lower = chunk.lower()
        return (lower if lower.isalpha() else " ".join(self._pieces(lower))).encode()

    def _forget(self, chunks: set[str]) -> None:
        """Bounds the memory; of the known chunks, those in ``chunks`` stay."""
        if len(self._known_chunks) > REMEMBERED:
            self._known_chunks = {c: self._known_chunks[c] for c in chunks & self._known_chunks.keys()}
        if len(self._known_words) > REMEMBERED:
            self._known_words = {b"": b""}
        if len(self._apart) > REMEMBERED:
            self._apart = {}

    def _learn(self, chunks: set[str]) -> None:
        """Remembers the ids of ``chunks`` and of the words in them."""
        self._forget(chunks)
        words = {c: self._prepare(c) for c in chunks if c not in self._known_chunks}
        known = self._known_words
        known.update(self.encode_words(set(b" ".join(words.values()).split(b" ")) - known.keys()))
        for chunk, parts in words.items():
            self._known_chunks[chunk] = _packed(self._special[chunk]) if chunk in self._special else (
                known[parts] if b" " not in parts else b"".join(map(known.__getitem__, parts.split(b" "))))

    def encode(self, texts: Iterable[str]) -> list[list[int]]:
        """Token ids of each text."""
        return self.encode_array(pa.array(texts, pa.string())).to_pylist()

    def _encode_part(self, texts: pa.Array) -> pa.ListArray:
        """Token ids of each text; what stands between white space is looked up once for all its places."""
        if pc.any(pc.match_substring_regex(texts, self._unusual)).as_py():
            split = pa.array(map(self._chunks, texts.to_pylist()), pa.list_(pa.string()))
        else:
            split = pc.utf8_split_whitespace(texts)
        chunks = split.flatten().dictionary_encode()
        distinct = chunks.dictionary.to_pylist()
        self._learn(set(distinct))
        found = [self._known_chunks[c] for c in distinct]
        counts = np.fromiter(map(len, found), np.int32, len(found)) // 4
        ids = pa.ListArray.from_arrays(_ends(counts), pa.array(np.frombuffer(b"".join(found), "<i4")))
        ends = _ends(counts[chunks.indices.to_numpy()])[_ends(pc.list_value_length(split).to_numpy())]
        return pa.ListArray.from_arrays(ends, ids.take(chunks.indices).flatten())

    def encode_array(self, texts: pa.Array) -> pa.Array:
        """Token ids of a column of texts, a bounded part at a time; null counts as empty."""
        texts = pc.fill_null(texts, "")
        ends = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)])
        parts, row = [], 0
        while row < len(texts):
            stop = max(row + 1, int(np.searchsorted(ends, ends[row] + BATCH_BYTES, side="right")) - 1)
            parts.append(self._encode_part(texts.slice(row, stop - row)))
            row = stop
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    def decode_array(self, rows: pa.ListArray) -> pa.Array:
        """The tokens of each row's ids with a blank between each two, special ones included; null counts as no ids.

        Goes through a bounded part at a time; an id outside the vocabulary raises LookupError.
        """
        ends = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(rows), 0).to_numpy(), dtype=np.int64)])
        parts, row = [], 0
        while row < len(rows):
            stop = max(row + 1, int(np.searchsorted(ends, ends[row] + BATCH_IDS, side="right")) - 1)
            names = self._names.take(rows.slice(row, stop - row).flatten())
            if names.null_count:
                raise KeyError("an id is not in the vocabulary")
            offsets = pa.array((ends[row:stop + 1] - ends[row]).astype(np.int32))
            parts.append(pc.binary_join(pa.ListArray.from_arrays(offsets, names), " "))
            row = stop
        return pa.concat_arrays(parts) if parts else pa.array([], pa.string())


@lru_cache(maxsize=2)
def _codec(file: bytes) -> WordBpe:
    return WordBpe(file)


def encode_as_words(docs: DataFrame, vocabulary_path: str, text_col: str = "text") -> DataFrame:
    """Adds ``token_ids`` and ``n_tokens`` to ``docs``.

    Whole texts are encoded, without begin and end tokens; special tokens that a
    text spells out count as such. Null and empty texts have no tokens, repeated
    rows get equal ids, and an empty table stays empty. Input columns named like
    an added one are replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(vocabulary_path, "rb") as f:
        file = spark.sparkContext.broadcast(f.read())

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return _codec(file.value).encode_array(texts)

    return docs.withColumn("token_ids", encode(F.col(text_col))).withColumn("n_tokens", F.size("token_ids").cast("long"))


def decode_words(docs: DataFrame, vocabulary_path: str, ids_col: str = "token_ids") -> DataFrame:
    """Adds ``decoded``, the tokens of each row's ids as text, to ``docs``; null counts as no ids.

    Case and white space do not come back, for the vocabulary keeps neither. An id
    outside the vocabulary raises LookupError.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(vocabulary_path, "rb") as f:
        file = spark.sparkContext.broadcast(f.read())

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return _codec(file.value).decode_array(ids)

    return docs.withColumn("decoded", decode(F.col(ids_col)))
