"""Encoding by words agrees with the tokenizers library."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from rows import documents, frame
from tokenizers import Tokenizer

from wearline.llm import word_bpe
from wearline.llm.queries import WORD_VOCABULARY, tokenizer_file


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_file(WORD_VOCABULARY))


@pytest.fixture(scope="module")
def codec():
    with open(tokenizer_file(WORD_VOCABULARY), "rb") as f:
        return word_bpe.WordBpe(f.read())


def test_ids_equal_the_library(codec, library, monkeypatch):
    rng = random.Random(1)
    names = [n.removesuffix(word_bpe.WORD_END) for n in codec._whole]
    texts = [t or "" for _, t, *_ in documents()] + ["a" * n for n in range(60)] + ["$" * n for n in range(20)]
    texts += [rng.choice(["", " "]).join(rng.choices(names, k=5)) for _ in range(5000)]
    texts += ["<|endoftext|>x <|startoftext|><|startoftext|", "ΑΣ ΣΑΣ İstanbul é ́x", "it's 'LL 12½", "a\x1cb\x85c\xa0d\x01"]
    texts += [f"A{chr(c)}b{chr(c)}" for c in range(1, 0x3000)]
    for _ in range(2):  # with all words new, and with all known
        for at in range(0, len(texts), 4000):
            some = texts[at:at + 4000]
            assert codec.encode(some) == [e.ids for e in library.encode_batch(some, add_special_tokens=False)]
    monkeypatch.setattr(word_bpe, "REMEMBERED", 10)
    assert codec.encode(texts[:50]) == [e.ids for e in library.encode_batch(texts[:50], add_special_tokens=False)]


def test_memory_keeps_what_the_next_texts_need(library, monkeypatch):
    with open(tokenizer_file(WORD_VOCABULARY), "rb") as f:
        codec = word_bpe.WordBpe(f.read())
    monkeypatch.setattr(word_bpe, "REMEMBERED", 100)
    for start in range(0, 2000, 50):
        texts = ["common " + " ".join(f"w{n}x" for n in range(start, start + 50))]
        assert codec.encode(texts) == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
        assert "common" in codec._known_chunks and len(codec._known_chunks) <= 100 + 51
        assert max(len(codec._known_words), len(codec._apart)) < 1000


def test_frame(spark, library):
    path = tokenizer_file(WORD_VOCABULARY)
    rows = word_bpe.decode_words(word_bpe.encode_as_words(frame(spark), path), path).collect()
    assert len(rows) == len(documents())
    for r in rows:
        ids = library.encode(r["text"] or "", add_special_tokens=False).ids
        assert r["token_ids"] == ids and r["n_tokens"] == len(ids) and r["size"] == "clash"
        assert r["decoded"] == library.decode(ids, skip_special_tokens=False)
    assert word_bpe.encode_as_words(frame(spark, []), path).count() == 0


def test_decoding_in_parts(codec, library, monkeypatch):
    texts = ["one two", "", "three <|endoftext|> four", "five"]
    ids = codec.encode(texts)
    rows = pa.array([[1], *ids, None, []], pa.list_(pa.int32())).slice(1)
    expected = [library.decode(i, skip_special_tokens=False) for i in ids] + ["", ""]
    for part in (1 << 22, 3):
        monkeypatch.setattr(word_bpe, "BATCH_IDS", part)
        assert codec.decode_array(rows).to_pylist() == expected
    assert codec.decode_array(rows.slice(0, 0)).to_pylist() == []
    with pytest.raises(LookupError):
        codec.decode_array(pa.array([[1 << 30]], pa.list_(pa.int32())))


def test_usual_texts_are_cut_as_a_column(codec, library, monkeypatch):
    texts = ["one two one", " İx　y\u0085", "", "\n"]
    monkeypatch.setattr(codec, "_chunks", None)  # the way for single texts
    assert codec.encode(texts) == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
