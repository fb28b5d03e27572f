"""Encoding, decoding and counting agree with the tokenizer libraries on whole texts."""

from __future__ import annotations

import base64

import numpy as np
import pytest
import sentencepiece
import tiktoken
from rows import documents, frame, prose

from wearline.llm import byte_bpe, token_count
from wearline.llm.queries import BYTE_RANKS, PIECE_MODEL, tokenizer_file


@pytest.fixture(scope="module")
def ranks() -> bytes:
    with open(tokenizer_file(BYTE_RANKS), "rb") as f:
        return f.read()


@pytest.fixture(scope="module")
def library(ranks):
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("test", pat_str=byte_bpe.PIECE_PATTERN, mergeable_ranks=table, special_tokens={})


TEXTS = [t or "" for _, t, *_ in documents()] + [
    "a" * 999, "don't  stop\n\n\n now ", "12 34  5\t6", " \n \n", "x 　 y", "it's'll've" * 50, "<|endoftext|> x",
    "今日は晴れ。明日は雨、「多分」！" * 40, "3.14,15;x's.'ll(a)b?" * 40]


@pytest.mark.parametrize("leaf", [2, 7, 64, 1000])
def test_joined_halves_equal_one_pass(ranks, library, leaf):
    codec = byte_bpe.ByteBpe(ranks, leaf_chars=leaf)
    for text in TEXTS:
        text = text[:2500]
        ids = codec.encode(text)
        assert ids.tolist() == library.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()


def test_encoded_frame_round_trips(spark, library):
    path = tokenizer_file(BYTE_RANKS)
    rows = byte_bpe.decode_documents(byte_bpe.encode_documents(frame(spark), path), path).collect()
    assert len(rows) == len(documents())
    for r in rows:
        want = library.encode_ordinary(r["text"] or "")
        assert np.frombuffer(r["token_ids"], "<u4").tolist() == want and r["n_tokens"] == len(want)
        assert bytes(r["decoded"]) == (r["text"] or "").encode() and r["size"] == "clash"
    assert byte_bpe.encode_documents(frame(spark, []), path).count() == 0


@pytest.mark.parametrize(("chunk", "overlap"), [(2, 1), (10, 3), (200, 20), (1000, 256)])
def test_spliced_counts_equal_one_pass(chunk, overlap):
    with open(tokenizer_file(PIECE_MODEL), "rb") as f:
        model = f.read()
    whole = sentencepiece.SentencePieceProcessor(model_proto=model)
    counter = token_count.PieceCounter(model, chunk, overlap)
    for text in [*TEXTS, "▁a ▁▁b c▁d " * 40, "  two  blanks  " * 30, prose(5, 900)]:
        text = text[:6000]
        assert counter.count(text) == len(whole.encode(text))


def test_counts_of_a_frame(spark):
    rows = token_count.count_tokens(frame(spark), tokenizer_file(PIECE_MODEL), limit=100).collect()
    whole = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file(PIECE_MODEL))
    for r in rows:
        n = len(whole.encode(r["text"] or ""))
        assert (r["n_bytes"], r["n_tokens"], r["over_limit"]) == (len((r["text"] or "").encode()), n, n > 100)
