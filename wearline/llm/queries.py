"""The corpus operators applied to the tables of one folder: ``documents`` and ``pages``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.llm.byte_bpe import decode_documents, encode_documents
from wearline.llm.exact_dedup import fold_ascii_case, mark_copies
from wearline.llm.html_text import extract_main_text
from wearline.llm.language_id import fit_language_model, label_languages
from wearline.llm.line_dedup import drop_boilerplate_lines
from wearline.llm.mixing import mix_documents
from wearline.llm.quality import score_quality
from wearline.llm.resampling import draw_like_target
from wearline.llm.secret_scan import KINDS, scan_secrets, span_text
from wearline.llm.simhash import near_duplicate_groups
from wearline.llm.tables import read_corpus_table
from wearline.llm.token_count import count_tokens
from wearline.llm.word_bpe import decode_words, encode_as_words

BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"
WORD_VOCABULARY = "word_bpe_49k.json"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    ranks = tokenizer_file(BYTE_RANKS)
    docs = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    return decode_documents(encode_documents(docs, ranks), ranks).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mix takes from each document."""
    docs = read_corpus_table(spark, folder, "documents").select("doc_id", "text", "source")
    return mix_documents(docs).select("doc_id", "size", "source_size", "target",
                                      (F.col("copies") * F.col("size")).alias("taken"))


def find_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the newest one with the same text up to ASCII case."""
    return mark_copies(read_corpus_table(spark, folder, "documents"), keep="largest", normalise=fold_ascii_case)


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = read_corpus_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_language_model(docs.where(~held_out))
    return label_languages(docs.select("doc_id", "text", held_out.alias("held_out")), model).select(
        "doc_id", "held_out", "lang_pred", "score", "lang_spans")


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts, a digest of the strong patterns, and all spans."""
    found = scan_secrets(read_corpus_table(spark, folder, "documents"))

    def count(kind: str):
        return F.size(F.filter("strong", lambda s: s["kind_no"] == KINDS.index(kind))).cast("long")

    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"), F.sha2(span_text(F.col("strong")), 256).alias("base_sha256"),
                        span_text(F.array_sort(F.concat("strong", "linked"))).alias("spans"))


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    pages = read_corpus_table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def drop_site_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that its source repeats on many pages."""
    return drop_boilerplate_lines(read_corpus_table(spark, folder, "documents").select("doc_id", "source", "text"))


def count_corpus_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every document in bytes and tokens."""
    docs = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    return count_tokens(docs, tokenizer_file(PIECE_MODEL)).select("doc_id", "n_bytes", "n_tokens", "over_limit")


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document, by its fingerprint."""
    groups = near_duplicate_groups(read_corpus_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return score_quality(read_corpus_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "broken_rules")


def draw_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Weight, score and place in the draw of every document, by its likeness to the benchmark texts."""
    return draw_like_target(read_corpus_table(spark, folder, "documents"), read_corpus_table(spark, folder, "benchmark"))


def encode_corpus_words(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document by the vocabulary of words, and the text they decode to, as digests."""
    vocabulary = tokenizer_file(WORD_VOCABULARY)
    docs = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    return decode_words(encode_as_words(docs, vocabulary), vocabulary).select(
        "doc_id", "n_tokens", F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
