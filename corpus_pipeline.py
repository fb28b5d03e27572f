"""From raw documents to token ids: filter, clean, deduplicate, mix and encode.

``run`` applies the stages to the ``documents`` of a folder. Each stage's result is
written as Parquet under the shared checkpoint folder and read by the next one, so a
lost executor costs the running stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.llm.byte_bpe import encode_documents
from wearline.llm.line_dedup import drop_boilerplate_lines
from wearline.llm.mixing import mix_documents
from wearline.llm.quality import keep_good_documents
from wearline.llm.queries import BYTE_RANKS, tokenizer_file
from wearline.llm.simhash import keep_one_per_group
from wearline.llm.tables import read_corpus_table, with_others_set_aside
from wearline.session import run_folder


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that break no quality rule."""
    return keep_good_documents(docs)


def drop_site_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that their source repeats on many pages."""
    return with_others_set_aside(docs, ["text", "source", "n_chars"], lambda d: drop_boilerplate_lines(d).withColumn(
        "n_chars", F.length("text").cast("long")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return keep_one_per_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them."""
    return with_others_set_aside(docs, ["doc_id", "text", "source"], lambda d: mix_documents(d).where(
        "copies > 0").withColumn("copies", F.explode(F.sequence(F.lit(1), "copies"))))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix."""
    return encode_documents(docs, tokenizer_file(BYTE_RANKS)).select("doc_id", "source", "lang", "n_tokens", "token_ids")


STAGES = [
    ("quality rules", apply_quality_rules),
    ("line dedup", drop_site_lines),
    ("near-duplicate removal", drop_near_copies),
    ("source mixing", mix_sources),
    ("token encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The encoded training mix of the ``documents`` in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    folder = run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
