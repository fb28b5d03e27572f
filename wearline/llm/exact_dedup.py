"""Exact deduplication by content hash, with the texts of each hash compared byte by byte."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearline.llm.tables import checkpointed


def fold_ascii_case(text: Column) -> Column:
    """``text`` with A to Z in lower case and every other character as it is."""
    only_ascii = F.octet_length(text) == F.length(text)
    return (F.when(only_ascii, F.lower(text))
            .otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase)))


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest",
                normalise: Callable[[Column], Column] | None = None,
                content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """One row per row of ``docs``: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are grouped by ``content_hash`` (128 bits) and, within a hash, by their
    bytes, so texts that merely collide stay apart. ``keep`` names the id that
    stays: ``smallest`` or ``largest``. ``normalise`` is applied before
    comparing; null counts as empty.

    Copies merge before they are shuffled, and only hashes travel back to the
    rows. Rows that repeat an id are marked alike. A row without an id is kept
    only if no row of its group has one. Other columns of ``docs`` are ignored.
    """
    chosen = {"smallest": F.min, "largest": F.max}[keep]
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), (normalise(text) if normalise else text).alias("text"))
    digests = {"hash": F.unhex(content_hash("text")), "sha": F.unhex(F.sha2("text", 256))}
    texts = (rows.withColumn("hash", digests["hash"]).groupBy("hash", "text")
             .agg(chosen("id").alias("keep_id"), F.count("*").alias("group_size")))
    groups = (texts.select("hash", digests["sha"].alias("sha"), "keep_id", "group_size")
              .groupBy("hash", "sha")
              .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"),
                   F.count("*").alias("n_texts"))
              .withColumn("group_size", F.when(F.col("n_texts") == 1, F.col("group_size")).otherwise(
                  F.raise_error(F.lit("two different texts agree in both digests")).cast("long"))))
    copied = checkpointed(groups.where("group_size > 1").drop("n_texts"))
    keep_id = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return (rows.select("id", *[c.alias(name) for name, c in digests.items()])
            .join(copied, ["hash", "sha"], "left")
            .select(F.col("id").alias(id_col), keep_id.alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    F.col("id").eqNullSafe(keep_id).alias("kept"),
                    F.lower(F.hex("sha")).alias("text_sha256")))
