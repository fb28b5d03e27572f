"""Small helpers the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.session import checkpoint_root

# White space that separates words: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACE_CLASS = r"\x20\x09-\x0D"


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a corpus folder, on any file system Spark can read."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def unused_name(df: DataFrame, base: str) -> str:
    """``base``, lengthened until no column of ``df`` has that name in any case."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def quoted(name: str) -> str:
    """``name`` as a column reference, whatever characters it holds."""
    return f"`{name.replace('`', '``')}`"


def with_others_set_aside(docs: DataFrame, used: Sequence[str], change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``change`` applied to the columns ``used`` of ``docs``; all others come back as they were.

    The others travel in one struct, so their names cannot clash with columns
    that ``change`` adds, which are left out of the result.
    """
    rest = [quoted(c) for c in docs.columns if c not in used]
    others = [F.struct(*rest).alias("_others")] if rest else []
    return change(docs.select(*used, *others)).select(
        *[F.col(c if c in used else f"_others.{quoted(c)}") for c in docs.columns])


def words_of(text: Column) -> Column:
    """The words of a text, in order; an empty array for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"[{SPACE_CLASS}]+"), "")


def computed_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once however often ``body`` reads it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read from there, its lineage cut."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def broadcast_if_small(df: DataFrame, n_bytes: int) -> DataFrame:
    """``df`` marked for broadcast when its measured size is under the session's threshold.

    A larger table stays a plain join side: a shuffle join whose hot keys
    adaptive execution splits.
    """
    limit = df.sparkSession._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    return F.broadcast(df) if n_bytes <= limit else df
