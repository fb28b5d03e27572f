"""Drawing the documents that look most like a target collection, with some chance left to all.

Runs of words are hashed into a fixed number of buckets. How much more often a
bucket occurs in the target than in the corpus is its gain, and the mean gain of
a document's features its weight. Weights with Gumbel noise are scores whose
highest ones are a draw without replacement in proportion to the weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearline.llm.tables import checkpointed
from wearline.operators.ranking import range_rank
from wearline.session import ship_package

BUCKETS = 10_000
RUN_WORDS = 2
SHARE = 25
MIN_WORDS = 20
SEED = 7
# Distance of the first bracket's ends from the sought quantile, and the sketch's accuracy (one over its error).
BRACKET, ACCURACY = 0.002, 10_000

# Letters of words stay (A to Z in lower case, digits and all bytes of letters beyond ASCII), others become blanks.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def feature_buckets(text: bytes, run_words: int = RUN_WORDS, buckets: int = BUCKETS) -> tuple[int, np.ndarray]:
    """Number of words, and the bucket of every run of 1 to ``run_words`` consecutive ones."""
    words = text.translate(WORD_BYTES).split()
    next_words, runs = [b" " + w for w in words], list(map(crc32, words))
    features = runs
    for n in range(1, run_words):
        runs = list(map(crc32, next_words[n:], runs))
        features = features + runs
    return len(words), np.array(features, np.int64) % buckets


def count_buckets(docs: DataFrame, text_col: str = "text", run_words: int = RUN_WORDS,
                  buckets: int = BUCKETS) -> np.ndarray:
    """How often each bucket occurs in all texts of ``docs``; a fixed number of counts, summed by Spark."""
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(feature_buckets(text.as_py() or b"", run_words, buckets)[1], minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(total[seen])], names=["bucket", "n"])

    rows = docs.select(F.col(text_col).cast("binary")).mapInArrow(count, "bucket int, n long")
    counts = np.zeros(buckets, np.int64)
    for r in rows.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[r["bucket"]] = r["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandfold logarithm of how much more frequent each bucket is in the target, rounded down.

    One occurrence is added to every bucket on both sides, so an empty target or corpus does no harm.
    """
    n, n_target = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * n / ((s + 1.0) * n_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def _noise(id_col: Column, seed: int) -> Column:
    """Thousandfold Gumbel noise fixed by each row's id, rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id_col.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000.0 * F.log(-F.log(uniform)))


def score_documents(docs: DataFrame, gains: np.ndarray, id_col: str = "doc_id", text_col: str = "text",
                    run_words: int = RUN_WORDS, seed: int = SEED) -> DataFrame:
    """Per row of ``docs``: ``id``, ``n_words``, ``n_features``, ``weight`` and ``score``."""
    spark = docs.sparkSession
    ship_package(spark)
    sent = spark.sparkContext.broadcast(gains)

    @F.arrow_udf("struct<n_words:long,n_features:long,weight:long>")
    def weigh(texts: pa.Array) -> pa.Array:
        rows = np.zeros((3, len(texts)), np.int64)
        for i, text in enumerate(texts):
            n_words, features = feature_buckets(text.as_py() or b"", run_words, len(sent.value))
            rows[:, i] = n_words, len(features), int(sent.value[features].sum()) // max(len(features), 1)
        return pa.StructArray.from_arrays([pa.array(r) for r in rows], names=["n_words", "n_features", "weight"])

    weighed = docs.select(F.col(id_col).alias("id"), weigh(F.col(text_col).cast("binary")).alias("w"))
    return weighed.select("id", "w.*", (F.col("w.weight") + _noise(F.col("id"), seed)).alias("score"))


def _bracket(scored: DataFrame, n: int, n_drawn: int) -> tuple[int, int, int]:
    """Bounds between which the lowest drawn score lies, and how many scores are above them.

    A quantile sketch proposes the bounds; exact counts outside them confirm that the
    cutoff is inside, or the bracket widens.
    """
    width, sought = BRACKET, 1 - n_drawn / n
    while True:
        ends = [max(0.0, sought - width), min(1.0, sought + width)]
        low, high = scored.agg(F.percentile_approx("score", ends, ACCURACY)).first()[0]
        above, within = scored.agg(F.count_if(F.col("score") > high), F.count_if(F.col("score").between(low, high))).first()
        if above < n_drawn <= above + within:
            return low, high, above
        width *= 8


def draw_like_target(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     share: int = SHARE, min_words: int = MIN_WORDS, seed: int = SEED,
                     run_words: int = RUN_WORDS, buckets: int = BUCKETS) -> DataFrame:
    """Per row of ``docs``: its id, ``n_features``, ``weight``, ``score`` and ``rank`` in the draw (null if not drawn).

    Draws ``share`` percent (rounded down) of the documents with ``min_words`` words or
    more, those of the highest scores, ties by the smaller id. Whole texts are read, in
    ``target`` by the same column name. Null texts count as empty and have no features;
    null ids come last among ties. Repeated rows count each time and get neighbouring
    ranks. An empty table gives an empty result. Other columns of ``docs`` are ignored.
    """
    gains = bucket_gains(count_buckets(docs, text_col, run_words, buckets),
                         count_buckets(target, text_col, run_words, buckets))
    scored = checkpointed(score_documents(docs, gains, id_col, text_col, run_words, seed))
    eligible = scored.where(F.col("n_words") >= min_words)
    n = eligible.count()
    n_drawn = share * n // 100
    columns = [F.col("id").alias(id_col), "n_features", "weight", "score"]
    if not n_drawn:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    low, high, above = _bracket(eligible, n, n_drawn)
    order = [F.col("score").desc(), F.col("id").asc_nulls_last()]
    sure = range_rank(eligible.where(F.col("score") > high), order)
    bracket = range_rank(eligible.where(F.col("score").between(low, high)), order)
    bracket = bracket.withColumn("rank", F.when(F.col("rank") <= n_drawn - above, F.col("rank") + above))
    others = scored.where((F.col("n_words") < min_words) | (F.col("score") < low)).withColumn("rank", F.lit(None).cast("long"))
    return sure.unionByName(bracket).unionByName(others).select(*columns, "rank")
