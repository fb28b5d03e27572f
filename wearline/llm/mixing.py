"""Mixing of sources to target weights by Pareto order sampling."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearline.llm.tables import SPACE_CLASS, broadcast_if_small, checkpointed, quoted, unused_name
from wearline.session import ship_package

MAX_COPIES = 3
WEIGHTS = (5.0, 2.0, 1.0)
RANK_BINS = 1 << 16


def source_targets(totals: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """Adds ``target`` to one row per source (``source``, ``source_size``).

    Sources in code point order, null last, take ``weights`` in turn and share
    the sum of all sizes. A target stops at ``max_copies`` times its source; the
    excess goes to the others by weight until none is above. That is one water
    level: sources are sorted by the level at which they fill up, and the level
    follows from what the earlier ones hold.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(in_order) - 1) % len(weights)
    weighted = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1)).withColumn(
        "room", F.col("source_size") * F.lit(float(max_copies)))
    everything = Window.partitionBy()
    fill = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").asc_nulls_last())
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    onward = fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("room").over(before), F.lit(0.0))
    level = left / F.sum("weight").over(onward)
    return (weighted.withColumn("level", level)
            .withColumn("water", F.max(F.when(F.col("level") * F.col("weight") <= F.col("room"), F.col("level")))
                        .over(everything))
            .withColumn("target", F.least("room", F.coalesce("water", F.lit(0.0)) * F.col("weight")))
            .select("source", "source_size", "target"))


def _size(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(f"[^{SPACE_CLASS}]+")).cast("long")


def _draw(rows: DataFrame, max_copies: int) -> DataFrame:
    """Adds ``certain`` copies and the rank ``bin`` for one more (null if there is no chance of it)."""
    expected = F.least(F.lit(float(max_copies)),
                       F.coalesce(F.try_divide(F.col("target") * F.col("liking"), F.col("liked_size")), F.lit(0.0)))
    p = F.col("expected") - F.col("certain")
    odds = F.col("u") / (1 - F.col("u")) * (1 - p) / p
    return (rows.withColumn("expected", expected).withColumn("certain", F.floor("expected"))
            .withColumn("bin", F.when((p > 0) & (F.col("size") > 0),
                                      F.floor(odds / (1 + odds) * RANK_BINS).cast("int"))))


def fill_gap(sizes: list[int], gap: float) -> list[tuple[int, int]]:
    """Runs (first, last) of the places in ``sizes`` that together come near ``gap``.

    Sizes are taken in order, leaving out those larger than the gap that is left.
    In the end the one left out that comes nearest to the rest is taken too, if
    that is nearer than going without. Where the others cannot fill the gap, one
    left out is taken ahead of them, as long as that brings the sum nearer.
    """
    best, taken, ahead = None, [], set()
    while True:
        room = left = gap - sum(sizes[i] for i in ahead)
        now = []
        for i, size in enumerate(sizes):
            now.append(i in ahead or size <= left)
            left -= size if now[i] and i not in ahead else 0
        left_out = [i for i, is_taken in enumerate(now) if not is_taken]
        nearest = min(left_out, key=lambda i: abs(sizes[i] - left), default=None)
        if nearest is not None and abs(sizes[nearest] - left) < left:
            now[nearest], left = True, abs(sizes[nearest] - left)
        if best is not None and left >= best:
            break
        best, taken = left, now
        fitting = next((i for i in left_out if sizes[i] <= room), None)
        if fitting is None or left <= 0:
            break
        ahead.add(fitting)
    edges = [i for i in range(len(sizes) + 1) if (i > 0 and taken[i - 1]) != (i < len(sizes) and taken[i])]
    return [(first, end - 1) for first, end in zip(edges[::2], edges[1::2])]


def _taken_bins(drawn: DataFrame) -> DataFrame:
    """Per source, the runs of rank bins whose documents get one more copy (``source``, ``runs``)."""
    binned = (drawn.groupBy("source", "bin")
              .agg(F.sum("size").alias("bin_size"), F.sum(F.col("certain") * F.col("size")).alias("certain_size"),
                   F.first("target").alias("target")))

    def choose(table: pa.Table) -> pa.Table:
        gap = table["target"][0].as_py() - sum(table["certain_size"].to_pylist())
        ranked = sorted((b, n) for b, n in zip(table["bin"].to_pylist(), table["bin_size"].to_pylist()) if b is not None)
        runs = [{"first": ranked[i][0], "last": ranked[j][0]} for i, j in fill_gap([n for _, n in ranked], gap)]
        kind = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))
        return pa.table({"source": table["source"][:1], "runs": pa.array([runs], kind)})

    ship_package(drawn.sparkSession)
    return binned.groupBy("source").applyInArrow(choose, "source string, runs array<struct<first:int,last:int>>")


def mix_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                  preference: Column | None = None, weights: tuple[float, ...] = WEIGHTS,
                  max_copies: int = MAX_COPIES, seed: int = 17) -> DataFrame:
    """Adds to ``docs`` how often the mix takes each row: ``size`` in words, ``source_size``, ``target``, ``copies``.

    A source that should give ``r`` times its words gives each document an
    expected ``r`` copies (times ``preference`` over its mean, if given, up to
    ``max_copies``). The whole part is taken for certain; the rest is the chance
    p of one more copy. Documents are ranked by the odds of a random number over
    the odds of p, and the first ones that together fill the source's target get
    that copy; one larger than what is left to fill is passed over for later ones that fit. The random number is a hash of the id and text, so reruns agree.

    Documents are taken by ``RANK_BINS`` bins of ranks in each source, so a target
    is met to the smallest document passed over or to one part in ``RANK_BINS``,
    whichever is larger.
    Empty and null texts have size 0 and only certain copies; repeated rows are
    drawn alike; rows without a source form one. Texts are not shuffled: only
    sizes are, and one row per source comes back. Input columns named like an
    added one are replaced.
    """
    liking = F.lit(1.0) if preference is None else F.greatest(
        F.coalesce(preference.cast("double"), F.lit(0.0)), F.lit(0.0))
    bits = F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)).bitwiseAND(F.lit((1 << 52) - 1))
    own = F.struct(F.col(source_col).alias("source"), _size(F.col(text_col)).alias("size"),
                   ((bits + F.lit(0.5)) / F.lit(float(1 << 52))).alias("u"), liking.alias("liking"))
    sized = checkpointed(docs.select(own.alias("own")).select("own.*"))
    totals = checkpointed(sized.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.sum(F.col("size") * F.col("liking")).alias("liked_size")))
    n_bytes = totals.agg(F.sum(F.octet_length(F.coalesce("source", F.lit(""))) + 64)).first()[0] or 0

    def per_source(left: DataFrame, right: DataFrame) -> DataFrame:
        right = right.withColumnRenamed("source", "of_source")
        return left.join(broadcast_if_small(right, n_bytes),
                         F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source")

    targets = per_source(source_targets(totals.select("source", "source_size"), weights, max_copies),
                         totals.drop("source_size"))
    cuts = checkpointed(per_source(targets, _taken_bins(_draw(per_source(sized, targets), max_copies))))

    row = unused_name(docs, "_row")
    rows = docs.select(F.struct(*map(quoted, docs.columns)).alias(row), own.alias("own"))
    drawn = _draw(per_source(rows.select(row, "own.*"), cuts), max_copies)
    copies = F.col("certain") + F.when(
        F.exists("runs", lambda r: F.col("bin").between(r["first"], r["last"])), 1).otherwise(0)
    added = {"size": F.col("size"), "source_size": F.col("source_size"), "target": F.col("target"),
             "copies": copies.cast("int")}
    kept = [F.col(f"{row}.{quoted(c)}") for c in docs.columns if c.lower() not in added]
    return drawn.select(*kept, *[c.alias(name) for name, c in added.items()])
