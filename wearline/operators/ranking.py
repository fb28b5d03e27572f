"""Exact ranks without sending a table through one task.

An unpartitioned ``row_number`` or a ``limit`` that grows with the table funnels
every row through a single task. The two helpers here give the same exact
ranks with all the work spread over the cluster:

* ``tag_rank`` orders rows by a uniform hash tag (an md5 hex string). The
  first hex characters of the tag are an order-preserving bucket, so buckets
  are counted, their cumulative offsets broadcast (the offset table has at
  most ``16 ** prefix`` rows per group, a fixed bound), and a ``row_number``
  within each bucket finishes the rank.
* ``range_rank`` orders rows by any total order. The table is range
  partitioned on the full sort key (so even a value that holds a third of the
  rows is split across partitions by its tie-breakers), sorted within
  partitions and checkpointed; per-partition counts then give every row its
  global position. ``key_positions`` does the same per key, so a device with a
  tenth of all rows is numbered by many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearline.session import checkpoint_root, default_parallelism


def tag_rank(df: DataFrame, tag: Column | str, ties: Sequence[Column | str] = (),
             rank_col: str = "rank", groups: Sequence[str] = (), prefix: int = 4,
             max_rank: Column | None = None) -> DataFrame:
    """Add ``rank_col``: 1-based rank by ``tag`` ascending, then ``ties``, within ``groups``.

    ``tag`` must be a lower-case hex string such as an md5 digest. With ``max_rank``
    (an expression over ``groups``) only rows ranked at most that are returned, and
    buckets that start past it are dropped before any row is sorted, so a small
    sample of a huge table sorts only the few buckets it draws from.
    """
    tag_c = F.col(tag) if isinstance(tag, str) else tag
    ties_c = [F.col(t) if isinstance(t, str) else t for t in ties]
    g = list(groups)
    b = df.withColumn("_tag", tag_c).withColumn(
        "_bucket", F.conv(F.substring("_tag", 1, prefix), 16, 10).cast("int"))
    counts = b.groupBy(*g, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*g).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*g, "_bucket",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*g, "_bucket").orderBy(F.col("_tag"), *ties_c)
    joined = b.join(F.broadcast(offsets), on=[*g, "_bucket"], how="inner")
    if max_rank is not None:
        joined = joined.filter(F.col("_offset") < max_rank)
    ranked = joined.withColumn(rank_col, (F.col("_offset") + F.row_number().over(within)).cast("long"))
    if max_rank is not None:
        ranked = ranked.filter(F.col(rank_col) <= max_rank)
    return ranked.drop("_tag", "_bucket", "_offset")


def _positions(df: DataFrame, order: Sequence[Column], partitions: int | None) -> DataFrame:
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or default_parallelism(spark)
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    pos = (ordered.withColumn("_pid", F.spark_partition_id())
           .withColumn("_pos", F.monotonically_increasing_id()
                       - F.shiftleft(F.spark_partition_id().cast("long"), 33)))
    # The checkpoint pins this layout, so positions stay valid if a task is retried.
    return pos.checkpoint(eager=True)


def range_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank",
               partitions: int | None = None) -> DataFrame:
    """Add ``rank_col``: the 1-based position of each row in ``order``.

    ``order`` should be a total order (end it with unique columns); tied rows
    get distinct, arbitrary consecutive ranks.
    """
    pos = _positions(df, order, partitions)
    counts = pos.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: a fixed, small bound.
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (pos.join(F.broadcast(offsets), "_pid")
            .withColumn(rank_col, (F.col("_offset") + F.col("_pos") + 1).cast("long"))
            .drop("_pid", "_pos", "_offset"))


def key_positions(df: DataFrame, key: str, order: Sequence[Column], rank_col: str,
                  partitions: int | None = None) -> DataFrame:
    """Add ``rank_col``: 1, 2, ... per ``key`` in ``order`` (a row_number per key).

    Rows are range partitioned on (key, order), so one key may span many
    partitions; a per (partition, key) count table carries the offsets.
    """
    pos = _positions(df, [F.col(key).asc_nulls_first(), *order], partitions)
    counts = pos.groupBy("_pid", key).agg(F.count(F.lit(1)).alias("_n"),
                                          F.min("_pos").alias("_first"))
    before = Window.partitionBy(key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", key, "_first",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    cond = [pos["_pid"] == offsets["_pid"], pos[key].eqNullSafe(offsets[key])]
    return (pos.join(offsets, cond, "inner")
            .select(pos["*"], offsets["_first"], offsets["_offset"])
            .withColumn(rank_col, (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("long"))
            .drop("_pid", "_pos", "_first", "_offset"))
