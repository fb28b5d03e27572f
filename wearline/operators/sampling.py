"""Reproducible splits and samples.

Every draw is seeded by a tag, the md5 of '<seed>:<purpose>:<row identity>',
so results do not depend on row order, partitioning or retries. Sizes follow
the usual conventions exactly (ceil for the held-out shares, round half to
even for class quotas); the random streams themselves are our own.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.functions.expressions import is_labeled, is_unlabeled, md5_tag
from wearline.operators.ranking import range_rank, tag_rank


def split_counts(n: int, test: float = 0.2, validation: float = 0.2) -> tuple[int, int, int]:
    """(train, validation, test) sizes: test = ceil(test n), validation = ceil(validation (n - test))."""
    n_test = int(math.ceil(test * n))
    n_val = int(math.ceil(validation * (n - n_test)))
    return n - n_test - n_val, n_val, n_test


def _split_of(rank: F.Column, n_test: int, n_val: int) -> F.Column:
    return (F.when(rank <= n_test, F.lit("test"))
            .when(rank <= n_test + n_val, F.lit("validation"))
            .otherwise(F.lit("train")))


def assign_split(df: DataFrame, id_cols: Sequence[str], seed: int = 42, test: float = 0.2,
                 validation: float = 0.2, min_rows: int = 0) -> DataFrame:
    """Add ``split`` (train, validation, test) to every row of ``df``.

    Rows are ranked by md5('<seed>:split:<id>[:<id>...]'), ties by ``id_cols``;
    the lowest ranks are test, then validation. Raises if ``df`` has fewer
    than ``min_rows`` rows.
    """
    tag = md5_tag(seed, "split", *[F.col(c) for c in id_cols])
    ranked = tag_rank(df, tag, ties=list(id_cols), rank_col="_split_rank")
    n = df.count()
    if n < min_rows:
        raise ValueError(f"need at least {min_rows} labeled rows to split, found {n}")
    _, n_val, n_test = split_counts(n, test, validation)
    return ranked.withColumn("split", _split_of(F.col("_split_rank"), n_test, n_val)).drop("_split_rank")


def assign_split_by_asset(df: DataFrame, asset_col: str = "vehicle_id", seed: int = 42,
                          test: float = 0.2, validation: float = 0.2) -> DataFrame:
    """Split by asset: each asset's tag md5('<seed>:asset:<id>') ranks it, and its rows follow."""
    assets = df.select(asset_col).distinct()
    ranked = tag_rank(assets, md5_tag(seed, "asset", F.col(asset_col)), ties=[asset_col],
                      rank_col="_asset_rank")
    v = assets.count()
    _, n_val, n_test = split_counts(v, test, validation)
    per_asset = ranked.select(asset_col, _split_of(F.col("_asset_rank"), n_test, n_val).alias("split"))
    return df.join(per_asset, asset_col, "left")


def health_class(rul: F.Column) -> F.Column:
    """0 (healthy) when RUL == -1, otherwise 1 (failed); null RUL counts as failed."""
    return F.when(F.coalesce(rul == -1, F.lit(False)), F.lit(0)).otherwise(F.lit(1)).cast("int")


def stratified_quotas(healthy: int, failed: int, cap: int) -> tuple[int, int]:
    """How many healthy and failed rows a class-proportional sample of at most ``cap`` rows takes.

    Above the cap, the healthy share is rounded (halves to even) and held between
    what the failed rows leave open and what there is; failed rows fill the rest.
    """
    if healthy + failed <= cap:
        return healthy, failed
    share = round(cap * healthy / (healthy + failed))
    taken = min(max(share, cap - failed), healthy)
    return taken, cap - taken


def stratified_sample(df: DataFrame, id_cols: Sequence[str], class_col: str = "health",
                      cap: int = 5000, seed: int = 42) -> DataFrame:
    """Class-proportional sample of at most ``cap`` rows of a two-class (0/1) table.

    Within a class the rows with the smallest md5('<seed>:sample:<id>...') are taken.
    """
    counts = {r[class_col]: r["n"] for r in
              df.groupBy(class_col).agg(F.count(F.lit(1)).alias("n")).collect()}
    h, f = int(counts.get(0, 0)), int(counts.get(1, 0))
    if h + f <= cap:
        return df
    qh, qf = stratified_quotas(h, f, cap)
    tag = md5_tag(seed, "sample", *[F.col(c) for c in id_cols])
    quota = F.when(F.col(class_col) == 0, F.lit(qh)).otherwise(F.lit(qf))
    ranked = tag_rank(df, tag, ties=list(id_cols), rank_col="_sample_rank", groups=[class_col],
                      max_rank=quota)
    return ranked.drop("_sample_rank")


def balanced_sample(df: DataFrame, id_col: str = "line_id", seed: int = 42) -> DataFrame:
    """k = min(labeled, unlabeled) rows of each: the first labeled rows by ``id_col``
    (is_labeled 1) and the unlabeled rows with the smallest md5('<seed>:balanced:<id>')
    (is_labeled 0)."""
    lab = df.filter(is_labeled(F.col("RUL")))
    unl = df.filter(is_unlabeled(F.col("RUL")))
    k = min(lab.count(), unl.count())
    first = (range_rank(lab, [F.col(id_col).asc()], "_r").filter(F.col("_r") <= k)
             .drop("_r").withColumn("is_labeled", F.lit(1)))
    rand = (tag_rank(unl, md5_tag(seed, "balanced", F.col(id_col)), ties=[id_col], rank_col="_r")
            .filter(F.col("_r") <= k).drop("_r").withColumn("is_labeled", F.lit(0)))
    return first.unionByName(rand)
