"""Summaries of labeled tables: label counts, RUL statistics, table shape,
histograms and kernel density curves.

Statistics for all columns are fitted in the same ``agg``; only exact quartiles
and density curves read their one column more than once.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import mul

from numpy.polynomial.hermite_e import herme2poly
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearline.functions.expressions import finite_or_null, nan_to_null, q
from wearline.operators.selection import exact_quantiles
from wearline.sources.sinks import WorkTables

# Density curves: cells per bandwidth, terms of the series in a cell, and the bandwidths
# beyond which the kernel is too small for a double.
CELLS_PER_BANDWIDTH, KERNEL_TERMS, KERNEL_REACH = 2, 14, 39


def label_distribution(df: DataFrame, rul: str = "RUL") -> DataFrame:
    """One row: n_labeled, n_unlabeled, n_neither, n_total, frac_rul_zero, frac_unlabeled."""
    r = F.col(rul)
    labeled = F.coalesce((r >= 0) & ~F.isnan(r), F.lit(False))
    unlabeled = F.coalesce(r == -1, F.lit(False))
    agg = df.agg(F.count_if(labeled).alias("n_labeled"), F.count_if(unlabeled).alias("n_unlabeled"),
                 F.count(F.lit(1)).alias("n_total"),
                 F.count_if(F.coalesce(r == 0, F.lit(False))).alias("_n_zero"))
    return agg.select(
        "n_labeled", "n_unlabeled",
        (F.col("n_total") - F.col("n_labeled") - F.col("n_unlabeled")).alias("n_neither"),
        "n_total",
        F.try_divide(F.col("_n_zero").cast("double"), F.col("n_total")).alias("frac_rul_zero"),
        F.try_divide(F.col("n_unlabeled").cast("double"), F.col("n_total")).alias("frac_unlabeled"))


def describe(df: DataFrame, column: str = "RUL", approximate: bool = False,
             accuracy: int = 100000) -> DataFrame:
    """n, mean, sample std, min, quartiles and max of the non-null values.

    Exact quartiles interpolate linearly at position p (n - 1). They are found by
    counting, so the number of distinct values does not matter; the column is
    stored for that while this runs. ``approximate`` uses a quantile sketch in
    one pass instead.
    """
    c = F.col(q(column)).cast("double").alias("v")
    shares = [0.25, 0.5, 0.75]
    figures = [F.count("v").alias("n"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"), F.min("v").alias("min")]
    if approximate:
        return df.select(c).agg(*figures, F.percentile_approx("v", shares, accuracy).alias("_q"), F.max("v").alias("max")).select(
            "n", "mean", "std", "min", *[F.col("_q")[i].alias(f"q{int(100 * p)}") for i, p in enumerate(shares)], "max")
    with WorkTables(df.sparkSession) as work:
        values = work.keep(df.select(c).where("v IS NOT NULL"))
        row = values.agg(*figures, F.max("v").alias("max")).first()
        quartiles = exact_quantiles(values, "v", shares, row["n"])
    return df.sparkSession.createDataFrame(
        [(row["n"], row["mean"], row["std"], row["min"], *quartiles, row["max"])],
        "n long, mean double, std double, min double, q25 double, q50 double, q75 double, max double")


def profile_table(df: DataFrame) -> DataFrame:
    """One row per column: position, column_name, n_rows, n_columns, n_null (NaN is not null)."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(F.col(q(c)).isNull()).alias(f"_null_{i}") for i, c in enumerate(cols)])
    entries = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"),
                                 F.col(f"_null_{i}").alias("n_null")) for i, c in enumerate(cols)])
    return (agg.select(F.col("_rows").alias("n_rows"), F.explode(entries).alias("_e"))
            .select(F.col("_e.position").cast("int").alias("position"),
                    F.col("_e.column_name").alias("column_name"), "n_rows",
                    F.lit(len(cols)).cast("int").alias("n_columns"),
                    F.col("_e.n_null").cast("long").alias("n_null")))


def unseen_values(df: DataFrame, numeric: Sequence[str], categorical: Sequence[str], trained_on: Column,
                  missing_category: str = "Unknown") -> DataFrame:
    """Per feature: feature, n_rows, n_missing and n_unseen, compared with the rows in ``trained_on``.

    A number is unseen outside the range of the training values (all are if there
    are none), a category if no training row has it; a missing category counts as
    ``missing_category``. NaN is a missing number. Categories are counted per value,
    so their number does not matter.
    """
    trained = F.coalesce(trained_on, F.lit(False))
    values = [nan_to_null(F.col(q(c)).cast("double")) for c in numeric]
    seen = df.select(trained.alias("t"), *[v.alias(f"v{i}") for i, v in enumerate(values)]).filter("t").agg(
        F.lit(None), *[f(f"v{i}").alias(f"{f.__name__}{i}") for i in range(len(values)) for f in (F.min, F.max)]).first()
    outside = [v.isNotNull() if seen[f"min{i}"] is None else (v < seen[f"min{i}"]) | (v > seen[f"max{i}"])
               for i, v in enumerate(values)]
    counts = df.agg(F.count(F.lit(1)).alias("n"), *[F.count_if(v.isNull()).alias(f"m{i}") for i, v in enumerate(values)],
                    *[F.count_if(o).alias(f"u{i}") for i, o in enumerate(outside)])
    numbers = counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col("n").alias("n_rows"), F.col(f"m{i}").alias("n_missing"),
                 F.col(f"u{i}").alias("n_unseen")) for i, c in enumerate(numeric)])).alias("x")).select("x.*")
    entries = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(q(c)).cast("string").alias("value"))
                                  for c in categorical])).alias("x")
    per_value = (df.select(trained.alias("t"), entries).select("t", "x.*")
                 .groupBy("feature", F.coalesce("value", F.lit(missing_category)).alias("value"))
                 .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("value").isNull()).alias("n_missing"),
                      F.bool_or("t").alias("seen")))
    categories = per_value.groupBy("feature").agg(
        F.sum("n").alias("n_rows"), F.sum("n_missing").alias("n_missing"),
        F.sum(F.when(F.col("seen"), 0).otherwise(F.col("n"))).alias("n_unseen"))
    return numbers.union(categories) if categorical else numbers


def histogram(df: DataFrame, column: str, bins: int = 30) -> DataFrame:
    """Equal-width histogram over [min, max]: bin k covers [lower, upper), the last
    bin also holds max. Empty bins are listed with count 0; nulls are left out.

    Bounds come from one aggregate; counting is a partial (map-side) aggregate.
    """
    spark = df.sparkSession
    v = df.select(F.col(q(column)).cast("double").alias("v")).filter(F.col("v").isNotNull())
    bounds = v.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if bounds["lo"] is None:
        return grid.select("bin", F.lit(None).cast("double").alias("lower"),
                           F.lit(None).cast("double").alias("upper"), F.lit(0).cast("long").alias("count"))
    lo, hi = float(bounds["lo"]), float(bounds["hi"])
    width = (hi - lo) / bins
    if width == 0:
        binned = v.select(F.lit(1).alias("bin"))
    else:
        raw = F.least(F.greatest(F.floor((F.col("v") - lo) / width).cast("int") + 1, F.lit(1)), F.lit(bins))
        lower = F.lit(lo) + (raw - 1) * F.lit(width)
        upper = F.lit(lo) + raw * F.lit(width)
        fixed = (F.when((F.col("v") < lower) & (raw > 1), raw - 1)
                 .when((F.col("v") >= upper) & (raw < bins), raw + 1).otherwise(raw))
        binned = v.select(fixed.alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    return (grid.join(counts, "bin", "left")
            .select("bin", (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
                    (F.lit(lo) + F.col("bin") * F.lit(width)).alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))
            .orderBy("bin"))


def density_curve(df: DataFrame, column: str, points: int = 200, bins: int = 30) -> DataFrame:
    """Gaussian kernel density over [min, max] of the finite values, at ``points`` places.

    Bandwidth h = s n^(-1/5) (s the sample deviation). Values are not paired with
    the places: each cell of half a bandwidth sums the powers of its values'
    distances from its middle, and a Hermite series over those sums gives what the
    cell adds to a place, within rounding of the direct sum.
    """
    spark = df.sparkSession
    v = df.select(finite_or_null(F.col(q(column)).cast("double")).alias("v")).filter(F.col("v").isNotNull())
    st = v.agg(F.count("v").alias("n"), F.stddev_samp("v").alias("s"),
               F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    n = int(st["n"])
    grid = spark.range(points).select(F.col("id").cast("int").alias("point"))
    if n < 2 or not st["s"]:
        return grid.select("point", F.lit(None).cast("double").alias("x"),
                           F.lit(None).cast("double").alias("density"),
                           F.lit(None).cast("double").alias("scaled"))
    lo, hi, s = float(st["lo"]), float(st["hi"]), float(st["s"])
    h = s * n ** (-0.2)
    step = (hi - lo) / (points - 1)

    away = (F.col("v") - lo) / h
    cell = F.floor(away * CELLS_PER_BANDWIDTH)
    placed = v.select(cell.alias("cell"), (away - (cell + 0.5) / CELLS_PER_BANDWIDTH).alias("t"))
    sums = placed.groupBy("cell").agg(*[F.sum(_power(F.col("t"), k) / math.factorial(k)).alias(f"m{k}")
                                        for k in range(KERNEL_TERMS)])
    # The series sum_k m_k He_k(u), sorted by powers of u.
    hermite = [herme2poly([0] * k + [1]) for k in range(KERNEL_TERMS)]
    series = [sum((F.col(f"m{k}") * float(hermite[k][p]) for k in range(p, KERNEL_TERMS, 2)), F.lit(0.0)).alias(f"c{p}")
              for p in range(KERNEL_TERMS)]
    middle = (F.col("cell") + 0.5) * (h / CELLS_PER_BANDWIDTH)
    reach = KERNEL_REACH * h
    first = F.greatest(F.ceil((middle - reach) / step), F.lit(0))
    last = F.least(F.floor((middle + reach) / step), F.lit(points - 1))
    near = sums.select(middle.alias("middle"), *series, first.alias("first"), last.alias("last")).where("first <= last").select(
        "*", F.explode(F.sequence("first", "last")).alias("point")).withColumn("u", (F.col("point") * step - F.col("middle")) / h)
    total = F.lit(0.0)
    for p in reversed(range(KERNEL_TERMS)):
        total = total * F.col("u") + F.col(f"c{p}")
    kernel = near.groupBy(F.col("point").cast("int").alias("point")).agg(
        F.sum(total * F.exp(-0.5 * F.col("u") * F.col("u"))).alias("k"))
    density = F.coalesce("k", F.lit(0.0)) / (n * h * math.sqrt(2 * math.pi))
    return (grid.join(kernel, "point", "left")
            .select("point", (F.lit(lo) + F.col("point") * step).alias("x"), density.alias("density"))
            .withColumn("scaled", F.col("density") * (n * (hi - lo) / bins)).orderBy("point"))


def _power(c: Column, k: int) -> Column:
    """``c`` to the power ``k`` by multiplication."""
    return F.lit(1.0) if k == 0 else reduce(mul, [c] * k)


def split_sizes(df: DataFrame, split_col: str = "split",
                names: Sequence[str] = ("train", "validation", "test")) -> DataFrame:
    """Rows per split, listing every split name (0 when empty)."""
    spark = df.sparkSession
    all_splits = spark.createDataFrame([(s,) for s in names], f"{split_col} string")
    counts = df.groupBy(split_col).agg(F.count(F.lit(1)).alias("n_rows"))
    return all_splits.join(counts, split_col, "left").select(
        split_col, F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"))


def preview(df: DataFrame, order: Sequence[str], n: int = 5, cols: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows by ``order`` (a distributed top-k), optionally projected."""
    out = df.orderBy(*order).limit(n)
    return out.select(*cols) if cols else out
