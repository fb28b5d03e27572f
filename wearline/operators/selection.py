"""Exact order statistics of a column, found by counting instead of sorting.

A quantile sketch proposes cut values close to the wanted ranks, and one exact
count of the values below and at each cut tells which ranks lie at a cut and
which between two. The gaps that still hold a rank are narrowed in the same
way until they hold few values, so no task and no driver ever holds the column.
The sketch decides only how fast the gaps shrink, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A gap with at most this many distinct values is read to the driver.
FEW = 4096


def _in_order(value: float) -> tuple[bool, float]:
    """Sort key of Spark's order, in which NaN comes last."""
    return math.isnan(value), 0.0 if math.isnan(value) else value


def _inside(v: Column, gap: tuple[float | None, float | None]) -> Column:
    """Whether ``v`` lies between the two values; None is an open end."""
    low, high = gap
    above = F.lit(True) if low is None else v > F.lit(low)
    return above if high is None else above & (v < F.lit(high))


def _count_at(df: DataFrame, v: Column, cuts: Sequence[float]) -> list[tuple[float, int, int]]:
    """Each cut with the number of values below it, and of those up to and including it."""
    row = df.agg(*[F.count_if(v < F.lit(c)).alias(f"b{i}") for i, c in enumerate(cuts)],
                 *[F.count_if(v <= F.lit(c)).alias(f"u{i}") for i, c in enumerate(cuts)]).first()
    return [(c, row[f"b{i}"], row[f"u{i}"]) for i, c in enumerate(cuts)]


def values_at(df: DataFrame, column: str, ranks: Sequence[int], n: int, accuracy: int = 10_000,
              few: int = FEW) -> dict[int, float]:
    """The values at the 0-based ``ranks`` of the ascending non-null doubles in ``column``.

    ``n`` is the number of non-null values. ``df`` is read a few times, so it should be a stored table.
    """
    v = F.col(column)
    wanted, found = sorted({r for r in ranks if 0 <= r < n}), {}
    # Gap -> number of values below it and inside it.
    gaps = {(None, None): (0, n)} if wanted else {}
    while gaps:
        cuts: set[float] = set()
        sketches = []
        for gap, (below, size) in gaps.items():
            near = {min(max((r - below + shift * size / accuracy) / size, 0.0), 1.0)
                    for r in wanted if r not in found and below <= r < below + size for shift in (-2, 0, 2)}
            sketches.append(F.percentile_approx(F.when(_inside(v, gap), v), sorted(near), accuracy))
        for proposed in df.agg(*[s.alias(f"s{i}") for i, s in enumerate(sketches)]).first():
            cuts.update(proposed)
        counted = _count_at(df, v, sorted(cuts, key=_in_order))
        narrowed = {}
        for gap, (below, size) in gaps.items():
            low, start = gap[0], below
            inner = [c for c in counted if below <= c[1] and c[2] <= below + size]
            for cut, under, upto in [*inner, (gap[1], below + size, below + size)]:
                found.update({r: cut for r in wanted if under <= r < upto})
                if any(start <= r < under for r in wanted):
                    narrowed[low, cut] = start, under - start
                low, start = cut, upto
        gaps = {}
        for gap, (below, size) in narrowed.items():
            if size > few:
                gaps[gap] = below, size
                continue
            position = below
            inside = df.where(_inside(v, gap)).groupBy(v.alias("v")).count().collect()
            for value, count in sorted(inside, key=lambda r: _in_order(r[0])):
                found.update({r: value for r in wanted if position <= r < position + count})
                position += count
    return found


def exact_quantiles(df: DataFrame, column: str, shares: Sequence[float], n: int, **options: int) -> list[float | None]:
    """The quantiles of ``column`` at ``shares``, interpolated between the values around position share x (n - 1).

    None for each if there are no values. See ``values_at`` for the other parameters.
    """
    if not n:
        return [None] * len(shares)
    places = [share * (n - 1) for share in shares]
    values = values_at(df, column, [f(p) for p in places for f in (math.floor, math.ceil)], n, **options)
    return [values[math.floor(p)] if values[math.floor(p)] == values[math.ceil(p)] else
            (math.ceil(p) - p) * values[math.floor(p)] + (p - math.floor(p)) * values[math.ceil(p)] for p in places]
