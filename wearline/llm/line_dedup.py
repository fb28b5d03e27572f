"""Removal of lines that a site repeats on many of its pages, wherever they stand: menus, notices, footers.

Indented lines stay, for they belong to the one above: ``return None`` is no footer of the
code that it ends. So do common lines next to an indented one between a page's own lines,
which open or close its block, such as ``try:`` and ``}``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearline.llm.tables import SPACE_CLASS, broadcast_if_small, checkpointed, computed_once, unused_name

# A repeated line of one section or licence is on one page in a hundred or more, other lines on far fewer.
BOILERPLATE_RATIO = 0.01
MIN_PAGES = 5


def boilerplate_lines(docs: DataFrame, site_col: str = "source", text_col: str = "text",
                      max_ratio: float = BOILERPLATE_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """Per site, the hashes of lines on more than ``max_ratio`` of its pages (``site``, ``hashes``).

    Pages with the same text count as one, so copies of a page do not turn its
    lines into boilerplate. A line must be on ``min_pages`` pages at least, for
    sites of a few pages. Indented lines and those without a word are not counted. A site's list is
    no longer than its mean number of lines per page over ``max_ratio``.
    """
    starts_with_word = f"^[^{SPACE_CLASS}]"
    pages = docs.where(F.col(text_col).isNotNull()).select(
        F.col(site_col).alias("site"), F.xxhash64(text_col, F.lit(1)).alias("page"),
        F.array_distinct(F.filter(F.split(text_col, "\n"), lambda x: x.rlike(starts_with_word))).alias("lines"))
    totals = (pages.select("site", "page").distinct().groupBy("site").agg(F.count("*").alias("n_pages")))
    lines = (pages.select("site", "page", F.explode(F.transform("lines", lambda x: F.xxhash64(x))).alias("line"))
             .distinct().groupBy("site", "line").agg(F.count("*").alias("n"))
             .where(F.col("n") >= min_pages))
    t = totals.withColumnRenamed("site", "of_site")
    return (lines.join(t, F.col("site").eqNullSafe(F.col("of_site")))
            .where(F.col("n") > F.col("n_pages") * max_ratio)
            .groupBy("site").agg(F.collect_set("line").alias("hashes")))


def _without_boilerplate(lines: Column, hashes: Column) -> Column:
    """``lines`` without those in ``hashes``, except for the ends of indented blocks between the page's own lines."""

    def own_lines(kinds: Column) -> Column:
        is_own = F.transform(kinds, lambda kind: kind != "common")
        first, after = F.array_position(is_own, F.lit(True)), F.array_position(F.reverse(is_own), F.lit(True))
        return computed_once(F.struct(first.alias("first"), (F.size(lines) + 1 - after).alias("last")),
                             lambda own: F.filter(lines, lambda x, i: stays(kinds, own, i)))

    def stays(kinds: Column, own: Column, i: Column) -> Column:
        def is_kind(at: Column, kind: str) -> Column:
            return F.coalesce(F.get(kinds, at) == kind, F.lit(False))

        return ~is_kind(i, "common") | (own["first"] > 0) & (i + 1 > own["first"]) & (i + 1 < own["last"]) & (
            is_kind(i - 1, "indented") | is_kind(i + 1, "indented"))

    kinds = F.transform(lines, lambda x: F.when(x.rlike(f"[^{SPACE_CLASS}]"), F.when(
        x.rlike(f"^[{SPACE_CLASS}]"), "indented").when(F.array_contains(hashes, F.xxhash64(x)), "common").otherwise("own")))
    return computed_once(kinds, own_lines)


def drop_boilerplate_lines(docs: DataFrame, site_col: str = "source", text_col: str = "text",
                           max_ratio: float = BOILERPLATE_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """``docs`` without the boilerplate lines of its site, and ``n_dropped_lines`` added.

    Every row stays, in the worst case with an empty text; the other lines keep
    their order. Rows without a site form a site of their own; null texts stay
    null. An input column named ``n_dropped_lines`` is replaced.
    """
    found = checkpointed(boilerplate_lines(docs, site_col, text_col, max_ratio, min_pages))
    size = found.agg(F.sum(F.size("hashes") * 8 + 64)).first()[0] or 0
    site, hashes, lines, rest = (unused_name(docs, n) for n in ("_site", "_hashes", "_lines", "_rest"))
    found = broadcast_if_small(found.select(F.col("site").alias(site), F.col("hashes").alias(hashes)), size)
    n_dropped = F.size(lines) - F.size(rest)
    return (docs.join(found, F.col(site_col).eqNullSafe(F.col(site)), "left")
            .withColumn(lines, F.split(text_col, "\n"))
            .withColumn(rest, F.when(F.col(hashes).isNull(), F.col(lines)).otherwise(
                _without_boilerplate(F.col(lines), F.col(hashes))))
            .withColumn(text_col, F.when(n_dropped > 0, F.array_join(rest, "\n")).otherwise(F.col(text_col)))
            .withColumn("n_dropped_lines", F.coalesce(n_dropped, F.lit(0)).cast("long"))
            .drop(site, hashes, lines, rest))
