"""Secret scan with linking of credentials whose parts stand apart.

Strong patterns count by themselves. A bare key, a login name or an endpoint
proves nothing alone; it is reported when the parts that make it a usable
credential stand in the same scope, a stretch of text around it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearline.llm.tables import checkpointed, computed_once

SCOPE_CHARS = 400
MIN_VALUE_CHARS = 8
# Matches whose positions are added up at a time, so that lists grow a bounded number of times.
BLOCK_MATCHES = 256

ASSIGNMENT = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")

# kind: (pattern, role in a credential). Access identifiers and hexadecimal runs have a least length.
STRONG = {
    "assign": (ASSIGNMENT, "secret"),
    "access": (r"AKIA[A-Z0-9]{12,}", "identifier"),
    "hex": (r"[0-9a-f]{32,}", "secret"),
}
WEAK = {
    "key": (r"(?<![A-Za-z0-9+/])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])(?=[A-Za-z+/]*[0-9])"
            r"[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])", "secret"),
    "login": (r"""\b(?i:user(?:_?name)?|login|account|client_?id)\x20?[:=]\x20?["']?[A-Za-z0-9_.@-]{3,}""", "identifier"),
    "endpoint": (r"\b(?:https?|ftp|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[A-Za-z0-9.-]+(?::[0-9]+)?",
                 "endpoint"),
}
#: What must stand in scope for a weak candidate of each role to count.
COMPLEMENTS = {"secret": ["identifier"], "identifier": ["secret"], "endpoint": ["identifier", "secret"]}
KINDS = [*STRONG, *WEAK]
SPAN = "struct<start:int,kind_no:int,end:int>"


def _spans(text: Column, kind: str) -> Column:
    """Leftmost matches that do not overlap, as (start, kind_no, end) in code points, end exclusive.

    Positions follow from the lengths of the matches and of the text between them.
    """
    pattern = (STRONG | WEAK)[kind][0]
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(2)) if kind == "assign" else found
    parts = F.arrays_zip(F.split(text, pattern).alias("gap"), found.alias("match"), value.alias("value"))
    least = MIN_VALUE_CHARS if kind == "assign" else 1

    def step(done: Column, x: Column) -> Column:
        start = done["at"] + F.length(x["gap"])
        end = start + F.coalesce(F.length(x["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind_no"), end.alias("end"))
        kept = F.when(F.length(x["value"]) >= least, F.concat(done["spans"], F.array(span))).otherwise(done["spans"])
        return F.struct(end.alias("at"), kept.alias("spans"))

    none = F.array().cast(f"array<{SPAN}>")
    origin = F.struct(F.lit(0).alias("at"), none.alias("spans"))

    def in_blocks(parts: Column) -> Column:
        """Spans and length of each block of matches, counted from the block's own start."""
        starts = F.sequence(F.lit(1), F.size(parts), F.lit(BLOCK_MATCHES))
        return F.transform(starts, lambda i: F.aggregate(F.slice(parts, i, F.lit(BLOCK_MATCHES)), origin, step))

    def joined(blocks: Column) -> Column:
        """The spans of all blocks, moved to where each block starts."""
        starts = F.aggregate(blocks, F.array(F.lit(0)), lambda done, b: F.concat(
            done, F.array(F.element_at(done, -1) + b["at"])))
        return computed_once(starts, lambda at: F.flatten(F.transform(blocks, lambda b, i: F.transform(
            b["spans"], lambda s: F.struct((s["start"] + F.get(at, i)).alias("start"), s["kind_no"].alias("kind_no"),
                                           (s["end"] + F.get(at, i)).alias("end"))))))

    walk = computed_once(computed_once(parts, in_blocks), joined)
    return F.when(text.rlike(pattern), walk).otherwise(none)


def _role(kind_no: Column) -> Column:
    return F.element_at(F.array(*[F.lit((STRONG | WEAK)[k][1]) for k in KINDS]), kind_no + 1)


def link_parts(found: DataFrame, scope: int = SCOPE_CHARS) -> DataFrame:
    """Weak spans of ``found`` (``key``, ``strong``, ``weak``) whose complements are in scope: ``key``, ``linked``.

    An interval join over stretches of ``scope`` characters, which hold a bounded number of
    spans. Spans that overlap say nothing for each other: a value is not its own partner.
    A weak secret inside a strong one is the same secret and not reported again.
    """
    texts = found.where(F.size("weak") > 0).dropDuplicates(["key"])

    def stretch(at: Column) -> Column:
        return F.floor(at / F.lit(scope)).cast("int")

    def each(column: str) -> DataFrame:
        return texts.select("key", F.explode(column).alias("part"), F.lit(column == "strong").alias("is_strong"))

    parts = each("strong").union(each("weak")).withColumn(
        "stretch", F.explode(F.sequence(stretch(F.col("part.start")), stretch(F.col("part.end") - 1))))
    at = stretch(F.col("span.start"))
    weak = texts.select("key", F.explode("weak").alias("span")).withColumn("stretch", F.explode(F.array(at - 1, at, at + 1)))
    role, part_role = _role(F.col("span.kind_no")), _role(F.col("part.kind_no"))
    overlap = (F.col("part.start") < F.col("span.end")) & (F.col("span.start") < F.col("part.end"))
    near = F.abs(F.col("part.start") - F.col("span.start")) <= scope
    needed = F.create_map(*[x for r, need in COMPLEMENTS.items() for x in (F.lit(r), F.array(*map(F.lit, need)))])
    return (weak.join(parts, ["key", "stretch"]).groupBy("key", "span")
            .agg(F.collect_set(F.when(near & ~overlap, part_role)).alias("roles"),
                 F.max(F.col("is_strong") & overlap & (part_role == role)).alias("is_known"))
            .where(~F.col("is_known") & (F.size(F.array_except(needed[role], "roles")) == 0))
            .groupBy("key").agg(F.collect_list("span").alias("linked")))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 scope: int = SCOPE_CHARS) -> DataFrame:
    """One row per row of ``docs``: its id and the sorted spans ``strong`` and ``linked``.

    A span has ``start`` and ``end`` in code points (end exclusive) and ``kind_no``,
    its place in ``KINDS``. Whole texts are read; null counts as empty and has no
    spans. Linking goes by the text itself, so repeated or missing ids do no harm.
    Other columns of ``docs`` are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = checkpointed(docs.select(F.col(id_col).alias("id"), text.alias("text")).select(
        "id", F.unhex(F.md5("text")).alias("key"),
        F.concat(*[_spans(F.col("text"), k) for k in STRONG]).alias("strong"),
        F.concat(*[_spans(F.col("text"), k) for k in WEAK]).alias("weak")))
    none = F.array().cast(f"array<{SPAN}>")
    return (found.join(link_parts(found, scope), "key", "left")
            .select(F.col("id").alias(id_col), F.array_sort("strong").alias("strong"),
                    F.array_sort(F.coalesce("linked", none)).alias("linked")))


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined with commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(kinds, s["kind_no"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")
