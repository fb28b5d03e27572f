"""Near-duplicate groups by SimHash fingerprints within a few bits of each other.

Two fingerprints that differ in at most D bits, cut into m parts, agree in some
part i up to t_i bits, for any thresholds that sum to D - m + 1 (a threshold of
-1 skips its part). Parts hold bits that vary together, and the thresholds are
those for which the fewest candidates are expected. Each fingerprint then probes
every part's values within t_i, and the candidates are verified on all 64 bits.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearline.llm.components import connected_components
from wearline.llm.tables import checkpointed, unused_name
from wearline.session import ship_package

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
# A part's value shared by more fingerprints than this is linked through common centres instead.
CROWD = 64


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash of ``text``: a bit is 1 if it is set in over half of the shingle hashes.

    Words are split at ASCII white space and A to Z are lower-cased. A text
    with fewer words than a shingle is one shingle; one without words gives 0.
    """
    import xxhash

    words = text.encode().lower().split()
    if not words:
        return 0
    n = min(shingle_words, len(words))
    hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in map(b" ".join, zip(*[words[i:] for i in range(n)]))],
                      dtype="<u8")
    set_in = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        block = hashes[at:at + (1 << 16)]
        bits = np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_in += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_in > len(hashes), bitorder="little").view("<i8")[0])


def add_fingerprints(docs: DataFrame, text_col: str = "text", shingle_words: int = SHINGLE_WORDS,
                     name: str = "fingerprint") -> DataFrame:
    """Adds the SimHash of each whole text; null counts as empty."""
    ship_package(docs.sparkSession)

    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py() or "", shingle_words) for t in texts], pa.int64())

    return docs.withColumn(name, hashed(F.col(text_col)))


def _bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and how often each pair of bits is set together, over all of them."""

    def count(batches):
        together = np.zeros((BITS, BITS))
        n = 0
        for batch in batches:
            values = np.ascontiguousarray(batch.column(0).to_numpy(zero_copy_only=False))
            for at in range(0, len(values), 1 << 16):
                bits = np.unpackbits(values[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1,
                                     bitorder="little").astype(np.float32)
                together += bits.T @ bits
                n += len(bits)
        counts = [*together.ravel().astype(np.int64), n]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(counts)), pa.int32()), pa.array(counts, pa.int64())],
                                         names=["at", "n"])

    rows = prints.mapInArrow(count, "at int, n long").groupBy("at").agg(F.sum("n").alias("n")).collect()
    flat = np.zeros(BITS * BITS + 1)
    for r in rows:
        flat[r["at"]] = r["n"]
    return int(flat[-1]), flat[:-1].reshape(BITS, BITS)


def group_bits(n: int, together: np.ndarray, n_parts: int) -> list[list[int]]:
    """Cuts the bits into parts of near equal width, each grown around bits that vary together."""
    share = np.diag(together) / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    related = np.abs(together / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    free, parts = set(range(BITS)), []
    for k in range(n_parts):
        width = BITS // n_parts + (k < BITS % n_parts)
        part = [min(free, key=lambda b: (-sum(related[b, sorted(free)]), b))]
        free.discard(part[0])
        while len(part) < width:
            part.append(min(free, key=lambda b: (-related[b, part].sum(), b)))
            free.discard(part[-1])
        parts.append(sorted(part))
    return parts


def _expected_candidates(n: int, share: np.ndarray, part: list[int], threshold: int) -> float:
    """Candidates and probes per fingerprint if ``part`` is searched within ``threshold`` bits."""
    if threshold < 0:
        return 0.0
    differ = np.zeros(threshold + 1)
    differ[0] = 1.0
    for bit in part:
        p = 2 * share[bit] * (1 - share[bit])
        differ = differ * (1 - p) + np.concatenate([[0.0], differ[:-1]]) * p
    return n * differ.sum() + sum(comb(len(part), t) for t in range(threshold + 1))


def plan_search(n: int, together: np.ndarray, max_distance: int) -> list[tuple[list[int], int]]:
    """Parts and thresholds with the fewest expected candidates: (bits, threshold) for each part searched."""
    share, best = np.diag(together) / max(n, 1), (float("inf"), [])
    for n_parts in range(1, min(max_distance + 1, BITS) + 1):
        parts = group_bits(n, together, n_parts)
        # cheapest[s]: least cost of the parts so far with thresholds summing to s - (parts so far)
        cheapest = {0: (0.0, [])}
        for part in parts:
            grown: dict[int, tuple[float, list[int]]] = {}
            for spent, (cost, chosen) in cheapest.items():
                for t in range(-1, max_distance - spent + 1):
                    total = cost + _expected_candidates(n, share, part, t)
                    if total < grown.get(spent + t + 1, (float("inf"),))[0]:
                        grown[spent + t + 1] = (total, [*chosen, t])
            cheapest = grown
        cost, thresholds = cheapest[max_distance + 1]
        if cost < best[0]:
            best = (cost, [(p, t) for p, t in zip(parts, thresholds) if t >= 0])
    return best[1]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _flips(bits: list[int], most: int) -> list[tuple[int, int]]:
    """(number of bits, mask) for every choice of up to ``most`` of ``bits``."""
    return [(k, _signed(sum(1 << b for b in chosen))) for k in range(most + 1) for chosen in combinations(bits, k)]


def _array(values: list[int]) -> Column:
    return F.array(*[F.lit(v).cast("long") for v in values])


def _links_by_centre(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links that join exactly the fingerprints (``f``) connected within ``max_distance`` bits.

    Two fingerprints are that close if and only if some centre lies within half
    the distance of both (rounded up for one of them if it is odd). Each centre
    links what surrounds it to one member, and only so many values fit around it,
    so a crowd costs no more per fingerprint than a pair.
    """
    near, odd = divmod(max_distance, 2)
    flips = _flips(list(range(BITS)), near + odd)
    inner, outer = [m for k, m in flips if k <= near], [m for k, m in flips if k > near]
    around = prints.select("f", F.explode(_array(inner)).alias("flip"), F.lit(True).alias("inner"))
    if outer:
        around = around.union(prints.select("f", F.explode(_array(outer)).alias("flip"), F.lit(False)))
    return (around.groupBy(F.col("f").bitwiseXOR(F.col("flip")).alias("centre"))
            .agg(F.min(F.when(F.col("inner"), F.col("f"))).alias("a"), F.collect_list("f").alias("members"))
            .where(F.col("a").isNotNull() & (F.size("members") > 1))
            .select("a", F.explode("members").alias("b")).where("a != b"))


def link_fingerprints(prints: DataFrame, max_distance: int = MAX_DISTANCE, crowd: int = CROWD) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints (``f``) within ``max_distance`` bits.

    Values of a part that more than ``crowd`` fingerprints share are not paired:
    everything that probes them is linked through common centres, which is exact too.
    """
    n, together = _bit_statistics(prints)
    kept, probed = [], []
    for k, (bits, threshold) in enumerate(plan_search(n, together, max_distance)):
        value = F.col("f").bitwiseAND(F.lit(_signed(sum(1 << b for b in bits))).cast("long"))
        near = [value.bitwiseXOR(F.lit(mask).cast("long")) for _, mask in _flips(bits, threshold)]
        kept.append(F.struct(F.lit(k).alias("part"), value.alias("value")))
        probed += [F.struct(F.lit(k).alias("part"), v.alias("value")) for v in near]
    index = prints.select("f", F.explode(F.array(*kept)).alias("at")).select("f", "at.part", "at.value")
    probes = prints.select("f", F.explode(F.array(*probed)).alias("at")).select("f", "at.part", "at.value")
    key = ["part", "value"]
    crowded = checkpointed(index.groupBy(*key).agg(F.count("*").alias("n")).where(F.col("n") > crowd).select(*key))
    quiet = index.join(crowded, key, "left_anti").withColumnRenamed("f", "b")
    pairs = (probes.withColumnRenamed("f", "a").join(quiet, key)
             .where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance))
             .select("a", "b"))
    if crowded.isEmpty():
        return pairs
    return pairs.union(_links_by_centre(probes.join(crowded, key, "left_semi").select("f").distinct(), max_distance))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One row per row of ``docs``: its id, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest id that can be reached over fingerprints at
    most ``max_distance`` bits apart. Texts without a word share fingerprint 0.
    Rows that repeat an id belong together only if their texts do; rows without
    an id are grouped but never name a group, so a group of only such rows has a
    null ``component_id``. Other columns of ``docs`` are ignored.
    """
    signed = checkpointed(add_fingerprints(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")),
                                           "text", shingle_words, "f").select("id", "f"))
    prints = checkpointed(signed.groupBy("f").agg(F.min("id").alias("first_id")))
    nodes = connected_components(link_fingerprints(prints.select("f"), max_distance)).withColumnRenamed("node", "f")
    joined = prints.join(nodes, "f", "left").withColumn("component", F.coalesce("component", "f"))
    firsts = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = checkpointed(joined.select("f", "component").join(firsts, "component").select("f", "component_id"))
    return signed.join(named, "f").select(F.col("id").alias(id_col), F.col("f").alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The rows of ``docs`` whose id names their near-duplicate group, columns unchanged.

    Rows that repeat that id stay together; a group without any id stays whole.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, shingle_words, max_distance)
    row_id, name = F.col(id_col), unused_name(docs, "_stays")
    stays = groups.where(row_id.eqNullSafe(F.col("component_id"))).select(row_id.alias(name)).distinct()
    return docs.join(stays, row_id.eqNullSafe(F.col(name)), "left_semi")
