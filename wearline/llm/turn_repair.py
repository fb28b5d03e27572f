"""Repair of conversations whose turns are lost, repeated, empty, cut off or given to the wrong speaker.

A conversation should be a system turn or none, then a user and an assistant turn
any number of times. A generalised LR parser reads the turns under this grammar
with weighted errors: a turn may be deleted or given another role, and an empty one
inserted. All ways to read on are followed at once in a graph of stacks that share
their lower parts; equal stacks merge, keeping the cheapest way there, and of equally
cheap ones the first in alphabetical order of its edits.

Conversations are read in blocks of bounded size. What a block does to every stack is
worked out by itself, and a conversation of many blocks is then put together from that.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.llm.tables import checkpointed
from wearline.session import default_parallelism, ship_package

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
CUT_OFF_COST = 1
ROLES = {"u": "user", "a": "assistant"}  # those that a repair may give, by initial
BLOCK_ROWS = 1 << 17
START_CHARS = 8  # of the text, to order turns of one number and role
WHITE_SPACE = " \t\n\x0b\f\r"
FAULTS = ("blank", "duplicate", "truncated")

# LR tables of the grammar: talk = nothing | pairs; pairs = opening a; opening = u | s u | pairs u.
SHIFT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 3, (4, "a"): 5, (6, "u"): 7}
REDUCE = {2: (1, "opening"), 3: (2, "opening"), 5: (2, "pairs"), 7: (2, "opening")}
GOTO = {(0, "opening"): 4, (0, "pairs"): 6}
ACCEPT = {0, 6}

Stack = tuple  # (state, stack below it or None)


def shift(stack: Stack, initial: str) -> Stack | None:
    """The stack after a turn whose role starts with ``initial``, or None where it cannot stand."""
    state = SHIFT.get((stack[0], initial))
    if state is None:
        return None
    stack = (state, stack)
    while stack[0] in REDUCE:
        length, symbol = REDUCE[stack[0]]
        for _ in range(length):
            stack = stack[1]
        stack = (GOTO[stack[0], symbol], stack)
    return stack


def _all_stacks() -> list[Stack]:
    found = [(0, None)]
    for stack in found:
        found += [s for s in (shift(stack, r) for r in "sua") if s and s not in found]
    return found


STACKS = _all_stacks()


def fitting_role(stack: Stack) -> str:
    """The initial of the role, user or assistant, that may come next."""
    return next(r for r in ROLES if shift(stack, r))


def _with_inserts(stack: Stack) -> Iterator[tuple[int, str, Stack]]:
    """Cost, edits and stack after no insert, one, two, ... until a stack comes back."""
    seen: list[Stack] = []
    while stack not in seen:
        yield len(seen) * COSTS[INSERT], INSERT * len(seen), stack
        seen.append(stack)
        stack = shift(stack, fitting_role(stack))


def _ways(stack: Stack, initial: str, must_go: bool, cut_off: bool) -> Iterator[tuple[int, str, Stack]]:
    """Every way to read one turn. Inserts before a deleted turn can as well come after it."""
    yield COSTS[DELETE], DELETE, stack
    if must_go:
        return
    for cost, edits, opened in _with_inserts(stack):
        for edit, role in ((KEEP, initial), (REROLE, fitting_role(opened))):
            if after := shift(opened, role):
                yield cost + COSTS[edit] + cut_off * CUT_OFF_COST, edits + edit, after


#: Open stacks, by their numbers: how much more each costs than the cheapest, and the alphabetical rank of its edits.
Front = tuple[tuple[int, int, int], ...]
START: Front = ((0, 0, 0),)


def _merged(ways: Iterable[tuple]) -> tuple[int, Front, dict[int, tuple]]:
    """Merges ways (cost, rank so far, further edits, from, to) that end at equal stacks.

    Returns the least cost, the new front, and for each stack where it came from and by which edits.
    Edits up to different turns are never one the start of the other, so ranks decide before further edits do.
    """
    best: dict[int, tuple] = {}
    for *way, to in ways:
        if to not in best or way < best[to]:
            best[to] = way
    least = min(way[0] for way in best.values())
    ranks = {key: n for n, key in enumerate(sorted({(way[1], way[2]) for way in best.values()}))}
    front = tuple((to, way[0] - least, ranks[way[1], way[2]]) for to, way in sorted(best.items()))
    return least, front, {to: (way[3], way[2]) for to, way in best.items()}


@lru_cache(maxsize=1 << 16)
def read_turn(front: Front, initial: str, must_go: bool, cut_off: bool) -> tuple[int, Front, dict[int, tuple]]:
    """Reads one turn from every open stack."""
    return _merged([cost + more, rank, edits, at, STACKS.index(after)] for at, cost, rank in front
                   for more, edits, after in _ways(STACKS[at], initial, must_go, cut_off))


def finish(front: Front) -> tuple[int, str]:
    """The best stack to end a conversation with, and the inserts that complete it."""
    *_, edits, at = min((cost + more, rank, edits, at) for at, cost, rank in front
                        for more, edits, stack in _with_inserts(STACKS[at]) if stack[0] in ACCEPT)
    return at, edits


def repair_block(turns: list[tuple[str, bool, bool]], enter: int = 0, leave: int | None = None) -> list[str]:
    """Edits for each turn (initial, must go, cut off) of a block, the inserts that complete it with the last."""
    front, steps, tail = ((enter, 0, 0),), [], ""
    for turn in turns:
        _, front, came_from = read_turn(front, *turn)
        steps.append(came_from)
    if leave is None:
        leave, tail = finish(front)
    edits = []
    for came_from in reversed(steps):
        leave, letters = came_from[leave]
        edits.append(letters)
    edits.reverse()
    edits[-1] += tail
    return edits


def _join_blocks(blocks: list[dict]) -> Iterator[tuple[int, int, int | None, str]]:
    """How the blocks of one conversation are entered and left: (block, enter, leave, inserts at the end)."""
    front, steps = START, []
    for b in blocks:
        ends = {at: (b["cost"][at], b["fronts"][at]) for at in range(len(STACKS))}
        _, front, came_from = _merged([cost + ends[at][0] + more, rank, own, at, to] for at, cost, rank in front
                                      for to, more, own in ends[at][1])
        steps.append(came_from)
    leave, tail = finish(front)
    for b, came_from in zip(reversed(blocks), reversed(steps)):
        enter = came_from[leave][0]
        yield b["block"], enter, leave, tail
        leave, tail = enter, ""


def _rows(batches: Iterator[pa.RecordBatch], **types: pa.DataType) -> tuple[Iterator[dict], pa.Schema]:
    """The rows of ``batches``, and a schema of the columns ``types``, each null type taken from the input's column."""
    first = next(batches, None)
    if first is None:
        return iter(()), pa.schema([])
    schema = pa.schema([(name, kind or first.schema.field(name).type) for name, kind in types.items()])
    return (row for batch in chain([first], batches) for row in batch.to_pylist()), schema


def _conversations(rows: Iterator[dict]) -> Iterator[list[dict]]:
    """The turns of each conversation of a sorted block."""
    for _, turns in groupby(rows, key=lambda row: row["conv"]):
        yield list(turns)


def _as_read(row: dict) -> tuple[str, bool, bool]:
    return row["role"][:1], row["fault"] in ("blank", "duplicate"), row["fault"] == "truncated"


def _crossings(ordered: DataFrame) -> dict[tuple, tuple]:
    """For conversations in more than one block: (conversation, block) to how it is entered and left.

    At most two rows per block reach the driver.
    """
    ends = sorted(ordered.groupBy("block").agg(F.min(F.struct("conv")).alias("first"), F.max(F.struct("conv")).alias(
        "last")).collect(), key=lambda r: r["block"])
    crossing = {a["last"]["conv"] for a, b in zip(ends, ends[1:]) if a["last"] == b["first"]}
    if not crossing:
        return {}

    def effects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, schema = _rows(batches, conv=None, block=None, cost=pa.list_(pa.int64()),
                             fronts=pa.list_(pa.list_(pa.list_(pa.int32()))))
        for turns in _conversations(rows):
            costs, fronts = [], []
            for at in range(len(STACKS)):
                cost, front = 0, ((at, 0, 0),)
                for row in turns:
                    more, front, _ = read_turn(front, *_as_read(row))
                    cost += more
                costs.append(cost)
                fronts.append([list(end) for end in front])
            yield pa.RecordBatch.from_pylist([{"conv": turns[0]["conv"], "block": turns[0]["block"], "cost": costs,
                                               "fronts": fronts}], schema=schema)

    wanted = F.col("conv").isin([c for c in crossing if c is not None]) | (
        F.col("conv").isNull() if None in crossing else F.lit(False))
    blocks: dict = {}
    for r in ordered.where(wanted).mapInArrow(effects, f"conv {_type(ordered, 'conv')}, block int, cost array<long>, "
                                              "fronts array<array<array<int>>>").collect():
        blocks.setdefault(r["conv"], []).append(r.asDict())
    return {(c, block): way for c, parts in blocks.items()
            for block, *way in _join_blocks(sorted(parts, key=lambda b: b["block"]))}


def _type(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()


def _messages(turns: DataFrame) -> DataFrame:
    """Distinct turns without their texts: how often each occurs, its fault, and a digest of its role and text."""
    body = F.rtrim("text", F.lit(WHITE_SPACE))
    fault = F.when(body == "", "blank").when(~F.substring(body, -1, 1).isin(".", "!", "?"), "truncated")
    rows = turns.select("conv", "turn", "role", "message", F.substring("text", 1, START_CHARS).alias("start"), fault.alias("fault"))
    rows = rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))
    # Null turns come first, also in the minimum of a struct.
    first = rows.groupBy(F.col("conv").alias("of_conv"), F.col("message").alias("of_message")).agg(
        F.min(F.struct("turn")).alias("first"))
    same = F.col("conv").eqNullSafe(F.col("of_conv")) & (F.col("message") == F.col("of_message"))
    seen = ~F.struct("turn").eqNullSafe(F.col("first"))
    return rows.join(first, same).withColumn(
        "fault", F.when(F.col("fault").eqNullSafe("blank"), "blank").when(seen, "duplicate").otherwise(F.col("fault"))
    ).drop("of_conv", "of_message", "first")


def repair_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The edits that make each conversation well formed, one row each, in the order of ``place``.

    Columns: ``conv``, ``place``, ``edit`` (K keep, R new role, D delete, I insert), ``times`` (copies of a turn are
    deleted in one row), the ``role`` and ``text`` after the edit (null if deleted), and of the turn before it (null if
    inserted) ``turn``, ``old_role`` and ``fault`` (blank, duplicate, truncated or null). The rows that are not deleted
    are the repaired conversation.

    Turns are taken by number, those without one first, then by role and the start of the text. A null role or text counts as one blank.
    Turns without a visible character and repetitions of an earlier role and text must go; a turn that doesn't end in a
    full stop, question or exclamation mark costs more to keep. Rows without a conversation id form one conversation.
    An empty table gives an empty result; other columns are ignored.
    """
    spark = turns.sparkSession
    ship_package(spark)
    blank = F.lit(" ")
    role, text = F.coalesce(F.col(role_col), blank), F.coalesce(F.col(text_col), blank)
    turns = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text"),
                         F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("message"))
    messages = checkpointed(_messages(turns))
    order = [F.col("conv").asc_nulls_first(), F.col("turn").asc_nulls_first(), "role", "start", "message"]
    n_blocks = max(default_parallelism(spark), math.ceil(messages.count() / block_rows))
    ordered = checkpointed(messages.repartitionByRange(n_blocks, *order).sortWithinPartitions(*order)
                           .withColumn("block", F.spark_partition_id()))
    crossings = spark.sparkContext.broadcast(_crossings(ordered))

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, out = 0, []
        text, number = pa.string(), pa.int64()
        turns, schema = _rows(batches, conv=None, turn=None, message=None, place=number, edit=text, times=number, role=text,
                              old_role=text, fault=text)
        for rows in _conversations(turns):
            block = rows[0]["block"]
            enter, leave, tail = crossings.value.get((rows[0]["conv"], block), (0, None, ""))
            edits = repair_block([_as_read(row) for row in rows], enter, leave)
            edits[-1] += tail
            stack = STACKS[enter]
            for row, letters in zip(rows, edits):
                known = {"conv": row["conv"], "turn": row["turn"], "message": row["message"], "old_role": row["role"]}
                copies = row["copies"] - 1
                for letter in letters:
                    new = {"conv": row["conv"], "place": (block << 40) + place, "edit": letter, "times": 1}
                    place += 2  # leaves room for the copies after the turn itself
                    if letter != DELETE:
                        initial = row["role"][:1] if letter == KEEP else fitting_role(stack)
                        new["role"] = row["role"] if letter == KEEP else ROLES[initial]
                        stack = shift(stack, initial)
                    if letter != INSERT:
                        new |= known | {"fault": row["fault"]}
                    out.append(new)
                    if letter != INSERT and copies:
                        out.append(known | {"place": new["place"] + 1, "edit": DELETE, "times": copies,
                                            "fault": "blank" if row["fault"] == "blank" else "duplicate"})
                if len(out) >= 10_000:
                    yield pa.RecordBatch.from_pylist(out, schema=schema)
                    out = []
        if out:
            yield pa.RecordBatch.from_pylist(out, schema=schema)

    edits = ordered.mapInArrow(edit, f"conv {_type(ordered, 'conv')}, turn {_type(ordered, 'turn')}, message binary, "
                               "place long, edit string, times long, role string, old_role string, fault string")
    texts = turns.dropDuplicates(["conv", "turn", "message"]).select(
        F.col("conv").alias("of_conv"), F.col("turn").alias("of_turn"), F.col("message").alias("of_message"), "text")
    same = (F.col("conv").eqNullSafe(F.col("of_conv")) & F.col("turn").eqNullSafe(F.col("of_turn"))
            & (F.col("message") == F.col("of_message")))
    return edits.join(texts, same, "left").select(
        "conv", "place", "edit", "times", "role",
        F.when(F.col("edit") == INSERT, "").when(F.col("edit") != DELETE, F.col("text")).alias("text"),
        "turn", "old_role", "fault")


def summarize_repairs(edits: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_conversations``: its faults, their cost, and digests of the repair.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles cannot follow each other, ``audit`` holds the
    edits, and ``repaired_sha256`` is the hash of the repaired ``role:text`` lines. Each conversation streams through one
    task, because its hash is sequential; only its audit is held.
    """
    counts = ["gaps", *FAULTS, "illegal", "cost"]

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, schema = _rows(batches, conv=None, **dict.fromkeys(counts, pa.int64()), audit=pa.string(),
                             repaired_sha256=pa.string())
        done = ({"conv": name} | _summary(log) for name, log in groupby(rows, key=lambda row: row["conv"]))
        while some := list(islice(done, 1000)):
            yield pa.RecordBatch.from_pylist(some, schema=schema)

    ordered = edits.repartition("conv").sortWithinPartitions("conv", "place")
    return ordered.mapInArrow(summarize, f"conv {_type(edits, 'conv')}, {' long, '.join(counts)} long, audit string, "
                              "repaired_sha256 string")


def _summary(log: Iterable[dict]) -> dict:
    found = dict.fromkeys((*FAULTS, "illegal", "cost"), 0)
    audit, digest, separator = [], hashlib.sha256(), b""
    first = last = before = None
    n_turns = 0
    for row in log:
        edit, times = row["edit"], row["times"]
        audit.append(edit * times)
        found["cost"] += COSTS[edit] * times
        if edit != DELETE:
            digest.update(separator + f"{row['role']}:{row['text']}".encode())
            separator = b"\n"
            found["cost"] += CUT_OFF_COST * (row["fault"] == "truncated")
        if edit == INSERT:
            continue
        if row["fault"]:
            found[row["fault"]] += times
        initial = row["old_role"][:1]
        found["illegal"] += times - 1 + (before is not None and before + initial not in ("su", "ua", "au"))
        before = initial
        if row["turn"] is not None and row["turn"] != last:
            first, last, n_turns = row["turn"] if first is None else first, row["turn"], n_turns + 1
    return found | {"gaps": last - first + 1 - n_turns if n_turns else 0, "audit": "".join(audit),
                    "repaired_sha256": digest.hexdigest()}
