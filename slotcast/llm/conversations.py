"""Repairs the turn structure of conversations with the cheapest edits.

A repaired conversation has an optional system turn and then user and assistant taking turns, the assistant
last, or no turn at all. Its rows can be kept (K), given another role (R) or deleted (D), and
empty turns can be inserted (I). Blank and repeated turns must go; keeping a truncated one costs 1.

What stands before a row is one of four states: nothing yet, system, user or assistant. Costs from the
start and costs to the end therefore are vectors of four numbers. They meet in the middle of a conversation,
where the cheapest state to cross is chosen, and both halves are solved the same way, so no table of all
rows is kept. Of equally cheap repairs, the one with the smallest string of edit letters wins.

Only marks of one letter a turn take part in this. They are cut into blocks, each summed up by its costs
from every state to every other, so one very long conversation is spread over many tasks.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator, Sequence
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.llm.tables import saved

SPACE = " \t\n\x0b\x0c\r"
EDIT_COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
TRUNCATED_COST = 1
#: Turns of one block: 2 to this power at most.
BLOCK_BITS = 16

NOTHING, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
FAR = 1 << 40
#: State after an inserted turn or a turn with a new role.
ANSWER = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
#: Kept roles by their initial: the states they may follow, and the state they lead to.
KEPT = {"s": ((NOTHING,), SYSTEM), "u": ((NOTHING, SYSTEM, ASSISTANT), USER), "a": ((USER,), ASSISTANT)}

#: A mark is one letter: a role's initial (- for others), in upper case when the turn is truncated (+ for
#: others). Blank and repeated turns have marks of their own, whatever their role.
BLANK, REPEATED = "0", "1"

Matrix = tuple[tuple[tuple[int, int], ...], ...]


@lru_cache(maxsize=None)
def row_edits(mark: str) -> dict[tuple[int, int], tuple[int, str]]:
    """Cheapest letters, and their cost, that lead over one turn from one state to another."""
    best: dict[tuple[int, int], tuple[int, str]] = {}
    for first in range(4):
        state, cost, letters = first, 0, ""
        for _ in range(3):
            options = [(state, "D", 0)]
            if mark not in (BLANK, REPEATED):
                extra = TRUNCATED_COST if mark.isupper() or mark == "+" else 0
                options.append((ANSWER[state], "R", extra))
                before, after = KEPT.get(mark.lower(), ((), None))
                if state in before:
                    options.append((after, "K", extra))
            for last, letter, extra in options:
                found = (cost + EDIT_COSTS[letter] + extra, letters + letter)
                best[first, last] = min(best.get((first, last), found), found)
            state, cost, letters = ANSWER[state], cost + EDIT_COSTS["I"], letters + "I"
    return best


#: Turns inserted after the last row, so that an assistant has the last word.
CLOSING = {NOTHING: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
CLOSE: Matrix = tuple(((EDIT_COSTS["I"] * len(CLOSING[s]), 0), (FAR, 0), (FAR, 0), (FAR, 0)) for s in range(4))


@lru_cache(maxsize=None)
def row_matrix(mark: str) -> Matrix:
    """Cost and rank by letters of getting over one turn, from every state to every other."""
    edits = row_edits(mark)
    rows = []
    for first in range(4):
        own = sorted(letters for (start, _), (_, letters) in edits.items() if start == first)
        rows.append(tuple((edits[first, last][0], own.index(edits[first, last][1])) if (first, last) in edits
                          else (FAR, 0) for last in range(4)))
    return tuple(rows)


@lru_cache(maxsize=1 << 14)
def _ahead(costs: tuple, matrix: Matrix) -> tuple[int, tuple]:
    """Costs and ranks after one more item, the least cost taken out.

    Letters so far never begin one another, as all end with the edit of the same turn: ranks decide first.
    """
    best: list[tuple] = [(FAR, 0, 0)] * 4
    for (cost, rank), row in zip(costs, matrix):
        for last, (more, own) in enumerate(row):
            if cost < FAR and more < FAR:
                best[last] = min(best[last], (cost + more, rank, own))
    order = sorted(b[1:] for b in best if b[0] < FAR)
    least = min(b[0] for b in best)
    return least, tuple((b[0] - least, order.index(b[1:])) if b[0] < FAR else (FAR, 0) for b in best)


@lru_cache(maxsize=1 << 14)
def _behind(costs: tuple, matrix: Matrix) -> tuple:
    """Costs to the end with one more item in front, the least cost taken out."""
    best = [min(more + cost for (more, _), cost in zip(row, costs)) for row in matrix]
    least = min(best)
    return tuple(b - least if b < FAR else FAR for b in best)


def forward(items: Sequence[Matrix], first: int) -> tuple[int, tuple]:
    total, costs = 0, tuple((0 if s == first else FAR, 0) for s in range(4))
    for matrix in items:
        least, costs = _ahead(costs, matrix)
        total += least
    return total, costs


def crossings(items: Sequence[Matrix], first: int, last: int) -> list[int]:
    """States before every item and after the last one, on the cheapest way with the smallest letters."""
    out = [first] + [last] * len(items)
    open_parts = [(0, len(items))]
    while open_parts:
        low, high = open_parts.pop()
        if high - low < 2:
            continue
        middle = (low + high) // 2
        ahead = forward(items[low:middle], out[low])[1]
        behind = tuple(0 if s == out[high] else FAR for s in range(4))
        for matrix in reversed(items[middle:high]):
            behind = _behind(behind, matrix)
        out[middle] = min(range(4), key=lambda s: (ahead[s][0] + behind[s], ahead[s][1]))
        open_parts += [(low, middle), (middle, high)]
    return out


def block_matrix(marks: str) -> Matrix:
    """Sums up a block of turns like a single one."""
    items = [row_matrix(m) for m in marks]
    out = []
    for first in range(4):
        total, costs = forward(items, first)
        out.append(tuple((total + cost, rank) if cost < FAR else (FAR, 0) for cost, rank in costs))
    return tuple(out)


def block_letters(marks: str, first: int, last: int) -> str:
    states = crossings([row_matrix(m) for m in marks], first, last)
    return "".join(row_edits(m)[a, b][1] for m, a, b in zip(marks, states, states[1:]))


def _sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        flat = [[n for row in block_matrix(marks) for pair in row for n in pair] for marks in batch.column(2).to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(flat, pa.list_(pa.int64()))],
                                         [*batch.schema.names, "matrix"])


WAYS = pa.list_(pa.struct([("block", pa.int64()), ("first", pa.int32()), ("last", pa.int32()), ("ends", pa.bool_())]))


def _choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cost of each conversation and the states in which it enters and leaves its blocks."""
    for batch in batches:
        totals, ways = [], []
        for blocks in batch.column(1).to_pylist():
            items = [tuple(tuple((m[8 * a + 2 * b], m[8 * a + 2 * b + 1]) for b in range(4)) for a in range(4))
                     for m in (b["matrix"] for b in blocks)] + [CLOSE]
            states = crossings(items, NOTHING, NOTHING)
            totals.append(forward(items, NOTHING)[0])
            ways.append([{"block": b["block"], "first": states[i], "last": states[i + 1], "ends": i == len(blocks) - 1}
                         for i, b in enumerate(blocks)])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(totals, pa.int64()), pa.array(ways, WAYS)],
                                         ["conv_id", "cost", "ways"])


def _write_letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces marks and states of each block by its edit letters."""
    for batch in batches:
        letters = [block_letters(marks, way["first"], way["last"]) + (CLOSING[way["last"]] if way["ends"] else "")
                   for marks, way in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(letters, pa.string())], ["row", "letters"])


def _keyed(turns: DataFrame) -> DataFrame:
    """Turns without null roles and texts; `key` stands for both."""
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    return turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), F.md5(F.concat_ws("\0", role, text)).alias("key"))


def marked_turns(turns: DataFrame) -> DataFrame:
    """One small row per turn, in order: `place` rises by conversation and turn; `key` stands for role and text."""
    rest = F.rtrim("text", F.lit(SPACE))
    initial = F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.substring("role", 1, 1)).otherwise("-")
    cut = ~F.substring(rest, -1, 1).isin(".", "!", "?")
    small = _keyed(turns).select(
        "conv_id", "turn", "role", "key", initial.alias("initial"),
        F.when(rest == "", "blank").when(cut, "truncated").otherwise("none").alias("fault"),
        F.monotonically_increasing_id().alias("copy"))
    # Equal rows can go to different ranges by their copy number.
    order = ["conv_id", "turn", "role", "key", "copy"]
    ordered = small.repartitionByRange(*order).sortWithinPartitions(*order)
    return saved(ordered.select("*", F.monotonically_increasing_id().alias("place")), "turns")


def plan_repairs(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Report of every conversation, and the edit letters of its blocks.

    The report has `gaps` (turn numbers missing between the smallest and the largest), the numbers of
    `blank`, `duplicate` and `truncated` turns (a turn counts once, by its first fault), `illegal`
    neighbours, and `cost` and `audit` of the repair. Null roles and texts count as one space, and a role
    with another initial than s, u and a fits nowhere. Turns stand in the order of their number, null first, then of
    role and a digest of both; repeated rows are duplicates. Null is a conversation of its own. Columns
    other than conv_id, turn, role and text are not looked at. An empty table gives empty tables.
    """
    rows = marked_turns(turns)
    first = rows.groupBy("conv_id", "key").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    fault = F.when((F.col("fault") != "blank") & F.col("first").isNull(), "duplicate").otherwise(F.col("fault"))
    known = rows.join(first, "place", "left").withColumn("fault", fault)
    mark = (F.when(F.col("fault") == "blank", BLANK).when(F.col("fault") == "duplicate", REPEATED)
            .when(F.col("fault") == "truncated", F.when(F.col("initial") == "-", "+").otherwise(F.upper("initial")))
            .otherwise(F.col("initial")))

    def joined(field):
        return F.array_join(F.transform("rows", lambda r: r[field]), "")

    found = [F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")]
    blocks = saved(known.groupBy("conv_id", F.shiftright("place", BLOCK_BITS).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("place", mark.alias("mark"), "initial"))).alias("rows"),
        F.min_by(F.struct("turn", "role", "key"), "place").alias("at"), *found,
    ).select("conv_id", "block", joined("mark").alias("marks"), joined("initial").alias("initials"), "at",
             "blank", "duplicate", "truncated"), "blocks")

    # Every neighbour pair is looked at from its second turn; a block's first turn meets the block before.
    pairs = F.regexp_count("initials", F.lit("(?<=s)u|(?<=u)a|(?<=a)u"))
    edges = F.sort_array(F.collect_list(F.struct(
        "block", F.substring("initials", 1, 1).alias("a"), F.substring("initials", -1, 1).alias("z"))))
    met = F.expr("size(filter(edges, (e, i) -> i > 0 and concat(edges[i - 1].z, e.a) in ('su', 'ua', 'au')))")
    reports = blocks.groupBy("conv_id").agg(
        *[F.sum(f).alias(f) for f in ("blank", "duplicate", "truncated")],
        (F.sum(F.char_length("initials")) - 1 - F.sum(pairs)).alias("apart"), edges.alias("edges")).select(
        "conv_id", "blank", "duplicate", "truncated", (F.col("apart") - met).cast("long").alias("illegal"))
    numbers = rows.groupBy("conv_id", "turn").count().groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps"))

    conv = blocks.schema["conv_id"].dataType.simpleString()
    summed = blocks.select("conv_id", "block", "marks").mapInArrow(
        _sum_up, f"conv_id {conv}, block long, marks string, matrix array<long>")
    ways = summed.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("block", "matrix"))).alias("blocks"))
    chosen = saved(ways.mapInArrow(_choose, f"conv_id {conv}, cost long, ways array<struct<"
                                            "block:long,first:int,last:int,ends:boolean>>"), "ways")
    way = chosen.select(F.col("conv_id").alias("_conv"), F.explode("ways").alias("way"))
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("block") == F.col("way.block"))
    entered = blocks.join(way, same).select(F.struct("conv_id", "block", "at").alias("row"), "marks", "way")
    letters = saved(entered.mapInArrow(
        _write_letters, f"row {entered.schema['row'].dataType.simpleString()}, letters string"
    ).select("row.*", "letters"), "edits")
    audits = letters.groupBy("conv_id").agg(F.array_join(F.transform(
        F.sort_array(F.collect_list(F.struct("block", "letters"))), lambda b: b["letters"]), "").alias("audit"))

    report = reports
    for more in (numbers, chosen.select("conv_id", "cost"), audits):
        more = more.withColumnRenamed("conv_id", "_conv")
        report = report.join(more, F.col("conv_id").eqNullSafe(F.col("_conv"))).drop("_conv")
    return report.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"), letters


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repaired turns of conversations that come one after another, the letters of a block before its turns."""
    own: list = []
    edits: deque[str] = deque()
    state, done, out = NOTHING, 0, []

    def put(role: str, text: str) -> None:
        nonlocal done
        out.append((own[0], done, role, text))
        done += 1

    def insert() -> None:
        nonlocal state
        while edits and edits[0] == "I":
            edits.popleft()
            state = ANSWER[state]
            put(ROLES[state], "")

    def flush(kind: pa.DataType) -> pa.RecordBatch:
        columns = [pa.array(c, t) for c, t in zip(
            zip(*out) if out else [[]] * 4, (kind, pa.int64(), pa.string(), pa.string()), strict=True)]
        out.clear()
        return pa.RecordBatch.from_arrays(columns, ["conv_id", "turn", "role", "text"])

    kind = None
    for batch in batches:
        kind = batch.schema.field(0).type
        for conv, letters, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if own != [conv]:
                insert()
                own, state, done = [conv], NOTHING, 0
            if letters is not None:
                edits.extend(letters)
                continue
            insert()
            letter = edits.popleft()
            if letter == "R":
                state = ANSWER[state]
                put(ROLES[state], text)
            elif letter == "K":
                state = KEPT[role[0]][1]
                put(role, text)
        yield flush(kind)
    if kind is not None:
        insert()
        yield flush(kind)


def repaired_turns(turns: DataFrame, letters: DataFrame) -> DataFrame:
    """The turns after the edits of `plan_repairs`, numbered from 0, each conversation in order.

    A conversation stays in one partition; its turns stream through, so none has to fit into memory.
    """
    edits = letters.select("conv_id", "letters", F.lit(None).cast("string").alias("role"),
                           F.lit(None).cast("string").alias("text"), "at", "block")
    texts = _keyed(turns).select("conv_id", F.lit(None).cast("string").alias("letters"), "role", "text",
                                 F.struct("turn", "role", "key").alias("at"), F.lit(None).cast("long").alias("block"))
    both = edits.unionByName(texts).repartition("conv_id").sortWithinPartitions(
        "conv_id", "at.turn", "at.role", "at.key", F.col("block").asc_nulls_last())
    conv = turns.schema["conv_id"].dataType.simpleString()
    return both.select("conv_id", "letters", "role", "text").mapInArrow(
        _apply, f"conv_id {conv}, turn long, role string, text string")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    own: list = []
    sha = None
    names = ["conv_id", "sha256"]
    for batch in batches:
        ids, digests = [], []
        kind = batch.schema.field(0).type
        for conv, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if own != [conv]:
                if own:
                    ids.append(own[0])
                    digests.append(sha.hexdigest())
                own, sha = [conv], hashlib.sha256()
            else:
                sha.update(b"\n")
            sha.update(f"{role}:{text}".encode())
        yield pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(digests, pa.string())], names)
    if own:
        yield pa.RecordBatch.from_arrays([pa.array(own, kind), pa.array([sha.hexdigest()], pa.string())], names)


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of the lines `role:text` of each conversation, as `repaired_turns` returns them."""
    conv = repaired.schema["conv_id"].dataType.simpleString()
    return repaired.select("conv_id", "role", "text").mapInArrow(_digest, f"conv_id {conv}, sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Report, repair and digest of the repaired text of all `conversations` (distinct values of conv_id).

    One without turns has zeros, an empty audit and the digest of an empty text.
    """
    report, letters = plan_repairs(turns)
    digests = conversation_digests(repaired_turns(turns, letters))
    found = conversations.select("conv_id")
    for more in (report, digests):
        more = more.withColumnRenamed("conv_id", "_conv")
        found = found.join(more, F.col("conv_id").eqNullSafe(F.col("_conv")), "left").drop("_conv")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return found.select(
        "conv_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts], F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"))
