"""Removes long passages that occur more than once, found in suffix order.

Places that can start a repeat are found first. Every string of `length` bytes holds an anchor: the
half-length piece with the smallest hash among those around it, the same piece in every copy of the
string. Pieces that occur in one place only are dropped. Places of very frequent pieces are first reduced to
one for each different text around them, so that no task gets them all. The text around the others goes, grouped by
piece, to tasks that sort all its suffixes by their first `length` bytes. Where neighbours in suffix
order are equal, a suffix has a previous factor of that length if its group holds an earlier position,
and a next one if it holds a later position. Equal texts count as one, with a number of copies.
Where the texts around one piece are too many to sort at once, their strings of `length` bytes are sorted by
hash instead, one range of hashes after another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.llm.bit_tables import bit_table, marked
from slotcast.llm.tables import read_table, saved
from slotcast.llm.words import chunks, column_bytes, mix, polynomial

LENGTH = 400
#: Places of pieces with more of them are reduced before they are compared, in so many parts for equal texts.
OFTEN, PARTS = 1 << 12, 8
#: Bytes of surrounding text whose suffixes are sorted at once, in whole groups. Small sorts stay in the
#: processor's cache, and few ranks pack more of them into one key.
SORT_BYTES = 1 << 16
#: Larger groups are sorted by hash, in so many ranges that each has about as many bytes.
GROUP_BYTES = 1 << 20
#: Bytes of text that are searched for anchors at once.
ANCHOR_BYTES = 1 << 18


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """The smallest or largest of every `width` neighbours."""
    size = 1
    while 2 * size <= width:
        values, size = pick(values[:-size], values[size:]), 2 * size
    rest = width - size
    return pick(values[:-rest], values[rest:]) if rest else values


def _anchors(column: pa.Array, length: int) -> Iterator[tuple]:
    """Anchors chunk by chunk: text number, hash, start and end of the surroundings, a hash of these.

    The surroundings hold every string of `length` bytes that has the anchor's piece inside. Bytes and
    bounds of the chunk's texts come last.
    """
    piece = length // 2
    width = length - piece + 1
    data, offsets = column_bytes(column)
    for first, last in chunks(offsets, ANCHOR_BYTES):
        part, bounds = data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        if not (np.diff(bounds) >= length).any():
            continue
        sums, inverse = polynomial(part)
        count = len(part) - piece + 1
        hashes = mix((sums[piece:] - sums[:count]) * inverse[:count])
        order = (hashes >> np.uint64(33)).astype(np.uint32)
        ends = bounds[1:-1]
        cross = np.zeros(len(part) + 1, np.int32)
        np.add.at(cross, np.maximum(ends - piece + 1, 0), 1)
        np.add.at(cross, ends, -1)
        crossing = np.cumsum(cross)[:count] > 0
        order[crossing] = 2**32 - 1
        lowest = _sliding(order, width, np.minimum)
        before = np.concatenate([[0], np.cumsum(crossing)])
        # Only neighbours in one text count, so that equal texts have equal anchors.
        lowest[before[width:] > before[:-width]] = 0
        lowest = np.pad(lowest, width - 1)
        places = np.flatnonzero((order == _sliding(lowest, width, np.maximum)) & ~crossing)
        texts = np.searchsorted(bounds, places, side="right") - 1
        long = np.diff(bounds)[texts] >= length
        texts, places = texts[long], places[long]
        low = np.maximum(places - (length - piece), bounds[texts])
        high = np.minimum(places + length, bounds[texts + 1])
        content = mix(((sums[high] - sums[low]) * inverse[low]) ^ (high - low).astype(np.uint64))
        yield first, texts, hashes[places], low, high, content, part, bounds


def _pieces(length: int):
    """Piece, content of the surroundings and place (a hash) of every anchor."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for first, texts, hashes, low, _, content, _, bounds in _anchors(batch.column(1), length):
                place = mix(nodes[first + texts] + (low - bounds[texts]).astype(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x.view(np.int64)) for x in (hashes, content, place)], ["piece", "content", "place"])
    return run


def piece_tables(texts: DataFrame, length: int) -> tuple[np.ndarray, ...]:
    """Bit tables of the pieces that stand in several places, of those with different surroundings, and of the
    very frequent ones among these."""
    found = saved(texts.mapInArrow(_pieces(length), "piece long, content long, place long").groupBy("piece").agg(
        F.min("place").alias("first"), F.max("place").alias("last"),
        (F.min("content") < F.max("content")).alias("mixed"), (F.count(F.lit(1)) > OFTEN).alias("often")
    ).filter("first < last").select("piece", "mixed", "often"), "pieces")
    return tuple(bit_table(rows, "piece") for rows in (found, found.filter("mixed"), found.filter("mixed and often")))


def _surroundings(repeated, mixed, often, length: int):
    """Surroundings of every anchor whose piece is repeated, with their text only if they differ by place."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, ids = batch.column(0), batch.column(2)
            for first, texts, hashes, low, high, content, part, bounds in _anchors(batch.column(1), length):
                hit = marked(repeated.value, hashes)
                texts, hashes, low, high, content = (x[hit] for x in (texts, hashes, low, high, content))
                rows, starts = pa.array(first + texts), bounds[texts]
                data = [part[a:b].tobytes() if m else None for a, b, m in zip(low, high, marked(mixed.value, hashes))]
                yield pa.RecordBatch.from_arrays([
                    pa.array(hashes.view(np.int64)), pa.array(content.view(np.int64)), nodes.take(rows), ids.take(rows),
                    pa.array(low - starts), pa.array(high - starts), pa.array(data, pa.binary()), pa.array(marked(often.value, hashes))],
                    ["piece", "content", "node", "id", "start", "end", "data", "often"])
    return run


def suffix_keys(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Keys that sort the suffixes at `starts` by their first `length` bytes (over 8); equal ones are equal.

    Ranks by 8 bytes are joined to ranks by two to seven times as many, as many as fit into 64 bits,
    until they span `length` bytes. The last rank of a key may overlap the one before.
    """
    padded = np.concatenate([data, np.zeros(length, np.uint8)]).astype(np.uint64)
    keys = np.zeros(len(padded), np.uint64)
    for i in range(8):
        keys[:len(padded) - i] |= padded[i:] << np.uint64(56 - 8 * i)
    size = 8
    while True:
        values, ranks = np.unique(keys, return_inverse=True)
        ranks = ranks.astype(np.uint64)
        bits = max(len(values).bit_length(), 9)
        steps = [min(i * size, length - size) for i in range(min(64 // bits, -(-length // size)))]
        if steps[-1] + size == length:
            keys = np.zeros(len(starts), np.uint64)
            for step in steps:
                keys = keys << np.uint64(bits) | ranks[starts + step]
            return keys
        keys = np.zeros(len(padded), np.uint64)
        for step in steps:
            keys <<= np.uint64(bits)
            keys[:len(padded) - step] |= ranks[step:]
        size += steps[-1]


def string_keys(data: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys and starts of all strings of `length` bytes inside the texts; equal strings come together."""
    def starts(first: int, last: int) -> np.ndarray:
        times = np.maximum(np.diff(offsets[first:last + 1]) - length + 1, 0)
        return np.arange(times.sum()) + np.repeat(offsets[first:last] - np.cumsum(times) + times, times)

    if len(data) <= GROUP_BYTES:
        own = starts(0, len(offsets) - 1)
        yield suffix_keys(data, own, length), own
        return
    ranges = np.uint64(-(-len(data) // GROUP_BYTES))
    for number in range(int(ranges)):
        found = []
        for first, last in chunks(offsets, ANCHOR_BYTES):
            sums, inverse = polynomial(data[offsets[first]:offsets[last]])
            own = starts(first, last)
            at = own - offsets[first]
            keys = mix((sums[at + length] - sums[at]) * inverse[at])
            mine = keys % ranges == number
            found.append((keys[mine], own[mine]))
        yield tuple(np.concatenate(part) for part in zip(*found))


def _repeated_spans(length: int, keep_first: bool):
    """Spans of each text that are covered by repeated strings; rows come sorted by group, mostly a piece.

    A group of a very frequent piece holds equal surroundings only. Its first place is passed on, with its piece,
    to be compared with the other groups' places.
    Equal surroundings in several places are repeated throughout. One of each stays for comparison, and
    only where a piece has different ones are their suffixes sorted.
    """
    def suffix_spans(rows: list[tuple]) -> Iterator[tuple[int, int, int]]:
        offsets = np.concatenate([[0], np.cumsum([len(r[4]) for r in rows])]).astype(np.int64)
        texts = {key: i for i, key in enumerate(sorted({r[:2] for r in rows}))}
        first = np.array([texts[r[:2]] << 40 | r[2] for r in rows], np.int64) - offsets[:-1]
        parts = []
        for keys, starts in string_keys(np.frombuffer(b"".join(r[4] for r in rows), np.uint8), offsets, length):
            if not len(starts):
                continue
            position = first[np.searchsorted(offsets, starts, side="right") - 1] + starts
            order = np.argsort(keys)
            ranked, placed = keys[order], position[order]
            heads = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
            times = np.diff(np.append(heads, len(ranked)))
            earliest = np.repeat(np.minimum.reduceat(placed, heads), times)
            latest = np.repeat(np.maximum.reduceat(placed, heads), times)
            parts.append(starts[order[(placed != earliest) if keep_first else (earliest != latest)]])
        found = np.sort(np.concatenate([np.empty(0, np.int64), *parts]))
        owner = np.searchsorted(offsets, found, side="right") - 1
        cut = np.flatnonzero((np.diff(found) != 1) | (np.diff(owner) != 0))
        lows, highs = (np.append(0, cut + 1), np.append(cut, len(found) - 1)) if len(found) else (cut, cut)
        for low, high in zip(lows, highs):
            row = rows[owner[low]]
            shift = row[2] - int(offsets[owner[low]])
            yield row[1], shift + int(found[low]), shift + int(found[high]) + length

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple[int, int, int]] = []
        waiting: list[tuple] = []
        passed: list[tuple] = []
        group: dict[int, list] = {}
        piece, kept = None, None

        def close_group() -> None:
            alone = []
            for own in group.values():
                if own[1]:
                    out.extend([] if keep_first else [(own[0][1], own[0][2], own[0][3])])
                alone.append(own[0])
            if kept is not None:
                passed.extend((kept, content, *own[0]) for content, own in group.items())
            elif len(alone) > 1 and all(r[4] is not None for r in alone):
                waiting.extend(alone)
            group.clear()

        def sort_waiting() -> None:
            out.extend(suffix_spans(waiting) if waiting else ())
            waiting.clear()

        def flush() -> pa.RecordBatch:
            sort_waiting()
            # Places passed on have a piece; spans have none.
            rows = [(None, None, None, *o, None) for o in out] + passed
            batch = pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], pa.binary() if i == 6 else pa.int64()) for i in range(7)],
                ["piece", "content", "id", "node", "start", "end", "data"])
            out.clear()
            passed.clear()
            return batch

        for batch in batches:
            for own, content, node, first, start, end, data, whole in zip(
                    *(batch.column(i).to_pylist() for i in range(8)), strict=True):
                if own != piece:
                    close_group()
                    piece, kept = own, whole
                    if len(waiting) * 2 * length > SORT_BYTES:
                        sort_waiting()
                    if len(out) + len(passed) > 50_000:
                        yield flush()
                if end - start < length:
                    continue
                # Texts stand in the order of their smallest ids.
                row = (2**63 - 1 if first is None else first, node, start, end, data)
                same = group.get(content)
                if same is None:
                    group[content] = [row, False]
                elif same[0][1:3] != (node, start):
                    early, late = sorted((same[0], row), key=lambda r: r[:3])
                    group[content] = [early, True]
                    out.append(late[1:4])
        close_group()
        yield flush()
    return run


def _cut(length: int):
    """Cuts the spans out of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans, whole = batch.column(1).cast(pa.binary()), batch.column(2).to_pylist(), batch.column(3).to_pylist()
            kept, removed, runs = [], [], []
            for i, text in enumerate(texts):
                text = text.as_py() or b""
                parts, at, count = [], 0, 0
                own = [(0, len(text))] if whole[i] and len(text) >= length else sorted(
                    (s["start"], s["end"]) for s in spans[i] or ())
                for start, end in own:
                    if start > at or not count:
                        parts.append(text[at:start])
                        count += 1
                    at = max(at, end)
                parts.append(text[at:])
                kept.append(b"".join(parts))
                removed.append(len(text) - len(kept[-1]))
                runs.append(count)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()),
                                              pa.array(runs, pa.int64())], ["row", "kept", "n_removed", "n_spans"])
    return run


def remove_repeats(docs: DataFrame, length: int = LENGTH, keep_first: bool = True,
                   keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns `keep` of every document with its text less all repeated passages.

    A byte is removed if a string of `length` bytes that covers it also starts somewhere else, in this
    or another document. With `keep_first`, only later copies go: documents stand in the order of their
    doc_id, null last. `kept` holds the remaining bytes of the UTF-8 text, `n_bytes` the text's length,
    `n_removed` the bytes removed in `n_spans` unbroken runs. Null and short texts lose nothing. Repeated
    rows are copies of each other; with `keep_first`, rows that share their doc_id all stay. Input
    columns named like a result column are replaced.
    """
    spark = docs.sparkSession
    rows = docs.select(F.struct(*keep).alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("node"), "text")
    texts = rows.select("node", "text", F.col("id").cast("long"))
    tables = [spark.sparkContext.broadcast(t) for t in piece_tables(texts, length)]
    around = texts.mapInArrow(_surroundings(*tables, length), (
        "piece long, content long, node long, id long, start long, end long, data binary, often boolean"))
    places = ["content", "node", "id", "start", "end", "data"]
    schema = "piece long, content long, id long, node long, start long, end long, data binary"

    def compare(frame: DataFrame, group: Column, whole: Column) -> DataFrame:
        grouped = frame.select(group.alias("group"), *places, whole.alias("whole")).repartition("group")
        return grouped.sortWithinPartitions("group", "node", "start", "id").mapInArrow(_repeated_spans(length, keep_first), schema)

    part = F.when(F.col("often"), F.xxhash64("piece", "content", F.pmod("node", F.lit(PARTS)))).otherwise(F.col("piece"))
    found = saved(compare(around, part, F.when(F.col("often"), F.col("piece"))), "spans")
    rest = compare(found.filter("piece is not null"), F.col("piece"), F.lit(None).cast("long"))
    spans = found.filter("piece is null").unionByName(rest).groupBy("node").agg(
        F.collect_set(F.struct("start", "end")).alias("spans"))
    copies = rows.filter(F.octet_length("text") >= length).groupBy("node").agg(
        F.count(F.lit(1)).alias("copies"), F.min("id").alias("first")).filter("copies > 1")
    known = spans.join(copies, "node", "full")
    whole = F.col("copies").isNotNull() & (~F.col("id").eqNullSafe(F.col("first")) if keep_first else F.lit(True))
    cut = rows.join(known, "node", "left").select(
        F.struct("row", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")).alias("row"),
        "text", "spans", whole.alias("whole"))
    results = ["n_bytes", "n_removed", "n_spans", "kept"]
    done = cut.mapInArrow(_cut(length), (
        f"row {cut.schema['row'].dataType.simpleString()}, kept binary, n_removed long, n_spans long"))
    return done.select(*[F.col("row.row")[c].alias(c) for c in keep if c not in results],
                       F.col("row.n_bytes").alias("n_bytes"), *results[1:])


def run_repeat_removal(spark: SparkSession, source: str) -> DataFrame:
    """Removes every copy of repeated passages from all documents; the remaining text comes as a digest."""
    return remove_repeats(read_table(spark, source, "documents"), keep_first=False).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
