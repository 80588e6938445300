"""Links documents whose sets of word shingles overlap, with a size-aware join, and groups them.

Documents with equal sets are one node. Small sets are light: each lists all its subsets of the size
that a link needs in common, and two sets that list the same subset are linked without further test.
Larger sets are heavy: a hash splits all shingles into more parts than linked sets of that size can have
differences, so linked sets have some part wholly in common. Each set is entered in one list per part, with others
that have the same shingles there. Chance passages hardly ever fill a part, so few sets meet that aren't alike,
however large the corpus. The boundary is the largest size at which listing the subsets costs no more than that.
Sets that meet are counted against each other by all their shingles.

One bit per hash cell tells the shingles that are seen more than once in all documents, and there are more cells for
more text; a smaller table has the frequency class of common ones. A part with any other shingle is nowhere else and
isn't listed, nor is a set with more of them than a link allows. Cells that several shingles share only make more
parts listed; they lose no link.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import ceil, comb, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.llm.tables import read_table, saved
from slotcast.llm.words import NOT_SPACE, column_words, mix, shingles
from slotcast.operators.components import connected_components

#: There are 2 to this power bits at least and at most, and one for so many bytes of text in between.
SEEN_BITS, TEXT_BYTES = (27, 32), 32
#: The class table has 2 to this power cells of one byte, for shingles seen 2 to the power of COMMON times or more.
CELL_BITS, COMMON = 24, 3
#: Sets compared in one task at once; larger candidate groups are compared block against block.
BLOCK_SETS = 512
COLUMNS = 4096


def needed(a: int, b: int, percent: int) -> int:
    """Shingles that sets of sizes a and b must have in common to be linked."""
    return -(-percent * (a + b) // (100 + percent))


def subset_sizes(size: int, percent: int) -> list[int]:
    """The sizes of common subsets that a set of this size can need with any partner."""
    partners = range(max(1, -(-percent * size // 100)), 100 * size // percent + 1)
    return sorted({c for t in partners if (c := needed(size, t, percent)) <= min(size, t)})


def light_boundary(percent: int) -> int:
    """Largest size up to which listing subsets costs no more than entering lists and scanning them."""
    size = 1
    while sum(comb(size, c) for c in subset_sizes(size, percent)) <= 2 * size - -(-percent * size // 100) + 1:
        size += 1
    return size - 1


def _slices(slice_bits: int, shingle: int):
    """Splits each batch's shingles by their first bits into sorted blocks of 32-bit values."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingles(w, shingle)[0] for w in column_words(batch.column(0), NOT_SPACE, lower=True)]
            keys = np.sort(np.concatenate(found)) >> np.uint64(16 - slice_bits) if found else np.empty(0, np.uint64)
            cuts = np.searchsorted(keys, np.arange((1 << slice_bits) + 1, dtype=np.uint64) << np.uint64(32))
            values = keys.astype(np.uint32)
            used = np.flatnonzero(np.diff(cuts))
            yield pa.RecordBatch.from_arrays([
                pa.array(used, pa.int32()),
                pa.array([values[cuts[i]:cuts[i + 1]].tobytes() for i in used], pa.binary())], ["slice", "data"])
    return run


def _classes(slice_bits: int, seen_bits: int):
    """Per slice, a bit for each cell with a shingle seen more than once, and the largest frequency class of each
    cell with common ones, by powers of 2."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def count() -> pa.RecordBatch:
            merged = np.concatenate(values)
            values.clear()
            merged.sort()
            first = np.flatnonzero(np.concatenate([[True], merged[1:] != merged[:-1]]))
            times = np.diff(np.append(first, len(merged)))
            merged, times = merged[first][times > 1], times[times > 1]
            seen = np.zeros(1 << (seen_bits - slice_bits), bool)
            seen[merged >> np.uint32(32 + slice_bits - seen_bits)] = True
            common = times >= 1 << COMMON
            cells = merged[common] >> np.uint32(32 + slice_bits - CELL_BITS)
            starts = np.flatnonzero(np.concatenate([[True], cells[1:] != cells[:-1]])[:len(cells)])
            classes = np.maximum.reduceat(np.log2(times[common]), starts) if len(cells) else times[:0]
            return pa.RecordBatch.from_arrays(
                [pa.array([number], pa.int32())] + [pa.array([x.tobytes()], pa.binary()) for x in (
                    np.packbits(seen), cells[starts], np.minimum(classes, 15).astype(np.uint8))],
                ["slice", "seen", "cells", "classes"])

        number, values = None, []
        for batch in batches:
            for own, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if own != number and values:
                    yield count()
                number = own
                values.append(np.frombuffer(value, np.uint32))
        if values:
            yield count()
    return run


def shingle_classes(docs: DataFrame, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Counts every shingle of all documents; returns the packed bits of those seen more than once and the class
    table (2 ** CELL_BITS bytes)."""
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    seen_bits = min(max((size // TEXT_BYTES).bit_length(), SEEN_BITS[0]), SEEN_BITS[1])
    bits = min(16, max(8, ceil(log2(4 * partitions))))
    found = docs.select("text").mapInArrow(_slices(bits, shingle), "slice int, data binary").repartition(
        partitions, "slice").sortWithinPartitions("slice").mapInArrow(
        _classes(bits, seen_bits), "slice int, seen binary, cells binary, classes binary")
    seen, table = np.zeros((1 << bits, 1 << (seen_bits - bits - 3)), np.uint8), np.zeros((1 << bits, 1 << (CELL_BITS - bits)), np.uint8)
    for row in found.toLocalIterator():
        seen[row[0]] = np.frombuffer(row[1], np.uint8)
        table[row[0], np.frombuffer(row[2], np.uint32)] = np.frombuffer(row[3], np.uint8)
    return seen.ravel(), table.ravel()


def frequency_classes(tables: tuple[np.ndarray, np.ndarray], found: np.ndarray) -> np.ndarray:
    """0 for shingles seen once, 1 for others that aren't common, and the classes of common ones."""
    seen, table = tables
    cells, common = (found >> np.uint64(49 - size.bit_length()) for size in (8 * len(seen), len(table)))
    again = seen[cells >> np.uint64(3)] >> (7 - (cells & np.uint64(7))).astype(np.uint8) & 1
    return np.where(again, np.maximum(table[common], 1), 0)


def size_classes(largest: int, percent: int) -> np.ndarray:
    """Upper ends of classes of set sizes, such that a set is only linked within its class and the next ones to it."""
    ends = [1]
    while ends[-1] < largest:
        ends.append(max(ends[-1] + 1, 100 * ends[-1] // percent))
    return np.array([*ends, max(ends[-1] + 1, 100 * ends[-1] // percent)])


def part_keys(found: np.ndarray, again: np.ndarray, bounds: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the lists that each text's set is entered in, and their bounds by text.

    A set is split once for its own size class and once for the next, where it can meet larger ones. Linked sets
    share a part that isn't empty unless both have more than `spare` empty ones; only such sets list those.
    """
    own = np.diff(bounds)
    texts = np.repeat(np.arange(len(own), dtype=np.uint64), own)
    mixed = mix(found + np.uint64(1)) >> np.uint64(16)
    ranked = np.sort(texts << np.uint64(49) | mixed << np.uint64(1) | again.astype(np.uint64))
    hashes = ranked >> np.uint64(1) & np.uint64(2**48 - 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes + np.uint64(1)), dtype=np.uint64)])
    single = np.concatenate([[0], np.cumsum(ranked & np.uint64(1) == 0)])
    linkable = np.diff(single[bounds]) <= own + percent * own // -100
    ends = size_classes(int(own.max(initial=1)), percent)
    keys, owners = [], []
    for step in range(2):
        size_class = np.searchsorted(ends, own) + step
        differences = 2 * ends[size_class] * (100 - percent) // (100 + percent)
        spare = 2 + differences // 10
        parts = differences + 1 + spare
        firsts = np.concatenate([[0], np.cumsum(parts)])
        cells = firsts[:-1][texts] + (hashes >> np.uint64(16)).astype(np.int64) * parts[texts] // 2**32
        cuts = np.searchsorted(cells, np.arange(firsts[-1] + 1))
        owner = np.repeat(np.arange(len(own)), parts)
        empty = cuts[1:] == cuts[:-1]
        many = np.bincount(owner, empty, len(own)) > spare
        listed = (single[cuts[1:]] == single[cuts[:-1]]) & (~empty | many[owner]) & linkable[owner]
        place = (size_class[owner] << 32) + np.arange(firsts[-1]) - firsts[owner]
        keys.append(mix((sums[cuts[1:]] - sums[cuts[:-1]])[listed] ^ mix(place[listed].astype(np.uint64) + np.uint64(1))))
        owners.append(owner[listed])
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return np.concatenate(keys)[order].view(np.int64), np.searchsorted(owner[order], np.arange(len(own) + 1))


def _light_keys(members: np.ndarray, percent: int) -> list[dict]:
    """All subsets of the needed sizes, each as a hash that doesn't depend on order."""
    parts = [int(x) for x in mix(members + np.uint64(1))]
    whole, size = sum(parts), len(parts)
    return [{"key": int(np.int64(np.uint64((whole - sum(out) + 0x9E3779B97F4A7C15 * c) % 2**64))), "common": c}
            for c in subset_sizes(size, percent) for out in combinations(parts, size - c)]


def _nodes(tables, shingle: int, percent: int, boundary: int):
    """One row per document: set size, node, and for each new node its keys and members."""
    light_type = pa.list_(pa.struct([("key", pa.int64()), ("common", pa.int32())]))
    heavy_from = -(-percent * (boundary + 1) // 100)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            sizes, nodes = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            light, heavy, members = ([None] * len(batch) for _ in range(3))
            for words in column_words(batch.column(1), NOT_SPACE, lower=True):
                found, bounds = shingles(words, shingle)
                own = np.diff(bounds)
                sums = np.concatenate([[0], np.cumsum(mix(found + np.uint64(1)), dtype=np.uint64)]).astype(np.uint64)
                node = mix((sums[bounds[1:]] - sums[bounds[:-1]]) ^ own.astype(np.uint64)).view(np.int64)
                rows = slice(words.first, words.first + len(own))
                sizes[rows], nodes[rows] = own, node
                keys, cuts = part_keys(found, frequency_classes(tables.value, found) > 0, bounds, percent)
                for i in np.flatnonzero(own):
                    row = words.first + int(i)
                    if int(node[i]) in seen:
                        continue
                    seen.add(int(node[i]))
                    mine = found[bounds[i]:bounds[i + 1]]
                    if own[i] <= boundary:
                        light[row] = _light_keys(mine, percent)
                    if own[i] >= heavy_from and cuts[i + 1] > cuts[i]:
                        heavy[row], members[row] = keys[cuts[i]:cuts[i + 1]], mine.tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes), pa.array(nodes), pa.array(light, light_type),
                 pa.array(heavy, pa.list_(pa.int64())), pa.array(members, pa.binary())],
                ["row", "size", "node", "light", "heavy", "members"])
    return run


def _scan_lists(percent: int):
    """Exact overlaps inside each group of candidate sets; rows come sorted by group."""
    def links(nodes: list[int], sets: list[bytes]) -> Iterator[tuple[int, int]]:
        members = [np.frombuffer(s, np.uint64) for s in sets]
        sizes = np.array([len(m) for m in members])
        owner = np.repeat(np.arange(len(sizes)), sizes)
        flat = np.concatenate(members)
        order = np.argsort(flat, kind="stable")
        flat, owner = flat[order], owner[order]
        column = np.cumsum(np.concatenate([[0], flat[1:] != flat[:-1]]))
        times = np.bincount(column)
        shared = times[column] > 1
        column = (np.cumsum(times > 1) - 1)[column[shared]]
        owner = owner[shared]
        common = np.zeros((len(sizes), len(sizes)), np.float32)
        for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
            low, high = np.searchsorted(column, [start, start + COLUMNS])
            part = np.zeros((len(sizes), min(COLUMNS, int(column[high - 1]) - start + 1)), np.float32)
            part[owner[low:high], column[low:high] - start] = 1
            common += part @ part.T
        linked = 100 * common >= percent * (sizes[:, None] + sizes - common)
        np.fill_diagonal(linked, True)
        label = np.arange(len(sizes))
        while True:
            new = np.where(linked, label, len(sizes)).min(axis=1)
            new = np.minimum(new, new[new])
            if (new == label).all():
                break
            label = new
        return ((nodes[i], nodes[r]) for i, r in enumerate(label) if i != r)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush() -> pa.RecordBatch:
            found = list(links(nodes, sets)) if len(nodes) > 1 else []
            return pa.RecordBatch.from_arrays([pa.array([a for a, _ in found], pa.int64()),
                                               pa.array([b for _, b in found], pa.int64())], ["node", "hub"])
        group, nodes, sets = None, [], []
        for batch in batches:
            for *key, node, data in zip(*(batch.column(i).to_pylist() for i in range(5)), strict=True):
                if key != group:
                    yield flush()
                    group, nodes, sets = key, [], []
                nodes.append(node)
                sets.append(data)
        yield flush()
    return run


def _light_links(nodes: DataFrame, percent: int) -> DataFrame:
    """Links every set to the smallest one that lists the same subset.

    What a link needs in common grows with both sizes, so sets linked to each other through a subset
    are linked to its smallest set too.
    """
    listed = nodes.filter("light is not null").select("node", "size", F.explode("light").alias("_")).select(
        "node", "size", "_.key", "_.common").distinct()
    hubs = listed.groupBy("key").agg(F.min(F.struct("size", "node")).alias("hub"), F.max("node").alias("last"),
                                     F.min("node").alias("first")).filter("first < last")
    need = F.ceil(F.lit(percent) * (F.col("size") + F.col("hub.size")) / F.lit(100 + percent))
    return listed.join(hubs, "key").filter((F.col("node") != F.col("hub.node")) & (need <= F.col("common"))).select(
        "node", F.col("hub.node").alias("hub"))


def _heavy_links(nodes: DataFrame, percent: int) -> DataFrame:
    """Links among sets that meet in a list, thinned to those that hold each group together."""
    entries = nodes.filter("heavy is not null").select("node", F.explode("heavy").alias("key"))
    lists = entries.groupBy("key").agg(F.min("node").alias("first"), F.max("node").alias("last")).filter("first < last")
    met = connected_components(entries.join(lists, "key").select("node", "key"), "node", "key")
    blocks = met.groupBy("label").agg(F.ceil(F.count(F.lit(1)) / BLOCK_SETS).cast("int").alias("blocks"))
    sets = nodes.filter("members is not null").select("node", "members").dropDuplicates(["node"])
    placed = met.join(blocks, "label").withColumn("own", F.pmod("node", "blocks").cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    groups = placed.join(sets, "node").select(
        "label", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "node", "members")
    return groups.repartition("label", "low", "high").sortWithinPartitions("label", "low", "high").mapInArrow(
        _scan_lists(percent), "node long, hub long")


def near_copy_groups(docs: DataFrame, shingle: int = 5, percent: int = 80, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns `keep` of every document with `n_shingles`, the size of its set, and `component_id`.

    Words end at white space, A-Z counts as a-z. A set holds the distinct runs of `shingle` words; a
    shorter text has one run of all its words. Two documents are linked if their sets have at least
    `percent` of their union in common; `component_id` is the smallest doc_id that links lead to. A
    null text or one without words has an empty set and is linked with nothing. Repeated rows are
    linked like any equal texts. Shingles and sets are compared by hashes of 48 and 64 bits. Input
    columns named like a result column are replaced.
    """
    spark = docs.sparkSession
    tables = spark.sparkContext.broadcast(shingle_classes(docs, shingle))
    rows = docs.select(F.struct(F.struct(*keep).alias("kept"), F.col("doc_id").alias("id")).alias("row"), "text")
    schema = (f"row {rows.schema['row'].dataType.simpleString()}, size long, node long, "
              "light array<struct<key:bigint,common:int>>, heavy array<bigint>, members binary")
    nodes = saved(rows.mapInArrow(_nodes(tables, shingle, percent, light_boundary(percent)), schema), "near-copies")
    links = saved(_light_links(nodes, percent).unionByName(_heavy_links(nodes, percent)), "near-copy-links")
    both = links.unionByName(links.select(F.col("hub").alias("node"), "hub"))
    joined = connected_components(both, "node", "hub")
    placed = nodes.select("row", "size", "node").join(joined, "node", "left").withColumn(
        "label", F.coalesce("label", "node"))
    smallest = placed.filter("size > 0").groupBy("label").agg(F.min("row.id").alias("smallest"))
    return placed.join(smallest, (placed["label"] == smallest["label"]) & (F.col("size") > 0), "left").select(
        *[F.col("row.kept")[c].alias(c) for c in keep if c not in ("n_shingles", "component_id")],
        F.col("size").alias("n_shingles"), F.coalesce("smallest", "row.id").alias("component_id"))


def run_near_copy_groups(spark: SparkSession, source: str) -> DataFrame:
    """Groups all documents at nine tenths of shared three-word shingles."""
    return near_copy_groups(read_table(spark, source, "documents"), shingle=3, percent=90)
