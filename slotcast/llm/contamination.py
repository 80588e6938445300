"""Finds benchmark passages in training documents with suffix arrays over the documents' words.

Each batch of documents is a shard with a suffix array of its own: places in the text, sorted by the
words that follow them. Every suffix of every benchmark item is looked up in it by binary search, which
gives all places of a verbatim match. Places followed by words that no item has are left out of the
array, since nothing can match there. Items reach the tasks in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.llm.tables import read_table, saved
from slotcast.llm.words import ALPHANUMERIC, column_words

WINDOW = 13
#: Benchmark text sent to the tasks at once; a larger benchmark takes one pass per block.
BLOCK_BYTES = 32 << 20


class ItemSuffixes:
    """The first `window` words at every place of every item, as sorted keys with their items."""

    def __init__(self, ids: list[str | None], texts: list[str | None], window: int):
        self.window, keys, lengths, items = window, [], [], []
        parts = list(column_words(pa.array(texts, pa.string()), ALPHANUMERIC, lower=True))
        words = np.concatenate([p.hashes for p in parts]) if parts else np.empty(0, np.uint64)
        self.vocabulary = np.unique(words)
        for part in parts:
            ranks = np.searchsorted(self.vocabulary, part.hashes).astype(np.uint32) + 1
            for k in range(len(part.bounds) - 1):
                own = ranks[part.bounds[k]:part.bounds[k + 1]]
                size = min(len(own), window)
                for start in range(len(own) - size + 1 if size else 0):
                    key = np.zeros(window, np.uint32)
                    key[:size] = own[start:start + size]
                    keys.append(key)
                    lengths.append(size)
                    items.append(part.first + k)
        self.ids = np.array(ids, dtype=object)
        self.keys = np.array(keys, np.uint32).reshape(-1, window)
        self.lengths, self.items = np.array(lengths, np.int64), np.array(items, np.int64)
        self.shortest = int(self.lengths.min()) if len(lengths) else window

    def matches(self, hashes: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Place, length and item of every match; `left[i]` words of the same text start at word i."""
        none = np.empty(0, np.int64)
        if not len(self.keys) or not len(hashes):
            return none, none, none
        found = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = self.vocabulary[found] == hashes
        unknown = np.concatenate([[0], np.cumsum(~known)])
        last = np.arange(len(hashes)) + self.shortest
        places = np.flatnonzero((left >= self.shortest) & (unknown[np.minimum(last, len(hashes))] == unknown[:-1]))
        if not len(places):
            return none, none, none
        at = places[:, None] + np.arange(self.window)
        inside = np.arange(self.window) < left[places][:, None]
        at = np.minimum(at, len(hashes) - 1)
        suffixes = np.where(inside & known[at], found[at] + 1, 0).astype(np.uint32)
        text = _sortable(suffixes)
        order = np.argsort(text, kind="stable")
        text, places = text[order], places[order]
        beyond = np.where(np.arange(self.window) < self.lengths[:, None], self.keys, np.uint32(2**32 - 1))
        low = np.searchsorted(text, _sortable(self.keys), side="left")
        high = np.searchsorted(text, _sortable(beyond), side="right")
        times = high - low
        rows = np.repeat(np.arange(len(times)), times)
        offset = np.arange(len(rows)) - np.repeat(np.cumsum(times) - times, times)
        return places[low[rows] + offset], self.lengths[rows], self.items[rows]


def _sortable(words: np.ndarray) -> np.ndarray:
    """Rows of word numbers as byte strings that sort in the order of the words."""
    return np.ascontiguousarray(words.astype(">u4")).view(f"S{4 * words.shape[1]}").ravel()


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        else:
            out.append((start, end))
    return out


def _marker(block, window: int):
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        suffixes = block.value
        for batch in batches:
            names = batch.schema.names
            counts = np.zeros(len(batch), np.int64)
            spans, items = batch.column(names.index("spans")).to_pylist(), batch.column(names.index("items")).to_pylist()
            for part in column_words(batch.column(names.index("text")), ALPHANUMERIC, lower=True):
                sizes = np.diff(part.bounds)
                counts[part.first:part.first + len(sizes)] = sizes
                texts = np.repeat(np.arange(len(sizes)), sizes)
                places, lengths, found = suffixes.matches(
                    part.hashes, part.bounds[1:][texts] - np.arange(len(part.hashes)))
                own = texts[places]
                for text in np.unique(own):
                    here, row = own == text, part.first + int(text)
                    starts = places[here] - part.bounds[text]
                    spans[row] = _merged([(s["start"], s["end"]) for s in spans[row]] + list(
                        {(int(s), int(s + n)) for s, n in zip(starts, lengths[here], strict=True)}))
                    spans[row] = [{"start": s, "end": e} for s, e in spans[row]]
                    ids = {suffixes.ids[i] for i in np.unique(found[here])} - {None}
                    items[row] = sorted(ids.union(items[row]))
            place = pa.struct([("start", pa.int64()), ("end", pa.int64())])
            new = {"n_words": pa.array(counts), "spans": pa.array(spans, pa.list_(place)),
                   "items": pa.array(items, pa.list_(pa.string()))}
            yield pa.RecordBatch.from_arrays([new.get(n, batch.column(i)) for i, n in enumerate(names)], names)
    return mark


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, keep: tuple[str, ...] = ("doc_id",),
                      block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Columns `keep` of every document, with its verbatim matches with benchmark items.

    Words are runs of ASCII letters and digits and of characters beyond ASCII, A-Z read as a-z. A match
    covers `window` consecutive words of an item, or all words of a shorter one. `n_words` counts the
    document's words, `spans` are the longest matched stretches (first word, word after the last),
    `n_hit` the words in them, `items` the ids of the matching items in order. `contaminated` is true
    if at least one in twenty words is in a match. Null and empty texts have no words and match
    nothing; an item without an id marks words but isn't listed. Repeated documents are judged alike,
    repeated items count once. Input columns named like a result column are replaced.
    """
    spark = docs.sparkSession
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size // block_bytes) + 1
    marked = docs.select(
        F.struct(*keep).alias("row"), "text", F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<struct<start:bigint,end:bigint>>").alias("spans"),
        F.array().cast("array<string>").alias("items"))
    for k in range(blocks):
        part = benchmark.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k).select(
            F.col("item_id").cast("string"), "text").distinct().collect()
        index = spark.sparkContext.broadcast(ItemSuffixes([r[0] for r in part], [r[1] for r in part], window))
        marked = marked.mapInArrow(_marker(index, window), marked.schema)
        if k < blocks - 1:
            marked = saved(marked, "matches")
    results: dict[str, Column] = {
        "n_words": F.col("n_words"),
        "n_hit": F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]),
        "spans": F.col("spans"), "items": F.col("items")}
    return marked.select(*[F.col("row")[c].alias(c) for c in keep if c not in {*results, "contaminated"}],
                         *[c.alias(n) for n, c in results.items()]).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def run_benchmark_matches(spark: SparkSession, source: str) -> DataFrame:
    """Matches of all documents with all benchmark items; the matching ids come as a digest."""
    return benchmark_matches(read_table(spark, source, "documents"), read_table(spark, source, "benchmark")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")
