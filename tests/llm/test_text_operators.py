"""Text operators against brute force on small rows. All texts are made up for the tests."""

import random
import re
from math import log

import numpy as np
import pyarrow as pa
import pytest

from slotcast.llm import near_copies, repeats
from slotcast.llm.contamination import benchmark_matches
from slotcast.llm.mixing import mix_sources
from slotcast.llm.near_copies import near_copy_groups
from slotcast.llm.quality import clean_lines
from slotcast.llm.repeats import remove_repeats
from slotcast.llm.sharding import interleave_shards
from slotcast.llm.words import NOT_SPACE, column_words, shingles

SCHEMA = "doc_id long, text string, source string, size string, component_id string"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, None if i % 5 == 0 else f"s{i % 3}", "x", "y") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    words = [f"w{i}é" for i in range(400)]
    base = [" ".join(rng.choices(words, k=n)) for n in (3, 9, 10, 30, 60, 200, 400)]
    near = []
    for text in base:
        for edits in (1, 2, 6):
            own = text.split()
            for _ in range(edits):
                own[rng.randrange(len(own))] = rng.choice(words)
            near.append(" ".join(own))
        near.append(text + " " + rng.choice(words))
    return base + near + [base[5], base[5].upper(), None, "", " \n", "one", "one", base[6] + "\n" + base[6], "ab " * 5000]


def sets_of(texts, size):
    out = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        out.append({tuple(w[i:i + size]) for i in range(max(len(w) - size + 1, 1))} if w else set())
    return out


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80), (1, 60)])
def test_near_copy_groups_equal_all_pairs(spark, texts, size, percent):
    sets = sets_of(texts, size)
    group = list(range(len(sets)))
    for _ in sets:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= percent * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    got = near_copy_groups(documents(spark, texts), size, percent).collect()
    assert sorted(map(tuple, got)) == [(i, len(s), group[i]) for i, s in enumerate(sets)]


@pytest.mark.parametrize("percent", [80, 90])
def test_only_sets_that_are_much_alike_meet_in_lists(percent):
    rng = np.random.default_rng(3)
    base = rng.choice(2**47, 300, replace=False).astype(np.uint64)

    def lists(kept):
        other = np.concatenate([base[:kept], rng.choice(2**47, 300 - kept, replace=False).astype(np.uint64) + np.uint64(2**47)])
        found = np.concatenate([np.sort(base), np.sort(other)])
        keys, cuts = near_copies.part_keys(found, np.ones(600, bool), np.array([0, 300, 600]), percent)
        return set(keys[:cuts[1]].tolist()) & set(keys[cuts[1]:].tolist())

    assert all(lists(-(-300 * 2 * percent // (100 + percent))) for _ in range(50))
    assert sum(bool(lists(30)) for _ in range(50)) < 25


def test_larger_texts_get_more_cells_for_their_shingles(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "SEEN_BITS", (14, 32))
    monkeypatch.setattr(near_copies, "CELL_BITS", 14)
    once = [" ".join(f"w{i}x{k}" for k in range(3000)) for i in range(60)]
    twice = [" ".join(f"v{i}x{k}" for k in range(3000)) for i in range(20)]
    tables = near_copies.shingle_classes(documents(spark, once + twice * 2 + ["a b c"] * 40), 1)

    def classes(texts):
        return np.concatenate([near_copies.frequency_classes(tables, shingles(w, 1)[0])
                               for w in column_words(pa.array(texts), NOT_SPACE)])

    assert (classes(once) == 0).mean() > 0.3
    assert (classes(twice) > 0).all()
    assert (classes(["a b c"]) == 5).all()


@pytest.mark.parametrize("keep_first,length", [(True, 40), (False, 40), (True, 400), (False, 400)])
def test_repeats_equal_every_substring(spark, texts, keep_first, length, monkeypatch):
    monkeypatch.setattr(repeats, "OFTEN", 3)
    raw = [(t or "").encode() for t in texts]
    first, count = {}, {}
    for i, b in enumerate(raw):
        for s in range(len(b) - length + 1):
            first.setdefault(b[s:s + length], (i, s))
            count[b[s:s + length]] = count.get(b[s:s + length], 0) + 1
    want = {}
    for i, b in enumerate(raw):
        gone = set()
        for s in range(len(b) - length + 1):
            if count[b[s:s + length]] > 1 and not (keep_first and first[b[s:s + length]] == (i, s)):
                gone.update(range(s, s + length))
        want[i] = bytes(x for k, x in enumerate(b) if k not in gone)
    got = {r.doc_id: bytes(r.kept) for r in remove_repeats(documents(spark, texts), length, keep_first).collect()}
    assert got == want


def test_large_groups_of_strings_are_sorted_in_ranges(monkeypatch):
    monkeypatch.setattr(repeats, "ANCHOR_BYTES", 200)
    rng = np.random.default_rng(1)
    shared = rng.integers(97, 100, 60, np.uint8).tobytes()
    texts = [rng.integers(97, 100, n, np.uint8).tobytes() + shared[k:k + 50] for n, k in zip(range(3, 60), range(57))]
    data, offsets = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])

    def groups(size):
        monkeypatch.setattr(repeats, "GROUP_BYTES", size)
        out, largest = {}, 0
        for number, (keys, starts) in enumerate(repeats.string_keys(data, offsets, 40)):
            largest = max(largest, len(starts))
            for key, start in zip(keys.tolist(), starts.tolist()):
                out.setdefault((number, key), set()).add(start)
        return sorted(map(sorted, out.values())), largest

    (whole, most), (ranges, fewer) = groups(1 << 20), groups(500)
    assert ranges == whole and fewer < most / 2 and max(map(len, whole)) > 1


def test_benchmark_matches_by_hand(spark):
    item = " ".join(f"q{i}" for i in range(20))
    docs = documents(spark, [f"x, {item.upper()}! y", "q0 q1 q2", "it is SHORT one here", None, ""])
    items = spark.createDataFrame([(7, item), (7, item), (10, "short-one"), (11, None), (None, "here")], "item_id long, text string")
    for block_bytes in (1 << 20, 40):
        got = {r.doc_id: r for r in benchmark_matches(docs, items, block_bytes=block_bytes).collect()}
        assert [(got[i].n_words, got[i].n_hit, list(got[i]["items"]), got[i].contaminated) for i in range(5)] == [
            (22, 20, ["7"], True), (3, 0, [], False), (5, 3, ["10"], True), (0, 0, [], False), (0, 0, [], False)]


def test_quality_counts_and_verdicts(spark):
    rng = random.Random(1)
    prose = "\n".join(" ".join(f"word{rng.randrange(10**6)}" for _ in range(9)) + "." for _ in range(12))
    menu = " | ".join(f"Entry{i}" for i in range(80))
    got = {r.doc_id: r for r in clean_lines(documents(spark, [
        prose, menu, "a b c a b c", None, "", prose + "\nAll rights reserved.", "x\nx\n\n\n$ # x"])).collect()}
    assert [got[i].kept for i in range(7)] == [True, False, False, False, False, True, False]
    assert (got[2].n_words, got[2].n_repeat_words) == (6, 6)
    assert (got[6].n_dup_lines, got[6].n_symbols, got[6].word_chars) == (1, 2, 5)
    assert "rights" not in got[5].clean_text


def test_mix_and_shards(spark, texts):
    docs = documents(spark, texts)
    mix = mix_sources(docs).collect()
    assert len(mix) == len(texts) and all(0 <= r.taken <= 2 * r["size"] for r in mix)
    for source in {r.source for r in mix}:
        own = [r for r in mix if r.source == source]
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, abs=1)
    assert sum(r.taken for r in mix) == pytest.approx(1.5 * sum(r["size"] for r in mix), abs=4)
    shards = interleave_shards(docs, 4).collect()
    slots = {k: sorted(r.slot for r in shards if r.shard == k) for k in range(4)}
    assert all(s == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
