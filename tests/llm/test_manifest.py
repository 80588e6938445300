"""The manifest against trees built level by level in plain Python, on made-up rows."""

import hashlib

import pytest

from slotcast.llm.manifest import dataset_manifest, path_digest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, arrived long, leaf string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def levels(nodes):
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([sha("".join(out[-1][i:i + 2])) for i in range(0, len(out[-1]), 2)])
    return out


@pytest.fixture(scope="module")
def rows():
    out = [(i, f"s{i % 3}", ("en", "de", "é")[i % 3] if i < 60 else "en", i * 7, "täxt " * (i % 5), i * 7 + (i % 4 == 0), "x")
           for i in range(101)]
    return out + [(2**60 + 1, None, None, None, None, None, "x"), (None, "s", "zz", 1, "", 1, "x"), (7, "s", "zz", 1, "t" * 200_000, 1, "x"),
                  (7, "s", "one", 1, "same", 1, "x"), (7, "s", "one", 1, "same", 1, "x")]


@pytest.mark.parametrize("height", [1, 3, 12])
def test_proofs_equal_whole_trees(spark, rows, height):
    groups = {}
    for r in rows:
        groups.setdefault(r[2], []).append((r[0] is not None, r[0], leaf(r[:5]), leaf((*r[:3], r[5], r[4]))))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [levels([r[2] for r in sorted(groups[g], key=lambda r: (r[0], r[1] or 0, r[2]))]) for g in names]
    root = levels([t[-1][0] for t in trees])
    want = []
    for number, (name, tree) in enumerate(zip(names, trees)):
        for place, row in enumerate(sorted(groups[name], key=lambda r: (r[0], r[1] or 0, r[2]))):
            beside, folded = "", row[3]
            for level, at in [(n, place >> i) for i, n in enumerate(tree[:-1])] + [(n, number >> i) for i, n in enumerate(root[:-1])]:
                other = level[at ^ 1] if at ^ 1 < len(level) else ""
                beside, folded = beside + other, sha(other + folded if at % 2 else folded + other)
            want.append((row[1], row[2], tree[-1][0], root[-1][0], sha(beside), folded, folded == root[-1][0]))
    docs = spark.createDataFrame(rows, SCHEMA)
    got = dataset_manifest(docs, received={"n_chars": "arrived"}, levels=height).withColumn("path", path_digest("path"))
    got = got.select("doc_id", "leaf", "subroot", "root", "path", "folded_root", "verified").collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert sum(not r.verified for r in got) == 26


def test_untouched_and_empty_tables(spark, rows):
    docs = spark.createDataFrame(rows[:9], SCHEMA)
    assert all(r.verified for r in dataset_manifest(docs).collect())
    assert dataset_manifest(docs.limit(0)).count() == 0
