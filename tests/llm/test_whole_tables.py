"""The registered text and page queries against plain Python over whole tables."""

import base64
import hashlib
import re
from collections import Counter, defaultdict
from zlib import crc32

import pytest

from slotcast.llm.contamination import run_benchmark_matches
from slotcast.llm.mixing import run_source_mix
from slotcast.llm.quality import run_line_quality
from slotcast.llm.sharding import run_document_shards
from slotcast.llm.toxicity import run_toxicity_scores
from slotcast.llm.urls import run_url_verdicts
from slotcast.llm.warc import run_page_archive

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def table(spark, source, name):
    return spark.read.parquet(f"{source}/{name}.parquet").collect()


@pytest.fixture(params=["sf0001", "odd_dir"])
def source(request):
    return request.getfixturevalue(request.param)


def test_line_quality(spark, source):
    def expected(text):
        words = SPACED.findall(text)
        runs = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if SPACED.search(line)]
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
                len(words) < 50 or 100 * len(repeated) > 50 * len(words))

    got = Counter(tuple(r)[:7] for r in run_line_quality(spark, source).collect())
    assert got == Counter((r.doc_id, *expected(r.text or "")) for r in table(spark, source, "documents"))


def test_benchmark_matches(spark, source):
    windows = defaultdict(set)
    for item in table(spark, source, "benchmark"):
        words = PLAIN.findall(lower(item.text))
        for i in range(max(len(words) - 12, 1) if words else 0):
            windows[tuple(words[i:i + 13])].add(item.item_id)
    want = Counter()
    for doc in table(spark, source, "documents"):
        words, hit, items = PLAIN.findall(lower(doc.text)), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if found := windows.get(tuple(words[i:i + size])):
                    hit.update(range(i, i + size))
                    items |= found
        names = sorted(str(i) for i in items if i is not None)
        want[doc.doc_id, len(words), len(hit), len(names), hashlib.sha256(",".join(names).encode()).hexdigest(),
             bool(hit) and 20 * len(hit) >= len(words)] += 1
    assert Counter(map(tuple, run_benchmark_matches(spark, source).collect())) == want


def test_source_mix(spark, source):
    docs = {r.doc_id: r for r in table(spark, source, "documents")}
    rows = run_source_mix(spark, source).collect()
    assert sorted(map(tuple, run_source_mix(spark, source).collect())) == sorted(map(tuple, rows))
    sizes, taken, targets = Counter(), Counter(), {}
    for r in rows:
        own = docs[r.doc_id]
        assert r["size"] == len(SPACED.findall(own.text or "")) and 0 <= r.taken <= 2 * r["size"]
        sizes[own.source] += r["size"]
        taken[own.source] += r.taken
        targets[own.source] = r.target
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    open_sources, left, want = set(names), 1.5 * sum(sizes.values()), {}
    while full := {s for s in open_sources if left * weights[s] / sum(weights[o] for o in open_sources) > 2 * sizes[s]}:
        want |= {s: 2 * sizes[s] for s in full}
        open_sources -= full
        left -= sum(2 * sizes[s] for s in full)
    want |= {s: left * weights[s] / sum(weights[o] for o in open_sources) for s in open_sources}
    assert targets == pytest.approx(want)
    assert all(taken[s] == pytest.approx(want[s], abs=1) for s in names)


def test_document_shards(spark, source):
    rows = run_document_shards(spark, source).collect()
    docs = {r.doc_id: (r.text or "").encode() for r in table(spark, source, "documents")}
    assert {r.doc_id: (r["size"], r.text_crc32) for r in rows} == {i: (len(t) + 16, crc32(t)) for i, t in docs.items()}
    shards = defaultdict(list)
    for r in rows:
        shards[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in shards.values())
    assert sorted(shards) == list(range(40)) and max(map(len, shards.values())) - min(map(len, shards.values())) <= 1


def test_page_archive(spark, source):
    pages = [(r.page_id, (r.html or "").encode()) for r in table(spark, source, "pages")]
    latest = {}
    for page, payload in pages:
        latest[payload] = max(page, latest.get(payload, page))
    want = Counter((page, len(p), base64.b32encode(hashlib.sha1(p).digest()).decode(), *(
        ("response", None) if latest[p] == page else ("revisit", latest[p]))) for page, p in pages)
    assert Counter(map(tuple, run_page_archive(spark, source).collect())) == want


def test_url_rules(spark, source):
    rules = {("net", "/"): "block", ("example.net", "/en/"): "allow", ("example.com", "/de/"): "block", ("org", "/fr/"): "allow"}
    got = {r.page_id: r for r in run_url_verdicts(spark, source).collect()}
    for page in table(spark, source, "pages"):
        after = (page.url or "").partition("://")[2]
        host = lower(re.match(r"[^/?#]*", after)[0])
        path = re.match(r"[^/?#]*([^?#]*)", after)[1]
        fits = [(n + p, v) for (n, p), v in rules.items() if ("." + host).endswith("." + n) and path.startswith(p)]
        rule = max(fits, key=lambda f: len(f[0]), default=(None, None))
        own = got[page.page_id]
        assert (own.host, own.path, own.rule) == (host, path, rule[0]) and own.verdict in ([rule[1]] if rule[1] else ["allow", "block"])


def test_toxicity_of_held_out_documents(spark, sf001):
    # The larger tables hold enough labelled texts to learn from.
    sf001 = sf001.replace("sf0.01", "sf0.1")
    labels = {r.doc_id: r.toxic for r in table(spark, sf001, "labels")}
    rows = [r for r in run_toxicity_scores(spark, sf001).collect()]
    assert all(r.held_out == (crc32(str(r.doc_id).encode()) % 5 == 0) and r.predicted == (r.score >= 0.5) for r in rows)
    held = [(r.score, labels[r.doc_id]) for r in rows if r.held_out and labels.get(r.doc_id) is not None]
    toxic, clean = ([s for s, t in held if t == k] for k in (1, 0))
    wins = sum((a > b) + (a == b) / 2 for a in toxic for b in clean)
    assert wins > 0.85 * len(toxic) * len(clean) > 0
