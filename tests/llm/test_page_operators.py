"""Page operators on small rows. All addresses and pages are made up for the tests."""

import base64
import hashlib

from slotcast.llm.urls import judge_urls
from slotcast.llm.warc import read_page_records, read_records, write_archive


def test_archive_round_trip(spark, scratch):
    rows = [(1, "http://a/1", "same é"), (2, None, "same é"), (3, "http://a/3\r\nX: y", None), (4, "u WARC-Type: revisit", ""), (5, "u?WARC-Type: revisit", "own"),
            (5, "u", "own")]
    write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch}/a")
    got = read_page_records(spark, f"{scratch}/a").collect()
    digest = lambda t: base64.b32encode(hashlib.sha1(t.encode()).digest()).decode()
    assert sorted(map(tuple, got), key=str) == sorted([
        (1, 7, digest("same é"), "revisit", 2), (2, 7, digest("same é"), "response", None),
        (3, 0, digest(""), "revisit", 4), (4, 0, digest(""), "response", None),
        (5, 3, digest("own"), "response", None), (5, 3, digest("own"), "response", None)], key=str)
    assert spark.read.parquet(f"{scratch}/a/payloads").count() == 3
    for r in read_records(spark, f"{scratch}/a").collect():
        head, _, block = bytes(r.record).partition(b"\r\n\r\n")
        size = int(head.split(b"\r\nContent-Length: ")[1].split(b"\r\n")[0])
        assert (b"own" in block) == (b"page:5>" in head.split(b"Refers")[0])
        assert len(block) == size + 4 and block.endswith(b"\r\n\r\n")


def test_rules_and_trees(spark):
    urls = ["https://WWW.Example.NET/en/x", "http://a.net/", "http://a.net", "x", None, "http://b.org/fr/?q=/de/", "http://notnet/"]
    many = [f"http://h{i % 7}.example.net/{'en' if i % 2 else 'de'}/{i}" for i in range(200)]
    pages = spark.createDataFrame(list(enumerate(urls + many)), "page_id long, url string")
    got = {r.page_id: r for r in judge_urls(pages, trees=3).collect()}
    assert [(got[i].host, got[i].path, got[i].rule) for i in range(7)] == [
        ("www.example.net", "/en/x", "example.net/en/"), ("a.net", "/", "net/"), ("a.net", "", None), ("", "", None),
        ("", "", None), ("b.org", "/fr/", "org/fr/"), ("notnet", "/", None)]
    assert {r.verdict for r in got.values()} == {"allow", "block"} and len(got) == 207
    learned = [r for r in got.values() if r.page_id >= 7]
    assert sum((r.block_score >= 0.5) == (r.verdict == "block") for r in learned) >= 190
    assert judge_urls(pages.limit(0)).count() == 0
