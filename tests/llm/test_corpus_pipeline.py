"""Pipeline stages on small rows. All texts are made up for the tests."""

from zlib import crc32
from slotcast.llm.sharding import run_document_shards

SCHEMA = "doc_id long, text string, source string"


def words(name, n=40):
    return " ".join(f"{name}{i}" for i in range(n))


def test_sizes_and_checksums_come_from_the_shards(spark, scratch):
    texts = ["one", "é two", "", None]
    spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    result = run_document_shards(spark, scratch, shards=2)
    assert all("/shard=" in f for f in result.inputFiles())
    stored = [(t or "").encode() for t in texts]
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in result.collect()) == [
        (i, len(t) + 16, crc32(t)) for i, t in enumerate(stored)]


CLASHING = "doc_id long, text string, source string, n_words string, kept string, items int, row_key int, time int, n_chars long"


def clashing(texts):
    return [(i, t, f"s{i % 2}", "own", "mine", i, i, i, len(t or "")) for i, t in enumerate(texts)]
