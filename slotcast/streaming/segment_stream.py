"""Segment sizes kept current from a stream of device loads.

Each micro-batch is reduced to the newest load per device, which combines before the shuffle, so a
device with very many loads stays cheap. Joined with the stored profiles of those devices, a newer
load gives -1 for every token that it no longer lists and +1 for every new one; an older, late load
gives nothing. Built-in functions do all of it.

Devices are stored in `devices/batch=<id>` as each batch changes them and, every `compact_every`
batches, all together in `devices/base=<id>`. The counts after a batch are `counts/batch=<id>`, made
from the counts of the batch before it, so a replayed batch rewrites the same values. The id of a
batch tells where its predecessor lies: nothing lists the folders of the stream's whole past.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slotcast.functions.lists import split_id_list
from slotcast.sources.fs import exists, list_names

COUNT_SCHEMA = "seg_token string, devices long"
DEVICE_SCHEMA = "stb_id string, load_seq long, listed array<string>"
COMPACT_EVERY = 20


def newest_loads(loads: DataFrame) -> DataFrame:
    """(stb_id, load_seq, listed) of each device's load with the largest ``load_seq``."""
    newest = loads.groupBy("stb_id").agg(F.max(F.struct("load_seq", "seg_ids")).alias("_load"))
    return newest.select("stb_id", "_load.load_seq", F.array_distinct(split_id_list(F.col("_load.seg_ids"))).alias("listed"))


def _stored(spark: SparkSession, table: str, before: int, compact_every: int) -> DataFrame:
    """The devices as they stood before batch ``before``."""
    base = before // compact_every * compact_every - 1
    paths = [f"{table}/devices/base={base:012d}"] if base >= 0 else []
    paths += [f"{table}/devices/batch={b:012d}" for b in range(base + 1, before)]
    if not paths:
        return spark.createDataFrame([], DEVICE_SCHEMA)
    rows = spark.read.schema(DEVICE_SCHEMA).parquet(*paths)
    return rows.groupBy("stb_id").agg(F.max(F.struct("load_seq", "listed")).alias("_d")).select("stb_id", "_d.*")


def token_deltas(changed: DataFrame) -> DataFrame:
    """(seg_token, devices): how the counts move when devices go from ``before`` to ``listed``."""
    before = F.coalesce("before", F.array().cast("array<string>"))

    def moves(tokens, by: int):
        return F.transform(tokens, lambda t: F.struct(t.alias("seg_token"), F.lit(by).cast("long").alias("devices")))

    both = F.concat(moves(F.array_except(before, "listed"), -1), moves(F.array_except("listed", before), 1))
    return changed.select(F.inline(both))


def _counts(spark: SparkSession, table: str, batch_id: int) -> DataFrame:
    if batch_id < 0:
        return spark.createDataFrame([], COUNT_SCHEMA)
    return spark.read.schema(COUNT_SCHEMA).parquet(f"{table}/counts/batch={batch_id:012d}")


def read_counts(spark: SparkSession, table: str) -> DataFrame:
    """The counts after the newest complete batch."""
    names = list_names(spark, f"{table}/counts") if exists(spark, f"{table}/counts") else []
    for name in sorted((n for n in names if n.startswith("batch=")), reverse=True):
        if exists(spark, f"{table}/counts/{name}/_SUCCESS"):
            return _counts(spark, table, int(name.partition("=")[2]))
    return _counts(spark, table, -1)


def start_segment_counts(loads: DataFrame, table: str, checkpoint: str,
                         compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Keeps the counts in ``table`` current. ``compact_every`` must stay the same for a table."""
    spark = loads.sparkSession

    def apply(batch: DataFrame, batch_id: int) -> None:
        stored = _stored(spark, table, batch_id, compact_every)
        old = stored.select("stb_id", F.col("load_seq").alias("old_seq"), F.col("listed").alias("before"))
        changed = newest_loads(batch).join(old, "stb_id", "left").filter("old_seq IS NULL OR load_seq > old_seq")
        changed = changed.persist()
        try:
            devices = f"{table}/devices/batch={batch_id:012d}"
            changed.select("stb_id", "load_seq", "listed").write.mode("overwrite").parquet(devices)
            counts = _counts(spark, table, batch_id - 1).unionByName(token_deltas(changed))
            counts = counts.groupBy("seg_token").agg(F.sum("devices").alias("devices")).filter("devices > 0")
            if (batch_id + 1) % compact_every == 0:
                fresh = spark.read.schema(DEVICE_SCHEMA).parquet(devices)
                kept = stored.join(fresh, "stb_id", "left_anti").unionByName(fresh)
                kept.write.mode("overwrite").parquet(f"{table}/devices/base={batch_id:012d}")
            counts.write.mode("overwrite").parquet(f"{table}/counts/batch={batch_id:012d}")
        finally:
            changed.unpersist()

    return loads.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply).start()


def count_until_caught_up(loads: DataFrame, table: str, checkpoint: str,
                          compact_every: int = COMPACT_EVERY) -> DataFrame:
    q = start_segment_counts(loads, table, checkpoint, compact_every)
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    return read_counts(loads.sparkSession, table)
