"""Device profiles maintained from a stream of device loads.

The latest load per device is a streaming aggregation, ``max(struct(load_seq, ...))`` by ``stb_id``:
Spark keeps it in the checkpointed state store, partial maxima combine map-side within each
micro-batch, and a late load with a smaller ``load_seq`` cannot displace a newer one. In update mode
each micro-batch emits the devices it touched; ``foreachBatch`` writes them, normalised, to a folder
named after the batch id, overwriting it if the batch is replayed after a restart, so nothing is
lost or doubled. The profile table is the latest entry per device over the batch folders.

Every ``compact_every`` batches the current profiles are also written as ``base=<batch id>``; readers
take the newest complete base plus the batch folders after it, so a read never grows with the age of
the stream. Older folders are left in place and simply no longer read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slotcast.context import RunContext
from slotcast.plans.profiles import normalise
from slotcast.schemas import DEVICE_PROFILE_COLUMNS, SOURCE_SCHEMAS
from slotcast.session import start_with_state_partitions
from slotcast.sources.fs import exists
from slotcast.streaming.folders import complete_after, newest_complete


def load_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SOURCE_SCHEMAS["stb_info"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def latest_per_device(loads: DataFrame) -> DataFrame:
    w = loads.groupBy("stb_id").agg(
        F.max(F.struct("load_seq", "exclude_all_yn", "seg_ids", "exclude_menu_ids")).alias("_w"))
    return w.select("stb_id", "_w.exclude_all_yn", "_w.seg_ids", "_w.exclude_menu_ids", "_w.load_seq")


PROFILE_ROW_SCHEMA = ("stb_id string, exclude_all_yn string, service_day string, seg_ids array<string>, "
                      "exclude_menu_ids array<string>, load_seq bigint")


def _current_rows(spark: SparkSession, table: str, upto: int | None = None) -> DataFrame:
    # A base is rebuilt only from older bases, so a replayed batch never reads the folder it rewrites.
    base = newest_complete(spark, table, "base", upto)
    paths = [] if base is None else [f"{table}/base={base:012d}"]
    paths += [f"{table}/batch={b:012d}" for b in complete_after(spark, table, "batch", base, upto)]
    if not paths:
        return spark.createDataFrame([], PROFILE_ROW_SCHEMA)
    rows = spark.read.schema(PROFILE_ROW_SCHEMA).parquet(*paths)
    cols = [c for c in DEVICE_PROFILE_COLUMNS if c != "stb_id"]
    w = rows.groupBy("stb_id").agg(F.max(F.struct("load_seq", *cols)).alias("_w"))
    return w.select("stb_id", *[F.col(f"_w.{c}").alias(c) for c in cols], F.col("_w.load_seq").alias("load_seq"))


def compact(spark: SparkSession, table: str, upto: int) -> None:
    """Writes the current profiles through batch ``upto`` as ``base=<upto>``."""
    _current_rows(spark, table, upto).write.mode("overwrite").parquet(f"{table}/base={upto:012d}")


def start_profile_upsert(loads: DataFrame, ctx: RunContext, table: str, checkpoint: str,
                         compact_every: int = 20, state_partitions: int | None = None) -> StreamingQuery:
    spark = loads.sparkSession

    def upsert(batch: DataFrame, batch_id: int) -> None:
        (normalise(batch, ctx, keep_seq=True).write.mode("overwrite")
         .parquet(f"{table}/batch={batch_id:012d}"))
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact(spark, table, batch_id)

    writer = (latest_per_device(loads).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(upsert))
    return start_with_state_partitions(spark, state_partitions, writer.start)


def read_profile_table(spark: SparkSession, table: str) -> DataFrame:
    """The current profiles: per device, the entry with the largest ``load_seq``."""
    if not exists(spark, table):
        return spark.createDataFrame([], PROFILE_ROW_SCHEMA).select(*DEVICE_PROFILE_COLUMNS)
    return _current_rows(spark, table).select(*DEVICE_PROFILE_COLUMNS)


def upsert_until_caught_up(loads: DataFrame, ctx: RunContext, table: str, checkpoint: str,
                           compact_every: int = 20, state_partitions: int | None = None) -> DataFrame:
    q = start_profile_upsert(loads, ctx, table, checkpoint, compact_every, state_partitions)
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    return read_profile_table(loads.sparkSession, table)
