"""Policy rows kept current while slot changes arrive as a stream.

Each micro-batch is expanded exactly as in the batch job and written to `rows/batch=<id>`, followed by
the ids of all its slots, active or not, in `slots/batch=<id>`. A slot's current rows are those of the
newest batch that names it, so a changed slot replaces its rows and a slot that is no longer active
loses them. A replayed batch overwrites its own folders: a restart neither loses nor doubles rows.
Every `compact_every` batches the current state is also written under the batch's id to `base_rows`
and `base_slots`; readers start there, so a read does not grow with the age of the stream.

Slots that arrive twice in one micro-batch count as their newest file has them, and of files written at the
same moment as the one whose name comes last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slotcast.context import RunContext
from slotcast.plans.policy import expand, select_policy_columns, stamped_active
from slotcast.schemas import POLICY_ROW_SCHEMA, SOURCE_SCHEMAS
from slotcast.sources.catalog import Catalog
from slotcast.streaming.folders import complete_after, newest_complete

ARRIVED = "_arrived"


def slot_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Slot rows arriving as Parquet files in ``folder`` (declared schema), with their file's time."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS["slot"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    arrived = F.struct("_metadata.file_modification_time", "_metadata.file_path")
    return reader.parquet(folder).select("*", arrived.alias(ARRIVED))


def _current(spark: SparkSession, table: str, upto: int | None = None) -> tuple[DataFrame, DataFrame]:
    """The newest rows and the known slots, each with the ``batch`` they come from.

    A batch counts once its slot list, written last, is complete.
    """
    base = newest_complete(spark, f"{table}/base_slots", "batch", upto)
    parts = [] if base is None else [("base_", base)]
    parts += [("", b) for b in complete_after(spark, f"{table}/slots", "batch", base, upto)]

    def read(kind: str, schema) -> DataFrame:
        out = spark.createDataFrame([], schema).withColumn("batch", F.lit(0).cast("long"))
        for prefix in ("base_", ""):
            paths = [f"{table}/{prefix}{kind}/batch={b:012d}" for p, b in parts if p == prefix]
            if paths:
                found = spark.read.schema(schema).option("basePath", f"{table}/{prefix}{kind}").parquet(*paths)
                out = out.unionByName(found.withColumn("batch", F.col("batch").cast("long")))
        return out

    slots = read("slots", "slot_id bigint").groupBy("slot_id").agg(F.max("batch").alias("batch"))
    return read("rows", POLICY_ROW_SCHEMA).join(slots, ["slot_id", "batch"], "left_semi"), slots


def _write(rows: DataFrame, slots: DataFrame, table: str, prefix: str, batch_id: int) -> None:
    rows.write.mode("overwrite").parquet(f"{table}/{prefix}rows/batch={batch_id:012d}")
    slots.select("slot_id").write.mode("overwrite").parquet(f"{table}/{prefix}slots/batch={batch_id:012d}")


def start_policy_refresh(cat: Catalog, slots: DataFrame, ctx: RunContext, sink: str, checkpoint: str,
                         compact_every: int = 20) -> StreamingQuery:
    """Keeps the policy rows in ``sink`` current from ``slots``, a stream made by ``slot_stream``."""
    newest = F.rank().over(Window.partitionBy("slot_id").orderBy(F.col(ARRIVED).desc()))

    def refresh(batch: DataFrame, batch_id: int) -> None:
        latest = batch.withColumn("_rank", newest).filter("_rank = 1").drop("_rank", ARRIVED)
        rows = select_policy_columns(expand(cat, stamped_active(latest, ctx), ctx.stb_ver))
        _write(rows, latest.select("slot_id").distinct(), sink, "", batch_id)
        if (batch_id + 1) % compact_every == 0:
            kept, known = _current(cat.spark, sink, batch_id)
            _write(kept.drop("batch"), known, sink, "base_", batch_id)

    return slots.writeStream.option("checkpointLocation", checkpoint).foreachBatch(refresh).start()


def read_policy_refresh(spark: SparkSession, sink: str) -> DataFrame:
    """The current policy rows."""
    return _current(spark, sink)[0].select(*POLICY_ROW_SCHEMA.fieldNames())


def refresh_until_caught_up(cat: Catalog, slots: DataFrame, ctx: RunContext, sink: str, checkpoint: str) -> DataFrame:
    """Runs the refresh until every available slot file is processed, then stops it."""
    q = start_policy_refresh(cat, slots, ctx, sink, checkpoint)
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    return read_policy_refresh(cat.spark, sink)
