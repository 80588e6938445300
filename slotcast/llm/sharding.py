"""Cuts a corpus into shards of equal row counts that all hold the same mixture of sources.

Rows are shuffled within their source by a seeded hash and ranked. Sorting all rows by their rank as a
fraction of the source's rows interleaves the sources in proportion, so each contiguous cut of that
order has every source in its share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotcast.llm.ranking import group_ids, random_position, running_total
from slotcast.llm.tables import read_table, saved, unused_name, with_row_key
from slotcast.session import setting, work_dir


def interleave_shards(docs: DataFrame, shards: int, seed: int = 0, keep: tuple[str, ...] = ("doc_id",),
                      shuffle_by: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns `keep` of every row with its `shard` (0 to shards - 1) and `slot` (0, 1, ... in the shard).

    Row counts of two shards differ by one at most. Null is a source of its own; null and empty texts
    count like others. Repeated rows each get a place of their own. With fewer rows than shards, some
    shards stay empty; an empty table gives an empty result. An input column named `shard` or `slot`
    is replaced. Rows are shuffled by the columns `shuffle_by`.
    """
    rows = saved(docs.select(
        F.struct(*keep).alias("row"), F.col("source").alias("of"), F.col("doc_id").alias("id"),
        random_position(seed, *map(F.col, shuffle_by)).alias("position")), "shards")
    total = rows.count()
    sources = group_ids(rows, "of").withColumnRenamed("of", "_of")
    rows = rows.join(sources, F.col("of").eqNullSafe(F.col("_of"))).drop("_of", "of")
    ranked = running_total(rows, "group", F.col("group_rows"), "position", ["id"], F.lit(1), "rank")
    fractions = ranked.withColumn("fraction", (F.col("rank") + 0.5) / F.col("group_rows")).withColumn("all", F.lit(0))
    placed = running_total(fractions, "all", F.lit(total), "fraction", ["group", "rank"], F.lit(1), "place")
    shard = F.expr(f"place * {shards}L div {max(total, 1)}L")
    return placed.withColumn("shard", shard.cast("int")).withColumn(
        "slot", (F.col("place") - F.expr(f"(shard * {total}L + {shards - 1}L) div {shards}L")).cast("long")
    ).select(*[F.col("row")[c].alias(c) for c in keep if c not in ("shard", "slot")], "shard", "slot")


def stored_shards(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Writes whole rows of `docs` into shards in the session's work folder; returns them as read from there.

    Places are worked out on row keys alone. Texts move once: a row's random position, known before, tells
    nearly its place in the order of all rows, so rows and places that belong to one shard meet in the
    tasks that write it. Every file holds its rows in the order of their slots. An input column named
    `shard` or `slot` is replaced.
    """
    spark = docs.sparkSession
    rows = docs.drop("shard", "slot")
    key, stretch = unused_name(rows, "row_key"), unused_name(rows, "stretch")
    keyed = with_row_key(rows, key)
    by = ("doc_id", key)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    stretches = shards * max(1, tasks // shards)
    near = F.floor(random_position(seed, *map(F.col, by)) * stretches).cast("int").alias(stretch)
    places = saved(interleave_shards(keyed, shards, seed, keep=by, shuffle_by=by).select(key, near, "shard", "slot"), "places")
    path = work_dir(spark, "sharded")
    with setting(spark, "spark.sql.requireAllClusterKeysForCoPartition", "false"):
        placed = keyed.select("*", near).repartition(stretch).join(places.repartition(stretch), [stretch, key])
        placed.drop(stretch, key).sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    schema = T.StructType([*rows.schema.fields, T.StructField("shard", T.IntegerType()), T.StructField("slot", T.LongType())])
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def run_document_shards(spark: SparkSession, source: str, shards: int = 40) -> DataFrame:
    """Puts all documents into shards; their stored size (text bytes and 16 more) and checksum are read from there."""
    text = F.coalesce("text", F.lit(""))
    stored = stored_shards(read_table(spark, source, "documents").select("doc_id", "source", "text"), shards)
    return stored.select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
