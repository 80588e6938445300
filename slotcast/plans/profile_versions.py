"""The change history of device profiles: which profile each device had from which load on.

Loads are sorted by device and load number over all tasks, so the loads of one device may be cut into
several ranges; the placeholder device, a tenth of all loads, always is. Versions are first found inside a range.
What a range needs to know of the one before is its last profile and how many versions its device had by
then, one row per range. Every other device lies in one range and needs neither.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotcast.functions.lists import split_id_list
from slotcast.operators.joins import estimated_bytes
from slotcast.sources.catalog import Catalog
from slotcast.sources.scratch import written


#: Stored bytes of loads that one range takes, so that larger tables have more ranges and not larger ones.
RANGE_BYTES = 8 << 20


def range_count(stb_info: DataFrame) -> int:
    """The session's shuffle partitions, or more if the table needs them. Rows that don't come from files have no
    known size; Spark then assumes one beyond any table's."""
    usual = int(stb_info.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size = estimated_bytes(stb_info) or 0
    return max(usual, size // RANGE_BYTES) if size < 1 << 50 else usual


def profile_versions(stb_info: DataFrame) -> DataFrame:
    """One row per device and unbroken run of loads with equal profiles, numbered from 1.

    ``from_seq`` is the first load of the run and ``to_seq`` that of the device's next version, NULL for the
    current one. Equal raw texts are equal profiles once a missing opt-out flag counts as 'N'.
    """
    profile = F.struct(F.coalesce("exclude_all_yn", F.lit("N")).alias("exclude_all_yn"), "seg_ids", "exclude_menu_ids")
    order = ["stb_id", "load_seq"]
    parts = range_count(stb_info)
    sorted_loads = stb_info.select(*order, profile.alias("profile")).repartitionByRange(parts, *order).sortWithinPartitions(*order)
    loads = written(sorted_loads.withColumn("part", F.spark_partition_id()), "loads")

    by_part = Window.orderBy("part")
    ends = loads.groupBy("part").agg(
        F.max(F.struct(*order, "profile")).alias("last"), F.min("stb_id").alias("stb_id")).select(
        "part", "stb_id", F.lag("last").over(by_part).alias("before"))
    carried = ends.filter(F.col("before.stb_id") == F.col("stb_id")).select("part", "stb_id", F.col("before.profile").alias("carried"))

    inside = Window.partitionBy("stb_id", "part").orderBy("load_seq")
    known = F.coalesce(F.lag("profile").over(inside), F.col("carried"))
    marked = loads.repartition(parts, "stb_id", "part").join(F.broadcast(carried), ["part", "stb_id"], "left").withColumn(
        "starts", (~F.col("profile").eqNullSafe(known)).cast("int"))
    runs = written(marked.withColumn("run", F.sum("starts").over(inside)).groupBy("stb_id", "part", "run").agg(
        F.min("load_seq").alias("from_seq"), F.count(F.lit(1)).alias("loads"), F.first("profile").alias("profile")), "runs")

    cut = runs.join(F.broadcast(carried.select("stb_id").distinct()), "stb_id", "left_semi")
    earlier = Window.partitionBy("stb_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    passed = cut.groupBy("stb_id", "part").agg(F.max("run").alias("runs")).select(
        "stb_id", "part", F.coalesce(F.sum("runs").over(earlier), F.lit(0)).alias("passed"))
    number = (F.col("run") + F.coalesce("passed", F.lit(0))).cast("int")
    versions = runs.join(F.broadcast(passed), ["stb_id", "part"], "left").groupBy("stb_id", number.alias("version")).agg(
        F.min("from_seq").alias("from_seq"), F.sum("loads").alias("loads"), F.first("profile").alias("profile"))
    following = versions.select("stb_id", (F.col("version") - 1).alias("version"), F.col("from_seq").alias("to_seq"))
    return versions.join(following, ["stb_id", "version"], "left").select(
        "stb_id", "version", "from_seq", "to_seq", "loads", "profile.exclude_all_yn",
        split_id_list(F.col("profile.seg_ids")).alias("seg_ids"),
        split_id_list(F.col("profile.exclude_menu_ids")).alias("exclude_menu_ids"))


def run_device_profile_versions(spark: SparkSession, source: str) -> DataFrame:
    return profile_versions(Catalog(spark, source)["stb_info"])
