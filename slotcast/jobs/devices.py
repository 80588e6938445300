"""The device-profile job: build every profile, write a keyed version, publish it, merge new loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.context import DEVICE_SNAPSHOT_NAME, RunContext
from slotcast.plans.profiles import device_profiles, split_point
from slotcast.schemas import DEVICE_PROFILE_COLUMNS
from slotcast.session import work_dir
from slotcast.sources import snapshots
from slotcast.sources.catalog import Catalog


def device_profile_snapshot(spark: SparkSession, stb_info: DataFrame, ctx: RunContext, root: str,
                            name: str = DEVICE_SNAPSHOT_NAME, publish: bool = True) -> DataFrame:
    """Reads every load (Parquet splits are scanned in parallel), writes one record per ``stb_id``
    (latest load wins) as version ``name-<stamp>``, publishes it only after a complete write when
    asked, and returns the profiles read back from the new version."""
    profiles = device_profiles(stb_info, ctx, keep_seq=True)
    version = snapshots.write_keyed_version(spark, profiles, "stb_id", "load_seq", root, name, ctx.version_stamp)
    if publish:
        snapshots.publish(spark, root, version)
    return snapshots.read_version(spark, version.path).select(*DEVICE_PROFILE_COLUMNS)


def run_device_profile_snapshot(spark: SparkSession, source: str, as_of=None, name: str = DEVICE_SNAPSHOT_NAME,
                                publish: bool = True, root: str | None = None) -> DataFrame:
    cat = Catalog(spark, source, validate=True)
    return device_profile_snapshot(spark, cat["stb_info"], RunContext.of(as_of), root or work_dir(spark, "devices"),
                                   name, publish)


def run_device_profile_restart(spark: SparkSession, source: str, as_of=None, name: str = DEVICE_SNAPSHOT_NAME,
                               root: str | None = None) -> DataFrame:
    """A load stopped after writing but before publishing, then run again with the same parameters;
    returns what the stable name reads afterwards."""
    cat, ctx = Catalog(spark, source), RunContext.of(as_of)
    root = root or work_dir(spark, "devices-restart")
    device_profile_snapshot(spark, cat["stb_info"], ctx, root, name, publish=False)
    device_profile_snapshot(spark, cat["stb_info"], ctx, root, name, publish=True)
    return snapshots.read_alias(spark, root, name).select(*DEVICE_PROFILE_COLUMNS)


def merge_profiles(existing: DataFrame, batch: DataFrame, ctx: RunContext) -> DataFrame:
    """Upserts raw device loads ``batch`` into a profile table ``existing`` (with ``load_seq``) by
    ``stb_id``: a stored profile is replaced only by a batch row with a larger ``load_seq``; new ids are
    inserted; nothing is deleted. Merging the same batch twice changes nothing.

    One aggregation over the union: map-side partial maxima keep a hot id to one row per task.
    """
    cols = ["exclude_all_yn", "service_day", "seg_ids", "exclude_menu_ids"]
    fresh = device_profiles(batch, ctx, keep_seq=True)
    both = existing.select("stb_id", "load_seq", *cols).unionByName(fresh.select("stb_id", "load_seq", *cols))
    w = both.groupBy("stb_id").agg(F.max(F.struct("load_seq", *cols)).alias("_w"))
    return w.select("stb_id", *[F.col(f"_w.{c}").alias(c) for c in cols], F.col("_w.load_seq").alias("load_seq"))


def run_device_profile_merge(spark: SparkSession, source: str, as_of=None, split=None) -> DataFrame:
    stb = Catalog(spark, source)["stb_info"]
    ctx = RunContext.of(as_of)
    cut = split_point(stb, split)
    existing = device_profiles(stb.filter(F.col("load_seq") < cut), ctx, keep_seq=True)
    return merge_profiles(existing, stb.filter(F.col("load_seq") >= cut), ctx)

