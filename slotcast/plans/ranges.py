"""Queries over a range of days: each date is run as ``as_of = date at time of day``, day 0.

The slot table is scanned once; every slot is tested against the range's dates in-row and
exploded only over the dates on which it is active (see ``schedule.active_dates``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.context import DateRange
from slotcast.operators import schedule, targeting
from slotcast.operators.joins import small
from slotcast.sources.catalog import Catalog


def _range(first, last, time_of_day) -> DateRange:
    return DateRange.of(first, last, time_of_day)


def run_slot_active_days(spark: SparkSession, source: str, first=None, last=None, time_of_day=None) -> DataFrame:
    a = schedule.active_dates(Catalog(spark, source)["slot"], _range(first, last, time_of_day))
    return a.groupBy("slot_id").agg(F.count(F.lit(1)).cast("int").alias("days"),
                                    F.min("save_date").alias("first_date"), F.max("save_date").alias("last_date"))


def run_exposure_daily_load(spark: SparkSession, source: str, first=None, last=None, time_of_day=None) -> DataFrame:
    """Per date and placement (NULL is one): active slots, distinct positions used, allowed count."""
    a = schedule.active_dates(Catalog(spark, source)["slot"], _range(first, last, time_of_day))
    return a.groupBy("save_date", "exposure_id").agg(
        F.count(F.lit(1)).alias("active_slots"), F.count_distinct("slot_idx").alias("positions"),
        F.max("set_slot_cnt").alias("capacity"))


def per_slot_volume(cat: Catalog) -> DataFrame:
    """Per slot: its segment link rows, group link rows and the policy rows it expands to on any day
    it is active (active-segment links x device-model rows, at least one model row per slot)."""
    live = small(targeting.active_segments(cat["seg"]).select("seg_id", F.lit(1).alias("_live")))
    seg = cat["slot_seg"].join(live, "seg_id", "left").groupBy("slot_id").agg(
        F.count(F.lit(1)).alias("segment_links"), F.count("_live").alias("_live_links"))
    models = small(cat["stb_model"].groupBy("stb_type").agg(F.count(F.lit(1)).alias("_m")))
    grp = cat["slot_stb_model"].join(models, "stb_type", "left").groupBy("slot_id").agg(
        F.count(F.lit(1)).alias("model_links"), F.sum(F.coalesce(F.col("_m"), F.lit(1))).alias("_model_rows"))
    return seg.join(grp, "slot_id", "full")


def run_active_slot_daily_counts(spark: SparkSession, source: str, first=None, last=None,
                                 time_of_day=None) -> DataFrame:
    """Daily run volume per date of the range, zeros included: active slots, history link rows and
    policy rows. Policy rows are counted from per-slot fan-out sizes, without materialising them."""
    cat = Catalog(spark, source)
    dates = _range(first, last, time_of_day)
    a = schedule.active_dates(cat["slot"], dates).select("slot_id", "save_date")
    v = per_slot_volume(cat)
    j = a.join(v, "slot_id", "left")
    policy = F.coalesce(F.col("_live_links"), F.lit(0)) * F.coalesce(F.col("_model_rows"), F.lit(1))
    daily = j.groupBy("save_date").agg(
        F.count(F.lit(1)).alias("active_slots"),
        F.sum(F.coalesce(F.col("segment_links"), F.lit(0))).alias("segment_links"),
        F.sum(F.coalesce(F.col("model_links"), F.lit(0))).alias("model_links"),
        F.sum(policy).alias("policy_rows"))
    days = spark.createDataFrame([(d,) for d in dates.d8_list()], "save_date string")
    out = days.join(daily, "save_date", "left")
    return out.select("save_date", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                     for c in ["active_slots", "segment_links", "model_links", "policy_rows"]])
