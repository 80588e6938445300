"""Slot-level queries: activity, targeting, rendered text, extra information and usage reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.context import RunContext
from slotcast.functions.jsonish import ext_info_text, json_validity, parse_json_strict
from slotcast.functions.text import PLACEHOLDER_MARK, decode_string_list, render_text
from slotcast.functions.timestamps import compact_seconds, is_compact_datetime
from slotcast.operators import lookups, schedule, targeting
from slotcast.operators.joins import small
from slotcast.plans.policy import policy_wide
from slotcast.sources.catalog import Catalog


def _ctx(as_of, day, stb_ver="v532") -> RunContext:
    return RunContext.of(as_of, day, stb_ver)


def active_slot_ids(cat: Catalog, ctx: RunContext) -> DataFrame:
    return schedule.active_slots(cat["slot"], ctx).select("slot_id")


def run_active_slots(spark: SparkSession, source: str, as_of=None, day: int = 1) -> DataFrame:
    """Slots active on the target day: the filter shared by the policy job and the history copies."""
    return active_slot_ids(Catalog(spark, source), _ctx(as_of, day))


def run_active_slot_branches(spark: SparkSession, source: str, as_of=None, day: int = 1) -> DataFrame:
    """For every slot, which of the three activity tests it passes."""
    return schedule.slot_branches(Catalog(spark, source)["slot"], _ctx(as_of, day))


def run_active_segments(spark: SparkSession, source: str) -> DataFrame:
    return targeting.active_segments(Catalog(spark, source)["seg"]).select("seg_id", "seg_name")


def run_segment_slot_targets(spark: SparkSession, source: str, as_of=None, day: int = 1) -> DataFrame:
    """Which active slots each active segment receives, with the document's segment label."""
    cat = Catalog(spark, source)
    return targeting.segment_targets(active_slot_ids(cat, _ctx(as_of, day)), cat["slot_seg"], cat["seg"])


def run_slot_device_models(spark: SparkSession, source: str, as_of=None, day: int = 1) -> DataFrame:
    cat = Catalog(spark, source)
    return targeting.device_models(active_slot_ids(cat, _ctx(as_of, day)), cat["slot_stb_model"],
                                   cat["stb_model"]).select("slot_id", "stb_group", "stb_model")


def run_exposure_display_policies(spark: SparkSession, source: str) -> DataFrame:
    cat = Catalog(spark, source)
    return lookups.exposure_display_policies(cat["slot"], cat["exposure_slot_attr"])


def rendered_text(cat: Catalog) -> DataFrame:
    """Every slot's ``txt`` (template or manual text with the global colours) and decoded items."""
    base, acc = lookups.colours(cat["system_setting"])
    s = cat["slot"].select("slot_id", "text_id", "manual_text").join(small(cat["nudge_text"]), "text_id", "left")
    s = s.select("slot_id", render_text(F.col("text_id"), F.col("front_text"), F.col("back_text"),
                                        F.col("manual_text"), base, acc).alias("txt"))
    return s.select("slot_id", "txt", decode_string_list(F.col("txt")).alias("items"))


def run_slot_text_render(spark: SparkSession, source: str) -> DataFrame:
    return rendered_text(Catalog(spark, source))


def run_unreplaced_placeholders(spark: SparkSession, source: str) -> DataFrame:
    """Slots whose rendered text still holds a placeholder mark, such as an upper-case spelling."""
    t = rendered_text(Catalog(spark, source))
    return t.filter(F.col("txt").isNotNull() & F.col("txt").contains(PLACEHOLDER_MARK)).select("slot_id", "txt")


def run_slot_ext_info_parse(spark: SparkSession, source: str) -> DataFrame:
    s = Catalog(spark, source)["slot"].select("slot_id", ext_info_text(F.col("ext_info")).alias("_t"))
    return s.select("slot_id", json_validity(F.col("_t")).alias("valid"),
                    F.to_json(parse_json_strict(F.col("_t"))).alias("value"))


def run_channel_slot_schedule(spark: SparkSession, source: str, as_of=None, day: int = 1) -> DataFrame:
    """Channel-specific prompts scheduled on the target day, as the third activity test selects them."""
    s = schedule.channel_on_day(Catalog(spark, source)["slot"], _ctx(as_of, day))
    return s.select("slot_id", "service_id", F.col("start_dt").alias("specific_time"), "end_dt")


def run_template_usage(spark: SparkSession, source: str) -> DataFrame:
    """Slots per text template, unused templates included with 0."""
    cat = Catalog(spark, source)
    used = cat["slot"].filter(F.col("text_id").isNotNull()).groupBy("text_id").agg(F.count(F.lit(1)).alias("slots"))
    return cat["nudge_text"].select("text_id").join(used, "text_id", "left").select(
        "text_id", F.coalesce(F.col("slots"), F.lit(0)).cast("bigint").alias("slots"))


def run_late_registered_slots(spark: SparkSession, source: str) -> DataFrame:
    """Slots approved only after they had started, with the lag in seconds."""
    s = Catalog(spark, source)["slot"]
    ok = is_compact_datetime(F.col("start_dt")) & is_compact_datetime(F.col("apply_dt"))
    return s.filter(ok & (F.col("apply_dt") > F.col("start_dt"))).select(
        "slot_id", "apply_user_id", "start_dt", "apply_dt",
        (compact_seconds(F.col("apply_dt")) - compact_seconds(F.col("start_dt"))).alias("lag_seconds"))


def run_approver_daily_counts(spark: SparkSession, source: str) -> DataFrame:
    s = Catalog(spark, source)["slot"].filter(is_compact_datetime(F.col("apply_dt")))
    return s.groupBy("apply_user_id", F.substring("apply_dt", 1, 8).alias("approve_date")).agg(
        F.count(F.lit(1)).alias("slots"))


def dropped_active_slots(cat: Catalog, ctx: RunContext) -> DataFrame:
    """Active slots that yield no policy row: no link at all, or no link to an active segment."""
    active = active_slot_ids(cat, ctx)
    live = small(targeting.active_segments(cat["seg"]).select("seg_id", F.lit(1).alias("_live")))
    links = cat["slot_seg"].join(active, "slot_id", "left_semi").join(live, "seg_id", "left")
    per_slot = links.groupBy("slot_id").agg(F.count(F.lit(1)).alias("_links"),
                                            F.count(F.col("_live")).alias("_live_links"))
    reason = (F.when(F.col("_links").isNull(), F.lit("no_link"))
              .when(F.col("_live_links") == 0, F.lit("no_active_segment")))
    return active.join(per_slot, "slot_id", "left").select("slot_id", reason.alias("reason")).filter(
        F.col("reason").isNotNull())


def run_dropped_active_slots(spark: SparkSession, source: str, as_of=None, day: int = 1) -> DataFrame:
    return dropped_active_slots(Catalog(spark, source), _ctx(as_of, day))


def run_device_group_coverage(spark: SparkSession, source: str, as_of=None, day: int = 1) -> DataFrame:
    """Per device group (NULL is one group): its models and the day's slots limited to it."""
    cat = Catalog(spark, source)
    active = active_slot_ids(cat, _ctx(as_of, day))
    models = cat["stb_model"].groupBy("stb_type").agg(F.count_distinct("model").alias("models"))
    slots = (cat["slot_stb_model"].join(active, "slot_id", "left_semi")
             .groupBy("stb_type").agg(F.count_distinct("slot_id").alias("slots")))
    types = cat["stb_model"].select("stb_type").unionByName(cat["slot_stb_model"].select("stb_type")).distinct()
    out = (types.alias("t")
           .join(models.alias("m"), F.col("t.stb_type").eqNullSafe(F.col("m.stb_type")), "left")
           .join(slots.alias("s"), F.col("t.stb_type").eqNullSafe(F.col("s.stb_type")), "left"))
    return out.select(F.col("t.stb_type").alias("stb_type"),
                      F.coalesce(F.col("models"), F.lit(0)).cast("bigint").alias("models"),
                      F.coalesce(F.col("slots"), F.lit(0)).cast("bigint").alias("slots"))


def run_policy_model_counts(spark: SparkSession, source: str, as_of=None, day: int = 1) -> DataFrame:
    """Policy documents and distinct slots per device model (NULL is one model)."""
    rows = policy_wide(Catalog(spark, source), _ctx(as_of, day))
    return rows.groupBy("stb_model").agg(F.count(F.lit(1)).alias("documents"),
                                         F.count_distinct("slot_id").alias("slots"))


def run_segment_policy_counts(spark: SparkSession, source: str, as_of=None, day: int = 1) -> DataFrame:
    rows = policy_wide(Catalog(spark, source), _ctx(as_of, day))
    return rows.groupBy("seg_id").agg(F.first("seg").alias("seg"), F.count(F.lit(1)).alias("documents"),
                                      F.count_distinct("slot_id").alias("slots"))
