"""Policy rows: the day's active slots expanded by active segment, device group and model.

Plan shape: filter slots (pushed to the scan) -> slot-level lookups and text rendering (broadcast
joins of small tables, done once per slot, before any fan-out) -> fan-out by segment links and
device groups (sort-merge joins on ``slot_id`` that share one partitioning) -> broadcast model join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.context import CHANNEL_NUDGE_ID, DateRange, RunContext
from slotcast.functions.jsonish import ext_info_text, json_validity, parse_json_strict
from slotcast.functions.text import decode_string_list, image_url, render_text, segment_label
from slotcast.operators.joins import small
from slotcast.operators.lookups import colours, exposure_policy_table, general_policy
from slotcast.operators.schedule import active_dates, active_slots, d8_to_log_time
from slotcast.operators.targeting import active_segments
from slotcast.schemas import POLICY_COLUMNS
from slotcast.sources.catalog import Catalog


def slot_level(cat: Catalog, active: DataFrame) -> DataFrame:
    """Per active slot: rendered text, decoded items, parsed extra information and all lookups.

    ``active`` holds slot columns plus ``nudge_date`` and ``log_time``.
    """
    base, acc = colours(cat["system_setting"])
    texts = small(cat["nudge_text"])
    exposure = small(cat["exposure"].select("exposure_id", "menu_id", "floating_yn", F.col("btn_type").alias("ui_type")))
    nudge = small(cat["nudge"])
    suggest = small(cat["suggest"])
    policies = small(exposure_policy_table(cat["exposure_slot_attr"]))

    s = active.join(texts, "text_id", "left")
    txt = render_text(F.col("text_id"), F.col("front_text"), F.col("back_text"), F.col("manual_text"), base, acc)
    ext = ext_info_text(F.col("ext_info"))
    s = s.select(
        "*",
        txt.alias("txt"),
        ext.alias("_ext_text"),
        F.when(F.col("nudge_id") == F.lit(CHANNEL_NUDGE_ID), F.col("start_dt")).alias("specific_time"),
        image_url(F.col("file_saved_name")).alias("img_url"),
    )
    s = s.select("*", decode_string_list(F.col("txt")).alias("_items"),
                 json_validity(F.col("_ext_text")).alias("_ext_valid"),
                 parse_json_strict(F.col("_ext_text")).alias("_ext"))
    return (s.join(exposure, "exposure_id", "left")
             .join(nudge, "nudge_id", "left")
             .join(suggest, "suggest_id", "left")
             .join(policies, "exposure_id", "left"))


def expand(cat: Catalog, active: DataFrame, stb_ver: str) -> DataFrame:
    """Fan the slot-level rows out by active segment link and device model; every column kept."""
    return expand_slot_level(cat, slot_level(cat, active), stb_ver)


def expand_slot_level(cat: Catalog, slots: DataFrame, stb_ver: str) -> DataFrame:
    """``expand`` for rows already carrying the slot-level columns of ``slot_level``.

    The general display policy is worked out after the segment join, so an ambiguous placement fails
    the job only when a policy row uses it.
    """
    segs = small(active_segments(cat["seg"]).select("seg_id", "seg_name"))
    rows = slots.join(cat["slot_seg"], "slot_id", "inner").join(segs, "seg_id", "inner")
    return with_device_models(cat, rows).select(
        "*",
        segment_label(F.col("seg_id"), F.col("seg_name")).alias("seg"),
        F.col("icon_id").alias("img_type"),
        F.col("ext_info").alias("_raw_ext_info"),
        F.col("once_yn").alias("specific_once_yn"),
        F.col("service_id").alias("specific_service_id"),
        F.lit(stb_ver).alias("stb_ver"),
        general_policy(F.col("exposure_id")).alias("display_general_policy"),
    ).drop("ext_info").withColumnRenamed("_ext_text", "ext_info")


def with_device_models(cat: Catalog, rows: DataFrame) -> DataFrame:
    """``rows`` once per device group of the slot and model of the group; NULL where there is none."""
    models = small(cat["stb_model"].select(F.col("stb_type").alias("_mtype"), F.col("model").alias("stb_model")))
    groups = cat["slot_stb_model"].select("slot_id", F.col("stb_type").alias("stb_group"))
    return rows.join(groups, "slot_id", "left").join(models, F.col("stb_group") == F.col("_mtype"), "left")


def select_policy_columns(wide: DataFrame, extra: list[str] | None = None) -> DataFrame:
    return wide.select(*(extra or []), *POLICY_COLUMNS)


def stamped_active(slot: DataFrame, ctx: RunContext) -> DataFrame:
    return active_slots(slot, ctx).select(
        "*", F.lit(ctx.t).alias("nudge_date"), F.lit(ctx.log_time).alias("log_time"))


def policy_wide(cat: Catalog, ctx: RunContext) -> DataFrame:
    return expand(cat, stamped_active(cat["slot"], ctx), ctx.stb_ver)


def policy_rows(cat: Catalog, ctx: RunContext) -> DataFrame:
    """The 34-column policy rows of the context's target day."""
    return select_policy_columns(policy_wide(cat, ctx))


def policy_rows_date_range(cat: Catalog, dates: DateRange) -> DataFrame:
    """Policy rows of every date of the range (as_of = date at the time of day, day 0), kept apart by
    ``log_time``. Text is rendered once per slot, before the slot fans out over its active dates, and
    only the lookups that these columns need are joined."""
    base, acc = colours(cat["system_setting"])
    texts = cat["slot"].join(small(cat["nudge_text"]), "text_id", "left").withColumn("txt", render_text(
        F.col("text_id"), F.col("front_text"), F.col("back_text"), F.col("manual_text"), base, acc))
    act = active_dates(texts, dates, "_d8").select(
        "slot_id", "exposure_id", "txt", d8_to_log_time(F.col("_d8")).alias("log_time"))
    segs = small(active_segments(cat["seg"]).select("seg_id"))
    rows = act.join(cat["slot_seg"], "slot_id").join(segs, "seg_id")
    rows = with_device_models(cat, rows)
    return rows.select("log_time", "slot_id", "seg_id", "stb_group", "stb_model", "exposure_id", "txt")


def run_policy_rows(spark: SparkSession, source: str, as_of=None, day: int = 1, stb_ver: str = "v532") -> DataFrame:
    return policy_rows(Catalog(spark, source), RunContext.of(as_of, day, stb_ver))


def run_policy_rows_date_range(spark: SparkSession, source: str, first=None, last=None, time_of_day=None,
                               stb_ver: str = "v532") -> DataFrame:
    return policy_rows_date_range(Catalog(spark, source), DateRange.of(first, last, time_of_day, stb_ver))
