"""Data-quality checks over slots and link tables, run before bad rows can break a daily job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.functions.jsonish import json_validity
from slotcast.functions.text import is_string_list
from slotcast.functions.timestamps import is_compact_datetime
from slotcast.operators.joins import small
from slotcast.schemas import SLOT_COLUMNS
from slotcast.session import work_dir
from slotcast.sources.catalog import Catalog

ISSUES = [
    "start_invalid", "end_invalid", "end_before_start", "template_missing", "template_incomplete",
    "text_missing", "manual_text_invalid", "ext_info_invalid", "exposure_unknown", "nudge_unknown",
    "suggest_unknown",
]


def _known(df: DataFrame, key: str, flag: str) -> DataFrame:
    return small(df.select(key).distinct().select(key, F.lit(True).alias(flag)))


def slot_issues(cat: Catalog) -> DataFrame:
    """Every slot with ``issues``: the names of the rules it breaks, sorted (empty when clean)."""
    s = cat["slot"]
    texts = small(cat["nudge_text"].select("text_id", F.lit(True).alias("_tpl"),
                                           (F.col("front_text").isNull() | F.col("back_text").isNull()).alias("_tpl_gap")))
    s = (s.join(texts, "text_id", "left")
          .join(_known(cat["exposure"], "exposure_id", "_exp"), "exposure_id", "left")
          .join(_known(cat["nudge"], "nudge_id", "_ndg"), "nudge_id", "left")
          .join(_known(cat["suggest"], "suggest_id", "_sug"), "suggest_id", "left"))
    start_ok, end_ok = is_compact_datetime(F.col("start_dt")), is_compact_datetime(F.col("end_dt"))
    tid, manual, ext = F.col("text_id"), F.col("manual_text"), F.col("ext_info")
    rules: dict[str, Column] = {
        "start_invalid": ~start_ok,
        "end_invalid": F.col("end_dt").isNotNull() & ~end_ok,
        "end_before_start": start_ok & end_ok & (F.col("end_dt") < F.col("start_dt")),
        "template_missing": tid.isNotNull() & F.col("_tpl").isNull(),
        "template_incomplete": tid.isNotNull() & F.coalesce(F.col("_tpl_gap"), F.lit(False)),
        "text_missing": tid.isNull() & manual.isNull(),
        "manual_text_invalid": tid.isNull() & manual.isNotNull() & ~is_string_list(manual),
        "ext_info_invalid": ext.isNotNull() & ~json_validity(ext),
        "exposure_unknown": F.col("exposure_id").isNotNull() & F.col("_exp").isNull(),
        "nudge_unknown": F.col("nudge_id").isNotNull() & F.col("_ndg").isNull(),
        "suggest_unknown": F.col("suggest_id").isNotNull() & F.col("_sug").isNull(),
    }
    flagged = F.array(*[F.when(F.coalesce(rules[name], F.lit(False)), F.lit(name)) for name in ISSUES])
    issues = F.array_sort(F.filter(flagged, lambda x: x.isNotNull()))
    return s.select(*SLOT_COLUMNS, issues.alias("issues"))


def run_slot_validation_report(spark: SparkSession, source: str) -> DataFrame:
    """One row per (slot, issue) over all slots; clean slots give none."""
    return slot_issues(Catalog(spark, source)).select("slot_id", F.explode("issues").alias("issue"))


def slot_quarantine(spark: SparkSession, cat: Catalog, root: str) -> DataFrame:
    """Writes ``root/slot_clean`` (clean slots, columns unchanged) and ``root/slot_quarantine`` (the
    others with their issues) from one pass, then reports every slot's status from what was written."""
    checked = slot_issues(cat).persist()
    try:
        bad = F.size("issues") > 0
        checked.filter(~bad).select(*SLOT_COLUMNS).write.mode("errorifexists").parquet(f"{root}/slot_clean")
        checked.filter(bad).write.mode("errorifexists").parquet(f"{root}/slot_quarantine")
    finally:
        checked.unpersist()
    clean = spark.read.parquet(f"{root}/slot_clean").select(
        "slot_id", F.lit(False).alias("quarantined"), F.array().cast("array<string>").alias("issues"))
    held = spark.read.parquet(f"{root}/slot_quarantine").select("slot_id", F.lit(True).alias("quarantined"), "issues")
    return clean.unionByName(held)


def run_slot_quarantine(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    return slot_quarantine(spark, Catalog(spark, source), root or work_dir(spark, "quarantine"))


def _link_copies(cat: Catalog) -> tuple[DataFrame, DataFrame]:
    seg = cat["slot_seg"].groupBy("slot_id", "seg_id").agg(F.count(F.lit(1)).alias("copies"))
    grp = cat["slot_stb_model"].groupBy("slot_id", "stb_type").agg(F.count(F.lit(1)).alias("copies"))
    return seg, grp


def run_duplicate_link_report(spark: SparkSession, source: str) -> DataFrame:
    """Link rows stored two or more times, which multiply policy documents."""
    seg, grp = _link_copies(Catalog(spark, source))
    a = seg.filter(F.col("copies") >= 2).select(
        F.lit("slot_seg").alias("link"), "slot_id", F.col("seg_id").cast("string").alias("ref"), "copies")
    b = grp.filter(F.col("copies") >= 2).select(
        F.lit("slot_stb_model").alias("link"), "slot_id", F.col("stb_type").alias("ref"), "copies")
    return a.unionByName(b)


def run_orphan_link_report(spark: SparkSession, source: str) -> DataFrame:
    """Links to missing slots or segments, and device groups without models; one row per reason."""
    cat = Catalog(spark, source)
    seg, grp = _link_copies(cat)
    slots = cat["slot"].select("slot_id", F.lit(True).alias("_slot"))
    segs = small(cat["seg"].select("seg_id", F.lit(True).alias("_seg")))
    types = small(cat["stb_model"].select(F.col("stb_type").alias("_type")).distinct()
                  .select("_type", F.lit(True).alias("_modelled")))
    a = seg.join(slots, "slot_id", "left").join(segs, "seg_id", "left")
    b = grp.join(slots, "slot_id", "left").join(types, F.col("stb_type") == F.col("_type"), "left")
    ra = F.array(F.when(F.col("_slot").isNull(), F.lit("slot_missing")),
                 F.when(F.col("_seg").isNull(), F.lit("seg_missing")))
    rb = F.array(F.when(F.col("_slot").isNull(), F.lit("slot_missing")),
                 F.when(F.col("_modelled").isNull(), F.lit("group_unmodelled")))
    oa = a.select(F.lit("slot_seg").alias("link"), "slot_id", F.col("seg_id").cast("string").alias("ref"),
                  F.explode(F.filter(ra, lambda x: x.isNotNull())).alias("reason"), "copies")
    ob = b.select(F.lit("slot_stb_model").alias("link"), "slot_id", F.col("stb_type").alias("ref"),
                  F.explode(F.filter(rb, lambda x: x.isNotNull())).alias("reason"), "copies")
    return oa.unionByName(ob)
