"""Audience and device targeting: active segments, segment links and device-model expansion.

Links are equi-joins on ``slot_id``; segments and models are small fixed lookups joined by
broadcast behind a size check. Nothing is de-duplicated: a link row stored twice yields two rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.functions.text import segment_label
from slotcast.operators.joins import small


def active_segments(seg: DataFrame) -> DataFrame:
    """Segments not deleted and in use; exact comparison, so 'n', 'Y ' or NULL do not qualify."""
    return seg.filter((F.col("del_yn") == F.lit("N")) & (F.col("use_yn") == F.lit("Y")))


def segment_links(slots: DataFrame, slot_seg: DataFrame, seg: DataFrame) -> DataFrame:
    """Links from the given slots to active segments, with ``seg_name``; one row per link row.

    ``slots`` needs only ``slot_id`` (it may carry more columns, which are kept).
    """
    segs = small(active_segments(seg).select("seg_id", "seg_name"))
    return slots.join(slot_seg, "slot_id", "inner").join(segs, "seg_id", "inner")


def segment_targets(slots: DataFrame, slot_seg: DataFrame, seg: DataFrame) -> DataFrame:
    links = segment_links(slots.select("slot_id"), slot_seg, seg)
    return links.select("seg_id", "slot_id", segment_label(F.col("seg_id"), F.col("seg_name")).alias("seg"))


def device_models(slots: DataFrame, slot_stb_model: DataFrame, stb_model: DataFrame) -> DataFrame:
    """Per slot: one row per (group link, model of that group); a slot without groups gives one
    row with NULL group and model; a group with no model (NULL included) gives one NULL model.

    ``all_stb_mdl_yn`` does not expand a slot to all models.
    """
    models = small(stb_model.select(F.col("stb_type").alias("_mtype"), F.col("model").alias("stb_model")))
    groups = slots.select("slot_id").join(
        slot_stb_model.select("slot_id", F.col("stb_type").alias("stb_group")), "slot_id", "left")
    return groups.join(models, F.col("stb_group") == F.col("_mtype"), "left").drop("_mtype")
