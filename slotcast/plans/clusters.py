"""Slots that compete for one audience: clusters connected through shared active segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.context import RunContext
from slotcast.operators import schedule, targeting
from slotcast.operators.components import connected_components
from slotcast.sources.catalog import Catalog


def co_targeted_slot_groups(cat: Catalog, ctx: RunContext) -> DataFrame:
    """One row per active slot linked to an active segment: its cluster id (smallest slot id in the
    cluster) and the cluster size."""
    active = schedule.active_slots(cat["slot"], ctx).select("slot_id")
    links = targeting.segment_links(active, cat["slot_seg"], cat["seg"]).select("slot_id", "seg_id")
    comp = connected_components(links, "slot_id", "seg_id")
    sizes = comp.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return comp.join(sizes, "label").select("slot_id", F.col("label").alias("group_id"), "group_size")


def run_co_targeted_slot_groups(spark: SparkSession, source: str, as_of=None, day: int = 1) -> DataFrame:
    return co_targeted_slot_groups(Catalog(spark, source), RunContext.of(as_of, day))
