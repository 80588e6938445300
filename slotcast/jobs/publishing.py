"""Publishing with proof, and stored documents by day.

``write_audited`` reads a new version back and compares it with the selected rows slot by slot. Equal totals
are not enough: one slot lost and another one doubled would pass them.

``rebuild_days`` keeps documents in a table by day. The days to replace are named by the caller, not taken
from the new documents, so a day left without documents really ends empty.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.context import POLICY_SNAPSHOT_NAME, DateRange, RunContext
from slotcast.operators import targeting
from slotcast.plans.documents import document_column, policy_documents, policy_documents_of_dates
from slotcast.plans.policy import expand_slot_level, slot_level, stamped_active, with_device_models
from slotcast.schemas import SLOT_COLUMNS
from slotcast.session import work_dir
from slotcast.sources import snapshots
from slotcast.sources.catalog import Catalog
from slotcast.sources.dated_tables import commit_days, read_days, write_copy


class FaultyWrite(RuntimeError):
    """A written version doesn't hold every selected row exactly once; it was not published."""


@dataclass(frozen=True)
class Attempt:
    """A written version, rows selected for it, slots whose counts differ, and the folder with all counts."""

    version: snapshots.Version
    selected: int
    faulty_slots: int
    audit: str


def slot_counts(selected: DataFrame, stored: DataFrame) -> DataFrame:
    """Per slot, its rows in ``selected`` and its documents in ``stored``, in one aggregation."""
    rows = selected.select("slot_id", F.lit(1).alias("selected"), F.lit(0).alias("written")).unionByName(
        stored.select("slot_id", F.lit(0).alias("selected"), F.lit(1).alias("written")))
    return rows.groupBy("slot_id").agg(F.sum("selected").alias("selected"), F.sum("written").alias("written"))


def write_audited(spark: SparkSession, selected: DataFrame, docs: DataFrame, root: str, name: str, stamp: str) -> Attempt:
    """Writes ``docs`` as a version, reads it back and keeps the counts per slot beside it."""
    version = snapshots.write_version(spark, docs, root, name, stamp)
    audit = f"{snapshots.version_path(root, version.version)}/audit-{uuid.uuid4().hex[:12]}"
    slot_counts(selected, snapshots.read_version(spark, version.path)).write.parquet(audit)
    total = spark.read.parquet(audit).agg(
        F.coalesce(F.sum("selected"), F.lit(0)).alias("selected"),
        F.count_if(F.col("selected") != F.col("written")).alias("faulty")).first()
    return Attempt(version, total["selected"], total["faulty"], audit)


def publish_audited(spark: SparkSession, attempt: Attempt, root: str) -> int | None:
    """The publication's number; None if the version is empty or faulty, and then the name stays as it is."""
    return None if attempt.faulty_slots else snapshots.publish(spark, root, attempt.version)


def publish_sound_slots(spark: SparkSession, cat: Catalog, ctx: RunContext, root: str, name: str) -> DataFrame:
    """Publishes the documents of all slots that can be shown, and sets the others aside with their faults.

    A slot is faulty if its text is no list of strings or its extra information is no JSON. Such slots are
    written whole to ``<name>-faulty-slots`` for repair. Returns, per slot with policy rows, its selected
    rows, its documents in the new version and its faults. If no document is left, or the written version
    doesn't hold every sound row once, the name keeps what it read before.
    """
    active = slot_level(cat, stamped_active(cat["slot"], ctx)).withColumns({
        "text_fault": F.col("_items").isNull(), "ext_info_fault": ~F.col("_ext_valid")})
    broken = F.col("text_fault") | F.col("ext_info_fault")
    aside = f"{root.rstrip('/')}/{name}-faulty-slots/{ctx.version_stamp}-{uuid.uuid4().hex[:12]}"
    active.filter(broken).select(*SLOT_COLUMNS, "text_fault", "ext_info_fault").write.parquet(aside)
    sound = expand_slot_level(cat, active.filter(~broken), ctx.stb_ver)
    docs = sound.select("slot_id", "seg_id", "stb_model", document_column(F.lit(ctx.iso_timestamp)).alias("doc"))
    attempt = write_audited(spark, sound, docs, root, name, ctx.version_stamp)
    published = publish_audited(spark, attempt, root) is not None
    links = cat["slot_seg"].join(targeting.active_segments(cat["seg"]).select("seg_id"), "seg_id", "left_semi")
    faulty = spark.read.parquet(aside).select("slot_id", "text_fault", "ext_info_fault")
    left_out = with_device_models(cat, faulty.join(links, "slot_id")).groupBy("slot_id", "text_fault", "ext_info_fault").agg(
        F.count(F.lit(1)).alias("selected"))
    shown = spark.read.parquet(attempt.audit).select(
        "slot_id", "selected", F.when(F.lit(published), F.col("written")).otherwise(0).alias("published"),
        F.lit(False).alias("text_fault"), F.lit(False).alias("ext_info_fault"))
    return shown.unionByName(left_out.select("slot_id", "selected", F.lit(0).cast("long").alias("published"), "text_fault", "ext_info_fault"))


DOCUMENTS = "slot_id bigint, seg_id bigint, stb_model string, doc string, log_time string"


def stored_days(spark: SparkSession, root: str, stb_ver: str) -> DataFrame:
    """All stored documents of a version tag, with the ``log_time`` of their day."""
    schema = spark.createDataFrame([], DOCUMENTS).schema
    return read_days(spark, root, f"documents-{stb_ver}", schema, "log_time")


def rebuild_days(spark: SparkSession, cat: Catalog, dates: DateRange, root: str) -> None:
    """Replaces the stored documents of every date of the range by those the tables give now.

    All dates are built in one pass, written in one job and changed at one moment. A date without documents
    ends empty, dates outside the range keep theirs, and running it again changes nothing.
    """
    copy = write_copy(spark, policy_documents_of_dates(cat, dates), root, f"documents-{dates.stb_ver}", "log_time")
    days = [ctx.log_time for ctx in dates.contexts()]
    commit_days(spark, root, {f"documents-{dates.stb_ver}": copy}, days, "log_time")


def publish_documents(spark: SparkSession, cat: Catalog, ctx: RunContext, root: str, name: str) -> dict:
    """Writes and publishes one run's documents; its version name, their number and the publication's number."""
    version = snapshots.write_version(spark, policy_documents(cat, ctx), root, name, ctx.version_stamp)
    return {"version": version.version, "documents": version.rows, "number": snapshots.publish(spark, root, version)}


def run_policy_publication_order(spark: SparkSession, source: str, as_of=None, day: int = 1,
                                 name: str = POLICY_SNAPSHOT_NAME, root: str | None = None) -> DataFrame:
    """Four runs under one name: one, then two at the same time, then one on a machine whose clock is slow.

    Publications are numbered in the order in which they took effect, and the last one is read.
    """
    cat, ctx, root = Catalog(spark, source), RunContext.of(as_of, day), root or work_dir(spark, "order")

    def run(hours: int) -> dict:
        return publish_documents(spark, cat, ctx.shifted(hours=hours), root, name)

    first = run(0)
    with ThreadPoolExecutor(2) as pool:
        both = list(pool.map(run, (1, 2)))
    runs = [first, *both, run(-1)]
    live = max(snapshots.publications(spark, root, name), default=None)
    rows = [(i, r["number"], r["version"], r["documents"], r["number"] is not None and r["number"] == live)
            for i, r in enumerate(runs, 1)]
    return spark.createDataFrame(rows, "run int, number int, version string, documents bigint, live boolean")
