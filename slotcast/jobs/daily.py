"""The scheduled policy job and its publishing variants.

``daily_policy_run`` runs, in order and each step idempotent:

1. check every document can be built (a cheap slot-level pass), failing before anything is written;
2. write the documents as version ``<name>-<yyyy.MM.dd.HHmmss>`` of the unshifted clock;
3. read the version back, compare it slot by slot with the selected rows, and publish it under the stable
   name when it holds each of them once and at least one document;
4. only then, and only for the nightly run (day 1), replace the target day of the three history
   tables, all at one moment.

A stopped run is repaired by running it again with the same clock: every attempt writes folders of its
own, and readers find them only after the step that publishes them.
The active slots and their slot-level lookups, text and parsed extra information are computed once
per run (persisted) and shared by the check, the documents and the history copies.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.context import POLICY_SNAPSHOT_NAME, RunContext
from slotcast.jobs import publishing
from slotcast.operators.lookups import ambiguous_policy
from slotcast.operators.targeting import active_segments
from slotcast.plans import history
from slotcast.plans.documents import document_column, policy_documents
from slotcast.plans.policy import expand_slot_level, slot_level, stamped_active
from slotcast.session import configure, work_dir
from slotcast.sources import snapshots
from slotcast.sources.catalog import Catalog

log = logging.getLogger("slotcast.daily")

STEPS = ("version", "publish", "slot_hist", "slot_seg_hist", "slot_model_hist")


class InvalidDocuments(ValueError):
    """Some policy row cannot be turned into a document; nothing was written."""


def check_documents(cat: Catalog, slot_rows: DataFrame) -> None:
    """Fails when a slot that yields policy rows has undecodable text, invalid extra information or a
    placement with several display attribute rows.

    ``slot_rows`` carries the slot-level columns of ``slot_level``.
    """
    targeted = cat["slot_seg"].join(active_segments(cat["seg"]).select("seg_id"), "seg_id", "left_semi")
    broken = F.col("_items").isNull() | ~F.col("_ext_valid") | ambiguous_policy(F.col("exposure_id"))
    bad = slot_rows.filter(broken).select("slot_id").join(targeted, "slot_id", "left_semi")
    found = bad.limit(5).collect()
    if found:
        raise InvalidDocuments("invalid documents for slots " + ", ".join(str(r.slot_id) for r in found))


def daily_policy_run(spark: SparkSession, cat: Catalog, ctx: RunContext, root: str,
                     name: str = POLICY_SNAPSHOT_NAME, steps: tuple[str, ...] = STEPS) -> DataFrame:
    """Runs the job (optionally only some ``steps``) and returns the run counts as (metric, n).

    Without all three history tables among the steps, the day's copies are written but readers keep the
    old day, as after a stopped run.
    """
    configure(spark)
    active = stamped_active(cat["slot"], ctx).persist()
    metrics: dict[str, int] = {"selected": 0, "written": 0}
    for table in history.HISTORY_TABLES:
        metrics[f"{table}_deleted"] = 0
        metrics[f"{table}_inserted"] = 0
    per_slot = slot_level(cat, active).persist()
    try:
        check_documents(cat, per_slot)
        wide = expand_slot_level(cat, per_slot, ctx.stb_ver)
        docs = wide.select("slot_id", "seg_id", "stb_model", document_column(F.lit(ctx.iso_timestamp)).alias("doc"))
        number = None
        if "version" in steps:
            attempt = publishing.write_audited(spark, wide, docs, root, name, ctx.version_stamp)
            metrics["selected"], metrics["written"] = attempt.selected, attempt.version.rows
            log.info("policy version %s: %d documents", attempt.version.version, attempt.version.rows)
            if "publish" in steps:
                if attempt.faulty_slots:
                    raise publishing.FaultyWrite(f"{attempt.version.version}: {attempt.faulty_slots} slots differ, see {attempt.audit}")
                number = snapshots.publish(spark, root, attempt.version)
                log.info("publication of %s: %s", name, number)
        if number is not None and ctx.day == 1:
            tables = [t for t in history.HISTORY_TABLES if t in steps]
            if len(tables) < len(history.HISTORY_TABLES):
                history.copy_history(spark, cat, ctx, root, active, tables)
            else:
                for result in history.replace_history(spark, cat, ctx, root, active):
                    metrics[f"{result.table}_deleted"] = result.deleted
                    metrics[f"{result.table}_inserted"] = result.inserted
                    log.info("history %s %s: %d deleted, %d inserted", result.table, ctx.save_date, result.deleted, result.inserted)
    finally:
        per_slot.unpersist()
        active.unpersist()
    return spark.createDataFrame(list(metrics.items()), "metric string, n bigint")


def run_daily_policy_run(spark: SparkSession, source: str, as_of=None, day: int = 1,
                         name: str = POLICY_SNAPSHOT_NAME, root: str | None = None) -> DataFrame:
    cat = Catalog(spark, source, validate=True)
    return daily_policy_run(spark, cat, RunContext.of(as_of, day), root or work_dir(spark, "policy"), name)


def policy_snapshot_publish(spark: SparkSession, docs: DataFrame, root: str, name: str, ctx: RunContext) -> DataFrame:
    """Writes ``docs`` as a new version, points the name at it when not empty, returns what the name reads."""
    version = snapshots.write_version(spark, docs, root, name, ctx.version_stamp)
    snapshots.publish(spark, root, version)
    return snapshots.read_alias(spark, root, name)


def run_policy_snapshot_publish(spark: SparkSession, source: str, as_of=None, day: int = 1,
                                name: str = POLICY_SNAPSHOT_NAME, root: str | None = None) -> DataFrame:
    cat, ctx = Catalog(spark, source), RunContext.of(as_of, day)
    out = policy_snapshot_publish(spark, policy_documents(cat, ctx), root or work_dir(spark, "publish"), name, ctx)
    return out.select("doc")


DOC_FIELDS = "log_time string, nudge_date string, slot_id bigint, seg_id bigint, stb_model string, stb_ver string"


def document_fields(docs: DataFrame) -> DataFrame:
    return docs.select("doc", F.from_json("doc", DOC_FIELDS).alias("_f")).select("doc", "_f.*")


def replace_day_documents(existing: DataFrame, fresh: DataFrame, days: Iterable[RunContext]) -> DataFrame:
    """``existing`` without the documents of the given days, followed by all of ``fresh``.

    A document belongs to a day when its version tag and ``log_time`` are the day's, so a day whose rebuild is
    empty loses its documents too. Both tables hold a ``doc`` column.
    """
    x, y = document_fields(existing), document_fields(fresh)
    gone = F.lit(False)
    for day in days:
        gone |= (F.col("stb_ver") == day.stb_ver) & (F.col("log_time") == day.log_time)
    return x.filter(~F.coalesce(gone, F.lit(False))).unionByName(y)


def run_replace_day_documents(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    cat = Catalog(spark, source)
    ctx0 = RunContext.of(as_of, 0)
    ctx1 = RunContext.of(as_of, 1)
    existing = policy_documents(cat, ctx0).unionByName(policy_documents(cat, ctx1))
    fresh = policy_documents(cat, ctx1.shifted(hours=2))
    out = replace_day_documents(existing, fresh, [ctx1])
    return out.select("log_time", "nudge_date", "slot_id", "seg_id", "stb_model")


def run_policy_run_restart(spark: SparkSession, source: str, as_of=None, name: str = POLICY_SNAPSHOT_NAME,
                           root: str | None = None) -> DataFrame:
    """A nightly run stopped between history tables, then run again with the same clock; returns the
    rows of the target day in each history table afterwards."""
    cat, ctx = Catalog(spark, source), RunContext.of(as_of, 1)
    root = root or work_dir(spark, "restart")
    daily_policy_run(spark, cat, ctx, root, name, steps=("version", "publish", "slot_hist"))
    daily_policy_run(spark, cat, ctx, root, name)
    return history.history_partition_counts(spark, root, ctx.save_date)


def snapshot_version_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Document groups (slot_id, seg_id, stb_model; NULL equal to NULL) whose counts differ, in one
    aggregation over both versions instead of a join."""
    tagged = old.select("slot_id", "seg_id", "stb_model", F.lit(0).alias("_v")).unionByName(
        new.select("slot_id", "seg_id", "stb_model", F.lit(1).alias("_v")))
    g = tagged.groupBy("slot_id", "seg_id", "stb_model").agg(
        F.count(F.when(F.col("_v") == 0, 1)).alias("old_n"), F.count(F.when(F.col("_v") == 1, 1)).alias("new_n"))
    return g.filter(F.col("old_n") != F.col("new_n"))


def run_snapshot_version_diff(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    cat = Catalog(spark, source)
    old = RunContext.of(as_of, 0)
    new = old.shifted(days=1)
    for ctx in (old, new):  # the comparison reads no document, so what would fail to build is looked for first
        check_documents(cat, slot_level(cat, stamped_active(cat["slot"], ctx)))
    return snapshot_version_diff(policy_documents(cat, old), policy_documents(cat, new))
