"""Dated history: copies of the day's active slots and of their two link tables.

The slot copy keeps every active slot raw, with or without segments; the link copies keep every
link row of an active slot, whatever the segment's status, and do not expand device groups.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotcast.context import DateRange, RunContext
from slotcast.operators import schedule
from slotcast.plans.policy import expand, select_policy_columns
from slotcast.schemas import SLOT_COLUMNS, history_schema
from slotcast.session import work_dir
from slotcast.sources.catalog import Catalog
from slotcast.sources.dated_tables import commit_days, read_days, write_copy

HISTORY_TABLES = {"slot_hist": "slot", "slot_seg_hist": "slot_seg", "slot_model_hist": "slot_stb_model"}


def slot_history(active: DataFrame, ctx: RunContext) -> DataFrame:
    return active.select(F.lit(ctx.save_date).alias("save_date"), *SLOT_COLUMNS)


def slot_segment_history(active: DataFrame, slot_seg: DataFrame, ctx: RunContext) -> DataFrame:
    links = slot_seg.join(active.select("slot_id"), "slot_id", "left_semi")
    return links.select(F.lit(ctx.save_date).alias("save_date"), "slot_id", "seg_id")


def slot_model_history(active: DataFrame, slot_stb_model: DataFrame, ctx: RunContext) -> DataFrame:
    links = slot_stb_model.join(active.select("slot_id"), "slot_id", "left_semi")
    return links.select(F.lit(ctx.save_date).alias("save_date"), "slot_id", "stb_type")


def history_frames(cat: Catalog, ctx: RunContext, active: DataFrame | None = None) -> dict[str, DataFrame]:
    """The three history copies of one day, keyed by history table name."""
    if active is None:
        active = schedule.active_slots(cat["slot"], ctx)
    return {
        "slot_hist": slot_history(active, ctx),
        "slot_seg_hist": slot_segment_history(active, cat["slot_seg"], ctx),
        "slot_model_hist": slot_model_history(active, cat["slot_stb_model"], ctx),
    }


@dataclass(frozen=True)
class ReplaceResult:
    table: str
    save_date: str
    deleted: int
    inserted: int


def copy_history(spark: SparkSession, cat: Catalog, ctx: RunContext, root: str, active: DataFrame | None = None,
                 tables: Iterable[str] = tuple(HISTORY_TABLES)) -> dict[str, str]:
    """Writes the day's new rows of the given tables as copies that readers don't find yet.

    The active slots are computed once and shared by the copies.
    """
    own = active is None
    if own:
        active = schedule.active_slots(cat["slot"], ctx).persist()
    try:
        frames = history_frames(cat, ctx, active)
        return {t: write_copy(spark, frames[t], root, t, "save_date") for t in tables}
    finally:
        if own:
            active.unpersist()


def read_history(spark: SparkSession, root: str, table: str, save_dates: Iterable[str] | None = None) -> DataFrame:
    """Saved rows of one history table, of all dates or of some."""
    return read_days(spark, root, table, history_schema(HISTORY_TABLES[table]), "save_date", save_dates)


def replace_history(spark: SparkSession, cat: Catalog, ctx: RunContext, root: str,
                    active: DataFrame | None = None) -> list[ReplaceResult]:
    """Replaces ``save_date = D`` in all three history tables under ``root`` at one moment.

    A run that stops earlier changes nothing that readers find; the next run starts afresh.
    """
    before = {t: read_history(spark, root, t, [ctx.save_date]).count() for t in HISTORY_TABLES}
    commit_days(spark, root, copy_history(spark, cat, ctx, root, active), [ctx.save_date], "save_date")
    return [ReplaceResult(t, ctx.save_date, before[t], read_history(spark, root, t, [ctx.save_date]).count())
            for t in HISTORY_TABLES]


def history_partition_counts(spark: SparkSession, root: str, save_date: str) -> DataFrame:
    rows = [(t, save_date, read_history(spark, root, t, [save_date]).count()) for t in HISTORY_TABLES]
    return spark.createDataFrame(rows, "table string, save_date string, rows bigint")


def daily_history_replace(spark: SparkSession, cat: Catalog, ctx: RunContext, root: str) -> DataFrame:
    replace_history(spark, cat, ctx, root)
    return history_partition_counts(spark, root, ctx.save_date)


def run_slot_history(spark: SparkSession, source: str, as_of=None, day: int = 1) -> DataFrame:
    cat, ctx = Catalog(spark, source), RunContext.of(as_of, day)
    return slot_history(schedule.active_slots(cat["slot"], ctx), ctx)


def run_slot_segment_history(spark: SparkSession, source: str, as_of=None, day: int = 1) -> DataFrame:
    cat, ctx = Catalog(spark, source), RunContext.of(as_of, day)
    return slot_segment_history(schedule.active_slots(cat["slot"], ctx), cat["slot_seg"], ctx)


def run_slot_model_history(spark: SparkSession, source: str, as_of=None, day: int = 1) -> DataFrame:
    cat, ctx = Catalog(spark, source), RunContext.of(as_of, day)
    return slot_model_history(schedule.active_slots(cat["slot"], ctx), cat["slot_stb_model"], ctx)


def run_daily_history_replace(spark: SparkSession, source: str, as_of=None, day: int = 1,
                              root: str | None = None) -> DataFrame:
    """Replaces one day of the three history tables under ``root`` (a new folder when omitted)."""
    return daily_history_replace(spark, Catalog(spark, source), RunContext.of(as_of, day),
                                 root or work_dir(spark, "history"))


def saved_catalog(cat: Catalog, root: str, save_date: str) -> Catalog:
    """The source tables with slots and links as they were saved for a date; lookups are today's."""
    for table, source in HISTORY_TABLES.items():
        cat = cat.with_table(source, read_history(cat.spark, root, table, [save_date]).drop("save_date"))
    return cat


def replayed_policy_rows(cat: Catalog, ctx: RunContext, root: str) -> DataFrame:
    """The target day's policy rows, rebuilt from its saved slots and links.

    Live slots and links are not read, and every saved slot counts as active, so later changes to them
    leave the rows as they were.
    """
    saved = saved_catalog(cat, root, ctx.save_date)
    active = saved["slot"].select("*", F.lit(ctx.t).alias("nudge_date"), F.lit(ctx.log_time).alias("log_time"))
    return select_policy_columns(expand(saved, active, ctx.stb_ver))


def run_policy_history_replay(spark: SparkSession, source: str, as_of=None, day: int = 1, stb_ver: str = "v532",
                              root: str | None = None) -> DataFrame:
    """Saves today's and tomorrow's history, then rebuilds the target day's policy rows from it."""
    cat, root = Catalog(spark, source), root or work_dir(spark, "replay")
    for saved_day in (0, 1):
        replace_history(spark, cat, RunContext.of(as_of, saved_day), root)
    return replayed_policy_rows(cat, RunContext.of(as_of, day, stb_ver), root)


def history_day_diff(slot: DataFrame, as_of) -> DataFrame:
    """Slots saved on exactly one of the two days (day 0 and day 1 of ``as_of``), in one scan."""
    a, b = RunContext.of(as_of, 0), RunContext.of(as_of, 1)
    s, e, n = F.col("start_dt"), F.col("end_dt"), F.col("nudge_id")
    in_a = schedule.is_active(s, e, n, a.day_start, a.day_end, a.t, a.d8)
    in_b = schedule.is_active(s, e, n, b.day_start, b.day_end, b.t, b.d8)
    bounded = slot.filter(schedule.scan_bound(s, e, a.day_start, b.day_end))
    return bounded.select("slot_id", in_a.alias("_a"), in_b.alias("_b"), "start_dt", "end_dt").filter(
        F.col("_a") != F.col("_b")).select(
        "slot_id", F.when(F.col("_b"), F.lit("added")).otherwise(F.lit("removed")).alias("change"),
        "start_dt", "end_dt")


def run_history_day_diff(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    return history_day_diff(Catalog(spark, source)["slot"], as_of)


def backfill_rows(slot: DataFrame, dates: DateRange) -> DataFrame:
    """``slot_history`` rows of every date of the range, from one scan of the slot table."""
    return schedule.active_dates(slot, dates, "save_date").select("save_date", *SLOT_COLUMNS)


def history_backfill_range(spark: SparkSession, cat: Catalog, dates: DateRange, root: str) -> DataFrame:
    """Replaces the slot history of every date of the range, in one write and at one moment.

    Dates without active slots end empty, and dates outside the range stay as they are.
    """
    copy = write_copy(spark, backfill_rows(cat["slot"], dates), root, "slot_hist", "save_date")
    commit_days(spark, root, {"slot_hist": copy}, dates.d8_list(), "save_date")
    return read_history(spark, root, "slot_hist", dates.d8_list()).select(
        "save_date", "slot_id", "start_dt", "end_dt", "nudge_id")


def run_history_backfill_range(spark: SparkSession, source: str, first=None, last=None, time_of_day=None,
                               root: str | None = None) -> DataFrame:
    return history_backfill_range(spark, Catalog(spark, source), DateRange.of(first, last, time_of_day),
                                  root or work_dir(spark, "slot_hist"))


def slot_runs(history: DataFrame) -> DataFrame:
    """Per slot, each maximal run of consecutive saved dates (gaps and islands).

    The window is per slot and holds at most one row per date of the history, so no task sees more
    than one slot's dates at a time.
    """
    h = history.select("slot_id", "save_date").distinct()
    day = F.unix_date(F.to_date(F.col("save_date"), "yyyyMMdd"))
    w = Window.partitionBy("slot_id").orderBy("_day")
    h = h.select("slot_id", "save_date", day.alias("_day"))
    h = h.select("*", (F.col("_day") - F.row_number().over(w)).alias("_island"))
    return h.groupBy("slot_id", "_island").agg(
        F.min("save_date").alias("first_date"), F.max("save_date").alias("last_date"),
        F.count(F.lit(1)).cast("int").alias("days")).drop("_island")


def run_history_slot_runs(spark: SparkSession, source: str, first=None, last=None, time_of_day=None) -> DataFrame:
    rows = backfill_rows(Catalog(spark, source)["slot"], DateRange.of(first, last, time_of_day))
    return slot_runs(rows)
