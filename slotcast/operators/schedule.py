"""Which slots are active on a target day.

A slot with a start is active on day D (with T the target instant, DS = D000000, DE = D235959 and
E = end_dt, or start_dt when end_dt is NULL) when

* it covers the start of the day: ``start_dt <= DS <= E``;
* it starts on the day and has not expired: ``DS <= start_dt <= DE`` and ``T < E``; or
* it is a channel-specific prompt (kind '14') whose start is a valid stamp dated D.

All comparisons are on text, so malformed values still compare. A NULL end is one instant, not an
open end. The three tests are not plain interval overlap: a slot that covers midnight stays active
all day even once it has ended.

Catalyst cannot push the ``coalesce`` inside the ``OR`` into Parquet, so ``scan_bound`` adds the
implied range ``start_dt <= DE AND (end_dt >= DS OR start_dt >= DS)``, which it does push.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotcast.context import CHANNEL_NUDGE_ID, DateRange, RunContext
from slotcast.functions.timestamps import is_compact_datetime


def _lit(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def activity_flags(start: Column, end: Column, nudge_id: Column, ds, de, t, d8) -> tuple[Column, Column, Column]:
    """The three tests as never-NULL booleans. ``ds``, ``de``, ``t`` and ``d8`` are values or columns."""
    ds, de, t, d8 = _lit(ds), _lit(de), _lit(t), _lit(d8)
    e = F.coalesce(end, start)
    covers = F.coalesce((start <= ds) & (ds <= e), F.lit(False))
    starts = F.coalesce((start >= ds) & (start <= de) & (t < e), F.lit(False))
    channel = F.coalesce(
        (nudge_id == F.lit(CHANNEL_NUDGE_ID)) & is_compact_datetime(start) & (F.substring(start, 1, 8) == d8),
        F.lit(False),
    )
    return covers, starts, channel


def is_active(start: Column, end: Column, nudge_id: Column, ds, de, t, d8) -> Column:
    covers, starts, channel = activity_flags(start, end, nudge_id, ds, de, t, d8)
    return covers | starts | channel


def scan_bound(start: Column, end: Column, first_ds: str, last_de: str) -> Column:
    """A pushable range implied by activity on any day from ``first_ds``'s to ``last_de``'s."""
    return (start <= F.lit(last_de)) & ((end >= F.lit(first_ds)) | (start >= F.lit(first_ds)))


def active_filter(ctx: RunContext) -> Column:
    s, e, n = F.col("start_dt"), F.col("end_dt"), F.col("nudge_id")
    return scan_bound(s, e, ctx.day_start, ctx.day_end) & is_active(
        s, e, n, ctx.day_start, ctx.day_end, ctx.t, ctx.d8)


def active_slots(slot: DataFrame, ctx: RunContext) -> DataFrame:
    """Slots active on the context's target day, all columns kept."""
    return slot.filter(active_filter(ctx))


def slot_branches(slot: DataFrame, ctx: RunContext) -> DataFrame:
    covers, starts, channel = activity_flags(
        F.col("start_dt"), F.col("end_dt"), F.col("nudge_id"), ctx.day_start, ctx.day_end, ctx.t, ctx.d8)
    return slot.select(
        "slot_id",
        covers.alias("covers_day_start"),
        starts.alias("starts_on_day_unexpired"),
        channel.alias("channel_on_day"),
    )


def channel_on_day(slot: DataFrame, ctx: RunContext) -> DataFrame:
    """Channel-specific prompts whose start is a valid stamp dated D (end and time of day ignored)."""
    s = F.col("start_dt")
    return slot.filter(
        (F.col("nudge_id") == F.lit(CHANNEL_NUDGE_ID))
        & (s >= F.lit(ctx.day_start)) & (s <= F.lit(ctx.day_end))
        & is_compact_datetime(s) & (F.substring(s, 1, 8) == F.lit(ctx.d8))
    )


def active_dates(slot: DataFrame, dates: DateRange, column: str = "save_date") -> DataFrame:
    """One row per (slot, date of the range on which it is active), as ``yyyyMMdd`` in ``column``.

    Each slot evaluates the two text-comparison tests against the range's date list in-row (a
    parameter-sized array, not a table), so no join or cross product is planned and only active
    pairs are emitted. The channel test can hold on at most one date, so it is evaluated once per
    slot, outside the per-date lambda, and its date is added to the list.
    """
    d8s = dates.d8_list()
    if not d8s:
        return slot.limit(0).withColumn(column, F.lit(None).cast("string"))
    hms = dates.hms
    s, e = F.col("start_dt"), F.coalesce(F.col("end_dt"), F.col("start_dt"))
    bounded = slot.filter(scan_bound(s, F.col("end_dt"), d8s[0] + "000000", d8s[-1] + "235959"))
    day_list = F.array(*[F.lit(d) for d in d8s])

    def text_tests(d):
        ds, de, t = F.concat(d, F.lit("000000")), F.concat(d, F.lit("235959")), F.concat(d, F.lit(hms))
        covers = (s <= ds) & (ds <= e)
        starts = (s >= ds) & (s <= de) & (t < e)
        return F.coalesce(covers | starts, F.lit(False))

    start_day = F.substring(s, 1, 8)
    channel = F.coalesce(
        (F.col("nudge_id") == F.lit(CHANNEL_NUDGE_ID)) & is_compact_datetime(s) & F.array_contains(day_list, start_day),
        F.lit(False))
    hits = F.array_distinct(F.concat(
        F.filter(day_list, text_tests),
        F.when(channel, F.array(start_day)).otherwise(F.array().cast("array<string>"))))
    return bounded.withColumn(column, F.explode(hits))


def d8_to_log_time(d8: Column) -> Column:
    """``yyyyMMdd`` to ``yyyy.MM.dd``."""
    return F.concat_ws(".", F.substring(d8, 1, 4), F.substring(d8, 5, 2), F.substring(d8, 7, 2))
