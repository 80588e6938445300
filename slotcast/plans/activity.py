"""The exact moments at which each slot becomes active and stops being so.

On a date D a slot is active from D 00:00:00 on. It stays active all day if it covers the start of the day, or is
a channel prompt of that date; a slot that starts on D is active up to the last second whose stamp is
smaller than its end. A slot that ends on the date of its start covers no later date, so its active
dates follow each other without a gap and make one window.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.context import CHANNEL_NUDGE_ID, DateRange
from slotcast.functions.timestamps import compact_seconds, is_compact_datetime, seconds_to_compact
from slotcast.operators.schedule import scan_bound
from slotcast.sources.catalog import Catalog


def seconds_before(end: Column) -> Column:
    """How many seconds ``hhmmss`` of a day sort before ``end``, which may be any text.

    Hours that lie before it as a whole are counted first. Minutes, and then seconds, can only lie before it
    in the hour that ``end`` begins with.
    """
    def passed(text: Column, units: int, rest: str) -> Column:
        values = F.array(*[F.lit(f"{i:02d}{rest}") for i in range(units)])
        return F.size(F.filter(values, lambda v: v < text))

    def begins(place: int, n: Column) -> Column:
        return F.substring(end, place, 2) == F.lpad(n.cast("string"), 2, "0")

    hours, minutes = passed(end, 24, "5959"), passed(F.substring(end, 3, 99), 60, "59")
    seconds = F.when(begins(3, minutes), passed(F.substring(end, 5, 99), 60, "")).otherwise(0)
    return hours * 3600 + F.when(begins(1, hours), minutes * 60 + seconds).otherwise(0)


def slot_activity_windows(slot: DataFrame, first: date, last: date) -> DataFrame:
    """First and last active second of every slot that is active at some moment of the dates ``first`` to ``last``."""
    days = DateRange(first, last).d8_list()
    start, end = F.col("start_dt"), F.col("end_dt")
    if not days:
        return slot.limit(0).select("slot_id", start.alias("from_at"), end.alias("to_at"))
    stop = F.coalesce(end, start)

    def active(day: Column) -> Column:
        opening = F.concat(day, F.lit("000000"))
        return (start <= F.concat(day, F.lit("235959"))) & (opening <= stop) & ((start <= opening) | (opening < stop))

    own_day = F.substring(start, 1, 8)
    channel = F.when((F.col("nudge_id") == F.lit(CHANNEL_NUDGE_ID)) & is_compact_datetime(start)
                     & own_day.between(days[0], days[-1]), own_day)
    bounded = slot.filter(scan_bound(start, end, days[0] + "000000", days[-1] + "235959"))
    dated = bounded.select("slot_id", start, end, channel.alias("channel"), F.filter(F.array(*map(F.lit, days)), active).alias("days"))
    found = dated.select("slot_id", start, end, "channel", F.least("channel", F.get("days", F.lit(0))).alias("first_day"),
                         F.greatest("channel", F.get("days", F.size("days") - 1)).alias("last_day")).filter("last_day is not null")
    last = F.col("last_day")
    whole = ((start <= F.concat(last, F.lit("000000"))) | last.eqNullSafe(F.col("channel"))
             | (stop > F.concat(last, F.lit("235959"))))
    length = F.when(whole, 86400).otherwise(seconds_before(F.substring(stop, 9, 99)))
    closed = found.select("slot_id", "first_day", "last_day", length.cast("bigint").alias("length"))
    midnight = compact_seconds(F.concat("last_day", F.lit("000000")))
    return closed.select("slot_id", F.concat("first_day", F.lit("000000")).alias("from_at"),
                         seconds_to_compact(midnight + F.col("length") - 1).alias("to_at"))


def run_slot_activity_windows(spark: SparkSession, source: str, first=None, last=None) -> DataFrame:
    dates = DateRange.of(first, last)
    return slot_activity_windows(Catalog(spark, source)["slot"], dates.first, dates.last)
