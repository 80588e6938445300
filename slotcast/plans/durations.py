"""Slot durations per prompt kind, and peak concurrency per screen position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotcast.functions.timestamps import compact_seconds, is_compact_datetime, seconds_to_compact
from slotcast.operators.selection import grouped_kth_values
from slotcast.sources.catalog import Catalog

# Events of one (placement, position) are prefix-summed per day bucket, then offset by the totals
# of earlier buckets, so no task ever holds more than one position-day of events.
BUCKET_SECONDS = 86_400


def durations(slot: DataFrame) -> DataFrame:
    """(nudge_id, seconds) for slots whose start and end are valid stamps with end >= start."""
    ok = is_compact_datetime(F.col("start_dt")) & is_compact_datetime(F.col("end_dt")) & (
        F.col("end_dt") >= F.col("start_dt"))
    return slot.filter(ok).select(
        "nudge_id", (compact_seconds(F.col("end_dt")) - compact_seconds(F.col("start_dt"))).alias("seconds"))


def run_slot_duration_stats(spark: SparkSession, source: str) -> DataFrame:
    """Count, extremes, mean and exact 50th/90th percentiles of durations per prompt kind."""
    d = durations(Catalog(spark, source)["slot"])
    basic = d.groupBy("nudge_id").agg(
        F.count(F.lit(1)).alias("slots"), F.min("seconds").alias("min_seconds"),
        F.max("seconds").alias("max_seconds"), F.avg("seconds").cast("double").alias("avg_seconds"))
    pct = grouped_kth_values(d, ["nudge_id"], "seconds", [50, 90])
    out = basic.join(pct, basic["nudge_id"].eqNullSafe(pct["nudge_id"]), "left").select(
        basic["nudge_id"], "slots", "min_seconds", "max_seconds", "avg_seconds",
        F.col("p50").cast("bigint").alias("p50_seconds"), F.col("p90").cast("bigint").alias("p90_seconds"))
    return out


def run_slot_duration_quantiles_approx(spark: SparkSession, source: str, accuracy: int = 10_000) -> DataFrame:
    """Sketch percentiles (rank error at most 1/accuracy of the group) of durations per prompt kind."""
    d = durations(Catalog(spark, source)["slot"])
    q = d.groupBy("nudge_id").agg(
        F.count(F.lit(1)).alias("slots"),
        F.percentile_approx("seconds", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return q.select("nudge_id", "slots", F.col("_q")[0].cast("bigint").alias("p50_seconds"),
                    F.col("_q")[1].cast("bigint").alias("p90_seconds"), F.col("_q")[2].cast("bigint").alias("p99_seconds"))


def peak_overlap(slot: DataFrame) -> DataFrame:
    """Per (exposure_id, slot_idx): valid slots, the largest number of them sharing one instant, and
    the earliest such instant. Intervals are closed, to the second.

    A sweep: +1 at each start, -1 one second after each end, summed per instant; the running sum at
    an instant is the number of intervals containing it.
    """
    end = F.coalesce(F.col("end_dt"), F.col("start_dt"))
    ok = (F.col("exposure_id").isNotNull() & F.col("slot_idx").isNotNull() & is_compact_datetime(F.col("start_dt"))
          & is_compact_datetime(end) & (end >= F.col("start_dt")))
    s = slot.filter(ok).select("exposure_id", "slot_idx", compact_seconds(F.col("start_dt")).alias("_s"),
                               compact_seconds(end).alias("_e"))
    g = ["exposure_id", "slot_idx"]
    counts = s.groupBy(*g).agg(F.count(F.lit(1)).alias("slots"))
    ev = s.select(*g, F.explode(F.array(F.struct(F.col("_s").alias("t"), F.lit(1).alias("d")),
                                        F.struct((F.col("_e") + 1).alias("t"), F.lit(-1).alias("d")))).alias("_x"))
    ev = ev.groupBy(*g, F.col("_x.t").alias("t")).agg(F.sum("_x.d").alias("d"))
    ev = ev.withColumn("_b", F.floor(F.col("t") / BUCKET_SECONDS))
    local = Window.partitionBy(*g, "_b").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    ev = ev.select("*", F.sum("d").over(local).alias("_local"))
    totals = ev.groupBy(*g, "_b").agg(F.sum("d").alias("_tot"))
    prior = Window.partitionBy(*g).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*g, "_b", F.coalesce(F.sum("_tot").over(prior), F.lit(0)).alias("_off"))
    running = ev.join(offsets, [*g, "_b"]).select(*g, "t", (F.col("_local") + F.col("_off")).alias("_run"))
    best = running.groupBy(*g).agg(F.max(F.struct("_run", (-F.col("t")).alias("_neg_t"))).alias("_m"))
    out = counts.join(best, g).select(
        *g, "slots", F.col("_m._run").cast("bigint").alias("peak"),
        seconds_to_compact(-F.col("_m._neg_t")).alias("peak_at"))
    return out


def run_placement_peak_overlap(spark: SparkSession, source: str) -> DataFrame:
    return peak_overlap(Catalog(spark, source)["slot"])
