"""Device profiles: one normalised record per set-top box from its latest load.

The latest load of a device is found with a hash aggregate of ``max(struct(load_seq, ...))``, not a
window: map-side partial aggregation collapses each device's loads inside every input task before
the shuffle, so the placeholder id (about a tenth of all loads) never lands whole in one task.
``load_seq`` is unique, so the winner is deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.context import RunContext
from slotcast.functions.lists import split_id_list, tokens
from slotcast.operators.selection import lower_median
from slotcast.sources.catalog import Catalog

RAW_COLUMNS = ["stb_id", "exclude_all_yn", "seg_ids", "exclude_menu_ids", "load_seq"]


def latest_rows(stb_info: DataFrame) -> DataFrame:
    """Each device's load with the largest ``load_seq``, all five columns unchanged."""
    w = stb_info.groupBy("stb_id").agg(
        F.max(F.struct("load_seq", "exclude_all_yn", "seg_ids", "exclude_menu_ids")).alias("_w"))
    return w.select("stb_id", "_w.exclude_all_yn", "_w.seg_ids", "_w.exclude_menu_ids", "_w.load_seq")


def normalise(latest: DataFrame, ctx: RunContext, keep_seq: bool = False) -> DataFrame:
    """Opt-out flag defaults to 'N'; id lists split at every comma; ``service_day`` from the clock."""
    cols: list[Column | str] = [
        "stb_id",
        F.coalesce(F.col("exclude_all_yn"), F.lit("N")).alias("exclude_all_yn"),
        F.lit(ctx.version_stamp).alias("service_day"),
        split_id_list(F.col("seg_ids")).alias("seg_ids"),
        split_id_list(F.col("exclude_menu_ids")).alias("exclude_menu_ids"),
    ]
    if keep_seq:
        cols.append("load_seq")
    return latest.select(*cols)


def device_profiles(stb_info: DataFrame, ctx: RunContext, keep_seq: bool = False) -> DataFrame:
    return normalise(latest_rows(stb_info), ctx, keep_seq)


def run_device_profiles(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    return device_profiles(Catalog(spark, source)["stb_info"], RunContext.of(as_of))


def run_latest_device_rows(spark: SparkSession, source: str) -> DataFrame:
    return latest_rows(Catalog(spark, source)["stb_info"])


def run_device_duplicate_report(spark: SparkSession, source: str) -> DataFrame:
    """Devices loaded more than once: load count, distinct value triples, first and last load."""
    s = Catalog(spark, source)["stb_info"]
    agg = s.groupBy("stb_id").agg(
        F.count(F.lit(1)).alias("loads"),
        F.count_distinct(F.struct("exclude_all_yn", "seg_ids", "exclude_menu_ids")).alias("variants"),
        F.min("load_seq").alias("first_seq"), F.max("load_seq").alias("last_seq"))
    return agg.filter(F.col("loads") >= 2)


def split_point(stb_info: DataFrame, split=None) -> Column:
    """The split load, by default the exact lower median of all ``load_seq`` values."""
    if split is None:
        split = lower_median(stb_info, "load_seq")
    return F.lit(int(split) if split is not None else 0).cast("bigint")


def run_segment_device_counts(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """Profiles listing each distinct ``seg_ids`` element ('' and padded values are their own tokens)."""
    p = device_profiles(Catalog(spark, source)["stb_info"], RunContext.of(as_of))
    t = p.select("stb_id", F.explode(F.array_distinct("seg_ids")).alias("seg_token"))
    return t.groupBy("seg_token").agg(F.count(F.lit(1)).alias("devices"))


def run_menu_opt_out_counts(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    p = device_profiles(Catalog(spark, source)["stb_info"], RunContext.of(as_of))
    t = p.select("stb_id", F.explode(F.array_distinct("exclude_menu_ids")).alias("menu_id"))
    return t.groupBy("menu_id").agg(F.count(F.lit(1)).alias("devices"))


def old_and_new_profiles(stb_info: DataFrame, split=None) -> DataFrame:
    """Per device its profile before the split load (NULL if it had none) and its current one, in one aggregation."""
    cut = split_point(stb_info, split)
    load = F.struct("load_seq", F.struct(
        F.coalesce("exclude_all_yn", F.lit("N")).alias("exclude_all_yn"), "seg_ids", "exclude_menu_ids").alias("profile"))
    return stb_info.groupBy("stb_id").agg(
        F.max(F.when(F.col("load_seq") < cut, load)).alias("old"), F.max(load).alias("new")).select(
        "stb_id", F.col("old.profile").alias("old"), F.col("new.profile").alias("new"))


def device_profile_diff(stb_info: DataFrame, split=None) -> DataFrame:
    """Devices whose profile a newer load added or changed; equal raw lists are equal element by element."""
    change = F.when(F.col("old").isNull(), "added").when(~F.col("old").eqNullSafe(F.col("new")), "changed")
    return old_and_new_profiles(stb_info, split).select("stb_id", change.alias("change")).filter("change is not null")


def run_device_profile_diff(spark: SparkSession, source: str, as_of=None, split=None) -> DataFrame:
    return device_profile_diff(Catalog(spark, source)["stb_info"], split)


def segment_churn(stb_info: DataFrame, split=None) -> DataFrame:
    """Per token: devices that joined it (new devices included) and devices that left it.

    Both lists stand in one row, so their differences are taken there and only counted afterwards.
    """
    both = old_and_new_profiles(stb_info, split).select(
        *[tokens(split_id_list(F.col(f"{side}.seg_ids"))).alias(side) for side in ("old", "new")])
    moves = both.select(F.explode(F.concat(
        F.transform(F.array_except("new", "old"), lambda t: F.struct(t.alias("seg_token"), F.lit(1).alias("gained"), F.lit(0).alias("lost"))),
        F.transform(F.array_except("old", "new"), lambda t: F.struct(t.alias("seg_token"), F.lit(0).alias("gained"), F.lit(1).alias("lost"))),
    )).alias("move")).select("move.*")
    return moves.groupBy("seg_token").agg(F.sum("gained").alias("gained"), F.sum("lost").alias("lost"))


def run_segment_churn(spark: SparkSession, source: str, as_of=None, split=None) -> DataFrame:
    return segment_churn(Catalog(spark, source)["stb_info"], split)


def run_distinct_devices_approx(spark: SparkSession, source: str, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct device ids (relative standard deviation ``rsd``)."""
    s = Catalog(spark, source)["stb_info"]
    return s.agg(F.approx_count_distinct("stb_id", rsd).cast("double").alias("devices"))


def token_counts(stb_info: DataFrame, ctx: RunContext) -> DataFrame:
    """Profiles listing each distinct element. A profile lists it once, so a count that combines map-side
    costs less than a sketch of device ids and has no error."""
    listed = device_profiles(stb_info, ctx).select(F.explode(F.array_distinct("seg_ids")).alias("seg_token"))
    return listed.groupBy("seg_token").agg(F.count(F.lit(1)).cast("double").alias("devices"))


def run_segment_device_counts_approx(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    return token_counts(Catalog(spark, source)["stb_info"], RunContext.of(as_of))


def run_segment_heavy_hitters_approx(spark: SparkSession, source: str, as_of=None, k: int = 20) -> DataFrame:
    """The ``k`` largest segments by profile count ('' ignored): a top-k report."""
    counts = token_counts(Catalog(spark, source)["stb_info"], RunContext.of(as_of)).filter("seg_token <> ''")
    return counts.orderBy(F.col("devices").desc(), F.col("seg_token")).limit(k)

