"""Lookalike audiences: devices outside a seed segment whose segments resemble its members'.

Every other segment token gets a smoothed log-likelihood ratio, log P(token | member) /
P(token | non-member), from two counts per token, and a device scores the sum of its tokens' weights.
Non-members that have not opted out of all prompts extend the seed when they score above the median
member. Token weights form a table bounded by the number of distinct tokens and are broadcast behind
a size check; every device is scored, none is sampled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.context import RunContext
from slotcast.functions.lists import tokens
from slotcast.operators.joins import small
from slotcast.operators.targeting import active_segments
from slotcast.plans.profiles import device_profiles
from slotcast.sources.catalog import Catalog
from slotcast.sources.scratch import written


def default_seed(profiles: DataFrame, seg: DataFrame) -> int | None:
    """The active segment with the most member profiles, the smallest id among equals."""
    t = profiles.select(F.explode(tokens(F.col("seg_ids"))).alias("token")).groupBy("token").count()
    live = active_segments(seg).select(F.col("seg_id").cast("string").alias("token"), "seg_id")
    best = t.join(small(live), "token").orderBy(F.col("count").desc(), F.col("seg_id")).select("seg_id").first()
    return int(best.seg_id) if best else None


def members_and_tokens(profiles: DataFrame, seed: int) -> DataFrame:
    """(stb_id, exclude_all_yn, member, toks): whether a profile lists the seed, and its other tokens."""
    token = F.lit(str(seed))
    return profiles.select("stb_id", "exclude_all_yn", tokens(F.col("seg_ids")).alias("toks")).select(
        "stb_id", "exclude_all_yn", F.array_contains("toks", token).alias("member"),
        F.array_remove("toks", token).alias("toks"))


def token_weights(devices: DataFrame) -> DataFrame:
    """(token, w): the log-likelihood ratio of each token between members and others."""
    sizes = devices.agg(F.count_if("member").alias("nm"), F.count_if(~F.col("member")).alias("nn"))
    counts = devices.select("member", F.explode("toks").alias("token")).groupBy("token").agg(
        F.count_if("member").alias("cm"), F.count_if(~F.col("member")).alias("cn"))
    nm, nn = sizes.select("nm").scalar(), sizes.select("nn").scalar()
    return counts.select(
        "token", (F.log((F.col("cm") + 1) / (nm + 2)) - F.log((F.col("cn") + 1) / (nn + 2))).alias("w"))


def scores(devices: DataFrame, weights: DataFrame) -> DataFrame:
    """(stb_id, exclude_all_yn, member, score) of every device with a token besides the seed."""
    listed = devices.select("stb_id", "exclude_all_yn", "member", F.explode("toks").alias("token"))
    return listed.join(small(weights), "token").groupBy("stb_id", "exclude_all_yn", "member").agg(
        F.sum("w").alias("score"))


def lookalike(profiles: DataFrame, seed: int) -> DataFrame:
    devices = members_and_tokens(profiles, seed)
    scored = scores(devices, token_weights(devices))
    typical = scored.filter("member").agg(F.percentile_approx("score", 0.5, 10000).alias("s")).scalar()
    chosen = scored.filter(~F.col("member") & (F.col("exclude_all_yn") != F.lit("Y")) & (F.col("score") > typical))
    return chosen.select(F.lit(seed).cast("bigint").alias("seed_seg_id"), "stb_id", F.col("score").cast("double"))


def run_segment_lookalike(spark: SparkSession, source: str, seed: int | None = None, as_of=None) -> DataFrame:
    cat = Catalog(spark, source)
    # Every step reads the profiles, so they are built and stored once.
    profiles = written(device_profiles(cat["stb_info"], RunContext.of(as_of)).select("stb_id", "exclude_all_yn", "seg_ids"), "profiles")
    if seed is None:
        seed = default_seed(profiles, cat["seg"])
    if seed is None:
        return spark.createDataFrame([], "seed_seg_id bigint, stb_id string, score double")
    return lookalike(profiles, seed)
