"""Mixes the sources of a corpus to target weights, counted in words.

Every source gets a share of the mix by its weight, but at most `max_epochs` times its own size; what
it cannot take goes to the others by weight. Its documents stand in a hash-random order, running
totals of their words are worked out over ranges of that order, and the order is cut where the
source's budget is used up. A budget above the source's size repeats the whole source first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotcast.llm.ranking import group_ids, random_position, running_total
from slotcast.llm.tables import read_table, saved, unused_name, with_row_key

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)


def source_targets(sources: DataFrame, weights: tuple[int, ...], share: float, max_epochs: int) -> DataFrame:
    """Adds `target`, the words that each source gives to the mix.

    `sources` has one row per source with `group` and `source_size`. Weights repeat in the order of
    the groups. The common level L in target = min(cap, L * weight) is the largest level found when
    sources reach their caps one after another, in the order of cap / weight.
    """
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("group") % len(weights) + 1)
    cap = F.col("source_size") * float(max_epochs)
    filling = Window.orderBy(F.col("_cap") / F.col("_weight"), "group")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    every = Window.partitionBy(F.lit(0))
    total = F.sum("source_size").over(every) * share
    level = (total - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))) / F.sum("_weight").over(after)
    return (sources.withColumn("_weight", weight).withColumn("_cap", cap).withColumn("_level", level)
            .withColumn("target", F.least(F.col("_cap"), F.max("_level").over(every) * F.col("_weight")))
            .drop("_weight", "_cap", "_level"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, max_epochs: int = 2,
                seed: int = 0, keep: tuple[str, ...] = ("doc_id", "source")) -> DataFrame:
    """The mix: columns `keep` of every document, with `size`, `source_size`, `target` and `taken`.

    `taken` counts the words the mix takes from the document, repeats included; the last document of a
    source's budget gives only the words still missing. A null or empty text has size 0 and gives
    nothing; null is a source of its own, the last in order. Repeated rows are separate documents. An
    input column named like a result column is replaced by it. Same rows and seed, same mix.
    """
    sized = saved(docs.select(
        F.struct(*keep).alias("row"), F.col("source").alias("of"), F.col("doc_id").alias("id"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        random_position(seed, F.col("doc_id")).alias("position")), "mix")
    sources = source_targets(group_ids(sized, "of", F.sum("size").alias("source_size")), weights, share, max_epochs)
    rows = sized.join(sources.withColumnRenamed("of", "_of"), F.col("of").eqNullSafe(F.col("_of"))).drop("_of")
    placed = running_total(rows, "group", F.col("group_rows"), "position", ["id", "size"], F.col("size"), "earlier")
    budget = F.floor(F.col("target") + 0.5)
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - epochs * F.col("source_size")
    part = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("earlier")))
    results = ["size", "source_size", "target", "taken"]
    return placed.withColumn("taken", (epochs * F.col("size") + part).cast("long")).select(
        *[F.col("row")[c].alias(c) for c in keep if c not in results], *results)


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix with the columns of `docs`, each as often as the mix takes it.

    A document cut by its source's budget comes whole if at least half of its words are taken. Every row
    counts by itself, also without a doc_id or with a repeated one.
    """
    key, time = unused_name(docs, "row_key"), unused_name(docs, "time")
    keyed = with_row_key(docs, key)
    taken = F.floor(F.col("taken") / F.col("size") + 0.5).cast("int")
    mix = mix_sources(keyed, keep=(key,), **options).filter("size > 0").select(key, F.sequence(F.lit(1), taken).alias(time), taken.alias("n"))
    chosen = mix.filter("n > 0").select(key, time)
    return keyed.join(chosen, key).withColumn(time, F.explode(time)).select(*docs.columns)


def run_source_mix(spark: SparkSession, source: str) -> DataFrame:
    return mix_sources(read_table(spark, source, "documents"), keep=("doc_id",))
