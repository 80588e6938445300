"""Exact order statistics without gathering a column into one task.

An exact percentile aggregate keeps every distinct value in one buffer. Instead, a quantile sketch
brackets the wanted rank, a distributed count fixes the rank below the bracket, and only the values
inside the bracket (a few per hundred thousand) are sorted to pick the exact value. If the sketch
misses, the bracket widens and the step repeats, so the answer is always exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotcast.operators.joins import small

SKETCH_ACCURACY = 100_000


def kth_smallest(df: DataFrame, column: str, k: int):
    """The ``k``-th smallest non-NULL value of ``column`` (1-based), or None when there are fewer."""
    values = df.select(F.col(column).alias("v")).filter(F.col("v").isNotNull())
    n = values.count()
    if k < 1 or k > n:
        return None
    q = k / n
    delta = 3.0 / SKETCH_ACCURACY
    while True:
        lo_q, hi_q = max(0.0, q - delta), min(1.0, q + delta)
        lo, hi = values.agg(F.percentile_approx("v", [lo_q, hi_q], SKETCH_ACCURACY).alias("b")).first().b
        if lo_q == 0.0:
            lo = values.agg(F.min("v")).first()[0]
        if hi_q == 1.0:
            hi = values.agg(F.max("v")).first()[0]
        counts = values.agg(
            F.count(F.when(F.col("v") < F.lit(lo), 1)).alias("below"),
            F.count(F.when((F.col("v") >= F.lit(lo)) & (F.col("v") <= F.lit(hi)), 1)).alias("inside"),
        ).first()
        if counts.below < k <= counts.below + counts.inside:
            inside = values.filter((F.col("v") >= F.lit(lo)) & (F.col("v") <= F.lit(hi)))
            return inside.orderBy("v").offset(k - counts.below - 1).first().v
        delta *= 4


def lower_median(df: DataFrame, column: str):
    """The lower median: the ``ceil(n/2)``-th smallest value."""
    n = df.filter(F.col(column).isNotNull()).count()
    return kth_smallest(df, column, (n + 1) // 2) if n else None


def grouped_kth_values(values: DataFrame, groups: list[str], column: str, percents: list[int]) -> DataFrame:
    """Exact per-group ``X``-th percentiles: the smallest value d such that at least X% of the group's
    values are <= d, for each X in ``percents`` (whole numbers). NULL is one group value.

    Per group and percent, a quantile sketch brackets the target rank; one distributed pass counts
    the values below each bracket, and only values inside a bracket are counted by value and ranked.
    A bracket that misses its rank is widened and the step repeats, so results are exact. Returns
    one row per group with a column ``p<X>`` per percent.
    """
    v = values.select(F.struct(*groups).alias("_g"), F.col(column).alias("_v")).filter(F.col("_v").isNotNull())
    pcts = [int(x) for x in percents]
    sized = v.groupBy("_g").agg(F.count(F.lit(1)).alias("_n"))
    targets = sized.select("_g", F.explode(F.array(*[F.lit(x) for x in pcts])).alias("_pct"), "_n").select(
        "_g", "_pct", F.greatest(F.lit(1), F.ceil(F.col("_n") * F.col("_pct") / 100)).cast("bigint").alias("_k"))
    delta = 3.0 / SKETCH_ACCURACY
    while True:
        qs = []
        for x in pcts:
            qs += [max(0.0, x / 100 - delta), min(1.0, x / 100 + delta)]
        sketch = v.groupBy("_g").agg(F.percentile_approx("_v", qs, SKETCH_ACCURACY).alias("_q"),
                                     F.min("_v").alias("_min"), F.max("_v").alias("_max"))
        cases = []
        for i, x in enumerate(pcts):
            lo = F.col("_min") if qs[2 * i] == 0.0 else F.col("_q")[2 * i]
            hi = F.col("_max") if qs[2 * i + 1] == 1.0 else F.col("_q")[2 * i + 1]
            cases.append(F.struct(F.lit(x).alias("_pct"), lo.alias("_lo"), hi.alias("_hi")))
        brackets = sketch.select("_g", F.explode(F.array(*cases)).alias("_b")).select("_g", "_b.*")
        bounds = targets.join(brackets, ["_g", "_pct"])
        tagged = v.join(small(bounds), "_g").select(
            "_g", "_pct", "_k", "_v",
            (F.col("_v") < F.col("_lo")).alias("_below"),
            ((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi"))).alias("_inside"))
        counts = tagged.groupBy("_g", "_pct", "_k").agg(
            F.count(F.when(F.col("_below"), 1)).alias("_nb"), F.count(F.when(F.col("_inside"), 1)).alias("_ni"))
        hit = (F.col("_nb") < F.col("_k")) & (F.col("_k") <= F.col("_nb") + F.col("_ni"))
        if counts.filter(~hit).count() == 0:
            break
        delta *= 4
    inside = tagged.filter("_inside").groupBy("_g", "_pct", "_k", "_v").agg(F.count(F.lit(1)).alias("_c"))
    inside = inside.join(counts.select("_g", "_pct", "_nb"), ["_g", "_pct"])
    w = Window.partitionBy("_g", "_pct").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = inside.select("*", (F.col("_nb") + F.sum("_c").over(w)).alias("_cum"))
    picked = ranked.filter(F.col("_cum") >= F.col("_k")).groupBy("_g", "_pct").agg(F.min("_v").alias("_val"))
    wide = picked.groupBy("_g").agg(*[F.max(F.when(F.col("_pct") == x, F.col("_val"))).alias(f"p{x}") for x in pcts])
    return wide.select(*[F.col("_g")[g].alias(g) for g in groups], *[f"p{x}" for x in pcts])
