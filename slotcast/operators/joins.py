"""Join helpers: broadcast only behind a size check, with a shuffle join beyond it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookup tables (segments, templates, models, placements, kinds, settings) are fixed-size; this
# bound still guards every broadcast in case one grows.
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int | None:
    """Catalyst's size estimate of the optimised plan, from file sizes and statistics; no job runs."""
    try:
        size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        return size if isinstance(size, int) else int(size.toString())
    except Exception:
        return None


def small(df: DataFrame, limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """``df`` with a broadcast hint when its estimated size is within ``limit``.

    Without a trustworthy estimate no hint is added and Spark's own size-checked choice applies
    (``autoBroadcastJoinThreshold``, re-checked at runtime by adaptive execution).
    """
    size = estimated_bytes(df)
    if size is not None and size <= limit:
        return F.broadcast(df)
    return df


def measured_bytes(df: DataFrame) -> int:
    """The size of ``df``'s rows written as JSON text, summed by a job; nothing is collected."""
    return df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0


def fits(df: DataFrame, limit: int = DEFAULT_BROADCAST_LIMIT) -> bool:
    """Whether ``df`` is within ``limit``. Estimates multiply the inputs of a join, so a larger one is
    checked by measuring the rows."""
    size = estimated_bytes(df)
    return (size is not None and size <= limit) or measured_bytes(df) <= limit


DEFAULT_SALT_BUCKETS = 32


def skew_safe_join(big: DataFrame, other: DataFrame, keys: list[str], spread_by: str,
                   buckets: int = DEFAULT_SALT_BUCKETS, limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """Inner equi-join on ``keys`` where one key value may hold a large share of ``big``'s rows.

    When ``other`` fits the broadcast bound it is broadcast and no key is ever gathered in one task.
    Otherwise ``big`` rows get a salt from a hash of ``spread_by`` and ``other`` is replicated once per
    salt value, so each key's rows of ``big`` are split over ``buckets`` tasks; the result is the
    same as the plain join.
    """
    if fits(other, limit):
        return big.join(F.broadcast(other), keys, "inner")
    salted = big.withColumn("_salt", F.pmod(F.xxhash64(F.col(spread_by)), F.lit(buckets)))
    copies = other.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    return salted.join(copies, [*keys, "_salt"], "inner").drop("_salt")
