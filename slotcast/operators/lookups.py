"""Global settings and per-placement display policies.

Colours are uncorrelated scalar lookups: no setting gives NULL, two settings of one name fail the
job. Display policies are looked up by placement code: placement '2' takes its zapping and
programme-guide timing from attribute row (2, 2); placement '1' takes break-time timing from (1, 1)
and channel-specific timing from (1, 14); any other placement takes ``show_time,roll_time`` from its
single attribute row, and two or more rows fail the job only when a row actually uses that placement.
The slot's own prompt kind plays no part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotcast.operators.joins import small

BASE_COLOR = "base_color"
ACC_COLOR = "acc_color"
ZAPPING_EXPOSURE = "2"
BREAKTIME_EXPOSURE = "1"
POLICY_COLUMNS = ["zapping_policy", "display_epg_policy", "display_breaktime_policy",
                  "display_specific_policy", "display_general_policy"]


def setting(system_setting: DataFrame, name: str) -> Column:
    """Scalar subquery for one setting's value (NULL when absent, an error when repeated)."""
    return system_setting.filter(F.col("name") == F.lit(name)).select("value").scalar()


def colours(system_setting: DataFrame) -> tuple[Column, Column]:
    return setting(system_setting, BASE_COLOR), setting(system_setting, ACC_COLOR)


def _pair(a: str, b: str) -> Column:
    return F.concat(F.col(a).cast("string"), F.lit(","), F.col(b).cast("string"))


def exposure_policy_table(attr: DataFrame) -> DataFrame:
    """One row per placement code in the attribute table, with the five policies' inputs.

    ``_general_rows`` and ``_general_value`` feed ``general_policy``; the error for a placement with
    several rows is raised only where a policy row uses it.
    """
    e, n = F.col("exposure_id"), F.col("nudge_id")
    return attr.groupBy("exposure_id").agg(
        F.max(F.when(n == "2", _pair("try_cnt", "time_cnt"))).alias("_zap"),
        F.max(F.when(n == "2", F.col("show_time"))).alias("_epg"),
        F.max(F.when(n == "1", _pair("show_time", "roll_time"))).alias("_brk"),
        F.max(F.when(n == "14", F.col("show_time"))).alias("_spc"),
        F.count(F.lit(1)).alias("_general_rows"),
        F.max(_pair("show_time", "roll_time")).alias("_general_value"),
    ).select(
        e,
        F.when(e == ZAPPING_EXPOSURE, F.col("_zap")).alias("zapping_policy"),
        F.when(e == ZAPPING_EXPOSURE, F.col("_epg")).cast("int").alias("display_epg_policy"),
        F.when(e == BREAKTIME_EXPOSURE, F.col("_brk")).alias("display_breaktime_policy"),
        F.when(e == BREAKTIME_EXPOSURE, F.col("_spc")).cast("int").alias("display_specific_policy"),
        "_general_rows", "_general_value",
    )


def uses_general_policy(exposure_id: Column) -> Column:
    return exposure_id.isNotNull() & ~exposure_id.isin(BREAKTIME_EXPOSURE, ZAPPING_EXPOSURE)


def ambiguous_policy(exposure_id: Column) -> Column:
    """Whether the placement of a row joined with ``exposure_policy_table`` has several general policies."""
    return F.coalesce(uses_general_policy(exposure_id) & (F.col("_general_rows") > 1), F.lit(False))


def general_policy(exposure_id: Column) -> Column:
    """``display_general_policy`` over a row joined with ``exposure_policy_table``."""
    return F.when(
        uses_general_policy(exposure_id),
        F.when(
            ambiguous_policy(exposure_id),
            F.raise_error(F.concat(F.lit("placement "), exposure_id,
                                   F.lit(" has several display attribute rows"))).cast("string"),
        ).otherwise(F.col("_general_value")),
    )


def policy_columns(exposure_id: Column) -> list[Column]:
    return [
        F.col("zapping_policy"), F.col("display_epg_policy"), F.col("display_breaktime_policy"),
        F.col("display_specific_policy"), general_policy(exposure_id).alias("display_general_policy"),
    ]


def exposure_display_policies(slot: DataFrame, attr: DataFrame) -> DataFrame:
    """One row per distinct placement code used by slots (NULL included) with its five policies."""
    codes = slot.select("exposure_id").distinct()
    joined = codes.join(small(exposure_policy_table(attr)), "exposure_id", "left")
    return joined.select("exposure_id", *policy_columns(F.col("exposure_id")))
