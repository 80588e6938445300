"""Policy documents: each policy row shaped into the published JSON object.

Order matters and follows the published format: add ``@timestamp`` (the unshifted clock) and
``polling_time``; replace ``txt`` by its decoded items and ``ext_info`` by its parsed value; then turn
every top-level null (JSON null in ``ext_info`` too) into ``""``; last, drop the display-policy keys
that do not apply to the row's menu. Blanking comes before pruning, so a kept key without a value
is ``""`` and a pruned key is absent. Numbers stay numbers (variant values).

Text decoding and JSON parsing happen once per slot, before the fan-out. A row whose items or
extra information cannot be decoded fails the whole job, so nothing partial is ever published.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotcast.context import POLLING_TIME, DateRange, RunContext
from slotcast.operators.schedule import active_dates, d8_to_log_time
from slotcast.plans.policy import expand_slot_level, policy_wide, slot_level
from slotcast.schemas import POLICY_ROW_SCHEMA
from slotcast.sources.catalog import Catalog

MENU_EPG = "menu001"
MENU_BREAKTIME = "menu009"
DISPLAY_POLICIES = ("zapping_policy", "display_epg_policy", "display_breaktime_policy", "display_specific_policy",
                    "display_general_policy")


def _empty() -> Column:
    return F.lit("").cast("variant")


def _blank(name: str, dtype: T.DataType) -> Column:
    c = F.col(name)
    if isinstance(dtype, T.StringType):
        return F.coalesce(c, F.lit(""))
    return F.coalesce(c.cast("variant"), _empty())


def _keep(name: str, menu: Column) -> Column | None:
    """Condition under which a display-policy key stays in the document."""
    if name == "display_epg_policy":
        return F.coalesce(menu == F.lit(MENU_EPG), F.lit(False))
    if name in ("display_breaktime_policy", "display_specific_policy"):
        return F.coalesce(menu == F.lit(MENU_BREAKTIME), F.lit(False))
    if name == "display_general_policy":
        return ~F.coalesce(menu.isin(MENU_EPG, MENU_BREAKTIME), F.lit(False))
    return None


def document_column(timestamp: Column) -> Column:
    """The document JSON of a wide policy row (see ``policy_wide``), stamped with the run's clock reading."""
    menu = F.col("menu_id")
    items = F.when(F.col("_items").isNull(),
                   F.raise_error(F.concat(F.lit("slot "), F.col("slot_id").cast("string"),
                                          F.lit(": text is not a list of strings"))).cast("array<string>")
                   ).otherwise(F.col("_items"))
    ext = F.when(~F.col("_ext_valid"),
                 F.raise_error(F.concat(F.lit("slot "), F.col("slot_id").cast("string"),
                                        F.lit(": ext_info is not valid JSON"))).cast("variant")
                 ).otherwise(F.col("_ext"))
    fields = []
    for f in POLICY_ROW_SCHEMA.fields:
        if f.name == "txt":
            value = items
        elif f.name == "ext_info":
            value = F.when(F.is_variant_null(ext), _empty()).otherwise(ext)
        else:
            value = _blank(f.name, f.dataType)
        keep = _keep(f.name, menu)
        if keep is not None:
            value = F.when(keep, value)
        fields.append(value.alias(f.name))
    fields.append(timestamp.alias("@timestamp"))
    fields.append(F.lit(POLLING_TIME).alias("polling_time"))
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "true"})


def policy_documents(cat: Catalog, ctx: RunContext) -> DataFrame:
    """One document per policy row, with the row's ``slot_id``, ``seg_id`` and ``stb_model``."""
    wide = policy_wide(cat, ctx)
    return wide.select("slot_id", "seg_id", "stb_model", document_column(F.lit(ctx.iso_timestamp)).alias("doc"))


def policy_documents_of_dates(cat: Catalog, dates: DateRange) -> DataFrame:
    """Documents of every date of the range with their ``log_time``, each date run at the time of day.

    Slots are read once, and their text and extra information are worked out before they fan out over
    their active dates.
    """
    slots = active_dates(slot_level(cat, cat["slot"]), dates, "_d8")
    day = d8_to_log_time(F.col("_d8"))
    dated = slots.select("*", F.concat("_d8", F.lit(dates.hms)).alias("nudge_date"), day.alias("log_time"),
                         F.concat(F.translate(day, ".", "-"), F.lit(f"T{dates.time_of_day:%H:%M:%S}")).alias("_timestamp"))
    return expand_slot_level(cat, dated, dates.stb_ver).select(
        "slot_id", "seg_id", "stb_model", "log_time", document_column(F.col("_timestamp")).alias("doc"))


def documents_by_menu(published: DataFrame) -> DataFrame:
    """Number of documents and of their keys per menu and placement, as they stand in ``doc``.

    With correct pruning all documents of a menu have equally many keys.
    """
    found = published.select(
        F.get_json_object("doc", "$.menu_id").alias("menu_id"),
        F.get_json_object("doc", "$.exposure_id").alias("exposure_id"), F.json_object_keys("doc").alias("keys"))
    size = F.size("keys").cast("bigint")
    return found.groupBy("menu_id", "exposure_id").agg(
        F.count(F.lit(1)).alias("documents"), F.min(size).alias("min_keys"), F.max(size).alias("max_keys"),
        *[F.count_if(F.array_contains("keys", name)).alias(name) for name in DISPLAY_POLICIES])


def run_policy_documents(spark: SparkSession, source: str, as_of=None, day: int = 1,
                         stb_ver: str = "v532") -> DataFrame:
    return policy_documents(Catalog(spark, source), RunContext.of(as_of, day, stb_ver))


def run_policy_documents_by_menu(spark: SparkSession, source: str, as_of=None, day: int = 1,
                                 stb_ver: str = "v532") -> DataFrame:
    return documents_by_menu(run_policy_documents(spark, source, as_of, day, stb_ver))
