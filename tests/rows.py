"""Small hand-built source tables for edge-case tests. All values are made up for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotcast.schemas import SOURCE_SCHEMAS
from slotcast.sources.catalog import Catalog

SLOT_DEFAULTS = dict(slot_id=None, slot_idx=0, start_dt=None, end_dt=None, exposure_id="1", nudge_id="1",
                     suggest_id="1", icon_id="IC1", set_slot_cnt=1, service_id=None, text_id=None,
                     manual_text="['a', 'b']", ext_info=None, once_yn="N", all_stb_mdl_yn="N",
                     apply_user_id="u1", apply_dt="20240101000000", file_name=None, file_saved_name=None)

LOOKUPS = {
    "seg": [(1, "one", "N", "Y"), (2, "two", "Y", "Y"), (3, None, "N", "Y"), (4, "four", "n", "Y")],
    "stb_model": [("G1", "M1"), ("G1", "M2"), ("G1", "M3"), ("G2", "M4")],
    "nudge_text": [(10, "front", "back"), (11, None, "back")],
    "exposure": [("1", "menu009", "Y", "OK"), ("2", "menu001", "N", "OK"), ("3", "menu003", "Y", None),
                 ("7", None, "N", "OK")],
    "exposure_slot_attr": [("1", "1", 1, 10, 15, 5), ("1", "14", 2, 20, 25, 6), ("2", "2", 3, 30, 35, 7),
                           ("2", "3", 4, 40, 45, 8), ("3", "3", 5, 50, 55, 9), ("3", "4", 5, 50, 56, 9),
                           ("7", "7", 6, 60, 65, None)],
    "nudge": [("1", "popup"), ("14", "channel"), ("2", "banner")],
    "suggest": [("1", "channel"), ("2", "vod")],
    "system_setting": [("base_color", "#fff"), ("acc_color", "#fc0"), ("Base_Color", "#000")],
}


def frame(spark: SparkSession, table: str, rows: list) -> DataFrame:
    return spark.createDataFrame(rows, SOURCE_SCHEMAS[table])


def slot_rows(*slots: dict) -> list[tuple]:
    names = SOURCE_SCHEMAS["slot"].fieldNames()
    return [tuple({**SLOT_DEFAULTS, **s}[n] for n in names) for s in slots]


def catalog(spark: SparkSession, slots: list[dict], **tables) -> Catalog:
    frames = {name: frame(spark, name, rows) for name, rows in LOOKUPS.items()}
    frames["slot"] = frame(spark, "slot", slot_rows(*slots))
    frames["slot_seg"] = frame(spark, "slot_seg", tables.pop("slot_seg", []))
    frames["slot_stb_model"] = frame(spark, "slot_stb_model", tables.pop("slot_stb_model", []))
    frames["stb_info"] = frame(spark, "stb_info", tables.pop("stb_info", []))
    for name, rows in tables.items():
        frames[name] = frame(spark, name, rows)
    return Catalog(spark, "/nonexistent", overrides=frames)
