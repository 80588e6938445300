"""Declared schemas of the source tables and of the outputs.

Inputs are read with these schemas and never inferred, so a string code such as ``'02'`` is not
turned into a number and a type change upstream fails loudly instead of silently.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I = T.StringType(), T.LongType(), T.IntegerType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "slot": _struct(
        ("slot_id", L), ("slot_idx", I), ("start_dt", S), ("end_dt", S), ("exposure_id", S),
        ("nudge_id", S), ("suggest_id", S), ("icon_id", S), ("set_slot_cnt", I), ("service_id", S),
        ("text_id", L), ("manual_text", S), ("ext_info", S), ("once_yn", S), ("all_stb_mdl_yn", S),
        ("apply_user_id", S), ("apply_dt", S), ("file_name", S), ("file_saved_name", S),
    ),
    "slot_seg": _struct(("slot_id", L), ("seg_id", L)),
    "slot_stb_model": _struct(("slot_id", L), ("stb_type", S)),
    "stb_info": _struct(
        ("stb_id", S), ("exclude_all_yn", S), ("seg_ids", S), ("exclude_menu_ids", S), ("load_seq", L),
    ),
    "seg": _struct(("seg_id", L), ("seg_name", S), ("del_yn", S), ("use_yn", S)),
    "stb_model": _struct(("stb_type", S), ("model", S)),
    "nudge_text": _struct(("text_id", L), ("front_text", S), ("back_text", S)),
    "exposure": _struct(("exposure_id", S), ("menu_id", S), ("floating_yn", S), ("btn_type", S)),
    "exposure_slot_attr": _struct(
        ("exposure_id", S), ("nudge_id", S), ("try_cnt", I), ("time_cnt", I), ("show_time", I), ("roll_time", I),
    ),
    "nudge": _struct(("nudge_id", S), ("nudge_type", S)),
    "suggest": _struct(("suggest_id", S), ("type", S)),
    "system_setting": _struct(("name", S), ("value", S)),
}

SOURCE_TABLES = tuple(SOURCE_SCHEMAS)

SLOT_COLUMNS = [f.name for f in SOURCE_SCHEMAS["slot"].fields]

# Policy row: the 34 published columns, in order.
POLICY_ROW_SCHEMA = _struct(
    ("slot_id", L), ("seg_id", L), ("seg", S), ("stb_group", S), ("slot_idx", I), ("start_dt", S),
    ("end_dt", S), ("all_stb_mdl_yn", S), ("exposure_id", S), ("nudge_id", S), ("suggest_id", S),
    ("img_type", S), ("set_slot_cnt", I), ("text_id", L), ("txt", S), ("ext_info", S),
    ("specific_once_yn", S), ("specific_time", S), ("specific_service_id", S), ("img_url", S),
    ("menu_id", S), ("floating_yn", S), ("nudge_type", S), ("type", S), ("stb_model", S), ("ui_type", S),
    ("nudge_date", S), ("log_time", S), ("stb_ver", S), ("zapping_policy", S), ("display_epg_policy", I),
    ("display_breaktime_policy", S), ("display_specific_policy", I), ("display_general_policy", S),
)
POLICY_COLUMNS = [f.name for f in POLICY_ROW_SCHEMA.fields]

DEVICE_PROFILE_SCHEMA = T.StructType([
    T.StructField("stb_id", S, True),
    T.StructField("exclude_all_yn", S, True),
    T.StructField("service_day", S, True),
    T.StructField("seg_ids", T.ArrayType(S, True), True),
    T.StructField("exclude_menu_ids", T.ArrayType(S, True), True),
])
DEVICE_PROFILE_COLUMNS = [f.name for f in DEVICE_PROFILE_SCHEMA.fields]


def history_schema(source: str) -> T.StructType:
    """History tables are ``save_date`` plus every column of the copied table."""
    return T.StructType([T.StructField("save_date", S, True)] + list(SOURCE_SCHEMAS[source].fields))
