"""Edge cases on small hand-built tables (made up for the tests)."""

import json

import pytest
from pyspark.sql import functions as F

from slotcast.context import RunContext
from slotcast.functions.jsonish import json_validity, parse_json_strict
from slotcast.functions.lists import split_id_list
from slotcast.functions.text import decode_string_list
from slotcast.operators import schedule
from slotcast.plans import policy
from slotcast.plans.documents import policy_documents
from slotcast.plans.history import history_frames
from slotcast.plans.profiles import device_profiles
from tests.rows import catalog, frame, slot_rows

CTX = RunContext.of("2024-01-15 09:05:32", 0)

# (start_dt, end_dt, nudge_id, expected branch or None)
ACTIVITY = [
    ("20240110000000", "20240120000000", "1", "covers"),
    ("20240110000000", "20240115000000", "1", "covers"),
    ("20240110000000", "20240114235959", "1", None),
    ("20240114230000", "20240115010000", "1", "covers"),
    ("20240115010000", "20240115020000", "1", None),
    ("20240115010000", "20240115090532", "1", None),
    ("20240115010000", "20240115090533", "1", "starts"),
    ("20240115235959", "20240116100000", "1", "starts"),
    ("20240116000000", "20240117000000", "1", None),
    ("20240110000000", None, "1", None),
    ("20240115000000", None, "1", "covers"),
    ("20240115200000", None, "1", "starts"),
    ("20240115010000", None, "1", None),
    ("20240115010000", None, "14", "channel"),
    ("20240114010000", None, "14", None),
    ("20240115200000", "20240115100000", "1", "starts"),
    ("20240115009900", None, "14", None),
    (None, "20240120000000", "14", None),
    ("2024-01-15 10:00:00", None, "14", None),
    ("202401151000", None, "14", "starts"),  # text comparison: a truncated stamp still compares
]


def test_activity_truth_table(spark):
    slots = [dict(slot_id=i, start_dt=s, end_dt=e, nudge_id=n) for i, (s, e, n, _) in enumerate(ACTIVITY)]
    cat = catalog(spark, slots)
    flags = {r.slot_id: r for r in schedule.slot_branches(cat["slot"], CTX).collect()}
    active = {r.slot_id for r in schedule.active_slots(cat["slot"], CTX).collect()}
    for i, (_, _, _, want) in enumerate(ACTIVITY):
        r = flags[i]
        got = {"covers": r.covers_day_start, "starts": r.starts_on_day_unexpired, "channel": r.channel_on_day}
        if want is None:
            assert not any(got.values()) and i not in active, (i, got)
        else:
            assert got[want] and i in active, (i, got)
        assert all(v is not None for v in got.values())


def test_date_range_matches_single_days(spark):
    from slotcast.context import DateRange
    slots = [dict(slot_id=i, start_dt=s, end_dt=e, nudge_id=n) for i, (s, e, n, _) in enumerate(ACTIVITY)]
    cat = catalog(spark, slots)
    dates = DateRange.of("2024-01-13", "2024-01-18", "09:05:32")
    ranged = {(r.slot_id, r.save_date) for r in schedule.active_dates(cat["slot"], dates).collect()}
    single = set()
    for ctx in dates.contexts():
        single |= {(r.slot_id, ctx.d8) for r in schedule.active_slots(cat["slot"], ctx).collect()}
    assert ranged == single and ranged


def _base_catalog(spark, **extra):
    slots = [
        dict(slot_id=1, start_dt="20240110000000", end_dt="20240120000000", exposure_id="1", text_id=10),
        dict(slot_id=2, start_dt="20240110000000", end_dt="20240120000000", exposure_id=None),
        dict(slot_id=3, start_dt="20240110000000", end_dt="20240120000000", exposure_id="7", text_id=11),
        dict(slot_id=4, start_dt="20240110000000", end_dt="20240120000000", exposure_id="2"),
        dict(slot_id=5, start_dt="20240110000000", end_dt="20240120000000"),
    ]
    links = [(1, 1), (1, 3), (2, 1), (3, 1), (4, 1), (4, 2), (5, 2), (5, 4)]
    groups = [(1, "G1"), (3, "G9"), (4, None)]
    return catalog(spark, extra.pop("slots", slots), slot_seg=extra.pop("slot_seg", links),
                   slot_stb_model=extra.pop("slot_stb_model", groups), **extra)


def test_policy_fan_out_and_lookups(spark):
    cat = _base_catalog(spark)
    rows = policy.policy_rows(cat, CTX).collect()
    by_slot = {}
    for r in rows:
        by_slot.setdefault(r.slot_id, []).append(r)
    # two active segments x one group of three models
    assert len(by_slot[1]) == 6
    assert {r.stb_model for r in by_slot[1]} == {"M1", "M2", "M3"}
    # a NULL segment name makes the label NULL
    assert {r.seg for r in by_slot[1]} == {"seg_1_one", None}
    # no device group: one row with NULL group and model
    assert [(r.stb_group, r.stb_model) for r in by_slot[2]] == [(None, None)]
    # a group without models keeps the group, NULL model
    assert [(r.stb_group, r.stb_model) for r in by_slot[3]] == [("G9", None)]
    # only links to active segments count; slot 5 links to deleted/unused segments only
    assert 5 not in by_slot and len(by_slot[4]) == 1
    p1 = by_slot[1][0]
    assert (p1.display_breaktime_policy, p1.display_specific_policy, p1.zapping_policy) == ("15,5", 25, None)
    p2 = by_slot[2][0]
    assert all(getattr(p2, c) is None for c in ["zapping_policy", "display_epg_policy", "display_breaktime_policy",
                                               "display_specific_policy", "display_general_policy"])
    assert by_slot[3][0].display_general_policy is None  # NULL roll_time
    p4 = by_slot[4][0]
    assert (p4.zapping_policy, p4.display_epg_policy) == ("3,30", 35)
    assert json.loads(p1.txt) == ['<span style="color:#fff">front</span><span style="color:#fc0"><b>',
                                  '</b></span><span style="color:#fff">back</span>']
    assert json.loads(by_slot[3][0].txt)[0] is None
    assert p2.txt == "['a', 'b']" and p2.ext_info == "[]"


def test_several_attribute_rows_fail_only_when_used(spark):
    slots = [dict(slot_id=1, start_dt="20240110000000", end_dt="20240120000000", exposure_id="3")]
    cat = _base_catalog(spark, slots=slots, slot_seg=[(1, 1)])
    with pytest.raises(Exception, match="several display attribute rows"):
        policy.policy_rows(cat, CTX).collect()
    unused = _base_catalog(spark)
    assert policy.policy_rows(unused, CTX).count() > 0


def test_ambiguous_placement_of_an_untargeted_slot_is_harmless(spark):
    day = dict(start_dt="20240216000000", end_dt="20240217000000")
    cat = catalog(spark, [dict(slot_id=1, **day), dict(slot_id=2, exposure_id="3", **day)],
                  slot_seg=[(1, 1), (2, 2)])  # segment 2 is deleted
    assert [r.slot_id for r in policy.policy_rows(cat, RunContext.of()).collect()] == [1]


def test_history_keeps_slots_and_links_policy_rows_drop(spark):
    cat = _base_catalog(spark)
    frames = history_frames(cat, CTX)
    assert {r.slot_id for r in frames["slot_hist"].collect()} == {1, 2, 3, 4, 5}
    assert frames["slot_seg_hist"].count() == 8
    assert frames["slot_model_hist"].count() == 3
    assert {r.save_date for r in frames["slot_hist"].collect()} == {"20240115"}


def test_text_decoding(spark):
    texts = ["['a', 'b']", '["a", "b"]', "['it\\'s']", "[]", "['a',]", "[1, 'a']", "[null]", "('a','b')",
             None, "  [ 'x' ,\"y\" ]  ", "['a\\x41']", '["\\u00e9"]']
    want = [["a", "b"], ["a", "b"], ["it's"], [], None, None, None, None, None, ["x", "y"], None, ["é"]]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.i for r in df.select(decode_string_list(F.col("t")).alias("i")).collect()]
    assert got == want


def test_json_validity(spark):
    cases = ['[]', 'null', '', ' ', '{} x', '{"a":1,"a":2}', '{"a": 1.50}', '{"a":', '[1] [2]', 'NaN',
             ' "x" ', '1, 2', '{"a": {"b": [1, null]}}']
    want_valid = [True, True, False, False, False, True, True, False, False, False, True, False, True]
    df = spark.createDataFrame([(c,) for c in cases], "t string")
    out = df.select(json_validity(F.col("t")).alias("v"), F.to_json(parse_json_strict(F.col("t"))).alias("j")).collect()
    assert [r.v for r in out] == want_valid
    assert json.loads(out[5].j) == {"a": 2}
    assert out[1].j == "null"
    assert out[4].j is None


def test_id_list_split(spark):
    df = spark.createDataFrame([(None,), ("",), ("a,, b,",)], "s string")
    assert [r.x for r in df.select(split_id_list(F.col("s")).alias("x")).collect()] == [[], [""], ["a", "", " b", ""]]


def test_device_profiles_latest_load_wins(spark):
    loads = [("d1", "Y", "1,2", None, 5), ("d1", None, "3", "menu001", 9), ("d1", "N", "4", None, 7),
             ("d2", None, None, "", 1)]
    stb = frame(spark, "stb_info", loads)
    out = {r.stb_id: r for r in device_profiles(stb, CTX).collect()}
    assert out["d1"].exclude_all_yn == "N" and out["d1"].seg_ids == ["3"] and out["d1"].exclude_menu_ids == ["menu001"]
    assert out["d2"].seg_ids == [] and out["d2"].exclude_menu_ids == [""]
    assert out["d1"].service_day == "2024.01.15.090532"


def test_documents_blank_and_prune_by_menu(spark):
    slots = [
        dict(slot_id=1, start_dt="20240110000000", end_dt="20240120000000", exposure_id="1", text_id=10),
        dict(slot_id=2, start_dt="20240110000000", end_dt="20240120000000", exposure_id=None),
        dict(slot_id=4, start_dt="20240110000000", end_dt="20240120000000", exposure_id="2"),
    ]
    cat = _base_catalog(spark, slots=slots)
    docs = [json.loads(r.doc) for r in policy_documents(cat, CTX).collect()]
    by_slot = {d["slot_id"]: d for d in docs}
    d1, d2, d4 = by_slot[1], by_slot[2], by_slot[4]
    assert "display_breaktime_policy" in d1 and "display_epg_policy" not in d1 and "display_general_policy" not in d1
    assert len(d1) == 34
    assert "display_epg_policy" in d4 and "display_breaktime_policy" not in d4 and len(d4) == 33
    assert d2["stb_group"] == "" and d2["zapping_policy"] == "" and d2["display_general_policy"] == ""
    assert "display_epg_policy" not in d2 and len(d2) == 33
    assert d2["txt"] == ["a", "b"] and d2["ext_info"] == [] and d2["text_id"] == ""
    assert d1["set_slot_cnt"] == 1 and d1["@timestamp"] == "2024-01-15T09:05:32" and d1["polling_time"] == "4"
    assert len(docs) == policy.policy_rows(cat, CTX).count()


def test_documents_fail_on_bad_rows(spark):
    slots = [dict(slot_id=1, start_dt="20240110000000", end_dt="20240120000000", text_id=99)]
    with pytest.raises(Exception, match="text is not a list"):
        policy_documents(_base_catalog(spark, slots=slots, slot_seg=[(1, 1)]), CTX).collect()
    slots = [dict(slot_id=1, start_dt="20240110000000", end_dt="20240120000000", ext_info="")]
    with pytest.raises(Exception, match="ext_info is not valid JSON"):
        policy_documents(_base_catalog(spark, slots=slots, slot_seg=[(1, 1)]), CTX).collect()
    slots = [dict(slot_id=1, start_dt="20240110000000", end_dt="20240120000000", ext_info="null")]
    doc = json.loads(policy_documents(_base_catalog(spark, slots=slots, slot_seg=[(1, 1)]), CTX).first().doc)
    assert doc["ext_info"] == ""


def test_slot_rows_helper_orders_columns():
    row = slot_rows(dict(slot_id=7))[0]
    assert row[0] == 7 and len(row) == 19
