"""Streams over small hand-built tables: changed rows replace earlier ones, also after a restart."""

from slotcast.context import RunContext
from slotcast.plans.policy import policy_rows
from slotcast.streaming import policy_stream, profile_stream, segment_stream
from tests.rows import catalog, frame, slot_rows

DAY = "20240216000000"


def _slot(slot_id: int, **changes) -> dict:
    return {"slot_id": slot_id, "start_dt": DAY, "end_dt": "20240217000000", **changes}


def test_changed_slots_replace_their_policy_rows(spark, scratch):
    links = {"slot_seg": [(1, 1), (2, 1), (2, 3)]}
    ctx = RunContext.of()
    steps = [[_slot(1), _slot(2)], [_slot(1, slot_idx=5)], [_slot(1, end_dt=DAY, start_dt="20230101000000")],
             [_slot(2, start_dt="20220101000000", end_dt="20220102000000")]]
    current = {}
    for arriving in steps:
        current |= {s["slot_id"]: s for s in arriving}
        frame(spark, "slot", slot_rows(*arriving)).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        cat = catalog(spark, list(current.values()), **links)
        query = policy_stream.start_policy_refresh(
            cat, policy_stream.slot_stream(spark, f"{scratch}/in"), ctx, f"{scratch}/rows", f"{scratch}/ckpt", 2)
        query.processAllAvailable()
        query.stop()
        got = policy_stream.read_policy_refresh(spark, f"{scratch}/rows")
        assert sorted(map(repr, got.collect())) == sorted(map(repr, policy_rows(cat, ctx).collect()))
    assert {r.slot_id for r in got.collect()} == {1}


def test_newer_loads_move_segment_counts(spark, scratch):
    steps = [([("a", "N", "1,2", None, 5), ("b", "N", "2", None, 6)], {"1": 1, "2": 2}),
             ([("a", "N", "3", None, 4)], {"1": 1, "2": 2}),
             ([("a", "N", "2,3,3", None, 9), ("a", "N", "7", None, 8)], {"2": 2, "3": 1}),
             ([("b", "N", None, None, 10)], {"2": 1, "3": 1})]
    for loads, want in steps:
        frame(spark, "stb_info", loads).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        got = segment_stream.count_until_caught_up(
            profile_stream.load_stream(spark, f"{scratch}/in"), f"{scratch}/table", f"{scratch}/ckpt", 2)
        assert {r.seg_token: r.devices for r in got.collect()} == want
