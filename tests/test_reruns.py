"""Jobs repeated with one clock, days that become empty, and display policies worked out by hand."""

import pytest

from slotcast.context import DateRange, RunContext
from slotcast.functions.timestamps import is_compact_datetime
from slotcast.jobs import daily
from slotcast.operators.lookups import exposure_display_policies
from slotcast.plans import history
from slotcast.sources import snapshots
from tests.rows import LOOKUPS, catalog, frame, slot_rows

JANUARY = dict(start_dt="20240101000000", end_dt="20240131000000")


def test_second_run_with_one_clock_publishes_its_own_day(spark, scratch):
    cat = catalog(spark, [dict(slot_id=1, start_dt="20240110000000", end_dt="20240110120000"),
                          dict(slot_id=2, start_dt="20240111000000", end_dt="20240111120000")],
                  slot_seg=[(1, 1), (2, 1)])
    for day, slot in ((0, 1), (1, 2)):
        ctx = RunContext.of("2024-01-10 00:00:00", day)
        daily.daily_policy_run(spark, cat, ctx, scratch)
        assert [r.slot_id for r in snapshots.read_alias(spark, scratch, daily.POLICY_SNAPSHOT_NAME).collect()] == [slot]


def test_empty_first_run_does_not_block_a_full_one(spark, scratch):
    ctx = RunContext.of("2024-01-10 00:00:00", 0)
    daily.daily_policy_run(spark, catalog(spark, []), ctx, scratch)
    full = catalog(spark, [dict(slot_id=1, **JANUARY)], slot_seg=[(1, 1)])
    counts = dict(daily.daily_policy_run(spark, full, ctx, scratch).collect())
    assert counts["selected"] == counts["written"] == 1
    assert snapshots.read_alias(spark, scratch, daily.POLICY_SNAPSHOT_NAME).count() == 1


def test_backfill_empties_a_day_without_slots(spark, scratch):
    days = DateRange.of("2024-01-10", "2024-01-11", "09:00:00")
    both = catalog(spark, [dict(slot_id=1, **JANUARY)])
    assert history.history_backfill_range(spark, both, days, scratch).count() == 2
    one = catalog(spark, [dict(slot_id=1, start_dt="20240111000000", end_dt="20240112000000")])
    rows = history.history_backfill_range(spark, one, days, scratch).collect()
    assert [r.save_date for r in rows] == ["20240111"]


def test_display_policies_by_hand(spark):
    slots = frame(spark, "slot", slot_rows(*[dict(slot_id=i, exposure_id=e) for i, e in enumerate(["1", "2", "7", "9", None])]))
    attr = frame(spark, "exposure_slot_attr", LOOKUPS["exposure_slot_attr"] + [("9", "1", 1, 2, 3, 4)])
    got = {r.exposure_id: tuple(r)[1:] for r in exposure_display_policies(slots, attr).collect()}
    assert got == {"1": (None, None, "15,5", 25, None), "2": ("3,30", 35, None, None, None),
                   "7": (None,) * 5, "9": (None, None, None, None, "3,4"), None: (None,) * 5}


@pytest.mark.parametrize("text,valid", [("20240110000000", True), ("20240110000000\n", False), ("2024011000000", False)])
def test_stamp_is_exactly_fourteen_digits(spark, text, valid):
    frame_ = spark.createDataFrame([(text,)], "t string")
    assert frame_.select(is_compact_datetime("t")).first()[0] is valid
