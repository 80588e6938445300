"""Activity windows and reach forecasts against the day's own queries."""
from datetime import datetime, timedelta

import pytest

from slotcast.context import DateRange, RunContext
from slotcast.operators.schedule import active_slots
from slotcast.operators.targeting import active_segments
from slotcast.plans import forecast
from slotcast.plans.activity import slot_activity_windows
from slotcast.plans.profiles import device_profiles
from slotcast.sources.catalog import Catalog
from tests.rows import catalog, frame, slot_rows

#: Ends and starts as they are typed in: whole stamps, cut-off ones, impossible minutes, trailing spaces.
STARTS = ["20240110000000", "20240110093000", "202401100930", "20240110097000", "2024-01-10 09:30:00", None, "20240109120000", "20240110235959"]
ENDS = [None, "20240110120000", "202401101", "20240110106099", "20240110120000 ", "20240109000000", "20240110000000", "99991231235959",
        "20240111000000", "20240110235959"]


def test_windows_hold_at_every_moment(spark):
    slots = [dict(slot_id=i, start_dt=s, end_dt=e, nudge_id=n) for i, (s, e, n) in enumerate(
        (s, e, n) for s in STARTS for e in ENDS for n in ("1", "14"))]
    table = frame(spark, "slot", slot_rows(*slots)).cache()
    dates = DateRange.of("2024-01-09", "2024-01-11")
    windows = slot_activity_windows(table, dates.first, dates.last).collect()
    moments = {datetime(2024, 1, 9), datetime(2024, 1, 11, 23, 59, 59)}
    for edge in {datetime.strptime(s, "%Y%m%d%H%M%S") for w in windows for s in (w.from_at, w.to_at)}:
        moments |= {edge + timedelta(seconds=i) for i in (-1, 0, 1)}
    moments = [m for m in moments if dates.first <= m.date() <= dates.last]
    assert len(moments) > 15
    for moment in moments:
        want = {r.slot_id for r in active_slots(table, RunContext.of(moment, 0)).select("slot_id").collect()}
        assert {w.slot_id for w in windows if w.from_at <= f"{moment:%Y%m%d%H%M%S}" <= w.to_at} == want, moment
    table.unpersist()


def test_segment_target_is_one_row_for_all_slots_and_dates(spark, sf0001):
    """Counting a device takes its own targets only, so more slots or dates must not give more of them."""
    cat = Catalog(spark, sf0001)
    many, few = DateRange.of("2024-01-01", "2024-03-31"), DateRange.of("2024-03-10", "2024-03-11")
    targets = forecast.segment_targets(cat, many)
    assert targets.count() == targets.select("seg_id", "menu_id", "target").distinct().count() > 0
    got = [set(map(tuple, forecast.segment_reach_forecast(cat, d).filter("save_date IN ('20240310', '20240311')").collect())) for d in (many, few)]
    assert got[0] == got[1] and any(r[2] for r in got[0])


def test_forecast_without_slots_is_zero(spark):
    out = forecast.segment_reach_forecast(catalog(spark, []), DateRange.of("2024-01-01", "2024-01-02")).collect()
    assert sorted(map(tuple, out)) == [(d, s, 0, 0) for d in ("20240101", "20240102") for s in (1, 3)]
