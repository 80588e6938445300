"""Properties: the activity filter against a plain-Python statement of the rule on random stamps,
and the pushed-down scan bound never changing the result."""

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from slotcast.context import RunContext
from slotcast.operators import schedule
from tests.rows import catalog

BASE = datetime(2024, 1, 15)


def stamp(offset_minutes: int) -> str:
    return (BASE + timedelta(minutes=offset_minutes)).strftime("%Y%m%d%H%M%S")


def valid14(s):
    if s is None or len(s) != 14 or not s.isdigit():
        return False
    try:
        datetime.strptime(s, "%Y%m%d%H%M%S")
        return True
    except ValueError:
        return False


def python_active(start, end, nudge, ctx: RunContext) -> bool:
    if start is None:
        return False
    e = end if end is not None else start
    covers = start <= ctx.day_start <= e
    starts = ctx.day_start <= start <= ctx.day_end and ctx.t < e
    channel = nudge == "14" and valid14(start) and start[:8] == ctx.d8
    return covers or starts or channel


odd_text = st.sampled_from(["20240115009900", "2024-01-15 10:00:00", "202401151000", "20240115 ", "99991231235959"])
stamps = st.one_of(st.integers(-3 * 1440, 3 * 1440).map(stamp), odd_text, st.none())
slot = st.tuples(stamps, stamps, st.sampled_from(["1", "14", None]))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(slot, min_size=1, max_size=60), day=st.sampled_from([0, 1]),
       minute=st.integers(0, 1439))
def test_active_filter_matches_rule(spark, rows, day, minute):
    ctx = RunContext.of(BASE + timedelta(minutes=minute), day)
    slots = [dict(slot_id=i, start_dt=s, end_dt=e, nudge_id=n) for i, (s, e, n) in enumerate(rows)]
    cat = catalog(spark, slots)
    got = {r.slot_id for r in schedule.active_slots(cat["slot"], ctx).collect()}
    want = {i for i, (s, e, n) in enumerate(rows) if python_active(s, e, n, ctx)}
    assert got == want
    unbounded = cat["slot"].filter(schedule.is_active(F.col("start_dt"), F.col("end_dt"), F.col("nudge_id"),
                                                      ctx.day_start, ctx.day_end, ctx.t, ctx.d8))
    assert {r.slot_id for r in unbounded.collect()} == want
