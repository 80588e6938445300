"""Publications, audits, days that change together, and history replay, on rows made up for the tests."""

import json
from concurrent.futures import ThreadPoolExecutor

import pytest

from slotcast.context import DateRange, RunContext
from slotcast.jobs import daily, publishing
from slotcast.plans import history
from slotcast.plans.documents import policy_documents, policy_documents_of_dates
from slotcast.plans.policy import policy_rows
from slotcast.sources import snapshots
from slotcast.sources.catalog import Catalog
from slotcast.sources.dated_tables import commit_days
from slotcast.sources.records import add_record, last_record, record_numbers
from tests.rows import catalog

NAME = "docs"
TWO_SLOTS = [dict(slot_id=1, start_dt="20240101000000", end_dt="20240131000000"),
             dict(slot_id=2, start_dt="20240112000000", end_dt="20240113120000")]
LINKS = [(1, 1), (1, 3), (2, 1)]


def parsed(docs):
    return sorted(json.dumps(json.loads(r.doc), sort_keys=True) for r in docs.collect())


def test_every_number_is_given_once(spark, scratch):
    with ThreadPoolExecutor(8) as pool:
        numbers = list(pool.map(lambda i: add_record(spark, scratch, lambda old: {**old, str(i): i}), range(24)))
    assert sorted(numbers) == record_numbers(spark, scratch) == list(range(1, 25))
    # Each record was built on the one before, so none of the changes is lost.
    assert last_record(spark, scratch) == (24, {str(i): i for i in range(24)})


def test_highest_number_is_read_whatever_the_clock(spark, scratch):
    cat = catalog(spark, TWO_SLOTS, slot_seg=LINKS)
    ctx = RunContext.of("2024-01-12 09:00:00", 0)
    publish = lambda own: publishing.publish_documents(spark, cat, own, scratch, NAME)["number"]
    assert [publish(ctx), publish(ctx.shifted(hours=-5)), publish(ctx.shifted(days=90))] == [1, 2, None]
    assert snapshots.current_version(spark, scratch, NAME) == f"{NAME}-2024.01.12.040000"


def test_lost_and_doubled_slots_are_not_published(spark, scratch):
    cat, ctx = catalog(spark, TWO_SLOTS, slot_seg=[(1, 1), (2, 1)]), RunContext.of("2024-01-12 09:00:00", 0)
    docs = policy_documents(cat, ctx)
    assert docs.count() == 2
    one = docs.filter("slot_id = 1")
    for written, faulty, number in ((one.unionByName(one), 2, None), (docs, 0, 1), (docs.limit(0), 2, None)):
        attempt = publishing.write_audited(spark, policy_rows(cat, ctx), written, scratch, NAME, ctx.version_stamp)
        assert (attempt.selected, attempt.faulty_slots) == (2, faulty)
        assert publishing.publish_audited(spark, attempt, scratch) == number
    assert parsed(snapshots.read_alias(spark, scratch, NAME)) == parsed(docs)


def test_daily_run_stops_at_a_faulty_write(spark, scratch, monkeypatch):
    cat, ctx = catalog(spark, TWO_SLOTS, slot_seg=LINKS), RunContext.of("2024-01-11 09:00:00", 1)
    whole = snapshots.write_version
    monkeypatch.setattr(snapshots, "write_version", lambda s, df, *rest: whole(s, df.filter("slot_id <> 2"), *rest))
    with pytest.raises(publishing.FaultyWrite):
        daily.daily_policy_run(spark, cat, ctx, scratch)
    assert snapshots.current_version(spark, scratch, daily.POLICY_SNAPSHOT_NAME) is None
    assert history.read_history(spark, scratch, "slot_hist").count() == 0


def test_dates_built_together_equal_single_days(spark, sf0001):
    cat, dates = Catalog(spark, sf0001), DateRange.of("2024-02-14", "2024-02-16")
    together = policy_documents_of_dates(cat, dates)
    single = [d for ctx in dates.contexts() for d in parsed(policy_documents(cat, ctx))]
    assert parsed(together) == sorted(single)


def test_withdrawn_day_ends_empty_and_others_stay(spark, scratch):
    full = catalog(spark, TWO_SLOTS[1:], slot_seg=LINKS)
    stored = lambda: sorted((r.log_time, r.slot_id) for r in publishing.stored_days(spark, scratch, "v532").collect())
    publishing.rebuild_days(spark, full, DateRange.of("2024-01-11", "2024-01-14", "09:00:00"), scratch)
    assert stored() == [("2024.01.12", 2), ("2024.01.13", 2)]
    for _ in range(2):
        publishing.rebuild_days(spark, catalog(spark, []), DateRange.of("2024-01-13", "2024-01-14"), scratch)
        assert stored() == [("2024.01.12", 2)]


def test_history_tables_change_together(spark, scratch):
    ctx = RunContext.of("2024-01-11 09:00:00", 1)
    old = catalog(spark, TWO_SLOTS, slot_seg=LINKS, slot_stb_model=[(1, "G1"), (2, None)])
    new = catalog(spark, TWO_SLOTS[:1], slot_seg=LINKS, slot_stb_model=[(1, "G1"), (2, None)])
    rows = lambda: {t: history.read_history(spark, scratch, t).count() for t in history.HISTORY_TABLES}
    history.replace_history(spark, old, ctx, scratch)
    before = rows()
    for tables in (["slot_hist"], ["slot_hist", "slot_seg_hist"]):
        history.copy_history(spark, new, ctx, scratch, tables=tables)
        assert rows() == before == {"slot_hist": 2, "slot_seg_hist": 3, "slot_model_hist": 2}
    commit_days(spark, scratch, history.copy_history(spark, new, ctx, scratch), [ctx.save_date], "save_date")
    assert rows() == {"slot_hist": 1, "slot_seg_hist": 2, "slot_model_hist": 1}


def test_replay_ignores_later_changes(spark, scratch):
    cat = catalog(spark, TWO_SLOTS, slot_seg=LINKS + [(2, 1)], slot_stb_model=[(1, "G1"), (2, None)])
    ctx = RunContext.of("2024-01-11 09:00:00", 1)
    want = sorted(map(repr, policy_rows(cat, ctx).collect()))
    for day in (0, 1):
        history.replace_history(spark, cat, RunContext.of("2024-01-11 09:00:00", day), scratch)
    later = catalog(spark, [dict(TWO_SLOTS[0], manual_text="['changed']")])
    assert sorted(map(repr, history.replayed_policy_rows(later, ctx, scratch).collect())) == want
    assert len(want) == 8


def test_faulty_slots_are_set_aside(spark, scratch):
    slots = [TWO_SLOTS[0], dict(TWO_SLOTS[0], slot_id=2, manual_text="["), dict(TWO_SLOTS[0], slot_id=3, ext_info="{"),
             dict(TWO_SLOTS[0], slot_id=4, manual_text="[", ext_info="")]
    links = [(1, 1), (1, 1), (2, 1), (2, 2), (3, 1), (3, 3), (4, 2)]
    ctx = RunContext.of("2024-01-12 09:00:00", 0)
    run = lambda own: sorted(map(tuple, publishing.publish_sound_slots(
        spark, catalog(spark, own, slot_seg=links, slot_stb_model=[(3, "G1")]), ctx, scratch, NAME).collect()))
    assert run(slots) == [(1, 2, 2, False, False), (2, 1, 0, True, False), (3, 6, 0, False, True)]
    assert [r.slot_id for r in snapshots.read_alias(spark, scratch, NAME).collect()] == [1, 1]
    # Without a sound slot the name keeps its documents.
    assert run(slots[1:2]) == [(2, 1, 0, True, False)]
    assert snapshots.read_alias(spark, scratch, NAME).count() == 2
    aside = spark.read.option("recursiveFileLookup", "true").parquet(f"{scratch}/{NAME}-faulty-slots")
    assert sorted(r.slot_id for r in aside.collect()) == [2, 2, 3, 4]
