"""History replacement, versioned snapshots and day-document replacement on written tables."""

import json

from pyspark.sql import functions as F

from slotcast.context import RunContext
from slotcast.jobs import daily, devices
from slotcast.plans import history
from slotcast.plans.documents import policy_documents
from slotcast.sources import snapshots
from slotcast.sources.catalog import Catalog
from tests.rows import catalog


def _counts(spark, root, save_date):
    return {r.table: r.rows for r in history.history_partition_counts(spark, root, save_date).collect()}


def test_history_replace_is_idempotent_and_local(spark, sf001, scratch):
    cat = Catalog(spark, sf001)
    ctx = RunContext.of("2024-02-15 09:05:32", 1)
    other = RunContext.of("2024-02-10 09:05:32", 1)
    history.replace_history(spark, cat, other, scratch)
    before_other = _counts(spark, scratch, other.save_date)
    first = history.replace_history(spark, cat, ctx, scratch)
    second = history.replace_history(spark, cat, ctx, scratch)
    assert [r.inserted for r in first] == [r.inserted for r in second]
    assert [r.deleted for r in second] == [r.inserted for r in first]
    assert _counts(spark, scratch, ctx.save_date) == {r.table: r.inserted for r in first}
    assert _counts(spark, scratch, other.save_date) == before_other
    whole = history.read_history(spark, scratch, "slot_hist")
    assert dict(whole.groupBy("save_date").count().collect()) == {
        other.save_date: before_other["slot_hist"], ctx.save_date: first[0].inserted}


def test_rerun_with_fewer_rows_leaves_no_stale_rows(spark, scratch):
    ctx = RunContext.of("2024-01-15 09:05:32", 1)
    slots = [dict(slot_id=1, start_dt="20240110000000", end_dt="20240120000000"),
             dict(slot_id=2, start_dt="20240110000000", end_dt="20240120000000")]
    full = catalog(spark, slots, slot_seg=[(1, 1), (2, 1)], slot_stb_model=[(1, "G1")])
    history.replace_history(spark, full, ctx, scratch)
    assert _counts(spark, scratch, ctx.save_date) == {"slot_hist": 2, "slot_seg_hist": 2, "slot_model_hist": 1}
    empty = catalog(spark, [])
    history.replace_history(spark, empty, ctx, scratch)
    assert _counts(spark, scratch, ctx.save_date) == {"slot_hist": 0, "slot_seg_hist": 0, "slot_model_hist": 0}


def test_publish_twice_reads_latest_and_keeps_old(spark, sf001, scratch):
    cat = Catalog(spark, sf001)
    a, b = RunContext.of("2024-02-15 09:05:32", 1), RunContext.of("2024-02-16 09:05:32", 1)
    name = "index-nudge-policy-v532"
    first = daily.policy_snapshot_publish(spark, policy_documents(cat, a), scratch, name, a)
    first_n = first.count()
    second = daily.policy_snapshot_publish(spark, policy_documents(cat, b), scratch, name, b)
    assert second.count() == policy_documents(cat, b).count()
    assert snapshots.current_version(spark, scratch, name) == f"{name}-{b.version_stamp}"
    assert first.count() == first_n
    # an empty document set creates no readable change
    empty = policy_documents(cat, a).limit(0)
    c = RunContext.of("2024-02-17 09:05:32", 1)
    daily.policy_snapshot_publish(spark, empty, scratch, name, c)
    assert snapshots.current_version(spark, scratch, name) == f"{name}-{b.version_stamp}"


def test_daily_run_counts_and_restart(spark, sf001, scratch):
    cat = Catalog(spark, sf001)
    ctx = RunContext.of("2024-02-15 09:05:32", 1)
    first = dict(daily.daily_policy_run(spark, cat, ctx, scratch).collect())
    assert first["selected"] == first["written"] > 0
    assert first["slot_hist_deleted"] == 0 and first["slot_hist_inserted"] > 0
    again = dict(daily.daily_policy_run(spark, cat, ctx, scratch).collect())
    assert again["slot_hist_deleted"] == first["slot_hist_inserted"]
    assert again["written"] == first["written"]
    published = snapshots.read_alias(spark, scratch, "index-nudge-policy-v532")
    want = sorted(json.dumps(json.loads(r.doc), sort_keys=True) for r in policy_documents(cat, ctx).collect())
    got = sorted(json.dumps(json.loads(r.doc), sort_keys=True) for r in published.collect())
    assert got == want


def test_same_day_run_leaves_history_alone(spark, sf001, scratch):
    cat = Catalog(spark, sf001)
    out = dict(daily.daily_policy_run(spark, cat, RunContext.of("2024-02-15 09:05:32", 0), scratch).collect())
    assert out["written"] > 0 and all(out[k] == 0 for k in out if k.endswith(("_deleted", "_inserted")))


def test_replace_day_documents_law(spark, sf001):
    cat = Catalog(spark, sf001)
    ctx0, ctx1 = RunContext.of("2024-02-15 09:05:32", 0), RunContext.of("2024-02-15 09:05:32", 1)
    x = policy_documents(cat, ctx0).unionByName(policy_documents(cat, ctx1))
    y = policy_documents(cat, ctx1.shifted(hours=2))
    once = daily.replace_day_documents(x, y, [ctx1])
    twice = daily.replace_day_documents(once.select("doc"), y, [ctx1])
    assert sorted(r.doc for r in once.select("doc").collect()) == sorted(r.doc for r in twice.select("doc").collect())
    kept_other_day = once.filter(F.col("log_time") == ctx0.log_time).count()
    assert kept_other_day == policy_documents(cat, ctx0).count()
    assert once.filter(F.col("log_time") == ctx1.log_time).count() == y.count()
    emptied = daily.replace_day_documents(x, y.limit(0), [ctx1])
    assert {r.log_time for r in emptied.select("log_time").distinct().collect()} == {ctx0.log_time}


def test_device_snapshot_one_record_per_device(spark, sf001, scratch):
    cat = Catalog(spark, sf001)
    ctx = RunContext.of("2024-02-15 09:05:32")
    out = devices.device_profile_snapshot(spark, cat["stb_info"], ctx, scratch, publish=True)
    n = out.count()
    assert n == out.select("stb_id").distinct().count() == cat["stb_info"].select("stb_id").distinct().count()
    assert snapshots.read_alias(spark, scratch, "index-nudge-stb-info").count() == n


def test_merge_same_batch_twice_changes_nothing(spark, sf001):
    stb = Catalog(spark, sf001)["stb_info"]
    ctx = RunContext.of("2024-02-15 09:05:32")
    cut = 8000
    from slotcast.plans.profiles import device_profiles
    existing = device_profiles(stb.filter(F.col("load_seq") < cut), ctx, keep_seq=True)
    batch = stb.filter(F.col("load_seq") >= cut)
    once = devices.merge_profiles(existing, batch, ctx)
    twice = devices.merge_profiles(once, batch, ctx)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    full = device_profiles(stb, ctx, keep_seq=True)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, full.select(*once.columns).collect()))
