"""Sketch-based queries against exact answers, and the model and graph queries against brute force."""

from collections import defaultdict

from pyspark.sql import functions as F

from slotcast.context import RunContext
from slotcast.plans import clusters, durations, lookalike, profiles, propensity
from slotcast.sources.catalog import Catalog


def test_distinct_devices_within_two_percent(spark, sf001):
    est = profiles.run_distinct_devices_approx(spark, sf001).first().devices
    exact = Catalog(spark, sf001)["stb_info"].select("stb_id").distinct().count()
    assert abs(est - exact) <= 0.02 * exact


def test_segment_counts_within_five_percent(spark, sf001):
    est = {r.seg_token: r.devices for r in profiles.run_segment_device_counts_approx(spark, sf001).collect()}
    exact = {r.seg_token: r.devices for r in profiles.run_segment_device_counts(spark, sf001).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_heavy_hitters(spark, sf001):
    top = profiles.run_segment_heavy_hitters_approx(spark, sf001).collect()
    exact = {r.seg_token: r.devices for r in profiles.run_segment_device_counts(spark, sf001).collect() if r.seg_token}
    assert len(top) == min(20, len(exact))
    twentieth = sorted(exact.values(), reverse=True)[min(20, len(exact)) - 1]
    for r in top:
        assert exact[r.seg_token] >= 0.95 * twentieth
        assert abs(r.devices - exact[r.seg_token]) <= 0.05 * exact[r.seg_token]


def test_duration_quantiles_rank_error(spark, sf001):
    d = durations.durations(Catalog(spark, sf001)["slot"]).collect()
    groups = defaultdict(list)
    for r in d:
        groups[r.nudge_id].append(r.seconds)
    for r in durations.run_slot_duration_quantiles_approx(spark, sf001).collect():
        vals = sorted(groups[r.nudge_id])
        n = len(vals)
        assert r.slots == n
        for x, v in ((0.5, r.p50_seconds), (0.9, r.p90_seconds), (0.99, r.p99_seconds)):
            positions = [i + 1 for i, y in enumerate(vals) if y == v]
            assert positions and min(abs(p - x * n) for p in positions) <= max(1, 0.01 * n)


def test_components_match_union_find(spark, sf001):
    from slotcast.operators import schedule, targeting
    cat = Catalog(spark, sf001)
    active = schedule.active_slots(cat["slot"], RunContext.of()).select("slot_id")
    links = targeting.segment_links(active, cat["slot_seg"], cat["seg"]).select("slot_id", "seg_id").collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in links:
        a, b = find(("s", r.slot_id)), find(("g", r.seg_id))
        if a != b:
            parent[a] = b
    members = defaultdict(list)
    for r in links:
        members[find(("s", r.slot_id))].append(r.slot_id)
    want = {}
    for group in members.values():
        g = sorted(set(group))
        for s in g:
            want[s] = (g[0], len(g))
    got = {r.slot_id: (r.group_id, r.group_size) for r in clusters.run_co_targeted_slot_groups(spark, sf001).collect()}
    assert got == want


def _auc(pairs):
    pos = [p for p, y in pairs if y == 1]
    neg = [p for p, y in pairs if y == 0]
    wins = 0.0
    for p in pos:
        for q in neg:
            wins += 1.0 if p > q else 0.5 if p == q else 0.0
    return wins / (len(pos) * len(neg))


def test_opt_out_model_ranks_held_out_devices(spark, sf001):
    scores = propensity.run_opt_out_propensity(spark, sf001)
    latest = profiles.latest_rows(Catalog(spark, sf001)["stb_info"])
    test = latest.filter(propensity.is_test_id(F.col("stb_id")) & F.col("exclude_all_yn").isin("Y", "N"))
    rows = test.join(scores, "stb_id").select(
        "p_opt_out", (F.col("exclude_all_yn") == "Y").cast("int").alias("y")).collect()
    assert scores.count() == latest.count()
    assert all(0.0 <= r.p_opt_out <= 1.0 for r in rows)
    if sum(r.y for r in rows) >= 100:
        assert _auc([(r.p_opt_out, r.y) for r in rows]) >= 0.70


def test_lookalike_scores_only_non_members(spark, sf001):
    out = lookalike.run_segment_lookalike(spark, sf001)
    seed = out.select("seed_seg_id").first()
    if seed is None:
        return
    prof = profiles.run_device_profiles(spark, sf001)
    members = {r.stb_id for r in prof.filter(F.array_contains("seg_ids", str(seed.seed_seg_id))).collect()}
    got = out.collect()
    assert got and not (members & {r.stb_id for r in got}) and all(r.score > 0 for r in got)


def test_components_on_a_long_chain(spark):
    from slotcast.operators.components import connected_components
    # a chain 1-2-3-...-n through hubs shared by neighbours, plus a separate pair
    n = 200
    rows = [(i, i) for i in range(1, n + 1)] + [(i + 1, i) for i in range(1, n)] + [(1000, 999), (1001, 999)]
    edges = spark.createDataFrame(rows, "item long, hub long")
    got = {r.item: r.label for r in connected_components(edges, "item", "hub").collect()}
    assert got == {**{i: 1 for i in range(1, n + 1)}, 1000: 1000, 1001: 1000}


def test_lookalike_scores_find_held_out_members(spark, sf001):
    all_profiles = profiles.device_profiles(Catalog(spark, sf001)["stb_info"], RunContext.of())
    devices = lookalike.members_and_tokens(all_profiles, 1002)
    held_out = F.crc32("stb_id") % 5 == 0
    scored = lookalike.scores(devices.filter(held_out), lookalike.token_weights(devices.filter(~held_out))).collect()
    assert _auc([(r.score, int(r.member)) for r in scored]) > 0.7
