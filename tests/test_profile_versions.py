"""Profile versions against a loop over each device's loads. All loads are made up for the test."""

import random
from itertools import groupby

import pytest

from slotcast.plans import profile_versions as versions
from slotcast.plans.profile_versions import profile_versions
from slotcast.sources.catalog import Catalog
from tests.rows import frame


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_versions_equal_a_loop_over_loads(spark, adaptive):
    rng = random.Random(4)
    loads = [(rng.choice(["hot"] * 6 + ["a", "b", "c", "d"]), rng.choice([None, "N", "Y"]), rng.choice([None, "", "1,2", "1,2"]),
              rng.choice([None, None, "MENU001"]), i * 3) for i in range(400)]
    loads += [("long", None, "7", None, 5000 + i) for i in range(300)]
    rng.shuffle(loads)
    want = []
    for device in sorted({r[0] for r in loads}):
        own = sorted((r for r in loads if r[0] == device), key=lambda r: r[4])
        runs = [list(g) for _, g in groupby(own, key=lambda r: (r[1] or "N", r[2], r[3]))]
        for i, run in enumerate(runs):
            split = [[] if v is None else v.split(",") for v in run[0][2:4]]
            want.append((device, i + 1, run[0][4], runs[i + 1][0][4] if i + 1 < len(runs) else None, len(run), run[0][1] or "N", *split))
    # Without adaptive execution the ranges stay apart, so long runs and the frequent device cross them.
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    try:
        got = sorted(map(tuple, profile_versions(frame(spark, "stb_info", loads)).collect()))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    assert got == sorted(want)


def test_no_loads(spark):
    assert profile_versions(frame(spark, "stb_info", [])).count() == 0


def test_larger_tables_have_more_ranges(spark, sf0001, monkeypatch):
    loads = Catalog(spark, sf0001)["stb_info"]
    want = list(map(tuple, versions.profile_versions(loads).collect()))
    monkeypatch.setattr(versions, "RANGE_BYTES", 4096)
    assert versions.range_count(loads) > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sorted(map(tuple, versions.profile_versions(loads).collect()), key=str) == sorted(want, key=str)
