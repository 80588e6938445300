"""Joins on hot keys, and source tables that don't have their declared columns. All rows are made up for the tests."""

import random

import pytest

from slotcast.operators.joins import skew_safe_join
from slotcast.sources.catalog import Catalog, SchemaMismatch
from tests.rows import catalog


def test_salted_join_equals_plain_join(spark):
    rng = random.Random(2)
    devices = spark.createDataFrame([(rng.choice(["hot"] * 8 + ["a", "b", None]), i) for i in range(300)], "token string, device int")
    targets = spark.createDataFrame([("hot", 1), ("hot", 2), ("a", 3), (None, 4), ("z", 5)], "token string, slot int")
    want = sorted(map(tuple, devices.join(targets, "token").collect()))
    for limit in (1 << 20, -1):
        joined = skew_safe_join(devices, targets, ["token"], "device", buckets=5, limit=limit)
        assert joined.columns == ["token", "device", "slot"]
        assert sorted(map(tuple, joined.collect())) == want


@pytest.mark.parametrize("change,said", [
    (lambda seg: seg.drop("use_yn"), "use_yn is missing"), (lambda seg: seg.selectExpr("string(seg_id) seg_id", "seg_name", "del_yn", "use_yn"), "seg_id is string")])
def test_wrong_columns_are_rejected(spark, scratch, change, said):
    change(catalog(spark, [])["seg"]).write.parquet(f"{scratch}/seg.parquet")
    with pytest.raises(SchemaMismatch, match=said):
        Catalog(spark, scratch, validate=True)["seg"]
