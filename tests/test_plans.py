"""Plan shape: filters reach the Parquet scan, no Python evaluation in the batch plans, no cartesian
products, and the latest-load aggregation combines map-side."""

import pytest

from slotcast.plans import documents, history, policy, profiles, ranges, slots


def plan_text(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_slot_scan_gets_the_pushed_bound(spark, sf001):
    text = plan_text(policy.run_policy_rows(spark, sf001))
    assert "PushedFilters: [IsNotNull(start_dt), LessThanOrEqual(start_dt,20240216235959)" in text
    assert "GreaterThanOrEqual(end_dt,20240216000000)" in text


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan_text(slots.run_active_slots(spark, sf001))
    schema_line = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "manual_text" not in schema_line and "start_dt" in schema_line


@pytest.mark.parametrize("build", [
    policy.run_policy_rows, documents.run_policy_documents, history.run_slot_segment_history,
     ranges.run_slot_active_days,
    profiles.run_device_profiles, policy.run_policy_rows_date_range,
])
def test_no_python_or_cartesian(spark, sf001, build):
    text = plan_text(build(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in text, node


def test_latest_load_is_partially_aggregated(spark, sf001):
    text = plan_text(profiles.run_latest_device_rows(spark, sf001))
    assert "partial_max" in text and "Window" not in text


def test_lookups_broadcast_by_size_check_not_by_default_threshold(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(policy.run_policy_rows(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # segments, models, templates, placements, kinds, targets and display policies are broadcast;
    # the two link tables, which grow with the data, are joined by sort-merge on slot_id
    assert text.count("BroadcastHashJoin") == 7
    assert text.count("SortMergeJoin") == 2
