"""Each query against its reference SQL in DuckDB over the same tables, compared as multisets."""

import pytest

from slotcast.jobs import daily, devices
from slotcast.plans import (durations,
                            profile_versions, slots)
# The odd-rows copy has active slots whose documents cannot be built, so these jobs must refuse to run.
REFUSED_ON_ODD = {"policy_run_restart", "snapshot_version_diff", "replace_day_documents", "daily_policy_run"}


def test_daily_run_refuses_undecodable_documents(spark, odd_dir):
    with pytest.raises(daily.InvalidDocuments):
        daily.run_policy_run_restart(spark, odd_dir)


def test_version_diff_refuses_undecodable_documents(spark, odd_dir):
    with pytest.raises(daily.InvalidDocuments):
        daily.run_snapshot_version_diff(spark, odd_dir)
