"""Plan shape: filters reach the scan, the newest-vintage pick is a group
limit before the shuffle, and no Python runs in the report plans."""

from __future__ import annotations

import re

import pytest

from slotcast.plans import analytics, reports


def _plan(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_today_report_pushes_slots_and_cut_off_to_the_scan(spark, sf001):
    plan = _plan(reports.today_report(spark, sf001))
    assert "PushedFilters: [IsNotNull(retrieval_time), In(dates," in plan
    assert "LessThanOrEqual(retrieval_time" in plan
    assert "WindowGroupLimit" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(analytics.daily_low_high(spark, sf001))
    assert "ReadSchema: struct<location_id:bigint,dates:timestamp_ntz,temp_min:double," \
           "temp_max:double,retrieval_time:timestamp_ntz,pull_id:bigint>" in plan


def test_reports_prune_slot_date_partitions(spark, sf001, scratch):
    import os
    import uuid

    from slotcast.operators import reports as R
    from slotcast.sources.history import append_history, read_history
    from slotcast.sources.tables import Tables
    t = Tables(spark, sf001)
    path = os.path.join(scratch, uuid.uuid4().hex)
    append_history(t.history, path)
    h = read_history(spark, path)
    plan = _plan(R.today_report(h, t.users, t.user_locations, t.locations, "2024-03-10",
                                as_of="2024-03-10 12:00:00"))
    assert re.search(r"PartitionFilters: \[isnotnull\(slot_date#\d+\), \(slot_date#\d+ = 2024-03-10\)\]",
                     plan)
    got = R.today_report(h, t.users, t.user_locations, t.locations, "2024-03-10",
                         as_of="2024-03-10 12:00:00").collect()
    assert got == reports.today_report(spark, sf001).collect()
