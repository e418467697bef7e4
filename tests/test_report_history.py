"""The outbox of every past morning against one run for each morning alone."""

from __future__ import annotations

import datetime as dt
import glob
import os
import uuid

from pyspark.sql import functions as F

from rows import history, history_row, t
from slotcast.operators.vintages import latest_vintage, newest_each_morning, restrict_days


def test_a_vintage_counts_until_a_morning_knows_a_newer_one(spark):
    slot = t("2024-03-10 07:00")
    rows = history(spark, [history_row(1, slot, t(at), pull) for at, pull in [
        ("2024-03-05 05:00", 1), ("2024-03-07 06:00", 2), ("2024-03-07 06:00", 3), ("2024-03-07 06:00", 3),
        ("2024-03-07 06:01", 4), ("2024-03-10 06:00", 5), ("2024-03-10 06:01", 6)]])
    got = newest_each_morning(rows, dt.date(2024, 3, 1), dt.date(2024, 3, 31)).select("report_date", "pull_id").collect()
    assert sorted((r.report_date.day, r.pull_id) for r in got) == [(6, 1), (7, 3), (8, 4), (9, 4), (10, 5)]
    got = newest_each_morning(rows, dt.date(2024, 3, 7), dt.date(2024, 3, 8)).select("report_date").collect()
    assert sorted(r.report_date.day for r in got) == [7, 8]
