"""Whole runs: zone independence, the daily job, and replayed micro-batches."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import functions as F
from slotcast.operators.maintenance import compact
from slotcast.plans import reports
from slotcast.streaming import ingest as S
from slotcast.streaming.batches import read_log, write_batch_once


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_reports_do_not_depend_on_the_session_zone(spark, sf001):
    results = []
    for zone in ["UTC", "Asia/Kathmandu", "America/New_York"]:
        spark.conf.set("spark.sql.session.timeZone", zone)
        results.append(_bag(reports.today_report(spark, sf001))
                       + _bag(reports.outlook_report(spark, sf001)))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    assert results[0] == results[1] == results[2]


def test_a_replayed_log_batch_is_written_once(spark, scratch):
    out = os.path.join(scratch, uuid.uuid4().hex)
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    write_batch_once(df, out, 7)
    write_batch_once(df, out, 7)
    write_batch_once(df.where("k = 1"), out, 8)
    got = sorted(tuple(r) for r in read_log(spark, out, df.schema).collect())
    assert got == [(1, "a"), (1, "a"), (2, "b")]
