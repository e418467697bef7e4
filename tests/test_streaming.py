"""Streams: landings arriving in chunks, restarts, reruns and late copies."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import functions as F
from slotcast.operators.vintages import latest_vintage
from slotcast.schemas import HISTORY_COLUMNS
from slotcast.sources.raw import land_raw
from slotcast.sources.tables import Tables
from slotcast.streaming import outcomes, vintages


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _halves(df, col):
    mid = df.agg(F.percentile_approx(col, 0.5)).first()[0]
    return df.where(F.col(col) <= mid), df.where(F.col(col) > mid)


def test_latest_vintage_stream_equals_batch(spark, sf0001, scratch):
    out = os.path.join(scratch, uuid.uuid4().hex)
    h = Tables(spark, sf0001).history.withColumn("_o", F.monotonically_increasing_id())
    for part in _halves(h, "_o"):
        part.drop("_o").write.mode("append").parquet(f"{out}/src")
        vintages.start_latest_vintage(spark, f"{out}/src", f"{out}/log",
                                      f"{out}/ck").awaitTermination()
    got = vintages.current_forecasts(spark, f"{out}/log").select(*HISTORY_COLUMNS)
    want = latest_vintage(Tables(spark, sf0001).history).select(*HISTORY_COLUMNS)
    assert _bag(got) == _bag(want)


def test_fetch_outcome_stream_counts_each_landing_once(spark, sf0001, scratch):
    out = os.path.join(scratch, uuid.uuid4().hex)
    pulls = Tables(spark, sf0001).pulls
    for part in _halves(pulls, "landed_at"):
        land_raw(part, f"{out}/land", "3h")
        outcomes.start_fetch_outcomes(spark, f"{out}/land", f"{out}/log",
                                      f"{out}/ck").awaitTermination()
    got = outcomes.hourly_outcomes(spark, f"{out}/log")
    want = pulls.groupBy(F.window("fetched_at", "1 hour").start.alias("window_start"),
                         "status").agg(F.count(F.lit(1)).alias("landings"),
                                       F.countDistinct("pull_id").alias("pulls"))
    assert _bag(got) == _bag(want)
