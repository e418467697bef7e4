"""Hourly fetch outcomes of the 3-hourly feed, counted as landings stream in.

Windows are one-hour tumbling windows of `fetched_at`, aligned to the UTC
hour. Distinct pulls must be exact, which a streaming aggregation cannot
give, so every micro-batch logs (window, status, pull_id, landings) exactly
once and the report sums the log. A landing days late still lands in its
fetch window: there is no watermark and nothing is dropped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from slotcast.streaming.batches import read_log, write_batch_once
from slotcast.streaming.ingest import landed_stream

OUTCOME_LOG = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("pull_id", T.LongType()),
    T.StructField("landings", T.LongType()),
])


def per_pull_counts(landings: DataFrame) -> DataFrame:
    """Landings per hour window of fetch time, status and pull."""
    return landings.groupBy(F.window("fetched_at", "1 hour").start.alias("window_start"),
                            "status", "pull_id").agg(F.count(F.lit(1)).alias("landings"))


def start_fetch_outcomes(spark: SparkSession, landing_dir: str, log_dir: str, checkpoint: str,
                         available_now: bool = True,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream that logs per-pull landing counts of every micro-batch."""
    src = landed_stream(spark, landing_dir, "3h", max_files_per_trigger).select(
        "pull_id", "fetched_at", "status")

    def run(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(per_pull_counts(batch), log_dir, batch_id)

    writer = (src.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
              .queryName(f"fetch_outcomes_{uuid.uuid4().hex[:6]}"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def hourly_outcomes(spark: SparkSession, log_dir: str) -> DataFrame:
    """Landings and distinct pulls per fetch hour and status, over all logged batches."""
    return read_log(spark, log_dir, OUTCOME_LOG).groupBy("window_start", "status").agg(
        F.sum("landings").alias("landings"), F.countDistinct("pull_id").alias("pulls"))
