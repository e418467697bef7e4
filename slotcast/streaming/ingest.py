"""Incremental ingest of newly landed responses as checkpointed streams.

The stream reads the raw landing folder (see `slotcast.sources.raw`). Every
micro-batch is decoded, reduced to the earliest landing of each pull, and
added by `slotcast.sources.pulls`, which keeps a list of finished pulls: one seen
before adds nothing, however late it lands again, and no state grows inside the
stream. Replaying a batch that stopped half way adds just what is missing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from slotcast.operators import ingest as I
from slotcast.schemas import PULLS
from slotcast.sources.history import discard
from slotcast.sources.pulls import FEED_3H, FEED_DAILY, Feed, append_pulls
from slotcast.sources.raw import TIMESTAMP_FORMAT

# One feed's landing folder: the fetch date is its only partition column.
FEED_LANDED = T.StructType([*PULLS.fields, T.StructField("fetch_date", T.DateType())])


def landed_stream(spark: SparkSession, landing_dir: str, feed: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Newly landed rows of one feed, oldest files first."""
    reader = spark.readStream.schema(FEED_LANDED).option("timestampFormat", TIMESTAMP_FORMAT)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.json(f"{landing_dir.rstrip('/')}/feed={feed}")


def ingest_batch(feed: Feed, table_path: str, quarantine_path: str, staging_dir: str):
    """The foreachBatch function of an ingest stream."""
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        staged = f"{staging_dir.rstrip('/')}/b{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        I.earliest_landing(feed.decode(batch)).write.parquet(staged)
        append_pulls(spark.read.parquet(staged), feed, table_path, quarantine_path)
        discard(spark, staged)
    return run


def _start(spark, feed_name: str, feed: Feed, landing_dir, table_path, quarantine_path,
           checkpoint, available_now, max_files_per_trigger) -> StreamingQuery:
    run = ingest_batch(feed, table_path, quarantine_path, f"{checkpoint.rstrip('/')}_staging")
    writer = (landed_stream(spark, landing_dir, feed_name, max_files_per_trigger).writeStream
              .foreachBatch(run).option("checkpointLocation", checkpoint)
              .queryName(f"ingest_{feed_name}_{uuid.uuid4().hex[:6]}"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def start_ingest_3h(spark: SparkSession, landing_dir: str, history_path: str,
                    quarantine_path: str, checkpoint: str, available_now: bool = True,
                    max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the 3-hourly ingest stream from `landing_dir` into the history table."""
    return _start(spark, "3h", FEED_3H, landing_dir, history_path, quarantine_path, checkpoint,
                  available_now, max_files_per_trigger)


def start_ingest_daily(spark: SparkSession, landing_dir: str, daily_path: str,
                       quarantine_path: str, checkpoint: str, available_now: bool = True,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the daily-feed ingest stream from `landing_dir` into the clean daily table."""
    return _start(spark, "daily", FEED_DAILY, landing_dir, daily_path, quarantine_path,
                  checkpoint, available_now, max_files_per_trigger)
