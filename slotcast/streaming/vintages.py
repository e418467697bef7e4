"""The newest vintage of every slot, kept up to date while history rows stream in.

Each micro-batch is merged into the current-forecast table (see
`slotcast.sources.keyed`), which holds one row per slot and is all the memory
there is. A row that arrives after a newer vintage of its slot changes nothing,
however late it comes, and a batch that is replayed after a restart gives the
same table again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from slotcast.schemas import HISTORY, HISTORY_COLUMNS
from slotcast.sources.keyed import merge_rows, read_keyed


def history_stream(spark: SparkSession, source_dir: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """History rows as they are loaded into `source_dir` (Parquet), oldest files first."""
    reader = spark.readStream.schema(HISTORY)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def start_latest_vintage(spark: SparkSession, source_dir: str, table_dir: str, checkpoint: str,
                         available_now: bool = True,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream that merges arriving rows into the table at `table_dir`."""
    def run(batch: DataFrame, batch_id: int) -> None:
        merge_rows(batch.sparkSession, table_dir, batch)

    writer = (history_stream(spark, source_dir, max_files_per_trigger).writeStream
              .foreachBatch(run).option("checkpointLocation", checkpoint)
              .queryName(f"latest_vintage_{uuid.uuid4().hex[:6]}"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def current_forecasts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current-forecast table: the newest vintage of every slot so far."""
    return read_keyed(spark, table_dir).select(*HISTORY_COLUMNS)
