"""Outages of the 3-hourly feed, kept up to date while responses land.

A location's successful fetches form sessions: stretches in which none is more
than 36 hours after the one before. What lies between two sessions is an outage.
The stream keeps only the sessions of each location, and the failed fetches
outside them, as state. A success that lands late, however late, widens or joins
sessions and so shortens, splits or removes an outage.

Each micro-batch logs the sessions of the locations that it changed. The newest
log entries of a location replace all its earlier ones.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from slotcast.streaming.batches import read_log, write_batch_once
from slotcast.streaming.ingest import landed_stream

#: A longer time without a success is an outage.
LONGEST_GAP_HOURS = 36
_GAP = LONGEST_GAP_HOURS * 3_600_000_000

# One session of a location, all times in microseconds: its last success, the first one of the next
# session, the failed pulls after it, and the location's newest fetch. -1 stands for no such success,
# also in the one row of a location that never had any.
_SESSION = "location_id long, last_success long, next_success long, failed_fetches long, newest_fetch long"
SESSION_LOG = T.StructType([*(T.StructField(n, T.LongType()) for n in (
    "location_id", "last_success", "next_success", "failed_fetches", "newest_fetch", "batch_id"))])


def merged_sessions(sessions: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Join sessions (first and last success) that are no more than the longest gap apart."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(sessions):
        if out and first - out[-1][1] <= _GAP:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def _updated(key: tuple, landed: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Merge a location's new fetches into its state and give its sessions."""
    known = json.loads(state.get[0]) if state.exists else {"sessions": [], "failed": [], "newest": 0}
    sessions, failed, newest = known["sessions"], set(map(tuple, known["failed"])), known["newest"]
    for rows in landed:
        good = rows["good"].to_numpy(dtype=bool)
        times = rows["fetched"].to_numpy()
        newest = max(newest, int(times.max()))
        sessions = merged_sessions([*map(tuple, sessions), *((t, t) for t in set(times[good].tolist()))])
        failed.update(zip(times[~good].tolist(), rows["pull_id"].to_numpy()[~good].tolist()))
    # Sessions only grow, so a failure within one will never count again.
    gaps = list(zip([None, *(last for _, last in sessions)], [*(first for first, _ in sessions), None]))
    outside: list[set] = [set() for _ in gaps]
    at = 0
    for time, pull in sorted(failed):
        while gaps[at][1] is not None and time >= gaps[at][1]:
            at += 1
        if gaps[at][0] is None or time > gaps[at][0]:
            outside[at].add((time, pull))
    state.update((json.dumps({"sessions": sessions, "failed": sorted(f for fs in outside for f in fs), "newest": newest}),))
    rows = [(key[0], -1 if start is None else start, -1 if end is None else end, len({pull for _, pull in fs}), newest)
            for (start, end), fs in zip(gaps, outside)]
    yield pd.DataFrame(rows[1:] or rows, columns=["location_id", "last_success", "next_success", "failed_fetches",
                                                  "newest_fetch"])


def start_feed_outages(spark: SparkSession, landing_dir: str, log_dir: str, checkpoint: str,
                       available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream that follows every location's sessions of successful fetches."""
    landed = landed_stream(spark, landing_dir, "3h", max_files_per_trigger).select(
        "location_id", "pull_id", F.unix_micros("fetched_at").alias("fetched"),
        F.coalesce(F.col("status") == 200, F.lit(False)).alias("good"))
    sessions = landed.groupBy("location_id").applyInPandasWithState(
        _updated, _SESSION, "known string", "update", GroupStateTimeout.NoTimeout)

    def run(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch.withColumn("batch_id", F.lit(batch_id).cast("long")), log_dir, batch_id)

    writer = (sessions.writeStream.outputMode("update").foreachBatch(run)
              .option("checkpointLocation", checkpoint).queryName(f"feed_outages_{uuid.uuid4().hex[:6]}"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def feed_outages(spark: SparkSession, log_dir: str) -> DataFrame:
    """`location_id, outage_start, outage_end, failed_fetches` of every outage known so far.

    An outage lasts from the last success before it to the next one. Without a
    next one it is open, has no end, and counts once the newest fetch of any
    location is more than 36 hours later.
    """
    newest_batch = Window.partitionBy("location_id").orderBy(F.col("batch_id").desc())
    current = (read_log(spark, log_dir, SESSION_LOG).withColumn("_age", F.rank().over(newest_batch))
               .where("_age = 1").drop("_age"))
    newest = read_log(spark, log_dir, SESSION_LOG).agg(F.max("newest_fetch")).first()[0] or 0
    end = F.nullif("next_success", F.lit(-1))
    outage = (F.col("last_success") >= 0) & (F.coalesce(end, F.lit(newest)) - F.col("last_success") > _GAP)
    return current.where(outage).select(
        "location_id", F.timestamp_micros("last_success").alias("outage_start"),
        F.timestamp_micros(end).alias("outage_end"), "failed_fetches")
