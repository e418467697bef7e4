"""Append decoded pulls to a table exactly once.

A table has two companions: the quarantine of rejected pulls, and a small table
of finished pulls, partitioned by ranges of ids and written last. A pull counts as
done only when it is in there. If a run stops half way, the next one finds the
pull unfinished and adds just the rows that are missing; a pull that is landed
again adds nothing, wherever its slots lie.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.functions.time import utc_date
from slotcast.operators import ingest as I
from slotcast.schemas import DAILY, HISTORY_COLUMNS
from slotcast.sources.history import append_daily, append_history, exists, read_daily, read_history

FINISHED = "pull_id long, id_range int"


@dataclass(frozen=True)
class Feed:
    """How one feed is decoded, and its table read and appended to."""
    decode: Callable[[DataFrame], DataFrame]
    read: Callable[[SparkSession, str], DataFrame]
    append: Callable[[DataFrame, str], None]
    columns: list[str]


FEED_3H = Feed(I.decode_3h, read_history, append_history, HISTORY_COLUMNS)
FEED_DAILY = Feed(I.decode_daily, read_daily, append_daily, DAILY.fieldNames())


def finished_path(table_path: str) -> str:
    """Where the finished pulls of the table at `table_path` are listed: beside it."""
    folder, _, name = table_path.rstrip("/").rpartition("/")
    return f"{folder}/finished_{name}"


def _id_range() -> Column:
    """Ids are given in order of fetching, so the pulls of one run lie in few of these ranges."""
    return F.pmod(F.expr("pull_id div 1000000"), F.lit(4096)).cast("int").alias("id_range")


def finish_all(rows: DataFrame, table_path: str) -> None:
    """List every pull that occurs in `rows` as finished, whatever its times."""
    (rows.select("pull_id", _id_range()).distinct().hint("rebalance", "id_range")
     .write.mode("append").partitionBy("id_range").parquet(finished_path(table_path)))


def _unfinished(decoded: DataFrame, table_path: str) -> DataFrame:
    path = finished_path(table_path)
    if not exists(decoded.sparkSession, path):
        return decoded
    ranges = [r[0] for r in decoded.select(_id_range()).distinct().collect()]
    done = decoded.sparkSession.read.schema(FINISHED).parquet(path).where(F.col("id_range").isin(ranges))
    return decoded.join(done.select("pull_id").distinct(), "pull_id", "left_anti")


def append_pulls(decoded: DataFrame, feed: Feed, table_path: str, quarantine_path: str) -> None:
    """Add the valid rows and the rejections of pulls that aren't finished yet.

    `decoded` has one row per pull and is read several times, so it should come
    from a stored table. Only partitions of its own fetch and slot dates are read.
    """
    spark = decoded.sparkSession
    fetch_date = utc_date("fetched_at").alias("fetch_date")
    days = [r[0] for r in decoded.select(fetch_date).distinct().collect()]
    fresh = _unfinished(decoded, table_path)

    rows = I.valid_rows(fresh, feed.columns)
    if exists(spark, table_path):
        slot_dates = [r[0] for r in rows.select(F.to_date("dates")).distinct().collect()]
        stored = feed.read(spark, table_path).where(F.col("slot_date").isin(slot_dates))
        rows = rows.join(stored.select("pull_id", "dates").distinct(), ["pull_id", "dates"], "left_anti")
    feed.append(rows, table_path)

    rejected = I.rejected(fresh).withColumn("fetch_date", fetch_date)
    if exists(spark, quarantine_path):
        stored = spark.read.schema(rejected.schema).parquet(quarantine_path).where(F.col("fetch_date").isin(days))
        rejected = rejected.join(stored.select("pull_id").distinct(), "pull_id", "left_anti")
    rejected.write.mode("append").partitionBy("fetch_date").parquet(quarantine_path)

    finish_all(fresh, table_path)
