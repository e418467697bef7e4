"""Data-quality audits of the loaded history: repeated loads, ties,
cross-location collisions, load volume and stale locations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.functions.time import ntz
from slotcast.operators.vintages import retrieved_by
from slotcast.schemas import HISTORY_COLUMNS


def duplicate_loads(history: DataFrame) -> DataFrame:
    """Pulls at least one of whose rows is stored more than once."""
    per_row = history.groupBy("pull_id", "dates").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.min("location_id").alias("_loc"),
        F.min("retrieval_time").alias("_rt"),
    )
    per_pull = per_row.groupBy("pull_id").agg(
        F.min("_loc").alias("location_id"),
        F.min("_rt").alias("retrieval_time"),
        F.count(F.lit(1)).alias("slots"),
        F.max("_copies").alias("copies"),
    )
    return per_pull.where(F.col("copies") > 1)


def tied_slots(history: DataFrame) -> DataFrame:
    """Slots whose newest retrieval_time is shared by two or more distinct pulls."""
    per_time = history.groupBy("location_id", "dates", "retrieval_time").agg(
        F.countDistinct("pull_id").alias("tied_pulls"),
        F.max("pull_id").alias("winning_pull_id"),
    )
    newest = per_time.groupBy("location_id", "dates").agg(
        F.max(F.struct("retrieval_time", "tied_pulls", "winning_pull_id")).alias("_n"))
    return newest.select("location_id", "dates", "_n.retrieval_time", "_n.tied_pulls",
                         "_n.winning_pull_id").where(F.col("tied_pulls") >= 2)


def slot_collisions(history: DataFrame) -> DataFrame:
    """(dates, retrieval_time) pairs held by rows of two or more locations."""
    return (history.groupBy("dates", "retrieval_time")
            .agg(F.countDistinct("location_id").alias("locations"))
            .where(F.col("locations") >= 2))


def pulls_per_location_day(history: DataFrame) -> DataFrame:
    """Distinct pulls, stored rows and repeated rows per location and retrieval day."""
    per_row = history.groupBy(
        "location_id", F.to_date("retrieval_time").alias("retrieval_day"), "pull_id", "dates"
    ).agg(F.count(F.lit(1)).alias("_copies"))
    per_pull = per_row.groupBy("location_id", "retrieval_day", "pull_id").agg(
        F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_distinct"))
    out = per_pull.groupBy("location_id", "retrieval_day").agg(
        F.count(F.lit(1)).alias("pulls"),
        F.sum("_rows").alias("history_rows"),
        F.sum("_distinct").alias("_distinct"),
    )
    return out.select("location_id", "retrieval_day", "pulls", "history_rows",
                      (F.col("history_rows") - F.col("_distinct")).alias("repeated_rows"))


def stale_locations(history: DataFrame, subs: DataFrame, as_of: dt.datetime,
                    max_age: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """Subscribed locations whose newest load by `as_of` is missing or older than `max_age`."""
    counts = subs.groupBy("location_id").agg(F.countDistinct("user_id").alias("subscribers"))
    last = retrieved_by(history, as_of).groupBy("location_id").agg(
        F.max("retrieval_time").alias("last_retrieval"))
    out = counts.join(last, "location_id", "left")
    cutoff = ntz(as_of - max_age)
    return out.where(F.col("last_retrieval").isNull() | (F.col("last_retrieval") < cutoff)).select(
        "location_id", "last_retrieval", "subscribers")


def reconciled(landed: DataFrame, history: DataFrame) -> DataFrame:
    """Per landed pull, how many of its slots history lacks or holds otherwise.

    Rows of both sides are grouped by all their columns, which treats nulls as
    equal; a slot counts as changed if history has the pull's slot but no row
    that is the same.
    """
    ids = landed.select("pull_id").distinct()
    kept = history.select(*HISTORY_COLUMNS).join(ids, "pull_id", "left_semi").select(*HISTORY_COLUMNS)
    both = (landed.select(*HISTORY_COLUMNS, F.lit(True).alias("_landed"))
            .unionByName(kept.withColumn("_landed", F.lit(False))))
    rows = both.groupBy(*HISTORY_COLUMNS).agg(F.bool_or("_landed").alias("_landed"),
                                              F.bool_or(~F.col("_landed")).alias("_kept"))
    slots = rows.groupBy("pull_id", "dates").agg(
        F.max(F.when(F.col("_landed"), F.struct("location_id", "retrieval_time"))).alias("_from"),
        F.bool_or("_kept").alias("_kept"), F.bool_or(F.col("_landed") & F.col("_kept")).alias("_same"))
    return (slots.where("_from is not null").groupBy("pull_id").agg(
        F.max("_from").alias("_from"), F.count(F.lit(1)).alias("landed_slots"),
        F.count_if(~F.col("_kept")).alias("missing_slots"),
        F.count_if(F.col("_kept") & ~F.col("_same")).alias("changed_slots"))
        .select("pull_id", "_from.*", "landed_slots", "missing_slots", "changed_slots"))
