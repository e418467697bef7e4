"""History maintenance: idempotent appends of new pulls, compaction and the
keyed current-forecast merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotcast.functions.time import first_morning
from slotcast.operators.vintages import by_slot, latest_vintage, spread
from slotcast.schemas import HISTORY_COLUMNS


def unseen_rows(new_rows: DataFrame, history: DataFrame) -> DataFrame:
    """Rows of pulls whose pull_id does not occur in `history` yet.

    History's pull ids are first reduced to those among the new pulls (a semi
    join the planner can broadcast, since new landings are few), so the
    check scans one column of history instead of shuffling it.
    """
    new_ids = new_rows.select("pull_id").distinct()
    known = history.select("pull_id").join(new_ids, "pull_id", "left_semi").distinct()
    return new_rows.join(known, "pull_id", "left_anti").select(*HISTORY_COLUMNS)


def compact(history: DataFrame) -> DataFrame:
    """Every distinct history row once.

    Rows equal in pull_id and dates are copies in all columns, so comparing
    whole rows gives the same result and needs no sort.
    """
    return spread(history.select(*HISTORY_COLUMNS), ["pull_id", "dates"]).distinct()


def merge_current(current: DataFrame, candidates: DataFrame) -> DataFrame:
    """The keyed current-forecast table after merging `candidates`: per slot the
    newest vintage of the union, so an older vintage never replaces a newer one
    and merging the same rows again changes nothing."""
    both = current.select(*HISTORY_COLUMNS).unionByName(candidates.select(*HISTORY_COLUMNS))
    return latest_vintage(both)


def archive(history: DataFrame, hour: int = 6) -> DataFrame:
    """One vintage per slot and morning: the newest one retrieved by `hour` o'clock.

    Days of retrieval end at that hour, so what a morning's report was made of
    can still be found, and archiving an archive changes nothing.
    """
    newest = Window.partitionBy("location_id", "dates", "_morning").orderBy(
        F.col("retrieval_time").desc(), F.col("pull_id").desc())
    return (by_slot(history.select(*HISTORY_COLUMNS)).withColumn("_morning", first_morning("retrieval_time", hour))
            .withColumn("_rn", F.row_number().over(newest)).where("_rn = 1").select(*HISTORY_COLUMNS))


def repaired(history: DataFrame, landed_rows: DataFrame) -> DataFrame:
    """History in which every pull with landed rows holds exactly these, and all others stay as they are.

    `landed_rows` is read twice, so it should come from a stored table.
    """
    others = compact(history).join(landed_rows.select("pull_id").distinct(), "pull_id", "left_anti")
    return others.select(*HISTORY_COLUMNS).unionByName(landed_rows.select(*HISTORY_COLUMNS))
