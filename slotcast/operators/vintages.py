"""Vintage resolution: which forecast of a slot is the newest.

A slot (location, `dates`) is forecast again by every later pull; each
version is a vintage. The newest vintage has the greatest `retrieval_time`,
ties going to the greatest `pull_id`. Rows equal in `(dates, pull_id)` are
copies of one loaded row, so copies never count twice.

The newest-per-slot selection is a ranking window filtered to the first row.
Spark plans that as a `WindowGroupLimit` that keeps only each slot's leader
inside every map task before the shuffle, so a location that holds a large
share of the history does not send all its vintages to one task. Jobs that need
whole rows of the whole history deal them out with `by_slot` first, as sorting a
part of the input at once would take much more memory.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotcast.functions.time import first_morning, ntz

SLOT_KEY = ["location_id", "dates"]
ROW_KEY = ["location_id", "dates", "pull_id"]
# Rows that a task sorts or groups at a time, about.
ROWS_PER_TASK = 1_000_000


def retrieved_by(history: DataFrame, as_of: dt.datetime | str | None) -> DataFrame:
    """Only rows retrieved at or before `as_of` (inclusive); all rows when None."""
    if as_of is None:
        return history
    return history.where(F.col("retrieval_time") <= ntz(as_of))


def restrict_slots(history: DataFrame, slots: Sequence[dt.datetime]) -> DataFrame:
    """Keep the given slot times. On a history partitioned by `slot_date` the
    matching date partitions are pruned as well."""
    out = history.where(F.col("dates").isin([ntz(s) for s in slots]))
    if "slot_date" in history.columns:
        out = out.where(F.col("slot_date").isin(sorted({s.date() for s in slots})))
    return out


def restrict_days(history: DataFrame, days: Iterable[dt.date]) -> DataFrame:
    """Keep slots whose local date is one of `days`.

    The range of times around the days is what the scan can skip files by.
    """
    days = sorted(set(days))
    out = history.where(F.to_date("dates").isin(days))
    if days:
        end = days[-1] + dt.timedelta(days=1)
        out = out.where((F.col("dates") >= ntz(days[0])) & (F.col("dates") < ntz(end)))
    if "slot_date" in history.columns:
        out = out.where(F.col("slot_date").isin(days))
    return out


def _newest_first() -> list[Column]:
    return [F.col("retrieval_time").desc(), F.col("pull_id").desc()]


def latest_vintage(history: DataFrame, as_of: dt.datetime | str | None = None,
                   ties: str = "one") -> DataFrame:
    """The newest vintage of every (location_id, dates).

    ties="one": one row per slot, ties on retrieval_time broken by the greatest
    pull_id. ties="all": every distinct pull tied at the newest retrieval_time,
    each once. `as_of` replays what had been loaded by then. The columns of
    `history` are kept as they are.
    """
    h = retrieved_by(history, as_of)
    cols = h.columns
    if ties == "one":
        w = Window.partitionBy(*SLOT_KEY).orderBy(*_newest_first())
        return h.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").select(*cols)
    if ties == "all":
        w = Window.partitionBy(*SLOT_KEY).orderBy(F.col("retrieval_time").desc())
        tied = h.withColumn("_rk", F.rank().over(w)).where("_rk = 1")
        # Copies of a tied pull: keep one, on the partitioning the rank already used.
        copy = Window.partitionBy(*ROW_KEY).orderBy("retrieval_time")
        return tied.withColumn("_c", F.row_number().over(copy)).where("_c = 1").select(*cols)
    raise ValueError(f"ties must be 'one' or 'all', not {ties!r}")


def newest_each_morning(history: DataFrame, first_day: dt.date, last_day: dt.date, days: int = 5,
                        hour: int = 6) -> DataFrame:
    """What every morning's report is made of: for each `report_date`, the newest vintage, known at
    `hour` o'clock, of every slot of that date and the `days - 1` after it.

    A vintage is the newest one from the first morning that knows it until the one
    that knows the next. One window over each slot finds these spans, and a slot
    has a row for each of at most `days` mornings, however often it was forecast.
    """
    known, slot_date = first_morning("retrieval_time", hour), F.to_date("dates")
    # A copy or a tied pull gives way to the next in order, as that one is known on the same morning.
    by_age = Window.partitionBy(*SLOT_KEY).orderBy("retrieval_time", "pull_id")
    first = F.greatest("_known", F.date_sub(slot_date, days - 1), F.lit(first_day))
    last = F.least(F.date_sub("_replaced", 1), slot_date, F.lit(last_day))
    return (history.where(known <= slot_date).withColumn("_known", known)
            .withColumn("_replaced", F.lead("_known").over(by_age))
            .withColumns({"_first": first, "_last": last}).where("_first <= _last")
            .withColumn("report_date", F.explode(F.sequence("_first", "_last")))
            .select(*history.columns, "report_date"))


def distinct_vintages(history: DataFrame) -> DataFrame:
    """History with copies removed: one row per (location_id, dates, pull_id)."""
    return history.dropDuplicates(ROW_KEY)


def spread(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Stored history hash-partitioned on `keys`, with about the same number of rows for each task at any size.

    History compresses to a few bytes a row, so parts that are small on disk can
    hold more rows than a task has memory for. The rows are counted first, which
    for a stored table reads only its files' footers.
    """
    parts = max(history.sparkSession.sparkContext.defaultParallelism, 1 + history.count() // ROWS_PER_TASK)
    return history.repartition(parts, *keys)


def by_slot(history: DataFrame) -> DataFrame:
    """History hash-partitioned on the slot key.

    That partitioning also satisfies any grouping or window on a superset of
    the slot key, such as the row key, so the copy removal and the per-slot
    windows that follow need no further shuffle.
    """
    return spread(history, SLOT_KEY)


def with_newest(history: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct vintages, each carrying the newest vintage of its slot.

    Adds `is_newest` and `newest_<c>` for every name in `columns`. One shuffle
    on the slot key serves both the copy removal and the window.
    """
    rows = by_slot(history)
    copy = Window.partitionBy(*ROW_KEY).orderBy("retrieval_time")
    rows = rows.withColumn("_copy", F.row_number().over(copy)).where("_copy = 1").drop("_copy")
    w = Window.partitionBy(*SLOT_KEY)
    newest = F.max_by(F.struct(*[F.col(c) for c in columns], F.col("pull_id").alias("_pid")),
                      F.struct("retrieval_time", "pull_id")).over(w)
    out = rows.withColumn("_newest", newest)
    out = out.withColumn("is_newest", F.col("pull_id") == F.col("_newest._pid"))
    for c in columns:
        out = out.withColumn(f"newest_{c}", F.col(f"_newest.{c}"))
    return out.drop("_newest")


def max_retrieval(history: DataFrame, keys: Sequence[str] = SLOT_KEY) -> DataFrame:
    """Greatest retrieval_time and number of distinct pulls per group of `keys`."""
    return history.groupBy(*keys).agg(
        F.max("retrieval_time").alias("max_retrieval_time"),
        F.countDistinct("pull_id").alias("vintages"),
    )


def latest_by_join(history: DataFrame, maxima: DataFrame,
                   on: Sequence[str] = ("dates", "retrieval_time")) -> DataFrame:
    """History rows whose `on` columns equal a row of `maxima`: the slot-time
    join-back. It keeps ties and copies and, with the default key, ignores the
    location, so rows of other locations retrieved in the same second join too."""
    on = list(on)
    m = maxima.select(*on).distinct()
    return history.join(m, on=on, how="left_semi").select(*history.columns)


def join_back_latest(history: DataFrame) -> DataFrame:
    """Greatest retrieval_time per slot time over all locations, joined back on
    (dates, retrieval_time); a multiset, every copy kept."""
    maxima = history.groupBy("dates").agg(F.max("retrieval_time").alias("retrieval_time"))
    return latest_by_join(history, maxima)


def vintage_sequence(history: DataFrame) -> DataFrame:
    """Every distinct vintage numbered 1.. in retrieval order within its slot."""
    rows = distinct_vintages(by_slot(history.select(*ROW_KEY, "retrieval_time", "temperature")))
    order = Window.partitionBy(*SLOT_KEY).orderBy("retrieval_time", "pull_id")
    whole = Window.partitionBy(*SLOT_KEY)
    out = (rows.withColumn("vintage", F.row_number().over(order).cast("int"))
           .withColumn("vintages", F.count(F.lit(1)).over(whole).cast("int")))
    return out.withColumn("is_newest", F.col("vintage") == F.col("vintages")).select(
        "location_id", "dates", "pull_id", "retrieval_time", "temperature",
        "vintage", "vintages", "is_newest")


def vintage_changes(history: DataFrame, since, until) -> DataFrame:
    """Slots whose newest vintage at `until` differs from the one at `since`.

    One row per changed slot: `previous_pull_id` (null for a slot first
    forecast in between) and the newest row's pull_id, retrieval_time and
    temperature. One aggregation over the rows retrieved by `until` finds both
    states: the newest row overall and the newest row retrieved by `since`.
    """
    order = F.struct("retrieval_time", "pull_id")
    early = F.col("retrieval_time") <= ntz(since)
    agg = retrieved_by(history, until).groupBy(*SLOT_KEY).agg(
        F.max_by(F.struct("pull_id", "retrieval_time", "temperature"), order).alias("_new"),
        F.max_by(F.when(early, F.col("pull_id")), F.when(early, order)).alias("_old"))
    changed = agg.where(F.col("_old").isNull() | (F.col("_old") != F.col("_new.pull_id")))
    return changed.select(*SLOT_KEY, F.col("_old").alias("previous_pull_id"),
                          F.col("_new.pull_id").alias("pull_id"),
                          F.col("_new.retrieval_time").alias("retrieval_time"),
                          F.col("_new.temperature").alias("temperature"))
