"""The subscriber reports: today's fixed slots and the five-day outlook.

Plan shape, for every subscriber at once: filter history to the report's
slots and `as_of` (pushed to the scan), resolve the newest vintage per
location and slot, and only then join the much larger subscription table on
location_id. The vintage work therefore runs once per location, not once per
subscriber, and the subscriber join sees at most 8 (or 5) rows per location.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotcast.functions.text import title_case
from slotcast.functions.time import TODAY_HOURS, horizon, ntz, outlook_slots, today_slots
from slotcast.functions.units import celsius, kilometres, percent
from slotcast.operators.nearest import nearest_places
from slotcast.operators.subscriptions import active_subscriptions, subscriptions
from slotcast.operators.vintages import (
    latest_by_join,
    latest_vintage,
    restrict_days,
    restrict_slots,
    retrieved_by,
    vintage_changes,
)
from slotcast.schemas import OUTLOOK_COLUMNS, TODAY_COLUMNS

REPORT_ORDER = ["user_id", "location_id", "dates"]


def order_report(df: DataFrame) -> DataFrame:
    """Rows by user, location and slot."""
    return df.orderBy(*REPORT_ORDER)


def slot_report(history: DataFrame, subs: DataFrame, slots: Sequence[dt.datetime],
                columns: Sequence[str], as_of=None, ties: str = "one") -> DataFrame:
    """Newest vintage of each slot in `slots` for every subscription in `subs`."""
    latest = latest_vintage(restrict_slots(history, slots), as_of=as_of, ties=ties)
    latest = latest.select("location_id", *columns)
    return subs.join(latest, "location_id").select("user_id", "location_id", *columns)


def today_report(history: DataFrame, user_detail: DataFrame, user_location: DataFrame,
                 locations: DataFrame, report_date, as_of=None, user_name: str | None = None,
                 country: str | None = None, hours: Sequence[int] | None = TODAY_HOURS,
                 ties: str = "one", ordered: bool = True) -> DataFrame:
    """Today's newest forecast for every active subscriber and location.

    `hours=None` keeps every slot of the local day instead of the fixed hours.
    Columns: user_id, location_id, temperature, weather_description, humidity,
    dates, retrieval_time.
    """
    subs = subscriptions(user_detail, user_location, locations, user_name, country)
    if hours is None:
        h = restrict_days(history, [_day(report_date)])
        latest = latest_vintage(h, as_of=as_of, ties=ties).select("location_id", *TODAY_COLUMNS)
        out = subs.join(latest, "location_id").select("user_id", "location_id", *TODAY_COLUMNS)
    else:
        out = slot_report(history, subs, today_slots(report_date, hours), TODAY_COLUMNS,
                          as_of=as_of, ties=ties)
    return order_report(out) if ordered else out


def outlook_report(history: DataFrame, user_detail: DataFrame, user_location: DataFrame,
                   locations: DataFrame, report_date, as_of=None, user_name: str | None = None,
                   country: str | None = None, days: int = 5, hour: int = 7,
                   ties: str = "one", ordered: bool = True) -> DataFrame:
    """The newest `hour` o'clock forecast of today and the next days, per subscriber."""
    subs = subscriptions(user_detail, user_location, locations, user_name, country)
    out = slot_report(history, subs, outlook_slots(report_date, days, hour), OUTLOOK_COLUMNS,
                      as_of=as_of, ties=ties)
    return order_report(out) if ordered else out


def reference_scope_report(history: DataFrame, user_detail: DataFrame, user_location: DataFrame,
                           locations: DataFrame, slots: Sequence[dt.datetime],
                           columns: Sequence[str], user_name: str, country: str) -> DataFrame:
    """A single user's report in the slot-time join-back scope.

    The greatest retrieval_time per slot time is taken over the rows of the
    user's active locations in `country`, then joined back to the whole
    history on (dates, retrieval_time) alone. Rows of other locations that
    share the winning second leak in, and ties and repeated loads all appear.
    """
    slot_rows = restrict_slots(history, slots)
    locs = active_subscriptions(user_detail, user_location, locations, user_name,
                                country).select("location_id").distinct()
    mine = slot_rows.join(locs, "location_id", "left_semi")
    maxima = mine.groupBy("dates").agg(F.max("retrieval_time").alias("retrieval_time"))
    return latest_by_join(slot_rows, maxima).select("location_id", *columns)


def today_report_reference(history, user_detail, user_location, locations, report_date,
                           user_name: str, country: str,
                           hours: Sequence[int] = TODAY_HOURS) -> DataFrame:
    return reference_scope_report(history, user_detail, user_location, locations,
                                  today_slots(report_date, hours), TODAY_COLUMNS,
                                  user_name, country)


def outlook_report_reference(history, user_detail, user_location, locations, report_date,
                             user_name: str, country: str, days: int = 5,
                             hour: int = 7) -> DataFrame:
    return reference_scope_report(history, user_detail, user_location, locations,
                                  outlook_slots(report_date, days, hour), OUTLOOK_COLUMNS,
                                  user_name, country)


def today_display(report: DataFrame) -> DataFrame:
    """Today-report rows in display units: whole degrees Celsius, title-cased text."""
    return report.withColumns({
        "temperature": celsius("temperature"),
        "weather_description": title_case("weather_description"),
    })


def outlook_display(report: DataFrame) -> DataFrame:
    """Outlook rows in display units: date, Celsius, percent, kilometres, title case."""
    return report.withColumns({
        "temperature": celsius("temperature"),
        "feels_like": celsius("feels_like"),
        "pop": percent("pop"),
        "visibility": kilometres("visibility"),
        "weather_description": title_case("weather_description"),
        "dates": F.to_date("dates"),
    })


def pivot_today(history: DataFrame, subs: DataFrame, report_date, as_of=None,
                hours: Sequence[int] = TODAY_HOURS, value: str = "temperature") -> DataFrame:
    """One record per subscription with a column `tHH` per slot hour."""
    slots = today_slots(report_date, hours)
    latest = latest_vintage(restrict_slots(history, slots), as_of=as_of)
    keyed = latest.select("location_id", F.format_string("t%02d", F.hour("dates")).alias("_k"),
                          F.col(value).alias("_v"))
    names = [f"t{h:02d}" for h in hours]
    wide = keyed.groupBy("location_id").pivot("_k", names).agg(F.first("_v"))
    return subs.join(wide, "location_id").select("user_id", "location_id", *names)


def pivot_outlook(history: DataFrame, subs: DataFrame, report_date, as_of=None,
                  days: int = 5, hour: int = 7, value: str = "temperature") -> DataFrame:
    """One record per subscription with a column `dK` per day offset K."""
    slots = outlook_slots(report_date, days, hour)
    latest = latest_vintage(restrict_slots(history, slots), as_of=as_of)
    start = F.lit(_day(report_date))
    keyed = latest.select("location_id",
                          F.concat(F.lit("d"), F.datediff(F.to_date("dates"), start)).alias("_k"),
                          F.col(value).alias("_v"))
    names = [f"d{k}" for k in range(days)]
    wide = keyed.groupBy("location_id").pivot("_k", names).agg(F.first("_v"))
    return subs.join(wide, "location_id").select("user_id", "location_id", *names)


def today_gaps(history: DataFrame, subs: DataFrame, report_date, as_of=None,
               hours: Sequence[int] = TODAY_HOURS) -> DataFrame:
    """Per subscription, today's fixed slots that have no vintage loaded yet."""
    slots = today_slots(report_date, hours)
    present = retrieved_by(restrict_slots(history, slots), as_of).groupBy("location_id").agg(
        F.collect_set("dates").alias("_have"))
    wanted = F.array(*[ntz(s) for s in slots])
    locs = subs.select("location_id").distinct().join(present, "location_id", "left")
    missing = locs.select(
        "location_id",
        F.filter(wanted, lambda s: ~F.coalesce(F.array_contains(F.col("_have"), s),
                                               F.lit(False))).alias("_missing"))
    missing = missing.where(F.size("_missing") > 0).select(
        "location_id",
        F.size("_missing").cast("int").alias("missing_slots"),
        F.array_min("_missing").alias("first_missing"))
    return subs.join(missing, "location_id").select(
        "user_id", "location_id", "missing_slots", "first_missing")


def rain_alerts(history: DataFrame, subs: DataFrame, report_date, as_of=None,
                threshold: float = 0.7) -> DataFrame:
    """Today's slots, any hour, whose newest vintage gives rain a chance of at least `threshold`."""
    latest = latest_vintage(restrict_days(history, [_day(report_date)]), as_of=as_of)
    wet = latest.where(F.col("pop") >= F.lit(threshold)).select(
        "location_id", "dates", "pop", "rain_3h", "weather_description", "retrieval_time")
    return subs.join(wet, "location_id").select(
        "user_id", "location_id", "dates", "pop", "rain_3h", "weather_description",
        "retrieval_time")


def backfill_today(history: DataFrame, subs: DataFrame, first_day, last_day,
                   as_of_time: dt.time = dt.time(6, 0),
                   hours: Sequence[int] = TODAY_HOURS) -> DataFrame:
    """The today report replayed for every day from `first_day` to `last_day`,
    each as known at `as_of_time` that morning, in one plan.

    Each history row is tagged with the report day its slot belongs to, rows
    retrieved after that day's cut-off are dropped, and the newest vintage is
    resolved per (report_date, location, slot) in a single window.
    """
    days = horizon(_day(first_day), (_day(last_day) - _day(first_day)).days + 1)
    slots = [s for d in days for s in today_slots(d, hours)]
    h = restrict_slots(history, slots).withColumn("report_date", F.to_date("dates"))
    cutoff = F.timestamp_add("SECOND", F.lit(as_of_time.hour * 3600 + as_of_time.minute * 60
                                             + as_of_time.second),
                            F.col("report_date").cast("timestamp_ntz"))
    h = h.where(F.col("retrieval_time") <= cutoff)
    w = Window.partitionBy("report_date", "location_id", "dates").orderBy(
        F.col("retrieval_time").desc(), F.col("pull_id").desc())
    latest = (h.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
              .select("report_date", "location_id", *TODAY_COLUMNS))
    return subs.join(latest, "location_id").select(
        "report_date", "user_id", "location_id", *TODAY_COLUMNS)


def _day(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def report_freshness(history: DataFrame, subs: DataFrame, report_date, as_of,
                     hours: Sequence[int] = TODAY_HOURS) -> DataFrame:
    """How old the forecasts behind today's report are when it is built.

    Per subscribed location with at least one of today's slots: how many slots
    it has, and the oldest and newest retrieval time among their newest
    vintages, with the age of the oldest in hours at `as_of`.
    """
    slots = today_slots(report_date, hours)
    latest = latest_vintage(restrict_slots(history, slots), as_of=as_of)
    wanted = latest.join(subs.select("location_id").distinct(), "location_id", "left_semi")
    out = wanted.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("slots"),
        F.min("retrieval_time").alias("oldest_retrieval"),
        F.max("retrieval_time").alias("newest_retrieval"))
    age = (ntz(as_of) - F.col("oldest_retrieval")).cast("decimal(24,6)").cast("double") / F.lit(3600.0)
    return out.withColumn("max_age_hours", age)


def daily_feed_outlook(daily: DataFrame, subs: DataFrame, report_date, as_of=None,
                       days: int = 5) -> DataFrame:
    """The outlook from the daily feed: per subscription and local day of the
    horizon, the newest daily row retrieved by `as_of`."""
    rows = retrieved_by(daily, as_of).withColumn("day", F.to_date("dates"))
    rows = rows.where(F.col("day").isin(horizon(report_date, days)))
    w = Window.partitionBy("location_id", "day").orderBy(
        F.col("retrieval_time").desc(), F.col("pull_id").desc())
    latest = rows.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").select(
        "location_id", "day", "temperature_day", "temperature_night", "humidity", "wind",
        "weather_description", "pop", "retrieval_time")
    return subs.join(latest, "location_id").select("user_id", *latest.columns)


def changes_to_resend(history: DataFrame, subs: DataFrame, report_date, since, until,
                      hours: Sequence[int] = TODAY_HOURS) -> DataFrame:
    """Subscriptions whose today report differs between `since` and `until`:
    the number of today's fixed slots whose newest vintage changed."""
    changed = vintage_changes(restrict_slots(history, today_slots(report_date, hours)),
                              since, until)
    per_location = changed.groupBy("location_id").agg(
        F.count(F.lit(1)).cast("int").alias("changed_slots"))
    return subs.join(per_location, "location_id").select("user_id", "location_id",
                                                         "changed_slots")


def outlook_nearest_slot(history: DataFrame, subs: DataFrame, report_date, as_of=None,
                         days: int = 5, hour: int = 7) -> DataFrame:
    """The outlook for every zone: per subscription and day of the horizon, the
    newest vintage of the slot nearest to `hour` o'clock local time (the
    earlier one on a tie), so locations off the 3-hour grid get a forecast too."""
    latest = latest_vintage(restrict_days(history, horizon(report_date, days)), as_of=as_of)
    seconds = F.hour("dates") * 3600 + F.minute("dates") * 60 + F.second("dates")
    distance = F.abs(seconds - F.lit(hour * 3600))
    w = Window.partitionBy("location_id", "day").orderBy(distance, F.col("dates"))
    picked = (latest.withColumn("day", F.to_date("dates"))
              .withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
              .select("location_id", "day", *OUTLOOK_COLUMNS))
    return subs.join(picked, "location_id").select("user_id", "location_id", "day",
                                                   *OUTLOOK_COLUMNS)


def reports_from_nearest(slots: DataFrame, subs: DataFrame, locations: DataFrame) -> DataFrame:
    """Report rows for subscriptions whose own location has none, from the nearest one that has.

    `slots` holds the newest vintage of every slot of the day and is read twice,
    so it should come from a stored table. The neighbour is sought once per
    location, not per subscription.
    """
    covered = slots.select("location_id").distinct()
    missing = (locations.join(subs.select("location_id").distinct(), "location_id", "left_semi")
               .join(covered, "location_id", "left_anti"))
    nearest = nearest_places(missing, locations.join(covered, "location_id", "left_semi"))
    rows = nearest.withColumnRenamed("nearest_id", "source_location_id").join(
        slots.withColumnRenamed("location_id", "source_location_id"), "source_location_id")
    return subs.join(rows, "location_id").select(
        "user_id", "location_id", "source_location_id", "distance_km", "dates", "temperature",
        "weather_description", "humidity", "retrieval_time")
