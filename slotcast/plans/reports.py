"""Report jobs for every subscriber: today, outlook, their display forms and variants."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from slotcast.operators import reports as R
from slotcast.operators import vintages as V
from slotcast.operators.ingest import ingest_daily
from slotcast.operators.subscriptions import active_subscriptions as _active, subscriptions
from slotcast.plans.session import AS_OF, REPORT_DATE, run_dir, stored
from slotcast.sources.tables import Tables


def _dims(t: Tables):
    return t.history, t.users, t.user_locations, t.locations


def today_report(spark: SparkSession, base_dir: str, report_date=REPORT_DATE, as_of=AS_OF,
                 user_name: str | None = None, country: str | None = None) -> DataFrame:
    """Newest forecast of today's eight fixed slots per active subscriber and location."""
    return R.today_report(*_dims(Tables(spark, base_dir)), report_date, as_of=as_of,
                          user_name=user_name, country=country)


def outlook_report(spark: SparkSession, base_dir: str, report_date=REPORT_DATE, as_of=AS_OF,
                   user_name: str | None = None, country: str | None = None) -> DataFrame:
    """Newest 07:00 forecast of today and the next four days per subscriber and location."""
    return R.outlook_report(*_dims(Tables(spark, base_dir)), report_date, as_of=as_of,
                            user_name=user_name, country=country)


def today_report_all_slots(spark: SparkSession, base_dir: str, report_date=REPORT_DATE,
                           as_of=AS_OF) -> DataFrame:
    """Today report with every slot of the local day, for zones off the fixed hours."""
    t = Tables(spark, base_dir)
    subs = subscriptions(t.users, t.user_locations, t.locations)
    latest = V.latest_vintage(V.restrict_days(t.history, [R._day(report_date)]), as_of=as_of)
    cols = ["dates", "temperature", "weather_description", "humidity", "retrieval_time",
            "pull_id"]
    return subs.join(latest.select("location_id", *cols), "location_id").select(
        "user_id", "location_id", *cols)


def today_report_reference_scope(spark: SparkSession, base_dir: str, report_date=REPORT_DATE,
                                 user_name: str = "Minh",
                                 country: str = "Viet Nam") -> DataFrame:
    """Single-user today query in the slot-time join-back scope, leaks and ties included."""
    return R.today_report_reference(*_dims(Tables(spark, base_dir)), report_date,
                                    user_name=user_name, country=country)


def outlook_report_reference_scope(spark: SparkSession, base_dir: str, report_date=REPORT_DATE,
                                   user_name: str = "Minh",
                                   country: str = "Viet Nam") -> DataFrame:
    """Single-user outlook query in the slot-time join-back scope, leaks and ties included."""
    return R.outlook_report_reference(*_dims(Tables(spark, base_dir)), report_date,
                                      user_name=user_name, country=country)


def today_report_display(spark: SparkSession, base_dir: str) -> DataFrame:
    """Today report in whole degrees Celsius with title-cased conditions."""
    return R.today_display(today_report(spark, base_dir))


def outlook_report_display(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outlook report as date, Celsius, percent, kilometres and title-cased text."""
    return R.outlook_display(outlook_report(spark, base_dir))


def active_subscriptions(spark: SparkSession, base_dir: str, user_name: str | None = None,
                         country: str | None = "Viet Nam") -> DataFrame:
    """Active subscriptions filtered by user name and country, compared exactly."""
    t = Tables(spark, base_dir)
    return _active(t.users, t.user_locations, t.locations, user_name, country)


def pivot_today_slots(spark: SparkSession, base_dir: str, report_date=REPORT_DATE,
                      as_of=AS_OF) -> DataFrame:
    """Today's eight slot temperatures as columns t01..t22 per subscription."""
    t = Tables(spark, base_dir)
    subs = subscriptions(t.users, t.user_locations, t.locations)
    return R.pivot_today(t.history, subs, report_date, as_of=as_of)


def pivot_outlook_days(spark: SparkSession, base_dir: str, report_date=REPORT_DATE,
                       as_of=AS_OF) -> DataFrame:
    """The five 07:00 temperatures as columns d0..d4 per subscription."""
    t = Tables(spark, base_dir)
    subs = subscriptions(t.users, t.user_locations, t.locations)
    return R.pivot_outlook(t.history, subs, report_date, as_of=as_of)


def today_slot_gaps(spark: SparkSession, base_dir: str, report_date=REPORT_DATE,
                    as_of=AS_OF) -> DataFrame:
    """Subscriptions with today's fixed slots still missing a forecast."""
    t = Tables(spark, base_dir)
    subs = subscriptions(t.users, t.user_locations, t.locations)
    return R.today_gaps(t.history, subs, report_date, as_of=as_of)


def rain_alerts(spark: SparkSession, base_dir: str, report_date=REPORT_DATE, as_of=AS_OF,
                threshold: float = 0.7) -> DataFrame:
    """Subscribers' slots today with a newest rain chance of at least `threshold`."""
    t = Tables(spark, base_dir)
    subs = subscriptions(t.users, t.user_locations, t.locations)
    return R.rain_alerts(t.history, subs, report_date, as_of=as_of, threshold=threshold)


def backfill_today_reports(spark: SparkSession, base_dir: str,
                           first_day=dt.date(2024, 3, 1),
                           last_day=dt.date(2024, 3, 7)) -> DataFrame:
    """Today reports replayed for each past day as known at 06:00 that morning."""
    t = Tables(spark, base_dir)
    subs = subscriptions(t.users, t.user_locations, t.locations)
    return R.backfill_today(t.history, subs, first_day, last_day)


def report_freshness(spark: SparkSession, base_dir: str, report_date=REPORT_DATE,
                     as_of=AS_OF) -> DataFrame:
    """Age of the newest vintages behind today's report, per subscribed location."""
    t = Tables(spark, base_dir)
    subs = subscriptions(t.users, t.user_locations, t.locations)
    return R.report_freshness(t.history, subs, report_date, as_of)


def daily_feed_outlook(spark: SparkSession, base_dir: str, report_date=REPORT_DATE,
                       as_of=AS_OF) -> DataFrame:
    """Five-day outlook per subscriber from the daily feed's newest rows."""
    t = Tables(spark, base_dir)
    subs = subscriptions(t.users, t.user_locations, t.locations)
    return R.daily_feed_outlook(ingest_daily(t.daily_pulls)[0], subs, report_date, as_of=as_of)


def subscriber_changes_to_resend(spark: SparkSession, base_dir: str, report_date=REPORT_DATE,
                                 since=dt.datetime(2024, 3, 10, 6, 0, 0),
                                 until=AS_OF) -> DataFrame:
    """Subscriptions whose today report changed between two moments, to resend."""
    t = Tables(spark, base_dir)
    subs = subscriptions(t.users, t.user_locations, t.locations)
    return R.changes_to_resend(t.history, subs, report_date, since, until)


def outlook_report_nearest_slot(spark: SparkSession, base_dir: str, report_date=REPORT_DATE,
                                as_of=AS_OF) -> DataFrame:
    """Outlook per subscriber from each day's slot nearest 07:00, for every zone."""
    t = Tables(spark, base_dir)
    subs = subscriptions(t.users, t.user_locations, t.locations)
    return R.outlook_nearest_slot(t.history, subs, report_date, as_of=as_of)


def reports_from_nearest_location(spark: SparkSession, base_dir: str, report_date=REPORT_DATE,
                                  as_of=AS_OF) -> DataFrame:
    """Today's forecast of the nearest location that has one, for subscribers whose own has none."""
    t = Tables(spark, base_dir)
    subs = subscriptions(t.users, t.user_locations, t.locations)
    slots = V.latest_vintage(V.restrict_days(t.history, [R._day(report_date)]), as_of=as_of).select(
        "location_id", "dates", "temperature", "weather_description", "humidity", "retrieval_time")
    return R.reports_from_nearest(stored(slots, f"{run_dir(spark, 'nearest')}/slots"), subs, t.locations)
