"""Analytics and audits on a few made-up rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from rows import history, history_row, t
from slotcast.operators import analytics as A
from slotcast.operators import audits as Q
from slotcast.operators.subscriptions import subscriptions
from slotcast.plans import reports

SLOT = t("2024-03-10 12:00")


@pytest.fixture
def vintages(spark):
    """One slot of location 1 forecast four times, the newest with a copy, and a tie at location 2."""
    newest = history_row(1, SLOT, t("2024-03-10 06:00"), 14, temperature=290.0, pop=0.9, rain_3h=1.0)
    unmeasured = tuple(None if v == 999.0 else v for v in history_row(
        2, SLOT, t("2024-03-10 06:00"), 22, temperature=999.0, pop=0.0))
    return history(spark, [
        history_row(1, SLOT, t("2024-03-08 18:00"), 11, temperature=287.0, pop=0.35),  # 42 hours ahead
        history_row(1, SLOT, t("2024-03-09 12:00"), 12, temperature=292.0, pop=1.0),  # 24 hours ahead
        history_row(1, SLOT, t("2024-03-09 18:00"), 13, temperature=291.0, pop=None),  # 18 hours ahead
        newest, newest,
        history_row(2, SLOT, t("2024-03-10 06:00"), 21, temperature=280.0, pop=0.05),
        unmeasured, unmeasured])


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_lead_time_error(vintages):
    # Location 2's newest vintage has no temperature, so its tie gives no pair.
    assert _rows(A.lead_time_error(vintages).select("lead_day", "pairs", "mean_abs_error", "bias")) == [
        (0, 1, 1.0, 1.0), (1, 2, 2.5, -0.5)]


def test_rain_chances_against_what_came(vintages):
    got = _rows(A.pop_calibration(vintages).select("bucket", "pairs", "mean_pop", "rain_rate"))
    assert got == [(0, 1, 0.05, 0.0), (3, 1, 0.35, 1.0), (9, 1, 1.0, 1.0)]


def test_ties_and_what_they_keep(vintages):
    assert _rows(Q.tied_slots(vintages).select("location_id", "dates", "retrieval_time", "tied_pulls", "winning_pull_id")) == [
        (2, SLOT, t("2024-03-10 06:00"), 2, 22)]


def test_bias_is_a_least_squares_line(spark):
    # Day-ahead 280, 290, 300 became 281, 289, 303: slope 22/20, intercept 291 - 1.1 * 290.
    rows = []
    for i, (x, y) in enumerate([(280.0, 281.0), (290.0, 289.0), (300.0, 303.0)]):
        slot = SLOT + dt.timedelta(hours=3 * i)
        rows += [history_row(1, slot, slot - dt.timedelta(hours=30), 2 * i, temperature=x),
                 history_row(1, slot, slot - dt.timedelta(hours=2), 2 * i + 1, temperature=y)]
    rows.append(history_row(2, SLOT, SLOT - dt.timedelta(hours=30), 50))  # one vintage: nothing to learn
    (got,) = A.temperature_bias(history(spark, rows)).select("location_id", "n", "intercept", "slope", "rmse").collect()
    assert tuple(got)[:2] == (1, 3)
    assert tuple(got)[2:] == pytest.approx((-28.0, 1.1, (6 / 3) ** 0.5), rel=1e-6)


def test_stale_locations(spark):
    h = history(spark, [history_row(1, SLOT, t("2024-03-09 11:59:59"), 1), history_row(2, SLOT, t("2024-03-09 12:00"), 2),
                        history_row(1, SLOT, t("2024-03-10 12:00:01"), 3)])  # loaded after the moment
    users = spark.createDataFrame([(7, "a"), (8, "b")], "user_id long, user_name string")
    places = spark.createDataFrame([(i, "x", "Y", 0.0, 0.0) for i in (1, 2, 3)],
                                   "location_id long, name string, country string, lat double, lon double")
    links = spark.createDataFrame([(7, 1, 1), (8, 1, 1), (8, 1, 1), (7, 2, 1), (7, 3, 1), (8, 3, 0), (9, 3, 1)],
                                  "user_id long, location_id long, is_activated int")
    got = Q.stale_locations(h, subscriptions(users, links, places), t("2024-03-10 12:00"))
    assert sorted(map(tuple, got.select("location_id", "last_retrieval", "subscribers").collect())) == [
        (1, t("2024-03-09 11:59:59"), 2), (3, None, 1)]


def test_rain_periods(spark):
    wet = {1: 0.5, 4: 2.0, 10: 1.0, 25: 0.1, 22: 0.2}  # hour from midnight: rain; 7 is dry, 22 and 25 span midnight
    rows = [history_row(1, t("2024-03-10 00:00") + dt.timedelta(hours=h), t("2024-03-09 20:00"), 5, rain_3h=wet.get(h, 0.0),
                        pop=None if h == 10 else 0.5) for h in range(1, 28, 3)]
    got = A.rain_periods(history(spark, rows)).orderBy("period_start").collect()
    assert [(r.period_start, r.period_end, r.slots, r.peak_rain, r.max_pop) for r in got] == [
        (t("2024-03-10 01:00"), t("2024-03-10 07:00"), 2, 2.0, 0.5), (t("2024-03-10 10:00"), t("2024-03-10 13:00"), 1, 1.0, None),
        (t("2024-03-10 22:00"), t("2024-03-11 04:00"), 2, 0.2, 0.5)]


def test_forecast_ranges(spark):
    now = t("2024-03-10 12:00")
    rows = []
    for i, off in enumerate([-1.0, 0.0, 3.0]):  # forecasts of the day before that came out lower, right and higher
        slot = now - dt.timedelta(hours=3 * i)
        rows += [history_row(1, slot, slot - dt.timedelta(hours=30), 2 * i, temperature=280.0),
                 history_row(1, slot, slot - dt.timedelta(hours=2), 2 * i + 1, temperature=280.0 + off)]
    stale = now - dt.timedelta(hours=12)  # its newest forecast is more than a day old, so it shows no error
    rows += [history_row(1, stale, stale - dt.timedelta(hours=h), 50 - h, temperature=200.0 + h) for h in (26, 40)]
    rows += [history_row(2, now + dt.timedelta(hours=h), now, 60, temperature=k) for h, k in ((3, 270.0), (27, 290.0))]
    rows.append(tuple(None if v == 999.0 else v for v in history_row(2, now + dt.timedelta(hours=30), now, 60, temperature=999.0)))
    rows.append(history_row(2, now + dt.timedelta(hours=27), now + dt.timedelta(seconds=1), 61))  # not known yet
    got = A.forecast_ranges(history(spark, rows), now).orderBy("dates").collect()
    assert [tuple(r)[2:] for r in got] == [
        (270.0, 0, None, None, 0), (290.0, 1, pytest.approx(289.2), pytest.approx(292.4), 3), (None, 1, None, None, 3)]


def test_a_backfilled_day_equals_the_report_of_that_day_alone(spark, sf0001):
    backfill = reports.backfill_today_reports(spark, sf0001)
    days = sorted(r[0] for r in backfill.select("report_date").distinct().collect())
    day = days[-1]
    alone = reports.today_report(spark, sf0001, report_date=day, as_of=f"{day} 06:00:00")
    columns = [c for c in alone.columns if c in backfill.columns]
    one = backfill.where(backfill.report_date == day).select(*columns)
    assert sorted(map(tuple, one.collect()), key=repr) == sorted(map(tuple, alone.select(*columns).collect()), key=repr)
