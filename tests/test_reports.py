"""Report rules on hand-built tables: scopes, subscriptions, slots and cut-offs.

All names, places and values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from rows import history, history_row, t
from slotcast.operators import reports as R

DAY = dt.date(2024, 3, 10)


def _dims(spark, subs, locations):
    users = spark.createDataFrame([(1, "Minh"), (2, "Lan"), (3, "Minh")],
                                  "user_id long, user_name string")
    links = spark.createDataFrame(subs, "user_id long, location_id long, is_activated int")
    locs = spark.createDataFrame([(loc, f"Town {loc}", country, 0.0, 0.0)
                                  for loc, country in locations],
                                 "location_id long, name string, country string, lat double, lon double")
    return users, links, locs


def _today(spark, h, users, links, locs, **kw):
    return R.today_report(history(spark, h), users, links, locs, DAY, **kw)


def test_a_collision_leaks_only_in_the_join_back_scope(spark):
    slot, at = t("2024-03-10 07:00"), t("2024-03-10 01:00")
    h = [history_row(10, slot, at, 100), history_row(20, slot, at, 200)]
    users, links, locs = _dims(spark, [(1, 10, 1)], [(10, "Viet Nam"), (20, "Viet Nam")])
    assert [(r.user_id, r.location_id) for r in _today(spark, h, users, links, locs).collect()] \
        == [(1, 10)]
    ref = R.today_report_reference(history(spark, h), users, links, locs, DAY, "Minh", "Viet Nam")
    assert sorted(r.location_id for r in ref.collect()) == [10, 20]


def test_two_locations_pulled_at_different_times(spark):
    slot = t("2024-03-10 07:00")
    h = [history_row(10, slot, t("2024-03-10 01:00"), 100),
         history_row(20, slot, t("2024-03-10 04:00"), 200)]
    users, links, locs = _dims(spark, [(1, 10, 1), (1, 20, 1)], [(10, "Viet Nam"), (20, "Viet Nam")])
    assert sorted(r.location_id for r in _today(spark, h, users, links, locs).collect()) == [10, 20]
    ref = R.today_report_reference(history(spark, h), users, links, locs, DAY, "Minh", "Viet Nam")
    assert [r.location_id for r in ref.collect()] == [20]


def test_inactive_foreign_and_off_grid_rows_give_nothing(spark):
    at = t("2024-03-10 01:00")
    h = [history_row(10, t("2024-03-10 07:30"), at, 100),
         history_row(30, t("2024-03-10 07:00"), at, 300),
         history_row(40, t("2024-03-10 07:00"), at, 400)]
    users, links, locs = _dims(spark, [(1, 10, 1), (2, 30, 0), (2, 30, None), (1, 40, 1)],
                               [(10, "Viet Nam"), (30, "Viet Nam"), (40, "Vietnam")])
    assert _today(spark, h, users, links, locs, country="Viet Nam").count() == 0
    assert [r.location_id for r in _today(spark, h, users, links, locs).collect()] == [40]


def test_repeated_loads_and_double_subscriptions_count_once(spark):
    slot = t("2024-03-10 07:00")
    row = history_row(10, slot, t("2024-03-10 01:00"), 100)
    users, links, locs = _dims(spark, [(1, 10, 1), (1, 10, 1), (1, 10, 0)], [(10, "Viet Nam")])
    got = _today(spark, [row, row], users, links, locs).collect()
    assert [(r.user_id, r.location_id, r.dates) for r in got] == [(1, 10, slot)]
    assert _today(spark, [row, row], users, links, locs, ties="all").count() == 1


def test_user_names_compare_exactly(spark):
    slot = t("2024-03-10 07:00")
    h = [history_row(10, slot, t("2024-03-10 01:00"), 100)]
    users, links, locs = _dims(spark, [(1, 10, 1), (3, 10, 1)], [(10, "Viet Nam")])
    assert sorted(r.user_id for r in _today(spark, h, users, links, locs,
                                            user_name="Minh").collect()) == [1, 3]
    assert _today(spark, h, users, links, locs, user_name="minh").count() == 0


def test_outlook_takes_seven_o_clock_of_five_days_and_a_gap_stays_a_gap(spark):
    h = [history_row(10, t(f"2024-03-{d} 07:00"), t("2024-03-10 01:00"), 100 + d)
         for d in (10, 11, 13, 14, 15)]
    users, links, locs = _dims(spark, [(1, 10, 1)], [(10, "Viet Nam")])
    got = R.outlook_report(history(spark, h), users, links, locs, DAY).collect()
    assert [r.dates.day for r in got] == [10, 11, 13, 14]
    subs = links.select("user_id", "location_id")
    wide = R.pivot_outlook(history(spark, h), subs, DAY).first()
    assert wide.d2 is None and wide.d0 == wide.d1 == 290.0


def test_nearest_slot_outlook_serves_zones_off_the_grid(spark):
    at = t("2024-03-10 01:00")
    h = [history_row(10, t("2024-03-10 05:00"), at, 1), history_row(10, t("2024-03-10 08:00"), at, 2),
         history_row(10, t("2024-03-11 05:30"), at, 3), history_row(10, t("2024-03-11 08:30"), at, 4)]
    users, links, locs = _dims(spark, [(1, 10, 1)], [(10, "Viet Nam")])
    subs = links.select("user_id", "location_id")
    assert R.outlook_report(history(spark, h), users, links, locs, DAY).count() == 0
    got = R.outlook_nearest_slot(history(spark, h), subs, DAY).orderBy("day").collect()
    assert [r.dates for r in got] == [t("2024-03-10 08:00"), t("2024-03-11 05:30")]
