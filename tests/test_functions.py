"""Scalar functions: rounding ties, units, title case, escaping, zone-free times."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from slotcast.functions import (
    as_day,
    as_second,
    epoch_to_local,
    local_wall_time,
    parse_wall_time,
    unwrap,
    utc_date,
)
from slotcast.functions.time import seconds_between


def test_local_times_do_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([(1705741200, 25200)], "dt long, tz int")
    for zone in ["UTC", "America/New_York", "Asia/Ho_Chi_Minh"]:
        spark.conf.set("spark.sql.session.timeZone", zone)
        assert df.select(epoch_to_local("dt", "tz")).first()[0] == dt.datetime(2024, 1, 20, 16)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")


def test_wall_time_and_date_of_an_instant(spark):
    at = dt.datetime(2024, 3, 10, 23, 30, 5, 999999, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(at, 25200)], "at timestamp, tz int")
    row = df.select(local_wall_time("at", "tz"), utc_date("at")).first()
    assert row[0] == dt.datetime(2024, 3, 11, 6, 30, 5)
    assert row[1] == dt.date(2024, 3, 10)


def test_seconds_between_ignores_daylight_saving(spark):
    df = spark.sql("SELECT TIMESTAMP_NTZ'2024-03-08 02:10:58' a, TIMESTAMP_NTZ'2024-03-10 02:00:00' b")
    assert df.select(seconds_between("a", "b")).first()[0] == 172142.0


def test_unwrap_accepts_both_encodings(spark):
    inner = '{"a": 1}'
    df = spark.createDataFrame([(inner,), ('"{\\"a\\": 1}"',)], "s string")
    got = [r[0] for r in df.select(F.get_json_object(unwrap("s"), "$.a")).collect()]
    assert got == ["1", "1"]


def test_day_and_second_text_and_unpadded_hours(spark):
    from slotcast.functions import as_day, as_second, parse_wall_time
    df = spark.createDataFrame([("2024-01-20 7:00:00",), ("2024-01-20 16:05:09",), ("soon",)],
                               "s string")
    got = df.select(parse_wall_time("s").alias("t")).select(
        "t", as_day("t"), as_second("t")).collect()
    assert got[0][0] == dt.datetime(2024, 1, 20, 7) and got[0][2] == "2024-01-20 07:00:00"
    assert got[1][1] == "2024-01-20" and got[1][2] == "2024-01-20 16:05:09"
    assert got[2][0] is None


def test_wall_times_that_the_session_zone_skips_stay_as_they_are(spark):
    # 02:30 on this day does not exist in New York, the tests' session zone.
    df = spark.createDataFrame([("2024-03-10 02:30:00",), ("2024-01-20 7:00:00",), ("soon",)], "s string")
    parsed = parse_wall_time("s")
    got = df.select(as_second(parsed), as_day(parsed)).collect()
    assert [tuple(r) for r in got] == [("2024-03-10 02:30:00", "2024-03-10"), ("2024-01-20 07:00:00", "2024-01-20"),
                                       (None, None)]
