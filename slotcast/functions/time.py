"""Time conversions that never depend on the session time zone.

Slot and retrieval times are local wall times stored as TIMESTAMP_NTZ. They
are built from epoch seconds plus the location's UTC offset with integer
arithmetic on an NTZ epoch, so the same input gives the same wall time
whatever `spark.sql.session.timeZone` is.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_NTZ_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

# The fixed hours of the same-day report: every third hour from 01:00.
TODAY_HOURS = (1, 4, 7, 10, 13, 16, 19, 22)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_local(epoch_seconds: Column | str, offset_seconds: Column | str | int) -> Column:
    """Epoch seconds plus a UTC offset in seconds, as a local wall time (TIMESTAMP_NTZ)."""
    offset = F.lit(offset_seconds) if isinstance(offset_seconds, int) else _col(offset_seconds)
    seconds = _col(epoch_seconds).cast("bigint") + offset.cast("bigint")
    return F.timestamp_add("SECOND", seconds, F.expr(_NTZ_EPOCH))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """`end - start` in seconds with microsecond fractions, for TIMESTAMP_NTZ values.

    Subtracting two NTZ values gives a day-time interval computed on the wall
    times alone; `timestamp_diff` would instead pass through the session zone
    and be an hour off across a daylight-saving change.
    """
    return (_col(end) - _col(start)).cast("decimal(24,6)").cast("double")


def utc_wall_time(instant: Column | str) -> Column:
    """The UTC wall time of an instant (TIMESTAMP) as TIMESTAMP_NTZ, microseconds kept."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(instant)), F.expr(_NTZ_EPOCH))


def utc_date(instant: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    return F.to_date(utc_wall_time(instant))


def local_wall_time(instant: Column | str, offset_seconds: Column | str) -> Column:
    """Local wall time of an instant at a fixed offset, cut to whole seconds."""
    return epoch_to_local(F.unix_seconds(_col(instant)), offset_seconds)


def instant(local: Column | str, offset_seconds: Column | str) -> Column:
    """The instant (TIMESTAMP) of a local wall time at a fixed UTC offset, microseconds kept."""
    micros = F.round(seconds_between(F.expr(_NTZ_EPOCH), local) * 1_000_000).cast("bigint")
    return F.timestamp_micros(micros - _col(offset_seconds).cast("bigint") * 1_000_000)


def first_morning(ts: Column | str, hour: int = 6) -> Column:
    """The first date on which a wall time has passed by `hour` o'clock, that moment included."""
    return F.date_add(F.to_date(_col(ts) - F.expr(f"INTERVAL '{hour * 3600}.000001' SECOND")), 1)


def as_day(ts: Column | str) -> Column:
    """A wall time or date as 'yyyy-MM-dd' text."""
    return F.substring(_col(ts).cast("string"), 1, 10)


def as_second(ts: Column | str) -> Column:
    """A wall time as 'yyyy-MM-dd HH:mm:ss' text."""
    return F.substring(_col(ts).cast("string"), 1, 19)


def parse_wall_time(text: Column | str) -> Column:
    """Wall-time text as TIMESTAMP_NTZ; an unpadded hour ('2024-01-20 7:00:00') is
    accepted, and text that is not a time gives null."""
    return _col(text).try_cast("timestamp_ntz")


def _as_date(day: dt.date | str) -> dt.date:
    return dt.date.fromisoformat(day) if isinstance(day, str) else day


def today_slots(report_date: dt.date | str, hours: Iterable[int] = TODAY_HOURS) -> list[dt.datetime]:
    """The slot times of one report day at the given hours, as Python datetimes.

    They become NTZ literals, so `isin` on them folds into a pushed-down filter.
    """
    d = _as_date(report_date)
    return [dt.datetime(d.year, d.month, d.day, h) for h in hours]


def horizon(report_date: dt.date | str, days: int = 5) -> list[dt.date]:
    """Today and the following `days - 1` dates."""
    d = _as_date(report_date)
    return [d + dt.timedelta(days=k) for k in range(days)]


def outlook_slots(report_date: dt.date | str, days: int = 5, hour: int = 7) -> list[dt.datetime]:
    """One slot per day of the horizon, at `hour` o'clock."""
    return [dt.datetime(d.year, d.month, d.day, hour) for d in horizon(report_date, days)]


def ntz(value: dt.datetime | dt.date | str) -> Column:
    """A TIMESTAMP_NTZ literal, read from its text so that no time zone applies.

    `F.lit` of a naive Python datetime would become a zoned TIMESTAMP and
    shift with the session or process zone.
    """
    if isinstance(value, dt.datetime):
        text = value.replace(tzinfo=None).isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = f"{value.isoformat()} 00:00:00"
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")
