"""Rain areas against a comparison of all pairs, also at the poles and across the 180th meridian."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from rows import history, history_row, t
from slotcast.operators.areas import rain_areas, wet_locations

PLACE = "location_id long, lat double, lon double"


def _km(a, b):
    dlat, dlon = math.radians(b[1] - a[1]) / 2, math.radians(b[2] - a[2]) / 2
    h = math.sin(dlat) ** 2 + math.cos(math.radians(a[1])) * math.cos(math.radians(b[1])) * math.sin(dlon) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, h)))


def _areas(places):
    """Least id, size and members' ids of every place's area, by walking from place to place."""
    out, left = {}, {p[0]: p for p in places}
    while left:
        area = [left.pop(min(left))]
        for place in area:
            near = [i for i, other in left.items() if _km(place, other) <= 200]
            area += [left.pop(i) for i in near]
        out |= {p[0]: (min(q[0] for q in area), len(area), {q[0] for q in area}) for p in area}
    return out


@pytest.mark.parametrize("centre", [(0, 0, 60), (47, 11, 4), (88.5, 0, 1.5), (-90, 0, 2), (-17, 179.8, 5)])
def test_areas_equal_those_of_all_pairs(spark, centre):
    draw, (lat, lon, spread) = random.Random(3), centre
    places = [(i, max(-90.0, min(90.0, draw.gauss(lat, spread))), (draw.gauss(lon, 3 * spread) + 180) % 360 - 180)
              for i in range(150)]
    moments = [dt.datetime(2024, 3, 10, h) for h in (0, 3)]
    wet = {m: draw.sample(places, n) for m, n in zip(moments, (40, 110))}
    rows = [(m, *p, float(p[0] + 1)) for m in moments for p in wet[m]]
    got = rain_areas(spark.createDataFrame(rows, f"slot_start timestamp, {PLACE}, rain_3h double"),
                     spark.createDataFrame(places, PLACE)).collect()
    assert len(got) == 150
    want = {m: _areas(wet[m]) for m in moments}
    for r in got:
        least, size, members = want[r.slot_start][r.location_id]
        assert (r.area_id, r.area_locations, r.area_peak_rain) == (least, size, max(members) + 1)


def test_slots_meet_across_time_zones(spark):
    rows = [history_row(1, t("2024-03-10 12:00"), t("2024-03-09 12:00"), 1, rain_3h=2.0),
            history_row(2, t("2024-03-10 13:00"), t("2024-03-09 12:00"), 2, rain_3h=5.0),
            history_row(3, t("2024-03-10 12:00"), t("2024-03-09 12:00"), 3, rain_3h=1.0),  # an hour earlier than at 1
            history_row(4, t("2024-03-10 12:00"), t("2024-03-09 12:00"), 4, rain_3h=None),
            history_row(5, t("2024-03-10 12:00"), t("2024-03-09 12:00"), 5, rain_3h=3.0)]  # no known offset
    places = spark.createDataFrame([(i, 50.0, i / 10) for i in range(1, 6)], PLACE)
    offsets = spark.createDataFrame([(1, 0), (2, 3600), (3, 3600), (4, 0)], "location_id long, utc_offset int")
    got = rain_areas(wet_locations(history(spark, rows), places, offsets), places).collect()
    assert sorted((r.location_id, r.area_id, r.area_locations, r.area_peak_rain) for r in got) == [
        (1, 1, 2, 5.0), (2, 1, 2, 5.0), (3, 3, 1, 1.0)]
