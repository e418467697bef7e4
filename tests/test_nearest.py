"""Nearest places against a comparison of all pairs, also near the poles and across the 180th meridian."""

from __future__ import annotations

import math
import random

import pytest

from slotcast.operators.nearest import nearest_places

SCHEMA = "location_id long, lat double, lon double"


def _km(a, b):
    dlat, dlon = math.radians(b[1] - a[1]) / 2, math.radians(b[2] - a[2]) / 2
    h = math.sin(dlat) ** 2 + math.cos(math.radians(a[1])) * math.cos(math.radians(b[1])) * math.sin(dlon) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, h)))


def _anywhere(draw, n, first):
    return [(first + i, math.degrees(math.asin(draw.uniform(-1, 1))), draw.uniform(-180, 180)) for i in range(n)]


def _around(draw, n, first, lat, lon, spread):
    return [(first + i, max(-90.0, min(90.0, lat + draw.gauss(0, spread))), lon + draw.gauss(0, spread)) for i in range(n)]


@pytest.mark.parametrize("case", ["everywhere", "far apart", "one", "edges"])
def test_nearest_places_equal_those_of_all_pairs(spark, case):
    draw = random.Random(7)
    edges = [(1, 90.0, 0.0), (2, -90.0, 50.0), (3, 0.0, 0.0), (4, 0.0, 180.0), (5, 0.0, -180.0), (6, 10.0, 179.99)]
    places, others = {
        "everywhere": (_anywhere(draw, 150, 0), _anywhere(draw, 400, 1000)),
        "far apart": (_around(draw, 60, 0, -40, -70, 3), _around(draw, 400, 1000, 50, 100, 6)),
        "one": (_anywhere(draw, 30, 100) + edges, [(1000, 12.0, -7.0)]),
        "edges": (edges + _around(draw, 40, 100, 89, 0, 1) + _around(draw, 40, 200, 5, 179.9, 1),
                  [(1000 + i, a, o) for i, a, o in edges] + [(999, 90.0, 0.0), (998, 10.0, -179.99)]
                  + _around(draw, 60, 2000, -88, 20, 2)),
    }[case]
    got = {r.location_id: r for r in nearest_places(
        spark.createDataFrame(places, SCHEMA), spark.createDataFrame(others, SCHEMA)).collect()}
    assert set(got) == {p[0] for p in places}
    for place in places:
        r, best = got[place[0]], min(_km(place, o) for o in others)
        assert r.distance_km == pytest.approx(best, abs=1e-6)
        assert r.nearest_id in [o[0] for o in others if _km(place, o) < best + 1e-6]


def test_ties_missing_coordinates_and_no_others(spark):
    places = spark.createDataFrame([(1, 5.0, 5.0), (2, None, 5.0)], SCHEMA)
    others = spark.createDataFrame([(9, 6.0, 6.0), (8, 6.0, 6.0), (7, None, 1.0)], SCHEMA)
    assert [(r.location_id, r.nearest_id) for r in nearest_places(places, others).collect()] == [(1, 8)]
    assert nearest_places(places, others.limit(0)).count() == 0
