"""Areas of rain: locations that are wet at the same time and near each other, directly or through others.

Space is cut into cubes so small that any two locations in one are near each
other. At a given time each cube is therefore one node, whatever number of
locations it holds. The globe crosses some 60,000 such cubes, and a cube is linked
with its surroundings only, so the graph of one moment has a fixed greatest size.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotcast.functions.time import instant
from slotcast.operators.nearest import EARTH_KM, great_circle_km
from slotcast.operators.vintages import latest_vintage

AREA_KM = 200.0


def _cube(side: float, steps: tuple[int, int, int] | None = None) -> Column:
    """Number of the cube with this side that holds a place, or of the one some steps away."""
    lat, lon = F.radians("lat"), F.radians("lon")
    at = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    x, y, z = (F.floor((c + 2) / side) + step for c, step in zip(at, steps or (0, 0, 0)))
    return x + F.shiftleft(y, 20) + F.shiftleft(z, 40)


def _with_cubes(places: DataFrame, km: float) -> DataFrame:
    """Adds `cube`, in which all places are within `km` of each other."""
    straight = 2 * math.sin(km / EARTH_KM / 2)
    return places.withColumn("cube", _cube(straight / math.sqrt(3) * (1 - 1e-9)))


def neighbours(places: DataFrame, km: float) -> DataFrame:
    """`location_id, cube, near_id, near_cube`: places within `km` of each other that lie in different cubes.

    Each pair comes once. Only places in adjoining cubes as wide as `km` are compared.
    """
    wide = 2 * math.sin(km / EARTH_KM / 2) * (1 + 1e-9)
    around = [(x, y, z) for x in (-1, 0, 1) for y in (-1, 0, 1) for z in (-1, 0, 1)]
    places = _with_cubes(places.select("location_id", "lat", "lon"), km)
    near = places.select(F.explode(F.array(*(_cube(wide, s) for s in around))).alias("wide"),
                         F.col("location_id").alias("near_id"), F.col("cube").alias("near_cube"),
                         F.col("lat").alias("_lat"), F.col("lon").alias("_lon"))
    distance = great_circle_km(F.col("lat"), F.col("lon"), F.col("_lat"), F.col("_lon"))
    return (places.withColumn("wide", _cube(wide)).join(near, "wide")
            .where((F.col("cube") < F.col("near_cube")) & (distance <= km))
            .select("location_id", "cube", "near_id", "near_cube"))


def _joined(cubes: pd.DataFrame) -> pd.DataFrame:
    """Joins the linked cubes of one moment to areas; every cube gets the figures of its area."""
    place = {cube: i for i, cube in enumerate(cubes["cube"])}
    above = list(range(len(cubes)))

    def top(i: int) -> int:
        while above[i] != i:
            above[i] = above[above[i]]
            i = above[i]
        return i

    for i, linked in enumerate(cubes["linked"]):
        for cube in linked if linked is not None else ():
            above[top(place[cube])] = top(i)
    areas = cubes.groupby([top(i) for i in range(len(cubes))])
    return cubes[["slot_start", "cube"]].assign(
        area_id=areas["least_id"].transform("min"), area_locations=areas["locations"].transform("sum"),
        area_peak_rain=areas["peak_rain"].transform("max"))


def wet_locations(history: DataFrame, locations: DataFrame, offsets: DataFrame) -> DataFrame:
    """`slot_start, location_id, lat, lon, rain_3h` wherever the newest forecast of a slot has rain.

    `slot_start` is the instant at which the slot begins, whatever the location's
    time zone. Locations without coordinates or UTC offset drop out.
    """
    return (latest_vintage(history.select("location_id", "dates", "rain_3h", "retrieval_time", "pull_id"))
            .where("rain_3h > 0")
            .join(locations.where("lat is not null and lon is not null").select("location_id", "lat", "lon"), "location_id")
            .join(offsets.where("utc_offset is not null").select("location_id", "utc_offset"), "location_id")
            .select(instant("dates", "utc_offset").alias("slot_start"), "location_id", "lat", "lon", "rain_3h"))


def rain_areas(wet: DataFrame, locations: DataFrame, km: float = AREA_KM) -> DataFrame:
    """Every row of `wet_locations` with its area's least id, number of locations and greatest rain.

    `wet` is read several times, so pass a stored table.
    """
    places = locations.where("lat is not null and lon is not null")
    wet = _with_cubes(wet, km).drop("lat", "lon")
    links = (wet.select("slot_start", "location_id").join(neighbours(places, km), "location_id")
             .join(wet.select("slot_start", F.col("location_id").alias("near_id")), ["slot_start", "near_id"], "left_semi")
             .groupBy("slot_start", "cube").agg(F.collect_set("near_cube").alias("linked")))
    cubes = wet.groupBy("slot_start", "cube").agg(
        F.min("location_id").alias("least_id"), F.count(F.lit(1)).alias("locations"), F.max("rain_3h").alias("peak_rain"))
    areas = cubes.join(links, ["slot_start", "cube"], "left").groupBy("slot_start").applyInPandas(
        _joined, "slot_start timestamp, cube long, area_id long, area_locations long, area_peak_rain double")
    return wet.join(areas, ["slot_start", "cube"]).select(
        "slot_start", "location_id", "rain_3h", "area_id", "area_locations", "area_peak_rain")
