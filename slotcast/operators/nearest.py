"""Nearest-neighbour search on the globe, without comparing every pair.

Places become points of a unit sphere in space, where neither the poles nor the
180th meridian are special and straight distances rank like those on the ground.
Space is cut into cubes of four sizes, each divided into smaller ones, and one
known place stands for each cube that holds any. The places that stand for the
cubes around a point show how far its nearest neighbour can be at most. The search
then goes from large cubes to small ones and keeps those that reach that close.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_KM = 6371.0
#: Cubes along one unit of space, by level. The smallest are 12 km wide.
LEVELS = (1, 8, 64, 512)
#: Slack for rounding in comparisons of squared distances.
SLACK = 1e-12


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance on the ground between two places given in degrees."""
    dlat, dlon = F.radians(lat2 - lat1) / 2, F.radians(lon2 - lon1) / 2
    a = F.pow(F.sin(dlat), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlon), 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(a, F.lit(1.0))))


def _in_space(places: DataFrame) -> DataFrame:
    lat, lon = F.radians("lat"), F.radians("lon")
    return places.withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})


def _places_in_cubes(level: int) -> list[Column]:
    return [F.least(F.floor((F.col(c) + 1) * level), F.lit(2 * level - 1)) for c in "xyz"]


def _cube(level: int) -> Column:
    """The number of the cube that holds a point."""
    x, y, z = _places_in_cubes(level)
    return x + F.shiftleft(y, 20) + F.shiftleft(z, 40)


def _cubes(places: DataFrame, level: int, parent: int | None = None) -> DataFrame:
    """Cubes that hold places: number, lowest corner, one of the places, and the larger cube around it."""
    corner = F.struct(*((p / level - 1).alias(c) for p, c in zip(_places_in_cubes(level), "xyz")))
    around = _cube(parent) if parent else F.lit(None).cast("long")
    return places.groupBy(_cube(level).alias("cube")).agg(
        F.any_value(corner).alias("corner"), F.any_value(F.struct("x", "y", "z")).alias("known"),
        F.any_value(around).alias("parent"))


def _squared(other: str) -> Column:
    """Squared straight distance to the point in struct column `other`."""
    return sum(F.pow(F.col(c) - F.col(f"{other}.{c}"), 2) for c in "xyz")


def _squared_to_cube(level: int) -> Column:
    """Squared straight distance to the nearest point of a cube."""
    zero = F.lit(0.0)
    return sum(F.pow(F.greatest(F.col(f"corner.{c}") - F.col(c), F.col(c) - F.col(f"corner.{c}") - 1 / level, zero), 2)
               for c in "xyz")


def nearest_places(places: DataFrame, others: DataFrame) -> DataFrame:
    """`location_id, nearest_id, distance_km`: the nearest of `others` for each of `places`.

    Both have `location_id, lat, lon`, in degrees, and no id twice in `places`.
    Equally near ones rank by id. Places without coordinates neither have nor are
    a neighbour. Without any others, no row results.
    """
    def usable(rows: DataFrame) -> DataFrame:
        return rows.filter("lat is not null and lon is not null")

    points = _in_space(usable(places).select("location_id", "lat", "lon"))
    # Of places with the same coordinates, only the one with the smallest id can be an answer.
    others = _in_space(usable(others).groupBy("lat", "lon").agg(F.min("location_id").alias("nearest_id")))

    # How near a neighbour must be: the nearest of those that stand for surrounding cubes of any size.
    steps = [x + (y << 20) + (z << 40) for x in (-1, 0, 1) for y in (-1, 0, 1) for z in (-1, 0, 1)]
    around = F.explode(F.array(*(F.struct(F.lit(n).alias("level"), _cube(n).alias("cube")) for n in LEVELS)))
    known = None
    for n in LEVELS:
        cubes = _cubes(others, n).select(F.lit(n).alias("level"), "cube", "known")
        known = cubes if known is None else known.union(cubes)
    within = (points.withColumn("around", around)
              .withColumn("step", F.explode(F.array(*map(F.lit, steps))))
              .withColumns({"level": F.col("around.level"), "cube": F.col("around.cube") + F.col("step")})
              .join(known, ["level", "cube"])
              .groupBy("location_id", "lat", "lon", "x", "y", "z").agg(F.min(_squared("known")).alias("within")))

    # All eight largest cubes, as far as they are near enough.
    first = F.array(*(F.struct(F.lit(x + (y << 20) + (z << 40)).alias("cube"), F.struct(
        F.lit(x - 1.0).alias("x"), F.lit(y - 1.0).alias("y"), F.lit(z - 1.0).alias("z")).alias("corner"))
        for x in (0, 1) for y in (0, 1) for z in (0, 1)))
    found = within.select("*", F.inline(first)).filter(_squared_to_cube(1) <= F.col("within") + SLACK)
    same_point = Window.partitionBy("location_id")
    for parent, level in zip(LEVELS, LEVELS[1:]):
        smaller = _cubes(others, level, parent).withColumnRenamed("cube", "smaller")
        found = (found.drop("corner").join(smaller, F.col("cube") == F.col("parent"))
                 .filter(_squared_to_cube(level) <= F.col("within") + SLACK)
                 .withColumn("within", F.least("within", F.min(_squared("known")).over(same_point)))
                 .filter(_squared_to_cube(level) <= F.col("within") + SLACK)
                 .drop("cube", "parent", "known").withColumnRenamed("smaller", "cube"))

    ends = others.select(_cube(LEVELS[-1]).alias("cube"), F.col("lat").alias("_lat"), F.col("lon").alias("_lon"), "nearest_id")
    distance = great_circle_km(F.col("lat"), F.col("lon"), F.col("_lat"), F.col("_lon"))
    return (found.join(ends, "cube").groupBy("location_id")
            .agg(F.min(F.struct(distance.alias("distance_km"), "nearest_id")).alias("best"))
            .select("location_id", "best.nearest_id", "best.distance_km"))
