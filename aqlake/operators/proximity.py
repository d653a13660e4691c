"""Which points on a sphere lie near each other, without comparing all with all.

Points become unit vectors in space, which are sorted into cubes. Whatever lies within a
cube's width of a point is in its own cube or one of the 26 around it, anywhere on the
sphere, the poles and the date line included.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aqlake.session import checkpoint_root

EARTH_KM = 6371.0
AXES = ("_x", "_y", "_z")


def great_circle(latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column) -> Column:
    """Distance over the sphere in km, from degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    part = half(latitude, other_latitude) + F.cos(F.radians(latitude)) * F.cos(F.radians(other_latitude)) * half(longitude, other_longitude)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(part, F.lit(1.0))))


def chord(km: float) -> float:
    """Straight distance between unit vectors that are ``km`` apart over the sphere."""
    return 2 * math.sin(min(km / EARTH_KM, math.pi) / 2)


def cube(width: float) -> list[Column]:
    """Number of the cube along each axis that holds the point ``latitude, longitude``."""
    latitude, longitude = F.radians("latitude"), F.radians("longitude")
    vector = (F.cos(latitude) * F.cos(longitude), F.cos(latitude) * F.sin(longitude), F.sin(latitude))
    return [F.floor(value / width).cast("int").alias(axis) for axis, value in zip(AXES, vector)]


def cubes_around(cubes: DataFrame, steps: int) -> DataFrame:
    """Each cube with the others up to ``steps`` away along every axis: its ``AXES`` and theirs with ``_other`` before."""
    around = cubes.select(*AXES, *(F.col(axis).alias(f"_other{axis}") for axis in AXES)).distinct()
    for axis in AXES:
        around = around.withColumn("_step", F.explode(F.sequence(F.lit(-steps), F.lit(steps)))).withColumn(f"_other{axis}", F.col(f"_other{axis}") + F.col("_step"))
    others = cubes.select(*(F.col(axis).alias(f"_other{axis}") for axis in AXES)).distinct()
    return around.drop("_step").join(others, [f"_other{axis}" for axis in AXES]).where(" or ".join(f"{axis} <> _other{axis}" for axis in AXES))


def _candidates(asking: DataFrame, points: DataFrame, width: float) -> DataFrame:
    """Each asking point with all others up to ``width`` away and some beyond: ``site_id, other_id, km``."""
    steps = F.array(*(F.lit(n) for n in (-1, 0, 1)))
    around = asking.select("site_id", "latitude", "longitude", *cube(width))
    for axis in AXES:
        around = around.withColumn("_step", F.explode(steps)).withColumn(axis, F.col(axis) + F.col("_step"))
    others = points.select(F.col("site_id").alias("other_id"), F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"), *cube(width))
    return around.join(others, list(AXES)).where("site_id <> other_id").select(
        "site_id", "other_id", great_circle(F.col("latitude"), F.col("longitude"), F.col("_lat"), F.col("_lon")).alias("km"))


def pairs_within(points: DataFrame, km: float) -> DataFrame:
    """Every two points (``site_id, latitude, longitude``) at most ``km`` apart, both ways round: ``site_id, other_id, km``."""
    # A little wider than needed, as the numbers are rounded.
    return _candidates(points, points, chord(km) * (1 + 1e-9) + 1e-12).where(F.col("km") <= km)


def nearest_others(points: DataFrame, k: int) -> DataFrame:
    """The k other points nearest to each point: ``site_id, other_id, km``; ties go to the smaller id.

    Fewer than k others are all given. A point is settled once k others lie within a cube's
    width. Points that are still short of that are searched again in cubes four times as
    wide, until one cube reaches around the sphere.
    """
    checkpoint_root(points.sparkSession)
    points = points.select("site_id", "latitude", "longitude").checkpoint()
    # Of the points in one place, only the first k + 1 can be among anyone's nearest.
    place = F.row_number().over(Window.partitionBy("latitude", "longitude").orderBy("site_id"))
    held = points.withColumn("_place", place).where(F.col("_place") <= k + 1).drop("_place")
    spread = points.agg(F.count("*").alias("n"), *(F.max(c).alias(f"max_{c}") for c in ("latitude", "longitude")), *(F.min(c).alias(f"min_{c}") for c in ("latitude", "longitude"))).first()
    if spread["n"] < 2:
        return points.select("site_id", F.col("site_id").alias("other_id"), F.lit(0.0).alias("km")).where("site_id <> other_id")
    degrees = max(spread["max_latitude"] - spread["min_latitude"], spread["max_longitude"] - spread["min_longitude"])
    width = math.radians(degrees) * math.sqrt(k / spread["n"]) + 1e-6 if spread["n"] > k + 1 else 2.0
    waiting, found = points, None
    while True:
        width = min(width, 2.0)
        own = Window.partitionBy("site_id")
        reach = 2 * EARTH_KM * math.asin(width / 2) * (1 - 1e-9)
        near = _candidates(waiting, held, width) \
            .withColumn("_rank", F.row_number().over(own.orderBy("km", "other_id"))).withColumn("_sure", F.count_if(F.col("km") <= reach).over(own)) \
            .where((F.col("_rank") <= k) & (F.lit(width == 2.0) | (F.col("_sure") >= k))).select("site_id", "other_id", "km").checkpoint()
        found = near if found is None else found.unionByName(near)
        if width == 2.0:
            return found
        waiting = waiting.join(near.select("site_id").distinct(), "site_id", "left_anti").checkpoint()
        if waiting.isEmpty():
            return found
        width *= 4
