"""Nearest neighbours on the globe, without comparing all places with all.

Places are points on the unit sphere, cut into cubes. A place looks into its own
cube and those around it, which hold everything within one side length. If its
neighbours lie within that, they are final; the few places left look again in
cubes four times as wide, up to the whole globe.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockwatch.session import materialize

#: Sides of the cubes in earth radii, from the whole globe down to 12 metres.
SIDES = [2.0 / 4 ** k for k in range(11)]

#: The search starts with the widest cubes of which none holds more places than this.
CROWDED = 50


def _cube(lat: str, lng: str, side: float) -> Column:
    """The cube of the place whose degrees are in two columns, as whole numbers x, y and z."""
    lat, lng = F.radians(lat), F.radians(lng)
    axes = {"x": F.cos(lat) * F.cos(lng), "y": F.cos(lat) * F.sin(lng), "z": F.sin(lat)}
    return F.struct(*[F.floor(value / side).alias(axis) for axis, value in axes.items()])


def _first_side(places: DataFrame) -> int:
    """Index in ``SIDES`` of the widest cubes that are not crowded, or of the smallest."""
    sizes = F.array(*[F.struct(F.lit(k).alias("k"), _cube("lat", "lng", side).alias("cube")) for k, side in enumerate(SIDES)])
    fullest = places.select(F.explode(sizes).alias("at")).groupBy("at").count().groupBy("at.k").agg(F.max("count").alias("most"))
    widest = fullest.where(F.col("most") <= CROWDED).agg(F.min("k")).first()[0]
    return len(SIDES) - 1 if widest is None else widest


def _around(cube: str) -> Column:
    """A cube and the 26 around it."""
    steps = [(x, y, z) for x in (-1, 0, 1) for y in (-1, 0, 1) for z in (-1, 0, 1)]
    return F.array(*[F.struct(*[(F.col(f"{cube}.{axis}") + step).alias(axis) for axis, step in zip("xyz", by)]) for by in steps])


def _haversine() -> Column:
    """Grows with the great-circle distance from (lat, lng) to (to_lat, to_lng): the square of half the chord."""
    lat, lng, to_lat, to_lng = (F.radians(c) for c in ("lat", "lng", "to_lat", "to_lng"))
    return F.pow(F.sin((to_lat - lat) / 2), 2) + F.cos(lat) * F.cos(to_lat) * F.pow(F.sin((to_lng - lng) / 2), 2)


def nearest_neighbours(positions: DataFrame, m: int) -> DataFrame:
    """(number, neighbour): for each row the ``m`` others nearest by great-circle distance, ties by lower number.

    ``positions`` has ``number``, ``lat`` and ``lng``; rows without one of them are left out, and
    of a number with several positions the least one counts. If there are fewer than ``m`` others, all are given.
    """
    known = positions.select("number", "lat", "lng").dropna().groupBy("number").agg(F.min(F.struct("lat", "lng")).alias("at"))
    known = materialize(known.select("number", "at.lat", "at.lng"))
    # Of those at one place, only the m + 1 lowest numbers can be anyone's neighbours.
    places = materialize(known.groupBy("lat", "lng").agg(F.min("number").alias("place")))
    here = F.row_number().over(Window.partitionBy("lat", "lng").orderBy("number"))
    others = materialize(known.withColumn("rank", here).where(F.col("rank") <= m + 1)
                         .select(F.col("number").alias("neighbour"), F.col("lat").alias("to_lat"), F.col("lng").alias("to_lng")))
    nearest_first = Window.partitionBy("place").orderBy("distance", "neighbour")

    found, left = [], places
    for k in range(_first_side(places), -1, -1):
        looking = left.withColumn("own", _cube("lat", "lng", SIDES[k])).withColumn("cube", F.explode(_around("own")))
        pairs = looking.join(others.withColumn("cube", _cube("to_lat", "to_lng", SIDES[k])), "cube")
        ranked = pairs.select("place", "neighbour", _haversine().alias("distance")).withColumn("rank", F.row_number().over(nearest_first))
        ranked = materialize(ranked.where(F.col("rank") <= m + 1))
        if k == 0:
            found.append(ranked)
            break
        # Slightly less than a side, so that rounding cannot hide a place just outside.
        sure = ranked.where((F.col("rank") == m + 1) & (F.col("distance") < (SIDES[k] * 0.999 / 2) ** 2)).select("place")
        found.append(ranked.join(sure, "place", "left_semi"))
        left = materialize(left.join(sure, "place", "left_anti"))
        if left.isEmpty():
            break

    near = reduce(DataFrame.unionByName, found)
    own = known.join(places, ["lat", "lng"]).select("number", "place").join(near, "place").where("neighbour != number")
    rank = F.row_number().over(Window.partitionBy("number").orderBy("distance", "neighbour"))
    return own.withColumn("rank", rank).where(F.col("rank") <= m).select("number", "neighbour")
