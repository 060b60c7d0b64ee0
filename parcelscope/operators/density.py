"""Density clusters of points on the globe, by joins on a grid."""

from __future__ import annotations

from math import cos, radians, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.operators.components import connected_components
from parcelscope.operators.frames import stored

EARTH_KM = 6371.0
KM_PER_DEGREE = radians(1) * EARTH_KM


def great_circle_km(lat: Column, lng: Column, other_lat: Column, other_lng: Column) -> Column:
    """Distance of two points on a sphere of the earth's size."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    across = half(lat, other_lat) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * half(lng, other_lng)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(across, F.lit(1.0))))


def _near(points: DataFrame, others: DataFrame, km: float, widest: float) -> DataFrame:
    """``(id, other, km)`` for each of ``points`` and each of ``others`` within ``km``. A point meets
    those of its own cell of the grid and of the eight around it."""
    sizes = km / KM_PER_DEGREE, km / KM_PER_DEGREE / max(cos(radians(widest)), 1e-6)
    cell = [F.floor(F.col(x) / size) for x, size in zip(("lat", "lng"), sizes, strict=True)]
    around = lambda x: F.explode(F.sequence(x - 1, x + 1))
    own = points.withColumn("row", around(cell[0])).withColumn("column", around(cell[1]))
    held = others.select(cell[0].alias("row"), cell[1].alias("column"), F.col("id").alias("other"),
                         F.col("lat").alias("other_lat"), F.col("lng").alias("other_lng"))
    distance = great_circle_km(*[F.col(x) for x in ("lat", "lng", "other_lat", "other_lng")])
    return own.join(held, ["row", "column"]).select("id", "other", distance.alias("km")).where(F.col("km") <= km)


def density_clusters(points: DataFrame, km: float, least: int) -> DataFrame:
    """``(id, neighbours, cluster)`` for every row of ``points (id bigint, lat, lng)``; ids are unique.

    ``neighbours`` counts the points within ``km``, itself included. A point with ``least`` of them or
    more is a core; cores within ``km`` of each other, also in chains, are one cluster, named after its
    smallest core. Other points join their nearest core's cluster within ``km`` (ties: the smaller id),
    or none. Longitudes don't wrap at 180 degrees.

    The work grows with the pairs within ``km`` of each other, which are counted but never kept: give
    one point per place rather than one per event.
    """
    points = stored(points.select("id", "lat", "lng"), "points")
    widest = points.agg(F.max(F.abs("lat"))).first()[0] or 0.0
    counts = _near(points, points, km, widest).groupBy("id").agg(F.count("*").alias("neighbours"))
    # In a square whose diagonal is at most km all cores are linked, so the smallest stands for them.
    side = 0.999 * km / sqrt(2) / KM_PER_DEGREE
    square = [F.floor(F.col(x) / side).alias(name) for x, name in (("lat", "down"), ("lng", "right"))]
    counted = stored(points.join(counts, "id").select("*", *square), "counted")
    cores = counted.where(F.col("neighbours") >= least)
    seats = cores.groupBy("down", "right").agg(F.min("id").alias("seat"))
    cores = stored(cores.join(seats, ["down", "right"]), "cores")

    seat = lambda name, alias: cores.select(F.col("id").alias(name), F.col("seat").alias(alias))
    links = (_near(cores, cores, km, widest).where("id < other")
             .join(seat("id", "a"), "id").join(seat("other", "b"), "other").where("a <> b").select("a", "b").distinct())
    groups = connected_components(links).withColumnRenamed("node", "seat")
    named = cores.join(groups, "seat", "left").select("id", F.coalesce("component", "seat").alias("cluster"))
    edge = counted.where(F.col("neighbours") < least)
    nearest = (_near(edge, cores, km, widest).groupBy("id").agg(F.min(F.struct("km", "other")).alias("core"))
               .select("id", F.col("core.other").alias("other")))
    joined = nearest.join(named.withColumnRenamed("id", "other"), "other").select("id", "cluster")
    return counted.select("id", "neighbours").join(named.union(joined), "id", "left")
