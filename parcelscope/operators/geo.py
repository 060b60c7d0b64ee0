"""Zip-prefix coordinates: in-country centroids and iterative outlier trimming."""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.settings import shared_dir

PREFIX, LAT, LNG = "geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng"
GEO_COLUMNS = (PREFIX, LAT, LNG, "geolocation_city", "geolocation_state")


def in_box(geo: DataFrame, lat_range, lng_range) -> DataFrame:
    return geo.where(F.col(LAT).between(*lat_range) & F.col(LNG).between(*lng_range))


def prefix_centroids(geo: DataFrame, lat_range, lng_range) -> DataFrame:
    """Per prefix over distinct in-box rows: points, mean lat/lng, distinct states."""
    points = in_box(geo.select(*GEO_COLUMNS).distinct(), lat_range, lng_range)
    return points.groupBy(PREFIX).agg(
        F.count(F.lit(1)).alias("points"), F.avg(LAT).alias("lat"), F.avg(LNG).alias("lng"),
        F.count_distinct("geolocation_state").alias("states"))


def trim_outliers(geo: DataFrame, max_deviation: float = 3.0) -> DataFrame:
    """Per prefix, repeatedly drop distinct points farther than ``max_deviation``
    degrees (latitude or longitude) from the kept points' centroid, unless that
    would drop them all; stop when a round drops nothing.

    Returns ``(prefix, points, rounds, lat, lng)``.  Identical coordinates are kept
    as one weighted row, so a prefix with many repeated points stays small.  Each
    round is two aggregates over the still-active prefixes; finished prefixes leave
    the working set, and the working set is checkpointed to the shared folder every
    round so the lineage stays one round long and a lost executor costs one round.
    """
    spark = geo.sparkSession
    shared_dir(spark)
    active = (geo.select(*GEO_COLUMNS).distinct()
              .groupBy(PREFIX, LAT, LNG).agg(F.count(F.lit(1)).alias("w"))
              .checkpoint(eager=True))
    finished = []
    dev = F.lit(float(max_deviation))
    for rnd in count(1):  # each further round has dropped a point, so this ends
        cent = active.groupBy(PREFIX).agg(
            (F.sum(F.col("w") * F.col(LAT)) / F.sum("w")).alias("c_lat"),
            (F.sum(F.col("w") * F.col(LNG)) / F.sum("w")).alias("c_lng"),
            F.sum("w").alias("pts"))
        flagged = active.join(cent, PREFIX).withColumn(
            "far", (F.abs(F.col(LAT) - F.col("c_lat")) > dev) | (F.abs(F.col(LNG) - F.col("c_lng")) > dev))
        status = flagged.groupBy(PREFIX).agg(
            F.first("c_lat").alias("c_lat"), F.first("c_lng").alias("c_lng"),
            F.first("pts").alias("pts"),
            F.coalesce(F.sum(F.when(~F.col("far"), F.col("w"))), F.lit(0)).alias("kept"))
        status = status.withColumn(
            "goes_on", (F.col("kept") > 0) & (F.col("kept") < F.col("pts"))).checkpoint(eager=True)
        finished.append(status.where(~F.col("goes_on")).select(
            F.col(PREFIX), F.col("pts").cast("bigint").alias("points"),
            F.lit(rnd).cast("int").alias("rounds"), F.col("c_lat").alias("lat"),
            F.col("c_lng").alias("lng")))
        going = status.where(F.col("goes_on")).select(PREFIX, "c_lat", "c_lng")
        if going.isEmpty():
            break
        active = (active.join(going, PREFIX)
                  .where((F.abs(F.col(LAT) - F.col("c_lat")) <= dev)
                         & (F.abs(F.col(LNG) - F.col("c_lng")) <= dev))
                  .select(PREFIX, LAT, LNG, "w").checkpoint(eager=True))
    return reduce(DataFrame.unionByName, finished)
