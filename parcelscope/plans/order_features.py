"""Features of orders and places for the late-delivery model, known when payment is approved."""

from __future__ import annotations

import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelscope.catalog import LAT_RANGE, LNG_RANGE
from parcelscope.functions.numbers import round_half_even
from parcelscope.functions.times import parse_time
from parcelscope.operators import orders as O
from parcelscope.operators.geo import PREFIX, prefix_centroids
from parcelscope.plans.sqlparts import TYPED_ORDERS, pct
from parcelscope.sources.tables import CUSTOMERS, GEOLOCATION, ORDER_ITEMS, ORDERS, SELLERS, read_table

EARTH_RADIUS_KM = 6371.0


def seller_history_at_approval(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per approved order and seller on it: the seller's deliveries before the approval.

    An order's own delivery never counts, nor does anything delivered at or after the
    approval, so the features leak nothing into the late-delivery model. Deliveries are
    counted per seller and day first; running counts then need only the rows of one day, so
    a seller with a large share of all items is spread over as many tasks as it has days.
    """
    sold = read_table(spark, base_dir, ORDER_ITEMS).where("seller_id is not null").select("order_id", "seller_id").distinct()
    orders = read_table(spark, base_dir, ORDERS).select(
        "order_id", "order_status", *[parse_time(c).alias(c) for c in (O.APPROVED, O.DELIVERED, O.ESTIMATED)]
    ).where(F.col(O.APPROVED).isNotNull())
    counted = F.col("order_status").eqNullSafe("delivered") & F.col(O.ESTIMATED).isNotNull() & F.col(O.DELIVERED).isNotNull()
    late = F.when(counted, (F.col(O.DELIVERED) > F.col(O.ESTIMATED)).cast("bigint"))
    own = (counted & (F.col(O.DELIVERED) < F.col(O.APPROVED))).cast("bigint")

    def event(at, order_id, deliveries, late_ones, own_ones, own_late):
        return F.struct(at.alias("at"), order_id.alias("order_id"), deliveries.alias("deliveries"), late_ones.alias("late"),
                        own_ones.alias("own"), own_late.alias("own_late"))

    none, nobody = F.lit(0).cast("bigint"), F.lit(None).cast("string")
    events = (orders.join(sold, "order_id").select("seller_id", F.inline(F.array_compact(F.array(
        event(F.col(O.APPROVED), F.col("order_id"), none, none, own, own * F.coalesce(late, none)),
        F.when(counted, event(F.col(O.DELIVERED), nobody, F.lit(1).cast("bigint"), late, none, none))))))
        .withColumn("day", F.to_date("at"))
        .withColumn("second", F.hour("at") * 3600 + F.minute("at") * 60 + F.second("at")))

    days = Window.partitionBy("seller_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier_days = (events.groupBy("seller_id", "day").agg(F.sum("deliveries").alias("n"), F.sum("late").alias("l"))
                    .select("seller_id", "day", F.sum("n").over(days).alias("n"), F.sum("l").over(days).alias("l")))
    earlier = Window.partitionBy("seller_id", "day").orderBy("second").rangeBetween(Window.unboundedPreceding, -1)
    zero = lambda c: F.coalesce(c, none)
    history = (events.withColumn("today", F.sum("deliveries").over(earlier)).withColumn("today_late", F.sum("late").over(earlier))
               .where("order_id is not null").join(earlier_days, ["seller_id", "day"])
               .select("order_id", "seller_id", (zero("n") + zero("today") - F.col("own")).alias("prior_orders"),
                       (zero("l") + zero("today_late") - F.col("own_late")).alias("prior_late")))
    share = F.col("prior_late") * 100.0 / F.col("prior_orders")
    return history.withColumn("prior_late_pct", F.when(F.col("prior_orders") > 0, round_half_even(share)))


SELLER_HISTORY_AT_APPROVAL_SQL = f"""WITH {TYPED_ORDERS},
sold AS (SELECT DISTINCT order_id, seller_id FROM order_items),
asked AS (SELECT * FROM typed JOIN sold USING (order_id) WHERE order_approved_at IS NOT NULL),
done AS (SELECT * FROM asked WHERE order_status = 'delivered' AND order_estimated_delivery_date IS NOT NULL),
h AS (SELECT a.order_id, a.seller_id, count(d.order_id) AS prior_orders,
  count(d.order_id) FILTER (WHERE d.order_delivered_customer_date > d.order_estimated_delivery_date) AS prior_late
  FROM asked a LEFT JOIN done d ON d.seller_id = a.seller_id AND d.order_id <> a.order_id
    AND d.order_delivered_customer_date < a.order_approved_at GROUP BY 1, 2)
SELECT *, CASE WHEN prior_orders > 0 THEN {pct('prior_late', 'prior_orders')} END AS prior_late_pct FROM h"""


def order_shipping_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per order: its sellers, those with a known place, and the farthest one's distance.

    A place is the centre of its zip prefix's distinct points within the country; distances
    are great circles in kilometres.
    """
    points = prefix_centroids(read_table(spark, base_dir, GEOLOCATION), LAT_RANGE, LNG_RANGE).select(
        F.col(PREFIX).alias("prefix"), F.radians("lat").alias("lat"), F.radians("lng").alias("lng"))

    def placed(table: str, key: str, prefix: str, end: str) -> DataFrame:
        return (read_table(spark, base_dir, table).select(key, F.col(prefix).alias("prefix")).join(points, "prefix")
                .select(key, F.col("lat").alias(f"{end}_lat"), F.col("lng").alias(f"{end}_lng")))

    sold = (read_table(spark, base_dir, ORDER_ITEMS).select("order_id", "seller_id").distinct()
            .join(placed(SELLERS, "seller_id", "seller_zip_code_prefix", "from"), "seller_id", "left"))
    orders = read_table(spark, base_dir, ORDERS).select("order_id", "customer_id").join(
        placed(CUSTOMERS, "customer_id", "customer_zip_code_prefix", "to"), "customer_id", "left")
    half = lambda a, b: F.pow(F.sin((F.col(a) - F.col(b)) / 2), 2)
    chord = half("from_lat", "to_lat") + F.cos("from_lat") * F.cos("to_lat") * half("from_lng", "to_lng")
    # least() skips nulls, so an unknown place has to be kept apart.
    distance = F.when(chord.isNotNull(), 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0)))))
    return orders.join(sold, "order_id", "left").groupBy("order_id").agg(
        F.count("seller_id").alias("sellers"), F.count("from_lat").alias("located_sellers"),
        F.max(distance).alias("max_distance_km"))


ORDER_SHIPPING_DISTANCE_SQL = f"""WITH g AS (SELECT DISTINCT * FROM geolocation
  WHERE geolocation_lat BETWEEN {LAT_RANGE[0]} AND {LAT_RANGE[1]} AND geolocation_lng BETWEEN {LNG_RANGE[0]} AND {LNG_RANGE[1]}),
p AS (SELECT geolocation_zip_code_prefix AS prefix, radians(avg(geolocation_lat)) AS lat, radians(avg(geolocation_lng)) AS lng
  FROM g GROUP BY 1),
s AS (SELECT DISTINCT i.order_id, i.seller_id, p.lat, p.lng FROM order_items i LEFT JOIN sellers USING (seller_id)
  LEFT JOIN p ON prefix = seller_zip_code_prefix),
c AS (SELECT o.order_id, p.lat, p.lng FROM shop_orders o LEFT JOIN customers USING (customer_id)
  LEFT JOIN p ON prefix = customer_zip_code_prefix)
SELECT order_id, count(seller_id) AS sellers, count(lat) AS located_sellers,
  max(2 * {EARTH_RADIUS_KM} * atan2(sqrt(h), sqrt(1 - h))) AS max_distance_km
FROM (SELECT c.order_id, s.seller_id, s.lat,
    pow(sin((s.lat - c.lat) / 2), 2) + cos(s.lat) * cos(c.lat) * pow(sin((s.lng - c.lng) / 2), 2) AS h
  FROM c LEFT JOIN s USING (order_id))
GROUP BY 1"""


def _plain_city():
    """An Arrow UDF: a city's name without state suffix, accents, case and extra blanks.

    It is built here so that it travels whole: executors don't need the library for it."""
    def plain(city: str | None) -> str | None:
        if city is None:
            return None
        letters = unicodedata.normalize("NFD", city.split("/")[0])
        return " ".join("".join(x for x in letters if not unicodedata.category(x).startswith("M")).lower().split())

    def plain_all(cities: pd.Series) -> pd.Series:
        return cities.map(plain)

    return F.pandas_udf(plain_all, "string")


def canonical_city_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every spelling of a city, per state, with the commonest spelling of the same city.

    Spellings are counted over customers, sellers and geolocation points before anything
    else, so the name comparison sees each spelling once. Ties go to the smallest by code
    point. No built-in function removes accents, hence the Arrow UDF.
    """
    columns = ((CUSTOMERS, "customer"), (SELLERS, "seller"), (GEOLOCATION, "geolocation"))
    places = reduce(DataFrame.unionByName, [
        read_table(spark, base_dir, table).select(F.col(f"{prefix}_state").alias("state"), F.col(f"{prefix}_city").alias("city"))
        for table, prefix in columns])
    spellings = places.groupBy("state", "city").agg(F.count(F.lit(1)).alias("rows")).withColumn("plain", _plain_city()("city"))
    commonest = Window.partitionBy("state", "plain").orderBy(F.desc("rows"), "city")
    return spellings.select("state", "city", "rows", F.first("city").over(commonest).alias("canonical_city"))
