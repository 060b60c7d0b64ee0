"""Structure in the raw tables: areas of dense delivery, categories that are bought together and
columns that determine others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.catalog import LAT_RANGE, LNG_RANGE
from parcelscope.operators import dependencies
from parcelscope.operators.baskets import frequent_sets
from parcelscope.operators.density import density_clusters
from parcelscope.operators.geo import PREFIX, prefix_centroids
from parcelscope.sources.tables import CATALOG_TABLES, GEOLOCATION, ORDER_ITEMS, PRODUCTS, read_table

AREA_KM = 10.0
CORE_NEIGHBOURS = 5
BASKET_PERCENT = 1


def delivery_areas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Neighbouring zip prefixes grouped into dense areas, whatever state they belong to."""
    places = prefix_centroids(read_table(spark, base_dir, GEOLOCATION), LAT_RANGE, LNG_RANGE)
    found = density_clusters(places.select(F.col(PREFIX).alias("id"), "lat", "lng"), AREA_KM, CORE_NEIGHBOURS)
    return found.select(F.col("id").alias(PREFIX), "neighbours", F.col("cluster").alias("area"))


def category_baskets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product categories that at least one in a hundred orders of several categories hold together."""
    products = read_table(spark, base_dir, PRODUCTS).select("product_id", F.col("product_category_name").alias("category"))
    baskets = (read_table(spark, base_dir, ORDER_ITEMS).select("order_id", "product_id")
               .join(products.where("category is not null"), "product_id")
               .groupBy("order_id").agg(F.collect_set("category").alias("categories")).where(F.size("categories") > 1))
    return frequent_sets(baskets, "categories", BASKET_PERCENT).select(
        F.array_join("items", " + ").alias("categories"), F.col("baskets").alias("orders"), "lift")


CATEGORY_BASKETS_SQL = """WITH items AS (SELECT DISTINCT order_id, product_category_name AS category
  FROM order_items JOIN products USING (product_id) WHERE product_category_name IS NOT NULL),
baskets AS (SELECT order_id, category FROM items WHERE order_id IN (SELECT order_id FROM items GROUP BY 1 HAVING count(*) > 1)),
total AS (SELECT count(DISTINCT order_id) AS n FROM baskets),
single AS (SELECT category, count(*) / any_value(n) AS share FROM baskets, total GROUP BY category),
pairs AS (SELECT a.category AS a, b.category AS b, count(*) AS orders FROM baskets a JOIN baskets b USING (order_id)
  WHERE a.category < b.category GROUP BY ALL)
SELECT a || ' + ' || b AS categories, orders, orders / n / (x.share * y.share) AS lift
FROM pairs, total, single x, single y WHERE a = x.category AND b = y.category AND orders * 100 >= n"""


def column_dependencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which columns of each raw table determine others, such as keys that no contract declares.

    The result has a row per dependency, so it is made from what the searches return."""
    found = [(name, ", ".join(determinant), *rest) for name in CATALOG_TABLES
             for determinant, *rest in dependencies.column_dependencies(read_table(spark, base_dir, name))]
    return spark.createDataFrame(found, "table_name string, determinant string, dependent string, "
                                        "distinct_values bigint, exceptions bigint")
