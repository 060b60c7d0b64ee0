"""Parquet tables of the catalogue: one ``<name>.parquet`` per table under a base folder."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# The nine raw tables of the marketplace catalogue.
ORDERS = "shop_orders"
CUSTOMERS = "customers"
ORDER_ITEMS = "order_items"
ORDER_PAYMENTS = "order_payments"
ORDER_REVIEWS = "order_reviews"
PRODUCTS = "products"
SELLERS = "sellers"
GEOLOCATION = "geolocation"
CATEGORY_TRANSLATION = "category_translation"
# A feed of changed orders, outside the catalogue.
ORDER_UPDATES = "order_updates"

CATALOG_TABLES = (
    ORDERS, CUSTOMERS, ORDER_ITEMS, ORDER_PAYMENTS, ORDER_REVIEWS, PRODUCTS, SELLERS,
    GEOLOCATION, CATEGORY_TRANSLATION,
)


class MissingInputError(FileNotFoundError):
    """An input table does not exist."""


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Lazily scan one table; Catalyst prunes columns and pushes filters into the scan."""
    path = table_path(base_dir, name)
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise MissingInputError(path) from exc
        raise


def read_catalog(spark: SparkSession, base_dir: str, names=CATALOG_TABLES) -> dict[str, DataFrame]:
    return {name: read_table(spark, base_dir, name) for name in names}


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Fail when an input has no rows (reads at most one row)."""
    from parcelscope.sources.csv import EmptyInputError

    if df.isEmpty():
        raise EmptyInputError(f"{what} has no rows")
    return df
