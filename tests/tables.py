"""Write small raw tables built in a test as a catalogue folder of Parquet files."""

import os
import tempfile

ORDERS_DDL = ("order_id string, customer_id string, order_status string, "
              "order_purchase_timestamp string, order_approved_at string, "
              "order_delivered_carrier_date string, order_delivered_customer_date string, "
              "order_estimated_delivery_date string")
ITEMS_DDL = ("order_id string, order_item_id bigint, product_id string, seller_id string, "
             "shipping_limit_date string, price double, freight_value double")
CUSTOMERS_DDL = ("customer_id string, customer_unique_id string, customer_zip_code_prefix bigint, "
                 "customer_city string, customer_state string")


def write_catalog(spark, tables: dict) -> str:
    """``tables`` maps a table name to (rows, ddl); returns the folder."""
    base = tempfile.mkdtemp(prefix="catalog-")
    for name, (rows, ddl) in tables.items():
        spark.createDataFrame(rows, ddl).coalesce(1).write.parquet(os.path.join(base, f"{name}.parquet"))
    return base
