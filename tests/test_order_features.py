"""City names, and the change feed over several files, late rows and a restart."""

import os
import tempfile

from parcelscope.plans.order_features import canonical_city_names
from parcelscope.plans.streams import orders_from_change_feed
from parcelscope.streaming.change_feed import quarantined_updates
from tests.tables import CUSTOMERS_DDL, write_catalog

SELLERS_DDL = "seller_id string, seller_zip_code_prefix bigint, seller_city string, seller_state string"
GEO_DDL = ("geolocation_zip_code_prefix bigint, geolocation_lat double, geolocation_lng double, "
           "geolocation_city string, geolocation_state string")
UPDATES_DDL = ("order_id string, version bigint, batch bigint, operation string, customer_id string, "
               "order_status string, order_purchase_timestamp string, order_approved_at string, "
               "order_delivered_carrier_date string, order_delivered_customer_date string, "
               "order_estimated_delivery_date string")


def test_spellings_of_a_city_share_the_commonest(spark):
    base = write_catalog(spark, {
        "customers": ([("c1", "u1", 1, "são paulo", "SP"), ("c2", "u2", 1, "são paulo", "SP"),
                       ("c3", "u3", 1, "sao paulo", "RJ")], CUSTOMERS_DDL),
        "sellers": ([("s1", 1, "sao paulo / sp", "SP"), ("s2", 1, " SAO  PAULO", "SP")], SELLERS_DDL),
        "geolocation": ([(1, 0.0, 0.0, "santos", "SP"), (1, 0.0, 0.0, "Santos", "SP")], GEO_DDL),
    })
    got = {(r["state"], r["city"]): (r["rows"], r["canonical_city"]) for r in canonical_city_names(spark, base).collect()}
    assert got == {
        ("SP", "são paulo"): (2, "são paulo"), ("SP", "sao paulo / sp"): (1, "são paulo"),
        ("SP", " SAO  PAULO"): (1, "são paulo"), ("RJ", "sao paulo"): (1, "sao paulo"),
        ("SP", "santos"): (1, "Santos"), ("SP", "Santos"): (1, "Santos")}


def _update(order, version, batch, status="created", operation="upsert", customer="c1"):
    if operation == "delete":
        return (order, version, batch, operation, *[None] * 7)
    return (order, version, batch, operation, customer, status, "2018-01-01 10:00:00", None, None, None, "2018-01-10 00:00:00")


def test_change_feed_survives_late_rows_repeats_and_a_restart(spark):
    base, work = tempfile.mkdtemp(), tempfile.mkdtemp()
    folder = os.path.join(base, "order_updates.parquet")

    def arrive(*rows):
        spark.createDataFrame(list(rows), UPDATES_DDL).coalesce(1).write.mode("append").parquet(folder)
        return {r["order_id"]: (r["version"], r["order_status"]) for r in orders_from_change_feed(spark, base, work).collect()}

    assert arrive(_update("a", 2, 1, "shipped"), _update("b", 1, 1), _update("b", 2, 1, operation="delete"),
                  _update("c", 1, 1, "Created")) == {"a": (2, "shipped")}
    # A late older version, a repeat, and an older version of a deleted order change nothing.
    assert arrive(_update("a", 1, 2), _update("a", 2, 1, "shipped"), _update("b", 1, 2)) == {"a": (2, "shipped")}
    assert arrive(_update("b", 3, 3, "approved"), _update("a", 3, 3, operation="merge")) == {
        "a": (2, "shipped"), "b": (3, "approved")}
    bad = quarantined_updates(spark, f"{work}/orders").collect()
    assert sorted((r["order_id"], tuple(r["reasons"])) for r in bad) == [("a", ("operation",)), ("c", ("order_status",))]
