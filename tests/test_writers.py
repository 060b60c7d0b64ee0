"""Jobs that write their results: the catalogue validation report and the typed layer."""

import os
import tempfile

import pytest

from parcelscope.plans import datasets as D
from parcelscope.sources.tables import MissingInputError, read_table
from tests.tables import write_catalog


def _faulted_catalog(spark, sf0001):
    """Copy the smallest tables and break a few values in them."""
    from parcelscope.catalog import CONTRACTS

    tables = {}
    for name in CONTRACTS:
        df = read_table(spark, sf0001, name)
        tables[name] = ([tuple(r) for r in df.collect()], ", ".join(f"`{c}` {t}" for c, t in df.dtypes))
    rows, ddl = tables["shop_orders"]
    rows[0] = rows[0][:2] + ("Delivered",) + rows[0][3:]            # wrong case
    rows[1] = (rows[2][0],) + rows[1][1:]                            # copied key
    rows, ddl = tables["customers"]
    rows[0] = rows[0][:2] + (999,) + rows[0][3:4] + ("SP\n",)        # zip too small, state with a line break
    return write_catalog(spark, tables)


def test_typed_layer_writes_three_tables_and_needs_its_inputs(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(), "typed")
    orders = D.typed_orders_layer(spark, sf0001, out)
    assert dict(orders.dtypes)["order_purchase_timestamp"] == "timestamp_ntz"
    assert sorted(os.listdir(out)) == ["customers", "order_items", "shop_orders"]
    items = spark.read.parquet(os.path.join(out, "order_items"))
    assert dict(items.dtypes)["shipping_limit_date"] == "timestamp_ntz"
    with pytest.raises(MissingInputError):
        D.typed_orders_layer(spark, tempfile.mkdtemp(), os.path.join(tempfile.mkdtemp(), "x"))
