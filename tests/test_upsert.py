"""Batch upserts of the all-orders dataset equal a rebuild, whatever the arrival order."""

import tempfile

from parcelscope.plans.upsert import apply_batch, current_dataset
from tests.tables import CUSTOMERS_DDL, ITEMS_DDL, ORDERS_DDL


def _order(oid, cid, status, delivered, estimate="2018-01-10 00:00:00"):
    return (oid, cid, status, "2018-01-01 10:00:00", "2018-01-01 11:00:00", None, delivered, estimate)


def test_items_before_orders_changes_and_replays(spark):
    state = tempfile.mkdtemp(prefix="upsert-")
    o, i, c = ORDERS_DDL, ITEMS_DDL, CUSTOMERS_DDL
    df = spark.createDataFrame
    batches = [
        # batch 0: an item of an order that has not arrived yet, and one full order
        ([_order("o1", "c1", "shipped", None)],
         [("o2", 1, "p", "s1", "2018-01-02 00:00:00", 10.0, 1.0),
          ("o1", 1, "p", "s1", "2018-01-02 00:00:00", 5.0, 0.5)],
         [("c1", "u1", 1000, "a", "SP")]),
        # batch 1: o2 arrives with a second item; o1 is delivered late (changed row)
        ([_order("o2", "c2", "delivered", "2018-01-09 00:00:00"),
          _order("o1", "c1", "delivered", "2018-01-11 00:00:00")],
         [("o2", 2, "p", "s2", "2018-01-02 00:00:00", 2.5, 0.25)],
         []),
        # batch 2: the customer of o2 arrives last; o3 has no items
        ([_order("o3", "c9", "canceled", None)], [], [("c2", "u2", 1001, "b", "RJ")]),
    ]
    for n, (orders, items, customers) in enumerate(batches):
        assert apply_batch(spark, state, n, df(orders, o), df(items, i), df(customers, c),
                           compact_every=2)
    # Replaying batch 1 after a restart changes nothing.
    orders, items, customers = batches[1]
    assert not apply_batch(spark, state, 1, df(orders, o), df(items, i), df(customers, c))
    got = sorted(tuple(r) for r in current_dataset(spark, state).collect())
    assert got == [
        ("o1", "delivered", 1, 1, 5.0, 0.5, "SP"),
        ("o2", "delivered", 0, 2, 12.5, 1.25, "RJ"),
        ("o3", "canceled", 0, None, None, None, None),
    ]


def test_batches_without_orders_wait_for_them(spark):
    state = tempfile.mkdtemp(prefix="upsert-")
    df = spark.createDataFrame
    item = ("o1", 1, "p", "s1", "2018-01-02 00:00:00", 5.0, 0.5)
    batches = [([], [item], []), ([], [], [("c1", "u1", 1000, "a", "SP")]),
               ([_order("o1", "c1", "shipped", None)], [], [])]
    for n, (orders, items, customers) in enumerate(batches):
        assert apply_batch(spark, state, n, df(orders, ORDERS_DDL), df(items, ITEMS_DDL), df(customers, CUSTOMERS_DDL))
    assert [tuple(r) for r in current_dataset(spark, state).collect()] == [("o1", "shipped", 0, 1, 5.0, 0.5, "SP")]
