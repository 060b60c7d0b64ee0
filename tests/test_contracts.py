"""Contract validation on small tables built here, with faults injected."""

import pytest
from pyspark.sql import functions as F

from parcelscope import catalog as C
from parcelscope.operators.contracts import (
    ContractViolation, enforce_contract, failure_summary, failures_with_table, inject_faults,
    validate_frame)

ORDERS_DDL = ("order_id string, customer_id string, order_status string, "
              "order_purchase_timestamp string, order_approved_at string, "
              "order_delivered_carrier_date string, order_delivered_customer_date string, "
              "order_estimated_delivery_date string")


def _orders(spark):
    rows = [
        ("o1", "c1", "delivered", "2018-01-01 10:00:00", "2018-01-01 11:00:00",
         "2018-01-02 10:00:00", "2018-01-05 10:00:00", "2018-01-10 00:00:00"),
        ("o2", "c2", "shipped", "2018-01-02 10:00:00", None, None, None, "2018-01-12 00:00:00"),
        ("o3", "c3", "canceled", "2018-01-03 10:00:00", None, None, None, "2018-01-13 00:00:00"),
    ]
    return spark.createDataFrame(rows, ORDERS_DDL)


def _set(rows):
    return sorted((tuple(r) for r in rows), key=lambda t: tuple((v is None, str(v)) for v in t))


def test_clean_table_gives_empty_frame_with_schema(spark):
    out = validate_frame(_orders(spark), C.ORDERS_CONTRACT)
    assert out.columns == ["order_id", "column_name", "check_name", "failure_case"]
    assert out.count() == 0


def test_injected_status_and_copied_key_are_both_reported(spark):
    bad = inject_faults(_orders(spark), "order_id",
                        {"o1": {"order_status": "Delivered"}, "o3": {"order_id": "o2"}})
    got = _set(validate_frame(bad, C.ORDERS_CONTRACT).collect())
    assert got == _set([
        ("o1", "order_status", "isin", "Delivered"),
        ("o2", "order_id", "field_uniqueness", "o2"),
        ("o2", "order_id", "field_uniqueness", "o2"),
    ])


def test_enforce_raises_with_every_failure(spark):
    bad = inject_faults(_orders(spark), "order_id",
                        {"o1": {"order_status": "lost"}, "o3": {"order_id": "o2"}})
    with pytest.raises(ContractViolation) as err:
        enforce_contract(bad, C.ORDERS_CONTRACT)
    checks = {r["check_name"] for r in err.value.failures.collect()}
    assert checks == {"isin", "field_uniqueness"}
    assert enforce_contract(_orders(spark), C.ORDERS_CONTRACT).count() == 3


def test_strict_columns_and_null_rules(spark):
    df = _orders(spark).drop("order_approved_at").withColumn("extra", F.lit(1))
    df = inject_faults(df, "order_id", {"o2": {"customer_id": None}})
    got = _set(validate_frame(df, C.ORDERS_CONTRACT).collect())
    assert got == _set([
        (None, "extra", "column_in_schema", "extra"),
        (None, "order_approved_at", "column_in_dataframe", "order_approved_at"),
        ("o2", "customer_id", "not_nullable", None),
    ])


def test_bounds_lengths_and_one_row_failing_twice(spark):
    geo = spark.createDataFrame(
        [(1000, -20.0, -50.0, "a", "SP"), (999, 42.5, -8.5, "b", "S"),
         (100000, None, -98.5, "c", "SPX"), (1000, -36.5, -50.0, "d", "SP")],
        "geolocation_zip_code_prefix bigint, geolocation_lat double, geolocation_lng double, "
        "geolocation_city string, geolocation_state string")
    got = _set((r["geolocation_city"], r["column_name"], r["check_name"], r["failure_case"])
               for r in validate_frame(geo, C.GEOLOCATION_CONTRACT).collect())
    assert got == _set([
        ("b", "geolocation_zip_code_prefix", "greater_than_or_equal_to(1000)", "999"),
        ("b", "geolocation_lat", "less_than_or_equal_to(6.0)", "42.5"),
        ("b", "geolocation_lng", "less_than_or_equal_to(-32.0)", "-8.5"),
        ("b", "geolocation_state", "str_length(2, 2)", "S"),
        ("c", "geolocation_zip_code_prefix", "less_than_or_equal_to(99999)", "100000"),
        ("c", "geolocation_lat", "not_nullable", None),
        ("c", "geolocation_lng", "greater_than_or_equal_to(-74.0)", "-98.5"),
        ("c", "geolocation_state", "str_length(2, 2)", "SPX"),
        ("d", "geolocation_lat", "greater_than_or_equal_to(-34.0)", "-36.5"),
    ])


def test_nullable_weight_passes_and_zero_weight_fails(spark):
    products = spark.createDataFrame(
        [("p1", "a", 1.0, 1.0, 1.0, None, 1.0, 1.0, 1.0),
         ("p2", None, None, None, None, 0.0, 1.0, 1.0, 1.0),
         ("p3", "b", 1.0, 1.0, 1.0, float("nan"), 1.0, 1.0, 1.0)],
        ", ".join(f"{c} {'string' if c in ('product_id', 'product_category_name') else 'double'}"
                  for c in C.PRODUCTS_CONTRACT.names))
    got = _set(validate_frame(products, C.PRODUCTS_CONTRACT).collect())
    assert got == [("p2", "product_weight_g", "greater_than(0)", "0.0")]


def test_text_input_is_coerced_and_bad_values_reported_once(spark):
    items = spark.createDataFrame(
        [("o1", "1", "p", "s", "2018-01-01 00:00:00", "abc", "0"),
         ("o1", "2.0", "p", "s", "2018-01-01 00:00:00", "10.5", "-1")],
        ", ".join(f"{c} string" for c in C.ORDER_ITEMS_CONTRACT.names))
    got = _set(validate_frame(items, C.ORDER_ITEMS_CONTRACT).collect())
    assert got == _set([
        ("o1", 1, "price", "coerce_dtype('float64')", "abc"),
        ("o1", 2, "freight_value", "greater_than_or_equal_to(0)", "-1.0"),
    ])


def test_summary_counts_add_up_and_keep_ties_in_key_order(spark):
    bad = inject_faults(_orders(spark), "order_id",
                        {"o1": {"order_status": "x"}, "o2": {"order_status": "y"},
                         "o3": {"customer_id": None}})
    failures = failures_with_table(validate_frame(bad, C.ORDERS_CONTRACT), C.ORDERS_CONTRACT)
    summary = failure_summary(failures).collect()
    assert sum(r["occurrences"] for r in summary) == failures.count()
    assert [(r["column_name"], r["occurrences"]) for r in summary] == [
        ("order_status", 2), ("customer_id", 1)]


def test_row_rules_run_in_one_scan_without_python(spark, sf0001):
    from parcelscope.sources.tables import read_table

    items = read_table(spark, sf0001, "order_items")   # no unique column: row rules only
    plan = validate_frame(items, C.ORDER_ITEMS_CONTRACT)
    plan.collect()
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert text.count("FileScan parquet") == 1
    assert "Exchange" not in text
    assert "PythonUDF" not in text and "BatchEvalPython" not in text
