"""CSV loading and saving: the I/O behaviours the order dataset build relies on."""

import os
import tempfile

import pytest

from parcelscope.sources.csv import (
    EmptyInputError, MissingOutputDirError, fields_span_lines, read_csv_table, read_written_csv, write_csv_table)
from parcelscope.sources.tables import MissingInputError, read_table

ORDERS_HEADER = ("order_id,customer_id,order_status,order_purchase_timestamp,order_approved_at,"
                 "order_delivered_carrier_date,order_delivered_customer_date,"
                 "order_estimated_delivery_date\n")


def _write(path, text):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_orders_csv_loads_with_columns_in_order(spark):
    d = tempfile.mkdtemp()
    p = _write(os.path.join(d, "orders.csv"), ORDERS_HEADER +
               "o1,c1,delivered,2018-01-01 10:00:00,2018-01-01 11:00:00,2018-01-02 10:00:00,"
               "2018-01-05 10:00:00,2018-01-10 00:00:00\n")
    df = read_csv_table(spark, p)
    assert df.columns == ORDERS_HEADER.strip().split(",")
    assert df.count() == 1


def test_missing_and_empty_inputs_raise(spark):
    d = tempfile.mkdtemp()
    with pytest.raises(MissingInputError):
        read_csv_table(spark, os.path.join(d, "nope.csv"))
    with pytest.raises(MissingInputError):
        read_table(spark, d, "nope")
    empty = _write(os.path.join(d, "empty.csv"), "")
    with pytest.raises(EmptyInputError):
        read_csv_table(spark, empty)


def test_null_tokens_zip_and_quoted_newline_by_name(spark):
    from pyspark.sql.types import LongType, StringType, StructField, StructType

    d = tempfile.mkdtemp()
    # Made-up review text with a quoted line break and a quote inside.
    p = _write(os.path.join(d, "c.csv"),
               'customer_state,customer_zip_code_prefix,note\n'
               'NA,01037,"line one\nline ""two"""\n')
    schema = StructType([StructField("customer_zip_code_prefix", LongType()),
                         StructField("customer_state", StringType())])
    rows = read_csv_table(spark, p, schema=schema, multiline=True).collect()
    assert len(rows) == 1
    assert rows[0]["customer_state"] is None
    assert rows[0]["customer_zip_code_prefix"] == 1037
    assert rows[0]["note"] == 'line one\nline "two"'


def test_extra_field_raises_at_action(spark):
    d = tempfile.mkdtemp()
    p = _write(os.path.join(d, "x.csv"), "a,b\n1,2\n3,4,5\n")
    with pytest.raises(Exception):
        read_csv_table(spark, p).collect()


def test_save_round_trip_keeps_blanks_and_line_breaks(spark):
    d = tempfile.mkdtemp()
    texts = ["x", "  y  ", "", None, "two\nlines", "\r\n", 'a "b"\n\n,c', '"', "end\r"]
    df = spark.createDataFrame(list(enumerate(texts)), "a bigint, b string").coalesce(2)
    out = os.path.join(d, "out")
    write_csv_table(df, out)
    back = read_written_csv(spark, out, df.schema)
    assert sorted(back.collect()) == df.collect()


def test_large_files_without_line_breaks_in_fields_are_split(spark):
    d = tempfile.mkdtemp()
    lines = "".join(f'{i},"a ""quoted"" text, {i}"\n' for i in range(20_000))
    plain = _write(os.path.join(d, "plain.csv"), "n,text\n" + lines)
    broken = _write(os.path.join(d, "broken.csv"), "n,text\n" + lines + '20000,"two\nlines"\n')
    assert (fields_span_lines(spark, plain), fields_span_lines(spark, broken)) == (False, True)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        assert read_csv_table(spark, plain).rdd.getNumPartitions() > 3
        assert read_csv_table(spark, plain).count() == 20_000
        assert read_csv_table(spark, broken).where("text = 'two\nlines'").count() == 1
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_save_into_missing_folder_raises(spark):
    d = tempfile.mkdtemp()
    df = spark.createDataFrame([(1,)], "a bigint")
    with pytest.raises(MissingOutputDirError):
        write_csv_table(df, os.path.join(d, "missing", "out"))


def test_order_loader_parses_the_five_times(spark):
    from parcelscope.sources.csv import load_order_tables

    d = tempfile.mkdtemp()
    o = _write(os.path.join(d, "orders.csv"), ORDERS_HEADER +
               "o1,c1,delivered,2018-01-01 10:00:00,2018-01-01 11:00:00,2018-01-02 10:00:00,"
               "2018-01-05 10:00:00,2018-01-10 00:00:00\n")
    i = _write(os.path.join(d, "items.csv"), "order_id,product_id,price\no1,p1,12.50\n")
    c = _write(os.path.join(d, "customers.csv"), "customer_id,customer_city\nc1,salvador\n")
    orders, items, customers = load_order_tables(spark, o, i, c)
    types = dict(orders.dtypes)
    assert [types[t] for t in orders.columns[3:]] == ["timestamp_ntz"] * 5
    assert items.first()["price"] == 12.5 and customers.columns == ["customer_id", "customer_city"]
    from parcelscope.plans.late_delivery import O

    row = O.with_time_features(O.with_late_label(orders)).first()
    assert row["is_late"] == 0 and row["purchase_weekday"] == 0 and row["purchase_hour"] == 10
    assert abs(row["promised_days"] - 8.541666666666666) < 1e-12
