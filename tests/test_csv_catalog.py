"""CSV exports imported as a typed catalogue, and types found without a contract."""

import os
import tempfile

import pytest

from parcelscope.catalog import CONTRACTS
from parcelscope.plans import late_delivery
from parcelscope.plans.csv_catalog import import_csv_catalog, read_csv_exports
from parcelscope.sources.csv import EmptyInputError, column_types, read_csv_inferred, write_csv_table
from parcelscope.sources.tables import MissingInputError, read_table

# Made-up rows; tables that are not named hold only their header.
ROWS = {
    "shop_orders": "o1,c1,delivered,2018-01-01 10:00:00,2018-01-01 11:00:00,2018-01-02 10:00:00,"
                   "2018-01-12 10:00:00,2018-01-10 00:00:00\n",
    "customers": 'c1,u1,01037,"são\n paulo, ""centro""",NA\n',
    "order_items": "o1,1,p1,s1,2018-01-03 00:00:00,12.50,1e1\n",
}


def _exports(**changed) -> str:
    folder = tempfile.mkdtemp()
    for name, contract in CONTRACTS.items():
        text = changed.get(name, ",".join(contract.names) + "\n" + ROWS.get(name, ""))
        if text is not None:
            with open(os.path.join(folder, f"{name}.csv"), "w", encoding="utf-8") as out:
                out.write(text)
    return folder


def test_analyses_run_on_the_imported_catalogue(spark):
    out = os.path.join(tempfile.mkdtemp(), "catalogue")
    columns = {(r["table_name"], r["column_name"]): r for r in import_csv_catalog(spark, _exports(), out).collect()}
    assert read_table(spark, out, "customers").first()[2:] == (1037, 'são\n paulo, "centro"', None)
    price = columns["order_items", "price"]
    assert (price["data_type"], price["rows"], price["characters"], price["total"]) == ("double", 1, None, 12.5)
    assert columns["order_items", "freight_value"]["total"] == 10.0
    assert columns["customers", "customer_state"]["nulls"] == 1
    assert columns["sellers", "seller_city"]["characters"] == 0
    assert [tuple(r) for r in late_delivery.late_rate_by_month(spark, out).collect()] == [(1, 1, 1, 100.0)]


@pytest.mark.parametrize("text, error", [
    (None, MissingInputError),
    ("", EmptyInputError),
    ("order_id,price\no1,1.5\n", EmptyInputError),
    (",".join(CONTRACTS["order_items"].names) + "\n" + ROWS["order_items"].strip() + ",extra\n", Exception),
    (",".join(CONTRACTS["order_items"].names) + "\no1,1,p1,s1,2018-01-03 00:00:00,cheap,1\n", Exception),
    (",".join(CONTRACTS["order_items"].names) + "\no1,1.5,p1,s1,2018-01-03 00:00:00,1,1\n", Exception),
])
def test_malformed_exports_fail(spark, text, error):
    with pytest.raises(error):
        import_csv_catalog(spark, _exports(order_items=text), os.path.join(tempfile.mkdtemp(), "catalogue"))


def test_a_failed_import_can_be_repeated(spark):
    out = os.path.join(tempfile.mkdtemp(), "catalogue")
    with pytest.raises(MissingInputError):
        import_csv_catalog(spark, _exports(sellers=None), out)
    assert not os.path.exists(out)
    import_csv_catalog(spark, _exports(), out)
    with pytest.raises(FileExistsError):
        import_csv_catalog(spark, _exports(), out)


def test_exports_read_without_contracts_equal_the_tables(spark, sf0001):
    folder = tempfile.mkdtemp()
    names = ("order_reviews", "products", "sellers")
    for name in names:
        write_csv_table(read_table(spark, sf0001, name), f"{folder}/{name}.csv")
    tables, types = read_csv_exports(spark, folder, names)
    assert types.count() == sum(len(x.columns) for x in tables.values())
    for name in names:
        given = read_table(spark, sf0001, name)
        assert tables[name].columns == given.columns
        # Whole numbers that are sometimes missing are read as decimal numbers.
        assert tables[name].exceptAll(given).isEmpty() and given.exceptAll(tables[name]).isEmpty()


def test_types_follow_all_values(spark):
    rows = [("007", "1", "1", "9223372036854775808", None, " 1"), ("-5", "2.5e-3", None, "1", None, "1"),
            ("+1", ".5", "3", "1", None, "1")]
    found = column_types(spark.createDataFrame(rows, "a string, b string, c string, d string, e string, f string"))
    assert [tuple(r) for r in found.collect()] == [
        ("a", 0, "bigint", 0), ("b", 1, "double", 0), ("c", 2, "double", 1), ("d", 3, "double", 0),
        ("e", 4, "double", 3), ("f", 5, "string", 0)]


def test_a_csv_is_read_with_the_types_found(spark):
    path = os.path.join(tempfile.mkdtemp(), "x.csv")
    with open(path, "w", encoding="utf-8") as out:
        out.write("n,x,when\n1,2,2018-01-01\n2,NaN,\n")
    frame = read_csv_inferred(spark, path)
    assert frame.dtypes == [("n", "bigint"), ("x", "double"), ("when", "string")]
    assert [tuple(r) for r in frame.collect()] == [(1, 2.0, "2018-01-01"), (2, None, None)]
