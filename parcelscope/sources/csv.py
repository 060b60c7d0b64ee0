"""Headed CSV input and output, with the null tokens and checks of the source exports."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcelscope.settings import parent_exists
from parcelscope.sources.tables import MissingInputError

# Text that dataframe tools read as missing by default; the raw exports rely on it.
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Text that counts as a number; blanks around it make it text.
NUMBER_PATTERNS = {
    "bigint": r"^[+-]?[0-9]+\z",
    "double": r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z",
}

CSV_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


class EmptyInputError(ValueError):
    """An input file is empty or has no header line."""


class MissingOutputDirError(OSError):
    """The folder that should hold an output does not exist."""


# What an empty text in quotes is read as, to tell it from a missing value.
_EMPTY = "\ue000empty"


def fields_span_lines(spark: SparkSession, path: str) -> bool:
    """Whether some field of a CSV file or folder may hold a line break.

    The line on which such a field opens has an odd number of quotes, while escaped quotes
    come in pairs. Many tasks look for one; a file without any can be split among tasks,
    any other is read whole by one task. A stray quote counts as a line break.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def read_csv_table(spark: SparkSession, path: str, schema: StructType | None = None,
                   multiline: bool | None = None) -> DataFrame:
    """Read a headed CSV by column name.

    Every column is read as text, the null tokens become null, and when ``schema`` is
    given each of its columns present in the file is cast by *name* (Spark would bind a
    read schema by position).  A missing path, an empty file or a file without a header
    line raises.  ``multiline`` allows quoted line breaks; such files cannot be split among
    tasks, so by default they are looked for first (:func:`fields_span_lines`).
    """
    if multiline is None:
        multiline = _existing(path, lambda: fields_span_lines(spark, path))
    reader = (spark.read.option("header", True).option("escape", '"')
              .option("multiLine", multiline).option("mode", "FAILFAST")
              .option("inferSchema", False))
    raw = _existing(path, lambda: reader.csv(path))
    if not raw.columns:
        raise EmptyInputError(f"{path} has no header line")
    cleaned = raw.select([
        F.when(F.col(f"`{c}`").isin(list(NULL_TOKENS)), F.lit(None)).otherwise(F.col(f"`{c}`")).alias(c)
        for c in raw.columns
    ])
    if schema is None:
        return cleaned
    typed = []
    for c in cleaned.columns:
        field = schema[c] if c in schema.fieldNames() else None
        typed.append(F.col(f"`{c}`").try_cast(field.dataType).alias(c) if field else F.col(f"`{c}`"))
    return cleaned.select(typed)


def _existing(path: str, read):
    """What ``read()`` returns; a missing ``path`` raises :class:`MissingInputError`."""
    try:
        return read()
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            raise MissingInputError(path) from exc
        raise


def _number(value: Column, data_type: str) -> Column:
    """The value as ``bigint`` or ``double``; null where the text is no such number."""
    return F.when(value.rlike(NUMBER_PATTERNS[data_type]), value.try_cast(data_type))


def typed_columns(text: DataFrame, types: dict[str, str]) -> DataFrame:
    """``text`` with the columns of ``types`` in their type (``string``, ``long`` or
    ``double``); reading a value that doesn't fit its column's type fails."""
    def typed(column: str) -> Column:
        value = F.col(f"`{column}`")
        data_type = {"long": "bigint"}.get(types.get(column, "string"), types.get(column, "string"))
        if data_type == "string":
            return value
        number = _number(value, data_type)
        wrong = F.concat(F.lit(f"column {column} holds no {data_type}: "), value)
        return F.when(value.isNotNull() & number.isNull(), F.raise_error(wrong).cast(data_type)).otherwise(number).alias(column)

    return text.select([typed(column) for column in text.columns])


def column_types(text: DataFrame) -> DataFrame:
    """Per column of a table of text: ``column_name, position, data_type, nulls``.

    ``bigint`` if no value is null and all are whole numbers of 64 bits, else ``double`` if
    all values are decimal numbers or there are none, else ``string``. One pass over all rows.
    """
    def found(position: int, column: str) -> Column:
        value = F.col(f"`{column}`")
        nulls = F.count_if(value.isNull())
        all_are = lambda kind: F.count_if(value.isNotNull() & _number(value, kind).isNull()) == 0
        return F.struct(F.lit(column).alias("column_name"), F.lit(position).alias("position"),
                        F.when((nulls == 0) & all_are("bigint"), "bigint").when(all_are("double"), "double")
                        .otherwise("string").alias("data_type"), nulls.alias("nulls"))

    return text.agg(F.array(*[found(*column) for column in enumerate(text.columns)]).alias("columns")).select(
        F.inline("columns"))


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed CSV without a contract, with the types that :func:`column_types` finds."""
    text = read_csv_table(spark, path)
    return typed_columns(text, {row["column_name"]: row["data_type"] for row in column_types(text).collect()})


def write_csv_table(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as headed CSV into the folder ``path``, replacing earlier output.

    The parent folder must exist.  Blanks at either end of a value are kept, quotes
    are escaped by doubling and zone-less timestamps use ``yyyy-MM-dd HH:mm:ss``.
    ``single_file`` is meant for small summaries only.
    """
    if not parent_exists(df.sparkSession, path):
        raise MissingOutputDirError(f"the folder that should hold {path} does not exist")
    out = df.coalesce(1) if single_file else df
    (out.write.mode("overwrite").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampNTZFormat", CSV_TIME_FORMAT).option("timestampFormat", CSV_TIME_FORMAT)
     .csv(path))


def read_written_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read back CSV written by :func:`write_csv_table` with its known schema.

    Unlike :func:`read_csv_table` no null tokens apply: the writer leaves nulls empty
    and quotes empty strings, so both come back as they were, and so do line breaks.
    """
    read = (spark.read.schema(schema).option("header", True).option("escape", '"')
            .option("timestampNTZFormat", CSV_TIME_FORMAT).option("mode", "FAILFAST")
            .option("emptyValue", _EMPTY).option("multiLine", fields_span_lines(spark, path)).csv(path))
    return read.select([F.when(F.col(f"`{name}`") == _EMPTY, "").otherwise(F.col(f"`{name}`")).alias(name)
                        if kind == "string" else F.col(f"`{name}`") for name, kind in read.dtypes])


ORDER_TIME_COLUMNS = ("order_purchase_timestamp", "order_approved_at",
                      "order_delivered_carrier_date", "order_delivered_customer_date",
                      "order_estimated_delivery_date")


def _require_header(df: DataFrame, path: str, required=()) -> DataFrame:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise EmptyInputError(f"{path} lacks header columns {missing}")
    return df


def load_order_tables(spark: SparkSession, orders_path: str, items_path: str,
                      customers_path: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Load orders (five times parsed), items and customers (typed) from headed CSV.

    Each path must exist and have a header line; partial tables are accepted (only
    the columns present are read).  Unparseable times become null; a price or another
    number that is none fails when it is read.
    """
    from parcelscope.catalog import CONTRACTS
    from parcelscope.functions.times import parse_time

    def typed(frame: DataFrame, table: str) -> DataFrame:
        return typed_columns(frame, {field.name: field.dtype for field in CONTRACTS[table].fields})

    orders = read_csv_table(spark, orders_path)
    items = typed(read_csv_table(spark, items_path), "order_items")
    customers = typed(read_csv_table(spark, customers_path), "customers")
    _require_header(orders, orders_path, ("order_id",))
    orders = orders.select([parse_time(c).alias(c) if c in ORDER_TIME_COLUMNS else F.col(c)
                            for c in orders.columns])
    return orders, items, customers


def read_csv_catalog(spark: SparkSession, csv_dir: str, names) -> dict[str, DataFrame]:
    """Raw text layer: ``<csv_dir>/<name>.csv`` for each table, every column as text."""
    return {n: read_csv_table(spark, f"{csv_dir.rstrip('/')}/{n}.csv") for n in names}
