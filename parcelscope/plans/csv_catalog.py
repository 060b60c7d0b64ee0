"""Raw CSV exports: import into a typed Parquet catalogue, and types without a contract."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.catalog import CONTRACTS
from parcelscope.operators.frames import stored
from parcelscope.settings import exists, rename
from parcelscope.sources.csv import (
    EmptyInputError, column_types, read_csv_table, typed_columns)
from parcelscope.sources.tables import read_table, table_path


def import_csv_catalog(spark: SparkSession, csv_dir: str, out_dir: str) -> DataFrame:
    """Import ``<csv_dir>/<table>.csv`` of every contract as ``<out_dir>/<table>.parquet``.

    The result is a catalogue folder that every job of the library reads. Columns get the
    types of the table's contract; times stay text, as the exports hold them. A missing
    file, a file without a header, a missing column, a row whose fields don't fit the header
    and a value that doesn't fit its column's type all fail the import. All tables are
    written beside ``out_dir`` first, so a failed import leaves no catalogue and can be repeated;
    an ``out_dir`` that exists already is refused. Returns :func:`catalog_columns` of what was written.
    """
    out_dir = out_dir.rstrip("/")
    if exists(spark, out_dir):
        raise FileExistsError(f"{out_dir} exists already")
    staged = f"{out_dir}.import-{uuid.uuid4().hex[:12]}"
    for name, contract in CONTRACTS.items():
        types = {field.name: field.dtype for field in contract.fields}
        path = f"{csv_dir.rstrip('/')}/{name}.csv"
        text = read_csv_table(spark, path)
        if missing := [column for column in types if column not in text.columns]:
            raise EmptyInputError(f"{path} lacks header columns {missing}")
        typed_columns(text, types).write.parquet(table_path(staged, name))
    rename(spark, staged, out_dir)
    return catalog_columns(spark, out_dir)


def catalog_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per table and column: type, rows, nulls, characters of text and sum of numbers."""
    return reduce(DataFrame.unionByName, [
        _column_totals(name, read_table(spark, base_dir, name)) for name in CONTRACTS])


def _column_totals(table: str, frame: DataFrame) -> DataFrame:
    def totals(column: str, data_type: str):
        text = data_type == "string"
        value = F.col(column)
        return F.struct(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(data_type).alias("data_type"),
            F.count(F.lit(1)).alias("rows"), F.count_if(value.isNull()).alias("nulls"),
            (F.coalesce(F.sum(F.length(value)), F.lit(0)) if text else F.lit(None)).cast("bigint").alias("characters"),
            (F.lit(None) if text else F.coalesce(F.sum(value.cast("double")), F.lit(0.0))).cast("double").alias("total"))

    return frame.agg(F.array(*[totals(*column) for column in frame.dtypes]).alias("columns")).select(F.inline("columns"))


def read_csv_exports(spark: SparkSession, csv_dir: str, names=tuple(CONTRACTS)) -> tuple[dict[str, DataFrame], DataFrame]:
    """Read ``<csv_dir>/<name>.csv`` without contracts: the tables with the types found from
    all their values, and one row ``(table_name, column_name, position, data_type, nulls)`` for
    each column."""
    text = {name: read_csv_table(spark, f"{csv_dir.rstrip('/')}/{name}.csv") for name in names}
    found = stored(reduce(DataFrame.unionByName, [
        column_types(frame).select(F.lit(name).alias("table_name"), "column_name", "position", "data_type", "nulls")
        for name, frame in text.items()]), "csv_types")
    types: dict[str, dict[str, str]] = {name: {} for name in names}
    for row in found.collect():
        types[row["table_name"]][row["column_name"]] = row["data_type"]
    return {name: typed_columns(frame, types[name]) for name, frame in text.items()}, found
