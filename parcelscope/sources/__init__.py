"""Readers and writers for the marketplace tables."""

from parcelscope.sources.tables import (
    CATALOG_TABLES, MissingInputError, read_catalog, read_table, require_rows, table_path)
from parcelscope.sources.csv import EmptyInputError, read_csv_table, write_csv_table

__all__ = [
    "CATALOG_TABLES", "EmptyInputError", "MissingInputError", "read_catalog", "read_csv_table",
    "read_table", "require_rows", "table_path", "write_csv_table",
]
