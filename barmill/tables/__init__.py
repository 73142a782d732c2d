"""Tables with atomic writes, backed by Parquet or a relational database."""

from barmill.tables.base import KeyViolation, Mark, Store, Table
from barmill.tables.parquet import ParquetTable, Warehouse

__all__ = [
    "KeyViolation",
    "Mark",
    "ParquetTable",
    "Store",
    "Table",
    "Warehouse",
]
