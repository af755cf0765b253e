"""Sources: typed reads of the raw tables, with an opt-in empty fallback."""

from rxfield.sources.jdbc import read_jdbc_table
from rxfield.sources.tables import (
    SalesTables,
    ScanLog,
    read_table,
    read_with_position,
    scan_or_empty,
    table_path,
    table_shapes,
)

__all__ = [
    "SalesTables",
    "ScanLog",
    "read_jdbc_table",
    "read_table",
    "read_with_position",
    "scan_or_empty",
    "table_path",
    "table_shapes",
]
