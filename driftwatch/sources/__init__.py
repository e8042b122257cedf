"""Declared schemas, readers and writers."""

from driftwatch.sources.sinks import write_and_read, write_table
from driftwatch.sources.tables import (
    CATEGORICAL_COLUMNS, NUMERIC_FEATURES, SCHEMAS, read_path, read_table,
    require_columns, table_path)

__all__ = ["CATEGORICAL_COLUMNS", "NUMERIC_FEATURES", "SCHEMAS", "read_path", "read_table",
           "require_columns", "table_path", "write_and_read", "write_table"]
