"""Reading source tables and writing results."""

from recordfuse.sources.files import (
    CSVDialect,
    COMMA,
    SEMICOLON,
    read_delimited,
    read_table,
    write_csv,
)
from recordfuse.sources.schema import MissingColumnsError, require_columns, schema_report

__all__ = [
    "CSVDialect",
    "COMMA",
    "SEMICOLON",
    "read_delimited",
    "read_table",
    "write_csv",
    "MissingColumnsError",
    "require_columns",
    "schema_report",
]
