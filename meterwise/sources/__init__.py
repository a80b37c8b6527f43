"""Sources: the warehouse tables, read with declared types, and a staged columnar snapshot."""

from meterwise.sources.warehouse import (
    SchemaMismatch,
    conform,
    load_tables,
    read_jdbc_table,
    read_table,
)

__all__ = [
    "SchemaMismatch", "conform", "load_tables", "read_jdbc_table", "read_table",
]
