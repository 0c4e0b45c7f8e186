"""Sources and sinks: extraction SQL, catalog tables, staging under the checkpoint folder."""

from factloom.sources.tables import (
    SchemaMismatch,
    Staging,
    TableNotFound,
    append_rows,
    checkpoint_root,
    extract,
    overwrite_table,
    read_parquet,
    read_source_tables,
    read_table,
    staging,
    table_exists,
)

__all__ = [
    "SchemaMismatch",
    "Staging",
    "TableNotFound",
    "append_rows",
    "checkpoint_root",
    "extract",
    "overwrite_table",
    "read_parquet",
    "read_source_tables",
    "read_table",
    "staging",
    "table_exists",
]
