"""Scans of the raw inputs and sinks for the outputs."""

from basketry.sources.schemas import RAW_SCHEMAS, TXN_COLUMNS
from basketry.sources.storage import (
    EmptyOutput,
    PathExists,
    read_back,
    replace_table,
    replaced_versions,
    restore,
    snapshot,
    work_dir,
    write_checked,
    write_partitioned,
)
from basketry.sources.tables import (
    RetailTables,
    SchemaMismatch,
    load_tables,
    read_table,
    read_txn_lines,
    table_path,
    table_readable,
)

__all__ = [
    "EmptyOutput",
    "PathExists",
    "RAW_SCHEMAS",
    "RetailTables",
    "SchemaMismatch",
    "TXN_COLUMNS",
    "load_tables",
    "read_back",
    "read_table",
    "read_txn_lines",
    "replace_table",
    "replaced_versions",
    "restore",
    "snapshot",
    "table_path",
    "table_readable",
    "work_dir",
    "write_checked",
    "write_partitioned",
]
