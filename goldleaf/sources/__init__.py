"""Sources and sinks: landed files, SQL over views and named tables."""

from goldleaf.sources.catalog import TableStore
from goldleaf.sources.files import read_csv, read_parquet_table, sql_query
from goldleaf.sources.storage import (
    new_run_location,
    storage_root,
    unique_table_name,
)

__all__ = [
    "TableStore", "read_csv", "read_parquet_table", "sql_query",
    "new_run_location", "storage_root", "unique_table_name",
]
