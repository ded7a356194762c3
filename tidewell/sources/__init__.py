"""Readers for raw landing tables and CSV seeds, and Parquet table storage."""

from tidewell.sources.readers import load_csv_seed, read_raw, scan_source
from tidewell.sources.schemas import RAW_SCHEMAS, raw_columns
from tidewell.sources.tables import (
    TableStore,
    materialize_view,
    read_table,
    replace_partitions,
    work_root,
    write_table,
)

__all__ = [
    "RAW_SCHEMAS",
    "TableStore",
    "load_csv_seed",
    "materialize_view",
    "raw_columns",
    "read_raw",
    "read_table",
    "replace_partitions",
    "scan_source",
    "work_root",
    "write_table",
]
