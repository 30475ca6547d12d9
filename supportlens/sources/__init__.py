"""Table schemas, loading, CSV interchange and publishing of named tables."""

from .schemas import PRIMARY_KEYS, TABLE_NAMES, schema_of, timestamp_columns
from .tables import Tables, load_tables, new_work_dir, shared_dir, tables_from_frames

__all__ = [
    "PRIMARY_KEYS",
    "TABLE_NAMES",
    "Tables",
    "load_tables",
    "new_work_dir",
    "schema_of",
    "shared_dir",
    "tables_from_frames",
    "timestamp_columns",
]
