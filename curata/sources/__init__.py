"""Sources and sinks: landed tables, record exports, control sheets, site files
and dated snapshots."""

from curata.sources.sinks import is_complete, path_exists, publish, write_and_read, write_table
from curata.sources.tables import Tables, read_table

__all__ = ["Tables", "read_table", "is_complete", "path_exists", "publish", "write_and_read", "write_table"]
