"""Sources and sinks: catalogue files, catalog tables and export text."""

from trackstats.sources.files import (
    read_csv,
    read_json_lines,
    read_raw_export_csv,
    register_csv_table,
    store_table,
    query_view,
    write_csv,
    write_json_lines,
)

__all__ = [
    "query_view",
    "read_csv",
    "read_json_lines",
    "read_raw_export_csv",
    "register_csv_table",
    "store_table",
    "write_csv",
    "write_json_lines",
]
