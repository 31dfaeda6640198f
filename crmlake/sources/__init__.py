"""Sources and sinks: raw extract histories in, published Parquet tables out."""

from crmlake.sources.tables import (
    publish,
    read_catalog_table,
    read_history,
    read_published,
    read_raw,
    refuse_input_destination,
    table_path,
)

__all__ = [
    "publish",
    "read_catalog_table",
    "read_history",
    "read_published",
    "read_raw",
    "refuse_input_destination",
    "table_path",
]
