"""DataFrame-to-DataFrame operators."""

from crmlake.operators.columns import (
    INGESTION_COLUMNS,
    clean_table,
    convert_types,
    drop_ingestion_columns,
    rename_columns,
)
from crmlake.operators.latest import dedupe_by_key, latest_per_key, newest_first
from crmlake.operators.lookup import attach

__all__ = [
    "INGESTION_COLUMNS",
    "attach",
    "clean_table",
    "convert_types",
    "dedupe_by_key",
    "drop_ingestion_columns",
    "latest_per_key",
    "newest_first",
    "rename_columns",
]
