"""Sources and sinks: raw feeds, CSV round trips and the warehouse table store."""

from starmart.sources.feeds import (
    clean_feed,
    read_csv,
    read_csv_export,
    read_export,
    read_landed_snapshots,
    read_table,
    snapshot_scan,
    table_path,
    write_csv,
)
from starmart.sources.warehouse import TableStore, create_warehouse_tables, deliver_to_database

__all__ = [
    "TableStore",
    "clean_feed",
    "create_warehouse_tables",
    "deliver_to_database",
    "read_csv",
    "read_csv_export",
    "read_export",
    "read_landed_snapshots",
    "read_table",
    "snapshot_scan",
    "table_path",
    "write_csv",
]
