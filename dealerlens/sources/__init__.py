"""Table schemas, readers, ingest jobs and writers."""

from dealerlens.sources.schemas import SCHEMAS, TABLE_NAMES
from dealerlens.sources.tables import DealerTables, load_tables, scan_table

__all__ = ["SCHEMAS", "TABLE_NAMES", "DealerTables", "load_tables", "scan_table"]
