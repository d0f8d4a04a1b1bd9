"""Reading and writing tables: raw tables, CSV staging, raw ingestion and the summary store."""

from encore.sources.catalog import read_table, scan_table, table_path
from encore.sources.stage import read_stage, write_stage
from encore.sources.workspace import fresh_dir, shared_dir

__all__ = ["read_table", "scan_table", "table_path", "read_stage", "write_stage", "fresh_dir", "shared_dir"]
