"""Reading raw tables and writing result tables."""

from tablecraft.sources.tables import from_rows, read_csv, read_export, read_table
from tablecraft.sources.sinks import append_rows, stage, write_table

__all__ = ["from_rows", "read_csv", "read_export", "read_table", "append_rows", "stage", "write_table"]
