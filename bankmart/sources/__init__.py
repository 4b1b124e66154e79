"""Readers and writers for raw deliveries and star tables (Parquet and CSV)."""
from bankmart.sources.raw import RawTables, load_raw, load_raw_csv, read_raw_table, table_path

__all__ = [
    "RawTables", "load_raw", "load_raw_csv", "read_raw_table", "table_path",
]
