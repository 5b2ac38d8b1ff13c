"""Readers and writers: Parquet tables, CSV files and exported CSV text lines."""

from storelens.sources.tables import load_table
from storelens.sources.files import (
    read_csv_inferred,
    read_csv_typed,
    write_delimited,
    write_parquet_gzip,
)

__all__ = [
    "load_table",
    "read_csv_inferred",
    "read_csv_typed",
    "write_delimited",
    "write_parquet_gzip",
]
