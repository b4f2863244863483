"""Readers and writers: Parquet tables, headed CSV extracts, raw export lines."""

from orderlens.sources.tables import TableSource, read_table
from orderlens.sources.csv import read_csv_table, write_csv_table
from orderlens.sources.exports import parse_export_lines

__all__ = [
    "TableSource",
    "read_table",
    "read_csv_table",
    "write_csv_table",
    "parse_export_lines",
]
