"""Readers: delimited exports, Darwin Core archives and columnar tables."""

from .archive import read_archive, with_extension_counts
from .csv import dense_positions, java_encoding, read_delimited
from .tables import Tables, read_table, table_path

__all__ = [
    "dense_positions", "java_encoding", "read_archive", "read_delimited", "Tables", "read_table", "table_path",
    "with_extension_counts",
]
