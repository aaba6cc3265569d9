"""Sinks: delimited files, keyed table loads and Darwin Core archives."""
from .table import JdbcTable, LoadReport, ParquetTable, conform_to_table, copy_table, insert_if_absent

__all__ = [
    
    
     "JdbcTable", "LoadReport", "ParquetTable", "conform_to_table", "copy_table", "insert_if_absent",
]
