"""Declared table schemas, readers and sinks."""

from martlake.sources.files import (create_table_as, csv_scan, csv_sink, data_file_bytes,
                                    parquet_sink, partitioned_write, store_report, table_append,
                                    table_replace)
from martlake.sources.tables import (RAW_SCHEMAS, REQUIRED_COLUMNS, SHOP_TABLES, read_stream_table,
                                     read_table, read_tables, schema_of, table_path)

__all__ = [
    "RAW_SCHEMAS", "REQUIRED_COLUMNS", "SHOP_TABLES", "create_table_as", "csv_scan", "csv_sink",
    "data_file_bytes", "parquet_sink", "partitioned_write", "read_stream_table",
    "read_table", "read_tables", "schema_of", "store_report", "table_append", "table_path",
    "table_replace",
]
