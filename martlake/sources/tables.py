"""Declared schemas of the raw tables and readers for them.

Every table is one Parquet dataset ``<data_dir>/<name>.parquet``.  Reading with
the declared schema keeps types stable across files and lets Parquet prune
columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

RAW_SCHEMAS = {
    "shoppers": "customer_id BIGINT, customer_name STRING, email STRING, city STRING, "
                "signup_date STRING",
    "products": "product_id BIGINT, product_name STRING, category STRING",
    "purchases": "order_id BIGINT, customer_id BIGINT, product_id BIGINT, quantity INT, "
                 "unit_price DECIMAL(10,2), order_date STRING, payment_status STRING",
    "web_events": "event_id BIGINT, customer_id BIGINT, event_timestamp STRING, page_url STRING, "
                  "device_type STRING",
    "order_feed": "seq BIGINT, order_id BIGINT, order_date STRING, amount DOUBLE",
    "order_events": "order_id BIGINT, amount DOUBLE, timestamp TIMESTAMP_NTZ",
    "web_arrivals": "event_id BIGINT, arrived_at TIMESTAMP_NTZ",
    "order_arrivals": "order_id BIGINT, event_time TIMESTAMP_NTZ, arrived_at TIMESTAMP_NTZ",
    "titles": "show_id BIGINT, type STRING, title STRING, director STRING, cast STRING, "
              "date_added STRING, release_year INT, rating STRING, duration STRING, "
              "listed_in STRING, description STRING",
    "zip_areas": "zipcode STRING, city STRING",
}

# Columns each shop job relies on; extra columns are allowed.
REQUIRED_COLUMNS = {
    "shoppers": ["customer_id", "customer_name", "email", "city", "signup_date"],
    "purchases": ["order_id", "customer_id", "product_id", "quantity", "unit_price", "order_date",
                  "payment_status"],
    "products": ["product_id", "product_name", "category"],
    "web_events": ["event_id", "customer_id", "event_timestamp", "page_url", "device_type"],
}

SHOP_TABLES = ("shoppers", "purchases", "products", "web_events")


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(RAW_SCHEMAS[name])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, declared: bool = True) -> DataFrame:
    """Read one table; with ``declared`` the known schema is applied instead of the file's."""
    reader = spark.read
    if declared and name in RAW_SCHEMAS:
        reader = reader.schema(schema_of(name))
    return reader.parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, names=SHOP_TABLES) -> dict[str, DataFrame]:
    """Read several tables, failing before anything is computed if any is missing."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path
    conf = spark._jsc.hadoopConfiguration()
    missing = []
    for name in names:
        p = jvm_path(table_path(data_dir, name))
        if not p.getFileSystem(conf).exists(p):
            missing.append(table_path(data_dir, name))
    if missing:
        raise FileNotFoundError(f"missing input tables: {', '.join(missing)}")
    return {name: read_table(spark, data_dir, name) for name in names}


def read_stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table's Parquet files as a file stream with the declared schema.

    A file stream watches a folder.  A table stored as a folder of part files is that
    folder; a table of one file is picked out of ``data_dir`` by name.  New files landing
    later are read as new micro-batches.
    """
    reader = spark.readStream.schema(schema_of(name))
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return reader.parquet(table_path(data_dir, name))
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
