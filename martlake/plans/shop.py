"""Batch jobs over the four shop tables: validate, clean, stage, export, model.

Every job reads its inputs with declared schemas, checks required columns
before any row is read, and writes with replace semantics so a rerun gives the
same stored result.  Counts are taken with one aggregate per table and combined
as scalar subqueries, never collected row by row.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.functions import date_key, line_revenue, month_key
from martlake.operators import clickstream, quality
from martlake.sources import REQUIRED_COLUMNS, csv_scan, csv_sink, data_file_bytes, parquet_sink, partitioned_write, table_append
from martlake.sources.tables import SHOP_TABLES, read_table, read_tables, schema_of, table_path

CLEANERS = {
    "shoppers": quality.clean_shoppers,
    "purchases": quality.clean_purchases,
    "products": quality.clean_products,
    "web_events": quality.clean_web_events,
}


def _count(df: DataFrame):
    return df.select(F.count(F.lit(1))).scalar()


def check_required_columns(tables: dict[str, DataFrame], required=REQUIRED_COLUMNS) -> None:
    """Raise before any row is read if a table lacks a column its jobs need."""
    for name, cols in required.items():
        if name in tables:
            quality.require_columns(tables[name], cols, name)


def read_validated(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, after checking the columns that its files really have."""
    check_required_columns({name: read_table(spark, data_dir, name, declared=False)})
    return read_table(spark, data_dir, name)


def ingest_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the four shop tables and report read counts, duplicate-email and invalid rows.

    Fails (returning nothing) if a table is missing or shoppers lacks a required column.
    """
    tables = read_tables(spark, data_dir, SHOP_TABLES)
    tables["shoppers"] = read_validated(spark, data_dir, "shoppers")
    return validation_counts(tables)


def validation_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row: rows of each shop table, accounts that share an email and invalid order lines."""
    shoppers, purchases = tables["shoppers"], tables["purchases"]
    return shoppers.sparkSession.range(1).select(
        _count(shoppers).alias("shoppers_read"),
        _count(purchases).alias("purchases_read"),
        _count(tables["products"]).alias("products_read"),
        _count(tables["web_events"]).alias("web_events_read"),
        _count(quality.duplicate_rows(shoppers, ["email"])).alias("duplicate_email_rows"),
        _count(quality.invalid_orders(purchases)).alias("invalid_order_rows"),
    )


def quality_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per (table_name, stage): read, duplicate_email, invalid and kept."""
    spark = next(iter(tables.values())).sparkSession
    parts = []
    for name in SHOP_TABLES:
        parts.append((name, "read", tables[name]))
        if name == "shoppers":
            parts.append((name, "duplicate_email", quality.duplicate_rows(tables[name], ["email"])))
        if name == "purchases":
            parts.append((name, "invalid", quality.invalid_orders(tables[name])))
        parts.append((name, "kept", CLEANERS[name](tables[name])))
    return spark.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(t).alias("table_name"), F.lit(s).alias("stage"), _count(df).alias("row_count"))
        for t, s, df in parts])))


def clean_tables(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Clean each shop table, replace its stored copy under ``out_dir`` and report rows in and out."""
    rows = []
    for name in SHOP_TABLES:
        path = f"{out_dir.rstrip('/')}/{name}"
        parquet_sink(CLEANERS[name](tables[name]), path)
        stored = spark.read.parquet(path)
        rows.append(F.struct(F.lit(name).alias("table_name"), _count(tables[name]).alias("rows_in"),
                             _count(stored).alias("rows_out")))
    return spark.range(1).select(F.inline(F.array(*rows)))


def wait_for_input(spark: SparkSession, path: str, poke_seconds: float = 60, timeout_seconds: float = 600) -> None:
    """Block until ``path`` exists, polling like a file sensor; raise after the timeout."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    deadline = time.monotonic() + timeout_seconds
    while not fs.exists(jpath):
        if time.monotonic() >= deadline:
            raise TimeoutError(f"input did not arrive: {path}")
        time.sleep(poke_seconds)


def staging_load(spark: SparkSession, data_dir: str, out_path: str, poke_seconds: float = 60,
                 timeout_seconds: float = 600) -> tuple[DataFrame, dict]:
    """Daily staging load of order lines.

    Waits for the input, counts the extracted rows, fails if ``customer_id`` is
    absent, then replaces the staging table with rows that have an order id and
    a customer, each distinct row once.  Values are not converted.
    """
    source = table_path(data_dir, "purchases")
    wait_for_input(spark, source, poke_seconds, timeout_seconds)
    raw = spark.read.parquet(source)
    quality.require_columns(raw, ["customer_id"], "purchases")
    raw = raw.select(*[f.name for f in schema_of("purchases").fields])
    report = {"extracted_rows": raw.select(F.count(F.lit(1))).first()[0]}
    staged = raw.dropna(subset=["order_id", "customer_id"]).distinct()
    parquet_sink(staged, out_path)
    return spark.read.parquet(out_path), report


def sales_fact(purchases: DataFrame) -> DataFrame:
    """Cleaned order lines with the key of their date, and the date itself."""
    return (quality.clean_purchases(purchases)
            .select("order_id", "customer_id", "product_id", date_key("order_date").alias("date_key"),
                    "quantity", "unit_price", line_revenue().cast("decimal(38,2)").alias("revenue"),
                    "payment_status", "order_date"))


def date_dimension(fact: DataFrame) -> DataFrame:
    """One row for each date of a sales fact."""
    return (fact.where(F.col("order_date").isNotNull()).select("date_key", F.col("order_date").alias("date"))
            .distinct()
            .select("date_key", "date", F.year("date").alias("year"), F.month("date").alias("month"),
                    F.dayofmonth("date").alias("day")))


def star_schema(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> dict[str, DataFrame]:
    """Sales fact with customer, product and date dimensions, written as Parquet folders."""
    base = out_dir.rstrip("/")
    fact = sales_fact(tables["purchases"])
    outputs = {
        "fact_sales": fact.drop("order_date"),
        "dim_customer": quality.clean_shoppers(tables["shoppers"]),
        "dim_product": quality.clean_products(tables["products"]),
        "dim_date": date_dimension(fact),
    }
    for name, df in outputs.items():
        parquet_sink(df, f"{base}/{name}")
    return {name: spark.read.parquet(f"{base}/{name}") for name in outputs}


def export_web_events_by_day_device(spark: SparkSession, events: DataFrame, path: str) -> DataFrame:
    """Clean events written as Parquet partitioned by event_date and device; returns the read-back.

    A partition folder cannot tell an empty device from a missing one, so the files keep
    ``device_type`` as it is and the folders take their names from a copy.
    """
    clean = quality.clean_web_events(events).withColumns(
        {"event_date": F.to_date("event_timestamp"), "device": F.col("device_type")})
    partitioned_write(clean, path, ["event_date", "device"])
    schema = "event_id BIGINT, customer_id BIGINT, event_timestamp TIMESTAMP_NTZ, page_url STRING, " \
             "device_type STRING, event_date DATE, device STRING"
    return spark.read.schema(schema).parquet(path).select(
        "event_id", "customer_id", "event_timestamp", "page_url", "device_type", "event_date")


def export_purchases_by_month(spark: SparkSession, purchases: DataFrame, path: str) -> DataFrame:
    """Clean order lines written as Parquet partitioned by sales_month; returns the read-back."""
    clean = quality.clean_purchases(purchases).withColumn("sales_month", month_key("order_date"))
    partitioned_write(clean, path, ["sales_month"])
    schema = "order_id BIGINT, customer_id BIGINT, product_id BIGINT, quantity INT, " \
             "unit_price DECIMAL(10,2), order_date DATE, payment_status STRING, sales_month STRING"
    return spark.read.schema(schema).parquet(path)


SESSIONIZED_SCHEMA = ("event_id BIGINT, customer_id BIGINT, event_timestamp TIMESTAMP_NTZ, page_url STRING, "
                      "device_type STRING, time_diff INTERVAL DAY TO SECOND, new_session BOOLEAN, "
                      "session_id BIGINT")


def clickstream_export(spark: SparkSession, events: DataFrame, out_dir: str) -> tuple[DataFrame, dict]:
    """Validate, clean and sessionize the clickstream, then export it as CSV and as Parquet.

    The sessionized rows are written once as Parquet (which also cuts the
    lineage), and the CSV copy is written from that stored copy.  Returns the
    stored rows and a report: the two paths and ``figures``, the stored session count,
    bounce rate and device shares as rows (metric, item, value).
    """
    quality.require_columns(events, REQUIRED_COLUMNS["web_events"], "web_events")
    clean = quality.clean_web_events(events)
    sessionized = clickstream.sessionize(clean)
    base = out_dir.rstrip("/")
    parquet_path, csv_path = f"{base}/parquet", f"{base}/csv"
    parquet_sink(sessionized, parquet_path)
    stored = spark.read.schema(SESSIONIZED_SCHEMA).parquet(parquet_path)
    csv_sink(stored, csv_path)
    parquet_sink(traffic_figures(stored), f"{base}/figures")
    return stored, {"figures": spark.read.parquet(f"{base}/figures"), "csv_path": csv_path, "parquet_path": parquet_path}


def _figures(metric: str, df: DataFrame, value: str, item: str | None = None) -> DataFrame:
    return df.select(F.lit(metric).alias("metric"), (F.col(item) if item else F.lit(None)).cast("string").alias("item"),
                     F.col(value).cast("double").alias("value"))


def traffic_figures(events: DataFrame) -> DataFrame:
    """Session count, bounce rate and device shares of clean events, as rows (metric, item, value)."""
    # Both figures come from one row, so that sessions are counted once.
    bounces = clickstream.bounce_rate(events).select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("metric"), F.lit(None).cast("string").alias("item"), F.col(name).cast("double").alias("value"))
        for name in ("total_sessions", "bounce_rate")])))
    return (bounces.unionByName(_figures("traffic_percentage", clickstream.device_share(events), "traffic_percentage", "device_type")))


def csv_batch_run(spark: SparkSession, csv_dir: str, out_dir: str) -> DataFrame:
    """The whole batch run from raw CSV files; returns its figures as rows (metric, item, value).

    All four tables are opened and their columns checked before anything is written.  The
    parsed rows, the cleaned tables, the sessionized clickstream (CSV and Parquet) and the
    figures are stored under ``out_dir``.
    """
    base = out_dir.rstrip("/")
    parsed = {name: csv_scan(spark, f"{csv_dir.rstrip('/')}/{name}.csv", schema_of(name)) for name in SHOP_TABLES}
    check_required_columns(parsed)
    tables = {}
    for name, rows in parsed.items():
        parquet_sink(rows, f"{base}/raw/{name}")
        tables[name] = spark.read.parquet(f"{base}/raw/{name}")
    checks, kept = validation_counts(tables), clean_tables(spark, tables, f"{base}/clean")
    _, report = clickstream_export(spark, tables["web_events"], f"{base}/sessions")
    pages = clickstream.top_pages(spark.read.parquet(f"{base}/clean/web_events"))
    parquet_sink(_figures("duplicate_customers", checks, "duplicate_email_rows")
                 .unionByName(_figures("invalid_orders", checks, "invalid_order_rows"))
                 .unionByName(_figures("kept_rows", kept, "rows_out", "table_name"))
                 .unionByName(_figures("page_visits", pages, "visits", "page_url"))
                 .unionByName(report["figures"]), f"{base}/figures")
    return spark.read.parquet(f"{base}/figures")


def append_new_events(spark: SparkSession, batch: DataFrame, table: str) -> None:
    """Clean a batch of raw events and append those that the catalog table lacks, each once.

    The table is created with fixed types if absent.  Copies of an event carry the same
    time, so only stored events of the batch's time span are compared.
    """
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} (event_id BIGINT, customer_id BIGINT, event_timestamp TIMESTAMP_NTZ, "
              "page_url STRING, device_type STRING) USING parquet")
    clean = quality.clean_web_events(batch).dropDuplicates(["event_id"])
    first, last = clean.agg(F.min("event_timestamp"), F.max("event_timestamp")).first()
    if first is not None:
        stored = spark.table(table).where(F.col("event_timestamp").between(F.lit(first), F.lit(last))).select("event_id")
        table_append(clean.join(stored, "event_id", "left_anti"), table)


def read_sessionized_csv(spark: SparkSession, path: str) -> DataFrame:
    return csv_scan(spark, path, SESSIONIZED_SCHEMA, null_tokens=())


def format_footprint(spark: SparkSession, csv_path: str, parquet_path: str) -> DataFrame:
    """Size on disk in MiB and rows read back, for a CSV copy and a Parquet copy of one dataset."""
    rows = []
    for fmt, path, reader in (("csv", csv_path, read_sessionized_csv),
                              ("parquet", parquet_path,
                               lambda s, p: s.read.schema(SESSIONIZED_SCHEMA).parquet(p))):
        size = data_file_bytes(spark, path).select((F.col("bytes") / F.lit(1048576.0)).alias("m")).scalar()
        rows.append(F.struct(F.lit(fmt).alias("format"), size.alias("size_mib"),
                             _count(reader(spark, path)).alias("row_count")))
    return spark.range(1).select(F.inline(F.array(*rows)))
