"""Validation and cleaning queries over the raw shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martlake.jobs.clickstream import SESSIONIZE_CLICKS_SQL
from martlake.jobs.sqlparts import CLEAN_EVENTS_SQL, city_sql, iso_date_sql, iso_timestamp_sql
from martlake.sources import REQUIRED_COLUMNS
from martlake.operators import quality as ops
from martlake.operators.sales import customer_activity_summary as activity
from martlake.plans import shop
from martlake.session import scratch_path
from martlake.sources import SHOP_TABLES, read_table, read_tables, store_report


def clean_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer accounts with standard cities, parsed sign-up dates, one account per email."""
    return ops.clean_shoppers(read_table(spark, data_dir, "shoppers"))


CLEAN_SHOPPERS_SQL = f"""
SELECT customer_id, customer_name, email, {city_sql('city')} AS city,
       {iso_date_sql('signup_date')} AS signup_date
FROM shoppers WHERE customer_id IS NOT NULL AND email IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY email ORDER BY customer_id) = 1
"""


def clean_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid order lines with parsed dates and UNKNOWN for missing status."""
    return ops.clean_purchases(read_table(spark, data_dir, "purchases"))


CLEAN_PURCHASES_SQL = f"""
SELECT order_id, customer_id, product_id, quantity, unit_price, {iso_date_sql('order_date')} AS order_date,
       coalesce(payment_status, 'UNKNOWN') AS payment_status
FROM purchases
WHERE quantity > 0 AND unit_price >= 0 AND order_id IS NOT NULL AND customer_id IS NOT NULL
"""


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with an id."""
    return ops.clean_products(read_table(spark, data_dir, "products"))


CLEAN_PRODUCTS_SQL = "SELECT * FROM products WHERE product_id IS NOT NULL"


def clean_web_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events with an id, a customer and a valid time."""
    return ops.clean_web_events(read_table(spark, data_dir, "web_events"))


CLEAN_WEB_EVENTS_SQL = CLEAN_EVENTS_SQL


def duplicate_email_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account sharing its exact email (NULLs alike) with another account."""
    return ops.duplicate_rows(read_table(spark, data_dir, "shoppers"), ["email"])


DUPLICATE_EMAIL_SHOPPERS_SQL = """
SELECT * FROM shoppers s
WHERE (SELECT count(*) FROM shoppers t WHERE t.email IS NOT DISTINCT FROM s.email) > 1
"""


def invalid_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines with non-positive quantity, negative price or no customer."""
    return ops.invalid_orders(read_table(spark, data_dir, "purchases"))


INVALID_PURCHASES_SQL = """
SELECT * FROM purchases WHERE quantity <= 0 OR unit_price < 0 OR customer_id IS NULL
"""


def required_columns_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each raw shop table has each column its jobs need (reads schemas only)."""
    tables = {t: read_table(spark, data_dir, t, declared=False) for t in SHOP_TABLES}
    return ops.column_report(spark, tables)


_REQUIRED_ROWS = ", ".join(f"('{t}', '{c}')" for t, cols in REQUIRED_COLUMNS.items() for c in cols)

REQUIRED_COLUMNS_CHECK_SQL = f"""
WITH req(table_name, column_name) AS (VALUES {_REQUIRED_ROWS})
SELECT r.table_name, r.column_name,
       EXISTS (SELECT 1 FROM information_schema.columns c
               WHERE c.table_name = r.table_name AND c.column_name = r.column_name) AS present
FROM req r
"""


def city_name_standardization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw city spelling with its standardized form."""
    return ops.city_spellings(read_table(spark, data_dir, "shoppers"))


CITY_NAME_STANDARDIZATION_SQL = f"""
SELECT DISTINCT city AS raw_city, {city_sql('city')} AS city FROM shoppers WHERE city IS NOT NULL
"""


def customer_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile row per customer from order lines and web activity."""
    shoppers, purchases, events = (read_table(spark, data_dir, n)
                                   for n in ("shoppers", "purchases", "web_events"))
    return activity(shoppers, purchases, events)


CUSTOMER_ACTIVITY_SUMMARY_SQL = f"""
WITH o AS (SELECT customer_id, count(*) AS order_lines,
                  CAST(sum(quantity * unit_price) AS DECIMAL(38,2)) AS total_revenue,
                  min({iso_date_sql('order_date')}) AS first_order_date,
                  max({iso_date_sql('order_date')}) AS last_order_date
           FROM purchases GROUP BY customer_id),
e AS (SELECT customer_id, count(DISTINCT event_id) AS events,
             max({iso_timestamp_sql('event_timestamp')}) AS last_event_time
      FROM web_events GROUP BY customer_id)
SELECT s.customer_id, coalesce(o.order_lines, 0) AS order_lines, o.total_revenue, o.first_order_date,
       o.last_order_date, coalesce(e.events, 0) AS events, e.last_event_time
FROM shoppers s LEFT JOIN o ON o.customer_id = s.customer_id LEFT JOIN e ON e.customer_id = s.customer_id
"""


def shop_ingest_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read counts, duplicate-email accounts and invalid order lines of the four shop tables."""
    return shop.ingest_validate(spark, data_dir)


SHOP_INGEST_VALIDATE_SQL = f"""
SELECT (SELECT count(*) FROM shoppers) AS shoppers_read, (SELECT count(*) FROM purchases) AS purchases_read,
       (SELECT count(*) FROM products) AS products_read, (SELECT count(*) FROM web_events) AS web_events_read,
       ({DUPLICATE_EMAIL_SHOPPERS_SQL.replace('SELECT *', 'SELECT count(*)', 1)}) AS duplicate_email_rows,
       ({INVALID_PURCHASES_SQL.replace('SELECT *', 'SELECT count(*)', 1)}) AS invalid_order_rows
"""


def quality_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per table at each quality stage: read, flagged and kept."""
    return shop.quality_counts(read_tables(spark, data_dir, SHOP_TABLES))


def _count_sql(sql: str) -> str:
    return f"(SELECT count(*) FROM ({sql}))"


QUALITY_ROW_COUNTS_SQL = f"""
SELECT * FROM (VALUES
 ('shoppers', 'read', (SELECT count(*) FROM shoppers)),
 ('shoppers', 'duplicate_email', {_count_sql(DUPLICATE_EMAIL_SHOPPERS_SQL)}),
 ('shoppers', 'kept', {_count_sql(CLEAN_SHOPPERS_SQL)}),
 ('purchases', 'read', (SELECT count(*) FROM purchases)),
 ('purchases', 'invalid', {_count_sql(INVALID_PURCHASES_SQL)}),
 ('purchases', 'kept', {_count_sql(CLEAN_PURCHASES_SQL)}),
 ('products', 'read', (SELECT count(*) FROM products)),
 ('products', 'kept', {_count_sql(CLEAN_PRODUCTS_SQL)}),
 ('web_events', 'read', (SELECT count(*) FROM web_events)),
 ('web_events', 'kept', {_count_sql(CLEAN_WEB_EVENTS_SQL)})
) AS t(table_name, stage, row_count)
"""


def shop_clean_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the four shop tables, store them, and report rows in and out per table."""
    tables = read_tables(spark, data_dir, SHOP_TABLES)
    return shop.clean_tables(spark, tables, scratch_path(spark, "shop-clean"))


SHOP_CLEAN_TABLES_SQL = f"""
SELECT * FROM (VALUES
 ('shoppers', (SELECT count(*) FROM shoppers), {_count_sql(CLEAN_SHOPPERS_SQL)}),
 ('purchases', (SELECT count(*) FROM purchases), {_count_sql(CLEAN_PURCHASES_SQL)}),
 ('products', (SELECT count(*) FROM products), {_count_sql(CLEAN_PRODUCTS_SQL)}),
 ('web_events', (SELECT count(*) FROM web_events), {_count_sql(CLEAN_WEB_EVENTS_SQL)})
) AS t(table_name, rows_in, rows_out)
"""


def staging_load_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged order lines: an order id and a customer, exact duplicate rows once."""
    base = scratch_path(spark, "staging-purchases")
    staged, report = shop.staging_load(spark, data_dir, f"{base}/rows", poke_seconds=1, timeout_seconds=60)
    store_report(spark, report, f"{base}/report")
    return staged


STAGING_LOAD_PURCHASES_SQL = """
SELECT DISTINCT * FROM purchases WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
"""


def star_schema_sales_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales fact of the star schema (dimensions are written beside it)."""
    tables = read_tables(spark, data_dir, ("shoppers", "purchases", "products"))
    return shop.star_schema(spark, tables, scratch_path(spark, "star-schema"))["fact_sales"]


STAR_SCHEMA_SALES_FACT_SQL = f"""
SELECT order_id, customer_id, product_id,
       CAST(strftime(order_date, '%Y%m%d') AS INTEGER) AS date_key, quantity, unit_price,
       CAST(quantity * unit_price AS DECIMAL(38,2)) AS revenue, payment_status
FROM ({CLEAN_PURCHASES_SQL})
"""


def partitioned_web_events_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean clickstream stored as Parquet partitioned by event date and device, read back."""
    return shop.export_web_events_by_day_device(spark, read_table(spark, data_dir, "web_events"),
                                                scratch_path(spark, "web-events-by-day"))


PARTITIONED_WEB_EVENTS_EXPORT_SQL = f"SELECT *, event_timestamp::DATE AS event_date FROM ({CLEAN_EVENTS_SQL})"


def partitioned_purchases_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean order lines stored as Parquet partitioned by month, read back."""
    return shop.export_purchases_by_month(spark, read_table(spark, data_dir, "purchases"),
                                          scratch_path(spark, "purchases-by-month"))


PARTITIONED_PURCHASES_EXPORT_SQL = (f"SELECT *, strftime(order_date, '%Y-%m') AS sales_month "
                                    f"FROM ({CLEAN_PURCHASES_SQL})")


def clickstream_sessionize_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionized clickstream exported as CSV and Parquet; returns the stored rows."""
    stored, _ = shop.clickstream_export(spark, shop.read_validated(spark, data_dir, "web_events"),
                                        scratch_path(spark, "clickstream-export"))
    return stored


CLICKSTREAM_SESSIONIZE_EXPORT_SQL = SESSIONIZE_CLICKS_SQL


def csv_parquet_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size on disk and rows read back of the sessionized clickstream in CSV and in Parquet."""
    _, report = shop.clickstream_export(spark, shop.read_validated(spark, data_dir, "web_events"),
                                        scratch_path(spark, "clickstream-footprint"))
    return shop.format_footprint(spark, report["csv_path"], report["parquet_path"])
