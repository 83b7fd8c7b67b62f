"""The shop's unattended daily load of order lines into a star schema.

Each delivered file is checked, staged and compared with the stored sales fact, of which only
the delivery's months are read.  A row goes in once, whichever delivery brings it first, so a
load that failed half way or a file that comes again is simply loaded again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.operators import quality
from martlake.plans.shop import date_dimension, sales_fact
from martlake.sources import REQUIRED_COLUMNS, table_append, table_replace


def _record(spark: SparkSession, database: str, delivery: str, rows: int, outcome: str) -> None:
    entry = spark.range(1).select(F.lit(delivery).alias("delivery"), F.lit(rows).cast("bigint").alias("rows_delivered"),
                                  F.lit(outcome).alias("outcome"), F.current_timestamp().alias("loaded_at"))
    table_append(entry.coalesce(1), f"{database}.load_log")


def _unseen(spark: SparkSession, rows: DataFrame, table: str, month: str) -> DataFrame:
    """The distinct ``rows`` that ``table`` lacks, NULLs being equal; reads only the months of ``rows``."""
    if not spark.catalog.tableExists(table):
        return rows.distinct()
    # One value for each calendar month of a delivery
    months = [r[0] for r in rows.select(month).distinct().collect()]
    stored = spark.table(table).where(F.col(month).isin([m for m in months if m is not None])
                                      | (F.col(month).isNull() & F.lit(None in months)))
    return rows.subtract(stored.select(*rows.columns))


def load_delivery(spark: SparkSession, purchases: DataFrame, delivery: str, shoppers: DataFrame,
                  products: DataFrame, database: str) -> None:
    """Load one delivered order file into the tables of ``database``.

    ``load_log`` gets the delivery's row count and outcome.  A file without the required columns
    raises ``MissingColumnsError`` and changes no other table.  ``staging_purchases`` holds
    the latest delivery without repeated rows or missing ids.  ``dim_customer`` and ``dim_product``
    are replaced; ``dim_date`` and ``fact_sales``, which is partitioned by month, only grow.  The fact
    comes last, so its rows never lack their dimensions.
    """
    rows = purchases.count()
    try:
        quality.require_columns(purchases, REQUIRED_COLUMNS["purchases"], "purchases")
    except quality.MissingColumnsError as error:
        _record(spark, database, delivery, rows, str(error))
        raise
    staging = f"{database}.staging_purchases"
    table_replace(purchases.select(*REQUIRED_COLUMNS["purchases"]).dropna(subset=["order_id", "customer_id"]).distinct(), staging)
    table_replace(quality.clean_shoppers(shoppers), f"{database}.dim_customer")
    table_replace(quality.clean_products(products), f"{database}.dim_product")

    fact = sales_fact(spark.table(staging))
    dates = date_dimension(fact).withColumn("sales_month", F.floor(F.col("date_key") / 100).cast("int"))
    sales = fact.drop("order_date").withColumn("sales_month", F.floor(F.col("date_key") / 100).cast("int"))
    for name, new in (("dim_date", dates), ("fact_sales", sales)):
        table = f"{database}.{name}"
        (_unseen(spark, new, table, "sales_month").hint("rebalance", F.col("sales_month"))
         .write.mode("append").format("parquet").partitionBy("sales_month").saveAsTable(table))
    _record(spark, database, delivery, rows, "loaded")
