"""A stored daily revenue summary refreshed only on the days new order lines touch.

Received lines are kept partitioned by order date.  A refresh appends the new
lines, recomputes just the touched days from everything received for those
days (a semi-join on the date partitions, which Spark prunes to the touched
folders), and replaces only those days' partitions of the summary with dynamic
partition overwrite.  Other days are never rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.functions import iso_date, line_revenue, total

SUMMARY_SCHEMA = "daily_revenue DECIMAL(38,2), order_lines BIGINT, order_date DATE"
RECEIVED_SCHEMA = ("order_id BIGINT, customer_id BIGINT, product_id BIGINT, quantity INT, "
                   "unit_price DECIMAL(10,2), payment_status STRING, order_date DATE")


def refresh_daily_summary(spark: SparkSession, batch: DataFrame, received_path: str,
                          summary_path: str) -> None:
    """Append a batch of raw order lines and refresh the summary for the days it touches."""
    rows = (batch.withColumn("order_date", iso_date("order_date"))
            .where(F.col("order_date").isNotNull())
            .select("order_id", "customer_id", "product_id", "quantity", "unit_price", "payment_status",
                    "order_date"))
    rows.repartition("order_date").write.mode("append").partitionBy("order_date").parquet(received_path)
    touched = rows.select("order_date").distinct()
    received = spark.read.schema(RECEIVED_SCHEMA).parquet(received_path)
    fresh = (received.join(touched, "order_date", "left_semi")
             .withColumn("_rev", line_revenue())
             .groupBy("order_date")
             .agg(total("_rev").alias("daily_revenue"), F.count(F.lit(1)).alias("order_lines")))
    (fresh.select("daily_revenue", "order_lines", "order_date").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("order_date").parquet(summary_path))


def read_summary(spark: SparkSession, summary_path: str) -> DataFrame:
    return (spark.read.schema(SUMMARY_SCHEMA).parquet(summary_path)
            .select("order_date", "daily_revenue", "order_lines"))
