"""Sales reports over raw order lines.

Revenue of a line is ``quantity * unit_price`` in exact decimals.  Reports read
the lines as given (no cleaning), so repeats count again and orphan lines count
in the date-based totals.  Per-customer and per-product reports aggregate the
lines first and only then join the (one row per key) dimension, so a wholesale
buyer or a best-selling product never skews a join partition.
Windows without ``partitionBy`` only ever see one row per month or per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from martlake.functions import TOTAL, iso_date, line_revenue, month_key, percent, standard_city, total
from martlake.operators.ordering import rank_desc


def with_revenue(orders: DataFrame) -> DataFrame:
    return orders.withColumn("revenue", line_revenue())


def _revenue_by(orders: DataFrame, *keys) -> DataFrame:
    return with_revenue(orders).groupBy(*keys).agg(total("revenue").alias("total_revenue"))


def customer_revenue(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """(customer_id, customer_name, total_revenue) for every customer with a joined line."""
    per_customer = _revenue_by(orders.where(F.col("customer_id").isNotNull()), "customer_id")
    return (per_customer.join(customers.select("customer_id", "customer_name"), "customer_id")
            .select("customer_id", "customer_name", "total_revenue"))


def top_customers(orders: DataFrame, customers: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with most revenue; NULL totals last, ties to the lower id."""
    return (customer_revenue(orders, customers)
            .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("customer_id").asc())
            .limit(k))


def customer_revenue_rank(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Customer revenue with SQL ``RANK`` by revenue descending, NULL totals ranked last."""
    ranked = rank_desc(customer_revenue(orders, customers), "total_revenue", "revenue_rank")
    return ranked.select("customer_id", "customer_name", "total_revenue", "revenue_rank")


def monthly_revenue(orders: DataFrame) -> DataFrame:
    """(sales_month, monthly_revenue); unparseable dates form the NULL month."""
    df = orders.withColumn("sales_month", month_key(iso_date("order_date")))
    return _revenue_by(df, "sales_month").withColumnRenamed("total_revenue", "monthly_revenue")


def daily_revenue(orders: DataFrame) -> DataFrame:
    """(order_date, daily_revenue) per parsed order date, NULL date as one group."""
    df = orders.withColumn("order_date", iso_date("order_date"))
    return _revenue_by(df, "order_date").withColumnRenamed("total_revenue", "daily_revenue")


def mom_growth(orders: DataFrame) -> DataFrame:
    """Monthly revenue with the previous month-with-sales and growth in percent."""
    monthly = monthly_revenue(orders)
    by_month = W.orderBy(F.col("sales_month").asc_nulls_first())
    prev = F.lag("monthly_revenue").over(by_month)
    return monthly.select(
        "sales_month",
        F.col("monthly_revenue").alias("current_month_revenue"),
        prev.alias("previous_month_revenue"),
    ).withColumn("mom_growth_percentage",
                 percent(F.col("current_month_revenue") - F.col("previous_month_revenue"),
                         F.col("previous_month_revenue")))


def running_revenue(orders: DataFrame) -> DataFrame:
    """Monthly revenue with the running total over months, NULL month first."""
    upto = (W.orderBy(F.col("sales_month").asc_nulls_first())
            .rowsBetween(W.unboundedPreceding, W.currentRow))
    return monthly_revenue(orders).withColumn(
        "running_total_revenue", F.sum("monthly_revenue").over(upto).cast(TOTAL))


def rolling_average_sales(orders: DataFrame, rows: int = 7) -> DataFrame:
    """Daily revenue with the mean of this and the previous ``rows - 1`` sales days."""
    frame = (W.orderBy(F.col("order_date").asc_nulls_first())
             .rowsBetween(-(rows - 1), W.currentRow))
    return daily_revenue(orders).withColumn(
        f"rolling_{rows}d_avg", F.avg(F.col("daily_revenue").cast("double")).over(frame))


def customer_months(orders: DataFrame) -> DataFrame:
    """Distinct (customer_id, order_month) of lines with a customer."""
    return (orders.where(F.col("customer_id").isNotNull())
            .select("customer_id", month_key(iso_date("order_date")).alias("order_month"))
            .distinct())


def customer_active_months(orders: DataFrame, customers: DataFrame) -> DataFrame:
    return (customer_months(orders)
            .join(customers.select("customer_id", "customer_name"), "customer_id")
            .select("customer_id", "customer_name", "order_month"))


def consecutive_month_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct names of customers whose previous ordering month is the calendar month before."""
    months = (orders.where(F.col("customer_id").isNotNull())
              .select("customer_id", F.trunc(iso_date("order_date"), "month").alias("m"))
              .where(F.col("m").isNotNull()).distinct())
    prev = F.lag("m").over(W.partitionBy("customer_id").orderBy("m"))
    hits = months.withColumn("_prev", prev).where(F.col("_prev") == F.add_months("m", -1))
    qualifying = hits.select("customer_id").distinct()
    return (qualifying.join(customers.select("customer_id", "customer_name"), "customer_id")
            .select("customer_name").distinct())


def products_never_ordered(products: DataFrame, orders: DataFrame) -> DataFrame:
    """Products whose id appears in no order line at all."""
    ordered = orders.select("product_id").distinct()
    return products.join(ordered, "product_id", "left_anti").select("product_id", "product_name")


def category_revenue(orders: DataFrame, products: DataFrame) -> DataFrame:
    per_product = _revenue_by(orders, "product_id")
    return (per_product.join(products.select("product_id", "category"), "product_id")
            .groupBy("category").agg(total("total_revenue").alias("rev")))


def category_revenue_share(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Each category's percent of the revenue of all matched lines, 2 places."""
    cats = category_revenue(orders, products)
    grand = cats.select(F.sum("rev")).scalar()
    return cats.select("category", percent(F.col("rev"), grand).alias("contribution_percentage"))


def top_product_per_category(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Per category, the product name with most revenue (names merge; ties to the first name)."""
    per_product = _revenue_by(orders, "product_id")
    named = (per_product.join(products.select("product_id", "product_name", "category"), "product_id")
             .groupBy("category", "product_name")
             .agg(total("total_revenue").alias("total_revenue")))
    best = W.partitionBy("category").orderBy(F.col("total_revenue").desc_nulls_last(),
                                              F.col("product_name").asc_nulls_first())
    return (named.withColumn("_rn", F.row_number().over(best)).where("_rn = 1")
            .select("category", "product_name", "total_revenue"))


def city_revenue(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue and distinct buyers per standardized city (lines are summed per buyer first)."""
    per_customer = _revenue_by(orders.where(F.col("customer_id").isNotNull()), "customer_id")
    cities = customers.select("customer_id", standard_city("city").alias("city"))
    return (per_customer.join(cities, "customer_id").groupBy("city")
            .agg(total("total_revenue").alias("total_revenue"),
                 F.count("customer_id").alias("buyers")))


def payment_status_breakdown(orders: DataFrame) -> DataFrame:
    df = with_revenue(orders).select(
        month_key(iso_date("order_date")).alias("sales_month"),
        F.coalesce("payment_status", F.lit("UNKNOWN")).alias("payment_status"), "revenue")
    return df.groupBy("sales_month", "payment_status").agg(
        F.count(F.lit(1)).alias("order_lines"), total("revenue").alias("revenue"))


def customer_activity_summary(customers: DataFrame, orders: DataFrame, events: DataFrame) -> DataFrame:
    """One profile row per customer from order lines and web events (pre-aggregated per customer)."""
    from martlake.functions import iso_timestamp

    order_side = (with_revenue(orders.where(F.col("customer_id").isNotNull()))
                  .withColumn("_d", iso_date("order_date"))
                  .groupBy("customer_id")
                  .agg(F.count(F.lit(1)).alias("order_lines"), total("revenue").alias("total_revenue"),
                       F.min("_d").alias("first_order_date"), F.max("_d").alias("last_order_date")))
    event_side = (events.where(F.col("customer_id").isNotNull())
                  .groupBy("customer_id")
                  .agg(F.count_distinct("event_id").alias("events"),
                       F.max(iso_timestamp("event_timestamp")).alias("last_event_time")))
    return (customers.select("customer_id")
            .join(order_side, "customer_id", "left")
            .join(event_side, "customer_id", "left")
            .select("customer_id", F.coalesce("order_lines", F.lit(0)).alias("order_lines"),
                    "total_revenue", "first_order_date", "last_order_date",
                    F.coalesce("events", F.lit(0)).alias("events"), "last_event_time"))


def daily_sales(orders: DataFrame) -> DataFrame:
    """Revenue and line count per parseable order date (unparseable dates left out)."""
    dated = with_revenue(orders).withColumn("day", iso_date("order_date")).where(F.col("day").isNotNull())
    return dated.groupBy("day").agg(total("revenue").alias("revenue"),
                                    F.count(F.lit(1)).alias("order_lines"))
