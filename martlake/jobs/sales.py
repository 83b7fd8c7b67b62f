"""Sales report queries over the raw order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martlake.jobs.sqlparts import city_sql, iso_date_sql
from martlake.operators import sales as ops
from martlake.sources import read_table

_DATE = iso_date_sql("order_date")
_MONTH = f"strftime({_DATE}, '%Y-%m')"
_REV = "(quantity * unit_price)"


def _tables(spark, data_dir, *names):
    return [read_table(spark, data_dir, n) for n in names]


def top_customers_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten customers with the most revenue."""
    purchases, shoppers = _tables(spark, data_dir, "purchases", "shoppers")
    return ops.top_customers(purchases, shoppers, 10)


CUSTOMER_REVENUE_SQL = f"""
SELECT s.customer_id, s.customer_name, CAST(sum({_REV}) AS DECIMAL(38,2)) AS total_revenue
FROM purchases p JOIN shoppers s ON p.customer_id = s.customer_id
GROUP BY s.customer_id, s.customer_name
"""

TOP_CUSTOMERS_BY_REVENUE_SQL = (CUSTOMER_REVENUE_SQL
                                + " ORDER BY total_revenue DESC NULLS LAST, customer_id LIMIT 10")


def customer_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total revenue of every customer with at least one order line."""
    purchases, shoppers = _tables(spark, data_dir, "purchases", "shoppers")
    return ops.customer_revenue(purchases, shoppers)


def customer_revenue_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer revenue with a shared-ties rank, highest revenue first."""
    purchases, shoppers = _tables(spark, data_dir, "purchases", "shoppers")
    return ops.customer_revenue_rank(purchases, shoppers)


CUSTOMER_REVENUE_RANK_SQL = f"""
SELECT *, CAST(rank() OVER (ORDER BY total_revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank
FROM ({CUSTOMER_REVENUE_SQL})
"""


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per month with sales."""
    return ops.monthly_revenue(read_table(spark, data_dir, "purchases"))


MONTHLY_REVENUE_SQL = f"""
SELECT {_MONTH} AS sales_month, CAST(sum({_REV}) AS DECIMAL(38,2)) AS monthly_revenue
FROM purchases GROUP BY 1
"""


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per order date."""
    return ops.daily_revenue(read_table(spark, data_dir, "purchases"))


DAILY_REVENUE_SQL = f"""
SELECT {_DATE} AS order_date, CAST(sum({_REV}) AS DECIMAL(38,2)) AS daily_revenue
FROM purchases GROUP BY 1
"""


def monthly_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month revenue growth in percent."""
    return ops.mom_growth(read_table(spark, data_dir, "purchases"))


MONTHLY_REVENUE_GROWTH_SQL = f"""
WITH m AS ({MONTHLY_REVENUE_SQL}),
l AS (SELECT sales_month, monthly_revenue AS current_month_revenue,
             lag(monthly_revenue) OVER (ORDER BY sales_month ASC NULLS FIRST) AS previous_month_revenue
      FROM m)
SELECT *, round((current_month_revenue - previous_month_revenue) * 100
                / nullif(previous_month_revenue, 0), 2)::DOUBLE AS mom_growth_percentage
FROM l
"""


def running_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per month with a running total."""
    return ops.running_revenue(read_table(spark, data_dir, "purchases"))


RUNNING_MONTHLY_REVENUE_SQL = f"""
SELECT sales_month, monthly_revenue,
       CAST(sum(monthly_revenue) OVER (ORDER BY sales_month ASC NULLS FIRST
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS running_total_revenue
FROM ({MONTHLY_REVENUE_SQL})
"""


def rolling_7row_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue with its mean over the last seven sales days."""
    return ops.rolling_average_sales(read_table(spark, data_dir, "purchases"), 7)


ROLLING_7ROW_DAILY_SALES_SQL = f"""
SELECT order_date, daily_revenue,
       avg(daily_revenue::DOUBLE) OVER (ORDER BY order_date ASC NULLS FIRST
           ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_7d_avg
FROM ({DAILY_REVENUE_SQL})
"""


def customer_active_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's distinct months with orders."""
    purchases, shoppers = _tables(spark, data_dir, "purchases", "shoppers")
    return ops.customer_active_months(purchases, shoppers)


CUSTOMER_ACTIVE_MONTHS_SQL = f"""
SELECT DISTINCT s.customer_id, s.customer_name, {_MONTH} AS order_month
FROM purchases p JOIN shoppers s ON p.customer_id = s.customer_id
"""


def consecutive_month_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names of customers who ordered in two adjacent calendar months."""
    purchases, shoppers = _tables(spark, data_dir, "purchases", "shoppers")
    return ops.consecutive_month_customers(purchases, shoppers)


CONSECUTIVE_MONTH_CUSTOMERS_SQL = f"""
WITH m AS (SELECT DISTINCT p.customer_id, date_trunc('month', {_DATE}) AS m
           FROM purchases p JOIN shoppers s ON p.customer_id = s.customer_id
           WHERE {_DATE} IS NOT NULL),
l AS (SELECT customer_id, m, lag(m) OVER (PARTITION BY customer_id ORDER BY m) AS prev FROM m)
SELECT DISTINCT s.customer_name FROM l JOIN shoppers s USING (customer_id)
WHERE prev = m - INTERVAL 1 MONTH
"""


def products_never_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that appear in no order line."""
    products, purchases = _tables(spark, data_dir, "products", "purchases")
    return ops.products_never_ordered(products, purchases)


PRODUCTS_NEVER_ORDERED_SQL = """
SELECT product_id, product_name FROM products p
WHERE NOT EXISTS (SELECT 1 FROM purchases o WHERE o.product_id = p.product_id)
"""


def category_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's share of revenue, in percent."""
    purchases, products = _tables(spark, data_dir, "purchases", "products")
    return ops.category_revenue_share(purchases, products)


CATEGORY_REVENUE_SHARE_SQL = f"""
WITH c AS (SELECT pr.category, sum({_REV}) AS rev
           FROM purchases p JOIN products pr ON p.product_id = pr.product_id GROUP BY pr.category)
SELECT category, round(rev::DECIMAL(38,10) * 100 / nullif((SELECT sum(rev) FROM c), 0), 2)::DOUBLE
       AS contribution_percentage
FROM c
"""


def top_product_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product name with most revenue in each category."""
    purchases, products = _tables(spark, data_dir, "purchases", "products")
    return ops.top_product_per_category(purchases, products)


TOP_PRODUCT_PER_CATEGORY_SQL = f"""
WITH g AS (SELECT pr.category, pr.product_name, CAST(sum({_REV}) AS DECIMAL(38,2)) AS total_revenue
           FROM purchases p JOIN products pr ON p.product_id = pr.product_id
           GROUP BY pr.category, pr.product_name)
SELECT category, product_name, total_revenue FROM g
QUALIFY row_number() OVER (PARTITION BY category
        ORDER BY total_revenue DESC NULLS LAST, product_name ASC NULLS FIRST) = 1
"""


def city_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and buyers per standardized customer city."""
    purchases, shoppers = _tables(spark, data_dir, "purchases", "shoppers")
    return ops.city_revenue(purchases, shoppers)


CITY_REVENUE_SQL = f"""
SELECT {city_sql('s.city')} AS city, CAST(sum({_REV}) AS DECIMAL(38,2)) AS total_revenue,
       count(DISTINCT s.customer_id) AS buyers
FROM purchases p JOIN shoppers s ON p.customer_id = s.customer_id GROUP BY 1
"""


def payment_status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines and revenue per month and payment status."""
    return ops.payment_status_breakdown(read_table(spark, data_dir, "purchases"))


PAYMENT_STATUS_BREAKDOWN_SQL = f"""
SELECT {_MONTH} AS sales_month, coalesce(payment_status, 'UNKNOWN') AS payment_status,
       count(*) AS order_lines, CAST(sum({_REV}) AS DECIMAL(38,2)) AS revenue
FROM purchases GROUP BY 1, 2
"""
