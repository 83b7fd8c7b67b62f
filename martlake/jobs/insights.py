"""Funnel, repeat purchases, sales cube, campaigns, arrival delays and automated accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.functions import iso_timestamp, line_revenue
from martlake.jobs.clickstream import SESSIONIZE_CLICKS_SQL
from martlake.jobs.quality import CLEAN_PURCHASES_SQL
from martlake.jobs.sqlparts import CLEAN_EVENTS_SQL, city_sql, iso_date_sql, iso_timestamp_sql
from martlake.operators import analytics, approx, clickstream, shopping
from martlake.operators.quality import clean_purchases, clean_web_events
from martlake.session import scratch_path
from martlake.sources import parquet_sink, read_table


def session_funnel_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of sessions that reach product, cart and checkout pages, per day and device."""
    return clickstream.session_funnel(clean_web_events(read_table(spark, data_dir, "web_events")))


SESSION_FUNNEL_CONVERSION_SQL = f"""
WITH e AS (SELECT *, split_part(page_url, '?', 1) AS path FROM ({SESSIONIZE_CLICKS_SQL})),
s AS (SELECT session_id, min(event_timestamp)::DATE AS day,
             first(device_type ORDER BY event_timestamp, event_id) AS device_type,
             coalesce(bool_or(starts_with(path, '/product/')), false) AS p,
             coalesce(bool_or(path = '/cart' OR starts_with(path, '/cart/')), false) AS c,
             coalesce(bool_or(path = '/checkout' OR starts_with(path, '/checkout/')), false) AS o
      FROM e GROUP BY session_id)
SELECT day, device_type, count(*) AS sessions, 100.0 * count(*) FILTER (p) / count(*) AS product_percentage,
       100.0 * count(*) FILTER (c) / count(*) AS cart_percentage,
       100.0 * count(*) FILTER (o) / count(*) AS checkout_percentage
FROM s GROUP BY day, device_type
"""


def repeat_purchase_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of the days between consecutive orders, per sign-up month."""
    return shopping.repeat_purchase_intervals(clean_purchases(read_table(spark, data_dir, "purchases")),
                                              read_table(spark, data_dir, "shoppers"))


REPEAT_PURCHASE_INTERVAL_SQL = f"""
WITH o AS (SELECT customer_id, order_id, min(order_date) AS d FROM ({CLEAN_PURCHASES_SQL})
           WHERE order_date IS NOT NULL GROUP BY ALL),
g AS (SELECT customer_id, d - lag(d) OVER (PARTITION BY customer_id ORDER BY d, order_id) AS days FROM o),
c AS (SELECT strftime({iso_date_sql('signup_date')}, '%Y-%m') AS signup_month, days
      FROM g LEFT JOIN shoppers USING (customer_id) WHERE days IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY signup_month ORDER BY days) AS place,
             count(*) OVER (PARTITION BY signup_month) AS intervals FROM c)
SELECT signup_month, q / 100.0 AS quantile, intervals, min(days) AS days
FROM r, (VALUES (50), (90), (99)) v(q) WHERE place * 100 >= q * intervals GROUP BY signup_month, q, intervals
"""


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored sales totals for every subset of month, category and city."""
    path = scratch_path(spark, "sales-cube")
    parquet_sink(shopping.sales_cube(clean_purchases(read_table(spark, data_dir, "purchases")),
                                     read_table(spark, data_dir, "products"), read_table(spark, data_dir, "shoppers")), path)
    return spark.read.parquet(path)


SALES_CUBE_SQL = f"""
SELECT grouping(sales_month) = 0 AS by_month, grouping(category) = 0 AS by_category, grouping(city) = 0 AS by_city,
       sales_month, category, city, count(*) AS order_lines, count(DISTINCT customer_id) AS buyers,
       CAST(sum(quantity * unit_price) AS DECIMAL(38,2)) AS revenue
FROM (SELECT p.*, strftime(order_date, '%Y-%m') AS sales_month, category, {city_sql('s.city')} AS city
      FROM ({CLEAN_PURCHASES_SQL}) p LEFT JOIN products USING (product_id) LEFT JOIN shoppers s USING (customer_id))
GROUP BY CUBE (sales_month, category, city)
"""


def campaign_revenue_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per campaign, by each buyer's latest campaign visit up to the order date."""
    return shopping.campaign_revenue(clean_purchases(read_table(spark, data_dir, "purchases")),
                                     clean_web_events(read_table(spark, data_dir, "web_events")))


CAMPAIGN_REVENUE_ATTRIBUTION_SQL = f"""
WITH v AS (SELECT customer_id, event_id, event_timestamp AS t,
                  regexp_extract(page_url, '^[^?]*\\?(?:[^&]*&)*?utm_campaign=([^&]+)', 1) AS campaign FROM ({CLEAN_EVENTS_SQL})),
o AS (SELECT *, row_number() OVER () AS line FROM ({CLEAN_PURCHASES_SQL}) WHERE order_date IS NOT NULL),
j AS (SELECT o.*, v.campaign FROM o LEFT JOIN v ON v.customer_id = o.customer_id AND v.campaign <> '' AND v.t::DATE <= o.order_date
      QUALIFY row_number() OVER (PARTITION BY line ORDER BY v.t DESC, v.event_id DESC) = 1)
SELECT campaign, count(*) AS order_lines, count(DISTINCT customer_id) AS buyers,
       CAST(sum(quantity * unit_price) AS DECIMAL(38,2)) AS revenue
FROM j GROUP BY campaign
"""


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries of both event streams by hours of delay."""
    # Copies of an event are equal, so any of their times will do.
    times = (read_table(spark, data_dir, "web_events").groupBy("event_id")
             .agg(F.max(iso_timestamp("event_timestamp")).alias("event_time")))
    web = read_table(spark, data_dir, "web_arrivals").join(times, "event_id", "left")
    streams = {"web_events": web, "order_events": read_table(spark, data_dir, "order_arrivals")}
    one, other = (df.select(F.lit(name).alias("stream"), "event_time", "arrived_at") for name, df in streams.items())
    return shopping.arrival_delays(one.unionByName(other))


LATE_EVENT_REPORT_SQL = f"""
WITH t AS (SELECT event_id, max({iso_timestamp_sql('event_timestamp')}) AS event_time FROM web_events GROUP BY event_id),
d AS (SELECT 'web_events' AS stream, arrived_at, event_time FROM web_arrivals LEFT JOIN t USING (event_id)
      UNION ALL SELECT 'order_events', arrived_at, event_time FROM order_arrivals),
h AS (SELECT stream, CAST(floor((epoch_us(arrived_at) - epoch_us(event_time)) / 3600000000.0) AS BIGINT) AS delay_hours,
             count(*) AS deliveries FROM d GROUP BY ALL)
SELECT stream, delay_hours, deliveries, CASE WHEN delay_hours IS NOT NULL THEN
         100.0 * sum(deliveries) OVER (PARTITION BY stream, delay_hours IS NULL ORDER BY delay_hours)
         / sum(deliveries) OVER (PARTITION BY stream, delay_hours IS NULL) END AS within_percentage
FROM h
"""


def automated_traffic_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that browse around the clock, to be left out of traffic reports."""
    return clickstream.around_the_clock(clean_web_events(read_table(spark, data_dir, "web_events")))


def also_bought_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, the five other products that most of its buyers also bought."""
    return shopping.bought_together(clean_purchases(read_table(spark, data_dir, "purchases")))


ALSO_BOUGHT_PRODUCTS_SQL = f"""
WITH b AS (SELECT DISTINCT customer_id, product_id FROM ({CLEAN_PURCHASES_SQL})),
p AS (SELECT a.product_id, o.product_id AS also_bought_id, count(*) AS shared_customers
      FROM b a JOIN b o ON a.customer_id = o.customer_id AND a.product_id <> o.product_id GROUP BY ALL)
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY shared_customers DESC, also_bought_id) AS position,
       also_bought_id, shared_customers
FROM p QUALIFY position <= 5
"""


def customer_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers of each first-order month buy again in later months, and for how much."""
    return shopping.retention_cohorts(clean_purchases(read_table(spark, data_dir, "purchases")))


CUSTOMER_RETENTION_COHORTS_SQL = f"""
WITH o AS (SELECT *, date_trunc('month', order_date) AS m, date_trunc('month', min(order_date) OVER (PARTITION BY customer_id)) AS c
           FROM ({CLEAN_PURCHASES_SQL}) WHERE order_date IS NOT NULL),
s AS (SELECT c, count(DISTINCT customer_id) AS cohort_customers FROM o GROUP BY c)
SELECT strftime(c, '%Y-%m') AS cohort_month, CAST(date_diff('month', c, m) AS INT) AS months_after, cohort_customers,
       count(DISTINCT customer_id) AS active_customers, 100.0 * count(DISTINCT customer_id) / cohort_customers AS retention_percentage,
       CAST(sum(quantity * unit_price) AS DECIMAL(38,2)) AS revenue
FROM o JOIN s USING (c) GROUP BY c, m, cohort_customers
"""


def rolling_28day_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct visitors of the 28 days up to each day, merged from stored daily sketches."""
    path = scratch_path(spark, "daily-visitors")
    parquet_sink(approx.daily_visitor_sketches(clean_web_events(read_table(spark, data_dir, "web_events"))), path)
    return approx.rolling_visitors(spark.read.parquet(path))


def unusual_business_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days whose revenue, order lines or page views are unusual for their weekday and season."""
    orders = clean_purchases(read_table(spark, data_dir, "purchases")).where(F.col("order_date").isNotNull())
    sales = (orders.groupBy(F.col("order_date").alias("day"))
             .agg(F.sum(line_revenue()).cast("double").alias("revenue"), F.count(F.lit(1)).cast("double").alias("order_lines"))
             .unpivot("day", ["revenue", "order_lines"], "measure", "value"))
    events = clean_web_events(read_table(spark, data_dir, "web_events"))
    views = (events.groupBy(F.to_date("event_timestamp").alias("day")).agg(F.count(F.lit(1)).cast("double").alias("value"))
             .select("day", F.lit("page_views").alias("measure"), "value"))
    return analytics.unusual_days(sales.unionByName(views))
