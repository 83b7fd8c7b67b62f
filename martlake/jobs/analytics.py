"""Approximate statistics, page importance and customer analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.jobs.sqlparts import CLEAN_EVENTS_SQL
from martlake.operators import analytics as ops
from martlake.operators import approx
from martlake.operators.clickstream import page_moves, session_summary
from martlake.operators.graph import page_rank
from martlake.operators.quality import clean_purchases, clean_web_events
from martlake.operators.sales import daily_sales
from martlake.session import checkpoint_dir
from martlake.sources import read_table


def _clean_events(spark, data_dir):
    return clean_web_events(read_table(spark, data_dir, "web_events"))


def approx_daily_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct logged-in visitors per day (HLL sketches)."""
    events = _clean_events(spark, data_dir).withColumn("event_date", F.to_date("event_timestamp"))
    return approx.approx_distinct_per_group(events, "event_date", "customer_id", out="visitors_estimate")


def approx_top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages with at least 1% of all visits, with their visit counts."""
    return approx.heavy_hitters(_clean_events(spark, data_dir), "page_url", share=0.01)


APPROX_TOP_PAGES_SQL = f"""
SELECT page_url, count(*)::DOUBLE AS visits_estimate FROM ({CLEAN_EVENTS_SQL}) WHERE page_url IS NOT NULL
GROUP BY page_url
HAVING count(*) >= 0.01 * (SELECT count(*) FROM ({CLEAN_EVENTS_SQL}) WHERE page_url IS NOT NULL)
"""


def approx_order_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of accepted order-event amounts."""
    events = read_table(spark, data_dir, "order_events")
    valid = events.where(~F.isnan("amount") & (F.col("amount") > 0))
    return approx.approx_quantiles(valid, "amount")


def approx_session_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of events per session."""
    sizes = session_summary(_clean_events(spark, data_dir))
    return approx.approx_quantiles(sizes, "events", out_type="bigint")


def page_transition_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of pages in the graph of in-session page-to-page moves."""
    return page_rank(page_moves(_clean_events(spark, data_dir))).withColumnRenamed("page", "page_url")


def customer_rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers scored 1-5 on recency, frequency and monetary value, with a segment name."""
    return ops.rfm_segments(clean_purchases(read_table(spark, data_dir, "purchases")))


def daily_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue forecast for the 28 days after the last order date (trend plus weekday effect)."""
    orders = clean_purchases(read_table(spark, data_dir, "purchases"))
    daily = daily_sales(orders.withColumn("order_date", F.col("order_date").cast("string")))
    return ops.forecast_daily_revenue(daily, horizon=28)


def session_purchase_propensity(spark: SparkSession, data_dir: str, weeks: int = 4) -> DataFrame:
    """Each browsing customer's modelled chance to buy within the next weeks.

    The model is learned from what customers did before the last ``weeks`` weeks and who
    bought in them.
    """
    checkpoint_dir(spark)
    cells = ops.browsing_cells(_clean_events(spark, data_dir)).checkpoint()
    cut = F.date_sub(F.to_date(cells.select(F.max("_last")).scalar()), 7 * weeks)
    buyers = clean_purchases(read_table(spark, data_dir, "purchases")).where(F.col("order_date") >= cut)
    past = ops.session_features(cells.where(F.to_date("_first") < cut))
    return ops.purchase_propensity(past, buyers, ops.session_features(cells))
