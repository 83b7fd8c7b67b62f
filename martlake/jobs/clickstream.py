"""Clickstream queries: gaps, sessions, bounces and traffic shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.jobs.sqlparts import CLEAN_EVENTS_SQL, iso_date_sql
from martlake.operators import clickstream as ops
from martlake.operators.quality import clean_web_events
from martlake.operators.sales import daily_sales
from martlake.sources import read_table


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_web_events(read_table(spark, data_dir, "web_events"))


def top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most visited pages over clean events."""
    return ops.top_pages(clean_events(spark, data_dir), 5)


TOP_PAGES_SQL = f"""
SELECT page_url, count(*) AS visits FROM ({CLEAN_EVENTS_SQL}) WHERE page_url IS NOT NULL
GROUP BY page_url ORDER BY visits DESC, page_url ASC LIMIT 5
"""


def event_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean event with the time since the customer's previous event."""
    return ops.event_gaps(clean_events(spark, data_dir))


EVENT_GAPS_SQL = f"""
SELECT *, event_timestamp - lag(event_timestamp) OVER (PARTITION BY customer_id
          ORDER BY event_timestamp, event_id) AS time_diff
FROM ({CLEAN_EVENTS_SQL})
"""

# Copies of one event are peers in the ordering; the flagged copy counts first so
# both copies of a session's first event carry that session's number.
SESSIONIZE_CLICKS_SQL = f"""
WITH g AS ({EVENT_GAPS_SQL}),
f AS (SELECT *, (time_diff IS NULL OR time_diff > INTERVAL 30 MINUTE) AS new_session FROM g)
SELECT *, sum(new_session::BIGINT) OVER (ORDER BY customer_id, event_timestamp, event_id, new_session DESC
          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_id
FROM f
"""


def sessionize_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean events split into 30-minute-inactivity sessions, numbered over all customers."""
    return ops.sessionize(clean_events(spark, data_dir))


def session_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of sessions in the clickstream."""
    return ops.session_count(clean_events(spark, data_dir))


SESSION_COUNT_SQL = f"SELECT count(DISTINCT session_id) AS total_sessions FROM ({SESSIONIZE_CLICKS_SQL})"


def events_per_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event count of every session."""
    return ops.events_per_session(clean_events(spark, data_dir))


EVENTS_PER_SESSION_SQL = f"""
SELECT session_id, any_value(customer_id) AS customer_id, count(*) AS events
FROM ({SESSIONIZE_CLICKS_SQL}) GROUP BY session_id
"""


def bounce_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, single-event sessions and the bounce rate in percent."""
    return ops.bounce_rate(clean_events(spark, data_dir))


BOUNCE_RATE_SQL = f"""
WITH s AS ({EVENTS_PER_SESSION_SQL})
SELECT count(*) AS total_sessions, count(*) FILTER (WHERE events = 1) AS bounced_sessions,
       coalesce(round((count(*) FILTER (WHERE events = 1))::DECIMAL(20,0) * 100
                      / nullif(count(*), 0)::DECIMAL(20,0), 2)::DOUBLE, 0) AS bounce_rate
FROM s
"""


def device_traffic_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of clean events per device type."""
    return ops.device_share(clean_events(spark, data_dir))


DEVICE_TRAFFIC_SHARE_SQL = f"""
SELECT device_type, count(*) * 100.0 / sum(count(*)) OVER () AS traffic_percentage
FROM ({CLEAN_EVENTS_SQL}) WHERE device_type IS NOT NULL GROUP BY device_type
"""


def daily_device_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and visitors per day and device type."""
    return ops.daily_device_traffic(clean_events(spark, data_dir))


DAILY_DEVICE_TRAFFIC_SQL = f"""
SELECT event_timestamp::DATE AS event_date, device_type, count(*) AS events,
       count(DISTINCT customer_id) AS visitors
FROM ({CLEAN_EVENTS_SQL}) GROUP BY 1, 2
"""


def daily_kpi_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, order lines, sessions started and bounces per day."""
    sales = daily_sales(read_table(spark, data_dir, "purchases"))
    traffic = ops.daily_sessions(clean_events(spark, data_dir))
    return (sales.join(traffic, "day", "full")
            .select("day", "revenue", F.coalesce("order_lines", F.lit(0)).alias("order_lines"),
                    F.coalesce("sessions", F.lit(0)).alias("sessions"),
                    F.coalesce("bounces", F.lit(0)).alias("bounces")))


DAILY_KPI_DASHBOARD_SQL = f"""
WITH s AS (SELECT {iso_date_sql('order_date')} AS day,
                  CAST(sum(quantity * unit_price) AS DECIMAL(38,2)) AS revenue, count(*) AS order_lines
           FROM purchases WHERE {iso_date_sql('order_date')} IS NOT NULL GROUP BY 1),
x AS (SELECT session_id, min(event_timestamp)::DATE AS day, count(*) AS n
      FROM ({SESSIONIZE_CLICKS_SQL}) GROUP BY session_id),
t AS (SELECT day, count(*) AS sessions, count(*) FILTER (WHERE n = 1) AS bounces FROM x GROUP BY day)
SELECT coalesce(s.day, t.day) AS day, s.revenue, coalesce(s.order_lines, 0) AS order_lines,
       coalesce(t.sessions, 0) AS sessions, coalesce(t.bounces, 0) AS bounces
FROM s FULL OUTER JOIN t ON s.day = t.day
"""
