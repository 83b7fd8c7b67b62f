"""Clickstream read as a stream: running device counts and inactivity sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martlake.jobs.sqlparts import CLEAN_EVENTS_SQL
from martlake.session import scratch_path
from martlake.sources import read_stream_table
from martlake.streaming import clicks
from martlake.streaming.orders import run_until_done, write_full_result


def stream_device_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running clean-event counts per device type over the clickstream stream."""
    base = scratch_path(spark, "click-stream-devices")
    agg = clicks.device_counts(read_stream_table(spark, data_dir, "web_events"))
    run_until_done(write_full_result(agg, f"{base}/counts", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/counts")


STREAM_DEVICE_COUNTS_SQL = f"SELECT device_type, count(*) AS events FROM ({CLEAN_EVENTS_SQL}) GROUP BY 1"


def stream_click_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer sessions closed after 30 minutes of inactivity, from the clickstream stream."""
    base = scratch_path(spark, "click-stream-sessions")
    run_until_done(clicks.land_activity(read_stream_table(spark, data_dir, "web_events"), f"{base}/cells", f"{base}/checkpoint"))
    return clicks.click_sessions(spark, f"{base}/cells")


STREAM_CLICK_SESSIONS_SQL = f"""
WITH g AS (SELECT *, event_timestamp - lag(event_timestamp) OVER (PARTITION BY customer_id
                  ORDER BY event_timestamp, event_id) AS d FROM ({CLEAN_EVENTS_SQL})),
s AS (SELECT *, sum((d IS NULL OR d > INTERVAL 30 MINUTE)::INT) OVER (PARTITION BY customer_id
             ORDER BY event_timestamp, event_id, (d IS NULL OR d > INTERVAL 30 MINUTE) DESC
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS k FROM g)
SELECT customer_id, min(event_timestamp) AS session_start, max(event_timestamp) AS session_end,
       count(*) AS events
FROM s GROUP BY customer_id, k
"""
