"""Order-feed loads (ETL, ELT, quarantine, reconciliation) and order-event streams."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from martlake.jobs.sqlparts import iso_date_sql
from martlake.plans import order_feed as plan
from martlake.session import scratch_path
from martlake.sources import read_stream_table, read_table, store_report
from martlake.streaming import orders as streams

_AMOUNT = "(CASE WHEN isnan(amount) THEN NULL ELSE amount END)"
_USD = "CAST(round(CAST({a} AS DECIMAL(18,2)) * 0.012, 2) AS DECIMAL(18,2))"


def batch_etl_order_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean-before-load of the order file; returns the replaced clean table."""
    base = scratch_path(spark, "order-feed-etl")
    stored, report = plan.batch_etl(spark, read_table(spark, data_dir, "order_feed"), f"{base}/clean",
                                    f"{base}/quarantine")
    store_report(spark, report, f"{base}/report")
    return stored


BATCH_ETL_ORDER_FEED_SQL = f"""
WITH v AS (SELECT seq, order_id, {iso_date_sql('order_date')} AS d, coalesce({_AMOUNT}, 0) AS a
           FROM order_feed WHERE {iso_date_sql('order_date')} IS NOT NULL)
SELECT order_id, arg_min(d, seq) AS order_date, CAST(arg_min(a, seq) AS DECIMAL(18,2)) AS amount,
       {_USD.format(a='arg_min(a, seq)')} AS amount_usd
FROM v WHERE a > 0 GROUP BY order_id
"""


def batch_elt_order_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw order file untouched, then derive the clean table from it in SQL."""
    suffix = uuid.uuid4().hex[:10]
    database = f"order_feed_elt_{suffix}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{scratch_path(spark, 'order-feed-elt')}'")
    return plan.batch_elt(spark, read_table(spark, data_dir, "order_feed"),
                          f"{database}.orders_raw", f"{database}.orders_clean")


BATCH_ELT_ORDER_FEED_SQL = f"""
WITH v AS (SELECT seq, order_id, order_date, coalesce({_AMOUNT}, 0) AS a FROM order_feed)
SELECT order_id, {iso_date_sql('order_date')} AS order_date, CAST(a AS DECIMAL(18,2)) AS amount,
       {_USD.format(a='a')} AS amount_usd
FROM v WHERE a > 0 QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq) = 1
"""


def order_feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order-file line the ETL leaves out, with the first reason."""
    return plan.quarantine_reasons(read_table(spark, data_dir, "order_feed"))


ORDER_FEED_QUARANTINE_SQL = f"""
WITH r AS (SELECT *, CASE WHEN {iso_date_sql('order_date')} IS NULL THEN 'bad_date'
                          WHEN {_AMOUNT} IS NULL THEN 'missing_amount'
                          WHEN {_AMOUNT} <= 0 THEN 'non_positive_amount' END AS reason
           FROM order_feed),
f AS (SELECT order_id, min(seq) AS first_seq FROM r WHERE reason IS NULL GROUP BY order_id)
SELECT seq, r.order_id, order_date, amount,
       coalesce(reason, CASE WHEN seq <> first_seq THEN 'duplicate_order' END) AS reason
FROM r LEFT JOIN f ON r.order_id = f.order_id
WHERE coalesce(reason, CASE WHEN seq <> first_seq THEN 'duplicate_order' END) IS NOT NULL
"""


def _run_stream_clean(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    base = scratch_path(spark, "order-stream")
    queries = streams.load_order_stream(read_stream_table(spark, data_dir, "order_events"),
                                        f"{base}/orders", f"{base}/rejects", f"{base}/checkpoint")
    streams.run_until_done(queries)
    # a restart with no new input commits nothing new
    streams.run_until_done(streams.load_order_stream(read_stream_table(spark, data_dir, "order_events"),
                                                     f"{base}/orders", f"{base}/rejects",
                                                     f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/orders"), spark.read.parquet(f"{base}/rejects")


def stream_clean_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order events cleaned as they arrive: amount > 0, dollar amount added, no dedup."""
    return _run_stream_clean(spark, data_dir)[0]


def stream_load_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target table of the order-event stream after a run and a restart."""
    return _run_stream_clean(spark, data_dir)[0]


STREAM_CLEAN_ORDER_EVENTS_SQL = f"""
SELECT order_id, CAST({_AMOUNT} AS DECIMAL(18,2)) AS amount, {_USD.format(a=_AMOUNT)} AS amount_usd,
       "timestamp" AS event_time
FROM order_events WHERE {_AMOUNT} > 0
"""

STREAM_LOAD_ORDER_EVENTS_SQL = STREAM_CLEAN_ORDER_EVENTS_SQL


def stream_elt_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land raw order events continuously, then rebuild the clean table from the landed rows."""
    base = scratch_path(spark, "order-stream-elt")
    landing = streams.land_raw_stream(read_stream_table(spark, data_dir, "order_events"), f"{base}/raw",
                                      f"{base}/checkpoint")
    streams.run_until_done(landing)
    return streams.rebuild_clean_orders(spark, f"{base}/raw", f"{base}/clean")


STREAM_ELT_ORDER_EVENTS_SQL = f"""
SELECT order_id, CAST(arg_min(a, ("timestamp", a)) AS DECIMAL(18,2)) AS amount,
       {_USD.format(a='arg_min(a, ("timestamp", a))')} AS amount_usd, min("timestamp") AS event_time
FROM (SELECT order_id, "timestamp", {_AMOUNT} AS a FROM order_events) WHERE a > 0 GROUP BY order_id
"""


def stream_dedup_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct order event once, however its copies arrive."""
    base = scratch_path(spark, "order-stream-dedup")
    for _ in range(2):  # the second run finds nothing new
        streams.run_until_done(streams.load_distinct_events(read_stream_table(spark, data_dir, "order_events"),
                                                            f"{base}/events", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/events").drop("batch")


STREAM_DEDUP_ORDER_EVENTS_SQL = 'SELECT DISTINCT order_id, amount, "timestamp" FROM order_events'


def stream_order_amount_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly counts and dollar totals of accepted order events, late events in their own hour."""
    base = scratch_path(spark, "order-stream-hourly")
    agg = streams.hourly_order_totals(read_stream_table(spark, data_dir, "order_events"))
    streams.run_until_done(streams.write_full_result(agg, f"{base}/hourly", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/hourly")


STREAM_ORDER_AMOUNT_WINDOWS_SQL = f"""
SELECT date_trunc('hour', "timestamp") AS window_start,
       date_trunc('hour', "timestamp") + INTERVAL 1 HOUR AS window_end, count(*) AS events,
       CAST(sum({_USD.format(a=_AMOUNT)}) AS DECIMAL(38,2)) AS amount_usd_total
FROM order_events WHERE {_AMOUNT} > 0 GROUP BY 1, 2
"""


def reconcile_order_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct orders and rows absent from the ETL output, for ETL, ELT and stream."""
    outputs = {"etl": batch_etl_order_feed(spark, data_dir), "elt": batch_elt_order_feed(spark, data_dir),
               "stream": stream_clean_order_events(spark, data_dir)}
    return plan.reconcile(outputs, "etl")


RECONCILE_ORDER_OUTPUTS_SQL = f"""
WITH etl AS ({BATCH_ETL_ORDER_FEED_SQL}), elt AS ({BATCH_ELT_ORDER_FEED_SQL}),
st AS ({STREAM_CLEAN_ORDER_EVENTS_SQL})
SELECT 'etl' AS output_name, count(*) AS row_count, count(DISTINCT order_id) AS distinct_orders,
       0::BIGINT AS not_in_etl FROM etl
UNION ALL
SELECT 'elt', count(*), count(DISTINCT order_id),
       count(*) FILTER (WHERE (order_id, amount_usd) NOT IN (SELECT (order_id, amount_usd) FROM etl)) FROM elt
UNION ALL
SELECT 'stream', count(*), count(DISTINCT order_id),
       count(*) FILTER (WHERE (order_id, amount_usd) NOT IN (SELECT (order_id, amount_usd) FROM etl)) FROM st
"""


def stream_match_order_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order events matched with their arrival log, both read as streams: what was lost or repeated on either side."""
    base = scratch_path(spark, "order-arrivals")
    events, arrivals = (read_stream_table(spark, data_dir, name) for name in ("order_events", "order_arrivals"))
    streams.run_until_done(streams.match_arrivals(events, arrivals, f"{base}/counts", f"{base}/checkpoint"))
    return streams.matched_arrivals(spark, f"{base}/counts")


STREAM_MATCH_ORDER_ARRIVALS_SQL = """
SELECT order_id, event_time, sum(e)::BIGINT AS event_rows, sum(a)::BIGINT AS arrival_rows, min(arrived_at) AS first_arrived_at
FROM (SELECT order_id, "timestamp" AS event_time, 1 AS e, 0 AS a, NULL::TIMESTAMP AS arrived_at FROM order_events
      UNION ALL SELECT order_id, event_time, 0, 1, arrived_at FROM order_arrivals)
GROUP BY order_id, event_time
"""
