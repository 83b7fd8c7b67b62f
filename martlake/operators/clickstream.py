"""Clickstream operators: gaps between events, sessions, traffic shares.

Sessions follow the inactivity rule: a customer's events, ordered by time then
event id, start a new session at the first event and after any gap strictly
longer than the session gap (30 minutes by default).

Design.  Events are grouped into (customer, slot) cells, where a slot is a
time interval exactly as wide as the gap.  Two events in one slot are less
than a gap apart, so a session can only start at the first event of a cell,
and only when the cell's first time is more than a gap after the customer's
previous active cell's last time.  Session counts, sizes, bounces and global
session numbers therefore come from the small per-cell summary (a hash
aggregate combined on the map side) and windows over it.  Only event-level
outputs need a window over events, partitioned by (customer, slot): an
account that holds a large share of all events (a crawler) is spread over
as many tasks as it has active slots, never gathered into one.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from martlake.functions import time_bucket
from martlake.operators.ordering import running_offsets
from martlake.session import scratch_path
from martlake.sources.files import parquet_sink

SESSION_GAP = "30 minutes"
EVENT_COLUMNS = ["event_id", "customer_id", "event_timestamp", "page_url", "device_type"]
_CELL = ["customer_id", "_slot"]
_UNITS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}


def gap_seconds(gap: str | int) -> int:
    """Seconds in a gap given as ``"30 minutes"``, ``"1 hour"`` or a number of seconds."""
    if isinstance(gap, int):
        return gap
    m = re.fullmatch(r"\s*(\d+)\s*(second|minute|hour|day)s?\s*", gap)
    if not m:
        raise ValueError(f"unsupported gap: {gap!r}")
    return int(m.group(1)) * _UNITS[m.group(2)]


def _over_gap(diff, seconds: int):
    return diff > F.expr(f"INTERVAL '{seconds}' SECOND")


def activity_cells(events: DataFrame, gap: str | int = SESSION_GAP, *extra: Column) -> DataFrame:
    """One row per (customer_id, _slot) with first/last time, event count and session numbering.

    ``extra`` are further aggregates of a cell's events, so that one scan serves them too.

    ``_prev_last``: last time of the customer's previous active cell; ``_starts``:
    1 when a session starts in this cell; ``session_seq``: the number, within the
    customer, of the session the cell belongs to.
    """
    g = gap_seconds(gap)
    slot = F.col("_slot") if "_slot" in events.columns else time_bucket("event_timestamp", g).alias("_slot")
    cells = ((events.withColumn("_slot", slot) if extra else events.select("customer_id", "event_timestamp", slot))
             .groupBy(*_CELL)
             .agg(F.min("event_timestamp").alias("_first"), F.max("event_timestamp").alias("_last"),
                  F.count(F.lit(1)).alias("_events"), *extra))
    return _with_sessions(cells, g)


def _with_sessions(cells: DataFrame, g: int) -> DataFrame:
    by_customer = W.partitionBy("customer_id").orderBy("_slot")
    cells = cells.withColumn("_prev_last", F.lag("_last").over(by_customer))
    starts = (F.col("_prev_last").isNull()
              | _over_gap(F.col("_first") - F.col("_prev_last"), g)).cast("long")
    return (cells.withColumn("_starts", starts)
            .withColumn("session_seq", F.sum("_starts").over(
                by_customer.rowsBetween(W.unboundedPreceding, W.currentRow))))


def session_summary(events: DataFrame, gap: str | int = SESSION_GAP) -> DataFrame:
    """One row per session: customer_id, session_seq, session_start, session_end, events."""
    return _sessions(activity_cells(events, gap))


def merged_sessions(cells: DataFrame, gap: str | int = SESSION_GAP) -> DataFrame:
    """``session_summary`` from cell counts made piece by piece; a cell may come several times."""
    merged = cells.groupBy(*_CELL).agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"),
                                       F.sum("_events").alias("_events"))
    return _sessions(_with_sessions(merged, gap_seconds(gap)))


def _sessions(cells: DataFrame) -> DataFrame:
    return (cells.groupBy("customer_id", "session_seq")
            .agg(F.min("_first").alias("session_start"), F.max("_last").alias("session_end"),
                 F.sum("_events").alias("events")))


def numbered_cells(events: DataFrame, gap: str | int, column: str) -> DataFrame:
    """Activity cells with one of their columns and ``session_id``: global numbers 1..N in (customer, time) order.

    The cells are stored, because the numbering reads them once more than the result does.
    """
    spark = events.sparkSession
    path = scratch_path(spark, "activity-cells")
    parquet_sink(activity_cells(events, gap).select(*_CELL, column, "session_seq"), path)
    cells = spark.read.parquet(path)
    per_customer = cells.groupBy("customer_id").agg(F.max("session_seq").alias("_sessions"))
    starts = running_offsets(per_customer, [F.col("customer_id").asc()], "_sessions", "_start")
    return (cells.join(starts.select("customer_id", "_start"), "customer_id")
            .withColumn("session_id", (F.col("_start") + F.col("session_seq")).cast("long"))
            .drop("_start"))


def _event_level(events: DataFrame, cells: DataFrame, g: int, extra=()) -> DataFrame:
    """Join events to their cell and derive each event's previous time within the customer."""
    e = events if "_slot" in events.columns else events.withColumn("_slot", time_bucket("event_timestamp", g))
    joined = e.join(cells.select(*_CELL, "_prev_last", *extra), _CELL)
    in_cell = W.partitionBy(*_CELL).orderBy("event_timestamp", "event_id")
    prev = F.coalesce(F.lag("event_timestamp").over(in_cell), F.col("_prev_last"))
    return joined.withColumn("time_diff", F.col("event_timestamp") - prev)


def event_gaps(events: DataFrame) -> DataFrame:
    """Events plus ``time_diff`` to the same customer's previous event (NULL for the first)."""
    g = gap_seconds(SESSION_GAP)
    return _event_level(events, activity_cells(events, g), g).select(*EVENT_COLUMNS, "time_diff")


def sessionize(events: DataFrame, gap: str | int = SESSION_GAP) -> DataFrame:
    """Events with ``time_diff``, ``new_session`` and ``session_id`` numbered 1..N over all customers.

    Ids follow (customer_id, event_timestamp, event_id) order, so each customer's
    sessions carry consecutive ids.  A gap of exactly ``gap`` continues a session.
    """
    g = gap_seconds(gap)
    out = _event_level(events, numbered_cells(events, g, "_prev_last"), g, extra=("session_id",))
    new = F.col("time_diff").isNull() | _over_gap(F.col("time_diff"), g)
    return out.select(*EVENT_COLUMNS, "time_diff", new.alias("new_session"), "session_id")


def session_count(events: DataFrame, gap: str | int = SESSION_GAP) -> DataFrame:
    """Number of sessions (0 on empty input)."""
    return activity_cells(events, gap).agg(
        F.coalesce(F.sum("_starts"), F.lit(0)).cast("long").alias("total_sessions"))


def events_per_session(events: DataFrame, gap: str | int = SESSION_GAP) -> DataFrame:
    """(session_id, customer_id, events) with the global numbering of :func:`sessionize`."""
    return (numbered_cells(events, gap, "_events").groupBy("session_id", "customer_id")
            .agg(F.sum("_events").cast("long").alias("events")))


def bounce_rate(events: DataFrame, gap: str | int = SESSION_GAP) -> DataFrame:
    """Sessions, one-event sessions and 100 * bounced / total (2 places, 0 when no sessions).

    Events that :func:`sessionize` has numbered are counted by their ``session_id``.
    """
    numbered = "session_id" in events.columns
    sizes = (events.groupBy("session_id").agg(F.count(F.lit(1)).alias("events")) if numbered
             else session_summary(events, gap))
    stats = sizes.agg(F.count(F.lit(1)).alias("total_sessions"),
                      F.count_if(F.col("events") == 1).cast("long").alias("bounced_sessions"))
    rate = F.round(F.try_divide(F.col("bounced_sessions").cast("decimal(20,0)") * 100,
                                F.col("total_sessions").cast("decimal(20,0)")), 2)
    return stats.withColumn("bounce_rate", F.coalesce(rate.cast("double"), F.lit(0.0)))


def daily_sessions(events: DataFrame, gap: str | int = SESSION_GAP) -> DataFrame:
    """Sessions started and bounces per day of each session's first event."""
    return (session_summary(events, gap).groupBy(F.to_date("session_start").alias("day"))
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.count_if(F.col("events") == 1).cast("long").alias("bounces")))


FUNNEL_PAGES = ("product", "cart", "checkout")


def session_funnel(events: DataFrame, gap: str | int = SESSION_GAP) -> DataFrame:
    """Percent of sessions that see product, cart and checkout pages, per first day and device.

    Each kind of page counts by itself.  A page's path ends at the first ``?``.
    """
    path = F.coalesce(F.substring_index("page_url", "?", 1), F.lit(""))
    seen = {kind: path.startswith(f"/{kind}/") | (path == f"/{kind}" if kind != "product" else F.lit(False))
            for kind in FUNNEL_PAGES}
    cells = activity_cells(events, gap, F.min(F.struct("event_timestamp", "event_id", "device_type")).alias("_opening"),
                           *[F.bool_or(hit).alias(kind) for kind, hit in seen.items()])
    sessions = cells.groupBy("customer_id", "session_seq").agg(
        F.min("_opening").alias("_opening"), *[F.bool_or(kind).alias(kind) for kind in FUNNEL_PAGES])
    return (sessions.groupBy(F.to_date("_opening.event_timestamp").alias("day"), F.col("_opening.device_type").alias("device_type"))
            .agg(F.count(F.lit(1)).alias("sessions"), *[
                (F.count_if(kind) * F.lit(100.0) / F.count(F.lit(1))).alias(f"{kind}_percentage") for kind in FUNNEL_PAGES]))


def around_the_clock(events: DataFrame, least_events: int = 100, least_hours: int = 20,
                     least_spread_percentage: float = 70.0) -> DataFrame:
    """Accounts whose events are strewn evenly over day and night, not in visits as people's are.

    ``spread_percentage`` compares the hours in which an account was active with those that as
    many events would touch if each came at a random time between its first and last one.
    Visits put several events in an hour and stay far below 100, however many there are.
    Events are counted per hour first, so an account with very many has no more rows than hours.
    """
    hours = (events.groupBy("customer_id", F.date_trunc("hour", "event_timestamp").alias("at"))
             .agg(F.count(F.lit(1)).alias("events")))
    accounts = hours.groupBy("customer_id").agg(
        F.sum("events").alias("events"), F.count(F.lit(1)).alias("active_hours"), F.count_distinct(F.hour("at")).alias("hours_of_day"),
        (F.timestamp_diff("HOUR", F.min("at"), F.max("at")) + 1).alias("span"))
    by_chance = F.col("span") * (1 - F.exp(-F.col("events") / F.col("span")))
    return (accounts.where((F.col("events") >= least_events) & (F.col("hours_of_day") >= least_hours))
            .select("customer_id", "events", "active_hours", "hours_of_day", (F.col("active_hours") * 100 / by_chance).alias("spread_percentage"))
            .where(F.col("spread_percentage") >= least_spread_percentage))


def top_pages(events: DataFrame, k: int = 5) -> DataFrame:
    """The k most visited non-NULL pages; ties to the page first in byte order."""
    return (events.where(F.col("page_url").isNotNull()).groupBy("page_url")
            .agg(F.count(F.lit(1)).alias("visits"))
            .orderBy(F.col("visits").desc(), F.col("page_url").asc()).limit(k))


def device_share(events: DataFrame) -> DataFrame:
    """Percent of events per exact device value; NULL devices leave the denominator."""
    counts = (events.where(F.col("device_type").isNotNull()).groupBy("device_type")
              .agg(F.count(F.lit(1)).alias("_n")))
    all_events = counts.select(F.sum("_n")).scalar()
    return counts.select("device_type",
                         (F.col("_n") * F.lit(100.0) / all_events).alias("traffic_percentage"))


def daily_device_traffic(events: DataFrame) -> DataFrame:
    """Events and distinct visitors per (event_date, device_type)."""
    return (events.groupBy(F.to_date("event_timestamp").alias("event_date"), "device_type")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_distinct("customer_id").alias("visitors")))


def page_moves(events: DataFrame, gap: str | int = SESSION_GAP) -> DataFrame:
    """Weighted page-to-page moves inside sessions: (src, dst, weight).

    Consecutive events of one session (by time, then event id) with both pages
    present give one move.  The previous event of a cell's first event is the
    last event of the customer's previous cell, taken from the small table of
    cell-last pages.
    """
    g = gap_seconds(gap)
    cells = activity_cells(events, g)
    e = events.withColumn("_slot", time_bucket("event_timestamp", g))
    in_cell = W.partitionBy(*_CELL).orderBy("event_timestamp", "event_id")
    w = (e.withColumn("_prev_page", F.lag("page_url").over(in_cell))
         .withColumn("_is_first", F.lag("event_id").over(in_cell).isNull())
         .withColumn("_is_last", F.lead("event_id").over(in_cell).isNull()))
    last_pages = w.where("_is_last").select(*_CELL, F.col("page_url").alias("_last_page"))
    carry = (last_pages.join(cells.select(*_CELL, "_starts"), _CELL)
             .select(*_CELL, "_starts", F.lag("_last_page").over(
                 W.partitionBy("customer_id").orderBy("_slot")).alias("_carry_page")))
    moves = (w.join(carry, _CELL)
             .where(~(F.col("_is_first") & (F.col("_starts") == 1)))
             .select(F.when(F.col("_is_first"), F.col("_carry_page"))
                     .otherwise(F.col("_prev_page")).alias("src"),
                     F.col("page_url").alias("dst")))
    return (moves.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
            .groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight")))
