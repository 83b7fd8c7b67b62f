"""Streaming views of the clickstream: running device counts and inactivity sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martlake.operators.clickstream import SESSION_GAP, activity_cells, merged_sessions
from martlake.operators.quality import clean_web_events


def device_counts(events: DataFrame) -> DataFrame:
    """Running count of clean events per exact device value (NULL as its own group)."""
    return clean_web_events(events).groupBy("device_type").agg(F.count(F.lit(1)).alias("events"))


def land_activity(events: DataFrame, path: str, checkpoint: str, gap: str = SESSION_GAP,
                  trigger: dict | None = None) -> StreamingQuery:
    """Store the clicks of each micro-batch summed per customer and slot; keeps no state.

    Events are spread by customer and slot, so a very active account is no hot spot.  Each
    batch has a folder of its own, which a repeated batch replaces.
    """
    def store(batch: DataFrame, batch_id: int) -> None:
        cells = activity_cells(clean_web_events(batch), gap).select("customer_id", "_slot", "_first", "_last", "_events")
        cells.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return (events.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def click_sessions(spark: SparkSession, path: str, gap: str = SESSION_GAP) -> DataFrame:
    """Sessions per customer from what ``land_activity`` stored: start, end (last event) and events.

    Exact for any order of arrival: a late event may join two sessions.
    """
    return merged_sessions(spark.read.parquet(path), gap).select("customer_id", "session_start", "session_end", "events")
