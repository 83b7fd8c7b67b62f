"""Approximate aggregates with bounded memory per task.

* distinct visitors: HyperLogLog sketches (exact while a sketch is still a
  small list of coupons, about 2% error beyond);
* quantiles: ``percentile_approx`` (Greenwald-Khanna), rank error 1/accuracy;
* heavy hitters: a frequent-items sketch names a few candidates, which are then
  counted exactly with a broadcast semi-join of that bounded size.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_per_group(df: DataFrame, group, col: str, lg_k: int = 14,
                              out: str = "estimate") -> DataFrame:
    """Estimated distinct ``col`` values per group from mergeable HLL sketches."""
    return (df.groupBy(group).agg(F.hll_sketch_agg(col, lg_k).alias("_sketch"))
            .select(group, F.hll_sketch_estimate("_sketch").cast("double").alias(out)))


def approx_quantiles(df: DataFrame, col: str, quantiles=QUANTILES, accuracy: int = 10000,
                     out: str | None = None, out_type: str = "double") -> DataFrame:
    """One row per quantile with a value of ``col`` whose rank is within N/accuracy of q*N."""
    out = out or col
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    values = df.agg(F.percentile_approx(col, qs, accuracy).alias("_v"))
    return values.select(F.inline(F.arrays_zip(qs.alias("quantile"), F.col("_v").alias(out)))) \
        .select(F.col("quantile").cast("double"), F.col(out).cast(out_type))


def heavy_hitters(df: DataFrame, col: str, share: float = 0.01) -> DataFrame:
    """Every value of ``col`` with at least ``share`` of the non-NULL rows, with its count.

    A frequent-items sketch of 100 / share counters misjudges a count by a few hundredths of
    ``share`` at most, so every such value is among its first 2 / share.  These few
    candidates are then counted exactly.
    """
    items = df.where(F.col(col).isNotNull()).select(F.col(col).alias("item"))
    total = items.select(F.count(F.lit(1))).scalar()
    top = F.call_function("approx_top_k", F.col("item"), F.lit(math.ceil(2 / share)), F.lit(math.ceil(100 / share)))
    candidates = items.agg(top.alias("top")).select(F.explode("top.item").alias("item"))
    exact = (items.join(F.broadcast(candidates), "item", "left_semi")
             .groupBy("item").agg(F.count(F.lit(1)).alias("visits")))
    return (exact.where(F.col("visits") >= F.lit(share) * total)
            .select(F.col("item").alias(col), F.col("visits").cast("double").alias("visits_estimate")))


def daily_visitor_sketches(events: DataFrame, lg_k: int = 14) -> DataFrame:
    """(event_date, visitors): one mergeable sketch of the visitors of each day, for storage."""
    return (events.groupBy(F.to_date("event_timestamp").alias("event_date"))
            .agg(F.hll_sketch_agg("customer_id", lg_k).alias("visitors")))


def rolling_visitors(daily: DataFrame, days: int = 28) -> DataFrame:
    """Estimated distinct visitors of the ``days`` calendar days up to each stored day.

    ``daily`` holds the rows of :func:`daily_visitor_sketches`.  Each sketch is handed to the
    days whose span it falls in and merged there, so a visitor of several days counts once.
    """
    later = F.explode(F.transform(F.sequence(F.lit(0), F.lit(days - 1)), lambda n: F.date_add("event_date", n)))
    spans = daily.select(later.alias("event_date"), "visitors").join(daily.select("event_date"), "event_date", "left_semi")
    return (spans.groupBy("event_date").agg(F.hll_union_agg("visitors").alias("visitors"))
            .select("event_date", F.hll_sketch_estimate("visitors").cast("double").alias("visitors_estimate")))
