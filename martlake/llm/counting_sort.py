"""Stable counting sort of a distributed table by one small-valued column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F


def with_place(rows: DataFrame, digit: str, part: str, within: list[str]) -> DataFrame:
    """Add ``place``, the place from 0 that each row takes when sorted by ``digit``.

    ``part`` numbers stretches of the present order, each small enough for a task, and the
    columns ``within`` order the rows of a stretch.  Rows of equal digit keep that order.
    Rows are counted by digit and stretch; running totals of the counts say where the rows
    of each begin.  A digit that most rows share is spread over all stretches.
    """
    counts = rows.groupBy(digit, part).agg(F.count(F.lit(1)).alias("n"))
    # One row per digit value: they are few, however many rows there are.
    lower = counts.groupBy(digit).agg(F.sum("n").alias("n")).select(
        digit, (F.sum("n").over(W.orderBy(digit)) - F.col("n")).alias("lower"))
    begins = counts.join(lower, digit).select(
        digit, part, (F.col("lower") + F.sum("n").over(W.partitionBy(digit).orderBy(part)) - F.col("n")).alias("begin"))
    numbered = rows.withColumn("row", F.row_number().over(W.partitionBy(digit, part).orderBy(*within)))
    return (numbered.join(begins, [digit, part])
            .withColumn("place", F.col("begin") + F.col("row") - 1).drop("begin", "row"))
