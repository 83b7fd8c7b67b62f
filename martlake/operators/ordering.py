"""Global running sums without a single-partition window.

A window with ``orderBy`` but no ``partitionBy`` moves every row into one task.
Numbering all sessions or ranking all customers must not do that, so the
running sum is taken in two levels: rows are range-partitioned on the order,
each partition sums locally, and the per-partition totals (one row per
partition, so their size is bounded by the partition count) are prefix-summed
and broadcast back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from martlake.session import checkpoint_dir


def running_offsets(df: DataFrame, order: list[Column], weight: str, out: str = "offset",
                    partitions: int | None = None) -> DataFrame:
    """Add ``out``: the sum of ``weight`` over all rows strictly before each row in ``order``.

    ``order`` should be a total order (ties split arbitrarily otherwise).  The
    range-partitioned input is checkpointed to the shared folder so partition
    numbers stay fixed if tasks are retried.
    """
    spark = df.sparkSession
    n = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    checkpoint_dir(spark)
    ranged = (df.repartitionByRange(n, *order)
              .withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    before_in_part = W.partitionBy("_part").orderBy(*order).rowsBetween(W.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.coalesce(F.sum(weight).over(before_in_part), F.lit(0)))
    totals = ranged.groupBy("_part").agg(F.sum(weight).alias("_total"))
    before_part = W.orderBy("_part").rowsBetween(W.unboundedPreceding, -1)
    starts = totals.select("_part", F.coalesce(F.sum("_total").over(before_part), F.lit(0))
                           .alias("_start"))
    return (local.join(F.broadcast(starts), "_part")
            .select(*df.columns, (F.col("_start") + F.col("_local")).cast("long").alias(out)))


def rank_desc(df: DataFrame, value: str, out: str = "rank") -> DataFrame:
    """SQL ``RANK()`` over ``value`` descending (NULLs last), computed without one task.

    Rank is 1 plus the number of rows with a strictly higher value, so equal
    values share a rank and leave a gap.  Rows are first grouped by value; the
    running count over the distinct values gives each value's rank, which is
    joined back (NULL-safe).
    """
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    ranked = running_offsets(counts, [F.col(value).desc_nulls_last()], "_n", "_ahead")
    ranked = ranked.select(F.col(value).alias("_v"), (F.col("_ahead") + 1).cast("int").alias(out))
    return (df.join(ranked, df[value].eqNullSafe(ranked["_v"]), "inner").drop("_v"))
