"""A revenue summary and an amount history kept right while orders are sent again.

Deliveries are stretches of the order file, applied in file order.  What a delivery adds is
worked out against the lines stored before it and kept in a folder of its own.  A delivery
that is applied again, after a failure or by mistake, replaces its folder by the same rows.
Stored lines are looked up by the delivery's span of order ids, so Parquet statistics rule out
most files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from martlake.functions import MONEY, iso_date, nan_to_null
from martlake.sources import parquet_sink

LINE_SCHEMA = "order_id BIGINT, seq BIGINT, order_date DATE, amount DECIMAL(18,2), delivery BIGINT"
CHANGE_SCHEMA = "order_date DATE, orders BIGINT, revenue DECIMAL(38,2)"


def _positive(lines: DataFrame) -> DataFrame:
    """(order_id, seq, order_date, amount) of the lines with an amount over 0."""
    return (lines.where(nan_to_null("amount") > 0)
            .select("order_id", "seq", iso_date("order_date").alias("order_date"), F.col("amount").cast(MONEY).alias("amount")))


def _latest(lines: DataFrame) -> DataFrame:
    """(order_id, last): the line of each order with the highest ``seq``."""
    return lines.groupBy("order_id").agg(F.max(F.struct("seq", "order_date", "amount")).alias("last"))


def _store(spark: SparkSession, lines: DataFrame, folder: str, delivery: int) -> DataFrame:
    parquet_sink(lines, f"{folder}/delivery={delivery}")
    return spark.read.schema(LINE_SCHEMA).parquet(folder).where(F.col("delivery") == delivery)


def _before(spark: SparkSession, lines: DataFrame, folder: str) -> DataFrame:
    """The latest line of each order stored from earlier parts of the file than ``lines``."""
    start, low, high = lines.agg(F.min("seq"), F.min("order_id"), F.max("order_id")).first()
    stored = spark.read.schema(LINE_SCHEMA).parquet(folder).where(F.col("seq") < F.lit(start))
    return _latest(stored.where(F.col("order_id").between(F.lit(low), F.lit(high)) | F.col("order_id").isNull()))


def apply_corrections(spark: SparkSession, lines: DataFrame, delivery: int, folder: str) -> None:
    """Add a delivery of order lines to the daily revenue summary under ``folder``.

    An order counts once, on the day and with the amount of its last line that has a real date
    and an amount over 0.  A later line takes the earlier one's amount off its day again.
    """
    valid = _positive(lines).where(F.col("order_date").isNotNull())
    new = _store(spark, _latest(valid).select("order_id", "last.*"), f"{folder}/lines", delivery)
    old = _before(spark, new, f"{folder}/lines").select(F.col("order_id").alias("old_id"), "last")
    replaced = new.join(old, F.col("order_id").eqNullSafe(F.col("old_id"))).select("last.*")
    signed = (new.select("order_date", F.lit(1).alias("sign"), "amount")
              .unionByName(replaced.select("order_date", F.lit(-1).alias("sign"), "amount")))
    changes = signed.groupBy("order_date").agg(F.sum("sign").alias("orders"),
                                               F.sum(F.col("sign") * F.col("amount")).cast("decimal(38,2)").alias("revenue"))
    parquet_sink(changes, f"{folder}/changes/delivery={delivery}")
    # One row per day and delivery, however many orders there are.
    summary = (spark.read.schema(CHANGE_SCHEMA).parquet(f"{folder}/changes").groupBy("order_date")
               .agg(F.sum("orders").alias("orders"), F.sum("revenue").cast("decimal(38,2)").alias("revenue")).where("orders > 0"))
    parquet_sink(summary, f"{folder}/summary")


def add_amount_versions(spark: SparkSession, lines: DataFrame, delivery: int, folder: str) -> None:
    """Add a delivery of order lines to the amount history under ``folder``.

    Lines without an amount over 0 are skipped.  A line starts a version if its amount differs
    from that of the order's line before it, in this delivery or an earlier one.
    """
    valid = _positive(lines)
    parquet_sink(_latest(valid).select("order_id", "last.*"), f"{folder}/lines/delivery={delivery}")
    old = _before(spark, valid, f"{folder}/lines").select(F.col("order_id").alias("old_id"), F.col("last.amount").alias("old"))
    in_order = F.lag("amount").over(W.partitionBy("order_id").orderBy("seq"))
    starts = (valid.withColumn("earlier", in_order).join(old, F.col("order_id").eqNullSafe(F.col("old_id")), "left")
              .where(~F.col("amount").eqNullSafe(F.coalesce("earlier", "old"))))
    parquet_sink(starts.select("order_id", "seq", "order_date", "amount"), f"{folder}/versions/delivery={delivery}")


def amount_history(spark: SparkSession, folder: str) -> DataFrame:
    """(order_id, amount, valid_from, valid_to): a version ends where the order's next one starts."""
    following = F.lead("seq").over(W.partitionBy("order_id").orderBy("seq"))
    return (spark.read.schema(LINE_SCHEMA).parquet(f"{folder}/versions")
            .select("order_id", "amount", F.col("seq").alias("valid_from"), following.alias("valid_to")))
