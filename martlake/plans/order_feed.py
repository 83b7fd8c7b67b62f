"""The rupee order file loaded three ways: batch ETL, batch ELT and daily increments.

File order is the ``seq`` column.  "First line per order" always means lowest
``seq`` among the lines still in play, picked with a grouped ``min`` over a
struct led by ``seq`` (combined on the map side, so an order id repeated many
times costs no more than any other).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.functions import INR_TO_USD, MONEY, iso_date, nan_to_null, to_usd
from martlake.operators.quality import keep_first
from martlake.sources import create_table_as, csv_scan, parquet_sink, table_replace
from martlake.streaming.orders import load_order_stream, run_until_done

CLEAN_COLUMNS = ["order_id", "order_date", "amount", "amount_usd"]


def _filled_amount():
    """Amount with NULL and NaN read as 0."""
    return F.coalesce(nan_to_null("amount"), F.lit(0.0))


def etl_clean(raw: DataFrame, rate=INR_TO_USD) -> DataFrame:
    """Clean-before-load rules: valid dates only, amounts filled then > 0, first line per order."""
    dated = raw.withColumn("_date", iso_date("order_date")).where(F.col("_date").isNotNull())
    positive = dated.withColumn("_amount", _filled_amount()).where(F.col("_amount") > 0)
    first = keep_first(positive.select("order_id", "seq", "_date", "_amount"), ["order_id"], ["seq"])
    return first.select("order_id", F.col("_date").alias("order_date"),
                        F.col("_amount").cast(MONEY).alias("amount"),
                        to_usd(F.col("_amount"), rate).alias("amount_usd"))


def quarantine_reasons(raw: DataFrame) -> DataFrame:
    """Every line the ETL leaves out, with the first reason that excludes it.

    Reasons in order: bad_date, missing_amount, non_positive_amount,
    duplicate_order (a lower ``seq`` of the same order passed the earlier checks).
    """
    amount = nan_to_null("amount")
    first_check = (F.when(iso_date("order_date").isNull(), "bad_date")
                   .when(amount.isNull(), "missing_amount")
                   .when(amount <= 0, "non_positive_amount"))
    checked = raw.withColumn("reason", first_check)
    survivors = (checked.where(F.col("reason").isNull()).groupBy(F.col("order_id").alias("_order"))
                 .agg(F.min("seq").alias("_first_seq")))
    joined = checked.join(survivors, F.col("order_id").eqNullSafe(F.col("_order")), "left")
    reason = F.coalesce(F.col("reason"),
                        F.when(F.col("seq") != F.col("_first_seq"), F.lit("duplicate_order")))
    return (joined.select("seq", "order_id", "order_date", "amount", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def batch_etl(spark: SparkSession, raw: DataFrame, table_path: str, quarantine_path: str | None = None,
              rate=INR_TO_USD) -> tuple[DataFrame, dict]:
    """Extract, clean, then replace the clean table; optionally store the quarantined lines.

    Returns the stored table and a report with rows extracted and rows kept.
    """
    extracted = raw.select(F.count(F.lit(1))).first()[0]
    parquet_sink(etl_clean(raw, rate), table_path)
    if quarantine_path:
        parquet_sink(quarantine_reasons(raw), quarantine_path)
    stored = spark.read.parquet(table_path)
    report = {"rows_extracted": extracted, "rows_kept": stored.select(F.count(F.lit(1))).first()[0]}
    return stored, report


# The ELT transform, run by the warehouse on the stored raw table.
ELT_TRANSFORM_SQL = """
SELECT order_id,
       CASE WHEN order_date RLIKE '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$'
            THEN try_to_date(order_date, 'yyyy-MM-dd') END AS order_date,
       CAST(amount AS DECIMAL(18,2)) AS amount,
       CAST(round(CAST(amount AS DECIMAL(18,2)) * CAST({rate} AS DECIMAL(10,6)), 2) AS DECIMAL(18,2))
         AS amount_usd
FROM (
  SELECT order_id, first.order_date AS order_date, first.amount AS amount
  FROM (
    SELECT order_id, min(struct(seq, order_date, amount)) AS first
    FROM (SELECT seq, order_id, order_date,
                 coalesce(CASE WHEN isnan(amount) THEN NULL ELSE amount END, 0D) AS amount
          FROM {raw_table})
    WHERE amount > 0
    GROUP BY order_id))
"""


def batch_elt(spark: SparkSession, raw: DataFrame, raw_table: str, clean_table: str,
              rate=INR_TO_USD) -> DataFrame:
    """Load-then-transform: store the raw rows untouched, then rebuild the clean table in SQL.

    ``raw_table`` and ``clean_table`` are catalog table names; the clean table is
    dropped and recreated from the stored raw table on every run.
    """
    table_replace(raw, raw_table)
    return create_table_as(spark, clean_table, ELT_TRANSFORM_SQL.format(rate=rate, raw_table=raw_table))


def load_new_orders(spark: SparkSession, deliveries: DataFrame, target_path: str,
                    rate=INR_TO_USD) -> None:
    """Apply one or more daily deliveries to the clean table, adding only unseen order ids.

    ``deliveries`` holds order-file lines plus ``delivery`` (the arrival order).
    Each delivery is cleaned with the ETL rules; an order id is taken from the
    earliest delivery that holds a valid line for it (lowest ``seq`` within it)
    and appended only if the target does not have it yet, so a repeated
    delivery adds nothing.
    """
    dated = deliveries.withColumn("_date", iso_date("order_date")).where(F.col("_date").isNotNull())
    positive = dated.withColumn("_amount", _filled_amount()).where(F.col("_amount") > 0)
    first = keep_first(positive.select("order_id", "delivery", "seq", "_date", "_amount"),
                       ["order_id"], ["delivery", "seq"])
    clean = first.select("order_id", F.col("_date").alias("order_date"),
                         F.col("_amount").cast(MONEY).alias("amount"),
                         to_usd(F.col("_amount"), rate).alias("amount_usd"))
    jpath = spark._jvm.org.apache.hadoop.fs.Path(target_path)
    exists = jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath)
    if exists:
        loaded = spark.read.parquet(target_path).select("order_id")
        clean = clean.join(loaded, "order_id", "left_anti")
    clean.write.mode("append").option("compression", "zstd").parquet(target_path)


def reconcile(outputs: dict[str, DataFrame], baseline: str = "etl") -> DataFrame:
    """Rows, distinct orders and rows absent from the baseline output, per named output.

    NULL order ids and amounts are equal to each other.
    """
    ref = outputs[baseline].select(F.col("order_id").alias("_order"), F.col("amount_usd").alias("_usd")).distinct()
    in_ref = F.col("order_id").eqNullSafe(F.col("_order")) & F.col("amount_usd").eqNullSafe(F.col("_usd"))
    parts = None
    for name, df in outputs.items():
        missing = (F.lit(0).cast("long") if name == baseline else
                   df.select("order_id", "amount_usd")
                   .join(ref, in_ref, "left_anti")
                   .select(F.count(F.lit(1))).scalar())
        stats = df.agg(F.count(F.lit(1)).alias("row_count"),
                       F.count_distinct("order_id").alias("distinct_orders"))
        row = stats.select(F.lit(name).alias("output_name"), "row_count", "distinct_orders",
                           missing.alias("not_in_etl"))
        parts = row if parts is None else parts.unionByName(row)
    return parts


def read_order_csv(spark: SparkSession, path: str) -> DataFrame:
    """Order lines of a CSV file, or of a folder of them in name order, with their place as ``seq``."""
    lines = csv_scan(spark, path, "order_id BIGINT, order_date STRING, amount DOUBLE")
    # Within a block of a file, the generated ids grow from line to line.
    place = F.struct(F.input_file_name().alias("file"), F.input_file_block_start().alias("block"),
                     F.monotonically_increasing_id().alias("line"))
    return lines.select(place.alias("seq"), "order_id", "order_date", "amount")


def csv_warehouse_run(spark: SparkSession, csv_path: str, events: DataFrame, database: str, folder: str) -> DataFrame:
    """Load an order file by ETL and by ELT and its event stream, and show the results per order.

    The ETL table, its quarantined lines and the streamed events are stored under ``folder``,
    the ELT tables in ``database``.  Running again replaces the tables and takes
    only new events.  An order that a load lacks has NULL there, and no events count as 0.
    """
    raw = read_order_csv(spark, csv_path)
    etl, _ = batch_etl(spark, raw, f"{folder}/clean", f"{folder}/quarantine")
    elt = batch_elt(spark, raw, f"{database}.orders_raw", f"{database}.orders_clean")
    run_until_done(load_order_stream(events, f"{folder}/events", f"{folder}/rejected_events", f"{folder}/checkpoint"))
    loads = {"etl": etl, "elt": elt, "stream": spark.read.parquet(f"{folder}/events")}
    # Stacked and grouped, the three need one shuffle and NULL order ids meet.
    rows = None
    for name, load in loads.items():
        part = load.select("order_id", F.lit(name).alias("load"), "amount_usd")
        rows = part if rows is None else rows.unionByName(part)

    def of(name: str):
        return F.when(F.col("load") == name, F.col("amount_usd"))

    return rows.groupBy("order_id").agg(
        F.max(of("etl")).alias("etl_amount_usd"), F.max(of("elt")).alias("elt_amount_usd"),
        F.count_if(F.col("load") == "stream").alias("stream_events"),
        F.sum(of("stream")).cast("decimal(38,2)").alias("stream_amount_usd"))
