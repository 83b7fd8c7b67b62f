"""Reports that combine order lines with accounts, products or campaign visits.

Inputs are the cleaned tables.  Rows are summed per customer and day before any window, so a
window over one customer never holds more rows than there are days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from martlake.functions import iso_date, line_revenue, month_key, standard_city, total

CUBE = ("sales_month", "category", "city")
QUANTILES = (50, 90, 99)
# The first parameter utm_campaign with a value, after the first question mark
CAMPAIGN = r"^[^?]*\?(?:[^&]*&)*?utm_campaign=([^&]+)"


def repeat_purchase_intervals(orders: DataFrame, shoppers: DataFrame, percents=QUANTILES) -> DataFrame:
    """Quantiles of the days between a customer's consecutive orders, per sign-up month.

    An order is dated by its earliest line; two orders of one day are 0 days apart.
    Customers without a valid sign-up date form one cohort, NULL.
    """
    dated = orders.where(F.col("order_date").isNotNull())
    placed = dated.groupBy("customer_id", "order_id").agg(F.min("order_date").alias("day"))
    days = placed.groupBy("customer_id", "day").agg(F.count(F.lit(1)).alias("orders"))
    since = F.datediff("day", F.lag("day").over(W.partitionBy("customer_id").orderBy("day"))).cast("bigint")
    gaps = (days.withColumn("since", since).select("customer_id", F.explode(F.array(
        F.struct(F.col("since").alias("days"), F.lit(1).cast("bigint").alias("n")),
        F.struct(F.lit(0).cast("bigint").alias("days"), (F.col("orders") - 1).alias("n")))).alias("g"))
        .select("customer_id", "g.*").where("days IS NOT NULL AND n > 0"))
    cohorts = shoppers.select("customer_id", month_key(iso_date("signup_date")).alias("signup_month"))
    counts = (gaps.groupBy("customer_id", "days").agg(F.sum("n").alias("n")).join(cohorts, "customer_id", "left")
              .groupBy("signup_month", "days").agg(F.sum("n").alias("n")))
    cohort = W.partitionBy("signup_month")
    ranked = counts.select("signup_month", "days", F.sum("n").over(cohort).alias("intervals"),
                           F.sum("n").over(cohort.orderBy("days")).alias("reached"))
    return (ranked.withColumn("percent", F.explode(F.array(*[F.lit(p) for p in percents])))
            .where("reached * 100 >= percent * intervals")
            .groupBy("signup_month", (F.col("percent") / 100).alias("quantile"), "intervals").agg(F.min("days").alias("days")))


def sales_cube(orders: DataFrame, products: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Order lines, buyers and revenue for every subset of month, category and customer city.

    ``by_*`` tells by what a row is split; where false, the column is NULL and covers all
    values.  Lines are summed per month, product and customer before the joins.
    """
    base = (orders.withColumn("revenue", line_revenue())
            .groupBy(month_key("order_date").alias("sales_month"), "product_id", "customer_id")
            .agg(F.count(F.lit(1)).alias("lines"), total("revenue").alias("revenue"))
            .join(products.select("product_id", "category"), "product_id", "left")
            .join(shoppers.select("customer_id", standard_city("city").alias("city")), "customer_id", "left"))
    split = {name: (F.grouping(name) == 0).alias(f"by_{name.removeprefix('sales_')}") for name in CUBE}
    return (base.cube(*CUBE).agg(*split.values(), F.sum("lines").alias("order_lines"),
                                 F.count_distinct("customer_id").alias("buyers"), total("revenue").alias("revenue"))
            .where("order_lines > 0")
            .select("by_month", "by_category", "by_city", *CUBE, "order_lines", "buyers", "revenue"))


def campaign_revenue(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Revenue per campaign; a line belongs to the buyer's latest campaign visit up to its day.

    Lines without such a visit are summed under a NULL campaign.
    """
    campaign = F.nullif(F.regexp_extract("page_url", CAMPAIGN, 1), F.lit(""))
    visits = (events.withColumn("campaign", campaign).where(F.col("campaign").isNotNull())
              .groupBy("customer_id", F.to_date("event_timestamp").alias("day"))
              .agg(F.max(F.struct("event_timestamp", "event_id", "campaign")).alias("visit")))
    sales = (orders.where(F.col("order_date").isNotNull()).withColumn("revenue", line_revenue())
             .groupBy("customer_id", F.col("order_date").alias("day"))
             .agg(F.count(F.lit(1)).alias("lines"), total("revenue").alias("revenue")))
    latest = F.last("visit.campaign", ignorenulls=True).over(
        W.partitionBy("customer_id").orderBy("day").rowsBetween(W.unboundedPreceding, W.currentRow))
    credited = (sales.join(visits, ["customer_id", "day"], "full").withColumn("campaign", latest)
                .where(F.col("lines").isNotNull()))
    return credited.groupBy("campaign").agg(F.sum("lines").alias("order_lines"), F.count_distinct("customer_id").alias("buyers"),
                                            total("revenue").alias("revenue"))


def arrival_delays(deliveries: DataFrame) -> DataFrame:
    """Deliveries (stream, event_time, arrived_at) by whole hours of delay, rounded down.

    ``within_percentage`` is the share of a stream's deliveries with a known delay that came
    this fast or faster: the cover a watermark of that many hours gives.
    """
    late = F.col("arrived_at") - F.col("event_time")
    hours = F.extract(F.lit("DAY"), "late") * 24 + F.extract(F.lit("HOUR"), "late")
    below = F.col("late") < F.make_dt_interval(F.lit(0), F.col("hours"))
    counts = (deliveries.select("stream", late.alias("late")).withColumn("hours", hours.cast("int"))
              .groupBy("stream", (F.col("hours") - below.cast("int")).cast("bigint").alias("delay_hours"))
              .agg(F.count(F.lit(1)).alias("deliveries")))
    known = F.when(F.col("delay_hours").isNotNull(), F.col("deliveries"))
    stream = W.partitionBy("stream")
    share = F.sum(known).over(stream.orderBy(F.col("delay_hours").asc_nulls_last())) * F.lit(100.0) / F.sum(known).over(stream)
    return counts.withColumn("within_percentage", F.when(F.col("delay_hours").isNotNull(), share))


def bought_together(purchases: DataFrame, top: int = 5, block: int = 500) -> DataFrame:
    """For each product, the ``top`` other products that most of its buyers also bought.

    Products are paired within each customer's basket.  A basket of more than ``block`` products
    is cut in blocks that are paired with the whole basket in tasks of their own, so an account
    that buys the entire catalog is spread out.  The pairs are counted before they are shuffled.
    """
    bought = purchases.where(F.col("product_id").isNotNull()).select("customer_id", "product_id").distinct()
    blocks = (bought.groupBy("customer_id").agg(F.ceil(F.count(F.lit(1)) / block).alias("blocks"), F.count(F.lit(1)).alias("products"))
              .where("products > 1").drop("products"))
    baskets = bought.join(blocks, "customer_id")
    one = baskets.select("customer_id", "product_id", F.pmod(F.xxhash64("product_id"), F.col("blocks")).alias("part"))
    other = baskets.select("customer_id", F.col("product_id").alias("also_bought_id"),
                           F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("part"))
    shared = (one.join(other, ["customer_id", "part"]).where("product_id != also_bought_id")
              .groupBy("product_id", "also_bought_id").agg(F.count(F.lit(1)).alias("shared_customers")))
    best = W.partitionBy("product_id").orderBy(F.desc("shared_customers"), "also_bought_id")
    return (shared.withColumn("position", F.row_number().over(best)).where(F.col("position") <= top)
            .select("product_id", "position", "also_bought_id", "shared_customers"))


def retention_cohorts(orders: DataFrame) -> DataFrame:
    """Customers of each first-order month who buy again in later months, and for how much.

    Lines are summed per customer and month first, so the window over one customer holds no
    more rows than there are months.  Lines without a date are left out.
    """
    months = (orders.where(F.col("order_date").isNotNull()).withColumn("revenue", line_revenue())
              .groupBy("customer_id", F.trunc("order_date", "month").alias("month")).agg(total("revenue").alias("revenue")))
    first = F.min("month").over(W.partitionBy("customer_id"))
    after = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    active = (months.withColumn("cohort", first).groupBy(month_key("cohort").alias("cohort_month"), after.alias("months_after"))
              .agg(F.count(F.lit(1)).alias("active_customers"), total("revenue").alias("revenue")))
    # Every customer of a cohort is active in its first month.
    size = F.max(F.when(F.col("months_after") == 0, F.col("active_customers"))).over(W.partitionBy("cohort_month"))
    return active.select("cohort_month", "months_after", size.alias("cohort_customers"), "active_customers",
                         (F.col("active_customers") * F.lit(100.0) / size).alias("retention_percentage"), "revenue")
