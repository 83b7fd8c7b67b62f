"""Customer and revenue analytics: RFM segments, a daily revenue forecast and
purchase propensity from browsing sessions.

Score cut points come from approximate quantiles (one small aggregate), models
are Spark ML estimators trained on distributed feature tables; nothing is
collected but a handful of cut points and model coefficients.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from martlake.functions import line_revenue
from martlake.operators.clickstream import SESSION_GAP, activity_cells

QUINTILE_CUTS = (0.2, 0.4, 0.6, 0.8)

# RFM segment rules, checked in order: (name, condition on the 1-5 scores)
SEGMENT_RULES = (
    ("champions", "r_score >= 4 AND f_score >= 4 AND m_score >= 4"),
    ("loyal", "r_score >= 3 AND f_score >= 4"),
    ("big_spenders", "m_score >= 5"),
    ("new", "r_score >= 4 AND f_score <= 2"),
    ("promising", "r_score >= 3 AND f_score <= 3"),
    ("at_risk", "r_score <= 2 AND f_score >= 3"),
    ("lost", "r_score <= 2 AND f_score <= 2"),
)


def _score(value, cuts, higher_is_better: bool = True):
    """1..5 from the number of quintile cut points below the value."""
    above = sum(F.when(value > cuts[i], 1).otherwise(0) for i in range(len(QUINTILE_CUTS)))
    score = F.lit(1) + above
    return score if higher_is_better else F.lit(6) - score


def rfm_segments(orders: DataFrame) -> DataFrame:
    """Recency, frequency and monetary value per customer, quintile scores and a segment.

    ``orders`` are cleaned order lines (parsed ``order_date``).  Recency is days
    from the customer's last order to the latest order date in the data.
    """
    dated = orders.where(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
    latest = dated.select(F.max("order_date")).scalar()
    # An order exported again has several lines; it counts once.
    per_order = (dated.withColumn("_rev", line_revenue()).groupBy("customer_id", "order_id")
                 .agg(F.max("order_date").alias("order_date"), F.max("_rev").alias("_rev")))
    per_customer = (per_order.groupBy("customer_id")
                    .agg(F.datediff(latest, F.max("order_date")).alias("recency_days"),
                         F.count(F.lit(1)).alias("frequency"),
                         F.sum("_rev").cast("decimal(38,2)").alias("monetary")))
    qs = F.array(*[F.lit(q) for q in QUINTILE_CUTS])
    cuts = per_customer.agg(
        F.percentile_approx("recency_days", qs, 10000).alias("r"),
        F.percentile_approx("frequency", qs, 10000).alias("f"),
        F.percentile_approx(F.col("monetary").cast("double"), qs, 10000).alias("m"))
    r_cuts, f_cuts, m_cuts = (cuts.select(F.col(c)).scalar() for c in ("r", "f", "m"))
    scored = per_customer.select(
        "*",
        _score(F.col("recency_days"), [r_cuts[i] for i in range(4)], False).alias("r_score"),
        _score(F.col("frequency"), [f_cuts[i] for i in range(4)]).alias("f_score"),
        _score(F.col("monetary").cast("double"), [m_cuts[i] for i in range(4)]).alias("m_score"))
    segment = F.lit("needs_attention")
    for name, rule in reversed(SEGMENT_RULES):
        segment = F.when(F.expr(rule), F.lit(name)).otherwise(segment)
    return scored.withColumn("segment", segment)


def _calendar_features(df: DataFrame, origin: dt.date) -> DataFrame:
    return (df.withColumn("t", F.datediff("day", F.lit(origin)).cast("double"))
            .withColumn("dow", (F.dayofweek("day") - 1).cast("double")))


def forecast_daily_revenue(daily: DataFrame, horizon: int = 28) -> DataFrame:
    """Forecast ``revenue`` for the ``horizon`` days after the last day of ``daily`` (day, revenue).

    A linear trend plus a day-of-week effect, fitted with Spark ML by a loss that gives
    days with single very large orders little weight; the history is one row per day, so the training table stays small.
    """
    history = daily.where(F.col("day").isNotNull() & F.col("revenue").isNotNull()) \
        .select("day", F.col("revenue").cast(DoubleType()).alias("label"))
    span = history.agg(F.min("day").alias("a"), F.max("day").alias("b")).first()
    if span["a"] is None:
        return history.select(F.col("day").alias("forecast_date"), F.col("label").alias("forecast_revenue"))
    origin, last = span["a"], span["b"]
    encode = OneHotEncoder(inputCols=["dow"], outputCols=["dow_vec"], dropLast=True)
    assemble = VectorAssembler(inputCols=["t", "dow_vec"], outputCol="features")
    model = Pipeline(stages=[encode, assemble, LinearRegression(regParam=0.0, loss="huber")]).fit(
        _calendar_features(history, origin))
    spark = daily.sparkSession
    future = spark.range(1, horizon + 1).select(F.date_add(F.lit(last), F.col("id").cast("int")).alias("day"))
    predicted = model.transform(_calendar_features(future, origin))
    return predicted.select(F.col("day").alias("forecast_date"),
                            F.col("prediction").alias("forecast_revenue"))


def browsing_cells(events: DataFrame) -> DataFrame:
    """Clean events summed per customer and half-hour slot, all that the browsing features need."""
    return activity_cells(events, SESSION_GAP, *[
        F.count_if(F.coalesce(F.col("page_url").startswith(f"/{page}"), F.lit(False))).alias(name)
        for name, page in (("cart_views", "cart"), ("product_views", "product"), ("searches", "search"))])


def session_features(cells: DataFrame) -> DataFrame:
    """Browsing features per customer from ``browsing_cells``."""
    counts = ("cart_views", "product_views", "searches")
    sessions = cells.groupBy("customer_id", "session_seq").agg(
        F.sum("_events").alias("events"), *[F.sum(c).alias(c) for c in counts], F.collect_set(F.to_date("_first")).alias("days"))
    return sessions.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("sessions"), F.avg("events").alias("events_per_session"),
        F.avg((F.col("events") == 1).cast("double")).alias("bounce_share"), F.sum("events").alias("events"),
        *[F.sum(c).alias(c) for c in counts], F.sum(F.size("days")).alias("active_days"))


FEATURES = ["sessions", "events_per_session", "bounce_share", "events", "cart_views",
            "product_views", "searches", "active_days"]


def _logged(features: DataFrame, *keep: str) -> DataFrame:
    return features.select("customer_id", *keep, *[F.log1p(F.col(c).cast("double")).alias(c) for c in FEATURES])


def purchase_propensity(past: DataFrame, buyers: DataFrame, now: DataFrame) -> DataFrame:
    """Each customer's chance to buy in the coming weeks, from browsing so far (logistic regression).

    Learns from ``past``, the features up to an earlier day, and ``buyers``, the customer_id
    of everyone who bought after it; then scores the features ``now``.
    """
    labelled = (past.join(buyers.select("customer_id").distinct().withColumn("label", F.lit(1.0)), "customer_id", "left")
                .withColumn("label", F.coalesce("label", F.lit(0.0))))
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = Pipeline(stages=[assemble, LogisticRegression(maxIter=50, regParam=0.01)]).fit(_logged(labelled, "label"))
    return model.transform(_logged(now)).select(
        "customer_id", F.element_at(vector_to_array("probability"), 2).alias("purchase_probability"))


def unusual_days(daily: DataFrame, weeks: int = 6, least_score: float = 5.0) -> DataFrame:
    """Days whose figures are far from those of the same weekday in the weeks around them.

    ``daily`` has rows (day, measure, value).  Days without a row between a measure's first and
    last day count as 0, so a failed load is found too.  ``expected`` is the median of the
    weekday from ``weeks`` weeks before to ``weeks`` weeks after.  ``score`` is the relative
    difference in units of its usual size, which neither outliers nor the season distort; with
    normal noise, one day in a million reaches 5 by chance.
    """
    span = daily.groupBy("measure").agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    filled = span.join(daily, ["measure", "day"], "left").select("measure", "day", F.coalesce("value", F.lit(0)).cast("double").alias("value"))
    near = W.partitionBy("measure", F.dayofweek("day")).orderBy("day").rowsBetween(-weeks, weeks)
    around = filled.withColumn("around", F.sort_array(F.collect_list("value").over(near)))
    middle = [F.get("around", F.floor((F.size("around") - i) / 2).cast("int")) for i in (0, 1)]
    compared = (around.withColumn("expected", (middle[0] + middle[1]) / 2)
                .withColumn("change", F.log1p("value") - F.log1p("expected")))
    # A median of absolute differences times this is the standard deviation of normal noise.
    usual = compared.groupBy("measure").agg((F.median(F.abs("change")) * 1.4826).alias("usual"))
    scored = compared.join(usual, "measure").withColumn("score", F.col("change") / F.greatest("usual", F.lit(0.01)))
    return scored.where(F.abs("score") >= least_score).select("day", "measure", "value", "expected", "score")
